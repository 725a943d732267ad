"""Manifests against a plain Merkle tree."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from dinerlake.llm import manifest
from dinerlake.session import shared_folder


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes):
    """The root of a list of digests and, for each of them, its siblings from the bottom up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            first = i - i % 3
            path.append(("".join(nodes[first:i]), "".join(nodes[i + 1:first + 3])))
        at = [i // 3 for i in at]
        nodes = [sha("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def rows(sizes):
    return [(source, None if i == 1 and source == "a" else i, sha(f"{source} {i}")) for source, n in sizes.items() for i in range(n)]


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 1, "a": 3}, {"a": 2, "B": 4, None: 9, "é": 10, "": 82},
                                   {"a": 300, **{f"s{i}": 1 + i % 4 for i in range(100)}}])
def test_equals_a_plain_tree(spark, sizes):
    given, folder = rows(sizes), shared_folder(spark, "manifest")
    leaves = spark.createDataFrame(given, "source string, doc_id long, leaf string").withColumn("note", F.concat("leaf", F.lit("!")))
    manifest.build_manifest(leaves.repartition(7), folder)
    order = lambda row: (row[0] is not None, (row[0] or "").encode(), row[1] is not None, row[1] or 0)
    trees = [climb([row[2] for row in of]) for _, of in groupby(sorted(given, key=order), key=lambda row: row[0])]
    root, tops = climb([tree[0] for tree in trees])
    want = {}
    for (source, of), (subroot, paths), top in zip(groupby(sorted(given, key=order), key=lambda row: row[0]), trees, tops):
        for row, path in zip(of, paths):
            want[row[2]] = (source, row[1], subroot, root, path + top, row[2] + "!")
    found = manifest.proofs(spark, folder)
    got = {r.leaf: (r.source, r.doc_id, r.subroot, r.root, [tuple(p) for p in r.path], r.note) for r in found.collect()}
    assert got == want
    checks = found.select(manifest.folded(F.col("leaf"), F.col("path")).alias("same"), "root",
                          manifest.folded(F.sha2("leaf", 256), F.col("path")).alias("other"), manifest.path_digest(F.col("path")).alias("path"), "leaf")
    for r in checks.collect():
        assert r.same == root != r.other
        assert r.path == sha("".join(left + right for left, right in want[r.leaf][4]))


def test_equal_rows_and_no_rows(spark):
    folder = shared_folder(spark, "manifest")
    manifest.build_manifest(spark.createDataFrame([(None, None, "x")] * 5, "source string, doc_id long, leaf string"), folder)
    assert {r.root for r in manifest.proofs(spark, folder).collect()} == {climb(["x"] * 5)[0]}
    folder = shared_folder(spark, "manifest")
    manifest.build_manifest(spark.createDataFrame([], "source string, doc_id long, leaf string"), folder)
    assert manifest.proofs(spark, folder).collect() == []


def test_digests_tell_values_apart(spark):
    one = spark.range(1).select(manifest.digest(F.lit(12), F.lit(None), F.lit(""), F.lit("é\n"))).first()[0]
    assert one == sha("2:12-0:3:é\n")
