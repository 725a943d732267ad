"""A manifest that proves which documents a data set holds: one Merkle tree per source, and one over the sources.

Every ``WIDTH`` neighbouring digests are hashed into one until one is left. Only
every ``TIER``-th level is stored. A proof needs the levels between too; they are
made again from the stored digests below them, one aligned subtree at a time,
and dropped as soon as the proofs are read off.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WIDTH = 3
TIER = 4
_POWERS = [WIDTH ** k for k in range(40)]


def digest(*columns: Column) -> Column:
    """SHA-256 in hexadecimal of values written so that no two lists of values look alike:
    ``-`` for null, else the number of UTF-8 bytes, a colon and the value."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` reads it for every element of an array."""
    return F.transform(F.array(value), use)[0]


def _hashed(nodes: Column) -> Column:
    """The level above ``nodes``."""
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / WIDTH).cast("int"))
    return F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(nodes, i * WIDTH + 1, F.lit(WIDTH)), ""), 256))


def _levels(nodes: Column, rise: Column) -> Column:
    """``nodes`` and the ``rise`` levels above them."""
    steps = F.slice(F.array(*[F.lit(i) for i in range(TIER)]), F.lit(1), rise)
    return F.aggregate(steps, F.array(nodes), lambda levels, _: F.concat(levels, F.array(_hashed(F.element_at(levels, -1)))))


def _numbered(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """``rows`` with ``pos``, their place in the order within their ``tree``, and ``total``, the rows of the tree.

    Sorted by ranges that also cut through a tree, so no task holds a whole one;
    ``order`` must tell rows apart, or equal rows be equal in all columns.
    """
    spark = rows.sparkSession
    rows.write.parquet(f"{folder}/unsorted")
    spark.read.parquet(f"{folder}/unsorted").repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn(
        "_row", F.monotonically_increasing_id()).write.parquet(f"{folder}/sorted")
    placed = spark.read.parquet(f"{folder}/sorted").withColumn("_part", F.shiftright("_row", 33))
    parts = placed.groupBy("tree", "_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    tree = Window.partitionBy("tree")
    before = F.sum("_n").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("tree", "_part", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_n").over(tree).alias("total"))
    return placed.join(parts, ["tree", "_part"]).withColumn("pos", F.col("_row") + F.col("_shift")).drop("_row", "_part", "_shift")


def _grow(leaves: DataFrame, folder: str) -> tuple[DataFrame, int]:
    """Stores the trees over ``leaves(tree, pos, total, digest, item)``, a tier in ``folder/0``, ``folder/1``, ...

    A row there is an aligned subtree with the digests at its foot. Returns ``tree, digest`` of the roots and the number of tiers.
    """
    nodes, tiers = leaves, 0
    left = leaves.agg(F.max("total")).first()[0] or 0
    while left > 1 or not tiers:
        height = F.size(F.filter(F.array(*[F.lit(p) for p in _POWERS]), lambda p: p < F.col("total")))
        nodes.withColumn("rise", F.least(F.lit(TIER), height)).groupBy("tree", F.floor(F.col("pos") / WIDTH ** TIER).alias("block")).agg(
            F.first("total").alias("total"), F.first("rise").alias("rise"),
            F.array_sort(F.collect_list(F.struct("pos", "digest", "item"))).alias("nodes")).write.parquet(f"{folder}/{tiers}")
        root = F.element_at(F.element_at(_levels(F.col("nodes.digest"), F.col("rise")), -1), 1)
        nodes = leaves.sparkSession.read.parquet(f"{folder}/{tiers}").select(
            "tree", F.col("block").alias("pos"), F.ceil(F.col("total") / F.lit(WIDTH ** TIER)).alias("total"),
            root.alias("digest"), F.lit(None).cast("string").alias("item"))
        left, tiers = -(-left // WIDTH ** TIER), tiers + 1
    return nodes.select("tree", "digest"), tiers


def _prove(above: DataFrame, folder: str, tiers: int) -> DataFrame:
    """``above`` for every leaf: ``above(tree, path, ...)`` has what lies over the roots, and each ``path`` grows by what lies below them."""
    kept = [c for c in above.columns if c not in ("tree", "path")]
    above = above.withColumn("block", F.lit(0).cast("long"))
    side = lambda level, start, n: F.array_join(F.slice(level, start, n), "")

    def siblings(levels: Column, i: Column) -> Column:
        def at(level: Column, k: Column) -> Column:
            j = F.floor(i / F.element_at(F.array(*[F.lit(p) for p in _POWERS[:TIER + 1]]), k + 1)).cast("int")
            return F.struct(side(level, j - j % WIDTH + 1, j % WIDTH).alias("left"), side(level, j + 2, WIDTH - 1 - j % WIDTH).alias("right"))
        return F.transform(levels, at)

    for tier in reversed(range(tiers)):
        blocks = above.sparkSession.read.parquet(f"{folder}/{tier}")
        # The top of the subtree is on the path of the tier above.
        below = lambda nodes, rise: F.slice(_levels(nodes, rise), F.lit(1), rise)
        nodes = _bound(below(F.col("nodes.digest"), F.col("rise")), lambda levels: F.transform(
            "nodes", lambda node, i: F.struct(node.alias("node"), siblings(levels, i).alias("path"))))
        found = blocks.join(above, ["tree", "block"]).select("tree", "path", *kept, F.explode(nodes).alias("found"))
        above = found.select("tree", F.col("found.node.pos").alias("block"), F.concat("found.path", "path").alias("path"), *kept,
                             F.col("found.node.digest").alias("digest"), F.col("found.node.item").alias("item"))
        if tier:
            above = above.drop("digest", "item")
    return above.drop("block")


def build_manifest(leaves: DataFrame, folder: str) -> None:
    """Stores the trees over ``leaves(source, doc_id, leaf)`` in the new ``folder``.

    Leaves of a source stand in the order of ``doc_id``, nulls first, those with the same
    ``doc_id`` in the order of ``leaf``. Sources stand in the order of their UTF-8 bytes, null first. Further
    columns are kept beside the leaves.
    """
    others = [c for c in leaves.columns if c not in ("source", "doc_id", "leaf")]
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    rows = leaves.select(tree.alias("tree"), "doc_id", F.col("leaf").alias("digest"), F.struct("source", "doc_id", *others).alias("item"))
    subroots, tiers = _grow(_numbered(rows, ["doc_id", "digest", "item"], f"{folder}/leaves"), f"{folder}/sources")
    top = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("item"), "digest")
    root, top_tiers = _grow(_numbered(top, ["item"], f"{folder}/subroots"), f"{folder}/top")
    root.select("digest", F.lit(tiers).alias("tiers"), F.lit(top_tiers).alias("top_tiers")).write.parquet(f"{folder}/root")


def proofs(spark: SparkSession, folder: str) -> DataFrame:
    """``source, doc_id, leaf, subroot, root, path`` and the columns kept beside them, for every leaf of the manifest in ``folder``.

    ``path`` has, level by level from the leaf to the root, the digests to its left and right that are hashed with it.
    A manifest of no documents gives no rows.
    """
    stored = spark.read.parquet(f"{folder}/root")
    known = stored.first()
    if known is None:
        known = {"tiers": 1, "top_tiers": 1}
    top = stored.select(F.lit("").alias("tree"), F.expr("array_repeat(named_struct('left', '', 'right', ''), 0)").alias("path"), F.col("digest").alias("root"))
    sources = _prove(top, f"{folder}/top", known["top_tiers"]).select(F.col("item").alias("tree"), "path", "root", F.col("digest").alias("subroot"))
    leaves = _prove(sources, f"{folder}/sources", known["tiers"])
    return leaves.select("item.*", F.col("digest").alias("leaf"), "subroot", "root", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path; another root than the manifest's tells that the document was changed."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all digests on a path, in its order."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), ""), 256)
