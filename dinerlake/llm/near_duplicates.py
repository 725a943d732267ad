"""Near-duplicate texts by MinHash with tensored banding, confirmed on full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dinerlake.llm.components import connected_components
from dinerlake.llm.words import mix64, shingles
from dinerlake.session import cut_lineage

# Words in a shingle, and the share of common shingles (in percent) that links two texts.
SHINGLE_WORDS = 5
LINK_PERCENT = 75
# Each of two collections holds so many half keys, each made of so many minima. Texts at the
# link threshold meet in at least one of the HALF_KEYS ** 2 tables with probability 0.999.
HALF_KEYS = 14
MINIMA_PER_HALF = 3
# Texts in a bucket when candidates are compared.
BUCKET_TEXTS = 4_000

_FEATURES = "doc_id long, n_shingles long, set_key string, halves array<long>"


def half_keys(found: np.ndarray) -> np.ndarray:
    """The half keys of a non-empty shingle set, first collection first."""
    seeds = mix64(np.arange(1, 2 * HALF_KEYS * MINIMA_PER_HALF + 1, dtype=np.uint64)) | np.uint64(1)
    minima = np.full(len(seeds), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(found), 4096):  # bounded memory for very long texts
        scrambled = found[start:start + 4096] * seeds[:, None]
        scrambled ^= scrambled >> np.uint64(32)
        scrambled *= seeds[:, None]
        minima = np.minimum(minima, scrambled.min(axis=1))
    halves = np.arange(2 * HALF_KEYS, dtype=np.uint64)
    for column in minima.reshape(-1, MINIMA_PER_HALF).T:
        halves = mix64(halves * np.uint64(0x9E3779B97F4A7C15) + column)
    return halves


def _features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            found = shingles(text, SHINGLE_WORDS)
            if len(found):
                set_key = f"{len(found)}:{np.bitwise_xor.reduce(found):x}:{np.sum(mix64(found)):x}"
                rows.append((doc_id, len(found), set_key, half_keys(found).view(np.int64)))
            else:
                rows.append((doc_id, 0, None, None))
        yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_key", "halves"])


def _shingle_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"id": batch["doc_id"],
                            "found": [shingles(t, SHINGLE_WORDS).view(np.int64) for t in batch["text"]]})


def _shared_tables(representatives: DataFrame) -> DataFrame:
    """``(table_key, id)`` of every table a text may share with another text.

    A table joins half key i of the first collection with half key j of the
    second. A text can only meet another there if it shares both halves, so half
    keys that occur once are dropped before the pairs are formed.
    """
    halves = representatives.select("id", F.posexplode("halves").alias("place", "half"))
    common = halves.groupBy("half").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("half")
    kept = halves.join(common, "half").groupBy("id").agg(
        F.collect_list(F.when(F.col("place") < HALF_KEYS, F.col("half"))).alias("first"),
        F.collect_list(F.when(F.col("place") >= HALF_KEYS, F.col("half"))).alias("second"))
    keys = kept.select("id", F.explode("first").alias("one"), "second").select(
        "id", "one", F.explode("second").alias("two")).select(F.xxhash64("one", "two").alias("table_key"), "id")
    common = keys.groupBy("table_key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("table_key")
    return keys.join(common, "table_key")


def _linkable(sets: DataFrame) -> DataFrame:
    """``(id, own)`` of the candidates that could be linked at all.

    ``own`` counts the shingles that no other candidate has. They can't be in any
    intersection, so a text with too many of them is linked with nothing. Heavily
    edited copies of one text end here instead of being compared with each other.
    """
    single = sets.select("id", F.explode("found").alias("shingle")).groupBy("shingle").agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("id")).where("n = 1")
    own = single.groupBy("id").agg(F.count(F.lit(1)).alias("own"))
    size = F.size("found")
    return sets.select("id", size.alias("size")).join(own, "id", "left").select(
        "id", "size", F.coalesce("own", F.lit(0)).alias("own")).where(
        100 * (F.col("size") - F.col("own")) >= LINK_PERCENT * F.col("size")).select("id", "own")


def _alike(pairs: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
    """The ``pairs`` that are linked; every text is held against all its partners at once."""
    places = pd.Index(members["id"])
    found = [np.sort(np.asarray(shingle_set, np.int64)) for shingle_set in members["found"]]
    linked = []
    for a, partners in pairs.groupby("a")["b"]:
        own = found[places.get_loc(a)]
        ids = partners.to_numpy()
        for start in range(0, len(ids), 2_000):
            others = [found[place] for place in places.get_indexer(ids[start:start + 2_000])]
            sizes, every = np.array(list(map(len, others))), np.concatenate(others)
            same = own[np.minimum(np.searchsorted(own, every), len(own) - 1)] == every
            both = np.add.reduceat(same, np.cumsum(sizes) - sizes, dtype=np.int64)
            linked.append(pd.DataFrame({"a": a, "b": ids[start:start + 2_000][100 * both >= LINK_PERCENT * (len(own) + sizes - both)]}))
    return pd.concat(linked) if linked else pairs[["a", "b"]]


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets are alike enough.

    Texts are dealt into buckets and pairs into cells of two buckets. A set is sent once to each cell
    that needs it, however many partners it has there.
    """
    pairs = cut_lineage(pairs)
    texts = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().count()
    bucket = lambda column: F.pmod(F.xxhash64(column), F.lit(texts // BUCKET_TEXTS + 1))
    cells = pairs.withColumn("cell", F.xxhash64(bucket("a"), bucket("b")))
    members = cells.select(F.col("cell").alias("in_cell"), F.explode(F.array("a", "b")).alias("id")).distinct().join(sets, "id")
    return cells.groupBy("cell").cogroup(members.groupBy("in_cell")).applyInPandas(_alike, "a long, b long")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs(doc_id, text)``.

    Two documents are linked when they share at least 75 % of the distinct
    five-word runs that either has; ``component_id`` is the smallest ``doc_id``
    reachable over links and ``kept`` marks that document. A text of fewer than
    five words counts as one run; null, empty and blank texts have none, and are
    linked with nothing and kept. Repeated rows of one ``doc_id`` come out as often as they came in.
    Other columns are ignored.

    1. Texts with equal shingle sets are one class, stood for by its smallest id.
    2. Classes that share a key in a table are candidates, unless too many of
       their shingles are all their own.
    3. In each table every class is held against the one with the fewest shingles
       of its own, which is closest to what a group of copies has in common. One
       comparison per member so joins most of a large group.
    4. Classes in tables that still hold several groups are compared with those
       of other groups with which they share one of their rarest shingles. Two
       linked texts always share one, so no link that a table shows is left out.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    features = cut_lineage(docs.mapInPandas(_features, _FEATURES))
    classes = features.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("id"))
    representatives = features.select(F.col("doc_id").alias("id"), "set_key", "halves").join(
        classes, ["id", "set_key"]).dropDuplicates(["id"])
    tables = cut_lineage(_shared_tables(representatives))

    candidates = tables.select("id").distinct()
    texts = docs.join(candidates, docs["doc_id"] == candidates["id"], "left_semi")
    sets = cut_lineage(texts.mapInPandas(_shingle_sets, "id long, found array<long>").dropDuplicates(["id"]))
    tables = cut_lineage(tables.join(_linkable(sets), "id"))

    leaders = tables.groupBy("table_key").agg(F.min(F.struct("own", "id"))["id"].alias("leader"))
    stars = tables.join(leaders, "table_key").where("id <> leader").groupBy(
        F.col("id").alias("a"), F.col("leader").alias("b")).agg(F.count(F.lit(1)).alias("n"))
    nearest = cut_lineage(stars.groupBy("a").agg(F.max_by("b", F.struct("n", -F.col("b"))).alias("b")))
    links = cut_lineage(_confirmed(nearest, sets))
    groups = connected_components(links)

    open_pairs = _across_groups(tables, groups, sets).join(nearest, ["a", "b"], "left_anti")
    links = links.unionByName(_confirmed(open_pairs, sets))
    groups = connected_components(links)

    named = classes.join(groups, "id", "left").select("set_key", F.coalesce("component_id", "id").alias("component_id"))
    return features.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))


def _across_groups(tables: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs ``a > b`` that may be linked, share a mixed table's neighbourhood and are not in one group yet.

    Texts of m and n shingles that are linked have at least c of them in common,
    c following from the threshold. With both sets in one order, rarest shingle
    first, they then share one among the first m - c + 1 of the one and the first
    n - c + 1 of the other. Copies with many differing edits have few such partners.
    """
    members = tables.select("table_key", "id").join(groups, "id", "left").select(
        "table_key", "id", F.coalesce("component_id", "id").alias("group"))
    mixed = members.groupBy("table_key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where(
        "low < high").select("table_key")
    members = members.join(mixed, "table_key").select("id", "group").distinct()

    size = F.size("found")
    tokens = cut_lineage(sets.join(members, "id").select(
        "id", "group", size.alias("size"), F.explode("found").alias("shingle")))
    spread = tokens.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts"))
    rarest_first = Window.partitionBy("id").orderBy("texts", "shingle")
    tokens = tokens.join(spread, "shingle").withColumn("place", F.row_number().over(rarest_first)).where(
        100 * (F.col("place") - 1) <= (100 - LINK_PERCENT) * F.col("size"))
    # Pairs within the main group of a shingle are settled: one side always comes from outside it.
    main = tokens.groupBy("shingle").agg(
        F.min("group").alias("low"), F.max("group").alias("high"),
        F.min(F.struct("place", "group"))["group"].alias("main")).where("low < high").select("shingle", "main")
    tokens = cut_lineage(tokens.join(main, "shingle"))
    outside = tokens.where("group <> main").select("shingle", *[F.col(c).alias(f"{c}_a") for c in _TOKEN])
    every = tokens.select("shingle", *[F.col(c).alias(f"{c}_b") for c in _TOKEN])
    needed = F.ceil(LINK_PERCENT * (F.col("size_a") + F.col("size_b")) / F.lit(100 + LINK_PERCENT))
    return outside.join(every, "shingle").where(
        (F.col("group_a") != F.col("group_b"))
        & (F.col("place_a") + needed <= F.col("size_a") + 1) & (F.col("place_b") + needed <= F.col("size_b") + 1)
    ).select(F.greatest("id_a", "id_b").alias("a"), F.least("id_a", "id_b").alias("b")).distinct()


_TOKEN = ("id", "group", "size", "place")
