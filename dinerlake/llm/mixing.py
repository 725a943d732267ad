"""Mixing sources to target weights by pivotal rounding in a reduction tree, in DataFrame functions alone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinerlake.session import cut_lineage

# What the sources weigh, in code point order of their names and repeating; how large the mix is
# beside all words there are; and how often a document may be taken at most.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MOST_COPIES = 2
# Documents (and later residuals) that one step of the tree rounds together.
BLOCK_ROWS = 256

_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between blanks and control characters 9 to 13; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source, source_size, documents, target`` from ``sizes(source, size)``.

    The mix of ``MIX_SHARE`` times all words is shared by weight. A target stops
    at ``MOST_COPIES`` times its source; what it leaves over goes to the others
    by weight. That makes each target the smaller of its cap and a common level
    times its weight. The level is read off the sources in the order in which a
    rising level would cap them. One row per source passes the windows here.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(SOURCE_WEIGHTS)
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), (place + 1).cast("int")))
    sources = sources.withColumn("cap", F.lit(float(MOST_COPIES)) * F.col("source_size"))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    capped = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    sources = sources.withColumn("level", (F.lit(MIX_SHARE) * F.sum("source_size").over(whole) - capped) / open_weight)
    reached = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    # The first source that its level does not cap sets the level for all after it.
    level = F.min(F.when(reached.isNotNull(), F.struct(F.col("cap") / F.col("weight"), reached.alias("level")))).over(
        whole)["level"]
    return sources.withColumn("target", F.coalesce(F.least("cap", F.col("weight") * level), F.col("cap"))).select(
        "source", "source_size", "documents", "target")


def _uniform(*columns: Column) -> Column:
    """A repeatable draw from [0, 1) for the given values."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _pivot(rest: Column, item: Column) -> Column:
    """The pair after moving words from one document to the other until one has none or all of its own.

    Each way is as likely as the other way's amount is large, so the words a
    document is expected to give stay what they were, and their sum stays exact.
    """
    up = F.least(rest["size"] - rest["words"], item["words"])
    down = F.least(rest["words"], item["size"] - item["words"])
    move = F.when(_uniform(rest["row"], item["row"]) * (up + down) < down, up).otherwise(-down)
    return F.struct(rest["row"].alias("row"), rest["size"].alias("size"), (rest["words"] + move).alias("words"),
                    (item["words"] - move).alias("other"))


def _settled(size: Column, words: Column) -> Column:
    return (words < 1e-6) | (words > size - 1e-6)


def _round_block(items: Column) -> Column:
    """Fold a block of documents into settled ones and one rest: ``struct(done, rest)``."""
    kind = "struct<row:string,size:double,words:double>"
    start = F.struct(F.slice(items, 1, 0).alias("done"), F.element_at(items, 1).alias("rest"))

    def step(state: Column, item: Column) -> Column:
        def choose(pair: Column) -> Column:
            first = F.struct(pair["row"].alias("row"), pair["size"].alias("size"), pair["words"].alias("words"))
            second = F.struct(item["row"].alias("row"), item["size"].alias("size"), pair["other"].alias("words"))
            done = _settled(pair["size"], pair["words"])
            return F.struct(
                F.concat(state["done"], F.array(F.when(done, first).otherwise(second).cast(kind))).alias("done"),
                F.when(done, second).otherwise(first).cast(kind).alias("rest"))

        return F.transform(F.array(_pivot(state["rest"], item)), choose)[0]

    return F.aggregate(F.slice(items, F.lit(2), F.size(items)), start, step)


def mix_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for every row of ``docs(doc_id, text, source)``.

    ``size`` counts words, ``source_size`` those of the document's source, and
    ``target`` how many the mix should take from that source. ``taken`` is what it
    takes of this document, repeats counted: every document of a source is taken
    equally often on average and at most ``MOST_COPIES`` times. All but one
    document of a source are taken a whole number of times; that one is taken in
    part, so the words taken add up to the target. Draws hang on ``doc_id``
    alone, so reruns agree. Null sources are one source; null and blank texts have no words and give none.
    Rows that repeat a ``doc_id`` are documents of their own. Other columns are ignored.

    Blocks of documents are rounded together, then blocks of what each left
    over, and so on: a source with a third of all documents is as many tasks as it
    has blocks.
    """
    sizes = cut_lineage(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                                    word_count(F.col("text").cast("string")).alias("size")))
    targets = cut_lineage(source_targets(sizes))
    most = targets.agg(F.max("documents")).first()[0] or 0
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    given = sizes.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "source", "size", "source_size", "target", "documents", F.floor(wanted).alias("whole"),
        ((wanted - F.floor(wanted)) * F.col("size")).alias("words"))
    # Repeated rows of one document differ by their number.
    copy = F.row_number().over(Window.partitionBy("doc_id").orderBy("source", "size"))
    given = cut_lineage(given.withColumn("row", F.concat_ws(":", "doc_id", copy)))

    blocks = F.ceil(F.col("documents") / F.lit(BLOCK_ROWS))
    open_rows = given.where("words > 0").select(
        "source", F.pmod(F.xxhash64("row"), blocks).alias("block"),
        F.struct("row", F.col("size").cast("double").alias("size"), "words").alias("item"))
    n_blocks, rounded = -(-most // BLOCK_ROWS), []
    while True:
        folded = cut_lineage(open_rows.groupBy("source", "block").agg(
            _round_block(F.sort_array(F.collect_list("item"))).alias("state")))
        rounded.append(folded.select(F.explode("state.done").alias("item")))
        open_rows = folded.select("source", F.floor(F.col("block") / F.lit(BLOCK_ROWS)).alias("block"),
                                  F.col("state.rest").alias("item"))
        if n_blocks <= 1:
            break
        n_blocks = -(-n_blocks // BLOCK_ROWS)
    rounded = reduce(DataFrame.unionByName, rounded, open_rows.select("item")).select(
        "item.row", F.round("item.words").cast("long").alias("part"))
    return given.join(rounded, "row", "left").select(
        "doc_id", "size", "source_size", "target",
        (F.col("whole") * F.col("size") + F.coalesce("part", F.lit(0))).cast("long").alias("taken"))


def mixed_corpus(docs: DataFrame) -> DataFrame:
    """The mix itself: rows of ``docs`` with all their columns, as often as ``mix_documents`` takes them.

    Texts stay whole. The one document of a source that is taken in part gets one more copy or none, by a
    draw that hangs on its ``doc_id`` and comes out as often as the part is large.
    """
    taken = mix_documents(docs).groupBy("doc_id").agg(F.max("size").alias("_size"), F.max("taken").alias("_taken")).where(
        "_taken > 0")
    draw = F.pmod(F.xxhash64("doc_id", F.lit("last copy")), F.col("_size"))
    copies = F.floor(F.col("_taken") / F.col("_size")) + F.when(draw < F.col("_taken") % F.col("_size"), 1).otherwise(0)
    taken = taken.select("doc_id", copies.alias("_copies")).where("_copies > 0")
    return docs.join(taken, "doc_id").withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies")))).select(*docs.columns)
