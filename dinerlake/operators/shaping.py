"""Plan-shaping helpers shared by the operators: checked broadcasts and global ranks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinerlake.session import cut_lineage

# Rows a lookup table may have and still be broadcast to every task.
BROADCAST_ROW_LIMIT = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                       probe: DataFrame | None = None) -> DataFrame:
    """``broadcast(df)`` when it provably has at most ``max_rows`` rows, else ``df``.

    The bound is checked by counting ``probe`` -- a plain scan that ``df`` derives
    from by projection, filter or ``distinct`` (default ``df`` itself) -- which sends
    one number per partition. Beyond the bound the join is left to the planner: a sort-merge
    join whose hot keys adaptive execution splits, or a broadcast that adaptive
    execution picks from measured shuffle sizes. Aggregated results are not
    passed here; adaptive execution sizes those at run time.
    """
    source = df if probe is None else probe
    if source.count() <= max_rows:
        return F.broadcast(df)
    return df


def global_position(df: DataFrame, order: list[Column], columns: list[str], unique: list[str],
                    name: str = "position", partitions: int | None = None) -> DataFrame:
    """Number rows 1..n in ``order`` without funnelling them through one task.

    ``columns`` are the columns ``order`` reads, ``unique`` (among them) a
    non-null key that identifies a row; ``order`` must be a total order. Only those key
    columns are ranked: they are range-partitioned on the sort key and sorted
    within each partition. ``monotonically_increasing_id`` then encodes (partition,
    offset in partition). The rows are stored with it in the checkpoint folder,
    because a range partitioner draws other boundaries when it runs again. Per-partition row counts --
    one row per partition -- give each partition's starting offset. The
    positions are joined back to the rows on ``unique``.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.select(*columns).repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = cut_lineage(ranged.withColumn("_rid", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_part", F.shiftright("_rid", 33)).withColumn(
        "_local", F.col("_rid").bitwiseAND(F.lit((1 << 33) - 1)))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_start"))
    # At most one row per partition: a bounded broadcast.
    ranks = tagged.join(F.broadcast(starts), "_part").select(
        *[F.col(c).alias(f"_k_{c}") for c in unique],
        (F.col("_start") + F.col("_local") + 1).cast("int").alias(name))
    cond = [df[c] == ranks[f"_k_{c}"] for c in unique]
    return df.join(ranks, cond, "inner").drop(*[f"_k_{c}" for c in unique])


def with_key_minimum(df: DataFrame, key: str, value: Column, name: str) -> DataFrame:
    """``df`` plus ``name``: the smallest ``value`` over the rows sharing ``key``.

    A ``min`` aggregate (combined map-side, so a key holding a third of the rows
    is no heavier than any other) joined back on the key, instead of a window
    that would put all rows of a key into one task.
    """
    mins = df.groupBy(key).agg(F.min(value).alias(name))
    return df.join(mins, key, "left")


# Sequence numbers per block of the first level of a blocked scan.
SCAN_BLOCK = 1 << 16


def last_value_before(df: DataFrame, key: str, value: str, name: str, block: int = SCAN_BLOCK) -> DataFrame:
    """``df`` plus ``name``: the last non-null ``value`` among rows of the same
    ``key`` with a smaller ``seq`` (null when there is none).

    Two levels, so that no key is ever one window partition: a running "last
    non-null" inside each (key, seq block), and for rows that find nothing in
    their own block, the last non-null value of the nearest earlier block, from
    a running scan over the far smaller per-block summary.
    """
    blocked = df.withColumn("_blk", F.floor(F.col("seq") / F.lit(block)))
    in_block = Window.partitionBy(key, "_blk").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    local = blocked.withColumn("_local", F.last(value, ignorenulls=True).over(in_block))
    summary = blocked.groupBy(key, "_blk").agg(
        F.max_by(value, F.when(F.col(value).isNotNull(), F.col("seq"))).alias("_blk_last"))
    earlier = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.withColumn("_carry", F.last("_blk_last", ignorenulls=True).over(earlier)).select(
        key, "_blk", "_carry")
    joined = local.join(carried, [key, "_blk"], "left")
    return joined.withColumn(name, F.coalesce("_local", "_carry")).drop("_blk", "_local", "_carry")
