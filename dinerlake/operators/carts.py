"""Cart contents from a click log of quantity changes, and their prices.

A cart line's quantity is a walk that is floored at zero after every step. For
prefix sums S_0 = 0, S_1, ..., S_n of the deltas, the floored walk ends at
``S_n - min(S_0..S_n)``, so the fold needs only a running sum and a running
minimum -- both associative. The scan is done in two levels so that no single
cart line, however hot, has to fit in one window partition: a window per
(line, seq block) of bounded size, then a window over the far fewer blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dinerlake.operators.shaping import broadcast_if_small

# Sequence numbers per block of the first scan level; bounds a window partition's rows.
SEQ_BLOCK = 1 << 16

_LINE = ["cart_id", "menu_item_id"]


def cart_quantities(deltas: DataFrame, seq_block: int = SEQ_BLOCK) -> DataFrame:
    """Final positive quantity per (cart, dish); repeated seqs count once.

    Rows with a null dish or delta are skipped; unknown dish ids are kept.
    """
    steps = (
        deltas.where(F.col("menu_item_id").isNotNull() & F.col("delta").isNotNull())
        .dropDuplicates(["seq"])
        .select(*_LINE, "seq", F.col("delta").cast("bigint").alias("delta"))
        .withColumn("_block", F.floor(F.col("seq") / F.lit(seq_block)))
    )
    # Level 1: prefix sums inside each (line, block); the block's sum and lowest prefix.
    in_block = Window.partitionBy(*_LINE, "_block").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    blocks = (
        steps.withColumn("_prefix", F.sum("delta").over(in_block))
        .groupBy(*_LINE, "_block")
        .agg(F.sum("delta").alias("_sum"), F.min("_prefix").alias("_low"))
    )
    # Level 2: offset of each block = sum of earlier blocks of the same line.
    before = Window.partitionBy(*_LINE).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    lows = blocks.withColumn("_offset", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
    final = lows.groupBy(*_LINE).agg(
        F.sum("_sum").alias("_total"),
        F.least(F.lit(0), F.min(F.col("_offset") + F.col("_low"))).alias("_floor"))
    return final.select(*_LINE, (F.col("_total") - F.col("_floor")).alias("quantity")).where(
        F.col("quantity") > 0)


def price_carts(deltas: DataFrame, menu: DataFrame) -> DataFrame:
    """Per cart, its positive quantities priced from the available menu.

    Lines whose dish is unknown or not available drop; carts left empty vanish.
    ``items`` holds ``(menu_item_id, name, quantity, price)`` by dish id. The
    menu is one shared list, broadcast behind a row-count check.
    """
    available = menu.where(F.col("available") == F.lit(True)).select(
        F.col("id").alias("menu_item_id"), "name", "price")
    lines = cart_quantities(deltas).join(broadcast_if_small(available), "menu_item_id", "inner")
    grouped = lines.groupBy("cart_id").agg(
        F.array_sort(F.collect_list(F.struct("menu_item_id", "name", "quantity", "price"))).alias("items"))
    return grouped
