"""New-order request checks: validation codes, request totals and table admission."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinerlake.session import cut_lineage

MISSING_FIELDS = "missing_fields"
INVALID_TABLE = "invalid_table"
INVALID_ITEM = "invalid_item"
TABLE_BUSY = "table_busy"
CONSTRAINT = "constraint"
NOT_FOUND = "not_found"
UNKNOWN_OP = "unknown_op"


def one_per_seq(commands: DataFrame, op: str | None = None) -> DataFrame:
    """Commands of ``op`` (exact match) with repeated ``seq`` rows collapsed to one."""
    if op is not None:
        commands = commands.where(F.col("op") == F.lit(op))
    return commands.dropDuplicates(["seq"])


def validation_error(table: Column, waiter: Column, items: Column) -> Column:
    """The first failing new-order rule, or null.

    missing_fields: table or waiter null or 0, items null or empty;
    invalid_table: table below 1;
    invalid_item: an item with null or empty name, null or 0 quantity or price,
    quantity below 1 or price below 0.
    """
    missing = (table.isNull() | (table == 0) | waiter.isNull() | (waiter == 0)
               | items.isNull() | (F.size(items) == 0))
    bad_item = F.exists(items, lambda i: (
        i["name"].isNull() | (i["name"] == "") | i["quantity"].isNull() | (i["quantity"] == 0)
        | i["price"].isNull() | (i["price"] == 0) | (i["quantity"] < 1) | (i["price"] < 0)))
    return (F.when(missing, F.lit(MISSING_FIELDS))
            .when(table < 1, F.lit(INVALID_TABLE))
            .when(F.coalesce(bad_item, F.lit(True)), F.lit(INVALID_ITEM)))


def items_amount(items: Column) -> Column:
    """Sum of price times quantity over an item array, exact decimal(31,2).

    0 for an empty array; null when any price or quantity is null.
    """
    zero = F.lit(0).cast("decimal(31,2)")
    return F.aggregate(items, zero, lambda acc, i: (acc + i["price"] * i["quantity"]).cast("decimal(31,2)"))


def validate_order_commands(commands: DataFrame) -> DataFrame:
    """``seq, order_id, error`` for every create request."""
    creates = one_per_seq(commands, "create")
    return creates.select("seq", "order_id",
                          validation_error(F.col("table_number"), F.col("waiter_id"), F.col("items")).alias("error"))


def command_totals(commands: DataFrame) -> DataFrame:
    """``seq, order_id, amount`` for create and add-items requests that carry items."""
    rows = commands.where(F.col("op").isin("create", "add_items") & F.col("items").isNotNull()).dropDuplicates(["seq"])
    return rows.select("seq", "order_id", items_amount(F.col("items")).alias("amount"))


def busy_tables(orders: DataFrame) -> DataFrame:
    """Tables holding an order whose status is exactly 'active'."""
    return orders.where(F.col("status") == "active").select("table_number").distinct()


def fits_total(amount: Column) -> Column:
    """Whether an amount fits the ``total_amount`` column; true for null."""
    return F.coalesce(F.abs(amount) < F.lit(10 ** 8), F.lit(True))


def admit_once_per_id(creates: DataFrame, admit: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Admit creates when an order id may come more than once in ``creates(seq, order_id, ...)``.

    ``admit`` returns the ``seq`` of the creates that get their table. Only an
    accepted create claims its id: later ones with the same id are not asked,
    but those after a refused one are. Which are asked and which are accepted hang on each
    other, so both are worked out in turns until nothing changes; without repeated ids one turn
    is enough. Returns the accepted ``seq`` and the creates that were asked.
    """
    firsts = creates.groupBy("order_id").agg(F.min("seq").alias("seq"))
    asked = creates.join(firsts.select("seq"), "seq", "left_semi")
    if creates.join(firsts.select("seq"), "seq", "left_anti").isEmpty():
        return admit(asked), asked
    asked = cut_lineage(asked)
    while True:
        accepted = cut_lineage(admit(asked))
        claims = creates.join(accepted, "seq", "left_semi").groupBy("order_id").agg(F.min("seq").alias("_claimed"))
        following = cut_lineage(creates.join(claims, "order_id", "left").where(
            F.col("_claimed").isNull() | (F.col("seq") <= F.col("_claimed"))).select(*creates.columns))
        if following.join(asked, "seq", "left_anti").isEmpty() and asked.join(following, "seq", "left_anti").isEmpty():
            return accepted, asked
        asked = following


def first_free_per_table(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Mark each request ``accepted`` when its table holds no active order and no
    earlier (lower ``seq``) request on the same table came first.

    The first request per table is a ``min`` aggregate, combined map-side, so a
    table that receives a third of all requests costs no more than any other;
    the per-table result (one row per table) is joined back, broadcast when
    adaptive execution measures it small.
    """
    free = requests.join(busy_tables(orders), "table_number", "left_anti")
    firsts = free.groupBy("table_number").agg(F.min("seq").alias("_first"))
    marked = requests.join(firsts, "table_number", "left")
    return marked.withColumn("accepted", F.coalesce(F.col("seq") == F.col("_first"), F.lit(False))).drop("_first")


def admit_orders(commands: DataFrame, orders: DataFrame) -> DataFrame:
    """Valid creates accepted or refused ``table_busy`` in ``seq`` order."""
    creates = one_per_seq(commands, "create")
    valid = creates.where(validation_error(F.col("table_number"), F.col("waiter_id"), F.col("items")).isNull())
    marked = first_free_per_table(valid.select("seq", "order_id", "table_number"), orders)
    return marked.select("seq", "order_id", "table_number", "accepted",
                         F.when(~F.col("accepted"), F.lit(TABLE_BUSY)).alias("error"))
