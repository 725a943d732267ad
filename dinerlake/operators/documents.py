"""Nested order documents and the order, table and session views built on them.

An order document is the order row, its waiter's name and an array of its
lines. Lines are joined to their orders once (one shuffle on the order id) and
folded per order with ``collect_set``, which also removes repeated copies of a
line; the grouping reuses the join's partitioning. Dimension lookups (waiters,
sessions) are broadcast only behind a bounded row count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinerlake.functions.windows import (
    OPEN_STATUSES,
    apply_filter,
    day_preset,
    ntz,
    since_midnight,
    status_tab,
)
from dinerlake.operators.reports import distinct_lines
from dinerlake.operators.shaping import broadcast_if_small, global_position
from dinerlake.schemas import ORDER_COLUMNS

NEW_ITEM_SECONDS = 30

_LINE_FIELDS = ["id", "name", "quantity", "price", "status", "added_at"]


def _line_struct(items: DataFrame) -> DataFrame:
    """Lines keyed by order, as sortable structs: (added_at is null, added_at, id, ...)."""
    return items.select(
        F.col("order_id").alias("_order_id"),
        F.struct(
            F.col("added_at").isNull().alias("_late"),
            F.col("added_at").alias("_at"),
            F.col("id"),
            F.col("item_name").alias("name"),
            F.col("quantity"),
            F.col("price"),
            F.col("status"),
            F.col("added_at"),
        ).alias("_line"),
    )


def with_items(orders: DataFrame, items: DataFrame, as_of: dt.datetime | None = None,
               narrow: bool = False,
               probe: DataFrame | None = None) -> DataFrame:
    """Order rows plus ``items``: their lines by ``added_at`` (nulls last), then id.

    Cancelled lines are included, repeated copies of a line appear once, and an
    order without lines gets an empty array. With ``as_of`` each line also gets
    ``is_new``: added strictly later than ``as_of`` minus 30 seconds.
    ``narrow`` says the orders are a selective slice (a day preset, a tab, a
    list of ids), worth filtering the lines with before they are shuffled.
    """
    # Lines are a fact table: join them by shuffle on the order id (never by a
    # broadcast sized from compressed file statistics) so that the grouping
    # below reuses the join's partitioning. When the orders are a provably small
    # slice (a day preset, a list of ids), their ids first filter the lines
    # map-side, so only the matching lines are shuffled.
    lines = _line_struct(items)
    if narrow:
        wanted = orders.select(F.col("id").alias("_order_id"))
        small = broadcast_if_small(wanted, probe=orders if probe is None else probe)
        if small is not wanted:
            lines = lines.join(small, "_order_id", "left_semi")
    lines = lines.hint("shuffle_merge")
    joined = orders.join(lines, orders["id"] == lines["_order_id"], "left")
    others = [F.first(c).alias(c) for c in orders.columns if c != "id"]
    grouped = joined.groupBy("id").agg(*others, F.collect_set("_line").alias("_lines"))
    return grouped.select(*orders.columns, _public_lines(F.col("_lines"), as_of).alias("items"))


def _public_lines(sortable: Column, as_of: dt.datetime | None) -> Column:
    cutoff = None if as_of is None else ntz(as_of - dt.timedelta(seconds=NEW_ITEM_SECONDS))

    def public_line(x):
        fields = [x[f].alias(f) for f in _LINE_FIELDS]
        if cutoff is not None:
            fields.append(F.coalesce(x["added_at"] > cutoff, F.lit(False)).alias("is_new"))
        return F.struct(*fields)

    return F.transform(F.array_sort(sortable), public_line)


def nested_lines(lines: Column, as_of: dt.datetime | None = None) -> Column:
    """The ``items`` of a document from an array of order lines, with ``is_new`` if ``as_of`` is given."""
    sortable = F.transform(lines, lambda x: F.struct(
        x["added_at"].isNull().alias("_late"), x["added_at"].alias("_at"), x["id"].alias("id"), x["item_name"].alias("name"),
        *[x[f].alias(f) for f in ("quantity", "price", "status", "added_at")]))
    return _public_lines(sortable, as_of)


def _waiter_names(waiters: DataFrame) -> DataFrame:
    return broadcast_if_small(waiters.select(F.col("id").alias("_wid"), F.col("name").alias("_wname")))


def order_documents(orders: DataFrame, items: DataFrame, waiters: DataFrame,
                    ids: DataFrame | list[int] | None = None) -> DataFrame:
    """Documents of orders whose waiter exists (inner join), optionally only ``ids``.

    ``ids`` may be a DataFrame with an ``id`` column or a short list of ids.
    """
    if ids is not None:
        if isinstance(ids, DataFrame):
            orders = orders.join(ids.select("id"), "id", "left_semi")
        else:
            orders = orders.where(F.col("id").isin(list(ids)))
    names = _waiter_names(waiters)
    named = orders.join(names, orders["waiter_id"] == names["_wid"], "inner")
    docs = with_items(named.drop("_wid"), items, narrow=ids is not None)
    return docs.select(*ORDER_COLUMNS, F.col("_wname").alias("waiter_name"), "items")


def open_orders(orders: DataFrame, items: DataFrame, waiters: DataFrame) -> DataFrame:
    """Documents of every open order, any age, with ``position`` 1 for the newest.

    Ties on ``created_at`` go to the larger id; null times come last. The
    position is computed with a range-partitioned global rank, not a
    single-partition window.
    """
    open_rows = orders.where(F.col("status").isin(*OPEN_STATUSES))
    docs = order_documents(open_rows, items, waiters)
    order = [F.col("created_at").desc_nulls_last(), F.col("id").desc()]
    return global_position(docs, order, ["created_at", "id"], ["id"])


def kitchen_orders(orders: DataFrame, items: DataFrame, waiters: DataFrame, sessions: DataFrame,
                   as_of: dt.datetime, days: int = 180, flag_new: bool = False,
                   narrow: bool = False) -> DataFrame:
    """Documents of every order created in the lookback, any status.

    ``waiter_name`` is the order's waiter, else the waiter of the order's
    session, else null. The window filter is applied before any join.
    """
    recent = orders.where(since_midnight("created_at", as_of, days))
    return documents_with_fallback_names(recent, items, waiters, sessions, as_of if flag_new else None, narrow)


def documents_with_fallback_names(orders: DataFrame, items: DataFrame, waiters: DataFrame,
                                  sessions: DataFrame, as_of: dt.datetime | None = None,
                                  narrow: bool = False) -> DataFrame:
    # Names go to the bare order rows, so the joins never move nested lines.
    both = with_fallback_names(orders.select(*ORDER_COLUMNS), waiters, sessions)
    return with_items(both, items, as_of, narrow, probe=orders).select(*ORDER_COLUMNS, "waiter_name", "items")


def with_fallback_names(orders: DataFrame, waiters: DataFrame, sessions: DataFrame) -> DataFrame:
    """``orders`` with ``waiter_name``: the order's waiter, else the waiter of its session, else null."""
    names = _waiter_names(waiters)
    session_waiter = sessions.select(F.col("id").alias("_sid"), F.col("waiter_id").alias("_swid"))
    session_names = session_waiter.join(names, session_waiter["_swid"] == names["_wid"], "inner").select(
        "_sid", F.col("_wname").alias("_sname"))
    own = orders.join(names, orders["waiter_id"] == names["_wid"], "left")
    return own.join(session_names, own["session_id"] == session_names["_sid"], "left").select(
        *[orders[c] for c in orders.columns], F.coalesce("_wname", "_sname").alias("waiter_name"))


def kitchen_board(orders, items, waiters, sessions, as_of: dt.datetime) -> DataFrame:
    """The kitchen screen: 180-day documents whose lines carry ``is_new``."""
    return kitchen_orders(orders, items, waiters, sessions, as_of, 180, flag_new=True)


def manager_orders(orders, items, waiters, sessions, as_of: dt.datetime,
                   tab: str = "all", preset: str = "today") -> DataFrame:
    """30-day documents narrowed by status tab and day preset (filters before joins)."""
    tab_filter, day_filter = status_tab("status", tab, "manager"), day_preset("created_at", as_of, preset)
    narrowed = apply_filter(apply_filter(orders, tab_filter), day_filter)
    return kitchen_orders(narrowed, items, waiters, sessions, as_of, 30,
                          narrow=tab_filter is not None or day_filter is not None)


def waiter_board(orders, items, waiters, sessions, as_of: dt.datetime,
                 tab: str = "open", preset: str = "today") -> DataFrame:
    """180-day documents narrowed as waiters see them: unknown tabs mean open orders."""
    tab_filter, day_filter = status_tab("status", tab, "waiter"), day_preset("created_at", as_of, preset)
    narrowed = apply_filter(apply_filter(orders, tab_filter), day_filter)
    return kitchen_orders(narrowed, items, waiters, sessions, as_of, 180,
                          narrow=tab_filter is not None or day_filter is not None)


def cancellation_log(cancellations: DataFrame, waiters: DataFrame, orders: DataFrame,
                     as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Cancellations since the lookback's midnight with canceller name and table.

    Rows without a known canceller or order are absent (inner joins).
    """
    recent = cancellations.where(since_midnight("canceled_at", as_of, days))
    names = _waiter_names(waiters)
    tables = orders.select(F.col("id").alias("_oid"), F.col("table_number"))
    # A lookback's cancellations are usually few: broadcast them (behind a
    # bounded count) so the orders table is streamed, not shuffled.
    named = broadcast_if_small(recent.join(names, recent["canceled_by"] == names["_wid"], "inner"), probe=recent)
    out = tables.join(named, named["order_id"] == tables["_oid"], "inner")
    return out.select(*cancellations.columns, F.col("_wname").alias("canceled_by_name"), "table_number")


def table_occupancy(orders: DataFrame, as_of: dt.datetime, tables: list[int] | None = None,
                    days: int = 180) -> DataFrame:
    """One row per floor-plan table: occupied if an open order of the lookback sits there."""
    spark = orders.sparkSession
    plan = sorted(set(tables if tables is not None else range(1, 21)))
    floor = spark.createDataFrame([(t,) for t in plan], "table_number int")
    busy = (orders.where(F.col("status").isin(*OPEN_STATUSES) & since_midnight("created_at", as_of, days))
            .select("table_number").distinct().withColumn("_busy", F.lit(True)))
    return floor.join(busy, "table_number", "left").select(
        "table_number", F.coalesce("_busy", F.lit(False)).alias("occupied"))


def current_order_per_table(orders: DataFrame, waiters: DataFrame) -> DataFrame:
    """Newest open order per table (among orders with a known waiter) and the open count.

    A ``max_by`` aggregate: partial aggregation on the map side keeps a busy
    table from landing in one task.
    """
    open_rows = orders.where(F.col("status").isin(*OPEN_STATUSES))
    known = open_rows.join(_waiter_names(waiters), open_rows["waiter_id"] == F.col("_wid"), "left_semi")
    newest = F.struct(F.col("created_at").isNotNull(), F.col("created_at"), F.col("id"))
    picked = known.groupBy("table_number").agg(
        F.max_by(F.struct("id", "status", "created_at"), newest).alias("_o"),
        F.count(F.lit(1)).alias("open_count"))
    return picked.select("table_number", F.col("_o.id").alias("order_id"), F.col("_o.status").alias("status"),
                         F.col("_o.created_at").alias("created_at"), "open_count")


def current_session(sessions: DataFrame, waiters: DataFrame, date: dt.date | None = None) -> DataFrame:
    """The most recently started session per date (null start earliest, ties to larger id)."""
    if date is not None:
        sessions = sessions.where(F.col("date") == F.lit(date))
    names = _waiter_names(waiters)
    known = sessions.join(names, sessions["waiter_id"] == names["_wid"], "inner")
    newest = F.struct(F.col("started_at").isNotNull(), F.col("started_at"), F.col("id"))
    picked = known.groupBy("date").agg(
        F.max_by(F.struct("id", "waiter_id", "started_at", "_wname"), newest).alias("_s"))
    return picked.select(F.col("_s.id").alias("id"), F.col("_s.waiter_id").alias("waiter_id"), "date",
                         F.col("_s.started_at").alias("started_at"), F.col("_s._wname").alias("waiter_name"))


def flag_new_items(items: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Distinct lines plus ``is_new``: added strictly later than ``as_of`` minus 30 s."""
    cutoff = ntz(as_of - dt.timedelta(seconds=NEW_ITEM_SECONDS))
    return distinct_lines(items).withColumn("is_new", F.coalesce(F.col("added_at") > cutoff, F.lit(False)))


def orders_by_status(orders: DataFrame, tab: str, role: str = "manager") -> DataFrame:
    """Orders of a status tab as the given role's list filters them, all history."""
    return apply_filter(orders, status_tab("status", tab, role))


def orders_by_day_preset(orders: DataFrame, as_of: dt.datetime, preset: str) -> DataFrame:
    """Orders created on the days a preset names, by calendar-day age."""
    return apply_filter(orders, day_preset("created_at", as_of, preset))


def orders_lookback(orders: DataFrame, as_of: dt.datetime, days: int) -> DataFrame:
    """Orders created at or after midnight ``days`` days before today, no upper bound."""
    return orders.where(since_midnight("created_at", as_of, days))

