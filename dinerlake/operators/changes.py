"""Set-based application of order, session, menu and staff changes.

A batch of requests against a snapshot becomes a new snapshot: an insert is a
union, an update a left join against the per-key change, a delete an anti join.
Requests that name a missing row or would break a rule go to ``rejects`` with a
code, and never change anything. Results are returned as DataFrames; the plans
package writes each new table version into its own folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinerlake import schemas
from dinerlake.operators.commands import (
    CONSTRAINT,
    NOT_FOUND,
    UNKNOWN_OP,
    admit_once_per_id,
    first_free_per_table,
    fits_total,
    items_amount,
    one_per_seq,
    validation_error,
)
from dinerlake.operators.reports import distinct_lines
from dinerlake.operators.shaping import broadcast_if_small, last_value_before, with_key_minimum

ORDER_COLUMNS = schemas.ORDER_COLUMNS
ITEM_COLUMNS = [f.name for f in schemas.ORDER_ITEMS.fields]
CANCEL_COLUMNS = [f.name for f in schemas.CANCELLATIONS.fields]
MENU_COLUMNS = [f.name for f in schemas.MENU_ITEMS.fields]
WAITER_COLUMNS = [f.name for f in schemas.WAITERS.fields]
SESSION_COLUMNS = [f.name for f in schemas.DAILY_SESSIONS.fields]


@dataclass
class OrderChange:
    """New versions of the order tables and the refused requests (``seq, error``)."""

    orders: DataFrame
    items: DataFrame
    cancellations: DataFrame
    rejects: DataFrame


@dataclass
class TableChange:
    """A new version of one table, the refused requests and, for logs, the events."""

    table: DataFrame
    rejects: DataFrame
    events: DataFrame | None = None


def _rejects(df: DataFrame) -> DataFrame:
    return df.where(F.col("error").isNotNull()).select("seq", "error")


def _ids(df: DataFrame, alias: str = "_id") -> DataFrame:
    return df.select(F.col("id").alias(alias)).distinct()


def _exists(df: DataFrame, key: str, parent: DataFrame, flag: str) -> DataFrame:
    """``df`` plus boolean ``flag``: ``df[key]`` names a row of ``parent``."""
    ids = broadcast_if_small(_ids(parent).withColumn(flag, F.lit(True)), probe=parent)
    joined = df.join(ids, df[key] == ids["_id"], "left").drop("_id")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _new_lines(applied: DataFrame) -> DataFrame:
    """One active order line per item of the applied create or add-items requests."""
    exploded = applied.select("order_id", "ts", "waiter_id", F.explode("items").alias("i"))
    return exploded.select(
        F.col("i.id").alias("id"), "order_id", F.col("i.name").alias("item_name"),
        F.col("i.quantity").alias("quantity"), F.col("i.price").alias("price"),
        F.lit("active").alias("status"), F.col("ts").alias("added_at"), F.col("waiter_id").alias("added_by"))


def _bump_totals(orders: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add per-order ``_delta`` (``order_id, _delta``) to ``total_amount``; null stays null."""
    per_order = deltas.groupBy("order_id").agg(F.sum("_delta").alias("_delta"))
    joined = orders.join(per_order, orders["id"] == per_order["order_id"], "left")
    total = F.when(F.col("_delta").isNull(), F.col("total_amount")).otherwise(
        (F.col("total_amount") + F.col("_delta")).try_cast("decimal(10,2)"))
    return joined.select(*[total.alias(c) if c == "total_amount" else F.col(c) for c in ORDER_COLUMNS])


def _set_status(orders: DataFrame, named: DataFrame, status: str, paid_at: Column | None = None) -> DataFrame:
    """Orders whose id is in ``named.order_id`` get ``status`` (and ``paid_at``)."""
    hit = named.select(F.col("order_id").alias("_hit"), *([paid_at.alias("_paid_at")] if paid_at is not None else []))
    joined = orders.join(hit, orders["id"] == hit["_hit"], "left")
    cols = []
    for c in ORDER_COLUMNS:
        if c == "status":
            cols.append(F.when(F.col("_hit").isNotNull(), F.lit(status)).otherwise(F.col("status")).alias(c))
        elif c == "paid_at" and paid_at is not None:
            cols.append(F.when(F.col("_hit").isNotNull(), F.col("_paid_at")).otherwise(F.col("paid_at")).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def _no_cancellations(spark_df: DataFrame) -> DataFrame:
    return spark_df.sparkSession.createDataFrame([], schemas.CANCELLATIONS)


# ---------------------------------------------------------------------------
# Order changes (one kind of request per job).

def create_orders(commands: DataFrame, orders: DataFrame, items: DataFrame, waiters: DataFrame,
                  sessions: DataFrame, cancellations: DataFrame | None = None) -> OrderChange:
    """Validate creates, check keys, admit one per free table, and add them.

    Order of refusal: the validation code; ``constraint`` when the order id
    exists or a non-null waiter or session has no parent row (or an earlier
    create in the batch took the same id); ``table_busy`` when the table holds an
    active order or an earlier accepted create took it.
    """
    creates = one_per_seq(commands, "create")
    checked = creates.withColumn("_err", validation_error(F.col("table_number"), F.col("waiter_id"), F.col("items")))
    checked = _exists(checked, "order_id", orders, "_known_order")
    checked = _exists(checked, "waiter_id", waiters, "_known_waiter")
    checked = _exists(checked, "session_id", sessions, "_known_session")
    key_broken = (F.col("_known_order") | ~fits_total(items_amount(F.col("items")))
                  | (F.col("waiter_id").isNotNull() & ~F.col("_known_waiter"))
                  | (F.col("session_id").isNotNull() & ~F.col("_known_session")))
    checked = checked.withColumn("_err", F.when(F.col("_err").isNotNull(), F.col("_err"))
                                 .when(key_broken, F.lit(CONSTRAINT)))
    passed = checked.where(F.col("_err").isNull())
    taken, in_time = admit_once_per_id(passed.select("seq", "order_id", "table_number"),
                                       lambda asking: first_free_per_table(asking, orders).where("accepted").select("seq"))
    accepted = passed.join(taken, "seq", "left_semi")
    late = passed.join(in_time, "seq", "left_anti")
    dup = late.select("seq", F.lit(CONSTRAINT).alias("error"))
    busy = passed.join(taken, "seq", "left_anti").join(late, "seq", "left_anti").select(
        "seq", F.lit("table_busy").alias("error"))
    rejects = checked.where(F.col("_err").isNotNull()).select("seq", F.col("_err").alias("error")) \
        .unionByName(dup).unionByName(busy)
    new_orders = accepted.select(
        F.col("order_id").alias("id"), "table_number", "waiter_id", F.lit("active").alias("status"),
        items_amount(F.col("items")).try_cast("decimal(10,2)").alias("total_amount"), F.col("ts").alias("created_at"),
        F.lit(None).cast("timestamp_ntz").alias("paid_at"), "session_id")
    return OrderChange(
        orders=orders.select(*ORDER_COLUMNS).unionByName(new_orders),
        items=items.select(*ITEM_COLUMNS).unionByName(_new_lines(accepted)),
        cancellations=cancellations if cancellations is not None else _no_cancellations(orders),
        rejects=rejects)


def add_items(commands: DataFrame, orders: DataFrame, items: DataFrame,
              cancellations: DataFrame | None = None) -> OrderChange:
    """Append lines to existing orders and raise their totals; status is untouched.

    Refused ``not_found`` for an unknown order, ``constraint`` for null or empty
    items or an item with a null name, quantity or price.
    """
    adds = _exists(one_per_seq(commands, "add_items"), "order_id", orders, "_known")
    bad = (F.col("items").isNull() | (F.size("items") == 0)
           | F.exists("items", lambda i: i["name"].isNull() | i["quantity"].isNull() | i["price"].isNull()))
    adds = adds.withColumn("error", F.when(~F.col("_known"), F.lit(NOT_FOUND)).when(bad, F.lit(CONSTRAINT)))
    applied = adds.where(F.col("error").isNull())
    deltas = applied.select("order_id", items_amount(F.col("items")).alias("_delta"))
    return OrderChange(
        orders=_bump_totals(orders, deltas),
        items=items.select(*ITEM_COLUMNS).unionByName(_new_lines(applied)),
        cancellations=cancellations if cancellations is not None else _no_cancellations(orders),
        rejects=_rejects(adds))


def cancel_orders(commands: DataFrame, orders: DataFrame, items: DataFrame,
                  cancellations: DataFrame) -> OrderChange:
    """Cancel whole orders and all their lines; log one ``full_order`` row each.

    The stored total stays. Refused ``not_found`` (unknown order) or
    ``constraint`` (null reason).
    """
    cmds = _exists(one_per_seq(commands, "cancel_order"), "order_id", orders, "_known")
    cmds = cmds.withColumn("error", F.when(~F.col("_known"), F.lit(NOT_FOUND))
                           .when(F.col("reason").isNull(), F.lit(CONSTRAINT)))
    applied = cmds.where(F.col("error").isNull())
    named = applied.select("order_id").distinct()
    hit = named.select(F.col("order_id").alias("_hit"))
    lines = items.join(hit, items["order_id"] == hit["_hit"], "left")
    lines = lines.select(*[F.when(F.col("_hit").isNotNull(), F.lit("cancelled")).otherwise(F.col("status")).alias(c)
                           if c == "status" else F.col(c) for c in ITEM_COLUMNS])
    log = applied.select(F.col("seq").alias("id"), "order_id", F.lit(None).cast("bigint").alias("item_id"), "reason",
                         F.col("waiter_id").alias("canceled_by"), F.col("ts").alias("canceled_at"),
                         F.lit("full_order").alias("type"))
    return OrderChange(orders=_set_status(orders, named, "cancelled"), items=lines,
                       cancellations=cancellations.select(*CANCEL_COLUMNS).unionByName(log),
                       rejects=_rejects(cmds))


def cancel_items(commands: DataFrame, orders: DataFrame, items: DataFrame,
                 cancellations: DataFrame) -> OrderChange:
    """Cancel single lines; each applied request subtracts the line's amount once.

    The line's own order is used. An already-cancelled line is subtracted again,
    so totals can go negative; a null total stays null; status never changes.
    """
    cmds = one_per_seq(commands, "cancel_item")
    lines = distinct_lines(items).select(F.col("id").alias("_line"), F.col("order_id").alias("_line_order"),
                                         (F.col("price") * F.col("quantity")).alias("_amount"))
    joined = cmds.join(lines, cmds["item_id"] == lines["_line"], "left")
    joined = joined.withColumn("error", F.when(F.col("_line").isNull(), F.lit(NOT_FOUND))
                               .when(F.col("reason").isNull(), F.lit(CONSTRAINT)))
    applied = joined.where(F.col("error").isNull())
    deltas = applied.select(F.col("_line_order").alias("order_id"), (-F.col("_amount")).alias("_delta"))
    hit = applied.select(F.col("item_id").alias("_hit")).distinct()
    new_lines = items.join(hit, items["id"] == hit["_hit"], "left").select(
        *[F.when(F.col("_hit").isNotNull(), F.lit("cancelled")).otherwise(F.col("status")).alias(c)
          if c == "status" else F.col(c) for c in ITEM_COLUMNS])
    log = applied.select(F.col("seq").alias("id"), F.col("_line_order").alias("order_id"), "item_id", "reason",
                         F.col("waiter_id").alias("canceled_by"), F.col("ts").alias("canceled_at"),
                         F.lit("item").alias("type"))
    return OrderChange(orders=_bump_totals(orders, deltas), items=new_lines,
                       cancellations=cancellations.select(*CANCEL_COLUMNS).unionByName(log),
                       rejects=_rejects(joined))


def _status_change(commands: DataFrame, orders: DataFrame, op: str) -> tuple[DataFrame, DataFrame]:
    cmds = _exists(one_per_seq(commands, op), "order_id", orders, "_known")
    cmds = cmds.withColumn("error", F.when(~F.col("_known"), F.lit(NOT_FOUND)))
    return cmds.where(F.col("error").isNull()), _rejects(cmds)


def mark_ready(commands: DataFrame, orders: DataFrame) -> TableChange:
    """Orders named by a ``ready`` request become 'ready', whatever their status."""
    applied, rejects = _status_change(commands, orders, "ready")
    return TableChange(_set_status(orders, applied.select("order_id").distinct(), "ready"), rejects)


def mark_paid(commands: DataFrame, orders: DataFrame) -> TableChange:
    """Orders named by a ``pay`` request become 'paid' with ``paid_at`` of the highest seq."""
    applied, rejects = _status_change(commands, orders, "pay")
    last = applied.groupBy("order_id").agg(F.max_by("ts", "seq").alias("_ts"))
    return TableChange(_set_status(orders, last, "paid", F.col("_ts")), rejects)


def delete_orders(commands: DataFrame, orders: DataFrame, items: DataFrame,
                  cancellations: DataFrame) -> OrderChange:
    """Remove orders with their lines and the cancellations of either."""
    applied, rejects = _status_change(commands, orders, "delete")
    gone = applied.select(F.col("order_id").alias("id")).distinct()
    kept_orders = orders.join(gone, "id", "left_anti")
    gone_lines = items.join(gone.select(F.col("id").alias("order_id")), "order_id", "left_semi").select("id")
    kept_items = items.join(gone.select(F.col("id").alias("order_id")), "order_id", "left_anti")
    kept_cancels = (cancellations.join(gone.select(F.col("id").alias("order_id")), "order_id", "left_anti")
                    .join(gone_lines.select(F.col("id").alias("item_id")), "item_id", "left_anti"))
    return OrderChange(kept_orders, kept_items, kept_cancels.select(*CANCEL_COLUMNS), rejects)


# ---------------------------------------------------------------------------
# Sessions.

def upsert_sessions(logins: DataFrame, sessions: DataFrame, waiters: DataFrame) -> TableChange:
    """One session per waiter and day; a repeat login restamps ``started_at``.

    Per (waiter, day) the login with the highest seq gives ``started_at`` and a
    new row takes the ``session_id`` of the lowest-seq login. Existing rows of
    the pair -- even repeated ones -- keep their id and date.
    """
    rows = _exists(logins.dropDuplicates(["seq"]).where(F.col("waiter_id").isNotNull()),
                   "waiter_id", waiters, "_known")
    rows = rows.withColumn("error", F.when(~F.col("_known"), F.lit(CONSTRAINT)))
    ok = rows.where(F.col("error").isNull()).withColumn("date", F.to_date("ts"))
    per_day = ok.groupBy("waiter_id", "date").agg(F.max_by("ts", "seq").alias("_start"),
                                                  F.min_by("session_id", "seq").alias("_new_id"))
    updated = sessions.join(per_day, ["waiter_id", "date"], "left").select(
        "id", "waiter_id", "date", F.coalesce("_start", "started_at").alias("started_at"))
    fresh = per_day.join(sessions.where(F.col("waiter_id").isNotNull()).select("waiter_id", "date"),
                         ["waiter_id", "date"], "left_anti")
    added = fresh.select(F.col("_new_id").alias("id"), "waiter_id", "date", F.col("_start").alias("started_at"))
    return TableChange(updated.select(*SESSION_COLUMNS).unionByName(added), _rejects(rows))


# ---------------------------------------------------------------------------
# Menu and staff, one kind of change per job.

def add_menu_items(changes: DataFrame, menu: DataFrame) -> TableChange:
    """Append dishes (always available); the first valid add of a new id wins."""
    adds = _exists(one_per_seq(changes, "add"), "id", menu, "_known")
    valid = F.col("name").isNotNull() & F.col("price").isNotNull() & ~F.col("_known")
    adds = with_key_minimum(adds, "id", F.when(valid, F.col("seq")), "_first")
    adds = adds.withColumn("error", F.when(~valid | (F.col("seq") != F.col("_first")), F.lit(CONSTRAINT)))
    new = adds.where(F.col("error").isNull()).select("id", "name", "price", "category",
                                                     F.lit(True).alias("available"))
    return TableChange(menu.select(*MENU_COLUMNS).unionByName(new), _rejects(adds))


def update_menu_items(changes: DataFrame, menu: DataFrame) -> TableChange:
    """Replace name, price, category and availability by id (null availability -> true).

    The accepted update with the highest seq wins; updates never insert.
    """
    ups = _exists(one_per_seq(changes, "update"), "id", menu, "_known")
    ups = ups.withColumn("error", F.when(~F.col("_known"), F.lit(NOT_FOUND))
                         .when(F.col("name").isNull() | F.col("price").isNull(), F.lit(CONSTRAINT)))
    last = ups.where(F.col("error").isNull()).groupBy("id").agg(
        F.max_by(F.struct("name", "price", "category", "available"), "seq").alias("_u"))
    joined = menu.join(last, "id", "left")
    has = F.col("_u").isNotNull()
    table = joined.select(
        "id",
        F.when(has, F.col("_u.name")).otherwise(F.col("name")).alias("name"),
        F.when(has, F.col("_u.price")).otherwise(F.col("price")).alias("price"),
        F.when(has, F.col("_u.category")).otherwise(F.col("category")).alias("category"),
        F.when(has, F.coalesce(F.col("_u.available"), F.lit(True))).otherwise(F.col("available")).alias("available"))
    return TableChange(table, _rejects(ups))


def delete_menu_items(changes: DataFrame, menu: DataFrame) -> TableChange:
    """Remove dishes by id; order lines keep their copied names and prices."""
    dels = _exists(one_per_seq(changes, "delete"), "id", menu, "_known")
    dels = dels.withColumn("error", F.when(~F.col("_known"), F.lit(NOT_FOUND)))
    gone = dels.where(F.col("error").isNull()).select("id").distinct()
    return TableChange(menu.join(gone, "id", "left_anti").select(*MENU_COLUMNS), _rejects(dels))


def add_waiters(changes: DataFrame, waiters: DataFrame) -> TableChange:
    """Append staff (name as given, ``created_at`` = ts); the first valid add of a new id wins."""
    adds = _exists(one_per_seq(changes, "add"), "id", waiters, "_known")
    valid = F.col("name").isNotNull() & ~F.col("_known")
    adds = with_key_minimum(adds, "id", F.when(valid, F.col("seq")), "_first")
    adds = adds.withColumn("error", F.when(~valid | (F.col("seq") != F.col("_first")), F.lit(CONSTRAINT)))
    new = adds.where(F.col("error").isNull()).select("id", "name", F.col("ts").alias("created_at"))
    return TableChange(waiters.select(*WAITER_COLUMNS).unionByName(new), _rejects(adds))


def staff_references(sessions: DataFrame, orders: DataFrame, items: DataFrame,
                     cancellations: DataFrame) -> DataFrame:
    """Every waiter id that a session, order, line or cancellation refers to."""
    refs = [sessions.select(F.col("waiter_id").alias("_ref")), orders.select(F.col("waiter_id").alias("_ref")),
            items.select(F.col("added_by").alias("_ref")), cancellations.select(F.col("canceled_by").alias("_ref"))]
    union = refs[0]
    for r in refs[1:]:
        union = union.unionByName(r)
    return union.where(F.col("_ref").isNotNull()).distinct()


def delete_waiters(changes: DataFrame, waiters: DataFrame, sessions: DataFrame, orders: DataFrame,
                   items: DataFrame, cancellations: DataFrame) -> TableChange:
    """Remove staff unless a session, order, line or cancellation still refers to them."""
    dels = _exists(one_per_seq(changes, "delete"), "id", waiters, "_known")
    refs = staff_references(sessions, orders, items, cancellations).withColumn("_referenced", F.lit(True))
    dels = dels.join(refs, dels["id"] == refs["_ref"], "left").drop("_ref")
    dels = dels.withColumn("error", F.when(~F.col("_known"), F.lit(NOT_FOUND))
                           .when(F.col("_referenced").isNotNull(), F.lit("referenced")))
    gone = dels.where(F.col("error").isNull()).select("id").distinct()
    return TableChange(waiters.join(gone, "id", "left_anti").select(*WAITER_COLUMNS), _rejects(dels))


# ---------------------------------------------------------------------------
# Whole edit logs applied in order.

def _existence_before(log: DataFrame, initial: DataFrame, sets: Column, resets: Column) -> DataFrame:
    """For each change, whether its id exists just before it.

    A change that can only succeed on a missing row (an add) leaves the row
    present whether or not it applied, and one that can only succeed on a
    present row (a delete) leaves it absent. So the state before a change is
    the kind of the last such change before it, or the initial table: a
    two-level "last value before" scan per id.
    """
    kind = F.when(sets, F.lit(True)).when(resets, F.lit(False))
    marked = last_value_before(log.withColumn("_kind", kind), "id", "_kind", "_last")
    marked = _exists(marked, "id", initial, "_initial")
    return marked.withColumn("_exists", F.coalesce(F.col("_last"), F.col("_initial"))).drop("_kind", "_last")


def _final_rows(initial: DataFrame, applied: DataFrame, value_cols: list[str], columns: list[str]) -> DataFrame:
    """Rows present at the end: the latest applied value-setting change, else the initial row.

    ``applied`` holds applied changes with ``seq, id, _op`` and the value columns;
    deletes carry null values.
    """
    last = applied.groupBy("id").agg(
        F.max_by(F.struct(F.col("_op"), *[F.col(c) for c in value_cols]), "seq").alias("_last"),
        F.max_by(F.when(F.col("_op") != "delete", F.struct(*[F.col(c) for c in value_cols])),
                 F.when(F.col("_op") != "delete", F.col("seq"))).alias("_value"))
    keep_initial = initial.join(last.where(F.col("_last._op") == "delete").select("id"), "id", "left_anti")
    keep_initial = keep_initial.join(last.where(F.col("_value").isNotNull()).select("id"), "id", "left_anti")
    changed = last.where((F.col("_last._op") != "delete") & F.col("_value").isNotNull()).select(
        "id", *[F.col(f"_value.{c}").alias(c) for c in value_cols])
    return keep_initial.select(*columns).unionByName(changed.select(*columns))


def apply_menu_changes(changes: DataFrame, menu: DataFrame) -> TableChange:
    """The menu after applying the whole edit log in seq order, with one
    ``menu_updated`` event per applied change."""
    log = changes.dropDuplicates(["seq"])
    valid_add = (F.col("op") == "add") & F.col("name").isNotNull() & F.col("price").isNotNull()
    marked = _existence_before(log, menu, valid_add, F.col("op") == "delete")
    op = F.col("op")
    error = (F.when(~op.isin("add", "update", "delete") | op.isNull(), F.lit(UNKNOWN_OP))
             .when((op == "add") & (~valid_add | F.col("_exists")), F.lit(CONSTRAINT))
             .when(op.isin("update", "delete") & ~F.col("_exists"), F.lit(NOT_FOUND))
             .when((op == "update") & (F.col("name").isNull() | F.col("price").isNull()), F.lit(CONSTRAINT)))
    marked = marked.withColumn("error", error)
    applied = marked.where(F.col("error").isNull()).select(
        "seq", "id", F.col("op").alias("_op"), "name", "price", "category",
        F.when(op == "add", F.lit(True)).when(op == "update", F.coalesce(F.col("available"), F.lit(True)))
        .alias("available"))
    table = _final_rows(menu, applied, ["name", "price", "category", "available"], MENU_COLUMNS)
    events = marked.where(F.col("error").isNull()).select(
        F.lit("menu").alias("source"), "seq", F.lit("menu_updated").alias("type"))
    return TableChange(table, _rejects(marked), events)


def apply_staff_changes(changes: DataFrame, waiters: DataFrame, sessions: DataFrame, orders: DataFrame,
                        items: DataFrame, cancellations: DataFrame) -> TableChange:
    """The staff after applying the whole edit log in seq order, with
    ``waiter_added`` / ``waiter_deleted`` events for applied changes.

    A delete of a referenced waiter is refused and leaves the row in place.
    """
    log = changes.dropDuplicates(["seq"])
    refs = staff_references(sessions, orders, items, cancellations).withColumn("_referenced", F.lit(True))
    log = log.join(refs, log["id"] == refs["_ref"], "left").drop("_ref")
    log = log.withColumn("_referenced", F.coalesce("_referenced", F.lit(False)))
    valid_add = (F.col("op") == "add") & F.col("name").isNotNull()
    marked = _existence_before(log, waiters, valid_add, (F.col("op") == "delete") & ~F.col("_referenced"))
    op = F.col("op")
    error = (F.when(~op.isin("add", "delete") | op.isNull(), F.lit(UNKNOWN_OP))
             .when((op == "add") & (~valid_add | F.col("_exists")), F.lit(CONSTRAINT))
             .when((op == "delete") & ~F.col("_exists"), F.lit(NOT_FOUND))
             .when((op == "delete") & F.col("_referenced"), F.lit("referenced")))
    marked = marked.withColumn("error", error)
    applied = marked.where(F.col("error").isNull()).select(
        "seq", "id", F.col("op").alias("_op"), "name", F.col("ts").alias("created_at"))
    table = _final_rows(waiters, applied, ["name", "created_at"], WAITER_COLUMNS)
    events = marked.where(F.col("error").isNull()).select(
        F.lit("staff").alias("source"), "seq",
        F.when(op == "add", F.lit("waiter_added")).otherwise(F.lit("waiter_deleted")).alias("type"))
    return TableChange(table, _rejects(marked), events)
