"""Replay of a mixed order-command log, one command at a time in ``seq`` order.

The order system handles requests one by one: a create is admitted only when
its table holds no ``active`` order at that moment, and every other request
needs its order (or line) to exist at that moment. This module computes the
same final tables as that sequential loop, but as Spark jobs over the whole log:

* Everything except admission is declarative. An order's active time ends at
  the first ready, pay, reasoned cancel or delete after its create; a request
  applies when its order exists at its ``seq``; status is the last applied
  status, the total is base + additions - cancelled line amounts.
* Admission is the one truly sequential rule. For each admissible create ``c``,
  ``next(c)`` is the first admissible create on the same table after ``c``'s
  order stops being active. The admitted creates are exactly the path that
  starts at each table's first create and follows ``next``. The path is found
  by pointer doubling: level k maps a create to its 2^k-th successor (one join
  per level), then marks spread from the heads down the levels. That is
  O(log n) joins keyed by the unique ``seq``, so even a table that receives a
  third of all requests is spread over every task. Each level is checkpointed
  to keep the plan small.

The replay can start from an existing state (orders, lines, cancellations and
the ids ever created), which is how the streaming jobs apply one micro-batch
after another.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinerlake import schemas
from dinerlake.operators.commands import (
    CONSTRAINT, NOT_FOUND, UNKNOWN_OP, admit_once_per_id, fits_total, items_amount, validation_error,
)
from dinerlake.operators.shaping import broadcast_if_small
from dinerlake.session import cut_lineage

ORDER_OPS = ("create", "add_items", "cancel_item", "cancel_order", "ready", "pay", "delete")
# Status that each status-setting request leaves behind.
STATUS_OF = {"create": "active", "ready": "ready", "pay": "paid", "cancel_order": "cancelled"}
# Change event emitted per applied request.
EVENT_OF = {"create": "new_order", "add_items": "order_updated", "cancel_order": "order_cancelled",
            "cancel_item": "item_cancelled", "ready": "order_ready", "pay": "order_paid",
            "delete": "order_deleted"}
# Position of rows that exist before the log starts.
BEFORE_LOG = -(1 << 62)

ORDER_COLUMNS = schemas.ORDER_COLUMNS
ITEM_COLUMNS = [f.name for f in schemas.ORDER_ITEMS.fields]
CANCEL_COLUMNS = [f.name for f in schemas.CANCELLATIONS.fields]


@dataclass
class ReplayState:
    """Tables a log is applied to; all empty for a replay from scratch."""

    orders: DataFrame
    items: DataFrame
    cancellations: DataFrame
    created_ids: DataFrame  # column ``order_id``: every id ever created, deleted ones too

    @staticmethod
    def empty(spark) -> "ReplayState":
        return ReplayState(
            spark.createDataFrame([], schemas.ORDERS),
            spark.createDataFrame([], schemas.ORDER_ITEMS),
            spark.createDataFrame([], schemas.CANCELLATIONS),
            spark.createDataFrame([], "order_id bigint"),
        )


@dataclass
class ReplayResult:
    orders: DataFrame
    items: DataFrame
    cancellations: DataFrame
    rejects: DataFrame  # seq, error
    decisions: DataFrame  # seq, op, order_id, table_number, error: one row per distinct command
    events: DataFrame  # seq, type, order_id, table_number
    created_ids: DataFrame
    starts: DataFrame  # every order as the log found or created it
    steps: DataFrame  # seq, type, order_id and what the event did: status, paid_at, amount
    line_lives: DataFrame  # every line with the seq that brought it (_born) and cancelled it (_cancelled)

    def state(self) -> ReplayState:
        return ReplayState(self.orders, self.items, self.cancellations, self.created_ids)


def _status_value(op: Column) -> Column:
    expr = F.lit(None).cast("string")
    for name, status in STATUS_OF.items():
        expr = F.when(op == name, F.lit(status)).otherwise(expr)
    return expr


def _event_type(op: Column) -> Column:
    expr = F.lit(None).cast("string")
    for name, event in EVENT_OF.items():
        expr = F.when(op == name, F.lit(event)).otherwise(expr)
    return expr


# Sequence numbers per block of the first as-of level; bounds a window partition's rows.
SEQ_BLOCK = 1 << 16


def _first_after(probes: DataFrame, targets: DataFrame, seq_block: int = SEQ_BLOCK) -> DataFrame:
    """For each probe ``(node, table_number, at)`` the smallest target ``seq`` on the
    same table that is greater than ``at`` (``nxt``; null when none or ``at`` null).

    Two levels, so that a busy table is never one window partition: inside each
    (table, seq block) a running minimum over the positions after a probe finds
    a target in the probe's own block; otherwise the answer is the smallest
    target of the nearest later block, found by a running minimum over the far
    smaller per-block summary.
    """
    merged = (probes.select("node", "table_number", F.col("at").alias("_pos"), F.lit(None).cast("bigint").alias("_t"))
              .where(F.col("_pos").isNotNull())
              .unionByName(targets.select(F.lit(None).cast("bigint").alias("node"), "table_number",
                                          F.col("seq").alias("_pos"), F.col("seq").alias("_t"))))
    merged = merged.withColumn("_block", F.floor(F.col("_pos") / F.lit(seq_block)))
    later_in_block = (Window.partitionBy("table_number", "_block").orderBy(F.desc("_pos"))
                      .rowsBetween(Window.unboundedPreceding, -1))
    local = merged.withColumn("_local", F.min("_t").over(later_in_block)).where(F.col("node").isNotNull())
    blocks = merged.groupBy("table_number", "_block").agg(F.min("_t").alias("_block_min"))
    later_blocks = Window.partitionBy("table_number").orderBy(F.desc("_block")).rowsBetween(
        Window.unboundedPreceding, -1)
    onward = blocks.withColumn("_later", F.min("_block_min").over(later_blocks)).select(
        "table_number", "_block", "_later")
    return local.join(onward, ["table_number", "_block"], "left").select(
        "node", F.coalesce("_local", "_later").alias("nxt"))


def admitted_creates(candidates: DataFrame, blocked_until: DataFrame | None = None) -> DataFrame:
    """The creates that the sequential loop admits.

    ``candidates``: ``seq, table_number, end`` for every create that passed its
    other checks, ``end`` being the seq at which its order stops being active
    (null: never). ``blocked_until``: ``table_number, end`` for tables that
    already hold an active order when the log starts (null end: never freed);
    None when no table does. Returns the admitted ``seq`` values.
    """
    nodes = candidates.select(F.col("seq").alias("node"), "table_number", F.col("end").alias("at"))
    succ = _first_after(nodes, candidates.select("seq", "table_number")).where(F.col("nxt").isNotNull())
    succ = cut_lineage(succ)
    # Heads: the first candidate of a free table, or the first one after a
    # blocked table frees up.
    firsts = candidates.groupBy("table_number").agg(F.min("seq").alias("_first"))
    if blocked_until is None:
        heads = firsts.select(F.col("_first").alias("node"))
    else:
        blocks = blocked_until.groupBy("table_number").agg(
            F.max("end").alias("_end"), F.count_if(F.col("end").isNull()).alias("_never"))
        free_heads = firsts.join(blocks, "table_number", "left_anti").select(F.col("_first").alias("node"))
        # Probes for blocked tables get negative node ids, apart from every seq.
        blocked = blocks.where(F.col("_never") == 0).select(
            (F.lit(-(1 << 40)) - F.col("table_number").cast("bigint")).alias("node"), "table_number",
            F.col("_end").alias("at"))
        after_block = _first_after(blocked, candidates.select("seq", "table_number")).where(
            F.col("nxt").isNotNull())
        heads = free_heads.unionByName(after_block.select(F.col("nxt").alias("node"))).distinct()
    # Jump tables: level k maps a node to its 2^k-th successor.
    levels = [succ]
    while True:
        a, b = levels[-1].alias("a"), levels[-1].alias("b")
        jump = a.join(b, F.col("a.nxt") == F.col("b.node")).select(F.col("a.node"), F.col("b.nxt"))
        jump = cut_lineage(jump)
        if jump.isEmpty():
            break
        levels.append(jump)
    # Marks spread from the heads, widest jumps first, covering offsets 0 .. 2^(K+1)-1.
    marked = heads
    for level in reversed(levels):
        reached = marked.join(level, "node").select(F.col("nxt").alias("node"))
        marked = cut_lineage(marked.unionByName(reached).distinct())
    return marked.select(F.col("node").alias("seq"))


def replay_order_commands(commands: DataFrame, state: ReplayState | None = None,
                          parents: tuple[DataFrame, DataFrame] | None = None) -> ReplayResult:
    """Apply a command log in ``seq`` order to ``state`` (default: empty tables).

    With ``parents``, the staff and session tables, a create that names a waiter
    or a session they don't hold is refused as ``constraint``.
    """
    spark = commands.sparkSession
    state = state or ReplayState.empty(spark)
    # What several outputs read is stored, not cached: a cached table keeps a task for each shuffle partition, however
    # small, and every task tells the driver of all steps of its plan.
    cmds = cut_lineage(commands.dropDuplicates(["seq"]))
    op = F.col("op")

    # --- creates: validation, id reuse -------------------------------------------
    creates = cmds.where(op == "create").withColumn(
        "_err", validation_error(F.col("table_number"), F.col("waiter_id"), F.col("items")))
    known_ids = broadcast_if_small(state.created_ids.select(F.col("order_id").alias("_cid")).distinct(),
                                   probe=state.created_ids)
    creates = creates.join(known_ids, creates["order_id"] == known_ids["_cid"], "left")
    creates = creates.withColumn("_err", F.when(F.col("_err").isNotNull(), F.col("_err")).when(
        F.col("_cid").isNotNull() | ~fits_total(items_amount(F.col("items"))), F.lit(CONSTRAINT))).drop("_cid")
    if parents:
        for column, table in zip(("waiter_id", "session_id"), parents):
            known = broadcast_if_small(table.select(F.col("id").alias("_parent")).distinct(), probe=table)
            creates = creates.join(known, F.col(column) == F.col("_parent"), "left").withColumn("_err", F.coalesce(
                "_err", F.when(F.col(column).isNotNull() & F.col("_parent").isNull(), F.lit(CONSTRAINT)))).drop("_parent")
    creates = cut_lineage(creates)
    candidates = creates.where(F.col("_err").isNull())

    # --- when does each order stop being active? ---------------------------------
    enders = cmds.where(op.isin("ready", "pay", "delete") | ((op == "cancel_order") & F.col("reason").isNotNull()))
    enders = enders.select(F.col("order_id").alias("_eo"), F.col("seq").alias("_es"))
    ends = (candidates.select("seq", "order_id", "table_number")
            .join(enders, (F.col("order_id") == F.col("_eo")) & (F.col("_es") > F.col("seq")), "left")
            .groupBy("seq", "table_number").agg(F.min("_es").alias("end")))
    initial_active = state.orders.where(F.col("status") == "active").select("id", "table_number")
    blocked_until = None
    if not initial_active.isEmpty():
        initial_ends = (initial_active.join(enders, initial_active["id"] == enders["_eo"], "left")
                        .groupBy("id", "table_number").agg(F.min("_es").alias("end")))
        blocked_until = initial_ends.select("table_number", "end")
    ends = cut_lineage(ends)
    admitted, in_time = admit_once_per_id(
        candidates.select("seq", "order_id"),
        lambda asking: admitted_creates(ends.join(asking.select("seq"), "seq", "left_semi"), blocked_until))
    accepted = cut_lineage(candidates.join(admitted, "seq", "left_semi"))
    refused = candidates.join(admitted, "seq", "left_anti").join(in_time.select("seq", F.lit(True).alias("_asked")), "seq", "left")
    busy = refused.select("seq", F.when(F.col("_asked"), F.lit("table_busy")).otherwise(F.lit(CONSTRAINT)).alias("error"))

    # --- every order's lifetime: born, deleted ------------------------------------
    born = (state.orders.select(F.col("id").alias("order_id"), F.lit(BEFORE_LOG).alias("_born"), "table_number")
            .unionByName(accepted.select("order_id", F.col("seq").alias("_born"), "table_number")))
    deletes = cmds.where(op == "delete").select(F.col("order_id").alias("_do"), F.col("seq").alias("_ds"))
    lives = (born.join(deletes, (F.col("order_id") == F.col("_do")) & (F.col("_ds") > F.col("_born")), "left")
             .groupBy("order_id", "_born", "table_number").agg(F.min("_ds").alias("_died")))
    lives = cut_lineage(lives)

    # --- requests on existing orders ----------------------------------------------
    others = cmds.where(op.isin(*[o for o in ORDER_OPS if o not in ("create", "cancel_item")]))
    life = lives.select(F.col("order_id").alias("_lo"), "_born", "_died", F.col("table_number").alias("_table"))
    others = others.join(life, (F.col("order_id") == F.col("_lo")) & (F.col("_born") < F.col("seq"))
                         & (F.col("_died").isNull() | (F.col("seq") <= F.col("_died"))), "left")
    bad_items = (~fits_total(items_amount(F.col("items"))) | F.col("items").isNull() | (F.size("items") == 0)
                 | F.exists("items", lambda i: i["name"].isNull() | i["quantity"].isNull() | i["price"].isNull()))
    others = others.withColumn("error", F.when(F.col("_lo").isNull(), F.lit(NOT_FOUND))
                               .when((op == "add_items") & bad_items, F.lit(CONSTRAINT))
                               .when((op == "cancel_order") & F.col("reason").isNull(), F.lit(CONSTRAINT)))
    others = cut_lineage(others)
    applied = others.where(F.col("error").isNull())

    # --- lines: their birth and order ---------------------------------------------
    def new_lines(df: DataFrame) -> DataFrame:
        x = df.select("seq", "order_id", "ts", "waiter_id", F.explode("items").alias("i"))
        return x.select(F.col("i.id").alias("id"), "order_id", F.col("i.name").alias("item_name"),
                        F.col("i.quantity").alias("quantity"), F.col("i.price").alias("price"),
                        F.lit("active").alias("status"), F.col("ts").alias("added_at"),
                        F.col("waiter_id").alias("added_by"), F.col("seq").alias("_born"))

    old_lines = state.items.dropDuplicates(["order_id", "id"]).withColumn("_born", F.lit(BEFORE_LOG))
    lines = (old_lines.select(*ITEM_COLUMNS, "_born")
             .unionByName(new_lines(accepted))
             .unionByName(new_lines(applied.where(op == "add_items"))))
    lines = lines.join(lives.select(F.col("order_id").alias("_lo"), "_died"), F.col("order_id") == F.col("_lo"),
                       "left").drop("_lo")
    lines = cut_lineage(lines)

    # --- line cancellations ------------------------------------------------------
    cancel_items = cmds.where(op == "cancel_item")
    line_keys = lines.select(F.col("id").alias("_lid"), F.col("order_id").alias("_line_order"),
                             F.col("_born").alias("_lborn"), F.col("_died").alias("_ldied"),
                             (F.col("price") * F.col("quantity")).alias("_amount"))
    hits = cancel_items.join(line_keys, (F.col("item_id") == F.col("_lid")) & (F.col("_lborn") < F.col("seq"))
                             & (F.col("_ldied").isNull() | (F.col("seq") < F.col("_ldied"))), "left")
    hits = hits.groupBy("seq").agg(
        *[F.first(c).alias(c) for c in ("op", "order_id", "item_id", "reason", "waiter_id", "ts")],
        F.max_by(F.struct("_lid", "_line_order", "_amount", "_lborn"), "_lborn").alias("_line"))
    hits = hits.withColumn("error", F.when(F.col("_line._lid").isNull(), F.lit(NOT_FOUND))
                           .when(F.col("reason").isNull(), F.lit(CONSTRAINT)))
    hits = cut_lineage(hits)
    item_cancels = hits.where(F.col("error").isNull())

    # --- final orders ------------------------------------------------------------
    alive = lives.where(F.col("_died").isNull()).select("order_id")
    base = (state.orders.select(*ORDER_COLUMNS, F.lit(BEFORE_LOG).alias("_at"))
            .unionByName(accepted.select(
                F.col("order_id").alias("id"), "table_number", "waiter_id", F.lit("active").alias("status"),
                items_amount(F.col("items")).try_cast("decimal(10,2)").alias("total_amount"),
                F.col("ts").alias("created_at"), F.lit(None).cast("timestamp_ntz").alias("paid_at"), "session_id",
                F.col("seq").alias("_at"))))
    starts = base
    base = base.join(alive, base["id"] == alive["order_id"], "left_semi")
    status_changes = applied.where(op.isin("ready", "pay", "cancel_order")).select(
        "order_id", F.col("seq").alias("_at"), _status_value(op).alias("_status"),
        F.when(op == "pay", F.col("ts")).alias("_paid"))
    additions = applied.where(op == "add_items").select("order_id", items_amount(F.col("items")).alias("_delta"))
    removals = item_cancels.select(F.col("_line._line_order").alias("order_id"),
                                   (-F.col("_line._amount")).alias("_delta"))
    per_order = (
        status_changes.select("order_id", "_at", "_status", "_paid", F.lit(None).cast("decimal(31,2)").alias("_delta"))
        .unionByName(additions.select("order_id", F.lit(None).cast("bigint").alias("_at"),
                                      F.lit(None).cast("string").alias("_status"),
                                      F.lit(None).cast("timestamp_ntz").alias("_paid"),
                                      F.col("_delta").cast("decimal(31,2)")))
        .unionByName(removals.select("order_id", F.lit(None).cast("bigint").alias("_at"),
                                     F.lit(None).cast("string").alias("_status"),
                                     F.lit(None).cast("timestamp_ntz").alias("_paid"),
                                     F.col("_delta").cast("decimal(31,2)")))
        .groupBy("order_id").agg(
            F.max_by("_status", F.when(F.col("_status").isNotNull(), F.col("_at"))).alias("_last_status"),
            F.max(F.when(F.col("_status").isNotNull(), F.col("_at"))).alias("_last_at"),
            F.max_by("_paid", F.when(F.col("_paid").isNotNull(), F.col("_at"))).alias("_last_paid"),
            F.sum("_delta").alias("_delta"))
    )
    joined = base.join(per_order, base["id"] == per_order["order_id"], "left")
    total = F.when(F.col("_delta").isNull() | F.col("total_amount").isNull(), F.col("total_amount")).otherwise(
        (F.col("total_amount") + F.col("_delta")).try_cast("decimal(10,2)"))
    orders = joined.select(
        "id", "table_number", "waiter_id",
        F.when(F.col("_last_status").isNotNull(), F.col("_last_status")).otherwise(F.col("status")).alias("status"),
        total.alias("total_amount"), "created_at",
        F.coalesce(F.col("_last_paid"), F.col("paid_at")).alias("paid_at"), "session_id")

    # --- final lines -------------------------------------------------------------
    order_cancels = applied.where(op == "cancel_order").select(F.col("order_id").alias("_co"), F.col("seq").alias("_cs"))
    # A line is known by its id and birth: a given one may have no order.
    cancelled_by_order = (lines.select("id", "order_id", "_born")
                          .join(order_cancels, (F.col("order_id") == F.col("_co")) & (F.col("_cs") > F.col("_born")))
                          .select("id", "_born", "_cs"))
    cancelled_lines = (item_cancels.select(F.col("_line._lid").alias("id"), F.col("_line._lborn").alias("_born"), F.col("seq").alias("_cs"))
                       .unionByName(cancelled_by_order).groupBy("id", "_born").agg(F.min("_cs").alias("_cancelled")))
    line_lives = lines.join(cancelled_lines, ["id", "_born"], "left")
    items = line_lives.where(F.col("_died").isNull()).select(
        *[F.when(F.col("_cancelled").isNotNull(), F.lit("cancelled")).otherwise(F.col("status")).alias("status")
          if c == "status" else F.col(c) for c in ITEM_COLUMNS])

    # --- cancellations -----------------------------------------------------------
    new_cancels = (applied.where(op == "cancel_order").select(
        F.col("seq").alias("id"), "order_id", F.lit(None).cast("bigint").alias("item_id"), "reason",
        F.col("waiter_id").alias("canceled_by"), F.col("ts").alias("canceled_at"), F.lit("full_order").alias("type"))
        .unionByName(item_cancels.select(
            F.col("seq").alias("id"), F.col("_line._line_order").alias("order_id"), "item_id", "reason",
            F.col("waiter_id").alias("canceled_by"), F.col("ts").alias("canceled_at"), F.lit("item").alias("type"))))
    dead_orders = lives.where(F.col("_died").isNotNull()).select(F.col("order_id").alias("_dead"))
    dead_lines = lines.where(F.col("_died").isNotNull()).select(F.col("id").alias("_dead_line"))
    cancellations = (state.cancellations.select(*CANCEL_COLUMNS).unionByName(new_cancels)
                     .join(dead_orders, F.col("order_id") == F.col("_dead"), "left_anti")
                     .join(dead_lines, F.col("item_id") == F.col("_dead_line"), "left_anti"))

    # --- decisions, rejects, events ----------------------------------------------
    unknown = cmds.where(~op.isin(*ORDER_OPS) | op.isNull()).select("seq", F.lit(UNKNOWN_OP).alias("error"))
    rejects = (creates.where(F.col("_err").isNotNull()).select("seq", F.col("_err").alias("error"))
               .unionByName(busy)
               .unionByName(others.where(F.col("error").isNotNull()).select("seq", "error"))
               .unionByName(hits.where(F.col("error").isNotNull()).select("seq", "error"))
               .unionByName(unknown))
    order_tables = lives.select(F.col("order_id").alias("_eo"), F.col("table_number").alias("_et"))
    steps = (accepted.select("seq", "op", "order_id", F.lit(None).cast("timestamp_ntz").alias("paid_at"),
                             F.lit(None).cast("decimal(31,2)").alias("amount"))
             .unionByName(applied.select("seq", "op", "order_id", F.when(op == "pay", F.col("ts")).alias("paid_at"), F.when(
                 op == "add_items", items_amount(F.col("items"))).cast("decimal(31,2)").alias("amount")))
             .unionByName(item_cancels.select("seq", "op", F.col("_line._line_order").alias("order_id"), F.lit(None).cast("timestamp_ntz").alias(
                 "paid_at"), (-F.col("_line._amount")).cast("decimal(31,2)").alias("amount"))))
    steps = steps.select("seq", _event_type(op).alias("type"), "order_id", _status_value(op).alias("status"), "paid_at", "amount")
    events = steps.join(order_tables, F.col("order_id") == F.col("_eo"), "left").select(
        "seq", "type", "order_id", F.col("_et").alias("table_number"))
    decisions = cmds.select("seq", "op", "order_id", "table_number").join(rejects, "seq", "left")
    created_ids = state.created_ids.select("order_id").unionByName(accepted.select("order_id")).distinct()
    return ReplayResult(orders, items, cancellations, rejects, decisions, events, created_ids,
                        starts, steps, line_lives)
