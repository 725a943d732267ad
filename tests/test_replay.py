"""The set-based replay equals a plain one-by-one replay of the same log."""

import datetime as dt
import random
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from dinerlake import schemas
from dinerlake.operators.changes import create_orders
from dinerlake.operators.replay import ReplayState, replay_order_commands
from dinerlake.operators.reports import paid_sales
from dinerlake.plans import stream_jobs
from dinerlake.sources.tables import Snapshot
from tests import sequential
from tests.compare import norm
from tests.conftest import data_dir

ORDER_COLS = schemas.ORDER_COLUMNS
ITEM_COLS = [f.name for f in schemas.ORDER_ITEMS.fields]
CANCEL_COLS = [f.name for f in schemas.CANCELLATIONS.fields]


def _rows(dicts, cols):
    return sorted((tuple(norm(d[c]) for c in cols) for d in dicts), key=repr)


def _spark_rows(df, cols):
    return sorted((tuple(norm(v) for v in r) for r in df.select(*cols).collect()), key=repr)


# The command logs below are made up for the test.
T0 = dt.datetime(2024, 3, 4, 10, 0)


def _cmd(seq, op, order, table=1, items=None, item_id=None, reason="r", waiter=1):
    return dict(seq=seq, ts=T0 + dt.timedelta(minutes=seq), op=op, order_id=order, table_number=table,
                waiter_id=waiter, session_id=None, item_id=item_id, reason=reason, items=items)


def _item(i, q, p):
    return dict(id=i, name=f"dish{i}", quantity=q, price=Decimal(p))


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_replay_and_stream_views_match_sql(spark, scale):
    from dinerlake.plans import stream_jobs
    from dinerlake.plans.report_jobs import render_sql
    from dinerlake.session import DEFAULT_AS_OF
    from tests.compare import assert_same

    root = data_dir(scale)
    assert_same(stream_jobs.replay_order_commands(spark, root), root, stream_jobs.REPLAYED_ORDERS_SQL)
    assert_same(stream_jobs.replay_rejects(spark, root), root, stream_jobs.REPLAY_REJECTS_SQL)
    assert_same(stream_jobs.stream_admission(spark, root), root, stream_jobs.CREATE_DECISIONS_SQL)
    assert_same(stream_jobs.stream_ready_alerts(spark, root), root, stream_jobs.READY_ALERTS_SQL)
    assert_same(stream_jobs.stream_order_changes(spark, root), root, stream_jobs.ORDER_EVENTS_SQL)
    assert_same(stream_jobs.stream_dashboard(spark, root), root, stream_jobs.DAILY_FIGURES_AFTER_LOG_SQL)
    assert_same(stream_jobs.stream_dimensions(spark, root), root, stream_jobs.DIMENSION_EVENTS_SQL)
    assert_same(stream_jobs.stream_route_events(spark, root), root, stream_jobs.ROUTED_EVENTS_SQL)
    assert_same(stream_jobs.stream_order_board(spark, root), root,
                render_sql(stream_jobs.BOARD_AFTER_LOG_SQL, DEFAULT_AS_OF))


def test_oversized_create_is_refused_alone(spark):
    log = [_cmd(1, "create", 1, 1, [_item(11, 100, "99999999.99")]), _cmd(2, "create", 2, 2, [_item(21, 1, "2.00")])]
    result = replay_order_commands(spark.createDataFrame(log, schemas.ORDER_COMMANDS))
    assert [r.id for r in result.orders.collect()] == [2]
    assert [(r.seq, r.error) for r in result.rejects.collect()] == [(1, "constraint")]


def test_create_jobs_accept_an_id_refused_before(spark):
    log = [_cmd(1, "create", 1, 1, [_item(11, 1, "2.00")]), _cmd(2, "create", 2, 1, [_item(21, 1, "2.00")]),
           _cmd(3, "create", 2, 2, [_item(31, 1, "2.00")]), _cmd(4, "create", 2, 3, [_item(41, 1, "2.00")])]
    commands = spark.createDataFrame(log, schemas.ORDER_COMMANDS).withColumn("session_id", F.lit(None).cast("bigint"))
    staff = commands.select(F.col("waiter_id").alias("id")).distinct()
    change = create_orders(commands, spark.createDataFrame([], schemas.ORDERS), spark.createDataFrame([], schemas.ORDER_ITEMS),
                           staff, spark.createDataFrame([], schemas.DAILY_SESSIONS))
    assert sorted((r.id, r.table_number) for r in change.orders.collect()) == [(1, 1), (2, 2)]
    assert sorted((r.seq, r.error) for r in change.rejects.collect()) == [(2, "table_busy"), (4, "constraint")]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_log_applied_to_current_tables(spark, scale, scratch_dir):
    root = data_dir(scale)
    dicts = {name: pq.read_table(f"{root}/{name}.parquet").to_pylist() for name in (
        "order_commands", "dining_orders", "order_items", "cancellations", "waiters", "daily_sessions")}
    want = sequential.replay(
        dicts["order_commands"], (dicts["dining_orders"], dicts["order_items"], dicts["cancellations"]),
        [{r["id"] for r in dicts[name]} for name in ("waiters", "daily_sessions")])
    result = stream_jobs.order_log_applied(spark, root)
    assert _spark_rows(result.orders, ORDER_COLS) == _rows(want["orders"], ORDER_COLS)
    assert _spark_rows(result.items, ITEM_COLS) == _rows(want["items"], ITEM_COLS)
    assert _spark_rows(result.cancellations, CANCEL_COLS) == _rows(want["cancellations"], CANCEL_COLS)
    assert sorted((r.seq, r.error) for r in result.rejects.collect()) == sorted(want["rejects"].items())
    # Cash is what an order came to when it was last paid, sales what it counts for in the end.
    cash = {o["id"]: o["total_amount"] for o in dicts["dining_orders"] if o["status"] == "paid" or o["paid_at"]}
    cash |= {order_id: order["total_amount"] for _, (kind, order_id, order, _) in sorted(want["documents"].items()) if kind == "order_paid"}
    final = {o["id"]: o for o in want["orders"]}
    sales = {i: o["total_amount"] for i, o in final.items() if o["status"] == "paid"}
    differ = {i: (cash.get(i) or 0, sales.get(i) or 0, i not in final, final[i]["status"] if i in final else None)
              for i in cash.keys() | sales.keys() if (cash.get(i) or 0) != (sales.get(i) or 0)}
    assert {r.order_id: (r.cash, r.sales, r.deleted, r.status) for r in stream_jobs.cash_vs_sales(spark, root).collect()} == differ


def test_given_line_without_an_order_is_cancelled(spark):
    line = dict(id=7, order_id=None, item_name="soup", quantity=1, price=Decimal("3.00"), status="active", added_at=T0, added_by=None)
    state = ReplayState.empty(spark)
    state.items = spark.createDataFrame([line], schemas.ORDER_ITEMS)
    result = replay_order_commands(spark.createDataFrame([_cmd(1, "cancel_item", 5, item_id=7)], schemas.ORDER_COMMANDS), state)
    assert [(r.id, r.status) for r in result.items.collect()] == [(7, "cancelled")]


def test_refreshed_sales_equal_a_full_run(spark, scratch_dir):
    root = data_dir("odd")
    given, result = Snapshot(spark, root).dining_orders, stream_jobs.order_log_applied(spark, root)
    old, new = ({r.period: (r.order_count, r.total_sales) for r in paid_sales(orders, "daily").collect()} for orders in (given, result.orders))
    none = (0, Decimal(0))
    want = {day: (*old.get(day, none), *new.get(day, none)) for day in old.keys() | new.keys() if old.get(day) != new.get(day)}
    got = {r.period: (r.old_order_count, r.old_total_sales, r.new_order_count, r.new_total_sales) for r in stream_jobs.refresh_daily_sales(spark, root).collect()}
    assert got == want and want
    stream_jobs.write_refreshed_sales(spark, root, f"{scratch_dir}/sales")
    for grain in ("daily", "weekly", "monthly"):
        assert sorted(spark.read.parquet(f"{scratch_dir}/sales/{grain}").collect()) == sorted(paid_sales(result.orders, grain).collect())


def test_replay_outputs_read_no_cached_tables(spark):
    """A cached table keeps a task, which reports to the driver, for each shuffle partition."""
    result = replay_order_commands(Snapshot(spark, data_dir("sf0.001")).order_commands)
    for rows in (result.orders, result.items, result.cancellations, result.decisions):
        assert "InMemoryTableScan" not in rows._jdf.queryExecution().executedPlan().toString()
