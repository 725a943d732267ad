"""Streams equal their batch twins, across several micro-batches and a restart."""

import datetime as dt
import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dinerlake import schemas
from dinerlake.operators import changes
from dinerlake.operators.replay import replay_order_commands
from dinerlake.plans import stream_jobs
from dinerlake.plans.report_jobs import render_sql
from dinerlake.session import DEFAULT_AS_OF
from dinerlake.sources.tables import Snapshot
from dinerlake.streaming import dimensions, orders
from tests.compare import assert_same, spark_rows
from tests.conftest import data_dir


def _split(path, out_dir, parts):
    """Write a log as ``parts`` files in seq order, oldest modification time first."""
    table = pq.read_table(path).sort_by("seq")
    os.makedirs(out_dir, exist_ok=True)
    step = (table.num_rows + parts - 1) // parts
    files = []
    for k in range(parts):
        f = os.path.join(out_dir, f"part-{k:03d}.parquet")
        pq.write_table(table.slice(k * step, step), f)
        os.utime(f, (1_000_000 + k, 1_000_000 + k))
        files.append(f)
    return files


def _arrive(files, source, order):
    """Put files into the folder that a stream watches, in the given order of arrival."""
    os.makedirs(source, exist_ok=True)
    already = len(os.listdir(source))
    for place, part in enumerate(order, already):
        name = os.path.join(source, f"{place:03d}.parquet")
        pq.write_table(pq.read_table(files[part]), name)
        os.utime(name, (1_000_000 + place, 1_000_000 + place))


def test_dimension_streams_equal_batch(spark, scratch_dir):
    root = data_dir("odd")
    snap = Snapshot(spark, root)
    for kind, table in (("menu", "menu_changes"), ("staff", "staff_changes")):
        source = os.path.join(scratch_dir, kind)
        _split(f"{root}/{table}.parquet", source, 2)
        out = os.path.join(scratch_dir, f"{kind}-out")
        refs = (snap.daily_sessions, snap.dining_orders, snap.order_items, snap.cancellations)
        initial = snap.menu_items if kind == "menu" else snap.waiters
        dimensions.run_dimension_log(spark, kind, source, out, initial, refs, files_per_batch=1).awaitTermination()
        if kind == "menu":
            want = changes.apply_menu_changes(snap.menu_changes, snap.menu_items)
        else:
            want = changes.apply_staff_changes(snap.staff_changes, snap.waiters, *refs)
        assert spark_rows(orders.appended(spark, out, "events")) == spark_rows(want.events)
        last = max(int(d) for d in os.listdir(os.path.join(out, "state")) if d.isdigit())
        assert spark_rows(spark.read.parquet(f"{out}/state/{last}")) == spark_rows(want.table)


def test_stream_jobs_run_on_a_snapshot(spark):
    root = data_dir("odd")
    admission = stream_jobs.stream_admission(spark, root)
    assert admission.columns == ["seq", "order_id", "table_number", "error"]
    creates = spark.read.schema(schemas.ORDER_COMMANDS).parquet(f"{root}/order_commands.parquet") \
        .where(F.col("op") == "create").select("seq").distinct().count()
    assert admission.count() == creates
    routed = stream_jobs.stream_route_events(spark, root)
    assert set(r.view for r in routed.select("view").distinct().collect()) <= {
        "waiter", "kitchen", "manager", "manager_menu", "manager_staff"}
    assert stream_jobs.stream_dimensions(spark, root).count() > 0


def test_order_intake_matches_sql_and_reruns_add_nothing(spark, scratch_dir):
    from tests.compare import assert_same

    for scale in ("odd", "sf0.01"):
        root = data_dir(scale)
        assert_same(stream_jobs.order_intake(spark, root), root, stream_jobs.ORDER_INTAKE_SQL)
    root = data_dir("odd")
    first = os.path.join(scratch_dir, "v1")
    stream_jobs.write_order_intake(spark, root, first)
    added = spark.read.parquet(f"{first}/dining_orders.parquet").count()
    report = stream_jobs.order_intake(spark, root)
    assert added == spark.read.parquet(f"{root}/dining_orders.parquet").count() + report.where("accepted").count()
    ids = spark.read.parquet(f"{first}/dining_orders.parquet").select("id")
    assert ids.distinct().count() == ids.count()
    # Rerun on the new version with its ledger: nothing is added twice.
    for name in ("waiters", "raw_requests"):
        os.symlink(f"{root}/{name}.parquet", f"{first}/{name}.parquet")
    second = os.path.join(scratch_dir, "v2")
    stream_jobs.write_order_intake(spark, first, second, ledger=f"{first}/intake_ledger.parquet")
    assert spark.read.parquet(f"{second}/dining_orders.parquet").count() == added


def test_few_commands_touch_few_buckets(spark, scratch_dir):
    path, out = f"{data_dir('sf0.001')}/order_commands.parquet", os.path.join(scratch_dir, "views")
    log, source = pq.read_table(path), os.path.join(scratch_dir, "incoming")
    os.makedirs(source)
    pq.write_table(log, os.path.join(source, "0.parquet"))
    orders.run_order_stream(spark, source, out).awaitTermination()
    # Five commands made up for the test: a guest orders, adds a dish and pays, and the table is taken again.
    last, item = max(log["seq"].to_pylist()), {"id": 9 * 10**12, "name": "soup", "quantity": 1, "price": Decimal("3.00")}
    ops = [("create", 1), ("add_items", 1), ("ready", 1), ("pay", 1), ("create", 2)]
    rows = [dict(seq=last + n, ts=dt.datetime(2026, 12, 31, 20), op=op, order_id=8 * 10**12 + order, table_number=999_999, waiter_id=2,
                 items=[dict(item, id=item["id"] + n)] if op in ("create", "add_items") else None) for n, (op, order) in enumerate(ops, 1)]
    pq.write_table(pa.Table.from_pylist(rows, log.schema), os.path.join(source, "1.parquet"))
    orders.run_order_stream(spark, source, out).awaitTermination()
    told = orders.events(spark, out).where(F.col("seq") > last).orderBy("seq").collect()
    assert [(r.type, r.document.status, r.document.total_amount, len(r.document["items"])) for r in told] == [
        ("new_order", "active", 3, 1), ("order_updated", "active", 6, 2), ("order_ready", "ready", 6, 2), ("order_paid", "paid", 6, 2), ("new_order", "active", 3, 1)]
    rewritten = [d for d in os.listdir(f"{out}/state/orders/1") if d.startswith("bucket=")]
    assert 1 <= len(rewritten) <= 2 < orders.BUCKETS


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_live_board_matches_sql(spark, scale):
    root = data_dir(scale)
    assert_same(stream_jobs.live_kitchen_board(spark, root), root, render_sql(stream_jobs.LIVE_BOARD_SQL, DEFAULT_AS_OF))


def test_board_refreshes_without_new_commands(spark, scratch_dir):
    snap = Snapshot(spark, data_dir("sf0.001"))
    source, out = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "views")
    snap.order_commands.where("op = 'create' and size(items) > 0").orderBy("seq").limit(40).coalesce(1).write.parquet(source)
    query = orders.run_order_stream(spark, source, out, until_drained=False)
    query.processAllAvailable()
    last = orders.current_orders(spark, out).select(F.inline("lines")).agg(F.max("added_at")).first()[0]
    boards = []

    def publish(_now):
        # The clock is made up: it starts at the last line and moves on by a minute a refresh, then by 200 days.
        moment = last + dt.timedelta(minutes=len(boards)) + dt.timedelta(days=200 * (len(boards) > 1))
        board = orders.board(spark, out, snap.waiters, snap.daily_sessions, moment, flag_new=True)
        boards.append([any(i.is_new for i in r["items"]) for r in board.collect()])
        if len(boards) == 3:
            query.stop()

    orders.refresh_while_running(query, publish, seconds=0.2)
    assert any(boards[0]) and boards[1] and not any(boards[1]) and boards[2] == []
