"""Jobs that write new table versions, refusals and events into new folders."""

import os

import pytest
from pyspark.sql import functions as F

from dinerlake.plans import change_jobs, quality_jobs, stream_jobs
from tests.compare import spark_rows
from tests.conftest import data_dir

ROOT = data_dir("odd")


def test_order_change_writes_every_table(spark, scratch_dir):
    out = os.path.join(scratch_dir, "created")
    result = change_jobs.create_orders_change(spark, ROOT)
    change_jobs.write_order_change(result, out)
    for name in ("dining_orders", "order_items", "cancellations", "rejects"):
        assert os.path.isdir(os.path.join(out, f"{name}.parquet"))
    assert spark_rows(spark.read.parquet(f"{out}/dining_orders.parquet")) == spark_rows(result.orders)
    # A version folder is never written over.
    with pytest.raises(Exception):
        change_jobs.write_order_change(result, out)


def test_menu_log_writes_table_rejects_and_events(spark, scratch_dir):
    out = os.path.join(scratch_dir, "menu")
    result = change_jobs.apply_menu_changes_change(spark, ROOT)
    change_jobs.write_table_change(result, "menu_items", out)
    assert spark.read.parquet(f"{out}/events.parquet").count() == result.events.count()
    assert spark.read.parquet(f"{out}/rejects.parquet").count() == result.rejects.count()


def test_replay_audit_and_requests_are_written(spark, scratch_dir):
    stream_jobs.write_replay(spark, ROOT, os.path.join(scratch_dir, "replay"))
    assert spark.read.parquet(os.path.join(scratch_dir, "replay", "rejects.parquet")).count() > 0
    quality_jobs.write_data_quality_audit(spark, ROOT, os.path.join(scratch_dir, "audit"))
    assert spark.read.parquet(os.path.join(scratch_dir, "audit")).count() > 0
    quality_jobs.write_parsed_requests(spark, ROOT, os.path.join(scratch_dir, "requests"))
    rejects = spark.read.parquet(os.path.join(scratch_dir, "requests", "rejects"))
    assert rejects.where(F.col("error").isNull()).count() == 0 and "body" in rejects.columns


def test_backfill_rerun_changes_nothing(spark, scratch_dir):
    once = os.path.join(scratch_dir, "w1")
    twice = os.path.join(scratch_dir, "w2")
    quality_jobs.write_backfilled_waiters(spark, ROOT, once)
    quality_jobs.write_backfilled_waiters(spark, ROOT, twice, source=once)
    assert spark_rows(spark.read.parquet(once)) == spark_rows(spark.read.parquet(twice))
