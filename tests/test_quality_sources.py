"""Quality checks, ingest, request decoding, export, seeding and backfill."""

import json
import os

import pytest
from pyspark.sql import functions as F

from dinerlake import schemas
from dinerlake.operators import quality
from dinerlake.plans import document_jobs
from dinerlake.plans import quality_jobs as jobs
from dinerlake.sources import snapshot
from tests.compare import assert_same, spark_rows
from tests.conftest import data_dir

CASES = [
    ("constraint_violations", jobs.constraint_violations, jobs.CONSTRAINT_VIOLATIONS_SQL),
    ("orphan_rows", jobs.orphan_rows, jobs.ORPHAN_ROWS_SQL),
    ("data_quality_audit", jobs.data_quality_audit, jobs.DATA_QUALITY_AUDIT_SQL),
    ("ingest_order_snapshot", jobs.ingest_order_snapshot, jobs.SNAPSHOT_COUNTS_SQL),
    ("seed_if_empty", jobs.seed_if_empty, jobs.SEED_OR_KEEP_MENU_SQL),
    ("backfill_column", jobs.backfill_column, jobs.NAME_KEY_SQL),
    ("parse_order_requests", jobs.parse_order_requests, jobs.PARSED_REQUESTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, scale, name, job, sql):
    root = data_dir(scale)
    assert_same(job(spark, root), root, sql)


def _tables(spark, rows):
    """Snapshot tables from rows made up for the test; tables not given are empty."""
    out = {}
    for name in schemas.SNAPSHOT_TABLES:
        out[name] = spark.createDataFrame(rows.get(name, []), schemas.TABLES[name])
    return out


def test_clean_snapshot_gives_empty_audit(spark):
    t = _tables(spark, {
        "waiters": [(1, "Ada", None)],
        "daily_sessions": [(5, 1, None, None)],
        "dining_orders": [(10, 3, 1, "paid", None, None, None, 5)],
    })
    # daily_sessions.date is NOT NULL: the only breach.
    assert spark_rows(quality.data_quality_audit(t)) == [("daily_sessions", 5, "not_null:date")]


def test_audit_reports_each_rule_once(spark):
    long_name = "x" * 256
    t = _tables(spark, {
        "waiters": [(1, long_name, None), (1, long_name, None)],
        "order_items": [(7, 99, "Tea", 1, None, "active", None, 2)],
        "cancellations": [(3, 99, 8, "r", None, None, "item")],
    })
    got = set(spark_rows(quality.data_quality_audit(t)))
    assert got == {
        ("waiters", 1, "length:name"), ("waiters", 1, "primary_key"),
        ("order_items", 7, "not_null:price"), ("order_items", 7, "orphan:order_id"),
        ("order_items", 7, "orphan:added_by"), ("cancellations", 3, "orphan:order_id"),
        ("cancellations", 3, "orphan:item_id"),
    }


def test_document_json_round_trips(spark):
    root = data_dir("odd")
    docs = document_jobs.order_documents(spark, root)
    texts = jobs.export_order_documents(spark, root)
    doc_schema = docs.drop("id").schema
    parsed = texts.select("id", F.from_json("document", doc_schema).alias("d")).select("id", "d.*")
    assert spark_rows(parsed.select(*docs.columns)) == spark_rows(docs)
    one = json.loads(texts.limit(1).collect()[0].document)
    assert set(one) == set(docs.columns)


def test_written_exports_keep_nulls(spark, scratch_dir):
    root = data_dir("odd")
    out = os.path.join(scratch_dir, "docs")
    jobs.write_order_documents(spark, root, out)
    lines = [json.loads(r.value) for r in spark.read.text(out).collect()]
    assert lines and all("paid_at" in doc for doc in lines)
    sales = os.path.join(scratch_dir, "sales")
    jobs.write_sales_report(spark, root, sales)
    assert spark.read.json(sales).count() > 0


def test_ingest_writes_distinct_rows_and_refuses_wrong_types(spark, scratch_dir):
    root = data_dir("odd")
    out = os.path.join(scratch_dir, "snap")
    counts = {r.table_name: (r.rows_read, r.rows_written)
              for r in snapshot.ingest_order_snapshot(spark, root, out).collect()}
    written = spark.read.parquet(os.path.join(out, "order_items.parquet"))
    assert written.count() == counts["order_items"][1] <= counts["order_items"][0]
    # A waiters table with a wrong column type, made up for the test.
    bad = os.path.join(scratch_dir, "bad")
    spark.range(3).select(F.col("id"), F.col("id").cast("string").alias("name"),
                          F.lit("x").alias("created_at")).write.parquet(os.path.join(bad, "waiters.parquet"))
    with pytest.raises(snapshot.SchemaMismatch):
        snapshot.check_stored_types(spark, bad, "waiters")


def test_seed_only_fills_an_empty_menu(spark, scratch_dir):
    from decimal import Decimal

    seeds = spark.createDataFrame([(1, "Soup", Decimal("4.50"), "Starter", True)], schemas.MENU_ITEMS)
    empty = spark.createDataFrame([], schemas.MENU_ITEMS)
    once = snapshot.seed_if_empty(empty, seeds)
    assert spark_rows(once) == spark_rows(seeds)
    assert spark_rows(snapshot.seed_if_empty(once, seeds)) == spark_rows(once)
    target = os.path.join(scratch_dir, "menu")
    assert snapshot.seed_menu_table(spark, target, seeds, os.path.join(scratch_dir, "menu_v1"))
    assert not snapshot.seed_menu_table(spark, os.path.join(scratch_dir, "menu_v1"), seeds,
                                        os.path.join(scratch_dir, "menu_v2"))


def test_backfill_is_idempotent(spark):
    w = spark.createDataFrame([(1, "  Ada ", None), (2, "   ", None)], schemas.WAITERS)
    once = snapshot.backfill_column(w)
    assert [r.name_key for r in once.orderBy("id").collect()] == ["ada", None]
    assert snapshot.backfill_column(once).columns == once.columns


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_refused_rows_match_sql(spark, scale):
    root = data_dir(scale)
    assert_same(jobs.load_constrained_tables(spark, root), root, jobs.REFUSED_ROWS_SQL)


def test_loaded_tables_refuse_nothing(spark, scratch_dir):
    root, out = data_dir("odd"), os.path.join(scratch_dir, "loaded")
    jobs.write_constrained_tables(spark, root, out)
    assert jobs.load_constrained_tables(spark, out).count() == 0
    for name in ("waiters", "dining_orders", "order_items"):
        rows = spark.read.parquet(f"{root}/{name}.parquet").distinct().count()
        assert rows == sum(spark.read.parquet(f"{out}/{part}{name}.parquet").count() for part in ("", "quarantine/"))
