"""Physical plans: filters reach the Parquet scan and batch plans run no Python."""

import contextlib
import io

import pytest

from dinerlake.operators import reports
from dinerlake.plans import change_jobs, document_jobs, menu_jobs, quality_jobs, report_jobs
from dinerlake.session import DEFAULT_AS_OF
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [
    report_jobs.sales_daily, report_jobs.top_dishes, report_jobs.total_cash, report_jobs.live_bills,
    document_jobs.kitchen_orders, document_jobs.open_orders, document_jobs.cancellation_log,
    menu_jobs.price_carts, menu_jobs.cart_quantities, quality_jobs.data_quality_audit,
    quality_jobs.parse_order_requests, change_jobs.create_orders, change_jobs.apply_menu_changes,
])
def test_batch_plans_run_no_python(spark, job):
    text = plan_text(job(spark, data_dir("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)


def test_status_and_time_filters_are_pushed(spark):
    text = plan_text(report_jobs.top_dishes(spark, data_dir("sf0.001"), DEFAULT_AS_OF))
    assert "PushedFilters: [IsNotNull(status), IsNotNull(created_at), EqualTo(status,paid), " \
           "GreaterThanOrEqual(created_at," in text
    text = plan_text(document_jobs.kitchen_orders(spark, data_dir("sf0.001"), DEFAULT_AS_OF))
    assert "GreaterThanOrEqual(created_at,2026-07-04T00:00)" in text


def test_only_needed_columns_are_read(spark):
    text = plan_text(report_jobs.total_cash(spark, data_dir("sf0.001"), DEFAULT_AS_OF))
    assert "ReadSchema: struct<status:string,total_amount:decimal(10,2),created_at:timestamp_ntz>" in text


def test_lines_are_nested_on_the_join_partitioning(spark):
    text = plan_text(document_jobs.order_documents(spark, data_dir("sf0.001")))
    tree = text.split("\n\n")[0].splitlines()
    first_agg = next(i for i, line in enumerate(tree) if "ObjectHashAggregate" in line)
    join = next(i for i, line in enumerate(tree) if i > first_agg and "SortMergeJoin" in line)
    # The grouping by order reuses the join's partitioning: no exchange in between.
    assert not any("Exchange" in line for line in tree[first_agg:join])


def test_bills_get_more_partitions_with_more_lines(spark, monkeypatch):
    lines = spark.read.parquet(data_dir("sf0.001") + "/order_items.parquet").count()
    monkeypatch.setattr(reports, "LINES_PER_PARTITION", 100)
    assert f"{-(-lines // 100)}), REPARTITION_BY_NUM" in plan_text(report_jobs.live_bills(spark, data_dir("sf0.001")))
