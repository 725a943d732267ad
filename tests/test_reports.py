"""Reports against their SQL statements, on generated tables and on the dirty copy."""

import pytest

from dinerlake.plans import report_jobs as jobs
from dinerlake.session import DEFAULT_AS_OF
from tests.compare import assert_same
from tests.conftest import data_dir


CASES = [
    ("sales_daily", lambda s, r: jobs.sales_daily(s, r), jobs.SALES_PER_DAY_SQL),
    ("sales_weekly", lambda s, r: jobs.sales_weekly(s, r), jobs.SALES_PER_WEEK_SQL),
    ("sales_monthly", lambda s, r: jobs.sales_monthly(s, r), jobs.SALES_PER_MONTH_SQL),
    ("sales_report", lambda s, r: jobs.sales_report(s, r, "week"), jobs.SALES_PER_WEEK_SQL),
    ("sales_trend", lambda s, r: jobs.sales_trend(s, r, "daily"), jobs.SALES_TREND_PER_DAY_SQL),
    ("top_dishes", lambda s, r: jobs.top_dishes(s, r, DEFAULT_AS_OF, "30days"), jobs.BEST_SELLING_DISHES_SQL),
    ("dish_ranking", lambda s, r: jobs.dish_ranking(s, r, DEFAULT_AS_OF, "30days"), jobs.DISH_RANKING_SQL),
    ("total_cash", lambda s, r: jobs.total_cash(s, r, DEFAULT_AS_OF), jobs.PAID_CASH_30_DAYS_SQL),
    ("dashboard_kpis", lambda s, r: jobs.dashboard_kpis(s, r, DEFAULT_AS_OF, "today"), jobs.TODAY_KPIS_SQL),
    ("status_counts", lambda s, r: jobs.status_counts(s, r, DEFAULT_AS_OF, "today"), jobs.TODAY_STATUS_COUNTS_SQL),
    ("orders_vs_cancellations", lambda s, r: jobs.orders_vs_cancellations(s, r, DEFAULT_AS_OF),
     jobs.OUTCOMES_PER_DAY_SQL),
    ("monthly_outcomes", lambda s, r: jobs.monthly_outcomes(s, r, DEFAULT_AS_OF), jobs.OUTCOMES_PER_MONTH_SQL),
    ("recent_outcomes", lambda s, r: jobs.recent_outcomes(s, r, DEFAULT_AS_OF), jobs.RECENT_15_OUTCOMES_SQL),
    ("live_bills", lambda s, r: jobs.live_bills(s, r), jobs.LIVE_BILLS_SQL),
    ("format_report", lambda s, r: jobs.format_report(s, r), jobs.DAILY_SALES_TEXT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, scale, name, job, sql):
    root = data_dir(scale)
    assert_same(job(spark, root), root, jobs.render_sql(sql, DEFAULT_AS_OF))


def test_unknown_sales_period_is_refused(spark):
    with pytest.raises(ValueError):
        jobs.sales_report(spark, data_dir("sf0.001"), "year")


def test_indian_grouping_and_labels(spark):
    import datetime as dt
    from decimal import Decimal

    from dinerlake.operators.reports import format_report

    rows = [
        (dt.date(2024, 3, 4), 1234567, Decimal("1234.50")),
        (dt.date(2024, 3, 5), 5, Decimal("100000.00")),
        (dt.date(2024, 3, 6), 0, None),
        (dt.date(2024, 12, 25), 12, Decimal("-12345678.05")),
        (dt.date(2024, 1, 1), 100, Decimal("999.99")),
        (dt.date(2024, 1, 2), 1000, Decimal("0.10")),
    ]
    df = spark.createDataFrame(rows, "period date, order_count bigint, total_sales decimal(20,2)")
    got = {r.period: (r.period_label, r.sales_text, r.count_text, r.label_text) for r in format_report(df).collect()}
    assert got[dt.date(2024, 3, 4)] == ("03-04", "1,234.5", "12,34,567", "03-04")
    assert got[dt.date(2024, 3, 5)] == ("03-05", "1,00,000", "5", "03-05")
    assert got[dt.date(2024, 3, 6)] == ("03-06", "0", "0", "03-06")
    assert got[dt.date(2024, 12, 25)] == ("12-25", "-1,23,45,678.05", "12", "12-25")
    assert got[dt.date(2024, 1, 1)][1:3] == ("999.99", "100")
    assert got[dt.date(2024, 1, 2)][1:3] == ("0.1", "1,000")


def test_sales_text_matches_sql_on_large_amounts(spark, scratch_dir):
    import datetime as dt
    import os
    from decimal import Decimal

    from dinerlake import schemas

    # Orders with large and negative totals, made up for the test.
    amounts = ["12345678.90", "1000.00", "99999999.99", "-1234567.05", "0.50", None, "100000.00"]
    rows = [(i, 1, 1, "paid", Decimal(a) if a else None, dt.datetime(2024, 1, 1 + i, 12), None, None)
            for i, a in enumerate(amounts)]
    root = os.path.join(scratch_dir, "snap")
    spark.createDataFrame(rows, schemas.ORDERS).write.parquet(os.path.join(root, "dining_orders.parquet"))
    assert_same(jobs.format_report(spark, root), root, jobs.DAILY_SALES_TEXT_SQL)
