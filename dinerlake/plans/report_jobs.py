"""Report jobs: read a snapshot folder, return the report DataFrame.

Each job takes ``(spark, root)`` plus keyword parameters with the screens'
defaults, and leaves the action to the caller. The ``*_SQL`` constants state the
same reports in plain SQL over tables named like the snapshot's; the test suite
runs them in DuckDB and compares.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from dinerlake.functions.windows import midnight_days_before
from dinerlake.operators import reports
from dinerlake.session import resolve_as_of
from dinerlake.sources.tables import Snapshot


def _ts(value: dt.datetime) -> str:
    return value.strftime("%Y-%m-%d %H:%M:%S")


def render_sql(sql: str, as_of: dt.datetime) -> str:
    """Fill the ``{name}`` cut-off placeholders of a SQL statement for ``as_of``.

    Only the known placeholder names are replaced, so struct literals in braces
    pass through untouched.
    """
    for key, value in sql_params(as_of).items():
        sql = sql.replace("{" + key + "}", value)
    return sql


def sql_params(as_of: dt.datetime) -> dict[str, str]:
    """Literal cut-offs that the SQL statements below are rendered with."""
    return {
        "as_of": _ts(as_of),
        "today": _ts(midnight_days_before(as_of, 0)),
        "tomorrow": _ts(midnight_days_before(as_of, -1)),
        "yesterday": _ts(midnight_days_before(as_of, 1)),
        "cut1": _ts(midnight_days_before(as_of, 1)),
        "cut2": _ts(midnight_days_before(as_of, 2)),
        "cut6": _ts(midnight_days_before(as_of, 6)),
        "cut29": _ts(midnight_days_before(as_of, 29)),
        "cut30": _ts(midnight_days_before(as_of, 30)),
        "cut180": _ts(midnight_days_before(as_of, 180)),
    }


def sales_daily(spark: SparkSession, root: str, limit: int = 30) -> DataFrame:
    """Paid-order count and sales per creation day, the ``limit`` latest days with sales."""
    return reports.sales_daily(Snapshot(spark, root).dining_orders, limit)


def sales_weekly(spark: SparkSession, root: str, limit: int = 30) -> DataFrame:
    """Paid-order count and sales per Monday-start creation week, latest ``limit``."""
    return reports.sales_weekly(Snapshot(spark, root).dining_orders, limit)


def sales_monthly(spark: SparkSession, root: str, limit: int = 30) -> DataFrame:
    """Paid-order count and sales per creation month, latest ``limit``."""
    return reports.sales_monthly(Snapshot(spark, root).dining_orders, limit)


def sales_report(spark: SparkSession, root: str, period: str = "day") -> DataFrame:
    """The sales route (``day``, ``week`` or ``month``); other periods raise ``ValueError``."""
    return reports.sales_report(Snapshot(spark, root).dining_orders, period)


def sales_trend(spark: SparkSession, root: str, grain: str = "daily", n: int = 10) -> DataFrame:
    """Latest ``n`` sales buckets scaled by their maximum, for the trend chart."""
    return reports.sales_trend(Snapshot(spark, root).dining_orders, grain, n)


def top_dishes(spark: SparkSession, root: str, as_of=None, period: str = "30days") -> DataFrame:
    """Top 15 dishes by quantity over the period's lookback."""
    snap = Snapshot(spark, root)
    return reports.top_dishes(snap.order_items, snap.dining_orders, resolve_as_of(spark, as_of), period)


def dish_ranking(spark: SparkSession, root: str, as_of=None, period: str = "30days", n: int = 10) -> DataFrame:
    """The first ``n`` top dishes, ranked for the bar chart."""
    snap = Snapshot(spark, root)
    return reports.dish_ranking(snap.order_items, snap.dining_orders, resolve_as_of(spark, as_of), period, n)


def total_cash(spark: SparkSession, root: str, as_of=None, days: int = 30) -> DataFrame:
    """Sum of paid totals created in the last ``days`` days."""
    return reports.total_cash(Snapshot(spark, root).dining_orders, resolve_as_of(spark, as_of), days)


def dashboard_kpis(spark: SparkSession, root: str, as_of=None, preset: str = "today") -> DataFrame:
    """Headline cash, paid and cancelled counts of the manager's feed for a preset."""
    return reports.dashboard_kpis(Snapshot(spark, root).dining_orders, resolve_as_of(spark, as_of), preset)


def status_counts(spark: SparkSession, root: str, as_of=None, preset: str = "today", days: int = 180) -> DataFrame:
    """Orders per status for a preset within a lookback feed."""
    return reports.status_counts(Snapshot(spark, root).dining_orders, resolve_as_of(spark, as_of), preset, days)


def orders_vs_cancellations(spark: SparkSession, root: str, as_of=None, days: int = 30) -> DataFrame:
    """Paid and cancelled counts per creation day over the lookback."""
    return reports.orders_vs_cancellations(Snapshot(spark, root).dining_orders, resolve_as_of(spark, as_of), days)


def monthly_outcomes(spark: SparkSession, root: str, as_of=None, days: int = 30, limit: int = 6) -> DataFrame:
    """Day outcomes rolled up to labelled months."""
    return reports.monthly_outcomes(Snapshot(spark, root).dining_orders, resolve_as_of(spark, as_of), days, limit)


def recent_outcomes(spark: SparkSession, root: str, as_of=None, period: str = "15days") -> DataFrame:
    """The latest day rows of the outcome report, oldest first."""
    return reports.recent_outcomes(Snapshot(spark, root).dining_orders, resolve_as_of(spark, as_of), period)


def live_bills(spark: SparkSession, root: str) -> DataFrame:
    """Amount due per order from its active lines."""
    snap = Snapshot(spark, root)
    return reports.live_bills(snap.dining_orders, snap.order_items)


def format_report(spark: SparkSession, root: str) -> DataFrame:
    """Display text for the 30-day daily sales report."""
    return reports.format_report(reports.sales_daily(Snapshot(spark, root).dining_orders, 30))


# ---------------------------------------------------------------------------
# The same reports in SQL; ``render_sql`` fills in the cut-offs.

_PAID_SALES = """
SELECT {bucket} AS period, count(*) AS order_count, coalesce(sum(total_amount), 0) AS total_sales
FROM dining_orders WHERE status = 'paid' AND created_at IS NOT NULL
GROUP BY 1 ORDER BY period DESC LIMIT 30
"""
SALES_PER_DAY_SQL = _PAID_SALES.replace("{bucket}", "CAST(created_at AS DATE)")
SALES_PER_WEEK_SQL = _PAID_SALES.replace("{bucket}", "CAST(date_trunc('week', created_at) AS DATE)")
SALES_PER_MONTH_SQL = _PAID_SALES.replace("{bucket}", "CAST(date_trunc('month', created_at) AS DATE)")

SALES_TREND_PER_DAY_SQL = """
WITH s AS (
  SELECT CAST(created_at AS DATE) AS period, count(*) AS order_count,
         coalesce(sum(total_amount), 0) AS total_sales
  FROM dining_orders WHERE status = 'paid' AND created_at IS NOT NULL
  GROUP BY 1 ORDER BY period DESC LIMIT 10)
SELECT period, order_count, total_sales,
       CAST(total_sales AS DOUBLE) / CASE WHEN max(total_sales) OVER () = 0 THEN 1
                                          ELSE CAST(max(total_sales) OVER () AS DOUBLE) END AS share_of_max
FROM s
"""

BEST_SELLING_DISHES_SQL = """
WITH lines AS (SELECT DISTINCT id, order_id, item_name, quantity, price FROM order_items WHERE status = 'active'),
     paid AS (SELECT id FROM dining_orders WHERE status = 'paid' AND created_at >= TIMESTAMP '{cut30}')
SELECT item_name, count(*) AS order_count, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       sum(price * quantity) AS total_revenue
FROM lines WHERE order_id IN (SELECT id FROM paid)
GROUP BY item_name ORDER BY total_quantity DESC, item_name LIMIT 15
"""

DISH_RANKING_SQL = """
WITH t AS ({top})
SELECT CAST(row_number() OVER (ORDER BY total_quantity DESC, item_name) AS INTEGER) AS rank, *
FROM (SELECT * FROM t ORDER BY total_quantity DESC, item_name LIMIT 10)
""".replace("{top}", BEST_SELLING_DISHES_SQL)

PAID_CASH_30_DAYS_SQL = """
SELECT coalesce(sum(total_amount), 0) AS total FROM dining_orders
WHERE status = 'paid' AND created_at >= TIMESTAMP '{cut30}'
"""

TODAY_KPIS_SQL = """
SELECT coalesce(sum(total_amount) FILTER (WHERE status = 'paid'), 0) AS total_cash,
       count(*) FILTER (WHERE status = 'paid') AS paid_orders,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled_orders
FROM dining_orders
WHERE created_at >= TIMESTAMP '{cut30}' AND created_at >= TIMESTAMP '{today}' AND created_at < TIMESTAMP '{tomorrow}'
"""

TODAY_STATUS_COUNTS_SQL = """
SELECT count(*) AS n_all,
       count(*) FILTER (WHERE status = 'active') AS n_active,
       count(*) FILTER (WHERE status = 'ready') AS n_ready,
       count(*) FILTER (WHERE status = 'paid') AS n_paid,
       count(*) FILTER (WHERE status = 'cancelled') AS n_cancelled
FROM dining_orders
WHERE created_at >= TIMESTAMP '{cut180}' AND created_at >= TIMESTAMP '{today}' AND created_at < TIMESTAMP '{tomorrow}'
"""

OUTCOMES_PER_DAY_SQL = """
SELECT CAST(created_at AS DATE) AS date,
       count(*) FILTER (WHERE status = 'paid') AS completed_orders,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled_orders
FROM dining_orders WHERE created_at >= TIMESTAMP '{cut30}'
GROUP BY 1
"""

OUTCOMES_PER_MONTH_SQL = """
WITH d AS ({daily})
SELECT CAST(date_trunc('month', date) AS DATE) AS date, strftime(date_trunc('month', date), '%b %Y') AS month,
       CAST(sum(completed_orders) AS BIGINT) AS completed_orders,
       CAST(sum(cancelled_orders) AS BIGINT) AS cancelled_orders
FROM d GROUP BY 1, 2 ORDER BY date DESC LIMIT 6
""".replace("{daily}", OUTCOMES_PER_DAY_SQL)

RECENT_15_OUTCOMES_SQL = """
WITH d AS ({daily}), latest AS (SELECT * FROM d ORDER BY date DESC LIMIT 15)
SELECT *, CAST(row_number() OVER (ORDER BY date) AS INTEGER) AS position FROM latest
""".replace("{daily}", OUTCOMES_PER_DAY_SQL)

LIVE_BILLS_SQL = """
WITH lines AS (SELECT DISTINCT id, order_id, quantity, price FROM order_items WHERE status = 'active'),
     b AS (SELECT order_id, sum(price * quantity) AS bill FROM lines GROUP BY order_id)
SELECT o.id AS order_id, coalesce(b.bill, 0) AS bill FROM dining_orders o LEFT JOIN b ON b.order_id = o.id
"""

# Indian grouping written without look-ahead: the last three integer digits stay
# together, the digits before them are grouped in twos from the right.
_GROUPED_INTEGER = """
CASE WHEN length({d}) <= 3 THEN {d}
     ELSE reverse(rtrim(regexp_replace(reverse(left({d}, length({d}) - 3)), '([0-9][0-9])', '\\1,', 'g'), ','))
          || ',' || right({d}, 3) END"""

DAILY_SALES_TEXT_SQL = """
WITH s AS ({daily}),
p AS (SELECT *, CAST(abs(total_sales) AS DECIMAL(38,2))::VARCHAR AS money, CAST(order_count AS VARCHAR) AS n FROM s),
q AS (SELECT *, split_part(money, '.', 1) AS int_part, split_part(money, '.', 2) AS frac FROM p)
SELECT period, strftime(period, '%m-%d') AS period_label,
       (CASE WHEN total_sales < 0 THEN '-' ELSE '' END) || ({money_int})
         || CASE WHEN rtrim(frac, '0') = '' THEN '' ELSE '.' || rtrim(frac, '0') END AS sales_text,
       {count_int} AS count_text,
       left(strftime(period, '%m-%d'), 12) AS label_text
FROM q
""".replace("{daily}", SALES_PER_DAY_SQL).replace("{money_int}", _GROUPED_INTEGER.replace("{d}", "int_part")) \
   .replace("{count_int}", _GROUPED_INTEGER.replace("{d}", "n"))
