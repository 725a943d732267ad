"""Sales, dish and outcome reports over the order tables.

All reports are declarative aggregate plans: filters on status and creation
time reach the Parquet scan, aggregates run partially on the map side before
the shuffle (so the hottest dish or busiest day costs no more than any other
key), and every top-k is a ``TakeOrderedAndProject`` with a unique tie-break.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dinerlake.functions.formats import indian_count, indian_money
from dinerlake.functions.windows import apply_filter, day_preset, since_midnight
from dinerlake.operators.shaping import broadcast_if_small

# Sales bucket grains: name -> expression that maps created_at to the bucket's first day.
_GRAINS = {
    "daily": lambda c: F.to_date(c),
    "weekly": lambda c: F.date_trunc("week", c).cast("date"),
    "monthly": lambda c: F.trunc(F.to_date(c), "month"),
}

# Route names of the sales grains.
SALES_ROUTE_PERIODS = {"day": "daily", "week": "weekly", "month": "monthly"}

# Top-dish periods -> lookback in days; any other period means 30.
DISH_PERIOD_DAYS = {"daily": 1, "7days": 7, "15days": 15, "30days": 30, "monthly": 180}

# Outcome-chart periods -> rows shown; any other period means 15.
OUTCOME_PERIOD_ROWS = {"daily": 1, "7days": 7, "15days": 15, "30days": 30}


def _money_sum(column) -> F.Column:
    """Sum of a decimal(10,2) column as decimal(20,2), nulls adding 0, 0 when empty."""
    return F.coalesce(F.sum(column), F.lit(0).cast("decimal(20,2)"))


def paid_sales(orders: DataFrame, grain: str) -> DataFrame:
    """Paid orders per creation bucket, every bucket that has one.

    Columns ``period date, order_count bigint, total_sales decimal(20,2)``.
    Buckets come from ``created_at`` (not ``paid_at``), with no date window.
    """
    if grain not in _GRAINS:
        raise ValueError(f"unknown sales grain {grain!r}; expected one of {sorted(_GRAINS)}")
    paid = orders.where((F.col("status") == "paid") & F.col("created_at").isNotNull())
    return (
        paid.groupBy(_GRAINS[grain](F.col("created_at")).alias("period"))
        .agg(F.count(F.lit(1)).alias("order_count"), _money_sum("total_amount").alias("total_sales"))
    )


def refreshed_days(stored: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Stored daily sales brought up to date: ``period`` with the old and new ``order_count`` and ``total_sales``.

    ``before`` and ``after`` are the orders that changed, as they were and are. Their sales are
    taken from and added to their days; no other order is read. Days without paid orders on one side have 0 there.
    """
    sides = [paid_sales(side, "daily").select("period", (F.col("order_count") * sign).alias("_n"), (F.col("total_sales") * sign).alias("_sum"))
             for side, sign in ((before, -1), (after, 1))]
    moved = sides[0].unionByName(sides[1]).groupBy("period").agg(F.sum("_n").alias("_n"), F.sum("_sum").alias("_sum"))
    number, money = F.coalesce("order_count", F.lit(0).cast("long")), F.coalesce("total_sales", F.lit(0)).cast("decimal(20,2)")
    return stored.join(moved, "period", "full").select(
        "period", number.alias("old_order_count"), (number + F.coalesce("_n", F.lit(0))).alias("new_order_count"),
        money.alias("old_total_sales"), (money + F.coalesce("_sum", F.lit(0))).cast("decimal(20,2)").alias("new_total_sales"))


def merged_sales(days: DataFrame, grain: str) -> DataFrame:
    """Weekly or monthly sales from those of the days."""
    return days.groupBy(_GRAINS[grain](F.col("period")).alias("period")).agg(
        F.sum("order_count").alias("order_count"), _money_sum("total_sales").cast("decimal(20,2)").alias("total_sales"))


def sales(orders: DataFrame, grain: str, limit: int | None = 30) -> DataFrame:
    """The ``limit`` latest sales buckets, newest first (all of them for ``None``)."""
    rows = paid_sales(orders, grain).orderBy(F.desc("period"))
    return rows if limit is None else rows.limit(limit)


def sales_daily(orders: DataFrame, limit: int | None = 30) -> DataFrame:
    return sales(orders, "daily", limit)


def sales_weekly(orders: DataFrame, limit: int | None = 30) -> DataFrame:
    """Weeks start on Monday."""
    return sales(orders, "weekly", limit)


def sales_monthly(orders: DataFrame, limit: int | None = 30) -> DataFrame:
    return sales(orders, "monthly", limit)


def sales_report(orders: DataFrame, period: str = "day") -> DataFrame:
    """The sales route: ``day``, ``week`` or ``month``, latest 30 buckets.

    Any other period is refused with ``ValueError`` before a plan is built.
    """
    if period not in SALES_ROUTE_PERIODS:
        raise ValueError(f"unknown sales period {period!r}; expected day, week or month")
    return sales(orders, SALES_ROUTE_PERIODS[period], 30)


def sales_trend(orders: DataFrame, grain: str, n: int = 10) -> DataFrame:
    """The ``n`` latest buckets, each scaled by the largest ``total_sales`` among them.

    A largest value of 0 divides by 1. The window runs after the top-n, so it
    sees at most ``n`` rows.
    """
    latest = sales(orders, grain, n)
    peak = F.max("total_sales").over(Window.partitionBy())
    scale = F.when(peak == 0, F.lit(1.0)).otherwise(peak.cast("double"))
    return latest.withColumn("share_of_max", F.col("total_sales").cast("double") / scale).orderBy("period")


def distinct_lines(items: DataFrame) -> DataFrame:
    """Order lines with repeated copies removed.

    Copies are identical rows, so keying on ``(order_id, id)`` is exact; the key
    starts with ``order_id`` so that a plan already partitioned by order (after a
    join or ``repartition``) deduplicates without another shuffle.
    """
    return items.dropDuplicates(["order_id", "id"])


def top_dishes(items: DataFrame, orders: DataFrame, as_of: dt.datetime,
               period: str = "30days", limit: int = 15) -> DataFrame:
    """Best-selling dishes by quantity over a lookback, top ``limit``.

    Active lines of orders that are paid and created at or after midnight of
    today minus the period's days (1, 7, 15, 30 or 180; 30 for anything else).
    Grouped by the stored name; ``order_count`` counts lines, not orders.
    """
    days = DISH_PERIOD_DAYS.get(period, 30)
    paid = orders.where((F.col("status") == "paid") & since_midnight("created_at", as_of, days))
    lines = items.where(F.col("status") == "active").select("id", "order_id", "item_name", "quantity", "price")
    # A short lookback's paid orders filter the lines map-side when a bounded
    # count proves them few; otherwise the semi join shuffles both sides.
    paid_ids = broadcast_if_small(paid.select(F.col("id").alias("order_id")), probe=paid)
    counted = distinct_lines(lines.join(paid_ids, "order_id", "left_semi"))
    return (
        counted.groupBy("item_name")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum(F.col("quantity").cast("bigint")).alias("total_quantity"),
            F.sum(F.col("price") * F.col("quantity")).alias("total_revenue"),
        )
        .orderBy(F.desc("total_quantity"), F.asc("item_name"))
        .limit(limit)
    )


def dish_ranking(items: DataFrame, orders: DataFrame, as_of: dt.datetime,
                 period: str = "30days", n: int = 10) -> DataFrame:
    """The first ``n`` rows of ``top_dishes`` numbered 1..n (ties get distinct ranks)."""
    top = top_dishes(items, orders, as_of, period, min(n, 15))
    rank = F.row_number().over(Window.orderBy(F.desc("total_quantity"), F.asc("item_name")))
    return top.select(rank.cast("int").alias("rank"), "item_name", "order_count", "total_quantity", "total_revenue")


def total_cash(orders: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """One row: sum of paid totals created in the lookback (0 when none)."""
    paid = orders.where((F.col("status") == "paid") & since_midnight("created_at", as_of, days))
    return paid.agg(_money_sum("total_amount").alias("total"))


def _feed(orders: DataFrame, as_of: dt.datetime, days: int, preset: str) -> DataFrame:
    return apply_filter(orders.where(since_midnight("created_at", as_of, days)),
                        day_preset("created_at", as_of, preset))


def dashboard_kpis(orders: DataFrame, as_of: dt.datetime, preset: str = "today") -> DataFrame:
    """Cash, paid and cancelled counts of the manager's 30-day feed under a day preset."""
    feed = _feed(orders, as_of, 30, preset)
    paid = F.col("status") == "paid"
    return feed.agg(
        _money_sum(F.when(paid, F.col("total_amount"))).alias("total_cash"),
        F.count_if(paid).alias("paid_orders"),
        F.count_if(F.col("status") == "cancelled").alias("cancelled_orders"),
    )


def status_counts(orders: DataFrame, as_of: dt.datetime, preset: str = "today", days: int = 180) -> DataFrame:
    """Orders per status in a lookback feed under a day preset, zeros included."""
    feed = _feed(orders, as_of, days, preset)
    s = F.col("status")
    return feed.agg(
        F.count(F.lit(1)).alias("n_all"),
        F.count_if(s == "active").alias("n_active"),
        F.count_if(s == "ready").alias("n_ready"),
        F.count_if(s == "paid").alias("n_paid"),
        F.count_if(s == "cancelled").alias("n_cancelled"),
    )


def orders_vs_cancellations(orders: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Paid and cancelled order counts per creation day over the lookback, newest first.

    A day with orders of other statuses only gives (0, 0); item cancellations do
    not count.
    """
    recent = orders.where(since_midnight("created_at", as_of, days))
    s = F.col("status")
    return (
        recent.groupBy(F.to_date("created_at").alias("date"))
        .agg(F.count_if(s == "paid").alias("completed_orders"),
             F.count_if(s == "cancelled").alias("cancelled_orders"))
        .orderBy(F.desc("date"))
    )


def monthly_outcomes(orders: DataFrame, as_of: dt.datetime, days: int = 30, limit: int = 6) -> DataFrame:
    """The day outcomes rolled up to months ('Mar 2024'), latest ``limit`` months, oldest first."""
    daily = orders_vs_cancellations(orders, as_of, days)
    months = (
        daily.groupBy(F.trunc("date", "month").alias("date"))
        .agg(F.sum("completed_orders").cast("bigint").alias("completed_orders"),
             F.sum("cancelled_orders").cast("bigint").alias("cancelled_orders"))
        .orderBy(F.desc("date"))
        .limit(limit)
    )
    return months.select("date", F.date_format("date", "MMM yyyy").alias("month"),
                         "completed_orders", "cancelled_orders").orderBy("date")


def recent_outcomes(orders: DataFrame, as_of: dt.datetime, period: str = "15days") -> DataFrame:
    """The latest 1, 7, 15 or 30 day rows of the outcome report, oldest first.

    These are the latest days that had orders, not calendar days.
    """
    n = OUTCOME_PERIOD_ROWS.get(period, 15)
    latest = orders_vs_cancellations(orders, as_of, 30).limit(n)
    position = F.row_number().over(Window.orderBy("date")).cast("int")
    return latest.select("date", "completed_orders", "cancelled_orders", position.alias("position"))


# Order lines whose copies and sums one task looks for; it takes some 230 MB.
LINES_PER_PARTITION = 250_000


def live_bills(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Amount due per order from its active lines; 0.00 when it has none.

    Lines are repartitioned by order once; deduplication and the per-order sum
    both reuse that partitioning. Both hold a partition's keys in memory, so the number of
    partitions follows the lines; left open, small partitions would be merged by their compressed size.
    """
    active = items.where(F.col("status") == "active").select("id", "order_id", "quantity", "price")
    partitions = max(items.sparkSession.sparkContext.defaultParallelism, -(-items.count() // LINES_PER_PARTITION))
    per_order = (
        distinct_lines(active.repartition(partitions, "order_id"))
        .groupBy("order_id")
        .agg(F.sum(F.col("price") * F.col("quantity")).alias("bill"))
    )
    zero = F.lit(0).cast("decimal(31,2)")
    return (
        orders.select(F.col("id").alias("order_id"))
        .join(per_order, "order_id", "left")
        .select("order_id", F.coalesce("bill", zero).alias("bill"))
    )


def format_report(daily: DataFrame) -> DataFrame:
    """Display text for daily sales rows (``period, order_count, total_sales``)."""
    label = F.date_format("period", "MM-dd")
    return daily.select(
        "period",
        label.alias("period_label"),
        indian_money("total_sales").alias("sales_text"),
        indian_count("order_count").alias("count_text"),
        F.substring(label, 1, 12).alias("label_text"),
    )
