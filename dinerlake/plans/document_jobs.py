"""Document and order-list jobs over a snapshot folder, with their SQL statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dinerlake.operators import documents
from dinerlake.session import resolve_as_of
from dinerlake.sources.tables import Snapshot


def order_documents(spark: SparkSession, root: str, ids=None) -> DataFrame:
    """Documents of every order with a known waiter (or only ``ids``)."""
    s = Snapshot(spark, root)
    return documents.order_documents(s.dining_orders, s.order_items, s.waiters, ids)


def open_orders(spark: SparkSession, root: str) -> DataFrame:
    """Documents of every open order, newest first (``position``)."""
    s = Snapshot(spark, root)
    return documents.open_orders(s.dining_orders, s.order_items, s.waiters)


def kitchen_orders(spark: SparkSession, root: str, as_of=None, days: int = 180) -> DataFrame:
    """Documents of the last ``days`` days with the session-waiter name fallback."""
    s = Snapshot(spark, root)
    return documents.kitchen_orders(s.dining_orders, s.order_items, s.waiters, s.daily_sessions,
                                    resolve_as_of(spark, as_of), days)


def kitchen_board(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The kitchen screen with lines flagged new."""
    s = Snapshot(spark, root)
    return documents.kitchen_board(s.dining_orders, s.order_items, s.waiters, s.daily_sessions,
                                   resolve_as_of(spark, as_of))


def manager_orders(spark: SparkSession, root: str, as_of=None, tab: str = "all", preset: str = "today") -> DataFrame:
    """The manager's 30-day order list for a tab and preset."""
    s = Snapshot(spark, root)
    return documents.manager_orders(s.dining_orders, s.order_items, s.waiters, s.daily_sessions,
                                    resolve_as_of(spark, as_of), tab, preset)


def waiter_board(spark: SparkSession, root: str, as_of=None, tab: str = "open", preset: str = "today") -> DataFrame:
    """The waiter's 180-day order list for a tab and preset."""
    s = Snapshot(spark, root)
    return documents.waiter_board(s.dining_orders, s.order_items, s.waiters, s.daily_sessions,
                                  resolve_as_of(spark, as_of), tab, preset)


def cancellation_log(spark: SparkSession, root: str, as_of=None, days: int = 30) -> DataFrame:
    """Recent cancellations with canceller name and table."""
    s = Snapshot(spark, root)
    return documents.cancellation_log(s.cancellations, s.waiters, s.dining_orders, resolve_as_of(spark, as_of), days)


def table_occupancy(spark: SparkSession, root: str, as_of=None, tables=None) -> DataFrame:
    """Occupied flags for the tables of a floor plan (default 1..20)."""
    return documents.table_occupancy(Snapshot(spark, root).dining_orders, resolve_as_of(spark, as_of), tables)


def current_order_per_table(spark: SparkSession, root: str) -> DataFrame:
    """Newest open order per table."""
    s = Snapshot(spark, root)
    return documents.current_order_per_table(s.dining_orders, s.waiters)


def current_session(spark: SparkSession, root: str, date=None) -> DataFrame:
    """Most recently started session per day."""
    s = Snapshot(spark, root)
    return documents.current_session(s.daily_sessions, s.waiters, date)


def flag_new_items(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Distinct order lines flagged new for the kitchen."""
    return documents.flag_new_items(Snapshot(spark, root).order_items, resolve_as_of(spark, as_of))


def orders_by_status(spark: SparkSession, root: str, tab: str = "active", role: str = "kitchen") -> DataFrame:
    """Orders of a status tab for a role."""
    return documents.orders_by_status(Snapshot(spark, root).dining_orders, tab, role)


def orders_by_day_preset(spark: SparkSession, root: str, as_of=None, preset: str = "last7") -> DataFrame:
    """Orders created on the days of a preset."""
    return documents.orders_by_day_preset(Snapshot(spark, root).dining_orders, resolve_as_of(spark, as_of), preset)


def orders_lookback(spark: SparkSession, root: str, as_of=None, days: int = 30) -> DataFrame:
    """Orders of the last ``days`` days, counted from midnight."""
    return documents.orders_lookback(Snapshot(spark, root).dining_orders, resolve_as_of(spark, as_of), days)


# ---------------------------------------------------------------------------
# SQL statements; ``report_jobs.render_sql`` fills in the cut-offs.

_NESTED_LINES = """
lines AS (SELECT DISTINCT id, order_id, item_name, quantity, price, status, added_at FROM order_items),
nested AS (
  SELECT order_id,
         list({'id': id, 'name': item_name, 'quantity': quantity, 'price': price, 'status': status,
               'added_at': added_at} ORDER BY added_at ASC NULLS LAST, id) AS items
  FROM lines GROUP BY order_id)
"""

ORDER_DOCUMENTS_SQL = """
WITH {nested}
SELECT o.*, w.name AS waiter_name, coalesce(n.items, []) AS items
FROM dining_orders o JOIN waiters w ON w.id = o.waiter_id LEFT JOIN nested n ON n.order_id = o.id
""".replace("{nested}", _NESTED_LINES)

OPEN_ORDER_DOCUMENTS_SQL = """
WITH {nested}
SELECT o.*, w.name AS waiter_name, coalesce(n.items, []) AS items,
       CAST(row_number() OVER (ORDER BY o.created_at DESC NULLS LAST, o.id DESC) AS INTEGER) AS position
FROM dining_orders o JOIN waiters w ON w.id = o.waiter_id LEFT JOIN nested n ON n.order_id = o.id
WHERE o.status IN ('active', 'ready')
""".replace("{nested}", _NESTED_LINES)

_FALLBACK_DOCUMENTS = """
WITH {nested},
session_names AS (SELECT s.id, w.name FROM daily_sessions s JOIN waiters w ON w.id = s.waiter_id)
SELECT o.*, coalesce(w.name, sn.name) AS waiter_name, coalesce(n.items, []) AS items
FROM dining_orders o
LEFT JOIN waiters w ON w.id = o.waiter_id
LEFT JOIN session_names sn ON sn.id = o.session_id
LEFT JOIN nested n ON n.order_id = o.id
""".replace("{nested}", _NESTED_LINES)

KITCHEN_ORDERS_SQL = _FALLBACK_DOCUMENTS + " WHERE o.created_at >= TIMESTAMP '{cut180}'"

KITCHEN_BOARD_SQL = """
WITH k AS ({kitchen})
SELECT id, table_number, waiter_id, status, total_amount, created_at, paid_at, session_id, waiter_name,
       list_transform(items, lambda x: {'id': x.id, 'name': x.name, 'quantity': x.quantity, 'price': x.price,
                                   'status': x.status, 'added_at': x.added_at,
                                   'is_new': coalesce(x.added_at > TIMESTAMP '{as_of}' - INTERVAL 30 SECOND,
                                                      false)}) AS items
FROM k
""".replace("{kitchen}", KITCHEN_ORDERS_SQL)

MANAGER_ALL_TODAY_SQL = (_FALLBACK_DOCUMENTS + " WHERE o.created_at >= TIMESTAMP '{cut30}'"
                         " AND o.created_at >= TIMESTAMP '{today}' AND o.created_at < TIMESTAMP '{tomorrow}'")

WAITER_OPEN_TODAY_SQL = (_FALLBACK_DOCUMENTS + " WHERE o.created_at >= TIMESTAMP '{cut180}'"
                         " AND o.status IN ('active', 'ready')"
                         " AND o.created_at >= TIMESTAMP '{today}' AND o.created_at < TIMESTAMP '{tomorrow}'")

CANCELLATIONS_30_DAYS_SQL = """
SELECT c.*, w.name AS canceled_by_name, o.table_number
FROM cancellations c JOIN waiters w ON w.id = c.canceled_by JOIN dining_orders o ON o.id = c.order_id
WHERE c.canceled_at >= TIMESTAMP '{cut30}'
"""

OCCUPIED_TABLES_1_TO_20_SQL = """
SELECT CAST(t.table_number AS INTEGER) AS table_number,
       EXISTS (SELECT 1 FROM dining_orders o WHERE o.table_number = t.table_number
               AND o.status IN ('active', 'ready') AND o.created_at >= TIMESTAMP '{cut180}') AS occupied
FROM range(1, 21) t(table_number)
"""

CURRENT_ORDER_PER_TABLE_SQL = """
WITH open AS (
  SELECT o.* FROM dining_orders o JOIN waiters w ON w.id = o.waiter_id WHERE o.status IN ('active', 'ready')),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY table_number ORDER BY created_at DESC NULLS LAST, id DESC) AS rn,
         count(*) OVER (PARTITION BY table_number) AS open_count
  FROM open)
SELECT table_number, id AS order_id, status, created_at, open_count FROM ranked WHERE rn = 1
"""

CURRENT_SESSION_PER_DAY_SQL = """
WITH known AS (SELECT s.*, w.name AS waiter_name FROM daily_sessions s JOIN waiters w ON w.id = s.waiter_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY date ORDER BY started_at DESC NULLS LAST, id DESC) AS rn
           FROM known)
SELECT id, waiter_id, date, started_at, waiter_name FROM ranked WHERE rn = 1
"""

NEW_LINES_SQL = """
SELECT DISTINCT *, coalesce(added_at > TIMESTAMP '{as_of}' - INTERVAL 30 SECOND, false) AS is_new FROM order_items
"""

KITCHEN_ACTIVE_TAB_SQL = "SELECT * FROM dining_orders WHERE status = 'active'"

LAST_7_DAYS_ORDERS_SQL = "SELECT * FROM dining_orders WHERE created_at >= TIMESTAMP '{cut6}'"

ORDERS_30_DAYS_SQL = "SELECT * FROM dining_orders WHERE created_at >= TIMESTAMP '{cut30}'"
