"""Change jobs: apply a log of requests to a snapshot and return (or write) the new version.

Each ``(spark, root)`` job returns the new version of the table the change is
about; ``write_*`` functions write every changed table and the refused requests
into a new folder, never over the input snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dinerlake.operators import changes, commands
from dinerlake.sources.tables import Snapshot


def validate_order_commands(spark: SparkSession, root: str) -> DataFrame:
    """First error code of every new-order request."""
    return commands.validate_order_commands(Snapshot(spark, root).order_commands)


def command_totals(spark: SparkSession, root: str) -> DataFrame:
    """Amount of every create and add-items request."""
    return commands.command_totals(Snapshot(spark, root).order_commands)


def admit_orders(spark: SparkSession, root: str) -> DataFrame:
    """Acceptance of valid creates by the one-active-order-per-table rule."""
    s = Snapshot(spark, root)
    return commands.admit_orders(s.order_commands, s.dining_orders)


def create_orders_change(spark: SparkSession, root: str) -> changes.OrderChange:
    s = Snapshot(spark, root)
    return changes.create_orders(s.order_commands, s.dining_orders, s.order_items, s.waiters, s.daily_sessions,
                                 s.cancellations)


def add_items_change(spark: SparkSession, root: str) -> changes.OrderChange:
    s = Snapshot(spark, root)
    return changes.add_items(s.order_commands, s.dining_orders, s.order_items, s.cancellations)


def cancel_orders_change(spark: SparkSession, root: str) -> changes.OrderChange:
    s = Snapshot(spark, root)
    return changes.cancel_orders(s.order_commands, s.dining_orders, s.order_items, s.cancellations)


def cancel_items_change(spark: SparkSession, root: str) -> changes.OrderChange:
    s = Snapshot(spark, root)
    return changes.cancel_items(s.order_commands, s.dining_orders, s.order_items, s.cancellations)


def delete_orders_change(spark: SparkSession, root: str) -> changes.OrderChange:
    s = Snapshot(spark, root)
    return changes.delete_orders(s.order_commands, s.dining_orders, s.order_items, s.cancellations)


def create_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders after admitting the log's new-order requests."""
    return create_orders_change(spark, root).orders


def add_items(spark: SparkSession, root: str) -> DataFrame:
    """Orders after the log's add-items requests."""
    return add_items_change(spark, root).orders


def cancel_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders after the log's order cancellations."""
    return cancel_orders_change(spark, root).orders


def cancel_items(spark: SparkSession, root: str) -> DataFrame:
    """Orders after the log's line cancellations."""
    return cancel_items_change(spark, root).orders


def mark_ready(spark: SparkSession, root: str) -> DataFrame:
    """Orders after the log's ready requests."""
    s = Snapshot(spark, root)
    return changes.mark_ready(s.order_commands, s.dining_orders).table


def mark_paid(spark: SparkSession, root: str) -> DataFrame:
    """Orders after the log's payments."""
    s = Snapshot(spark, root)
    return changes.mark_paid(s.order_commands, s.dining_orders).table


def delete_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders after the log's deletions."""
    return delete_orders_change(spark, root).orders


def upsert_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions after the logins."""
    s = Snapshot(spark, root)
    return changes.upsert_sessions(s.staff_logins, s.daily_sessions, s.waiters).table


def add_menu_items(spark: SparkSession, root: str) -> DataFrame:
    """Menu after the log's adds."""
    s = Snapshot(spark, root)
    return changes.add_menu_items(s.menu_changes, s.menu_items).table


def update_menu_items(spark: SparkSession, root: str) -> DataFrame:
    """Menu after the log's updates."""
    s = Snapshot(spark, root)
    return changes.update_menu_items(s.menu_changes, s.menu_items).table


def delete_menu_items(spark: SparkSession, root: str) -> DataFrame:
    """Menu after the log's deletes."""
    s = Snapshot(spark, root)
    return changes.delete_menu_items(s.menu_changes, s.menu_items).table


def add_waiters(spark: SparkSession, root: str) -> DataFrame:
    """Staff after the log's adds."""
    s = Snapshot(spark, root)
    return changes.add_waiters(s.staff_changes, s.waiters).table


def delete_waiters(spark: SparkSession, root: str) -> DataFrame:
    """Staff after the log's deletes, referenced staff kept."""
    s = Snapshot(spark, root)
    return changes.delete_waiters(s.staff_changes, s.waiters, s.daily_sessions, s.dining_orders,
                                  s.order_items, s.cancellations).table


def apply_menu_changes_change(spark: SparkSession, root: str) -> changes.TableChange:
    s = Snapshot(spark, root)
    return changes.apply_menu_changes(s.menu_changes, s.menu_items)


def apply_staff_changes_change(spark: SparkSession, root: str) -> changes.TableChange:
    s = Snapshot(spark, root)
    return changes.apply_staff_changes(s.staff_changes, s.waiters, s.daily_sessions, s.dining_orders,
                                       s.order_items, s.cancellations)


def apply_menu_changes(spark: SparkSession, root: str) -> DataFrame:
    """The menu after the whole edit log."""
    return apply_menu_changes_change(spark, root).table


def apply_staff_changes(spark: SparkSession, root: str) -> DataFrame:
    """The staff after the whole edit log."""
    return apply_staff_changes_change(spark, root).table


def write_order_change(result: changes.OrderChange, out_root: str) -> None:
    """Write the new orders, lines and cancellations and the rejects into ``out_root``."""
    result.orders.write.mode("errorifexists").parquet(f"{out_root}/dining_orders.parquet")
    result.items.write.mode("errorifexists").parquet(f"{out_root}/order_items.parquet")
    result.cancellations.write.mode("errorifexists").parquet(f"{out_root}/cancellations.parquet")
    result.rejects.write.mode("errorifexists").parquet(f"{out_root}/rejects.parquet")


def write_table_change(result: changes.TableChange, name: str, out_root: str) -> None:
    """Write a changed table, its rejects and any events into ``out_root``."""
    result.table.write.mode("errorifexists").parquet(f"{out_root}/{name}.parquet")
    result.rejects.write.mode("errorifexists").parquet(f"{out_root}/rejects.parquet")
    if result.events is not None:
        result.events.write.mode("errorifexists").parquet(f"{out_root}/events.parquet")


# ---------------------------------------------------------------------------
# SQL statements.

_CREATES = "SELECT DISTINCT ON (seq) * FROM order_commands WHERE op = 'create'"

_VALIDATION_CASE = """CASE
  WHEN table_number IS NULL OR table_number = 0 OR waiter_id IS NULL OR waiter_id = 0
       OR items IS NULL OR len(items) = 0 THEN 'missing_fields'
  WHEN table_number < 1 THEN 'invalid_table'
  WHEN list_bool_or(list_transform(items, lambda i: i.name IS NULL OR i.name = '' OR i.quantity IS NULL
       OR i.quantity = 0 OR i.price IS NULL OR i.price = 0 OR i.quantity < 1 OR i.price < 0)) THEN 'invalid_item'
END"""

ORDER_REQUEST_ERRORS_SQL = f"SELECT seq, order_id, {_VALIDATION_CASE} AS error FROM ({_CREATES})"

REQUEST_AMOUNTS_SQL = """
SELECT seq, order_id,
       CASE WHEN len(items) = 0 THEN 0
            WHEN list_bool_or(list_transform(items, lambda i: i.price IS NULL OR i.quantity IS NULL)) THEN NULL
            ELSE list_sum(list_transform(items, lambda i: i.price * i.quantity)) END AS amount
FROM (SELECT DISTINCT ON (seq) * FROM order_commands WHERE op IN ('create', 'add_items') AND items IS NOT NULL)
"""

_BUSY = "SELECT table_number FROM dining_orders WHERE status = 'active' AND table_number IS NOT NULL"

ADMISSION_SQL = f"""
WITH v AS (SELECT * FROM ({_CREATES}) WHERE ({_VALIDATION_CASE}) IS NULL),
f AS (SELECT table_number, min(seq) AS first FROM v WHERE table_number NOT IN ({_BUSY}) GROUP BY table_number)
SELECT v.seq, v.order_id, v.table_number, coalesce(v.seq = f.first, false) AS accepted,
       CASE WHEN coalesce(v.seq = f.first, false) THEN NULL ELSE 'table_busy' END AS error
FROM v LEFT JOIN f ON f.table_number = v.table_number
"""

CREATED_ORDERS_SQL = f"""
WITH v AS (
  SELECT *, CASE WHEN ({_VALIDATION_CASE}) IS NOT NULL THEN ({_VALIDATION_CASE})
                 WHEN order_id IN (SELECT id FROM dining_orders)
                   OR (waiter_id IS NOT NULL AND waiter_id NOT IN (SELECT id FROM waiters))
                   OR (session_id IS NOT NULL AND session_id NOT IN (SELECT id FROM daily_sessions))
                 THEN 'constraint' END AS err
  FROM ({_CREATES})),
ok AS (SELECT * FROM v WHERE err IS NULL AND table_number NOT IN ({_BUSY})),
acc AS (SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY table_number ORDER BY seq) = 1)
SELECT * FROM dining_orders
UNION ALL
SELECT order_id, table_number, waiter_id, 'active',
       CAST(list_sum(list_transform(items, lambda i: i.price * i.quantity)) AS DECIMAL(10,2)), ts, NULL, session_id
FROM acc
"""

_ORDER_WITH_DELTA = """
SELECT o.id, o.table_number, o.waiter_id, o.status,
       CASE WHEN d.delta IS NULL THEN o.total_amount ELSE CAST(o.total_amount + d.delta AS DECIMAL(10,2)) END,
       o.created_at, o.paid_at, o.session_id
FROM dining_orders o LEFT JOIN d ON d.order_id = o.id
"""

ITEMS_ADDED_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) * FROM order_commands WHERE op = 'add_items'),
a AS (SELECT * FROM c WHERE order_id IN (SELECT id FROM dining_orders) AND items IS NOT NULL AND len(items) > 0
      AND NOT list_bool_or(list_transform(items, lambda i: i.name IS NULL OR i.quantity IS NULL OR i.price IS NULL))),
d AS (SELECT order_id, sum(list_sum(list_transform(items, lambda i: i.price * i.quantity))) AS delta
      FROM a GROUP BY order_id)
""" + _ORDER_WITH_DELTA

ORDERS_CANCELLED_SQL = """
WITH a AS (SELECT DISTINCT order_id FROM order_commands
           WHERE op = 'cancel_order' AND reason IS NOT NULL AND order_id IN (SELECT id FROM dining_orders))
SELECT id, table_number, waiter_id, CASE WHEN id IN (SELECT order_id FROM a) THEN 'cancelled' ELSE status END,
       total_amount, created_at, paid_at, session_id
FROM dining_orders
"""

LINES_CANCELLED_SQL = """
WITH c AS (SELECT DISTINCT ON (seq) * FROM order_commands WHERE op = 'cancel_item'),
l AS (SELECT DISTINCT id, order_id, price * quantity AS amount FROM order_items),
a AS (SELECT c.seq, l.order_id, l.amount FROM c JOIN l ON l.id = c.item_id WHERE c.reason IS NOT NULL),
d AS (SELECT order_id, -sum(amount) AS delta FROM a GROUP BY order_id)
""" + _ORDER_WITH_DELTA

ORDERS_READIED_SQL = """
SELECT id, table_number, waiter_id,
       CASE WHEN id IN (SELECT order_id FROM order_commands WHERE op = 'ready') THEN 'ready' ELSE status END,
       total_amount, created_at, paid_at, session_id
FROM dining_orders
"""

ORDERS_PAID_SQL = """
WITH p AS (SELECT order_id, arg_max(ts, seq) AS ts FROM order_commands WHERE op = 'pay' GROUP BY order_id)
SELECT o.id, o.table_number, o.waiter_id, CASE WHEN p.order_id IS NULL THEN o.status ELSE 'paid' END,
       o.total_amount, o.created_at, CASE WHEN p.order_id IS NULL THEN o.paid_at ELSE p.ts END, o.session_id
FROM dining_orders o LEFT JOIN p ON p.order_id = o.id
"""

ORDERS_LEFT_AFTER_DELETES_SQL = """
SELECT * FROM dining_orders WHERE id NOT IN (SELECT order_id FROM order_commands WHERE op = 'delete')
"""

SESSIONS_AFTER_LOGINS_SQL = """
WITH l AS (SELECT DISTINCT ON (seq) * FROM staff_logins
           WHERE waiter_id IS NOT NULL AND waiter_id IN (SELECT id FROM waiters)),
p AS (SELECT waiter_id, CAST(ts AS DATE) AS date, arg_max(ts, seq) AS start, arg_min(session_id, seq) AS new_id
      FROM l GROUP BY 1, 2)
SELECT s.id, s.waiter_id, s.date, coalesce(p.start, s.started_at) AS started_at
FROM daily_sessions s LEFT JOIN p ON p.waiter_id = s.waiter_id AND p.date = s.date
UNION ALL
SELECT new_id, waiter_id, date, start FROM p
WHERE NOT EXISTS (SELECT 1 FROM daily_sessions s WHERE s.waiter_id = p.waiter_id AND s.date = p.date)
"""

MENU_AFTER_ADDS_SQL = """
WITH v AS (SELECT DISTINCT ON (seq) * FROM menu_changes
           WHERE op = 'add' AND name IS NOT NULL AND price IS NOT NULL AND id NOT IN (SELECT id FROM menu_items)),
a AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1)
SELECT * FROM menu_items UNION ALL SELECT id, name, price, category, true FROM a
"""

MENU_AFTER_UPDATES_SQL = """
WITH a AS (SELECT DISTINCT ON (seq) * FROM menu_changes
           WHERE op = 'update' AND id IN (SELECT id FROM menu_items) AND name IS NOT NULL AND price IS NOT NULL),
l AS (SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
SELECT m.id,
       CASE WHEN l.id IS NULL THEN m.name ELSE l.name END,
       CASE WHEN l.id IS NULL THEN m.price ELSE l.price END,
       CASE WHEN l.id IS NULL THEN m.category ELSE l.category END,
       CASE WHEN l.id IS NULL THEN m.available ELSE coalesce(l.available, true) END
FROM menu_items m LEFT JOIN l ON l.id = m.id
"""

MENU_AFTER_DELETES_SQL = """
SELECT * FROM menu_items WHERE id NOT IN (SELECT id FROM menu_changes WHERE op = 'delete')
"""

STAFF_AFTER_ADDS_SQL = """
WITH v AS (SELECT DISTINCT ON (seq) * FROM staff_changes
           WHERE op = 'add' AND name IS NOT NULL AND id NOT IN (SELECT id FROM waiters)),
a AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1)
SELECT * FROM waiters UNION ALL SELECT id, name, ts FROM a
"""

_REFERENCED = """
SELECT waiter_id AS id FROM daily_sessions UNION SELECT waiter_id FROM dining_orders
UNION SELECT added_by FROM order_items UNION SELECT canceled_by FROM cancellations
"""

STAFF_AFTER_DELETES_SQL = f"""
SELECT * FROM waiters WHERE id NOT IN (
  SELECT id FROM staff_changes WHERE op = 'delete'
  AND id NOT IN (SELECT id FROM ({_REFERENCED}) WHERE id IS NOT NULL))
"""

# A plain fold of each id's edits in seq order, starting from the stored menu.
MENU_AFTER_LOG_SQL = """
WITH RECURSIVE c AS (SELECT DISTINCT ON (seq) * FROM menu_changes),
o AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn FROM c),
ids AS (SELECT DISTINCT id FROM o),
f(id, rn, ex, name, price, category, available) AS (
  SELECT i.id, 0, m.id IS NOT NULL, m.name, m.price, m.category, m.available
  FROM ids i LEFT JOIN menu_items m ON m.id = i.id
  UNION ALL
  SELECT f.id, o.rn,
    CASE WHEN o.op = 'add' AND o.name IS NOT NULL AND o.price IS NOT NULL THEN true
         WHEN o.op = 'delete' THEN false ELSE f.ex END,
    CASE WHEN o.op = 'add' AND NOT f.ex AND o.name IS NOT NULL AND o.price IS NOT NULL THEN o.name
         WHEN o.op = 'update' AND f.ex AND o.name IS NOT NULL AND o.price IS NOT NULL THEN o.name ELSE f.name END,
    CASE WHEN o.op = 'add' AND NOT f.ex AND o.name IS NOT NULL AND o.price IS NOT NULL THEN o.price
         WHEN o.op = 'update' AND f.ex AND o.name IS NOT NULL AND o.price IS NOT NULL THEN o.price ELSE f.price END,
    CASE WHEN o.op = 'add' AND NOT f.ex AND o.name IS NOT NULL AND o.price IS NOT NULL THEN o.category
         WHEN o.op = 'update' AND f.ex AND o.name IS NOT NULL AND o.price IS NOT NULL THEN o.category
         ELSE f.category END,
    CASE WHEN o.op = 'add' AND NOT f.ex AND o.name IS NOT NULL AND o.price IS NOT NULL THEN true
         WHEN o.op = 'update' AND f.ex AND o.name IS NOT NULL AND o.price IS NOT NULL
           THEN coalesce(o.available, true)
         ELSE f.available END
  FROM f JOIN o ON o.id = f.id AND o.rn = f.rn + 1),
last AS (SELECT id, max(rn) AS rn FROM f GROUP BY id)
SELECT * FROM menu_items WHERE id NOT IN (SELECT id FROM ids)
UNION ALL
SELECT f.id, f.name, f.price, f.category, f.available FROM f JOIN last USING (id, rn) WHERE f.ex
"""

STAFF_AFTER_LOG_SQL = f"""
WITH RECURSIVE c AS (SELECT DISTINCT ON (seq) * FROM staff_changes),
refs AS ({_REFERENCED}),
o AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn,
             id IN (SELECT id FROM refs WHERE id IS NOT NULL) AS referenced FROM c),
ids AS (SELECT DISTINCT id FROM o),
f(id, rn, ex, name, created_at) AS (
  SELECT i.id, 0, w.id IS NOT NULL, w.name, w.created_at FROM ids i LEFT JOIN waiters w ON w.id = i.id
  UNION ALL
  SELECT f.id, o.rn,
    CASE WHEN o.op = 'add' AND o.name IS NOT NULL THEN true
         WHEN o.op = 'delete' AND NOT o.referenced THEN false ELSE f.ex END,
    CASE WHEN o.op = 'add' AND NOT f.ex AND o.name IS NOT NULL THEN o.name ELSE f.name END,
    CASE WHEN o.op = 'add' AND NOT f.ex AND o.name IS NOT NULL THEN o.ts ELSE f.created_at END
  FROM f JOIN o ON o.id = f.id AND o.rn = f.rn + 1),
last AS (SELECT id, max(rn) AS rn FROM f GROUP BY id)
SELECT * FROM waiters WHERE id NOT IN (SELECT id FROM ids)
UNION ALL
SELECT f.id, f.name, f.created_at FROM f JOIN last USING (id, rn) WHERE f.ex
"""
