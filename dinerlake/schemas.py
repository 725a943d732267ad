"""Declared schemas for every restaurant table, log and document.

Every reader in the package applies one of these; nothing is inferred. Money is
``decimal(10,2)`` and every timestamp is ``timestamp_ntz`` (wall-clock time with
no zone), matching the order system's column types.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
NTZ = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


WAITERS = _schema(("id", T.LongType()), ("name", T.StringType()), ("created_at", NTZ))

DAILY_SESSIONS = _schema(
    ("id", T.LongType()),
    ("waiter_id", T.LongType()),
    ("date", T.DateType()),
    ("started_at", NTZ),
)

ORDERS = _schema(
    ("id", T.LongType()),
    ("table_number", T.IntegerType()),
    ("waiter_id", T.LongType()),
    ("status", T.StringType()),
    ("total_amount", MONEY),
    ("created_at", NTZ),
    ("paid_at", NTZ),
    ("session_id", T.LongType()),
)

ORDER_ITEMS = _schema(
    ("id", T.LongType()),
    ("order_id", T.LongType()),
    ("item_name", T.StringType()),
    ("quantity", T.IntegerType()),
    ("price", MONEY),
    ("status", T.StringType()),
    ("added_at", NTZ),
    ("added_by", T.LongType()),
)

CANCELLATIONS = _schema(
    ("id", T.LongType()),
    ("order_id", T.LongType()),
    ("item_id", T.LongType()),
    ("reason", T.StringType()),
    ("canceled_by", T.LongType()),
    ("canceled_at", NTZ),
    ("type", T.StringType()),
)

MENU_ITEMS = _schema(
    ("id", T.LongType()),
    ("name", T.StringType()),
    ("price", MONEY),
    ("category", T.StringType()),
    ("available", T.BooleanType()),
)

COMMAND_ITEM = _schema(
    ("id", T.LongType()),
    ("name", T.StringType()),
    ("quantity", T.IntegerType()),
    ("price", MONEY),
)

ORDER_COMMANDS = _schema(
    ("seq", T.LongType()),
    ("ts", NTZ),
    ("op", T.StringType()),
    ("order_id", T.LongType()),
    ("table_number", T.IntegerType()),
    ("waiter_id", T.LongType()),
    ("session_id", T.LongType()),
    ("item_id", T.LongType()),
    ("reason", T.StringType()),
    ("items", T.ArrayType(COMMAND_ITEM, True)),
)

RAW_REQUESTS = _schema(
    ("seq", T.LongType()),
    ("received_at", NTZ),
    ("method", T.StringType()),
    ("path", T.StringType()),
    ("body", T.StringType()),
)

STAFF_LOGINS = _schema(
    ("seq", T.LongType()),
    ("ts", NTZ),
    ("session_id", T.LongType()),
    ("waiter_id", T.LongType()),
)

CART_DELTAS = _schema(
    ("seq", T.LongType()),
    ("cart_id", T.LongType()),
    ("menu_item_id", T.LongType()),
    ("delta", T.IntegerType()),
)

MENU_CHANGES = _schema(
    ("seq", T.LongType()),
    ("ts", NTZ),
    ("op", T.StringType()),
    ("id", T.LongType()),
    ("name", T.StringType()),
    ("price", MONEY),
    ("category", T.StringType()),
    ("available", T.BooleanType()),
)

STAFF_CHANGES = _schema(
    ("seq", T.LongType()),
    ("ts", NTZ),
    ("op", T.StringType()),
    ("id", T.LongType()),
    ("name", T.StringType()),
)

# A line as nested inside an order document.
DOCUMENT_ITEM = _schema(
    ("id", T.LongType()),
    ("name", T.StringType()),
    ("quantity", T.IntegerType()),
    ("price", MONEY),
    ("status", T.StringType()),
    ("added_at", NTZ),
)

# Table name -> declared schema, for the six snapshot tables and the logs.
TABLES: dict[str, T.StructType] = {
    "waiters": WAITERS,
    "daily_sessions": DAILY_SESSIONS,
    "dining_orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "cancellations": CANCELLATIONS,
    "menu_items": MENU_ITEMS,
    "order_commands": ORDER_COMMANDS,
    "raw_requests": RAW_REQUESTS,
    "staff_logins": STAFF_LOGINS,
    "cart_deltas": CART_DELTAS,
    "menu_changes": MENU_CHANGES,
    "staff_changes": STAFF_CHANGES,
}

SNAPSHOT_TABLES = (
    "waiters",
    "daily_sessions",
    "dining_orders",
    "order_items",
    "cancellations",
    "menu_items",
)

ORDER_COLUMNS = [f.name for f in ORDERS.fields]
