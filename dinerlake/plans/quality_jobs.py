"""Data-quality, ingest, request-decoding and export jobs, with their SQL statements."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerlake import schemas
from dinerlake.operators import documents, quality, reports
from dinerlake.sources import export, requests, snapshot
from dinerlake.sources.tables import Snapshot


def _snapshot_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    s = Snapshot(spark, root)
    return {name: s.table(name) for name in schemas.SNAPSHOT_TABLES}


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """NOT NULL, length, primary-key and session-uniqueness breaches."""
    return quality.constraint_violations(_snapshot_tables(spark, root))


def orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    """Foreign-key values without a parent row, over the eight keys."""
    return quality.orphan_rows(_snapshot_tables(spark, root))


def data_quality_audit(spark: SparkSession, root: str) -> DataFrame:
    """Schema breaches and dangling keys of one snapshot in one report."""
    return quality.data_quality_audit(_snapshot_tables(spark, root))


def write_data_quality_audit(spark: SparkSession, root: str, out_path: str) -> None:
    """Write the audit report as a Parquet table into a new folder."""
    data_quality_audit(spark, root).write.mode("errorifexists").parquet(out_path)


def load_constrained_tables(spark: SparkSession, root: str) -> DataFrame:
    """Every reason for which a row of the six tables can't be loaded under the schema's rules."""
    refused = quality.refused_rows(_snapshot_tables(spark, root))
    return reduce(DataFrame.unionByName, [
        rows.select(F.lit(name).alias("table"), "id", "rule") for name, rows in refused.items()])


def write_constrained_tables(spark: SparkSession, root: str, out_root: str) -> None:
    """Write the rows that can be loaded into a new folder, and the others with their rules below ``quarantine``."""
    tables = _snapshot_tables(spark, root)
    for name, refused in quality.refused_rows(tables).items():
        rules = refused.groupBy("id").agg(F.array_sort(F.collect_set("rule")).alias("rules"))
        rows = tables[name].distinct()
        rows.join(rules, "id", "left_anti").select(*rows.columns).write.mode("errorifexists").parquet(f"{out_root}/{name}.parquet")
        rows.join(rules, "id").write.mode("errorifexists").parquet(f"{out_root}/quarantine/{name}.parquet")


def ingest_order_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Rows read and distinct rows per snapshot table (``snapshot.ingest_order_snapshot`` writes)."""
    for name in schemas.SNAPSHOT_TABLES:
        snapshot.check_stored_types(spark, root, name)
    return snapshot.snapshot_counts(_snapshot_tables(spark, root))


def parse_order_requests(spark: SparkSession, root: str) -> DataFrame:
    """Raw requests decoded into typed commands, errors marked."""
    return requests.parse_order_requests(Snapshot(spark, root).raw_requests)


def write_parsed_requests(spark: SparkSession, root: str, out_root: str) -> None:
    """Write decoded commands and the quarantined raw requests into new folders."""
    raw = Snapshot(spark, root).raw_requests
    parsed = requests.parse_order_requests(raw)
    parsed.write.mode("errorifexists").parquet(f"{out_root}/commands")
    requests.rejected_requests(raw, parsed).write.mode("errorifexists").parquet(f"{out_root}/rejects")


def export_order_documents(spark: SparkSession, root: str) -> DataFrame:
    """Order documents as JSON object texts with nulls kept."""
    s = Snapshot(spark, root)
    return export.as_json_documents(documents.order_documents(s.dining_orders, s.order_items, s.waiters))


def write_order_documents(spark: SparkSession, root: str, out_path: str) -> None:
    """Write one JSON line per order document into a new folder."""
    s = Snapshot(spark, root)
    export.write_documents(documents.order_documents(s.dining_orders, s.order_items, s.waiters), out_path)


def write_sales_report(spark: SparkSession, root: str, out_path: str, period: str = "day") -> None:
    """Export the sales route's rows as JSON lines, nulls kept."""
    export.write_json_lines(reports.sales_report(Snapshot(spark, root).dining_orders, period), out_path)


def seed_if_empty(spark: SparkSession, root: str) -> DataFrame:
    """The menu, or the menu log's adds when the menu is empty."""
    s = Snapshot(spark, root)
    return snapshot.seed_if_empty(s.menu_items, snapshot.seed_rows(s.menu_changes))


def backfill_column(spark: SparkSession, root: str) -> DataFrame:
    """Staff with a ``name_key`` column derived from the name where missing."""
    return snapshot.backfill_column(Snapshot(spark, root).waiters)


def write_backfilled_waiters(spark: SparkSession, root: str, out_path: str, source: str | None = None) -> None:
    """Write the staff table widened by ``name_key`` into a new folder.

    ``source`` reads an earlier widened version instead of the snapshot's
    table (it keeps its ``name_key`` as it is).
    """
    waiters = spark.read.parquet(source) if source else Snapshot(spark, root).waiters
    snapshot.backfill_column(waiters).write.mode("errorifexists").parquet(out_path)


# ---------------------------------------------------------------------------
# SQL statements.

_ROW_RULES_SQL = """
SELECT 'waiters' AS "table", id, 'not_null:name' AS rule FROM waiters WHERE name IS NULL
UNION ALL SELECT 'waiters', id, 'length:name' FROM waiters WHERE length(name) > 255
UNION ALL SELECT 'daily_sessions', id, 'not_null:date' FROM daily_sessions WHERE date IS NULL
UNION ALL SELECT 'dining_orders', id, 'not_null:table_number' FROM dining_orders WHERE table_number IS NULL
UNION ALL SELECT 'dining_orders', id, 'length:status' FROM dining_orders WHERE length(status) > 50
UNION ALL SELECT 'order_items', id, 'not_null:item_name' FROM order_items WHERE item_name IS NULL
UNION ALL SELECT 'order_items', id, 'not_null:quantity' FROM order_items WHERE quantity IS NULL
UNION ALL SELECT 'order_items', id, 'not_null:price' FROM order_items WHERE price IS NULL
UNION ALL SELECT 'order_items', id, 'length:item_name' FROM order_items WHERE length(item_name) > 255
UNION ALL SELECT 'order_items', id, 'length:status' FROM order_items WHERE length(status) > 50
UNION ALL SELECT 'cancellations', id, 'not_null:reason' FROM cancellations WHERE reason IS NULL
UNION ALL SELECT 'cancellations', id, 'length:type' FROM cancellations WHERE length(type) > 50
UNION ALL SELECT 'menu_items', id, 'not_null:name' FROM menu_items WHERE name IS NULL
UNION ALL SELECT 'menu_items', id, 'not_null:price' FROM menu_items WHERE price IS NULL
UNION ALL SELECT 'menu_items', id, 'length:name' FROM menu_items WHERE length(name) > 255
UNION ALL SELECT 'menu_items', id, 'length:category' FROM menu_items WHERE length(category) > 100
"""

_KEY_RULES_SQL = "\n".join(
    f"UNION ALL SELECT '{t}', id, 'primary_key' FROM {t} GROUP BY id HAVING count(*) > 1"
    for t in schemas.SNAPSHOT_TABLES
) + """
UNION ALL SELECT 'daily_sessions', id, 'session_unique' FROM daily_sessions s
WHERE waiter_id IS NOT NULL AND date IS NOT NULL
  AND (SELECT count(*) FROM daily_sessions d WHERE d.waiter_id = s.waiter_id AND d.date = s.date) > 1
"""

CONSTRAINT_VIOLATIONS_SQL = "SELECT DISTINCT * FROM (" + _ROW_RULES_SQL + _KEY_RULES_SQL + ")"

_ORPHANS_SQL = "\nUNION ALL ".join(
    f"SELECT '{child}' AS \"table\", id, '{{prefix}}{column}' AS \"column\" FROM {child} c "
    f"WHERE {column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.id = c.{column})"
    for child, column, parent in quality.FOREIGN_KEYS
)

ORPHAN_ROWS_SQL = "SELECT DISTINCT * FROM (" + _ORPHANS_SQL.replace("{prefix}", "") + ")"

DATA_QUALITY_AUDIT_SQL = (
    "SELECT DISTINCT * FROM (" + _ROW_RULES_SQL + _KEY_RULES_SQL + "\nUNION ALL "
    + _ORPHANS_SQL.replace("{prefix}", "orphan:") + ")"
)

SNAPSHOT_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_read, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS rows_written"
    for t in schemas.SNAPSHOT_TABLES
)

SEED_OR_KEEP_MENU_SQL = """
SELECT id, name, price, category, available FROM menu_items
UNION ALL
SELECT id, name, price, category, true FROM (SELECT DISTINCT * FROM menu_changes WHERE op = 'add')
WHERE NOT EXISTS (SELECT 1 FROM menu_items)
"""

NAME_KEY_SQL = """
SELECT *, CASE WHEN lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) <> ''
               THEN lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) END AS name_key
FROM waiters
"""

_INT_FIELD = ("CASE WHEN json_type(j, '$.{f}') IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
              "AND TRY_CAST(json_extract(j, '$.{f}') AS DOUBLE) = TRY_CAST(TRY_CAST(json_extract(j, '$.{f}') "
              "AS {t}) AS DOUBLE) THEN TRY_CAST(json_extract(j, '$.{f}') AS {t}) END")

PARSED_REQUESTS_SQL = """
WITH r AS (
  SELECT *,
    CASE
      WHEN method = 'POST' AND regexp_full_match(path, '/api/orders') THEN 'create'
      WHEN method = 'POST' AND regexp_full_match(path, '/api/orders/[0-9]+/items') THEN 'add_items'
      WHEN method = 'POST' AND regexp_full_match(path, '/api/orders/[0-9]+/cancel') THEN 'cancel_order'
      WHEN method = 'POST' AND regexp_full_match(path, '/api/orders/[0-9]+/ready') THEN 'ready'
      WHEN method = 'POST' AND regexp_full_match(path, '/api/orders/[0-9]+/pay') THEN 'pay'
      WHEN method = 'POST' AND regexp_full_match(path, '/api/items/[0-9]+/cancel') THEN 'cancel_item'
      WHEN method = 'DELETE' AND regexp_full_match(path, '/api/manager/orders/[0-9]+') THEN 'delete'
      WHEN method = 'POST' AND regexp_full_match(path, '/api/session/start') THEN 'session_start'
    END AS op,
    TRY_CAST(regexp_extract(path, '[0-9]+') AS BIGINT) AS path_id,
    body IS NULL OR body = '' AS empty,
    CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' THEN body::JSON END AS j
  FROM raw_requests)
SELECT seq, received_at, op,
  CASE WHEN op IN ('add_items', 'cancel_order', 'ready', 'pay', 'delete') THEN path_id END AS order_id,
  CASE WHEN op = 'cancel_item' THEN path_id END AS item_id,
  {table_number} AS table_number,
  {waiter_id} AS waiter_id,
  {session_id} AS session_id,
  CASE WHEN json_type(j, '$.reason') = 'VARCHAR' THEN json_extract_string(j, '$.reason') END AS reason,
  CASE WHEN json_type(j, '$.items') = 'ARRAY' THEN
    list_transform(CAST(json_extract(j, '$.items') AS JSON[]), lambda x: {
      'name': CASE WHEN json_type(x) = 'OBJECT' AND json_type(x, '$.name') = 'VARCHAR'
                   THEN json_extract_string(x, '$.name') END,
      'quantity': CASE WHEN json_type(x) = 'OBJECT' THEN {quantity} END,
      'price': CASE WHEN json_type(x) = 'OBJECT' AND json_type(x, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                    THEN TRY_CAST(json_extract(x, '$.price') AS DECIMAL(10,2)) END})
  END AS items,
  CASE WHEN op IS NULL THEN 'unknown_route'
       WHEN (NOT empty AND j IS NULL) OR (empty AND op IN ('create', 'add_items')) THEN 'malformed' END AS error
FROM r
""".replace("{table_number}", _INT_FIELD.format(f="tableNumber", t="INTEGER")) \
   .replace("{waiter_id}", _INT_FIELD.format(f="waiterId", t="BIGINT")) \
   .replace("{session_id}", _INT_FIELD.format(f="sessionId", t="BIGINT")) \
   .replace("{quantity}", _INT_FIELD.replace("j, ", "x, ").format(f="quantity", t="INTEGER"))


REFUSED_ROWS_SQL = """
WITH r AS ({rules}),
bad_w AS (SELECT DISTINCT id FROM r WHERE "table" = 'waiters'),
w AS (SELECT id FROM waiters WHERE id NOT IN (SELECT id FROM bad_w)),
rs AS (SELECT id, rule FROM r WHERE "table" = 'daily_sessions'
  UNION SELECT id, 'session_unique' FROM daily_sessions a WHERE EXISTS (
    SELECT 1 FROM daily_sessions b WHERE b.id < a.id AND b.waiter_id = a.waiter_id AND b.date = a.date)
  UNION SELECT id, 'orphan:waiter_id' FROM daily_sessions WHERE waiter_id IS NOT NULL AND waiter_id NOT IN (FROM w)),
s AS (SELECT id FROM daily_sessions WHERE id NOT IN (SELECT id FROM rs)),
ro AS (SELECT id, rule FROM r WHERE "table" = 'dining_orders'
  UNION SELECT id, 'orphan:waiter_id' FROM dining_orders WHERE waiter_id IS NOT NULL AND waiter_id NOT IN (FROM w)
  UNION SELECT id, 'orphan:session_id' FROM dining_orders WHERE session_id IS NOT NULL AND session_id NOT IN (FROM s)),
o AS (SELECT id FROM dining_orders WHERE id NOT IN (SELECT id FROM ro)),
ri AS (SELECT id, rule FROM r WHERE "table" = 'order_items'
  UNION SELECT id, 'orphan:order_id' FROM order_items WHERE order_id IS NOT NULL AND order_id NOT IN (FROM o)
  UNION SELECT id, 'orphan:added_by' FROM order_items WHERE added_by IS NOT NULL AND added_by NOT IN (FROM w)),
i AS (SELECT id FROM order_items WHERE id NOT IN (SELECT id FROM ri)),
rc AS (SELECT id, rule FROM r WHERE "table" = 'cancellations'
  UNION SELECT id, 'orphan:order_id' FROM cancellations WHERE order_id IS NOT NULL AND order_id NOT IN (FROM o)
  UNION SELECT id, 'orphan:item_id' FROM cancellations WHERE item_id IS NOT NULL AND item_id NOT IN (FROM i)
  UNION SELECT id, 'orphan:canceled_by' FROM cancellations WHERE canceled_by IS NOT NULL AND canceled_by NOT IN (FROM w))
SELECT DISTINCT "table", id, rule FROM r WHERE "table" IN ('waiters', 'menu_items')
UNION ALL SELECT 'daily_sessions', * FROM rs UNION ALL SELECT 'dining_orders', * FROM ro
UNION ALL SELECT 'order_items', * FROM ri UNION ALL SELECT 'cancellations', * FROM rc
""".replace("{rules}", _ROW_RULES_SQL)
