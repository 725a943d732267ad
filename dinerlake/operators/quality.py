"""Data-quality checks over one snapshot: schema rules and dangling foreign keys.

The order system declares NOT NULL, length, primary-key and uniqueness rules
and eight foreign keys, but data that arrives by other routes is not held to
them. These jobs report every breach as ``(table, id, rule)`` rows, so a clean
snapshot gives an empty report.

Each table is read once per kind of check. Row rules are evaluated in one pass
(an array of the rules a row breaks, exploded); key rules are aggregates with
map-side combining; foreign keys are anti joins whose parent side is only the
key column, broadcast when a bounded count proves it small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerlake.operators.shaping import broadcast_if_small
from dinerlake.session import cut_lineage

# NOT NULL columns per table (beyond the id).
NOT_NULL = {
    "waiters": ["name"],
    "daily_sessions": ["date"],
    "dining_orders": ["table_number"],
    "order_items": ["item_name", "quantity", "price"],
    "cancellations": ["reason"],
    "menu_items": ["name", "price"],
}

# Character limits of the varchar columns.
MAX_LENGTH = {
    "waiters": {"name": 255},
    "dining_orders": {"status": 50},
    "order_items": {"item_name": 255, "status": 50},
    "cancellations": {"type": 50},
    "menu_items": {"name": 255, "category": 100},
}

# Foreign keys: (child table, column, parent table). Every parent key is ``id``.
FOREIGN_KEYS = [
    ("daily_sessions", "waiter_id", "waiters"),
    ("dining_orders", "waiter_id", "waiters"),
    ("dining_orders", "session_id", "daily_sessions"),
    ("order_items", "order_id", "dining_orders"),
    ("order_items", "added_by", "waiters"),
    ("cancellations", "order_id", "dining_orders"),
    ("cancellations", "item_id", "order_items"),
    ("cancellations", "canceled_by", "waiters"),
]

_OUT = ["table", "id", "rule"]


def _row_rules(name: str, df: DataFrame) -> DataFrame | None:
    checks = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in NOT_NULL.get(name, [])]
    checks += [F.when(F.char_length(c) > n, F.lit(f"length:{c}")) for c, n in MAX_LENGTH.get(name, {}).items()]
    if not checks:
        return None
    broken = df.select("id", F.explode(F.array_compact(F.array(*checks))).alias("rule"))
    return broken.select(F.lit(name).alias("table"), "id", "rule")


def _primary_key(name: str, df: DataFrame) -> DataFrame:
    repeated = df.groupBy("id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return repeated.select(F.lit(name).alias("table"), "id", F.lit("primary_key").alias("rule"))


def _session_unique(sessions: DataFrame) -> DataFrame:
    keyed = sessions.where(F.col("waiter_id").isNotNull() & F.col("date").isNotNull())
    pairs = keyed.groupBy("waiter_id", "date").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    rows = keyed.join(pairs.select("waiter_id", "date"), ["waiter_id", "date"], "left_semi")
    return rows.select(F.lit("daily_sessions").alias("table"), "id", F.lit("session_unique").alias("rule"))


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct ``(table, id, rule)`` for NOT NULL, length, primary-key and session rules.

    ``tables`` maps the six table names to their DataFrames.
    """
    parts = []
    for name, df in tables.items():
        rules = _row_rules(name, df)
        if rules is not None:
            parts.append(rules)
        parts.append(_primary_key(name, df))
    parts.append(_session_unique(tables["daily_sessions"]))
    return reduce(DataFrame.unionByName, parts).distinct()


def orphan_rows(tables: dict[str, DataFrame], label: str = "{column}") -> DataFrame:
    """Distinct ``(table, id, column)`` for non-null foreign keys without a parent row.

    The third column is the key's name, written as ``label`` formats it.
    """
    parts = []
    for child, column, parent in FOREIGN_KEYS:
        keys = tables[child].where(F.col(column).isNotNull()).select("id", F.col(column).alias("_key"))
        # Repeated parent ids do not change an anti join, so no distinct is needed.
        parent_ids = broadcast_if_small(tables[parent].select(F.col("id").alias("_key")))
        dangling = keys.join(parent_ids, "_key", "left_anti")
        parts.append(dangling.select(F.lit(child).alias("table"), "id",
                                     F.lit(label.format(column=column)).alias("column")))
    return reduce(DataFrame.unionByName, parts).distinct()


def data_quality_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Schema breaches and dangling keys together, as ``(table, id, rule)``."""
    orphans = orphan_rows(tables, "orphan:{column}").withColumnRenamed("column", "rule")
    return constraint_violations(tables).unionByName(orphans).distinct()


# Every table after the tables its keys point to.
LOAD_ORDER = ("waiters", "daily_sessions", "dining_orders", "order_items", "cancellations", "menu_items")


def refused_rows(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """For each table ``(id, rule)`` of the rows that a database with the schema's rules would not load.

    Of several sessions of one waiter and day the one with the lowest id is
    loaded. A key is refused when its parent is missing or itself refused, so
    tables are decided parents first; each decision is stored before the next.
    """
    refused: dict[str, DataFrame] = {}
    for name in LOAD_ORDER:
        rows = tables[name]
        parts = [_row_rules(name, rows).select("id", "rule")]
        if name == "daily_sessions":
            keyed = rows.where("waiter_id is not null and date is not null").select("id", "waiter_id", "date")
            first = keyed.groupBy("waiter_id", "date").agg(F.min("id").alias("_first"))
            parts.append(keyed.join(first, ["waiter_id", "date"]).where("id > _first").select(
                "id", F.lit("session_unique").alias("rule")))
        for column, parent in [(c, p) for child, c, p in FOREIGN_KEYS if child == name]:
            loaded = tables[parent].select("id").join(refused[parent].select("id"), "id", "left_anti").withColumnRenamed("id", "_key")
            keys = rows.where(F.col(column).isNotNull()).select("id", F.col(column).alias("_key"))
            parts.append(keys.join(loaded, "_key", "left_anti").select("id", F.lit(f"orphan:{column}").alias("rule")))
        refused[name] = cut_lineage(reduce(DataFrame.unionByName, parts).distinct())
    return refused
