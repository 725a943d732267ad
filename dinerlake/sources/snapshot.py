"""Snapshot ingestion, first-run seeding and column backfill.

Parquet has no in-place update, so every job that changes a table writes a new
version into a new folder and never over its input; a rerun writes the same
rows again into its own folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerlake import schemas
from dinerlake.sources.tables import table_path


class SchemaMismatch(ValueError):
    """A stored column's type differs from the declared one."""


def check_stored_types(spark: SparkSession, root: str, name: str) -> None:
    """Fail when a stored column has another type than declared (names are matched).

    Reads only the Parquet footer's schema; nothing is inferred from the data.
    """
    stored = {f.name: f.dataType for f in spark.read.parquet(table_path(root, name)).schema.fields}
    for field in schemas.TABLES[name].fields:
        if field.name in stored and stored[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{name}.{field.name}: stored {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")


def distinct_row_counts(name: str, df: DataFrame) -> DataFrame:
    """``(table_name, rows_read, rows_written)`` in one aggregation pass.

    Grouping on every column counts each distinct row's copies; summing those
    counts gives the rows read, counting the groups the rows written.
    """
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return copies.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.count(F.lit(1)).alias("rows_written"),
    ).select(F.lit(name).alias("table_name"), "rows_read", "rows_written")


def snapshot_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows read and distinct rows per table, as an ingest would write them."""
    return reduce(DataFrame.unionByName, [distinct_row_counts(n, df) for n, df in tables.items()])


def ingest_order_snapshot(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Write the six tables, typed and without exact repeats, under ``out_root``.

    Fails before writing anything when a stored type does not match. Returns the
    per-table counts of rows read and rows written.
    """
    for name in schemas.SNAPSHOT_TABLES:
        check_stored_types(spark, root, name)
    counts = []
    for name in schemas.SNAPSHOT_TABLES:
        df = spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))
        df.distinct().write.mode("errorifexists").parquet(table_path(out_root, name))
        counts.append(distinct_row_counts(name, df))
    return reduce(DataFrame.unionByName, counts)


def seed_rows(menu_changes: DataFrame) -> DataFrame:
    """Starting dishes: the menu log's adds, each seq once, available."""
    adds = menu_changes.where(F.col("op") == "add").dropDuplicates(["seq"])
    return adds.select("id", "name", "price", "category", F.lit(True).alias("available"))


def seed_if_empty(target: DataFrame, seeds: DataFrame) -> DataFrame:
    """``seeds`` when ``target`` has no rows, else ``target`` unchanged.

    Declarative: the seeds are anti-joined on a constant key against at most one
    target row, so no count is needed and running on the output changes nothing.
    """
    marker = target.select(F.lit(1).alias("_k")).limit(1)
    fill = seeds.withColumn("_k", F.lit(1)).join(marker, "_k", "left_anti").drop("_k")
    return target.select(*seeds.columns).unionByName(fill)


def seed_menu_table(spark: SparkSession, target_path: str, seeds: DataFrame, out_path: str) -> bool:
    """Create the menu at ``target_path`` if absent, seed it if empty.

    Writes ``out_path`` only when the target was empty or missing; returns
    whether it wrote.
    """
    try:
        target = spark.read.schema(schemas.MENU_ITEMS).parquet(target_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        spark.createDataFrame([], schemas.MENU_ITEMS).write.mode("errorifexists").parquet(target_path)
        target = spark.read.schema(schemas.MENU_ITEMS).parquet(target_path)
    if not target.isEmpty():
        return False
    seed_if_empty(target, seeds).write.mode("errorifexists").parquet(out_path)
    return True


def backfill_column(table: DataFrame, column: str = "name_key", source: str = "name") -> DataFrame:
    """Add ``column`` = lower-cased, blank-trimmed ``source`` where that is non-empty.

    A table that already has the column is returned unchanged, so running twice
    equals running once.
    """
    if column in table.columns:
        return table
    key = F.lower(F.regexp_replace(F.col(source), r"^\s+|\s+$", ""))
    return table.withColumn(column, F.when(key != "", key))
