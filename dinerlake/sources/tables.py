"""Typed scans of the restaurant tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dinerlake import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema (never inferred)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


class Snapshot:
    """Lazy handle on every table of one snapshot folder.

    Attribute access (``snap.dining_orders``) returns the typed DataFrame; each
    table is scanned only by the plans that use it, with Parquet column pruning
    and filter pushdown applied by the optimizer.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)
