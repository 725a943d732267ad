"""Typed, partitioned reads of the restaurant tables from a live SQL database.

The order system keeps its tables in a relational database. Reading one table
through a single JDBC connection would funnel it through one task, so reads are
split into ``partitions`` ranges of the ``id`` key between its smallest and
largest value (found by one bounds query) and fetched in parallel. Column types
are forced to the declared schema; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dinerlake import schemas

def _custom_schema(name: str) -> str:
    """The declared column types of ``name`` in the form of the JDBC ``customSchema`` option."""
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schemas.TABLES[name].fields)


def id_bounds(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> tuple[int, int] | None:
    """Smallest and largest ``id`` of ``table`` (None for an empty table)."""
    query = f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def read_table_jdbc(spark: SparkSession, url: str, name: str, properties: dict[str, str] | None = None,
                    partitions: int = 64, db_table: str | None = None) -> DataFrame:
    """Read table ``name`` over JDBC in ``partitions`` id ranges, typed as declared.

    ``db_table`` is the table's name in the database when it differs (the order
    table is ``orders`` there, ``dining_orders`` here).
    """
    props = dict(properties or {})
    props.setdefault("fetchsize", "10000")
    props["customSchema"] = _custom_schema(name)
    source = db_table or name
    bounds = id_bounds(spark, url, source, props)
    if bounds is None:
        return spark.createDataFrame([], schemas.TABLES[name])
    lo, hi = bounds
    df = spark.read.jdbc(url, source, column="id", lowerBound=lo, upperBound=hi + 1,
                         numPartitions=max(1, min(partitions, hi - lo + 1)), properties=props)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schemas.TABLES[name].fields])
