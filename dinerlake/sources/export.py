"""JSON export of reports and order documents, with every field present."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# to_json drops null fields and cuts times to milliseconds unless told otherwise;
# exports keep nulls as JSON null and times to the microsecond.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def as_json_documents(docs: DataFrame, key: str = "id") -> DataFrame:
    """``(key, document)``: each row as one JSON object text, nulls written as null.

    Decimals keep their exact two-place value; nested arrays keep their order.
    """
    body = F.to_json(F.struct(*[F.col(c) for c in docs.columns]), JSON_OPTIONS)
    return docs.select(F.col(key), body.alias("document"))


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON lines into a new folder, nulls kept."""
    df.write.mode("errorifexists").options(**JSON_OPTIONS).json(path)


def write_documents(docs: DataFrame, path: str) -> None:
    """Write one JSON document per line (the ``document`` text as is) into a new folder."""
    as_json_documents(docs).select("document").write.mode("errorifexists").text(path)
