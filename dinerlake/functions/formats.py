"""Display formats of the sales charts: Indian digit grouping and short labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A digit that is followed by pairs of digits and then the last three integer
# digits gets a comma after it: 12345678 -> 1,23,45,678.
_GROUP_BEFORE_POINT = r"(\d)(?=(\d\d)*\d{3}\.)"
_GROUP_INTEGER = r"(\d)(?=(\d\d)*\d{3}$)"


def indian_money(column: str | Column) -> Column:
    """Money as text: Indian grouping, two-place fraction without trailing zeros.

    1234.50 -> '1,234.5', 100000.00 -> '1,00,000', null -> '0'. Works on the
    exact decimal's text, so no binary rounding enters.
    """
    c = F.col(column) if isinstance(column, str) else column
    text = F.coalesce(c.cast("decimal(38,2)").cast("string"), F.lit("0.00"))
    grouped = F.regexp_replace(text, _GROUP_BEFORE_POINT, "$1,")
    return F.regexp_replace(grouped, r"\.?0{1,2}$", "")


def indian_count(column: str | Column) -> Column:
    """A whole number as text with Indian grouping; null -> '0'."""
    c = F.col(column) if isinstance(column, str) else column
    text = F.coalesce(c.cast("bigint").cast("string"), F.lit("0"))
    return F.regexp_replace(text, _GROUP_INTEGER, "$1,")
