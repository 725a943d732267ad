"""Text matching and category ranking used by the menu screens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Course order of the order screen: category -> rank; any other value ranks 999.
COURSE_RANKS = {"Starter": 0, "Main": 1, "Bread": 2, "Side": 3, "Dessert": 4, "Drink": 5}
OTHER_COURSE = 999


def name_contains(column: str | Column, text: str) -> Column:
    """Case-insensitive literal substring match (``%`` and ``_`` are ordinary).

    ``contains`` on lower-cased strings, not ``like``, so the search text needs no
    escaping; an empty text matches every non-null name.
    """
    c = F.col(column) if isinstance(column, str) else column
    return F.lower(c).contains(F.lower(F.lit(text)))


def course_rank(column: str | Column) -> Column:
    c = F.col(column) if isinstance(column, str) else column
    ranks = F.create_map(*[x for k, v in COURSE_RANKS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(ranks, c), F.lit(OTHER_COURSE)).cast("int")
