"""Time windows, day presets and status tabs as pushdown-friendly predicates.

Every cut-off is folded to a ``timestamp_ntz`` literal on the driver, so the
comparison reaches the Parquet scan as a pushed filter; no predicate wraps the
column in a function (``datediff(to_date(c))`` would not be pushed down).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

OPEN_STATUSES = ("active", "ready")

# Day presets of the order lists: preset -> (oldest age kept, newest age kept) in
# calendar days before today; None means unbounded on that side.
DAY_PRESETS: dict[str, tuple[int, int | None]] = {
    "today": (0, 0),
    "yesterday": (1, 1),
    "last3": (2, None),
    "last7": (6, None),
    "last30": (29, None),
}


def ntz(value: dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def midnight_days_before(as_of: dt.datetime, days: int) -> dt.datetime:
    """Midnight that starts the day ``days`` calendar days before ``as_of``'s date."""
    return dt.datetime.combine(as_of.date() - dt.timedelta(days=days), dt.time())


def since_midnight(column: str | Column, as_of: dt.datetime, days: int) -> Column:
    """Rows at or after midnight of today minus ``days``, with no upper bound.

    A lookback of N days spans N + 1 calendar days; later and future rows stay;
    a null time fails.
    """
    c = F.col(column) if isinstance(column, str) else column
    return c >= ntz(midnight_days_before(as_of, days))


def day_preset(column: str | Column, as_of: dt.datetime, preset: str) -> Column | None:
    """Predicate for a day preset by calendar-day age, or None when it keeps all rows.

    ``today`` keeps age 0, ``yesterday`` 1, ``last3``/``last7``/``last30`` ages up to
    2/6/29 and every future day. Any other preset keeps everything, null times too.
    """
    if preset not in DAY_PRESETS:
        return None
    c = F.col(column) if isinstance(column, str) else column
    oldest, newest = DAY_PRESETS[preset]
    cond = c >= ntz(midnight_days_before(as_of, oldest))
    if newest is not None:
        cond = cond & (c < ntz(midnight_days_before(as_of, newest - 1)))
    return cond


def status_tab(column: str | Column, tab: str, role: str = "manager") -> Column | None:
    """Predicate for an order-list tab, or None when the tab keeps every order.

    ``active``, ``ready`` and ``cancelled`` keep that exact status, ``completed``
    keeps ``paid``; any other tab keeps open orders for waiters and everything
    for the kitchen and the manager.
    """
    c = F.col(column) if isinstance(column, str) else column
    if tab in ("active", "ready", "cancelled"):
        return c == F.lit(tab)
    if tab == "completed":
        return c == F.lit("paid")
    if role == "waiter":
        return c.isin(*OPEN_STATUSES)
    return None


def apply_filter(df, cond: Column | None):
    return df if cond is None else df.where(cond)
