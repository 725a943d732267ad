"""Menu, staff and cart jobs over a snapshot folder, with their SQL statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dinerlake.operators import carts, menu
from dinerlake.sources.tables import Snapshot

# Search text used by the menu search jobs when none is given.
DEFAULT_SEARCH = "tea"


def available_menu(spark: SparkSession, root: str) -> DataFrame:
    """Orderable dishes, numbered by category, name, id."""
    return menu.available_menu(Snapshot(spark, root).menu_items)


def full_menu(spark: SparkSession, root: str) -> DataFrame:
    """The manager's whole menu, numbered by category, name, id."""
    return menu.full_menu(Snapshot(spark, root).menu_items)


def search_menu(spark: SparkSession, root: str, text: str = DEFAULT_SEARCH, trim_blank: bool = False) -> DataFrame:
    """Dishes whose name contains ``text``, ignoring case."""
    return menu.search_menu(Snapshot(spark, root).menu_items, text, trim_blank)


def menu_in_course_order(spark: SparkSession, root: str) -> DataFrame:
    """Dishes ranked by course."""
    return menu.menu_in_course_order(Snapshot(spark, root).menu_items)


def menu_categories(spark: SparkSession, root: str) -> DataFrame:
    """Distinct categories for the category filter."""
    return menu.menu_categories(Snapshot(spark, root).menu_items)


def menu_by_category(spark: SparkSession, root: str, text: str = "") -> DataFrame:
    """Available dishes matching ``text`` grouped by category."""
    return menu.menu_by_category(Snapshot(spark, root).menu_items, text)


def category_search_hits(spark: SparkSession, root: str, text: str = DEFAULT_SEARCH) -> DataFrame:
    """Which categories hold a dish matching ``text``."""
    return menu.category_search_hits(Snapshot(spark, root).menu_items, text)


def staff_roster(spark: SparkSession, root: str, include_manager: bool = True) -> DataFrame:
    """Staff ids and names by name."""
    return menu.staff_roster(Snapshot(spark, root).waiters, include_manager)


def cart_quantities(spark: SparkSession, root: str) -> DataFrame:
    """Final cart quantities from the click log."""
    return carts.cart_quantities(Snapshot(spark, root).cart_deltas)


def price_carts(spark: SparkSession, root: str) -> DataFrame:
    """Priced cart contents."""
    s = Snapshot(spark, root)
    return carts.price_carts(s.cart_deltas, s.menu_items)


# ---------------------------------------------------------------------------
# SQL statements.

AVAILABLE_MENU_SQL = """
SELECT *, CAST(row_number() OVER (ORDER BY category ASC NULLS LAST, name, id) AS INTEGER) AS position
FROM menu_items WHERE available
"""

FULL_MENU_SQL = """
SELECT *, CAST(row_number() OVER (ORDER BY category ASC NULLS LAST, name, id) AS INTEGER) AS position
FROM menu_items
"""

SEARCH_TEA_SQL = "SELECT * FROM menu_items WHERE strpos(lower(name), lower('tea')) > 0"

COURSE_RANK_SQL = """
SELECT *, CAST(CASE category WHEN 'Starter' THEN 0 WHEN 'Main' THEN 1 WHEN 'Bread' THEN 2 WHEN 'Side' THEN 3
                             WHEN 'Dessert' THEN 4 WHEN 'Drink' THEN 5 ELSE 999 END AS INTEGER) AS course_rank
FROM menu_items
"""

CATEGORY_LIST_SQL = """
SELECT category, CAST(row_number() OVER (ORDER BY category) AS INTEGER) AS position
FROM (SELECT DISTINCT category FROM menu_items WHERE category IS NOT NULL)
"""

AVAILABLE_BY_CATEGORY_SQL = """
SELECT category, count(*) AS item_count,
       list({'id': id, 'name': name, 'price': price} ORDER BY name, id) AS items
FROM menu_items WHERE available GROUP BY category
"""

CATEGORY_HITS_TEA_SQL = """
SELECT category, bool_or(strpos(lower(name), lower('tea')) > 0) AS has_match
FROM menu_items WHERE available GROUP BY category
"""

STAFF_ROSTER_SQL = """
SELECT id, name, CAST(row_number() OVER (ORDER BY name, id) AS INTEGER) AS position FROM waiters
"""

# A plain sequential fold of each cart line's deltas, floored at zero after every step.
CART_FOLD_SQL = """
WITH RECURSIVE d AS (
  SELECT DISTINCT seq, cart_id, menu_item_id, delta FROM cart_deltas
  WHERE menu_item_id IS NOT NULL AND delta IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY cart_id, menu_item_id ORDER BY seq) AS rn FROM d),
f(cart_id, menu_item_id, rn, q) AS (
  SELECT cart_id, menu_item_id, rn, greatest(0, delta::BIGINT) FROM o WHERE rn = 1
  UNION ALL
  SELECT o.cart_id, o.menu_item_id, o.rn, greatest(0, f.q + o.delta)
  FROM f JOIN o ON o.cart_id = f.cart_id AND o.menu_item_id = f.menu_item_id AND o.rn = f.rn + 1),
last AS (SELECT cart_id, menu_item_id, max(rn) AS rn FROM o GROUP BY cart_id, menu_item_id)
SELECT f.cart_id, f.menu_item_id, f.q AS quantity
FROM f JOIN last USING (cart_id, menu_item_id, rn) WHERE f.q > 0
"""

PRICED_CARTS_SQL = """
WITH q AS ({fold})
SELECT q.cart_id, list({'menu_item_id': q.menu_item_id, 'name': m.name, 'quantity': q.quantity, 'price': m.price}
                      ORDER BY q.menu_item_id) AS items
FROM q JOIN menu_items m ON m.id = q.menu_item_id AND m.available
GROUP BY q.cart_id
""".replace("{fold}", CART_FOLD_SQL)
