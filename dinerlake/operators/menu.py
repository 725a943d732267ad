"""Menu, category and staff lists for the order, manager and login screens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerlake.functions.text import course_rank, name_contains
from dinerlake.operators.shaping import global_position


_MENU_KEYS = ["category", "name", "id"]


def _menu_order():
    return [F.col("category").asc_nulls_last(), F.col("name").asc(), F.col("id").asc()]


def available_menu(menu: DataFrame) -> DataFrame:
    """Dishes with ``available`` exactly true, numbered by category (nulls last), name, id."""
    return global_position(menu.where(F.col("available") == F.lit(True)), _menu_order(), _MENU_KEYS, ["id"])


def full_menu(menu: DataFrame) -> DataFrame:
    """Every dish, unavailable ones too, numbered by category (nulls last), name, id."""
    return global_position(menu, _menu_order(), _MENU_KEYS, ["id"])


def search_menu(menu: DataFrame, text: str, trim_blank: bool = False) -> DataFrame:
    """Dishes whose name contains ``text`` ignoring case; available or not.

    The text is not trimmed. With ``trim_blank`` a text that is blank after
    trimming matches everything (the manager's search box).
    """
    if trim_blank and not text.strip():
        return menu
    return menu.where(name_contains("name", text))


def menu_in_course_order(menu: DataFrame) -> DataFrame:
    """Every dish with ``course_rank``: Starter 0 ... Drink 5, anything else 999."""
    return menu.withColumn("course_rank", course_rank("category"))


def menu_categories(menu: DataFrame) -> DataFrame:
    """Distinct non-null categories as stored, numbered in binary order."""
    cats = menu.where(F.col("category").isNotNull()).select("category").distinct()
    return global_position(cats, [F.col("category").asc()], ["category"], ["category"])


def menu_by_category(menu: DataFrame, text: str = "") -> DataFrame:
    """Available dishes matching ``text`` grouped by stored category (null is a group).

    ``items`` holds ``(id, name, price)`` by name then id; empty groups vanish.
    """
    hits = menu.where((F.col("available") == F.lit(True)) & name_contains("name", text))
    grouped = hits.groupBy("category").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.array_sort(F.collect_list(F.struct("name", "id", "price"))).alias("_items"))
    items = F.transform("_items", lambda x: F.struct(x["id"].alias("id"), x["name"].alias("name"),
                                                    x["price"].alias("price")))
    return grouped.select("category", "item_count", items.alias("items"))


def category_search_hits(menu: DataFrame, text: str) -> DataFrame:
    """Per category of the available menu: does any dish match a non-blank ``text``?"""
    available = menu.where(F.col("available") == F.lit(True))
    if not text.strip():
        return available.select("category").distinct().withColumn("has_match", F.lit(False))
    return available.groupBy("category").agg(
        F.coalesce(F.bool_or(name_contains("name", text)), F.lit(False)).alias("has_match"))


def staff_roster(waiters: DataFrame, include_manager: bool = True) -> DataFrame:
    """Staff ``id, name`` numbered by name (binary) then id.

    Without the manager, names equal to 'manager' after lower-casing are dropped;
    names with blanks around them stay.
    """
    staff = waiters.select("id", "name")
    if not include_manager:
        staff = staff.where(F.lower("name") != F.lit("manager"))
    return global_position(staff, [F.col("name").asc(), F.col("id").asc()], ["name", "id"], ["id"])
