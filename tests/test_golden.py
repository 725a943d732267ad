"""Hand-worked cases: boundaries of lookbacks and presets, null waiters, empty orders, ties."""

import datetime as dt
from decimal import Decimal

import pytest

from dinerlake import schemas
from dinerlake.operators import changes, documents, menu, reports

AS_OF = dt.datetime(2024, 3, 4, 12, 0)  # a Monday; the 30-day cut-off is 2024-02-03 00:00


def ts(text):
    return dt.datetime.fromisoformat(text) if text else None


def d(text):
    return Decimal(text) if text else None


@pytest.fixture(scope="module")
def golden(spark):
    # Staff, menu, orders and lines below are made up for the test.
    waiters = spark.createDataFrame([
        (1, "Ada", ts("2024-01-01 00:00:00")), (2, "Bo", ts("2024-01-01 00:00:00")),
        (3, "Manager", ts("2024-01-01 00:00:00")), (4, "Cy", ts("2024-01-01 00:00:00")),
    ], schemas.WAITERS)
    sessions = spark.createDataFrame([
        (1, 1, dt.date(2024, 3, 4), ts("2024-03-04 08:00:00")),
        (2, 2, dt.date(2024, 3, 4), ts("2024-03-04 09:00:00")),
        (3, 2, dt.date(2024, 3, 2), ts("2024-03-02 09:00:00")),
    ], schemas.DAILY_SESSIONS)
    menu_items = spark.createDataFrame([
        (1, "Soup", d("4.50"), "Starter", True), (2, "Stew", d("12.00"), "Main", True),
        (3, "Tart", d("5.00"), "Dessert", True), (4, "Tart", d("5.50"), "Dessert", True),
        (5, "Tea", d("2.00"), "Drink", False), (6, "Steak pie", d("9.00"), "Special", True),
        (7, "Water", d("0.00"), None, True),
    ], schemas.MENU_ITEMS)
    orders = spark.createDataFrame([
        (1, 1, 1, "paid", d("21.00"), ts("2024-03-04 10:00:00"), ts("2024-03-04 10:40:00"), 1),
        (2, 2, 2, "paid", d("15.50"), ts("2024-03-03 23:59:59"), ts("2024-03-04 00:20:00"), None),
        (3, 3, 1, "cancelled", d("12.00"), ts("2024-03-04 10:30:00"), None, 1),
        (4, 4, 2, "ready", d("4.50"), ts("2024-03-04 11:00:00"), None, 2),
        (5, 4, 1, "active", d("24.00"), ts("2024-03-04 11:50:00"), None, 1),
        (6, 5, None, "active", d("0.00"), ts("2024-03-02 12:00:00"), None, 3),
        (7, 1, 1, "paid", d("24.00"), ts("2024-02-03 00:00:00"), ts("2024-02-03 01:00:00"), None),
        (8, 2, 1, "paid", d("8.00"), ts("2024-02-02 23:59:59"), ts("2024-02-03 00:30:00"), None),
    ], schemas.ORDERS)
    items = spark.createDataFrame([
        (1, 1, "Soup", 2, d("4.50"), "active", ts("2024-03-04 10:00:00"), 1),
        (2, 1, "Stew", 1, d("12.00"), "active", ts("2024-03-04 10:00:00"), 1),
        (3, 1, "Tea", 1, d("2.00"), "cancelled", ts("2024-03-04 10:05:00"), 1),
        (4, 2, "Tart", 2, d("5.00"), "active", ts("2024-03-03 23:59:59"), 2),
        (5, 2, "Tart", 1, d("5.50"), "active", ts("2024-03-04 00:05:00"), 2),
        (6, 3, "Stew", 1, d("12.00"), "cancelled", ts("2024-03-04 10:30:00"), 1),
        (7, 4, "Soup", 1, d("4.50"), "active", ts("2024-03-04 11:00:00"), 2),
        (8, 5, "Stew", 1, d("12.00"), "active", ts("2024-03-04 11:59:30"), 1),
        (9, 5, "Stew", 1, d("12.00"), "active", ts("2024-03-04 11:59:31"), 1),
        (10, 7, "Stew", 2, d("12.00"), "active", ts("2024-02-03 00:00:00"), 1),
        (11, 8, "Tea", 4, d("2.00"), "active", ts("2024-02-02 23:59:59"), 1),
    ], schemas.ORDER_ITEMS)
    cancellations = spark.createDataFrame([
        (1, 1, 3, "spilled", None, ts("2024-03-04 10:10:00"), "item"),
        (2, 3, None, "walked out", 1, ts("2024-03-04 10:35:00"), "full_order"),
    ], schemas.CANCELLATIONS)
    return dict(waiters=waiters, sessions=sessions, menu=menu_items, orders=orders, items=items,
                cancellations=cancellations)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_sales_buckets(golden):
    o = golden["orders"]
    assert rows(reports.sales_daily(o)) == [
        (dt.date(2024, 3, 4), 1, d("21.00")), (dt.date(2024, 3, 3), 1, d("15.50")),
        (dt.date(2024, 2, 3), 1, d("24.00")), (dt.date(2024, 2, 2), 1, d("8.00"))]
    assert rows(reports.sales_weekly(o)) == [
        (dt.date(2024, 3, 4), 1, d("21.00")), (dt.date(2024, 2, 26), 1, d("15.50")),
        (dt.date(2024, 1, 29), 2, d("32.00"))]
    assert rows(reports.sales_monthly(o)) == [(dt.date(2024, 3, 1), 2, d("36.50")), (dt.date(2024, 2, 1), 2, d("32.00"))]


def test_outcomes(golden):
    o = golden["orders"]
    assert rows(reports.orders_vs_cancellations(o, AS_OF)) == [
        (dt.date(2024, 3, 4), 1, 1), (dt.date(2024, 3, 3), 1, 0), (dt.date(2024, 3, 2), 0, 0),
        (dt.date(2024, 2, 3), 1, 0)]
    assert rows(reports.monthly_outcomes(o, AS_OF)) == [
        (dt.date(2024, 2, 1), "Feb 2024", 1, 0), (dt.date(2024, 3, 1), "Mar 2024", 2, 1)]


def test_top_dishes_lookbacks(golden):
    o, i = golden["orders"], golden["items"]
    assert rows(reports.top_dishes(i, o, AS_OF, "30days")) == [
        ("Stew", 2, 3, d("36.00")), ("Tart", 2, 3, d("15.50")), ("Soup", 1, 2, d("9.00"))]
    assert rows(reports.top_dishes(i, o, AS_OF, "daily")) == [
        ("Tart", 2, 3, d("15.50")), ("Soup", 1, 2, d("9.00")), ("Stew", 1, 1, d("12.00"))]


def test_cash_kpis_and_counts(golden):
    o = golden["orders"]
    assert rows(reports.total_cash(o, AS_OF)) == [(d("60.50"),)]
    assert rows(reports.dashboard_kpis(o, AS_OF, "last30")) == [(d("36.50"), 2, 1)]
    assert rows(reports.status_counts(o, AS_OF, "today")) == [(4, 1, 1, 1, 1)]


def test_live_bills(golden):
    bills = dict(rows(reports.live_bills(golden["orders"], golden["items"])))
    assert bills[3] == d("0.00") and bills[1] == d("21.00") and bills[6] == d("0.00")


def test_documents_and_screens(golden):
    g = golden
    open_docs = documents.open_orders(g["orders"], g["items"], g["waiters"])
    assert [(r.id, r.position) for r in open_docs.orderBy("position").collect()] == [(5, 1), (4, 2)]
    kitchen = {r.id: r for r in documents.kitchen_orders(g["orders"], g["items"], g["waiters"], g["sessions"],
                                                          AS_OF).collect()}
    assert kitchen[6].waiter_name == "Bo" and kitchen[6].items == []
    log = documents.cancellation_log(g["cancellations"], g["waiters"], g["orders"], AS_OF)
    assert [r.id for r in log.collect()] == [2]
    occupied = rows(documents.table_occupancy(g["orders"], AS_OF, list(range(1, 7))))
    assert [t for t, busy in occupied if busy] == [4, 5]
    current = rows(documents.current_session(g["sessions"], g["waiters"], dt.date(2024, 3, 4)))
    assert current == [(2, 2, dt.date(2024, 3, 4), ts("2024-03-04 09:00:00"), "Bo")]
    per_table = {r.table_number: (r.order_id, r.open_count)
                 for r in documents.current_order_per_table(g["orders"], g["waiters"]).collect()}
    assert per_table == {4: (5, 2)}
    new = {r.id for r in documents.flag_new_items(g["items"], AS_OF).collect() if r.is_new}
    assert new == {9}


def test_menu_screens(golden):
    m = golden["menu"]
    assert sorted(r.id for r in menu.search_menu(m, "TEA").collect()) == [5, 6]
    assert sorted(r.id for r in menu.available_menu(m).where("lower(name) like '%tea%'").collect()) == [6]
    assert [r.id for r in menu.full_menu(m).orderBy("position").collect()] == [3, 4, 5, 2, 6, 1, 7]


def test_referenced_staff_stay(golden, spark):
    g = golden
    log = spark.createDataFrame([(1, AS_OF, "delete", 1, None), (2, AS_OF, "delete", 4, None)],
                                schemas.STAFF_CHANGES)
    result = changes.delete_waiters(log, g["waiters"], g["sessions"], g["orders"], g["items"], g["cancellations"])
    assert sorted(r.id for r in result.table.collect()) == [1, 2, 3]
    assert rows(result.rejects) == [(1, "referenced")]
