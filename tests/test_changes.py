"""Change jobs against their SQL statements, and hand-made edge cases."""

import datetime as dt
from decimal import Decimal

import pytest

from dinerlake import schemas
from dinerlake.operators import changes, commands
from dinerlake.plans import change_jobs as jobs
from tests.compare import assert_same, spark_rows
from tests.conftest import data_dir

CASES = [
    ("validate_order_commands", jobs.validate_order_commands, jobs.ORDER_REQUEST_ERRORS_SQL),
    ("command_totals", jobs.command_totals, jobs.REQUEST_AMOUNTS_SQL),
    ("admit_orders", jobs.admit_orders, jobs.ADMISSION_SQL),
    ("create_orders", jobs.create_orders, jobs.CREATED_ORDERS_SQL),
    ("add_items", jobs.add_items, jobs.ITEMS_ADDED_SQL),
    ("cancel_orders", jobs.cancel_orders, jobs.ORDERS_CANCELLED_SQL),
    ("cancel_items", jobs.cancel_items, jobs.LINES_CANCELLED_SQL),
    ("mark_ready", jobs.mark_ready, jobs.ORDERS_READIED_SQL),
    ("mark_paid", jobs.mark_paid, jobs.ORDERS_PAID_SQL),
    ("delete_orders", jobs.delete_orders, jobs.ORDERS_LEFT_AFTER_DELETES_SQL),
    ("upsert_sessions", jobs.upsert_sessions, jobs.SESSIONS_AFTER_LOGINS_SQL),
    ("add_menu_items", jobs.add_menu_items, jobs.MENU_AFTER_ADDS_SQL),
    ("update_menu_items", jobs.update_menu_items, jobs.MENU_AFTER_UPDATES_SQL),
    ("delete_menu_items", jobs.delete_menu_items, jobs.MENU_AFTER_DELETES_SQL),
    ("add_waiters", jobs.add_waiters, jobs.STAFF_AFTER_ADDS_SQL),
    ("delete_waiters", jobs.delete_waiters, jobs.STAFF_AFTER_DELETES_SQL),
    ("apply_menu_changes", jobs.apply_menu_changes, jobs.MENU_AFTER_LOG_SQL),
    ("apply_staff_changes", jobs.apply_staff_changes, jobs.STAFF_AFTER_LOG_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_change_job_matches_sql(spark, scale, name, job, sql):
    root = data_dir(scale)
    assert_same(job(spark, root), root, sql)


# Commands, orders and lines in these tests are made up for the test.
T0 = dt.datetime(2024, 3, 4, 10, 0)


def _cmd(seq, op, order, table=1, items=None, item_id=None, reason=None, waiter=1):
    return (seq, T0 + dt.timedelta(minutes=seq), op, order, table, waiter, None, item_id, reason, items)


def _item(i, q, p):
    return (i, f"dish{i}", q, Decimal(p))


def test_validation_codes_and_first_error_wins(spark):
    rows = [
        _cmd(1, "create", 1, 0, [_item(1, 1, "2.00")]),
        _cmd(2, "create", 2, -1, [_item(2, 1, "2.00")]),
        _cmd(3, "create", 3, 2, [_item(3, 1, "0.00")]),
        _cmd(4, "create", 4, -1, []),
        _cmd(5, "create", 5, 2, [(5, " ", 1, Decimal("1.00"))]),
        _cmd(6, "create", 6, 2, [(6, "", 1, Decimal("1.00"))]),
    ]
    cmds = spark.createDataFrame(rows, schemas.ORDER_COMMANDS)
    got = {r.seq: r.error for r in commands.validate_order_commands(cmds).collect()}
    assert got == {1: "missing_fields", 2: "invalid_table", 3: "invalid_item", 4: "missing_fields",
                   5: None, 6: "invalid_item"}


def test_admission_lets_only_active_orders_block(spark):
    orders = spark.createDataFrame([
        (100, 1, 1, "active", Decimal("1.00"), T0, None, None),
        (101, 2, 1, "ready", Decimal("1.00"), T0, None, None),
    ], schemas.ORDERS)
    cmds = spark.createDataFrame([
        _cmd(1, "create", 1, 1, [_item(1, 1, "2.00")]),
        _cmd(2, "create", 2, 2, [_item(2, 1, "2.00")]),
        _cmd(3, "create", 3, 2, [_item(3, 1, "2.00")]),
        _cmd(3, "create", 3, 2, [_item(3, 1, "2.00")]),
    ], schemas.ORDER_COMMANDS)
    got = sorted(tuple(r) for r in commands.admit_orders(cmds, orders).collect())
    assert got == [(1, 1, 1, False, "table_busy"), (2, 2, 2, True, None), (3, 3, 2, False, "table_busy")]


def test_cancel_item_twice_subtracts_twice(spark):
    orders = spark.createDataFrame([(1, 1, 1, "active", Decimal("21.00"), T0, None, None)], schemas.ORDERS)
    items = spark.createDataFrame([
        (11, 1, "Soup", 2, Decimal("4.50"), "active", T0, 1),
        (12, 1, "Stew", 1, Decimal("12.00"), "active", T0, 1),
        (12, 1, "Stew", 1, Decimal("12.00"), "active", T0, 1),
    ], schemas.ORDER_ITEMS)
    cancels = spark.createDataFrame([], schemas.CANCELLATIONS)
    cmds = spark.createDataFrame([
        _cmd(5, "cancel_item", 1, item_id=12, reason="spilled"),
        _cmd(6, "cancel_item", 1, item_id=12, reason="again"),
        _cmd(7, "cancel_item", 1, item_id=99, reason="nope"),
        _cmd(8, "cancel_item", 1, item_id=11, reason=None),
    ], schemas.ORDER_COMMANDS)
    result = changes.cancel_items(cmds, orders, items, cancels)
    assert [r.total_amount for r in result.orders.collect()] == [Decimal("-3.00")]
    assert sorted(spark_rows(result.rejects)) == [(7, "not_found"), (8, "constraint")]
    assert sorted(r.id for r in result.cancellations.collect()) == [5, 6]
    assert {r.id: r.status for r in result.items.collect()} == {11: "active", 12: "cancelled"}


def test_menu_log_follows_existence(spark):
    menu = spark.createDataFrame([(1, "Soup", Decimal("4.50"), "Starter", False)], schemas.MENU_ITEMS)
    log = spark.createDataFrame([
        (1, T0, "update", 1, "Broth", Decimal("5.00"), None, None),
        (2, T0, "delete", 1, None, None, None, None),
        (3, T0, "update", 1, "Ghost", Decimal("1.00"), None, None),
        (4, T0, "add", 1, "Soup", Decimal("4.00"), "Starter", False),
        (5, T0, "add", 2, None, Decimal("4.00"), "Main", None),
        (6, T0, "add", 2, "Stew", Decimal("9.00"), "Main", None),
        (7, T0, "refund", 2, None, None, None, None),
        (8, T0, "delete", 3, None, None, None, None),
    ], schemas.MENU_CHANGES)
    result = changes.apply_menu_changes(log, menu)
    assert spark_rows(result.table) == [(1, "Soup", "4.00", "Starter", True), (2, "Stew", "9.00", "Main", True)]
    assert spark_rows(result.rejects) == [(3, "not_found"), (5, "constraint"), (7, "unknown_op"), (8, "not_found")]
    assert [r.seq for r in result.events.orderBy("seq").collect()] == [1, 2, 4, 6]
