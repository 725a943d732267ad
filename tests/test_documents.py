"""Document and order-list jobs against their SQL statements."""

import pytest

from dinerlake.plans import document_jobs as jobs
from dinerlake.plans.report_jobs import render_sql
from dinerlake.session import DEFAULT_AS_OF
from tests.compare import assert_same
from tests.conftest import data_dir

A = DEFAULT_AS_OF

CASES = [
    ("order_documents", lambda s, r: jobs.order_documents(s, r), jobs.ORDER_DOCUMENTS_SQL),
    ("open_orders", lambda s, r: jobs.open_orders(s, r), jobs.OPEN_ORDER_DOCUMENTS_SQL),
    ("kitchen_orders", lambda s, r: jobs.kitchen_orders(s, r, A), jobs.KITCHEN_ORDERS_SQL),
    ("kitchen_board", lambda s, r: jobs.kitchen_board(s, r, A), jobs.KITCHEN_BOARD_SQL),
    ("manager_orders", lambda s, r: jobs.manager_orders(s, r, A), jobs.MANAGER_ALL_TODAY_SQL),
    ("waiter_board", lambda s, r: jobs.waiter_board(s, r, A), jobs.WAITER_OPEN_TODAY_SQL),
    ("cancellation_log", lambda s, r: jobs.cancellation_log(s, r, A), jobs.CANCELLATIONS_30_DAYS_SQL),
    ("table_occupancy", lambda s, r: jobs.table_occupancy(s, r, A), jobs.OCCUPIED_TABLES_1_TO_20_SQL),
    ("current_order_per_table", lambda s, r: jobs.current_order_per_table(s, r), jobs.CURRENT_ORDER_PER_TABLE_SQL),
    ("current_session", lambda s, r: jobs.current_session(s, r), jobs.CURRENT_SESSION_PER_DAY_SQL),
    ("flag_new_items", lambda s, r: jobs.flag_new_items(s, r, A), jobs.NEW_LINES_SQL),
    ("orders_by_status", lambda s, r: jobs.orders_by_status(s, r), jobs.KITCHEN_ACTIVE_TAB_SQL),
    ("orders_by_day_preset", lambda s, r: jobs.orders_by_day_preset(s, r, A), jobs.LAST_7_DAYS_ORDERS_SQL),
    ("orders_lookback", lambda s, r: jobs.orders_lookback(s, r, A), jobs.ORDERS_30_DAYS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_document_job_matches_sql(spark, scale, name, job, sql):
    root = data_dir(scale)
    assert_same(job(spark, root), root, render_sql(sql, A))
