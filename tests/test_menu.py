"""Menu, staff and cart jobs against their SQL statements, plus hand-made cases."""

import pytest

from dinerlake.operators import carts, menu
from dinerlake.plans import menu_jobs as jobs
from tests.compare import assert_same, spark_rows
from tests.conftest import data_dir

CASES = [
    ("available_menu", jobs.available_menu, jobs.AVAILABLE_MENU_SQL),
    ("full_menu", jobs.full_menu, jobs.FULL_MENU_SQL),
    ("search_menu", jobs.search_menu, jobs.SEARCH_TEA_SQL),
    ("menu_in_course_order", jobs.menu_in_course_order, jobs.COURSE_RANK_SQL),
    ("menu_categories", jobs.menu_categories, jobs.CATEGORY_LIST_SQL),
    ("menu_by_category", jobs.menu_by_category, jobs.AVAILABLE_BY_CATEGORY_SQL),
    ("category_search_hits", jobs.category_search_hits, jobs.CATEGORY_HITS_TEA_SQL),
    ("staff_roster", jobs.staff_roster, jobs.STAFF_ROSTER_SQL),
    ("cart_quantities", jobs.cart_quantities, jobs.CART_FOLD_SQL),
    ("price_carts", jobs.price_carts, jobs.PRICED_CARTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_menu_job_matches_sql(spark, scale, name, job, sql):
    root = data_dir(scale)
    assert_same(job(spark, root), root, sql)


def test_cart_floor_applies_after_every_step(spark):
    rows = [(1, 7, 5, 1), (2, 7, 5, -1), (3, 7, 5, -1), (4, 7, 5, 1), (5, 7, 5, 1),
            (5, 7, 5, 1),  # a repeated seq counts once
            (6, 7, 6, -3), (7, 7, 6, None), (8, 7, None, 4)]
    deltas = spark.createDataFrame(rows, "seq bigint, cart_id bigint, menu_item_id bigint, delta int")
    assert spark_rows(carts.cart_quantities(deltas)) == [(7, 5, 2)]
    # Small blocks force the two-level scan across many blocks.
    assert spark_rows(carts.cart_quantities(deltas, seq_block=2)) == [(7, 5, 2)]


def test_cart_blocks_match_plain_fold(spark):
    import random

    rng = random.Random(7)
    rows, seq = [], 0
    for _ in range(400):
        seq += rng.randint(1, 3)
        rows.append((seq, rng.randint(1, 3), rng.randint(1, 4), rng.choice([-2, -1, -1, 1, 1, 2, 0])))
    want = {}
    for _, cart, dish, d in sorted(rows):
        want[(cart, dish)] = max(0, want.get((cart, dish), 0) + d)
    expected = sorted((c, m, q) for (c, m), q in want.items() if q > 0)
    deltas = spark.createDataFrame(rows, "seq bigint, cart_id bigint, menu_item_id bigint, delta int")
    for block in (1, 5, 64, 1 << 16):
        got = sorted(tuple(r) for r in carts.cart_quantities(deltas, seq_block=block).collect())
        assert got == expected


def test_search_is_literal_and_case_blind(spark):
    # Dishes made up for the test.
    m = spark.createDataFrame(
        [(1, "Soup", "Starter", True), (2, "100% Tea", "Drink", False), (3, "Green_tea", "Drink", True)],
        "id bigint, name string, category string, available boolean")

    def ids(df):
        return sorted(r.id for r in df.collect())

    assert ids(menu.search_menu(m, "TEA")) == [2, 3]
    assert ids(menu.search_menu(m, "%")) == [2]
    assert ids(menu.search_menu(m, "_")) == [3]
    assert ids(menu.search_menu(m, "  ")) == []
    assert ids(menu.search_menu(m, "  ", trim_blank=True)) == [1, 2, 3]
    assert ids(menu.search_menu(m, "")) == [1, 2, 3]
