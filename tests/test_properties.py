"""Properties that hold for any input: invariants of the reports and folds."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dinerlake import schemas
from dinerlake.operators import carts, reports

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

deltas = st.lists(st.tuples(st.integers(1, 3), st.integers(1, 3), st.integers(-3, 3)), min_size=1, max_size=40)


@SETTINGS
@given(deltas, st.sampled_from([1, 3, 1 << 16]))
def test_cart_fold_equals_sequential_fold(spark, steps, block):
    rows = [(seq, cart, dish, delta) for seq, (cart, dish, delta) in enumerate(steps, start=1)]
    want = {}
    for _, cart, dish, delta in rows:
        want[(cart, dish)] = max(0, want.get((cart, dish), 0) + delta)
    df = spark.createDataFrame(rows, schemas.CART_DELTAS)
    got = {(r.cart_id, r.menu_item_id): r.quantity for r in carts.cart_quantities(df, block).collect()}
    assert got == {k: v for k, v in want.items() if v > 0}


orders_strategy = st.lists(
    st.tuples(st.integers(0, 400), st.sampled_from(["paid", "cancelled", "active", None]),
              st.one_of(st.none(), st.decimals(Decimal("0"), Decimal("999.99"), places=2))),
    min_size=1, max_size=30)


@SETTINGS
@given(orders_strategy)
def test_sales_grains_add_up_to_the_same_totals(spark, rows):
    base = dt.datetime(2024, 1, 1, 12)
    data = [(i, 1, 1, status, amount, base + dt.timedelta(days=day), None, None)
            for i, (day, status, amount) in enumerate(rows)]
    orders = spark.createDataFrame(data, schemas.ORDERS)
    sums = []
    for grain in ("daily", "weekly", "monthly"):
        r = reports.paid_sales(orders, grain).agg({"order_count": "sum", "total_sales": "sum"}).first()
        sums.append((r[0] or 0, r[1] or 0))
    assert sums[0] == sums[1] == sums[2]
    paid = [amount or 0 for _, status, amount in rows if status == "paid"]
    assert sums[0] == (len(paid), sum(paid))


events = st.lists(st.tuples(st.integers(1, 3), st.one_of(st.none(), st.booleans())), min_size=1, max_size=40)


@SETTINGS
@given(events, st.sampled_from([1, 2, 5, 1 << 16]))
def test_last_value_before_equals_a_scan(spark, rows, block):
    from dinerlake.operators.shaping import last_value_before

    data = [(seq * 3, key, value) for seq, (key, value) in enumerate(rows, start=1)]
    want, last = {}, {}
    for seq, key, value in data:
        want[seq] = last.get(key)
        if value is not None:
            last[key] = value
    df = spark.createDataFrame(data, "seq bigint, id int, v boolean")
    got = {r.seq: r.before for r in last_value_before(df, "id", "v", "before", block).collect()}
    assert got == want
