"""Property checks on generated inputs: medians, partition independence, totals."""

from __future__ import annotations

import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from martwright.operators.quantiles import exact_median
from martwright.plans import marts

values = st.one_of(st.none(), st.integers(min_value=-300, max_value=300).map(lambda v: v / 100))
rows = st.lists(st.tuples(st.sampled_from([1, 2, 3, None]), values), min_size=0, max_size=60)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows, parts=st.integers(min_value=1, max_value=5))
def test_exact_median_equals_python_median(spark, rows, parts):
    frame = spark.createDataFrame(rows, "g long, v double").repartition(parts)
    got = {r.g: r.m for r in exact_median(frame, ["g"], "v", "m", hot_values=4, slices=2).collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, [])
        if v is not None:
            groups[g].append(v)
    expected = {g: statistics.median(vs) for g, vs in groups.items() if vs}
    assert set(got) == set(expected)
    for g, m in expected.items():
        assert abs(got[g] - m) < 1e-12


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    orders=st.lists(
        st.tuples(
            st.integers(min_value=1, max_value=30),
            st.integers(min_value=1, max_value=6),
            st.sampled_from(["F", "O", "P", "f", None]),
            values,
            st.sampled_from(["2021-01-05", "2021-02-10 08:00:00", "n/a", None]),
            st.sampled_from(["1-URGENT", "2-HIGH", None]),
        ),
        max_size=40,
    )
)
def test_orders_report_totals_and_bounds(spark, orders):
    frame = spark.createDataFrame(
        orders,
        "o_orderkey long, o_custkey long, o_orderstatus string, o_totalprice double, o_orderdate string, "
        "o_orderpriority string",
    )
    customer = spark.createDataFrame([(c, c % 3) for c in range(1, 6)], "c_custkey long, c_nationkey long")
    nation = spark.createDataFrame([(0, "A"), (1, "B")], "n_nationkey long, n_name string")
    report = marts.orders_mart(frame, customer, nation).collect()
    # Customer keys are unique, so every order lands in exactly one group.
    assert sum(r.orders_count for r in report) == len(orders)
    for r in report:
        assert r.f_order_status + r.o_order_status + r.p_order_status <= r.orders_count
        if r.min_order_price is not None:
            assert r.min_order_price <= r.avg_order_price <= r.max_order_price
