"""Sketched statistics stay within their stated bounds of the exact answers."""

from __future__ import annotations

import pytest

from martwright import jobs
from tests.conftest import duck_views


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def _within_rank(values, value, target, n):
    positions = [i + 1 for i, x in enumerate(values) if x == value]
    return any(abs(p - target) <= max(0.5, 0.01 * n) + 1e-9 for p in positions)


def test_balance_quartiles(spark, folder):
    got = {r.s_nationkey: r for r in jobs.approx_balance_quartiles(spark, folder).collect()}
    exact = duck_views(folder).sql(
        "SELECT s_nationkey, coalesce(list_sort(list(s_acctbal) FILTER (WHERE s_acctbal IS NOT NULL)), []) FROM src_supplier GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for key, values in exact:
        row = got[key]
        n = len(values)
        assert row.balances == n
        if n == 0:
            assert (row.q1, row.q2, row.q3) == (None, None, None)
            continue
        for k, name in ((1, "q1"), (2, "q2"), (3, "q3")):
            assert _within_rank(values, row[name], 1 + k * (n - 1) / 4, n), (key, name)
        assert values[0] <= row.q1 <= row.q2 <= row.q3 <= values[-1]


def test_median_discount_and_price(spark, folder):
    con = duck_views(folder)
    got = {r.l_orderkey: r for r in jobs.approx_median_discount_per_order(spark, folder).collect()}
    exact = con.sql(
        "SELECT l_orderkey, coalesce(list_sort(list(l_discount) FILTER (WHERE l_discount IS NOT NULL)), []) FROM src_lineitem GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for key, values in exact:
        n = len(values)
        assert got[key].lines == n
        if n:
            assert _within_rank(values, got[key].approx_median_discount, (n + 1) / 2, n), key
        else:
            assert got[key].approx_median_discount is None
    months = {r.o_month: r for r in jobs.approx_median_order_price_per_month(spark, folder).collect()}
    exact = con.sql(
        "SELECT substr(o_orderdate, 1, 7), COUNT(*), coalesce(list_sort(list(o_totalprice) FILTER (WHERE o_totalprice IS NOT NULL)), []) "
        "FROM src_orders GROUP BY 1"
    ).fetchall()
    assert len(months) == len(exact)
    for key, rows, values in exact:
        n = len(values)
        assert (months[key].orders_count, months[key].priced) == (rows, n)
        if n:
            assert _within_rank(values, months[key].approx_median_price, (n + 1) / 2, n), key


def test_distinct_customers(spark, folder):
    got = {(r.c_nationkey, r.c_mktsegment): r for r in jobs.approx_distinct_customers(spark, folder).collect()}
    exact = duck_views(folder).sql(
        "SELECT c_nationkey, c_mktsegment, COUNT(*), COUNT(DISTINCT c_custkey) FROM src_customer GROUP BY 1, 2"
    ).fetchall()
    assert len(got) == len(exact)
    for nation, segment, rows, distinct in exact:
        row = got[(nation, segment)]
        assert row.customer_rows == rows
        assert abs(row.approx_unique_customers - distinct) <= max(2, 0.05 * distinct)
        assert (row.approx_unique_customers >= 1) == (distinct > 0)


def test_approx_suppliers_mart(spark, folder):
    got = {(r.r_name, r.n_name): r for r in jobs.approx_suppliers_mart(spark, folder).collect()}
    exact = {(r[0], r[1]): r for r in jobs.suppliers_mart(spark, folder).collect()}
    assert set(got) == set(exact)
    for key, row in got.items():
        truth = exact[key]
        assert (row.unique_supplers_count, row.min_acctbal, row.max_acctbal) == (
            truth.unique_supplers_count, truth.min_acctbal, truth.max_acctbal)
        assert row.avg_acctbal == pytest.approx(truth.avg_acctbal, rel=1e-12) if truth.avg_acctbal is not None else row.avg_acctbal is None
        if truth.mean_acctbal is None:
            assert row.mean_acctbal is None
        else:
            assert truth.min_acctbal <= row.mean_acctbal <= truth.max_acctbal
