"""The five marts on small hand-made tables covering the corner cases.

Expected rows were worked out by hand from the report definitions: unmatched
lookups, unknown regions, NULL keys and months, unlisted or lower-case codes,
duplicate dimension keys, unreadable and reversed dates, parts never offered.
"""

from __future__ import annotations

import pytest

from martwright.plans import marts
from tests.conftest import assert_same_rows

N = None


@pytest.fixture(scope="module")
def tables(spark):
    make = spark.createDataFrame
    return {
        "region": make([(0, "EAST"), (1, "WEST")], "r_regionkey long, r_name string"),
        "nation": make(
            [(0, "ALPHA", 0), (1, "BETA", 1), (2, "GAMMA", 9)],
            "n_nationkey long, n_name string, n_regionkey long",
        ),
        "customer": make(
            [(1, 0, 10.0, "AUTO"), (2, 0, 20.0, "AUTO"), (3, 0, 90.0, "AUTO"), (4, 0, N, "AUTO"),
             (5, 2, -5.0, "HOME"), (6, 99, 7.0, "HOME")],
            "c_custkey long, c_nationkey long, c_acctbal double, c_mktsegment string",
        ),
        "supplier": make(
            [(1, 0, 10.0), (2, 0, 20.0), (3, 0, 30.0), (4, 0, 100.0), (5, 1, N), (6, 99, -1.0),
             (7, 2, 4.0), (7, 2, 8.0)],
            "s_suppkey long, s_nationkey long, s_acctbal double",
        ),
        "orders": make(
            [(1, 1, "F", 100.0, "1996-01-01", "1-URGENT"), (2, 2, "O", 300.0, "1996-01-31", "1-URGENT"),
             (3, 2, "X", N, "1996-01-15", "1-URGENT"), (4, 1, "P", 50.0, "1996-02-01", "1-URGENT"),
             (5, 99, N, 70.0, "1996-01-02", "5-LOW"), (6, 6, "F", 30.0, "1996-01-03", "5-LOW"),
             (7, 5, "O", 5.0, N, "5-LOW"), (8, 3, "F", 20.0, "1996-01-20", "1-URGENT")],
            "o_orderkey long, o_custkey long, o_orderstatus string, o_totalprice double, "
            "o_orderdate string, o_orderpriority string",
        ),
        "lineitem": make(
            [(1, 100.0, 0.00, 0.02, "A", "1996-02-28", "1996-03-01"),
             (1, 200.0, 0.01, 0.04, "R", "1996-01-01", "1996-01-11"),
             (1, 300.0, 0.08, 0.09, "R", "1996-01-01", "junk"),
             (2, 10.0, 0.01, N, "N", "1996-01-05", "1996-01-02"),
             (2, N, 0.02, N, "a", N, "1996-01-02"),
             (N, N, N, N, N, N, N)],
            "l_orderkey long, l_extendedprice double, l_discount double, l_tax double, "
            "l_returnflag string, l_shipdate string, l_receiptdate string",
        ),
        "part": make(
            [(1, "STEEL", "BOX", 5, 100.0), (2, "STEEL", "BOX", 7, 400.0), (3, "TIN", "BAG", 1, 9.0)],
            "p_partkey long, p_type string, p_container string, p_size long, p_retailprice double",
        ),
        "partsupp": make(
            [(1, 1, 10.0), (1, 2, 20.0), (2, 1, 60.0), (2, 99, 8.0), (99, 5, 3.0), (1, 7, 2.0)],
            "ps_partkey long, ps_suppkey long, ps_supplycost double",
        ),
    }


def test_lineitems(tables):
    report = marts.lineitems_mart(tables["lineitem"])
    assert_same_rows(
        report.collect(),
        [(N, 0, N, N, N, N, 0, 0, 0), (1, 3, 600.0, 0.01, 0.05, 6.0, 1, 2, 0), (2, 2, 10.0, 0.015, N, -3.0, 0, 0, 1)],
    )
    assert [r["l_orderkey"] for r in report.collect()] == [N, 1, 2]


def test_orders(tables):
    report = marts.orders_mart(tables["orders"], tables["customer"], tables["nation"])
    expected = [
        ("1996-01", N, "5-LOW", 2, 50.0, 100.0, 30.0, 70.0, 1, 0, 0),
        ("1996-01", "ALPHA", "1-URGENT", 4, 140.0, 420.0, 20.0, 300.0, 2, 1, 0),
        ("1996-02", "ALPHA", "1-URGENT", 1, 50.0, 50.0, 50.0, 50.0, 0, 0, 1),
        (N, "GAMMA", "5-LOW", 1, 5.0, 5.0, 5.0, 5.0, 0, 1, 0),
    ]
    rows = report.collect()
    assert_same_rows(rows, expected)
    assert [tuple(r)[:3] for r in rows] == [tuple(e)[:3] for e in expected]


def test_customers(tables):
    report = marts.customers_mart(tables["customer"], tables["nation"], tables["region"])
    expected = [
        (N, N, "HOME", 1, 7.0, 7.0, 7.0, 7.0),
        ("EAST", "ALPHA", "AUTO", 4, 40.0, 40.0, 10.0, 90.0),
        (N, "GAMMA", "HOME", 1, -5.0, -5.0, -5.0, -5.0),
    ]
    rows = report.collect()
    assert_same_rows(rows, expected)
    assert [r["n_name"] for r in rows] == [N, "ALPHA", "GAMMA"]


def test_suppliers(tables):
    report = marts.suppliers_mart(tables["supplier"], tables["nation"], tables["region"])
    expected = [
        (N, N, 1, -1.0, -1.0, -1.0, -1.0),
        ("EAST", "ALPHA", 4, 40.0, 25.0, 10.0, 100.0),
        ("WEST", "BETA", 1, N, N, N, N),
        (N, "GAMMA", 1, 6.0, 6.0, 4.0, 8.0),
    ]
    rows = report.collect()
    assert_same_rows(rows, expected)
    assert [r["n_name"] for r in rows] == [N, "ALPHA", "BETA", "GAMMA"]


def test_parts(tables):
    report = marts.parts_mart(tables["partsupp"], tables["part"], tables["supplier"], tables["nation"])
    expected = [
        (N, "STEEL", "BOX", 1, 400.0, 7, 400.0, 400.0, 400.0, 8.0, 8.0, 8.0, 8.0),
        ("ALPHA", "STEEL", "BOX", 2, 200.0, 17, 100.0, 100.0, 400.0, 30.0, 20.0, 10.0, 60.0),
        ("BETA", N, N, 0, N, N, N, N, N, 3.0, 3.0, 3.0, 3.0),
        ("GAMMA", "STEEL", "BOX", 1, 100.0, 10, 100.0, 100.0, 100.0, 2.0, 2.0, 2.0, 2.0),
    ]
    rows = report.collect()
    assert_same_rows(rows, expected)
    assert [r["n_name"] for r in rows] == [N, "ALPHA", "BETA", "GAMMA"]


def test_output_schemas_follow_layouts(tables):
    from martwright.plans.layouts import layout_schema

    built = {
        "lineitems": marts.lineitems_mart(tables["lineitem"]),
        "orders": marts.orders_mart(tables["orders"], tables["customer"], tables["nation"]),
        "customers": marts.customers_mart(tables["customer"], tables["nation"], tables["region"]),
        "suppliers": marts.suppliers_mart(tables["supplier"], tables["nation"], tables["region"]),
        "parts": marts.parts_mart(tables["partsupp"], tables["part"], tables["supplier"], tables["nation"]),
    }
    for mart, frame in built.items():
        expected = layout_schema(mart)
        assert [(f.name, f.dataType) for f in frame.schema.fields] == [
            (f.name, f.dataType) for f in expected.fields
        ], mart


def test_empty_input_gives_empty_report_with_full_schema(spark, tables):
    empty = tables["lineitem"].limit(0)
    report = marts.lineitems_mart(empty)
    assert report.count() == 0
    assert report.columns[0] == "l_orderkey" and len(report.columns) == 9
