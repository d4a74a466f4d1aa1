"""The part supply report counts its offers group by group, whatever they hold."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martwright.plans import marts
from tests.conftest import assert_same_rows


@pytest.fixture()
def tables(spark):
    # Part 1 stands in the table twice with different prices, part 2 has no size or price,
    # part 99 and supplier 9 are unknown, and one offer comes three times.
    offers = [(1, 1, 5.0)] * 3 + [(1, 2, 7.0), (2, 1, None), (99, 1, 2.5), (3, 9, 1.0)] + [(k, 1, k / 4) for k in range(10, 60)]
    parts = [(1, "tin", "box", 4, 10.0), (1, "tin", "box", 4, 30.0), (2, "zinc", None, None, None), (3, "tin", "box", 1, 8.0)]
    parts += [(k, "tin", "box", 2, 100.0 + k) for k in range(10, 60)]
    return [
        spark.createDataFrame(offers, "ps_partkey long, ps_suppkey long, ps_supplycost double"),
        spark.createDataFrame(parts, "p_partkey long, p_type string, p_container string, p_size long, p_retailprice double"),
        spark.createDataFrame([(1, 7), (2, 7)], "s_suppkey long, s_nationkey long"),
        spark.createDataFrame([(7, "PERU")], "n_nationkey long, n_name string"),
    ]


@pytest.mark.parametrize("per_task", [40_000, 3])
def test_groups_in_pieces_give_the_same_report(tables, monkeypatch, per_task):
    monkeypatch.setattr(marts, "OFFERS_PER_TASK", per_task)
    assert_same_rows(
        marts.parts_mart(*tables).collect(),
        [
            (None, "tin", "box", 1, 8.0, 1, 8.0, 8.0, 8.0, 1.0, 1.0, 1.0, 1.0),
            ("PERU", None, None, 0, None, None, None, None, None, 2.5, 2.5, 2.5, 2.5),
            ("PERU", "tin", "box", 51, 6885 / 58, 132, 130.5, 10.0, 159.0, 475.25 / 58, 7.625, 2.5, 14.75),
            ("PERU", "zinc", None, 1, None, None, None, None, None, None, None, None, None),
        ],
    )


def test_stacked_values_are_counted_without_a_shuffle(tables, monkeypatch):
    monkeypatch.setattr(marts, "OFFERS_PER_TASK", 3)
    plan = marts.offer_value_counts(*tables)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(__piece" in plan
    assert "Exchange hashpartitioning(__group" not in plan


def test_a_large_group_is_dealt_to_several_tasks(tables, monkeypatch):
    monkeypatch.setattr(marts, "OFFERS_PER_TASK", 3)
    counted = marts.offer_value_counts(*tables).where("__group.g.p_type = 'tin' AND __group.m = 'part'")
    rows = counted.select("__group.g.n_name", "__value", F.spark_partition_id().alias("task")).collect()
    assert len({r["task"] for r in rows}) > 1
    assert len({(r["n_name"], r["__value"]) for r in rows}) == len(rows) == 52
