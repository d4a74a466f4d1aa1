"""Exact medians and sketched quantiles checked against brute force in Python."""

from __future__ import annotations

import random
import statistics

import pytest

from martwright.operators.quantiles import approx_quantiles, exact_median, median_from_value_counts


def _rows(seed: int):
    rng = random.Random(seed)
    rows = []
    # Group 0 is hot: many distinct values.  Group 1 is hot with few distinct
    # values.  Others are small; one has only NULL values; NULL is a key.
    for i in range(3000):
        rows.append((0, "a", rng.randint(-5000, 5000) / 100))
    for i in range(2000):
        rows.append((1, "a", rng.choice([0.0, 0.01, 0.02, 0.1])))
    for g in range(2, 40):
        for _ in range(rng.randint(1, 25)):
            rows.append((g if g != 7 else None, "b" if g % 3 else None, rng.randint(0, 30) / 10))
    rows.append((99, "z", None))
    rows.append((None, "b", None))
    return rows


def _brute(rows):
    groups = {}
    for g, h, v in rows:
        groups.setdefault((g, h), [])
        if v is not None:
            groups[(g, h)].append(v)
    return {k: (statistics.median(v) if v else None) for k, v in groups.items()}


@pytest.mark.parametrize("hot_values,slices", [(1 << 20, 256), (64, 8), (16, 4)])
def test_exact_median_matches_brute_force(spark, hot_values, slices):
    rows = _rows(1)
    frame = spark.createDataFrame(rows, "g long, h string, v double")
    got = {
        (r.g, r.h): r.m
        for r in exact_median(frame, ["g", "h"], "v", "m", hot_values=hot_values, slices=slices).collect()
    }
    for key, expected in _brute(rows).items():
        if expected is None:
            assert key not in got
        else:
            assert got[key] == pytest.approx(expected, abs=1e-12), key


def test_median_from_value_counts(spark):
    counts = spark.createDataFrame(
        [(1, 0.5, 3), (1, 0.7, 1), (2, 1.0, 2), (2, 3.0, 2), (None, 4.0, 1)],
        "k long, value double, copies long",
    )
    got = {r.k: r.m for r in median_from_value_counts(counts, ["k"], "value", "copies", "m").collect()}
    assert got == {1: 0.5, 2: 2.0, None: 4.0}


def test_median_does_not_depend_on_partitioning(spark):
    rows = _rows(2)
    frame = spark.createDataFrame(rows, "g long, h string, v double")
    one = sorted(map(tuple, exact_median(frame.coalesce(1), ["g"], "v", "m", hot_values=64, slices=8).collect()), key=str)
    many = sorted(map(tuple, exact_median(frame.repartition(13), ["g"], "v", "m", hot_values=64, slices=8).collect()), key=str)
    assert one == many


def test_approx_quantiles_within_rank_bounds(spark):
    rows = _rows(3)
    frame = spark.createDataFrame(rows, "g long, h string, v double")
    fractions = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
    result = approx_quantiles(frame, ["g", "h"], "v", fractions, count_name="n").collect()
    groups = {}
    for g, h, v in rows:
        groups.setdefault((g, h), [])
        if v is not None:
            groups[(g, h)].append(v)
    assert len(result) == len(groups)
    for row in result:
        values = sorted(groups[(row.g, row.h)])
        n = len(values)
        assert row.n == n
        picked = []
        for name, p in fractions.items():
            if n == 0:
                assert row[name] is None
                continue
            target = 1 + p * (n - 1)
            positions = [i + 1 for i, x in enumerate(values) if x == row[name]]
            assert any(abs(pos - target) <= max(0.5, 0.01 * n) + 1e-9 for pos in positions), (row, name)
            picked.append(row[name])
        assert picked == sorted(picked)


@pytest.mark.parametrize("hot_values,slices", [(1 << 20, 256), (32, 4)])
def test_stacked_medians_in_cents(spark, hot_values, slices):
    from pyspark.sql import functions as F

    from martwright.functions import cents
    from martwright.operators.quantiles import COPIES, GROUP, VALUE, medians_of_stacked, stacked_value_counts

    rows = _rows(4)
    frame = spark.createDataFrame(rows, "g long, h string, v double").withColumn("w", F.col("v") * 2)
    counted = (
        frame.select(
            F.explode(stacked_value_counts(F.struct("g", "h"), {"a": cents(F.col("v")), "b": cents(F.col("w"))})).alias("s")
        )
        .select("s.*")
        .where(F.col(VALUE).isNotNull())
        .groupBy(GROUP, VALUE)
        .agg(F.count(F.lit(1)).alias(COPIES))
    )
    got = {
        (r[GROUP].g, r[GROUP].h): (r.ma, r.mb)
        for r in medians_of_stacked(
            counted, {"a": "ma", "b": "mb"}, scale=100.0, hot_values=hot_values, slices=slices
        ).collect()
    }
    for key, expected in _brute(rows).items():
        if expected is None:
            assert key not in got
        else:
            assert got[key][0] == pytest.approx(expected, abs=1e-9)
            assert got[key][1] == pytest.approx(2 * expected, abs=1e-9)
