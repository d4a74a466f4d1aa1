"""Date strings, month keys, exact money sums and flags."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from martwright.functions import (
    count_equal,
    date_text_kind,
    equals_flag,
    exact_mean,
    exact_sum,
    month_key,
    parse_date_text,
)


def test_parse_and_classify_date_strings(spark):
    # Made-up feed values, including impossible dates and other layouts.
    cases = [
        ("2021-03-05", dt.date(2021, 3, 5), "date"),
        (" 2021-03-05 ", dt.date(2021, 3, 5), "date"),
        ("2021-03-05 10:00:00", dt.date(2021, 3, 5), "time"),
        ("2020-02-29", dt.date(2020, 2, 29), "date"),
        ("2021-02-30", None, "bad"),
        ("0000-00-00", None, "bad"),
        ("31/12/2020", None, "bad"),
        ("n/a", None, "bad"),
        ("", None, "bad"),
        ("  ", None, "bad"),
        ("2021-3-5", None, "bad"),
        (None, None, "missing"),
    ]
    frame = spark.createDataFrame([(c[0],) for c in cases], "s string")
    got = frame.select(parse_date_text(F.col("s")).alias("d"), date_text_kind(F.col("s")).alias("k")).collect()
    assert [(r.d, r.k) for r in got] == [(c[1], c[2]) for c in cases]


def test_month_key_takes_seven_characters_without_parsing(spark):
    frame = spark.createDataFrame([("2021-03-05 10:00:00",), ("n/a",), ("",), (None,), ("1996-01-31",)], "s string")
    assert [r.m for r in frame.select(month_key(F.col("s")).alias("m")).collect()] == [
        "2021-03", "n/a", "", None, "1996-01",
    ]


def test_exact_sums_do_not_depend_on_order(spark):
    values = [0.1, 0.2, 0.3, 1e9 + 0.07, -1e9, 0.01] * 50 + [None]
    frame = spark.createDataFrame([(v,) for v in values], "x double")
    expected_cents = sum(round(v * 100) for v in values if v is not None)
    for parts in (1, 7, 31):
        row = frame.repartition(parts).agg(exact_sum(F.col("x")).alias("s"), exact_mean(F.col("x")).alias("m")).collect()[0]
        assert row.s == expected_cents / 100
        assert row.m == expected_cents / (100 * 300)


def test_exact_sum_of_nothing_is_null(spark):
    frame = spark.createDataFrame([(None,), (None,)], "x double")
    row = frame.agg(exact_sum(F.col("x")).alias("s"), exact_mean(F.col("x")).alias("m")).collect()[0]
    assert row.s is None and row.m is None


def test_flags_are_exact_and_null_safe(spark):
    frame = spark.createDataFrame([("F",), ("f",), ("F ",), (None,), ("F",)], "s string")
    assert [r.f for r in frame.select(equals_flag(F.col("s"), "F").alias("f")).collect()] == [1, 0, 0, 0, 1]
    assert frame.agg(count_equal(F.col("s"), "F").alias("n")).collect()[0].n == 2
    assert frame.where("s = 'none'").agg(count_equal(F.col("s"), "F").alias("n")).collect()[0].n == 0
