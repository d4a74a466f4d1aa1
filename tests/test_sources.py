"""Typed reads: missing columns fail by name, types are checked and widened."""

from __future__ import annotations

import datetime as dt

import pytest

from martwright import jobs
from martwright.sources import SourceError, SourceRoot, read_source, read_sources, scan_typed, validate_sources
from martwright.sources.schemas import REQUIRED_COLUMNS


def test_missing_column_fails_by_name(spark, scratch):
    spark.createDataFrame([(1, "x")], "o_orderkey long, o_custkey string").write.parquet(f"{scratch}/src_orders.parquet")
    with pytest.raises(SourceError) as error:
        read_source(spark, scratch, "orders")
    message = str(error.value)
    assert "orders.o_totalprice is missing" in message
    assert "orders.o_custkey has type string" in message


def test_names_match_case_insensitively_and_keys_widen(spark, scratch):
    spark.createDataFrame([(1, 2, "ALPHA")], "N_NATIONKEY int, n_RegionKey int, N_NAME string").write.parquet(
        f"{scratch}/src_nation.parquet"
    )
    frame = read_source(spark, scratch, "nation")
    assert frame.columns == ["n_nationkey", "n_name", "n_regionkey"]
    assert [f.dataType.simpleString() for f in frame.schema.fields] == ["bigint", "string", "bigint"]


def test_validation_lists_every_required_column(spark, data_dir):
    rows, problems = validate_sources(spark, f"{data_dir}/sf0.001")
    assert problems == []
    assert len(rows) == sum(len(c) for c in REQUIRED_COLUMNS.values())
    assert all(ok for *_, ok in rows)
    assert ("src_orders", "o_orderdate", "string", True) in rows


def test_validation_fails_before_any_report(spark, scratch, data_dir):
    for table in REQUIRED_COLUMNS:
        frame = spark.read.parquet(SourceRoot(f"{data_dir}/sf0.001").path(table))
        if table == "part":
            frame = frame.drop("p_container")
        frame.write.parquet(SourceRoot(scratch).path(table))
    with pytest.raises(SourceError, match="part.p_container is missing"):
        jobs.validate_source_schemas(spark, scratch)
    with pytest.raises(SourceError, match="part.p_container is missing"):
        read_sources(spark, scratch, ["part", "partsupp"])


def test_scan_typed_reads_dates_and_never_fails_on_bad_ones(spark, scratch):
    # Made-up order lines with well-formed, timed, impossible and junk dates.
    spark.createDataFrame(
        [(1, 2, 3, 1, 5, 10.5, 0.01, 0.02, "R", "F", "2021-01-05", "2021-02-30", "2021-01-09 08:00:00", "a", "b", "c"),
         (1, 2, 3, 2, 5, 10.5, 0.01, 0.02, "r", "O", "junk", None, "", "a", "b", "c")],
        "l_orderkey int, l_partkey int, l_suppkey int, l_linenumber int, l_quantity int, l_extendedprice double, "
        "l_discount double, l_tax double, l_returnflag string, l_linestatus string, l_shipdate string, "
        "l_commitdate string, l_receiptdate string, l_shipinstruct string, l_shipmode string, l_comment string",
    ).write.parquet(f"{scratch}/src_lineitem.parquet")
    frame = scan_typed(spark, scratch, "lineitem")
    assert frame.schema["l_orderkey"].dataType.simpleString() == "bigint"
    assert frame.schema["l_shipdate"].dataType.simpleString() == "date"
    rows = frame.orderBy("l_linenumber").collect()
    assert (rows[0].l_shipdate, rows[0].l_commitdate, rows[0].l_receiptdate) == (
        dt.date(2021, 1, 5), None, dt.date(2021, 1, 9))
    assert (rows[1].l_shipdate, rows[1].l_receiptdate, rows[1].l_returnflag) == (None, None, "r")
