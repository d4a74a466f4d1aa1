"""Shared fixtures: one local Spark session and the sample table folders.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` samples comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import glob
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="martwright-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("martwright-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="martwright-run-")


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _plain(value):
    if hasattr(value, "isoformat"):
        return value.isoformat()[:10]
    return value


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(_plain(v))) for v in row)


def assert_same_rows(actual, expected, rel=1e-9):
    """Rows equal as multisets; doubles equal to a relative ``rel``."""
    left = sorted((tuple(_plain(v) for v in r) for r in actual), key=_sort_key)
    right = sorted((tuple(_plain(v) for v in r) for r in expected), key=_sort_key)
    assert len(left) == len(right), f"{len(left)} rows, expected {len(right)}"
    for a, b in zip(left, right):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (a, b)
                assert abs(x - y) <= rel * max(1.0, abs(x), abs(y)), (a, b)
            else:
                assert x == y, (a, b)
