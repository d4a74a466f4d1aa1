"""Incremental merges and streams end equal to the batch marts, and survive reruns."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from martwright import jobs
from martwright.plans import marts
from martwright.plans.refresh import Target
from martwright.sources import SourceRoot, read_sources
from martwright.streaming import BlockStore, MartStore, merge_files, merge_lineitems_batch, start_mart_stream
from tests.conftest import assert_same_rows


@pytest.fixture(scope="module")
def sample(data_dir):
    return f"{data_dir}/odd"


def _split_into_files(spark, path, out, by):
    """Write a table as several files, one per value of ``by`` (arrival batches)."""
    frame = spark.read.parquet(path)
    frame.repartition(5, by).write.parquet(out)
    return out


def test_lineitems_merge_equals_batch_and_is_idempotent(spark, scratch, sample):
    lines = _split_into_files(spark, SourceRoot(sample).path("lineitem"), f"{scratch}/lines", F.substring("l_shipdate", 1, 4))
    store = BlockStore(f"{scratch}/store", f"db_{uuid.uuid4().hex[:8]}", "lineitems", width=500)
    published = merge_files(spark, lines, store)
    expected = marts.lineitems_mart(read_sources(spark, sample, ["lineitem"])["lineitem"])
    assert_same_rows(published.collect(), expected.collect())
    assert store.latest(spark) == 1
    merge_files(spark, lines, store)
    assert store.latest(spark) == 1
    assert_same_rows(spark.table(f"{store.database}.lineitems").collect(), expected.collect())


def test_lineitems_merges_batch_by_batch(spark, scratch, sample):
    lines = read_sources(spark, sample, ["lineitem"])["lineitem"]
    year = F.substring("l_shipdate", 1, 4)
    batches = [lines.where(year < "2020"), lines.where(year >= "2020"), lines.where(year.isNull())]
    store = BlockStore(f"{scratch}/store", f"db_{uuid.uuid4().hex[:8]}", "lineitems", width=500)
    for number, batch in enumerate(batches):
        merge_lineitems_batch(spark, store, f"batch-{number}", batch)
    merge_lineitems_batch(spark, store, "batch-1", batches[1])
    assert store.latest(spark) == 3
    expected = marts.lineitems_mart(lines)
    assert_same_rows(spark.table(f"{store.database}.lineitems").collect(), expected.collect())


def test_orders_stream_equals_batch_and_restarts(spark, scratch, sample):
    orders = _split_into_files(spark, SourceRoot(sample).path("orders"), f"{scratch}/orders", F.col("o_orderpriority"))
    tables = read_sources(spark, sample, ["orders", "customer", "nation"])
    store = MartStore(f"{scratch}/store", f"db_{uuid.uuid4().hex[:8]}", "orders")
    lookups = {"customer": tables["customer"], "nation": tables["nation"]}
    query = start_mart_stream(spark, orders, store, f"{scratch}/checkpoint", lookups, files_per_batch=2)
    query.awaitTermination()
    expected = marts.orders_mart(tables["orders"], tables["customer"], tables["nation"])
    assert_same_rows(spark.table(f"{store.database}.orders").collect(), expected.collect())
    # A restart with the same checkpoint finds nothing new and changes nothing.
    version = store.latest(spark)
    start_mart_stream(spark, orders, store, f"{scratch}/checkpoint", lookups).awaitTermination()
    assert store.latest(spark) == version
    # Files already merged by the stream are skipped by a file merge, and a
    # stream restarted without its checkpoint merges nothing twice.
    merge_files(spark, orders, store, lookups)
    assert store.latest(spark) == version
    start_mart_stream(spark, orders, store, f"{scratch}/other_checkpoint", lookups).awaitTermination()
    assert store.latest(spark) == version
    assert_same_rows(spark.table(f"{store.database}.orders").collect(), expected.collect())


def test_line_merges_leave_other_blocks_alone(spark, scratch, sample):
    lines = read_sources(spark, sample, ["lineitem"])["lineitem"]
    store = BlockStore(f"{scratch}/my store", f"db_{uuid.uuid4().hex[:8]}", "lineitems", width=100)
    assert merge_lineitems_batch(spark, store, "none", lines.limit(0)).count() == 0
    late = lines.where("l_orderkey BETWEEN 250 AND 260")
    merge_lineitems_batch(spark, store, "most", lines.exceptAll(late))
    before = {r["block"]: r["run"] for r in store.blocks(spark, 2).collect()}
    merged = merge_lineitems_batch(spark, store, "late", late)
    after = {r["block"]: r["run"] for r in store.blocks(spark, 3).collect()}
    assert len(before) > 3 and {b for b in after if after[b] != before.get(b)} == {2}
    assert os.listdir(f"{store.folder('state')}/run={after[2]}") and late.count() > 0
    expected = marts.lineitems_mart(lines)
    assert_same_rows(merged.collect(), expected.collect())
    # The plan of the published view skips the folders of replaced blocks.
    assert "dynamicpruning" in merged._jdf.queryExecution().executedPlan().toString()


def test_a_stopped_merge_leaves_no_trace_in_the_next(spark, scratch, sample, monkeypatch):
    lines = read_sources(spark, sample, ["lineitem"])["lineitem"]
    store = BlockStore(f"{scratch}/store", f"db_{uuid.uuid4().hex[:8]}", "lineitems", width=500)
    first, second, third = (lines.where(F.pmod(F.hash("l_orderkey", "l_linenumber"), F.lit(3)) == k) for k in range(3))
    merge_lineitems_batch(spark, store, "first", first)
    shown = spark.table(f"{store.database}.lineitems").collect()

    def stop(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patched:
        patched.setattr(BlockStore, "record", stop)
        with pytest.raises(RuntimeError):
            merge_lineitems_batch(spark, store, "second", second)
    assert_same_rows(spark.table(f"{store.database}.lineitems").collect(), shown)
    # Another batch comes first after the restart.
    merge_lineitems_batch(spark, store, "third", third)
    merge_lineitems_batch(spark, store, "second", second)
    assert_same_rows(spark.table(f"{store.database}.lineitems").collect(), marts.lineitems_mart(lines).collect())


def test_a_table_and_a_view_can_take_each_others_place(spark, scratch, data_dir):
    target = Target(f"{scratch}/marts", f"db_{uuid.uuid4().hex[:8]}")
    source = f"{data_dir}/sf0.001"
    expected = jobs.lineitems_mart(spark, source, target).collect()
    assert_same_rows(jobs.lineitems_mart_incremental(spark, source, target).collect(), expected)
    assert_same_rows(jobs.lineitems_mart(spark, source, target).collect(), expected)


def test_line_files_that_wait_together_are_merged_together(spark, scratch, sample):
    lines = _split_into_files(spark, SourceRoot(sample).path("lineitem"), f"{scratch}/lines", F.col("l_orderkey"))
    store = BlockStore(f"{scratch}/store", f"db_{uuid.uuid4().hex[:8]}", "lineitems")
    start_mart_stream(spark, lines, store, f"{scratch}/checkpoint").awaitTermination()
    assert store.log(spark).count() > 1 and store.latest(spark) == 1
    expected = marts.lineitems_mart(read_sources(spark, sample, ["lineitem"])["lineitem"])
    assert_same_rows(spark.table(f"{store.database}.lineitems").collect(), expected.collect())


def test_order_files_that_wait_together_join_the_customers_once(spark, scratch, sample):
    orders = _split_into_files(spark, SourceRoot(sample).path("orders"), f"{scratch}/orders", F.col("o_orderkey"))
    tables = read_sources(spark, sample, ["orders", "customer", "nation"])
    store = MartStore(f"{scratch}/store", f"db_{uuid.uuid4().hex[:8]}", "orders")
    lookups = {"customer": tables["customer"], "nation": tables["nation"]}
    start_mart_stream(spark, orders, store, f"{scratch}/checkpoint", lookups).awaitTermination()
    assert store.log(spark).count() > 1 and store.latest(spark) == 1
    assert_same_rows(spark.table(f"{store.database}.orders").collect(), marts.orders_mart(*tables.values()).collect())
