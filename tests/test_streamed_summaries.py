"""Summaries that merge, arrivals passed on once, and totals that reconcile."""

from __future__ import annotations

import uuid
from collections import defaultdict

from pyspark.sql import functions as F

from martwright import jobs
from martwright.plans.refresh import Target
from martwright.sources import read_sources
from martwright.streaming import MartStore
from martwright.streaming.arrivals import ARRIVAL, start_unique_arrivals, unique_arrivals
from martwright.streaming.summaries import add_orders, trailing_year_customers


def test_trailing_years_from_merged_batches_stay_within_their_bounds(spark, scratch, data_dir):
    tables = read_sources(spark, f"{data_dir}/odd", ["orders", "customer", "nation"])
    orders, fixed = tables["orders"], (tables["customer"], tables["nation"])
    store = MartStore(f"{scratch}/store", "unused", "order_summaries")
    for batch in (0, 1, 1, 2):
        summaries = add_orders(spark, store, f"{batch}", orders.where(F.pmod(F.col("o_orderkey"), F.lit(3)) == batch), *fixed)
    found = {(r["o_month"], r["n_name"]): r for r in trailing_year_customers(summaries).collect()}

    names = {r["n_nationkey"]: r["n_name"] for r in fixed[1].collect()}
    of = defaultdict(set)
    for r in fixed[0].collect():
        of[r["c_custkey"]].add(names.get(r["c_nationkey"]))
    placed = defaultdict(list)
    for r in orders.where(F.col("o_orderdate").rlike("^[0-9]{4}-(0[1-9]|1[0-2])")).collect():
        month = int(r["o_orderdate"][:4]) * 12 + int(r["o_orderdate"][5:7]) - 1
        for name in of.get(r["o_custkey"], {None}):
            placed[month, name].append((r["o_custkey"], r["o_totalprice"]))
    assert set(found) == {(f"{m // 12}-{m % 12 + 1:02}", name) for m, name in placed}
    for month, name in placed:
        year = [o for back in range(12) for o in placed.get((month - back, name), [])]
        row = found[f"{month // 12}-{month % 12 + 1:02}", name]
        customers, prices = len({c for c, _ in year}), sorted(p for _, p in year if p is not None)
        assert row["orders_count"] == len(year)
        assert abs(row["active_customers"] - customers) <= max(2, 0.05 * customers)
        if prices:
            ranks = [i + 1 for i, p in enumerate(prices) if p == row["median_order_price"]]
            assert min(abs(i - (len(prices) + 1) / 2) for i in ranks) <= max(0.5, 0.01 * len(prices))
        else:
            assert row["median_order_price"] is None


def test_unique_arrivals_do_not_depend_on_batches_or_stops(spark, scratch):
    day = 86_400
    log = [(1, 7, 1, 0), (2, 7, 1, 80 * day), (3, 7, 1, 170 * day), (4, 7, 2, 170 * day), (6, 8, 1, 200 * day), (5, 8, 1, 200 * day), (7, 7, 1, 260 * day + 1), (8, 7, 2, 260 * day)]
    log = sorted(((*line, 1000 * day + at) for *line, at in log), key=lambda r: (r[3], r[0]))
    for cuts in ([8], [3, 8], [1, 2, 4, 5, 8]):
        feed, out = (f"{scratch}/{name}-{len(cuts)}" for name in ("feed", "out"))
        start = 0
        for end in cuts:  # each part arrives after a stop of the stream
            spark.createDataFrame(log[start:end], ARRIVAL).coalesce(1).write.mode("append").parquet(feed)
            start_unique_arrivals(spark.readStream.schema(ARRIVAL).parquet(feed), out).awaitTermination()
            start = end
        assert sorted(r["la_arrivalkey"] for r in unique_arrivals(spark, out).collect()) == [1, 4, 5, 7]


def test_repeated_customers_inflate_the_orders_mart(spark, scratch, data_dir):
    target = Target(f"{scratch}/marts", f"db_{uuid.uuid4().hex[:8]}")
    found = {(r["mart"], r["measure"]): r for r in jobs.reconcile_marts_with_sources(spark, f"{data_dir}/odd", target).collect()}
    orders, customer, lines = (spark.read.parquet(f"{data_dir}/odd/src_{t}.parquet") for t in ("orders", "customer", "lineitem"))
    row = found["orders", "orders"]
    assert row["source_total"] == orders.count()
    assert row["mart_total"] == orders.join(customer, F.col("o_custkey") == F.col("c_custkey"), "left").count() and not row["agrees"]
    row = found["lineitems", "value"]
    assert row["agrees"] and row["source_total"] == float(lines.agg(F.sum(F.col("l_extendedprice").cast("decimal(20,2)"))).first()[0])
    assert len(found) == 7
