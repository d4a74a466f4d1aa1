"""Approximate statistics for groups too large to rank or deduplicate exactly.

They trade a stated error for bounded memory per group and no extra shuffle of
the raw rows: quantiles come from ``percentile_approx`` summaries and distinct
counts from HyperLogLog++ sketches, both merged across partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.measures import exact_mean
from martwright.operators.joins import lookup_chain
from martwright.operators.quantiles import approx_quantiles
from martwright.operators.sorting import sort_nulls_first
from martwright.plans.layouts import LAYOUTS, SORT_KEYS
from martwright.plans.marts import order_month

# Relative standard deviation of the distinct-count sketch: 1%, so the promised
# 5% bound sits five standard deviations out.
DISTINCT_RSD = 0.01


def approx_balance_quartiles(supplier: DataFrame) -> DataFrame:
    """Quartiles of supplier balances per supplier nation key, each within 1% of rank."""
    return approx_quantiles(
        supplier.select("s_nationkey", "s_acctbal"),
        ["s_nationkey"],
        "s_acctbal",
        {"q1": 0.25, "q2": 0.5, "q3": 0.75},
        count_name="balances",
    )


def approx_distinct_customers(customer: DataFrame) -> DataFrame:
    """Rows and an estimate of distinct customers per (nation key, segment)."""
    return customer.groupBy("c_nationkey", "c_mktsegment").agg(
        F.count(F.lit(1)).alias("customer_rows"),
        F.approx_count_distinct("c_custkey", DISTINCT_RSD).alias("approx_unique_customers"),
    )


def approx_median_discount_per_order(lineitem: DataFrame) -> DataFrame:
    """Median discount per order within 1% of rank, with bounded memory per order."""
    return approx_quantiles(
        lineitem.select("l_orderkey", "l_discount"),
        ["l_orderkey"],
        "l_discount",
        {"approx_median_discount": 0.5},
        count_name="lines",
    ).select("l_orderkey", "approx_median_discount", "lines")


def approx_median_order_price_per_month(orders: DataFrame) -> DataFrame:
    """Exact order and priced counts and a median price within 1% of rank, per month key."""
    priced = orders.select(order_month(orders).alias("o_month"), "o_totalprice")
    return approx_quantiles(
        priced,
        ["o_month"],
        "o_totalprice",
        {"approx_median_price": 0.5},
        count_name="priced",
        measures=[F.count(F.lit(1)).alias("orders_count")],
    )


def approx_suppliers_mart(supplier: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """The supplier report with the balance median taken from a quantile sketch.

    All other columns are exact, as in ``suppliers_mart``.
    """
    located = lookup_chain(
        supplier.select("s_suppkey", "s_nationkey", "s_acctbal"),
        nation.select("n_nationkey", "n_name", "n_regionkey"),
        ("s_nationkey", "n_nationkey"),
        region.select("r_regionkey", "r_name"),
        ("n_regionkey", "r_regionkey"),
    )
    balance = F.col("s_acctbal")
    report = approx_quantiles(
        located,
        ["r_name", "n_name"],
        "s_acctbal",
        {"mean_acctbal": 0.5},
        measures=[
            F.count_distinct("s_suppkey").alias("unique_supplers_count"),
            exact_mean(balance).alias("avg_acctbal"),
            F.min(balance).alias("min_acctbal"),
            F.max(balance).alias("max_acctbal"),
        ],
    )
    return sort_nulls_first(report.select(*LAYOUTS["suppliers"][0]), SORT_KEYS["suppliers"])
