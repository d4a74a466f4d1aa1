"""Row-level lookups the reports are built from: every fact row kept, names attached."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import lookup, lookup_chain, skew_safe_left_join


def customer_nation_lookup(customer: DataFrame, nation: DataFrame) -> DataFrame:
    """Every customer row with its nation's name (NULL when missing or unknown)."""
    return lookup(
        customer.select("c_custkey", "c_nationkey", "c_mktsegment", "c_acctbal"),
        nation.select("n_nationkey", "n_name"),
        "c_nationkey",
        "n_nationkey",
    ).select("c_custkey", "c_nationkey", "c_mktsegment", "c_acctbal", "n_name")


def nation_region_lookup(nation: DataFrame, region: DataFrame) -> DataFrame:
    """Every nation with its region's name (NULL when the region is not on file)."""
    return lookup(
        nation.select("n_nationkey", "n_name", "n_regionkey"),
        region.select("r_regionkey", "r_name"),
        "n_regionkey",
        "r_regionkey",
    ).select("n_nationkey", "n_name", "n_regionkey", "r_name")


def orders_customer_join(orders: DataFrame, customer: DataFrame) -> DataFrame:
    """Every order with each of its customer rows; unknown customers give NULLs.

    Both tables grow with the data, so this is a shuffled join; the orders of
    a customer who places a large share of them are spread over several join
    tasks (see ``skew_safe_left_join``).
    """
    return skew_safe_left_join(
        orders.select("o_orderkey", "o_custkey", "o_totalprice"),
        customer.select("c_custkey", "c_nationkey", "c_mktsegment"),
        "o_custkey",
        "c_custkey",
    ).select("o_orderkey", "o_custkey", "o_totalprice", "c_nationkey", "c_mktsegment")


def customer_region_chain(customer: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """Each customer row resolved to nation and region names; a first-hop miss empties both."""
    return lookup_chain(
        customer.select("c_custkey", "c_nationkey"),
        nation.select("n_nationkey", "n_name", "n_regionkey"),
        ("c_nationkey", "n_nationkey"),
        region.select("r_regionkey", "r_name"),
        ("n_regionkey", "r_regionkey"),
    ).select("c_custkey", "c_nationkey", "n_name", "r_name")


def supplier_region_chain(supplier: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """Each supplier row resolved to nation and region names; NULL nation keys never match."""
    return lookup_chain(
        supplier.select("s_suppkey", "s_nationkey"),
        nation.select("n_nationkey", "n_name", "n_regionkey"),
        ("s_nationkey", "n_nationkey"),
        region.select("r_regionkey", "r_name"),
        ("n_regionkey", "r_regionkey"),
    ).select("s_suppkey", "s_nationkey", "n_name", "r_name")


def order_customer_nation_chain(orders: DataFrame, customer: DataFrame, nation: DataFrame) -> DataFrame:
    """Each order resolved through its customer rows to the customer's nation."""
    with_customer = skew_safe_left_join(
        orders.select("o_orderkey", "o_custkey"), customer.select("c_custkey", "c_nationkey"), "o_custkey", "c_custkey"
    )
    return lookup(with_customer, nation.select("n_nationkey", "n_name"), "c_nationkey", "n_nationkey").select(
        "o_orderkey", "o_custkey", "c_nationkey", "n_name"
    )
