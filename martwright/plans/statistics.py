"""Per-key statistics: the single measures the reports combine, each on its own.

Aggregations use Spark's partial (map-side) and final phases, so a key that
holds a large share of the rows is reduced to one partial row per task before
any shuffle.  Joins through large tables pre-aggregate first for the same
reason: the largest table is reduced to one row per join key before it meets
the next table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.measures import (
    cents,
    count_equal,
    equals_flag,
    exact_mean,
    exact_sum,
    sum_from_cents,
)
from martwright.operators.joins import lookup, skew_safe_left_join
from martwright.operators.quantiles import grouped_with_medians
from martwright.plans.marts import calendar_date, delivery_days, order_month


def orders_per_customer(orders: DataFrame) -> DataFrame:
    """Orders and their exact price total per ordering customer key, known or not."""
    return orders.groupBy("o_custkey").agg(
        F.count(F.lit(1)).alias("orders_count"),
        exact_sum(F.col("o_totalprice")).alias("sum_order_price"),
    )


def suppliers_per_part(partsupp: DataFrame) -> DataFrame:
    """Offer rows and distinct suppliers per part key of the offer table."""
    return partsupp.groupBy("ps_partkey").agg(
        F.count(F.lit(1)).alias("offer_rows"),
        F.count_distinct("ps_suppkey").alias("distinct_suppliers"),
    )


def distinct_customers_per_nation(customer: DataFrame) -> DataFrame:
    """Customer rows and distinct customer keys per customer nation key."""
    return customer.groupBy("c_nationkey").agg(
        F.count(F.lit(1)).alias("customer_rows"),
        F.count_distinct("c_custkey").alias("unique_customers"),
    )


def order_price_sum_per_month(orders: DataFrame) -> DataFrame:
    """Order count, exact price total and mean per month key."""
    price = F.col("o_totalprice")
    return (
        orders.select(order_month(orders).alias("o_month"), price)
        .groupBy("o_month")
        .agg(
            F.count(F.lit(1)).alias("orders_count"),
            exact_sum(price).alias("sum_order_price"),
            exact_mean(price).alias("avg_order_price"),
        )
    )


def mean_tax_per_order(lineitem: DataFrame) -> DataFrame:
    """Mean tax rate of each order's lines and the number of taxed lines."""
    return lineitem.groupBy("l_orderkey").agg(
        exact_mean(F.col("l_tax")).alias("mean_tax"),
        F.count("l_tax").alias("taxed_lines"),
    )


def median_discount_per_order(lineitem: DataFrame) -> DataFrame:
    """Exact median discount of each order's lines, whatever the order's size."""
    return grouped_with_medians(
        lineitem.select("l_orderkey", "l_discount"),
        ["l_orderkey"],
        measures=[F.count("l_discount").alias("lines")],
        medians={"median_discount": F.col("l_discount")},
        output=["median_discount", "lines"],
    )


def median_supplier_balance_per_nation(supplier: DataFrame) -> DataFrame:
    """Exact median, least and greatest supplier balance per supplier nation key."""
    balance = F.col("s_acctbal")
    return grouped_with_medians(
        supplier.select("s_nationkey", "s_acctbal"),
        ["s_nationkey"],
        measures=[F.min(balance).alias("min_acctbal"), F.max(balance).alias("max_acctbal")],
        medians={"median_acctbal": balance},
        output=["median_acctbal", "min_acctbal", "max_acctbal"],
    )


def price_range_per_priority(orders: DataFrame) -> DataFrame:
    """Least and greatest order price per priority exactly as stored."""
    return orders.groupBy("o_orderpriority").agg(
        F.min("o_totalprice").alias("min_order_price"),
        F.max("o_totalprice").alias("max_order_price"),
    )


def status_counts_per_month(orders: DataFrame) -> DataFrame:
    """Orders per month key, and those in status F, O and P exactly."""
    status = F.col("o_orderstatus")
    return (
        orders.select(order_month(orders).alias("o_month"), status)
        .groupBy("o_month")
        .agg(
            F.count(F.lit(1)).alias("orders_count"),
            count_equal(status, "F").alias("f_order_status"),
            count_equal(status, "O").alias("o_order_status"),
            count_equal(status, "P").alias("p_order_status"),
        )
    )


def return_flag_counts_per_order(lineitem: DataFrame) -> DataFrame:
    """Lines per order whose return flag is exactly A, R and N."""
    flag = F.col("l_returnflag")
    return lineitem.groupBy("l_orderkey").agg(
        count_equal(flag, "A").alias("a_return_flags"),
        count_equal(flag, "R").alias("r_return_flags"),
        count_equal(flag, "N").alias("n_return_flags"),
    )


def delivery_days_per_order(lineitem: DataFrame) -> DataFrame:
    """Mean days from ship to receipt per order, over lines where both dates count."""
    return (
        lineitem.select("l_orderkey", delivery_days(lineitem).alias("__days"))
        .groupBy("l_orderkey")
        .agg(F.avg("__days").alias("delivery_days"), F.count("__days").alias("measured_lines"))
    )


def line_delivery_days(lineitem: DataFrame) -> DataFrame:
    """Signed whole days from ship to receipt date for every order line."""
    return lineitem.select("l_orderkey", "l_linenumber", delivery_days(lineitem).alias("delivery_days"))


def parse_lineitem_dates(lineitem: DataFrame) -> DataFrame:
    """Ship and receipt dates of every line as dates; NULL for anything not a real date."""
    return lineitem.select(
        "l_orderkey",
        "l_linenumber",
        calendar_date(lineitem, "l_shipdate").alias("ship_date"),
        calendar_date(lineitem, "l_receiptdate").alias("receipt_date"),
    )


def project_lineitem_columns(lineitem: DataFrame) -> DataFrame:
    """Only the order-line columns the line report uses, values unchanged."""
    return lineitem.select(
        "l_orderkey", "l_extendedprice", "l_discount", "l_tax", "l_returnflag", "l_shipdate", "l_receiptdate"
    )


def orders_with_month(orders: DataFrame) -> DataFrame:
    """Each order with its month key, the first seven characters of the stored date."""
    return orders.select("o_orderkey", "o_orderdate", order_month(orders).alias("o_month"))


def order_status_flags(orders: DataFrame) -> DataFrame:
    """0/1 flags per order for the statuses F, O and P, compared exactly."""
    status = F.col("o_orderstatus")
    return orders.select(
        "o_orderkey",
        equals_flag(status, "F").alias("is_f"),
        equals_flag(status, "O").alias("is_o"),
        equals_flag(status, "P").alias("is_p"),
    )


def order_value_by_nation_month(
    lineitem: DataFrame, orders: DataFrame, customer: DataFrame, nation: DataFrame
) -> DataFrame:
    """Line count and exact line value per (order month, customer nation).

    Lines are first reduced to one row per order and orders to one row per
    (customer, month) before each join, so an order holding a tenth of all lines
    or a customer holding a large share of orders never skews a join.  Partial
    counts and sums are multiplied by repeated rows exactly as a row-by-row join
    would multiply the lines.
    """
    per_order = lineitem.groupBy("l_orderkey").agg(
        F.count(F.lit(1)).alias("__rows"),
        F.sum(cents(F.col("l_extendedprice"))).alias("__cents"),
    )
    with_order = per_order.join(
        orders.select("o_orderkey", "o_custkey", order_month(orders).alias("o_month")),
        F.col("l_orderkey") == F.col("o_orderkey"),
        "left",
    )
    per_customer = with_order.groupBy("o_custkey", "o_month").agg(
        F.sum("__rows").alias("__rows"), F.sum("__cents").alias("__cents")
    )
    with_customer = per_customer.join(
        customer.select("c_custkey", "c_nationkey"), F.col("o_custkey") == F.col("c_custkey"), "left"
    )
    with_nation = lookup(with_customer, nation.select("n_nationkey", "n_name"), "c_nationkey", "n_nationkey")
    return with_nation.groupBy("o_month", "n_name").agg(
        F.sum("__rows").alias("line_rows"),
        sum_from_cents(F.sum("__cents")).alias("sum_extendprice"),
    )


def supplier_nation_delivery_days(lineitem: DataFrame, supplier: DataFrame, nation: DataFrame) -> DataFrame:
    """Line count and mean delivery days per supplier nation.

    Lines are reduced to one row per supplier first, so the supplier that ships
    a large share of the lines costs one row in the join.
    """
    per_supplier = (
        lineitem.select("l_suppkey", delivery_days(lineitem).alias("__days"))
        .groupBy("l_suppkey")
        .agg(
            F.count(F.lit(1)).alias("__rows"),
            F.sum("__days").alias("__day_sum"),
            F.count("__days").alias("__measured"),
        )
    )
    with_supplier = per_supplier.join(
        supplier.select("s_suppkey", "s_nationkey"), F.col("l_suppkey") == F.col("s_suppkey"), "left"
    )
    with_nation = lookup(with_supplier, nation.select("n_nationkey", "n_name"), "s_nationkey", "n_nationkey")
    measured = F.sum("__measured")
    return with_nation.groupBy("n_name").agg(
        F.sum("__rows").alias("line_rows"),
        F.when(measured > 0, F.sum("__day_sum") / measured).alias("delivery_days"),
    )


def customer_order_summary(customer: DataFrame, orders: DataFrame) -> DataFrame:
    """Per distinct customer on file: orders, exact price total, first and last month."""
    per_customer = (
        orders.select("o_custkey", "o_totalprice", order_month(orders).alias("o_month"))
        .groupBy("o_custkey")
        .agg(
            F.count(F.lit(1)).alias("__orders"),
            F.sum(cents(F.col("o_totalprice"))).alias("__cents"),
            F.min("o_month").alias("first_month"),
            F.max("o_month").alias("last_month"),
        )
    )
    customers = customer.select("c_custkey").where(F.col("c_custkey").isNotNull()).distinct()
    return customers.join(per_customer, F.col("c_custkey") == F.col("o_custkey"), "left").select(
        "c_custkey",
        F.coalesce(F.col("__orders"), F.lit(0)).alias("orders_count"),
        sum_from_cents(F.col("__cents")).alias("sum_order_price"),
        "first_month",
        "last_month",
    )


def part_offer_summary(part: DataFrame, partsupp: DataFrame, supplier: DataFrame) -> DataFrame:
    """Per part on file: offers, distinct suppliers, distinct supplier nations, cheapest cost."""
    offers = partsupp.groupBy("ps_partkey").agg(
        F.count(F.lit(1)).alias("__offers"),
        F.count_distinct("ps_suppkey").alias("__suppliers"),
        F.min("ps_supplycost").alias("min_supplycost"),
    )
    pairs = partsupp.select("ps_partkey", "ps_suppkey").distinct()
    nations = (
        skew_safe_left_join(pairs, supplier.select("s_suppkey", "s_nationkey"), "ps_suppkey", "s_suppkey")
        .groupBy(F.col("ps_partkey").alias("__partkey"))
        .agg(F.count_distinct("s_nationkey").alias("__nations"))
    )
    return (
        part.select("p_partkey", "p_type")
        .join(offers, F.col("p_partkey") == F.col("ps_partkey"), "left")
        .join(nations, F.col("p_partkey") == F.col("__partkey"), "left")
        .select(
            "p_partkey",
            "p_type",
            F.coalesce(F.col("__offers"), F.lit(0)).alias("offers"),
            F.coalesce(F.col("__suppliers"), F.lit(0)).alias("distinct_suppliers"),
            F.coalesce(F.col("__nations"), F.lit(0)).alias("supplier_nations"),
            "min_supplycost",
        )
    )


__all__ = [
    "customer_order_summary",
    "delivery_days_per_order",
    "distinct_customers_per_nation",
    "line_delivery_days",
    "mean_tax_per_order",
    "median_discount_per_order",
    "median_supplier_balance_per_nation",
    "order_price_sum_per_month",
    "order_status_flags",
    "order_value_by_nation_month",
    "orders_per_customer",
    "orders_with_month",
    "parse_lineitem_dates",
    "part_offer_summary",
    "price_range_per_priority",
    "project_lineitem_columns",
    "return_flag_counts_per_order",
    "status_counts_per_month",
    "supplier_nation_delivery_days",
    "suppliers_per_part",
]
