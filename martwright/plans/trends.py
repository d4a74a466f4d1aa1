"""Reports on how margins and order values develop."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.measures import cents, sum_from_cents
from martwright.plans.marts import order_month

MONTH = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"


def month_number(month: Column) -> Column:
    """Calendar months since year 0 of a ``yyyy-MM`` key, so that neighbours differ by 1."""
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int") - 1


def _exact(units: Column) -> Column:
    """A whole number of ten-thousandths as the nearest double."""
    return (units.cast("decimal(34,0)") * F.lit("0.0001").cast("decimal(4,4)")).cast("double")


def part_type_margin(lineitem: DataFrame, part: DataFrame, partsupp: DataFrame) -> DataFrame:
    """Revenue, supply cost and margin of order lines per ship month and part type.

    A line is costed at the offer of its part and supplier, if price, discount,
    quantity and cost are all known.  Money is counted in whole ten-thousandths (a
    price times a discount has four decimals), so every sum is exact.

    Lines are summed per (part, supplier, month) before the joins: revenue and
    quantity are all that an offer is multiplied with.  A part on a large share of all
    lines then costs a few rows per supplier and month.
    """
    price, discount, quantity = cents(F.col("l_extendedprice")), cents(F.col("l_discount")), F.col("l_quantity")
    known = price.isNotNull() & discount.isNotNull() & quantity.isNotNull()
    lines = lineitem.groupBy("l_partkey", "l_suppkey", order_month(lineitem, "l_shipdate").alias("ship_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(known).alias("known"),
        F.sum(F.when(known, (price * (100 - discount)).cast("decimal(20,0)"))).alias("revenue"),
        F.sum(F.when(known, quantity.cast("long"))).alias("quantity"),
    )
    # Repeated offers are copies.
    offers = partsupp.groupBy("ps_partkey", "ps_suppkey").agg(F.max(cents(F.col("ps_supplycost"))).alias("cost"))
    costed = lines.join(offers, (F.col("l_partkey") == F.col("ps_partkey")) & (F.col("l_suppkey") == F.col("ps_suppkey")), "left")
    has_cost = F.col("cost").isNotNull()
    sums = costed.groupBy("l_partkey", "ship_month").agg(
        F.sum("lines").alias("lines"),
        F.sum(F.when(has_cost, F.col("known")).otherwise(0)).alias("costed_lines"),
        F.sum(F.when(has_cost, F.col("revenue")).cast("decimal(30,0)")).alias("revenue"),
        F.sum(F.col("cost").cast("decimal(20,0)") * F.col("quantity").cast("decimal(14,0)") * 100).alias("supply_cost"),
    )
    typed = sums.join(part.select("p_partkey", "p_type"), F.col("l_partkey") == F.col("p_partkey"), "left")
    total = {name: F.sum(F.col(name).cast("decimal(34,0)")) for name in ("revenue", "supply_cost")}
    return typed.groupBy("ship_month", "p_type").agg(
        F.sum("lines").alias("lines"),
        F.sum("costed_lines").alias("costed_lines"),
        *(_exact(units).alias(name) for name, units in total.items()),
        _exact(total["revenue"] - total["supply_cost"]).alias("margin"),
    )


def order_month_trend(orders_mart: DataFrame) -> DataFrame:
    """Growth against the month before and value since January, per customer nation, from the orders mart.

    The frames count calendar months, not rows: a month without orders gives its
    successor no predecessor.  Months that are no month are left out.
    """
    monthly = (
        orders_mart.where(F.col("o_month").rlike(MONTH))
        .groupBy("n_name", "o_month")
        .agg(F.sum("orders_count").alias("orders_count"), F.sum(cents(F.col("sum_order_price"))).alias("cents"))
        .withColumn("number", month_number(F.col("o_month")))
    )
    by_month = Window.partitionBy("n_name").orderBy("number")
    this_year = Window.partitionBy("n_name", F.floor(F.col("number") / 12)).orderBy("number")
    value = sum_from_cents(F.col("cents"))
    before = sum_from_cents(F.sum("cents").over(by_month.rangeBetween(-1, -1)))
    return monthly.select(
        "n_name",
        "o_month",
        "orders_count",
        value.alias("sum_order_price"),
        before.alias("previous_sum"),
        F.when(before != 0, value / before).alias("growth_ratio"),
        sum_from_cents(F.sum("cents").over(this_year.rowsBetween(Window.unboundedPreceding, 0))).alias("year_to_date"),
    )
