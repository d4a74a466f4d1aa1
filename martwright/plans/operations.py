"""Reports on suppliers, stock, deliveries and customers' habits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.measures import cents, exact_sum, sum_from_cents
from martwright.operators.joins import lookup
from martwright.plans.marts import calendar_date, order_month
from martwright.plans.trends import MONTH, month_number


def supplier_scorecard(supplier: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Per supplier on file: lines, those delivered after their commit date, days late, and returned lines and value.

    Lines are reduced to one row per supplier before the join.
    """
    late = F.datediff(calendar_date(lineitem, "l_receiptdate"), calendar_date(lineitem, "l_commitdate"))
    returned = F.col("l_returnflag") == "R"
    lines = lineitem.select("l_suppkey", "l_extendedprice", returned.alias("returned"), late.alias("late"))
    scores = lines.groupBy("l_suppkey").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("late").alias("dated_lines"),
        F.count_if(F.col("late") > 0).alias("late_lines"),
        F.avg(F.when(F.col("late") > 0, F.col("late"))).alias("avg_days_late"),
        F.count_if("returned").alias("returned_lines"),
        exact_sum(F.col("l_extendedprice")).alias("sum_extendprice"),
        exact_sum(F.when(F.col("returned"), F.col("l_extendedprice"))).alias("returned_value"),
    )
    known = supplier.select("s_suppkey").distinct().join(scores, F.col("s_suppkey") == F.col("l_suppkey"), "left").drop("l_suppkey")
    return known.fillna(0, ["lines", "dated_lines", "late_lines", "returned_lines"])


def open_demand_by_offer(lineitem: DataFrame, partsupp: DataFrame) -> DataFrame:
    """Quantity on open order lines per part and supplier, what that supplier lacks, and what others could spare.

    Repeated lines and offers are copies and count once.  What others can spare is the
    part's total less the supplier's own share, so no pairs of suppliers are formed.
    """
    pair = ["l_partkey", "l_suppkey"]
    lines = lineitem.where(F.col("l_linestatus") == "O").groupBy("l_orderkey", "l_linenumber").agg(
        F.min(F.struct(*pair, "l_quantity")).alias("line")
    )
    demand = lines.select("line.*").groupBy(*pair).agg(
        F.count(F.lit(1)).alias("open_lines"), F.coalesce(F.sum("l_quantity"), F.lit(0)).alias("open_quantity")
    )
    offers = partsupp.groupBy(F.col("ps_partkey").alias("l_partkey"), F.col("ps_suppkey").alias("l_suppkey")).agg(
        F.coalesce(F.max("ps_availqty"), F.lit(0)).cast("long").alias("available_quantity")
    )
    both = demand.join(offers, pair, "full").fillna(0, ["open_quantity", "available_quantity"])
    spare = F.greatest(F.col("available_quantity") - F.col("open_quantity"), F.lit(0))
    part = both.groupBy("l_partkey").agg(F.sum(spare).alias("spare"))
    return both.where("open_lines is not null").join(part, "l_partkey").select(
        *pair,
        "open_lines",
        "open_quantity",
        "available_quantity",
        F.greatest(F.col("open_quantity") - F.col("available_quantity"), F.lit(0)).alias("shortage"),
        (F.col("spare") - spare).alias("spare_elsewhere"),
    )


def goods_in_transit(lineitem: DataFrame) -> DataFrame:
    """Per ship mode and day: lines shipped and received, and how many, of what value, were on their way at its end.

    Every line enters on its ship day and leaves on its receipt day.  These are summed per
    mode and day first, so the running totals go over days, not lines.
    """
    columns = [calendar_date(lineitem, "l_shipdate").alias("shipped"), calendar_date(lineitem, "l_receiptdate").alias("received")]
    line = F.struct("l_shipmode", *columns, F.col("l_receiptdate").isNull().alias("on_its_way"), F.coalesce(cents(F.col("l_extendedprice")), F.lit(0)).alias("cents"))
    lines = lineitem.groupBy("l_orderkey", "l_linenumber").agg(F.min(line).alias("line")).select("line.*")
    sound = lines.where("shipped is not null and (on_its_way or received >= shipped)")
    moves = F.array(
        F.struct(F.col("shipped").alias("day"), F.lit(1).alias("came"), F.lit(0).alias("went"), F.col("cents").alias("value")),
        F.struct(F.col("received").alias("day"), F.lit(0).alias("came"), F.lit(1).alias("went"), (-F.col("cents")).alias("value")),
    )
    days = sound.select("l_shipmode", F.inline(moves)).where("day is not null").groupBy("l_shipmode", "day")
    days = days.agg(*(F.sum(c).alias(c) for c in ("came", "went", "value")))
    so_far = Window.partitionBy("l_shipmode").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.select(
        "l_shipmode",
        "day",
        F.col("came").alias("shipped_lines"),
        F.col("went").alias("received_lines"),
        F.sum(F.col("came") - F.col("went")).over(so_far).alias("lines_in_transit"),
        sum_from_cents(F.sum("value").over(so_far)).alias("value_in_transit"),
    )


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """How many customers of each first-order month order again, and for how much, in each later month.

    Orders are reduced to one row per customer and month first, so a customer with a
    large share of all orders costs a row per month.
    """
    dated = orders.select("o_custkey", cents(F.col("o_totalprice")).alias("cents"), order_month(orders).alias("month"))
    active = dated.where(F.col("month").rlike(MONTH)).groupBy("o_custkey", "month").agg(F.sum("cents").alias("cents"))
    active = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("o_custkey")))
    since = month_number(F.col("month")) - month_number(F.col("cohort_month"))
    months = active.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), sum_from_cents(F.sum("cents")).alias("sum_order_price")
    )
    # All customers of a cohort order in its first month.
    size = F.first("active_customers").over(Window.partitionBy("cohort_month").orderBy("months_since"))
    return months.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "sum_order_price",
    )


def part_types_bought_together(lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """Pairs of part types that some order contains, and how much more often than by chance.

    An order is reduced to its distinct types before pairs are formed, so an order with a
    tenth of all lines gives no more pairs than there are types.
    """
    bought = lineitem.select("l_orderkey", "l_partkey").distinct()
    typed = lookup(bought, part.select("p_partkey", "p_type").where("p_type is not null"), "l_partkey", "p_partkey")
    contents = typed.where("p_type is not null").groupBy("l_orderkey").agg(F.sort_array(F.collect_set("p_type")).alias("types"))
    # Most orders share their few types with others.
    contents = contents.groupBy("types").agg(F.count(F.lit(1)).alias("orders"))
    single = contents.select(F.explode("types").alias("type"), "orders").groupBy("type").agg(F.sum("orders").alias("orders"))
    first = contents.select("types", "orders", F.posexplode("types").alias("at", "first_type"))
    pairs = first.select("first_type", F.explode(F.slice("types", F.col("at") + 2, F.size("types"))).alias("second_type"), "orders")
    both = pairs.groupBy("first_type", "second_type").agg(F.sum("orders").alias("both_orders"))
    for side in ("first", "second"):
        both = both.join(single.select(F.col("type").alias(f"{side}_type"), F.col("orders").alias(f"{side}_orders")), f"{side}_type")
    lift = F.col("both_orders").cast("double") * contents.agg(F.sum("orders")).scalar() / (F.col("first_orders").cast("double") * F.col("second_orders"))
    return both.select("first_type", "second_type", "both_orders", "first_orders", "second_orders", lift.alias("lift"))
