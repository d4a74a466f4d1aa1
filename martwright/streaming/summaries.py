"""Monthly summaries of orders that combine into trailing years without rereading orders.

Per month and customer nation the store keeps the number of orders, a HyperLogLog
sketch of the customers and a KLL sketch of the prices.  Sketches merge: new orders are
summed up once and added, and any twelve months are answered from twelve small rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.joins import lookup, skew_safe_left_join
from martwright.plans.marts import order_month
from martwright.plans.trends import MONTH, month_number
from martwright.sinks.files import overwrite_parquet
from martwright.streaming.incremental import MartStore, already_merged

# The standard error of 2**14 registers is 0.8 %.
REGISTERS_LOG2 = 14
# Ranks of a KLL sketch of this size are off by less than 0.5 % in 99 of 100 cases.
KLL_SIZE = 1000

KEY = ["number", "n_name"]


def order_summaries(orders: DataFrame, customer: DataFrame, nation: DataFrame) -> DataFrame:
    """One summary per month (``number``, see ``month_number``) and customer nation.

    An order belongs to every distinct nation name that its customer's rows lead to.
    Orders without a readable month are left out.
    """
    named = lookup(customer.select("c_custkey", "c_nationkey"), nation.select("n_nationkey", "n_name"), "c_nationkey", "n_nationkey")
    names = named.select("c_custkey", "n_name").distinct()
    dated = orders.select("o_custkey", F.col("o_totalprice").cast("double").alias("price"), order_month(orders).alias("month"))
    dated = dated.where(F.col("month").rlike(MONTH))
    located = skew_safe_left_join(dated, names, "o_custkey", "c_custkey").withColumn("number", month_number(F.col("month")))
    return located.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("price").alias("priced"),
        F.hll_sketch_agg("o_custkey", REGISTERS_LOG2).alias("customers"),
        F.kll_sketch_agg_double("price", KLL_SIZE).alias("prices"),
    )


def _combined(summaries: DataFrame, keys: list[str]) -> DataFrame:
    return summaries.groupBy(*keys).agg(
        F.sum("orders").alias("orders"),
        F.sum("priced").alias("priced"),
        F.hll_union_agg("customers").alias("customers"),
        F.kll_merge_agg_double("prices", KLL_SIZE).alias("prices"),
    )


def add_orders(
    spark: SparkSession, store: MartStore, batch_id: str | list[str], orders: DataFrame, customer: DataFrame, nation: DataFrame
) -> DataFrame:
    """Add one batch of orders to the stored summaries and return them; a batch added before changes nothing.

    There is one summary per month and nation, so all of them are written anew.
    """
    current = store.latest(spark)
    if not already_merged(spark, store, batch_id):
        fresh = order_summaries(orders, customer, nation)
        if current is not None:
            fresh = _combined(spark.read.parquet(store.version_path(current, "summaries")).unionByName(fresh), KEY)
        current = (current or 0) + 1
        overwrite_parquet(fresh, store.version_path(current, "summaries"))
        store.record(spark, current, batch_id)
    return spark.read.parquet(store.version_path(current, "summaries"))


def trailing_year_customers(summaries: DataFrame) -> DataFrame:
    """Per month and nation with an order: orders, active customers and median price of the last twelve months.

    Customers are within 5 % of the exact number (or 2) and the median within 1 % of the
    middle rank, but for one case in many thousands.
    """
    present = summaries.select(F.col("number").alias("month"), F.struct("n_name").alias("nation"))
    spread = summaries.withColumn("month", F.explode(F.sequence("number", F.col("number") + 11))).withColumn("nation", F.struct("n_name"))
    years = _combined(spread.join(present, ["month", "nation"], "left_semi"), ["month", "nation"])
    month = F.format_string("%04d-%02d", F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1)
    return years.select(
        month.alias("o_month"),
        "nation.n_name",
        F.col("orders").alias("orders_count"),
        F.greatest(F.hll_sketch_estimate("customers"), F.lit(1)).alias("active_customers"),
        F.when(F.col("priced") > 0, F.kll_sketch_get_quantile_double("prices", F.lit(0.5))).alias("median_order_price"),
    )
