"""The five reports.  Each is a pure function from DataFrames to a DataFrame.

Inputs are typed reads of the source tables (see ``martwright.sources``) with at
least the columns in ``REQUIRED_COLUMNS``; dates may be strings, dates or
timestamps.  Outputs follow ``martwright.plans.layouts`` exactly and are sorted
in their stored order.  No report reads or writes anything itself.

Common rules: lookups are left joins, so unmatched rows survive with NULL
names, and repeated dimension rows multiply fact rows; NULL is a group value
like any other; statistics skip NULLs and are NULL for a group without input;
text is compared exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from martwright.functions.dates import days_between, month_key, month_of_timestamp, to_calendar_date
from martwright.functions.measures import (
    cents,
    count_equal,
    exact_mean,
    exact_sum,
    mean_from_cents,
    sum_from_cents,
)
from martwright.operators.joins import lookup, lookup_chain, skew_safe_left_join
from martwright.operators.quantiles import (
    COPIES,
    GROUP,
    VALUE,
    grouped_with_medians,
    medians_of_stacked,
    stacked_value_counts,
)
from martwright.operators.sorting import sort_nulls_first
from martwright.plans.layouts import LAYOUTS, SORT_KEYS


def calendar_date(frame: DataFrame, column: str) -> Column:
    """``column`` of ``frame`` as a calendar date, whatever form it is stored in."""
    return to_calendar_date(F.col(column), frame.schema[column].dataType)


def order_month(frame: DataFrame, column: str = "o_orderdate") -> Column:
    """The month key of an order date: first seven characters of a stored string,
    or ``yyyy-MM`` of a date or timestamp."""
    if isinstance(frame.schema[column].dataType, StringType):
        return month_key(F.col(column))
    return month_of_timestamp(F.col(column))


def delivery_days(frame: DataFrame) -> Column:
    """Signed days from ship date to receipt date; NULL when either does not count."""
    return days_between(calendar_date(frame, "l_receiptdate"), calendar_date(frame, "l_shipdate"))


def _finish(mart: str, frame: DataFrame) -> DataFrame:
    names, _ = LAYOUTS[mart]
    return sort_nulls_first(frame.select(*names), SORT_KEYS[mart])


def lineitems_mart(lineitem: DataFrame) -> DataFrame:
    """Per order: line count, value, median discount, mean tax, mean delivery days, flag counts."""
    lines = lineitem.select(
        "l_orderkey",
        "l_extendedprice",
        "l_discount",
        "l_tax",
        "l_returnflag",
        delivery_days(lineitem).alias("__days"),
    )
    flag = F.col("l_returnflag")
    report = grouped_with_medians(
        lines,
        ["l_orderkey"],
        measures=[
            F.count("l_orderkey").alias("count"),
            exact_sum(F.col("l_extendedprice")).alias("sum_extendprice"),
            exact_mean(F.col("l_tax")).alias("mean_tax"),
            F.avg("__days").alias("delivery_days"),
            count_equal(flag, "A").alias("a_return_flags"),
            count_equal(flag, "R").alias("r_return_flags"),
            count_equal(flag, "N").alias("n_return_flags"),
        ],
        medians={"mean_discount": F.col("l_discount")},
        output=LAYOUTS["lineitems"][0][1:],
    )
    return _finish("lineitems", report)


ORDER_GROUP = ["o_month", "n_name", "o_orderpriority"]


def orders_partials(orders: DataFrame, customer: DataFrame, nation: DataFrame) -> DataFrame:
    """Additive partial measures of the orders report, one row per report group.

    Orders are first reduced to one row per (customer, month, priority).  Only
    those rows are joined to customers, so a customer who places a large share
    of all orders costs a few hundred rows in the join, not millions.  Repeated
    customer rows still multiply every order, as the report defines.  Partials
    of two sets of orders combine by adding counts and sums and taking the
    least and greatest prices, which is what an incremental merge does.
    """
    per_customer = (
        orders.select(
            "o_custkey",
            order_month(orders).alias("o_month"),
            "o_orderpriority",
            "o_orderkey",
            "o_totalprice",
            "o_orderstatus",
        )
        .groupBy("o_custkey", "o_month", "o_orderpriority")
        .agg(*_order_measures())
    )
    with_nation = lookup_chain(
        per_customer,
        customer.select("c_custkey", "c_nationkey"),
        ("o_custkey", "c_custkey"),
        nation.select("n_nationkey", "n_name"),
        ("c_nationkey", "n_nationkey"),
    )
    return with_nation.groupBy(*ORDER_GROUP).agg(*combine_order_partials())


def _order_measures() -> list[Column]:
    status = F.col("o_orderstatus")
    return [
        F.count("o_orderkey").alias("orders"),
        F.sum(cents(F.col("o_totalprice"))).alias("price_cents"),
        F.count("o_totalprice").alias("priced"),
        F.min("o_totalprice").alias("min_price"),
        F.max("o_totalprice").alias("max_price"),
        count_equal(status, "F").alias("status_f"),
        count_equal(status, "O").alias("status_o"),
        count_equal(status, "P").alias("status_p"),
    ]


def combine_order_partials() -> list[Column]:
    """Aggregates that merge rows of order partials into one."""
    return [
        F.sum("orders").alias("orders"),
        F.sum("price_cents").alias("price_cents"),
        F.sum("priced").alias("priced"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        F.sum("status_f").alias("status_f"),
        F.sum("status_o").alias("status_o"),
        F.sum("status_p").alias("status_p"),
    ]


def orders_from_partials(partials: DataFrame) -> DataFrame:
    """The orders report's columns from its partial measures (unsorted)."""
    return partials.select(
        *ORDER_GROUP,
        F.col("orders").alias("orders_count"),
        mean_from_cents(F.col("price_cents"), F.col("priced")).alias("avg_order_price"),
        sum_from_cents(F.col("price_cents")).alias("sum_order_price"),
        F.col("min_price").alias("min_order_price"),
        F.col("max_price").alias("max_order_price"),
        F.col("status_f").alias("f_order_status"),
        F.col("status_o").alias("o_order_status"),
        F.col("status_p").alias("p_order_status"),
    )


def orders_mart(orders: DataFrame, customer: DataFrame, nation: DataFrame) -> DataFrame:
    """Per (month, customer nation, priority): order count, price statistics, status counts."""
    return _finish("orders", orders_from_partials(orders_partials(orders, customer, nation)))


def customers_mart(customer: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """Per (region, nation, market segment): distinct customers and balance statistics.

    ``avg_acctbal`` and ``mean_acctbal`` are both the arithmetic mean.
    """
    located = lookup_chain(
        customer.select("c_custkey", "c_nationkey", "c_acctbal", "c_mktsegment"),
        nation.select("n_nationkey", "n_name", "n_regionkey"),
        ("c_nationkey", "n_nationkey"),
        region.select("r_regionkey", "r_name"),
        ("n_regionkey", "r_regionkey"),
    )
    balance = F.col("c_acctbal")
    report = located.groupBy("r_name", "n_name", "c_mktsegment").agg(
        F.count_distinct("c_custkey").alias("unique_customers_count"),
        exact_mean(balance).alias("avg_acctbal"),
        F.min(balance).alias("min_acctbal"),
        F.max(balance).alias("max_acctbal"),
    )
    report = report.withColumn("mean_acctbal", F.col("avg_acctbal"))
    return _finish("customers", report)


def suppliers_mart(supplier: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """Per (region, nation): distinct suppliers, balance mean, exact median, min and max."""
    located = lookup_chain(
        supplier.select("s_suppkey", "s_nationkey", "s_acctbal"),
        nation.select("n_nationkey", "n_name", "n_regionkey"),
        ("s_nationkey", "n_nationkey"),
        region.select("r_regionkey", "r_name"),
        ("n_regionkey", "r_regionkey"),
    )
    balance = F.col("s_acctbal")
    report = grouped_with_medians(
        located,
        ["r_name", "n_name"],
        measures=[
            F.count_distinct("s_suppkey").alias("unique_supplers_count"),
            exact_mean(balance).alias("avg_acctbal"),
            F.min(balance).alias("min_acctbal"),
            F.max(balance).alias("max_acctbal"),
        ],
        medians={"mean_acctbal": balance},
        output=LAYOUTS["suppliers"][0][2:],
    )
    return _finish("suppliers", report)


def offer_bridge(partsupp: DataFrame, part: DataFrame, supplier: DataFrame, nation: DataFrame) -> DataFrame:
    """One row per offer with its part's attributes and its supplier's nation.

    Suppliers are resolved to nations first (a broadcast of the nation table),
    so each offer needs one join per growing table; a part or supplier holding
    a large share of the offers is spread over several join tasks.  Misses keep
    NULLs and repeated rows on any side multiply.
    """
    supplier_nation = lookup(
        supplier.select("s_suppkey", "s_nationkey"),
        nation.select("n_nationkey", "n_name"),
        "s_nationkey",
        "n_nationkey",
    ).select("s_suppkey", "s_nationkey", "n_name")
    offers = partsupp.select("ps_partkey", "ps_suppkey", "ps_supplycost")
    with_part = skew_safe_left_join(
        offers,
        part.select("p_partkey", "p_type", "p_container", "p_size", "p_retailprice"),
        "ps_partkey",
        "p_partkey",
    )
    # Hot suppliers are counted in the offer table itself, not in the join above.
    return skew_safe_left_join(
        with_part, supplier_nation, "ps_suppkey", "s_suppkey", hot_keys_from=offers
    ).select(
        "ps_partkey",
        "ps_suppkey",
        "ps_supplycost",
        "p_partkey",
        "p_type",
        "p_container",
        "p_size",
        "p_retailprice",
        "s_nationkey",
        "n_name",
    )


def parts_mart(partsupp: DataFrame, part: DataFrame, supplier: DataFrame, nation: DataFrame) -> DataFrame:
    """Per (supplier nation, part type, container): distinct parts, size total and
    retail price and supply cost statistics with exact medians, over offers.

    A part offered twice in a group counts once in ``parts_count`` but twice in
    every other measure; parts never offered are absent.

    The offer bridge joins two growing tables, so it is computed once: every
    offer is stacked into one row per measure (part key, size, price and cost in
    whole cents, and a marker that keeps groups without any value) and counted
    per (group, measure, value).  All statistics come from those counts -- the
    distinct part keys are the part rows, sums are value times count -- and the
    medians are ranked from the same counts.
    """
    return _finish("parts", parts_from_counts(offer_value_counts(partsupp, part, supplier, nation)))


PARTS_GROUP = ["n_name", "p_type", "p_container"]

# Each offer becomes five counted values with their group, nearly all of them distinct.
# A task holds them twice while it counts, about two kilobytes per offer.
OFFERS_PER_TASK = 40_000

# A group is cut into one piece per so many tasks: one that holds a fifth of all offers
# then adds about two tasks' share to the tasks that get a piece of it.
TASKS_PER_PIECE = 8
PIECE = "__piece"


def offer_value_counts(partsupp: DataFrame, part: DataFrame, supplier: DataFrame, nation: DataFrame) -> DataFrame:
    """How often each value of each measure occurs in each group of the part supply report.

    Counts of two sets of offers combine by adding them, which is what an incremental
    merge does.  The offers are dealt out by their number before they are stacked: a
    small file can hold a great many, and one task would count them all.

    They are dealt out by group, so each task counts its groups without a shuffle of the
    stacked values, five times as many as offers.  With many offers every group is cut
    into pieces by part key, so that a large one does not end in one task.  A value may
    then have a row per piece; a part key has one, as all its offers are in one piece.
    """
    tasks = 1 + partsupp.count() // OFFERS_PER_TASK
    piece = F.pmod(F.hash("ps_partkey"), F.lit(1 + tasks // TASKS_PER_PIECE))
    offers = offer_bridge(partsupp, part, supplier, nation).withColumn(PIECE, F.hash(*PARTS_GROUP, piece)).repartition(tasks, PIECE)
    measures = {
        "offer": F.lit(0).cast("long"),
        "part": F.col("p_partkey").cast("long"),
        "size": F.col("p_size").cast("long"),
        "retail": cents(F.col("p_retailprice")),
        "cost": cents(F.col("ps_supplycost")),
    }
    return (
        offers.select(PIECE, F.explode(stacked_value_counts(F.struct(*PARTS_GROUP), measures)).alias("__s"))
        .select(PIECE, "__s.*")
        .where(F.col(VALUE).isNotNull())
        .groupBy(PIECE, GROUP, VALUE)
        .agg(F.count(F.lit(1)).alias(COPIES))
        .drop(PIECE)
    )


def parts_from_counts(counted: DataFrame) -> DataFrame:
    """The part supply report's columns from its value counts (unsorted)."""
    measure, value, copies = F.col(f"{GROUP}.m"), F.col(VALUE), F.col(COPIES)

    def of(name: str, expr: Column) -> Column:
        return F.when(measure == F.lit(name), expr)

    stats = counted.groupBy(F.col(f"{GROUP}.g").alias(GROUP)).agg(
        F.count(of("part", F.lit(1))).alias("parts_count"),
        F.sum(of("retail", value * copies)).alias("__retail_cents"),
        F.sum(of("retail", copies)).alias("__retail_n"),
        F.sum(of("size", value * copies)).alias("size"),
        F.min(of("retail", value)).alias("__retail_min"),
        F.max(of("retail", value)).alias("__retail_max"),
        F.sum(of("cost", value * copies)).alias("__cost_cents"),
        F.sum(of("cost", copies)).alias("__cost_n"),
        F.min(of("cost", value)).alias("__cost_min"),
        F.max(of("cost", value)).alias("__cost_max"),
    )
    medians = medians_of_stacked(counted, {"retail": "mean_retailprice", "cost": "mean_supplycost"}, scale=100.0)
    return stats.join(medians, GROUP, "left").select(
        *[F.col(f"{GROUP}.{k}").alias(k) for k in PARTS_GROUP],
        "parts_count",
        mean_from_cents(F.col("__retail_cents"), F.col("__retail_n")).alias("avg_retailprice"),
        "size",
        "mean_retailprice",
        sum_from_cents(F.col("__retail_min")).alias("min_retailprice"),
        sum_from_cents(F.col("__retail_max")).alias("max_retailprice"),
        mean_from_cents(F.col("__cost_cents"), F.col("__cost_n")).alias("avg_supplycost"),
        "mean_supplycost",
        sum_from_cents(F.col("__cost_min")).alias("min_supplycost"),
        sum_from_cents(F.col("__cost_max")).alias("max_supplycost"),
    )


# Which source tables each mart reads, in the argument order of its function.
MART_INPUTS: dict[str, list[str]] = {
    "lineitems": ["lineitem"],
    "orders": ["orders", "customer", "nation"],
    "customers": ["customer", "nation", "region"],
    "suppliers": ["supplier", "nation", "region"],
    "parts": ["partsupp", "part", "supplier", "nation"],
}

MART_BUILDERS = {
    "lineitems": lineitems_mart,
    "orders": orders_mart,
    "customers": customers_mart,
    "suppliers": suppliers_mart,
    "parts": parts_mart,
}


def build_mart(mart: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Build ``mart`` from a dict of typed source reads keyed by table name."""
    return MART_BUILDERS[mart](*[tables[name] for name in MART_INPUTS[mart]])
