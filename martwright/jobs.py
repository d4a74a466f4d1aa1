"""Runnable jobs: each reads the sources under a root folder and returns its result.

Every job takes a ``SparkSession`` and the folder (any Hadoop-compatible URI)
holding the source tables as ``src_<table>.parquet``, validates what it reads,
and returns a DataFrame.  Jobs that store or publish a report also take a
:class:`~martwright.plans.refresh.Target`; without one they write below the
session's checkpoint directory into a new folder and a new database, so
repeated runs never collide.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

from martwright.plans import approx, audits, changes, lookups, marts, operations, ordering, statistics, trends
from martwright.plans.layouts import LAYOUTS, LayoutError, layout_rows
from martwright.plans.refresh import Target, publish_mart, refresh_marts, summary_frame
from martwright.session import scratch_folder
from martwright.sinks.catalog import publish_table
from martwright.sinks.files import overwrite_parquet
from martwright.sources.reader import SourceError, SourceRoot, as_root, read_source, read_sources, scan_typed, typed_frame
from martwright.sources.reader import validate_sources as _validate
from martwright.sources.schemas import DECLARED, SOURCE_TABLES
from martwright.streaming.arrivals import start_unique_arrivals, unique_arrivals
from martwright.streaming.incremental import MartStore
from martwright.streaming.lines import BlockStore
from martwright.streaming.ranges import RangedStore
from martwright.streaming.stream import merge_files, merge_new_files, read_stream, start_mart_stream
from martwright.streaming.summaries import add_orders
from martwright.streaming.summaries import trailing_year_customers as summarised_years


def _fresh_target(spark: SparkSession, target: Target | None) -> Target:
    if target is not None:
        return target
    return Target(scratch_folder(spark, "marts"), f"marts_{uuid.uuid4().hex[:12]}")


def _read(spark, source, *tables):
    frames = read_sources(spark, source, list(tables))
    return [frames[t] for t in tables]


# --- the five marts: build, store, publish, read back through the catalog -------------


def _publish(spark: SparkSession, mart: str, source: str | SourceRoot, target: Target | None) -> DataFrame:
    tables = read_sources(spark, source, marts.MART_INPUTS[mart])
    return publish_mart(spark, mart, marts.build_mart(mart, tables), _fresh_target(spark, target))


def lineitems_mart(spark: SparkSession, source: str | SourceRoot, target: Target | None = None) -> DataFrame:
    """Build the per-order line report, store it as ``lineitems_report`` and publish ``lineitems``."""
    return _publish(spark, "lineitems", source, target)


def orders_mart(spark: SparkSession, source: str | SourceRoot, target: Target | None = None) -> DataFrame:
    """Build the monthly orders report, store it as ``orders_report`` and publish ``orders``."""
    return _publish(spark, "orders", source, target)


def customers_mart(spark: SparkSession, source: str | SourceRoot, target: Target | None = None) -> DataFrame:
    """Build the customer report, store it as ``customers_report`` and publish ``customers``."""
    return _publish(spark, "customers", source, target)


def suppliers_mart(spark: SparkSession, source: str | SourceRoot, target: Target | None = None) -> DataFrame:
    """Build the supplier report, store it as ``suppliers_report`` and publish ``suppliers``."""
    return _publish(spark, "suppliers", source, target)


def parts_mart(spark: SparkSession, source: str | SourceRoot, target: Target | None = None) -> DataFrame:
    """Build the part supply report, store it as ``parts_report`` and publish ``parts``."""
    return _publish(spark, "parts", source, target)


def refresh_all_marts(spark: SparkSession, source: str | SourceRoot, target: Target | None = None) -> DataFrame:
    """Rebuild and publish all five marts; one (mart, rows, status) row per mart."""
    return summary_frame(spark, refresh_marts(spark, source, _fresh_target(spark, target)))


def refresh_from_base_folder(spark: SparkSession, source: str | SourceRoot, target: Target | None = None) -> DataFrame:
    """Rebuild and publish all five marts, and list the source tables read: name, location below the base folder, rows."""
    root = as_root(source)
    refresh_marts(spark, root, _fresh_target(spark, target))
    rows = [(t, f"{root.prefix}{t}{root.suffix}", spark.read.parquet(root.path(t)).count()) for t in SOURCE_TABLES]
    return spark.createDataFrame(rows, "source_table string, location string, source_rows long")


def resume_refresh_after_stop(
    spark: SparkSession, source: str | SourceRoot, target: Target | None = None
) -> DataFrame:
    """Finish a refresh that stopped midway: rebuild every mart not known complete."""
    return summary_frame(spark, refresh_marts(spark, source, _fresh_target(spark, target), resume=True))


def publish_mart_table(spark: SparkSession, source: str | SourceRoot, target: Target | None = None) -> DataFrame:
    """Store the orders mart and register its folder as table ``orders``; read it back."""
    target = _fresh_target(spark, target)
    orders, customer, nation = _read(spark, source, "orders", "customer", "nation")
    folder = target.folder("orders")
    overwrite_parquet(marts.orders_mart(orders, customer, nation), folder)
    names, types = LAYOUTS["orders"]
    return publish_table(spark, target.database, "orders", folder, names, types)


def overwrite_report_folder(spark: SparkSession, source: str | SourceRoot, folder: str | None = None) -> DataFrame:
    """Write the customers mart to a folder, replacing what it held; read the folder back."""
    folder = folder or scratch_folder(spark, "customers_report")
    customer, nation, region = _read(spark, source, "customer", "nation", "region")
    overwrite_parquet(marts.customers_mart(customer, nation, region), folder)
    return spark.read.parquet(folder)


def approx_suppliers_mart(spark: SparkSession, source: str | SourceRoot, target: Target | None = None) -> DataFrame:
    """Supplier report with a sketched balance median, stored as ``suppliers_approx``."""
    target = _fresh_target(spark, target)
    supplier, nation, region = _read(spark, source, "supplier", "nation", "region")
    folder = f"{target.root.rstrip('/')}/suppliers_approx_report"
    overwrite_parquet(approx.approx_suppliers_mart(supplier, nation, region), folder)
    names, types = LAYOUTS["suppliers"]
    return publish_table(spark, target.database, "suppliers_approx", folder, names, types)


# --- incrementally kept marts -------------------------------------------------------------


def _store(target: Target, mart: str, kind: str) -> MartStore:
    return MartStore(f"{target.root.rstrip('/')}/{mart}_{kind}", target.database, mart)


def lineitems_mart_incremental(spark: SparkSession, source: str | SourceRoot, target: Target | None = None) -> DataFrame:
    """Merge the order-line files not merged before into the stored lineitems mart, as one batch."""
    target = _fresh_target(spark, target)
    return merge_files(spark, as_root(source).path("lineitem"), BlockStore(**vars(_store(target, "lineitems", "incremental"))))


def orders_mart_incremental(spark: SparkSession, source: str | SourceRoot, target: Target | None = None) -> DataFrame:
    """Merge the orders files not merged before into the stored orders mart, as one batch."""
    target = _fresh_target(spark, target)
    customer, nation = _read(spark, source, "customer", "nation")
    return merge_files(
        spark,
        as_root(source).path("orders"),
        _store(target, "orders", "incremental"),
        {"customer": customer, "nation": nation},
    )


def parts_mart_incremental(spark: SparkSession, source: str | SourceRoot, target: Target | None = None) -> DataFrame:
    """Merge the offer files not merged before into the stored parts mart, as one batch."""
    target = _fresh_target(spark, target)
    part, supplier, nation = _read(spark, source, "part", "supplier", "nation")
    lookups = {"part": part, "supplier": supplier, "nation": nation}
    return merge_files(spark, as_root(source).path("partsupp"), RangedStore(**vars(_store(target, "parts", "incremental"))), lookups)


def trailing_year_customers(spark: SparkSession, source: str | SourceRoot, target: Target | None = None) -> DataFrame:
    """Add the orders files not summed up before to the monthly summaries, and estimate every trailing year from these."""
    target = _fresh_target(spark, target)
    customer, nation = _read(spark, source, "customer", "nation")
    store = _store(target, "order_summaries", "incremental")
    path = as_root(source).path("orders")
    stored = merge_new_files(
        spark, path, store, lambda files, rows: add_orders(spark, store, files, typed_frame(rows, "orders"), customer, nation)
    )
    if stored is None:
        stored = add_orders(spark, store, [], read_source(spark, source, "orders").limit(0), customer, nation)
    return summarised_years(stored)


def unique_arrivals_stream(spark: SparkSession, source: str | SourceRoot, target: Target | None = None) -> DataFrame:
    """Stream the arrival log until all present files are read, passing on each line once in 90 days."""
    root = f"{_fresh_target(spark, target).root.rstrip('/')}/unique_arrivals"
    arrivals = read_stream(spark, as_root(source).path("linearrival"), "linearrival")
    start_unique_arrivals(arrivals, root).awaitTermination()
    return unique_arrivals(spark, root)


def lineitems_mart_stream(spark: SparkSession, source: str | SourceRoot, target: Target | None = None) -> DataFrame:
    """Stream the order-line files into the lineitems mart until all present files are merged."""
    target = _fresh_target(spark, target)
    store = BlockStore(**vars(_store(target, "lineitems", "stream")))
    query = start_mart_stream(spark, as_root(source).path("lineitem"), store, f"{store.root}/_checkpoint")
    query.awaitTermination()
    return store.publish_latest(spark)


def orders_mart_stream(spark: SparkSession, source: str | SourceRoot, target: Target | None = None) -> DataFrame:
    """Stream the orders files into the orders mart until all present files are merged."""
    target = _fresh_target(spark, target)
    customer, nation = _read(spark, source, "customer", "nation")
    store = _store(target, "orders", "stream")
    query = start_mart_stream(
        spark,
        as_root(source).path("orders"),
        store,
        f"{store.root}/_checkpoint",
        {"customer": customer, "nation": nation},
    )
    query.awaitTermination()
    return store.publish_latest(spark)


# --- schema and layout checks ---------------------------------------------------------

VALIDATION_SCHEMA = StructType(
    [
        StructField("source_table", StringType(), False),
        StructField("column_name", StringType(), False),
        StructField("found_type", StringType(), True),
        StructField("ok", BooleanType(), False),
    ]
)

LAYOUT_SCHEMA = StructType(
    [
        StructField("mart", StringType(), False),
        StructField("position", IntegerType(), False),
        StructField("column_name", StringType(), False),
        StructField("data_type", StringType(), False),
    ]
)


def validate_source_schemas(spark: SparkSession, source: str | SourceRoot) -> DataFrame:
    """One row per required source column with the type found; fails naming what is unusable."""
    rows, problems = _validate(spark, source)
    if problems:
        raise SourceError("; ".join(problems))
    return spark.createDataFrame(rows, VALIDATION_SCHEMA)


def check_mart_layouts(spark: SparkSession, source: str | SourceRoot) -> DataFrame:
    """Plan every mart over the sources and list its columns; fails where a plan departs from its layout."""
    _, problems = _validate(spark, source)
    if problems:
        raise SourceError("; ".join(problems))
    tables = read_sources(spark, source, sorted({t for inputs in marts.MART_INPUTS.values() for t in inputs}))
    planned = {}
    for mart, (names, types) in LAYOUTS.items():
        fields = marts.build_mart(mart, tables).schema.fields
        planned[mart] = ([f.name for f in fields], [f.dataType.simpleString() for f in fields])
        if planned[mart] != (names, types):
            raise LayoutError(f"{mart}: planned as {planned[mart]}, published as {(names, types)}")
    return spark.createDataFrame(layout_rows(planned), LAYOUT_SCHEMA)


# --- reads, lookups and per-key statistics ---------------------------------------------


def scan_typed_lineitem(spark: SparkSession, source: str | SourceRoot) -> DataFrame:
    """Order lines under their declared types, date strings read as dates."""
    return scan_typed(spark, source, "lineitem")


def project_lineitem_columns(spark, source):
    """The seven order-line columns the line report reads."""
    return statistics.project_lineitem_columns(*_read(spark, source, "lineitem"))


LINE_DATES = ["l_orderkey", "l_linenumber", "l_shipdate", "l_receiptdate"]


def parse_lineitem_dates(spark, source):
    """Ship and receipt dates of every line, NULL where not a real date."""
    return statistics.parse_lineitem_dates(read_source(spark, source, "lineitem", LINE_DATES))


def line_delivery_days(spark, source):
    """Signed days from ship to receipt per order line."""
    return statistics.line_delivery_days(read_source(spark, source, "lineitem", LINE_DATES))


def orders_with_month(spark, source):
    """Each order with its month key."""
    return statistics.orders_with_month(*_read(spark, source, "orders"))


def order_status_flags(spark, source):
    """0/1 status flags F, O, P per order."""
    return statistics.order_status_flags(*_read(spark, source, "orders"))


def customer_nation_lookup(spark, source):
    """Every customer row with its nation's name."""
    return lookups.customer_nation_lookup(*_read(spark, source, "customer", "nation"))


def nation_region_lookup(spark, source):
    """Every nation with its region's name."""
    return lookups.nation_region_lookup(*_read(spark, source, "nation", "region"))


def orders_customer_join(spark, source):
    """Every order with each of its customer rows."""
    return lookups.orders_customer_join(*_read(spark, source, "orders", "customer"))


def customer_region_chain(spark, source):
    """Every customer row resolved to nation and region names."""
    return lookups.customer_region_chain(*_read(spark, source, "customer", "nation", "region"))


def supplier_region_chain(spark, source):
    """Every supplier row resolved to nation and region names."""
    return lookups.supplier_region_chain(*_read(spark, source, "supplier", "nation", "region"))


def order_customer_nation_chain(spark, source):
    """Every order resolved to its customer's nation."""
    return lookups.order_customer_nation_chain(*_read(spark, source, "orders", "customer", "nation"))


def offer_bridge(spark, source):
    """One row per part offer with part attributes and the supplier's nation."""
    return marts.offer_bridge(*_read(spark, source, "partsupp", "part", "supplier", "nation"))


def orders_per_customer(spark, source):
    """Orders and exact price totals per ordering customer key."""
    return statistics.orders_per_customer(*_read(spark, source, "orders"))


def suppliers_per_part(spark, source):
    """Offers and distinct suppliers per part key."""
    return statistics.suppliers_per_part(*_read(spark, source, "partsupp"))


def distinct_customers_per_nation(spark, source):
    """Customer rows and distinct customers per nation key."""
    return statistics.distinct_customers_per_nation(*_read(spark, source, "customer"))


def order_price_sum_per_month(spark, source):
    """Exact order price totals and means per month key."""
    return statistics.order_price_sum_per_month(*_read(spark, source, "orders"))


def mean_tax_per_order(spark, source):
    """Mean tax rate per order."""
    return statistics.mean_tax_per_order(*_read(spark, source, "lineitem"))


def median_discount_per_order(spark, source):
    """Exact median discount per order."""
    return statistics.median_discount_per_order(*_read(spark, source, "lineitem"))


def median_supplier_balance_per_nation(spark, source):
    """Exact median, least and greatest supplier balance per nation key."""
    return statistics.median_supplier_balance_per_nation(*_read(spark, source, "supplier"))


def price_range_per_priority(spark, source):
    """Least and greatest order price per priority."""
    return statistics.price_range_per_priority(*_read(spark, source, "orders"))


def status_counts_per_month(spark, source):
    """Orders per month key and per listed status."""
    return statistics.status_counts_per_month(*_read(spark, source, "orders"))


def return_flag_counts_per_order(spark, source):
    """Lines per order by return flag A, R, N."""
    return statistics.return_flag_counts_per_order(*_read(spark, source, "lineitem"))


def delivery_days_per_order(spark, source):
    """Mean delivery days per order."""
    return statistics.delivery_days_per_order(*_read(spark, source, "lineitem"))


def order_value_by_nation_month(spark, source):
    """Line count and exact line value per order month and customer nation."""
    lineitem = read_source(spark, source, "lineitem", ["l_orderkey", "l_extendedprice"])
    orders, customer, nation = _read(spark, source, "orders", "customer", "nation")
    return statistics.order_value_by_nation_month(lineitem, orders, customer, nation)


def supplier_nation_delivery_days(spark, source):
    """Line count and mean delivery days per supplier nation."""
    lineitem = read_source(spark, source, "lineitem", ["l_suppkey", "l_shipdate", "l_receiptdate"])
    supplier, nation = _read(spark, source, "supplier", "nation")
    return statistics.supplier_nation_delivery_days(lineitem, supplier, nation)


def customer_order_summary(spark, source):
    """Per customer on file: orders, exact price total, first and last month."""
    return statistics.customer_order_summary(*_read(spark, source, "customer", "orders"))


def part_offer_summary(spark, source):
    """Per part on file: offers, suppliers, supplier nations and cheapest cost."""
    return statistics.part_offer_summary(*_read(spark, source, "part", "partsupp", "supplier"))


# --- approximate statistics -------------------------------------------------------------


def approx_balance_quartiles(spark, source):
    """Sketched supplier balance quartiles per nation key."""
    return approx.approx_balance_quartiles(*_read(spark, source, "supplier"))


def approx_distinct_customers(spark, source):
    """Sketched distinct customers per nation key and segment."""
    return approx.approx_distinct_customers(*_read(spark, source, "customer"))


def approx_median_discount_per_order(spark, source):
    """Sketched median discount per order."""
    return approx.approx_median_discount_per_order(*_read(spark, source, "lineitem"))


def approx_median_order_price_per_month(spark, source):
    """Sketched median order price per month key, with exact counts."""
    return approx.approx_median_order_price_per_month(*_read(spark, source, "orders"))


# --- ordering -----------------------------------------------------------------------------


def sort_lineitem_by_order(spark, source):
    """All order lines in global order-key order."""
    lineitem = read_source(
        spark, source, "lineitem",
        ["l_orderkey", "l_linenumber", "l_extendedprice", "l_discount", "l_tax", "l_returnflag"],
    )
    return ordering.sort_lineitem_by_order(lineitem)


def sort_customers_by_segment_nation(spark, source):
    """Customer rows in global (segment, nation key, customer key) order."""
    return ordering.sort_customers_by_segment_nation(*_read(spark, source, "customer"))


# --- audits -------------------------------------------------------------------------------


def _audit_tables(spark, source, columns_of):
    root = as_root(source)
    return {t: read_source(spark, root, t, columns_of(t)) for t in DECLARED}, (lambda t: f"{root.prefix}{t}")


def orphan_key_audit(spark, source):
    """NULL and unmatched foreign keys per source relation."""
    needed: dict[str, set[str]] = {}
    for child, child_col, parent, parent_col in audits.RELATIONS:
        needed.setdefault(child, set()).add(child_col)
        needed.setdefault(parent, set()).add(parent_col)
    tables, name = _audit_tables(
        spark, source, lambda t: [c for c, _, _ in DECLARED[t] if c in needed.get(t, set())]
    )
    return audits.orphan_key_audit({t: f for t, f in tables.items() if t in needed}, name)


def duplicate_key_audit(spark, source):
    """Keys that occur more than once, with their number of copies and distinct versions."""
    root = as_root(source)
    tables = {t: spark.read.parquet(root.path(t)) for t, _ in audits.TABLE_KEYS}
    for table, keys in audits.TABLE_KEYS:
        read_source(spark, root, table, keys)  # fails naming a missing key column
    return audits.duplicate_key_audit(tables, lambda t: f"{root.prefix}{t}")


def unparseable_date_audit(spark, source):
    """Missing, plain, timed and unreadable date strings per date column."""
    root = as_root(source)
    tables = {
        "orders": read_source(spark, root, "orders", ["o_orderdate"]),
        "lineitem": read_source(spark, root, "lineitem", ["l_shipdate", "l_commitdate", "l_receiptdate"]),
    }
    return audits.unparseable_date_audit(tables, lambda t: f"{root.prefix}{t}")


def line_offer_audit(spark, source):
    """Order lines whose (part, supplier) pair is not among the part offers."""
    lineitem = read_source(spark, source, "lineitem", ["l_partkey", "l_suppkey"])
    partsupp = read_source(spark, source, "partsupp", ["ps_partkey", "ps_suppkey"])
    return audits.line_offer_audit(lineitem, partsupp)


def late_line_audit(spark: SparkSession, source: str | SourceRoot) -> DataFrame:
    """Per ship month, order lines that arrived after lines of later months, and how late they came."""
    arrivals = read_source(spark, source, "linearrival", ["la_orderkey", "la_linenumber", "la_arrived_at"])
    lineitem = read_source(spark, source, "lineitem", ["l_orderkey", "l_linenumber", "l_shipdate"])
    return audits.late_line_audit(arrivals, lineitem)


def reconcile_marts_with_sources(spark: SparkSession, source: str | SourceRoot, target: Target | None = None) -> DataFrame:
    """Publish all marts and compare their totals with those of the sources."""
    target = _fresh_target(spark, target)
    refresh_marts(spark, source, target)
    published = {mart: spark.table(f"`{target.database}`.`{mart}`") for mart in marts.MART_INPUTS}
    return audits.reconcile_marts(published, read_sources(spark, source, SOURCE_TABLES))


def mart_source_freshness(spark: SparkSession, source: str | SourceRoot, target: Target) -> DataFrame:
    """For each published mart and source table, whether the source has changed since the mart was built."""
    return changes.mart_freshness(spark, target, changes.all_columns(spark, source), as_root(source).prefix)


def quarantine_bad_lines(spark, source, folder: str | None = None) -> DataFrame:
    """Write clean order lines and quarantined ones to separate tables; return the quarantine."""
    folder = folder or scratch_folder(spark, "lineitem_quality")
    lineitem = read_source(spark, source, "lineitem", [c for c, _, _ in DECLARED["lineitem"]])
    clean, quarantined = audits.split_bad_lines(lineitem)
    overwrite_parquet(clean, f"{folder}/lineitem_clean")
    overwrite_parquet(
        quarantined.select("l_orderkey", "l_linenumber", "l_shipdate", "l_receiptdate", "reason"),
        f"{folder}/lineitem_quarantine",
    )
    return spark.read.parquet(f"{folder}/lineitem_quarantine")


# --- trends ------------------------------------------------------------------------------


def part_type_margin(spark: SparkSession, source: str | SourceRoot) -> DataFrame:
    """Revenue, supply cost and margin of order lines per ship month and part type."""
    columns = ["l_partkey", "l_suppkey", "l_quantity", "l_extendedprice", "l_discount", "l_shipdate"]
    part, partsupp = _read(spark, source, "part", "partsupp")
    return trends.part_type_margin(read_source(spark, source, "lineitem", columns), part, partsupp)


def order_month_trend(spark: SparkSession, source: str | SourceRoot, target: Target | None = None) -> DataFrame:
    """Publish the orders mart and follow its order values from month to month, per customer nation."""
    return trends.order_month_trend(orders_mart(spark, source, target))


def supplier_scorecard(spark: SparkSession, source: str | SourceRoot) -> DataFrame:
    """Per supplier on file, late and returned order lines and their value."""
    columns = ["l_suppkey", "l_extendedprice", "l_returnflag", "l_commitdate", "l_receiptdate"]
    return operations.supplier_scorecard(read_source(spark, source, "supplier"), read_source(spark, source, "lineitem", columns))


def open_demand_by_offer(spark: SparkSession, source: str | SourceRoot) -> DataFrame:
    """Quantity on open order lines against what each supplier, and others, have of the part."""
    columns = ["l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "l_quantity", "l_linestatus"]
    offers = read_source(spark, source, "partsupp", ["ps_partkey", "ps_suppkey", "ps_availqty"])
    return operations.open_demand_by_offer(read_source(spark, source, "lineitem", columns), offers)


def goods_in_transit(spark: SparkSession, source: str | SourceRoot) -> DataFrame:
    """Order lines shipped but not yet received, and their value, per ship mode and day."""
    columns = ["l_orderkey", "l_linenumber", "l_extendedprice", "l_shipdate", "l_receiptdate", "l_shipmode"]
    return operations.goods_in_transit(read_source(spark, source, "lineitem", columns))


def customer_cohort_retention(spark: SparkSession, source: str | SourceRoot) -> DataFrame:
    """How many customers of each first-order month order again in each later month."""
    return operations.customer_cohort_retention(read_source(spark, source, "orders"))


def part_types_bought_together(spark: SparkSession, source: str | SourceRoot) -> DataFrame:
    """Part types that are ordered together, and how much more often than by chance."""
    lineitem = read_source(spark, source, "lineitem", ["l_orderkey", "l_partkey"])
    return operations.part_types_bought_together(lineitem, read_source(spark, source, "part"))


# --- marts over tables whose shape differs from the sources' -----------------------------


def orders_mart_shared(spark, source):
    """The orders report over tables named without the ``src_`` prefix (timestamp order dates)."""
    root = SourceRoot(as_root(source).root, prefix="")
    return marts.orders_mart(*_read(spark, root, "orders", "customer", "nation"))


def customers_mart_shared(spark, source):
    """The customers report over tables named without the ``src_`` prefix."""
    root = SourceRoot(as_root(source).root, prefix="")
    return marts.customers_mart(*_read(spark, root, "customer", "nation", "region"))


def suppliers_mart_shared(spark, source):
    """The suppliers report over tables named without the ``src_`` prefix."""
    root = SourceRoot(as_root(source).root, prefix="")
    return marts.suppliers_mart(*_read(spark, root, "supplier", "nation", "region"))
