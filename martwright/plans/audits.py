"""Data-quality audits of the sources: what the marts' joins and dates will meet.

Each audit is one Spark job over whole tables.  Keys are reduced to one row per
distinct key (with a count) before any join, so a key holding a large share of
the rows costs one row, and counts are added back up after the join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.dates import date_text_kind, parse_date_text
from martwright.functions.measures import exact_sum
from martwright.plans.marts import calendar_date

# Foreign-key relations among the sources:
# (child table, child column, parent table, parent column).
RELATIONS = [
    ("nation", "n_regionkey", "region", "r_regionkey"),
    ("customer", "c_nationkey", "nation", "n_nationkey"),
    ("supplier", "s_nationkey", "nation", "n_nationkey"),
    ("orders", "o_custkey", "customer", "c_custkey"),
    ("partsupp", "ps_partkey", "part", "p_partkey"),
    ("partsupp", "ps_suppkey", "supplier", "s_suppkey"),
    ("lineitem", "l_orderkey", "orders", "o_orderkey"),
    ("lineitem", "l_partkey", "part", "p_partkey"),
    ("lineitem", "l_suppkey", "supplier", "s_suppkey"),
]

# Keys whose repeats the duplicate audit looks for, in report order.
TABLE_KEYS = [
    ("region", ["r_regionkey"]),
    ("nation", ["n_nationkey"]),
    ("customer", ["c_custkey"]),
    ("supplier", ["s_suppkey"]),
    ("part", ["p_partkey"]),
    ("orders", ["o_orderkey"]),
    ("partsupp", ["ps_partkey", "ps_suppkey"]),
    ("lineitem", ["l_orderkey", "l_linenumber"]),
]

# Date columns the date audit classifies.
DATE_COLUMNS = [
    ("orders", "o_orderdate"),
    ("lineitem", "l_shipdate"),
    ("lineitem", "l_commitdate"),
    ("lineitem", "l_receiptdate"),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _stacked_keys(tables: dict[str, DataFrame], columns_of: dict[str, list[tuple[int, str]]], name: str) -> DataFrame:
    """One (relation, key) row per table row and relation, each table scanned once."""
    frames = []
    for table, columns in columns_of.items():
        pairs = [F.struct(F.lit(rel).alias("rel"), F.col(col).cast("long").alias(name)) for rel, col in columns]
        frames.append(tables[table].select(F.explode(F.array(*pairs)).alias("__pair")).select("__pair.*"))
    return _union(frames)


def orphan_key_audit(tables: dict[str, DataFrame], table_name=lambda t: t) -> DataFrame:
    """Per relation: child rows, rows with a NULL key, rows whose key has no parent.

    ``tables`` maps table names to DataFrames holding at least the key columns;
    ``table_name`` turns a table name into the name reported.  Every table is
    scanned once, its key columns stacked as (relation, key) rows; child keys
    are counted per distinct key before the single join with the parent keys.
    """
    children: dict[str, list[tuple[int, str]]] = {}
    parents: dict[str, list[tuple[int, str]]] = {}
    for rel, (child, child_col, parent, parent_col) in enumerate(RELATIONS):
        children.setdefault(child, []).append((rel, child_col))
        parents.setdefault(parent, []).append((rel, parent_col))
    child_keys = (
        _stacked_keys(tables, children, "key").groupBy("rel", "key").agg(F.count(F.lit(1)).alias("__rows"))
    )
    parent_keys = (
        _stacked_keys(tables, parents, "parent_key")
        .where(F.col("parent_key").isNotNull())
        .distinct()
        .withColumnRenamed("rel", "parent_rel")
    )
    joined = child_keys.join(
        parent_keys, (F.col("rel") == F.col("parent_rel")) & (F.col("key") == F.col("parent_key")), "left"
    )
    rows = F.col("__rows")
    counts = joined.groupBy("rel").agg(
        F.sum(rows).alias("child_rows"),
        F.sum(F.when(F.col("key").isNull(), rows).otherwise(0)).alias("null_rows"),
        F.sum(F.when(F.col("key").isNotNull() & F.col("parent_key").isNull(), rows).otherwise(0)).alias("orphan_rows"),
    )
    # One row per relation, also for an empty child table.
    relation = F.col("__relation")
    listed = child_keys.sparkSession.range(len(RELATIONS)).select(F.col("id").cast("int").alias("__relation"))
    names = [
        F.element_at(F.array(*[F.lit(value) for value in column]), relation + 1)
        for column in zip(*[(table_name(c), cc, table_name(p)) for c, cc, p, _ in RELATIONS])
    ]
    return (
        listed.join(F.broadcast(counts), relation == F.col("rel"), "left")
        .orderBy(relation)
        .select(
            names[0].alias("child_table"),
            names[1].alias("child_column"),
            names[2].alias("parent_table"),
            F.coalesce(F.col("child_rows"), F.lit(0)).cast("long").alias("child_rows"),
            F.coalesce(F.col("null_rows"), F.lit(0)).cast("long").alias("null_rows"),
            F.coalesce(F.col("orphan_rows"), F.lit(0)).cast("long").alias("orphan_rows"),
        )
    )


def duplicate_key_audit(tables: dict[str, DataFrame], table_name=lambda t: t) -> DataFrame:
    """Keys occurring in two or more rows: how many rows, and how many distinct rows.

    ``tables`` must hold every column of each table, since two rows are the same
    version only when all their columns agree (NULLs equal to each other).  A key
    with ``versions`` 1 is a pure repeat; keys with a NULL part are left out.
    """
    results = []
    for table, keys in TABLE_KEYS:
        frame = tables[table]
        present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
        # Only keys and a 128-bit digest of each row are shuffled.  Hashing skips
        # NULLs, so the digest also covers which columns are NULL.
        values = [*frame.columns, *[F.col(c).isNull() for c in frame.columns]]
        digest = F.struct(F.xxhash64(F.lit(1), *values), F.xxhash64(F.lit(2), *values))
        versions = frame.where(present).groupBy(*keys, digest.alias("__row")).agg(F.count(F.lit(1)).alias("__copies"))
        per_key = (
            versions.groupBy(*keys)
            .agg(F.sum("__copies").alias("copies"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("copies") >= 2)
        )
        results.append(
            per_key.select(
                F.lit(table_name(table)).alias("source_table"),
                F.concat_ws("|", *[F.col(k).cast("string") for k in keys]).alias("key_text"),
                "copies",
                "versions",
            )
        )
    return _union(results)


def unparseable_date_audit(tables: dict[str, DataFrame], table_name=lambda t: t) -> DataFrame:
    """Per date column: rows, NULLs, plain dates, dates with a time, and unreadable values.

    Each table is scanned once; its date columns are classified side by side.
    """
    results = []
    by_table: dict[str, list[str]] = {}
    for table, column in DATE_COLUMNS:
        by_table.setdefault(table, []).append(column)
    for table, columns in by_table.items():
        frame = tables[table]
        measures = [F.count(F.lit(1)).alias("total_rows")]
        for column in columns:
            kind = date_text_kind(F.col(column))
            for label in ("missing", "date", "time", "bad"):
                measures.append(F.count_if(kind == F.lit(label)).alias(f"{column}__{label}"))
        counts = frame.agg(*measures)
        for column in columns:
            results.append(
                counts.select(
                    F.lit(table_name(table)).alias("source_table"),
                    F.lit(column).alias("column_name"),
                    "total_rows",
                    F.col(f"{column}__missing").alias("null_rows"),
                    F.col(f"{column}__date").alias("date_rows"),
                    F.col(f"{column}__time").alias("time_rows"),
                    F.col(f"{column}__bad").alias("bad_rows"),
                )
            )
    return _union(results)


def split_bad_lines(lineitem: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split order lines into clean rows and a quarantine of rows with an unreadable date.

    A line is quarantined when its ship or receipt date is non-NULL and does not
    read as a date; ``reason`` names the first such column ('ship', then
    'receipt').  NULL dates are not a fault.  Returns ``(clean, quarantined)``.
    """
    ship_bad = F.col("l_shipdate").isNotNull() & parse_date_text(F.col("l_shipdate")).isNull()
    receipt_bad = F.col("l_receiptdate").isNotNull() & parse_date_text(F.col("l_receiptdate")).isNull()
    reason = F.when(ship_bad, F.lit("ship")).when(receipt_bad, F.lit("receipt"))
    marked = lineitem.withColumn("reason", reason)
    clean = marked.where(F.col("reason").isNull()).drop("reason")
    quarantined = marked.where(F.col("reason").isNotNull())
    return clean, quarantined


def line_offer_audit(lineitem: DataFrame, partsupp: DataFrame) -> DataFrame:
    """How many order lines name a (part, supplier) pair that is not an offer.

    Lines are reduced to one row per pair with a count before the join, so a
    part or supplier that appears on a large share of the lines costs one row
    per pair.  Returns one row: all lines, lines without an offer, and the
    number of distinct pairs without an offer.
    """
    pairs = lineitem.groupBy("l_partkey", "l_suppkey").agg(F.count(F.lit(1)).alias("__rows"))
    offers = partsupp.select(F.col("ps_partkey"), F.col("ps_suppkey")).distinct()
    matched = pairs.join(
        offers,
        (F.col("l_partkey") == F.col("ps_partkey")) & (F.col("l_suppkey") == F.col("ps_suppkey")),
        "left",
    )
    missing = F.col("ps_partkey").isNull()
    return matched.agg(
        F.coalesce(F.sum("__rows"), F.lit(0)).alias("line_rows"),
        F.coalesce(F.sum(F.when(missing, F.col("__rows"))), F.lit(0)).alias("unmatched_rows"),
        F.count_if(missing).alias("unmatched_pairs"),
    )


def _total(frame: DataFrame, column: str) -> Column:
    """The exact total of a column, null without input; counts of rows are whole numbers."""
    return exact_sum(F.col(column)) if frame.schema[column].dataType.simpleString() == "double" else F.sum(column)


def reconcile_marts(marts: dict[str, DataFrame], sources: dict[str, DataFrame]) -> DataFrame:
    """Totals of the published marts beside those of the sources they were built from.

    They differ where repeated rows of a source multiply others in a mart's joins.  Money
    is summed in whole cents.  Source totals are taken by plain scans of one or two
    columns, not observed while the marts are built: a task that runs again would count twice there.
    """
    lineitem, orders = sources["lineitem"], sources["orders"]
    offers = sources["partsupp"].groupBy("ps_partkey").agg(F.count(F.lit(1)).alias("offers"))
    sizes = offers.join(sources["part"], F.col("ps_partkey") == F.col("p_partkey")).select((F.col("offers") * F.col("p_size")).alias("size"))
    rows, distinct = F.count(F.lit(1)), F.count_distinct
    compared = [
        ("lineitems", {"lines": "count", "value": "sum_extendprice"}, lineitem, [rows, _total(lineitem, "l_extendedprice")]),
        ("orders", {"orders": "orders_count", "value": "sum_order_price"}, orders, [rows, _total(orders, "o_totalprice")]),
        ("customers", {"customers": "unique_customers_count"}, sources["customer"], [distinct("c_custkey")]),
        ("suppliers", {"suppliers": "unique_supplers_count"}, sources["supplier"], [distinct("s_suppkey")]),
        ("parts", {"size": "size"}, sizes, [F.sum("size")]),
    ]

    def totals(frame: DataFrame, mart: str, values: dict[str, Column], name: str) -> DataFrame:
        known = [F.struct(F.lit(m).alias("measure"), F.coalesce(v.cast("double"), F.lit(0.0)).alias(name)) for m, v in values.items()]
        return frame.agg(F.array(*known).alias("all")).select(F.lit(mart).alias("mart"), F.inline("all"))

    both = []
    for mart, columns, source, found in compared:
        stored = totals(marts[mart], mart, {m: _total(marts[mart], c) for m, c in columns.items()}, "mart_total")
        both.append(stored.join(totals(source, mart, dict(zip(columns, found)), "source_total"), ["mart", "measure"]))
    agrees = F.round(F.col("mart_total") * 100) == F.round(F.col("source_total") * 100)
    return reduce(DataFrame.unionByName, both).withColumn("agrees", agrees)


DAY_SECONDS = 86_400


def late_line_audit(arrivals: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Per ship month: arrivals, those that came after lines of later months, and by how many days at most.

    A line is late if an arrival with a smaller arrival time has a ship date in a later
    month.  Arrivals without a line or a readable ship date are left out.

    The latest ship date so far is a running maximum over the whole log.  It is taken in
    two steps: within each day of arrival over (time, ship date) pairs, and over the
    maxima of whole days.  The latter are one row per day of the log, the only rows that
    meet in one task.
    """
    # Repeated lines are copies.
    dates = lineitem.groupBy("l_orderkey", "l_linenumber").agg(F.max(calendar_date(lineitem, "l_shipdate")).alias("shipped"))
    at = F.col("la_arrived_at")
    dated = arrivals.join(
        dates.where("shipped is not null"),
        (F.col("la_orderkey") == F.col("l_orderkey")) & (F.col("la_linenumber") == F.col("l_linenumber")),
    )
    pairs = dated.groupBy(F.floor(at / DAY_SECONDS).alias("day"), "la_arrived_at", "shipped").agg(F.count(F.lit(1)).alias("rows"))
    earlier_days = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = pairs.groupBy("day").agg(F.max("shipped").alias("latest")).select("day", F.max("latest").over(earlier_days).alias("before"))
    earlier = Window.partitionBy("day").orderBy("la_arrived_at").rangeBetween(Window.unboundedPreceding, -1)
    seen = pairs.withColumn("same_day", F.max("shipped").over(earlier)).join(days, "day")
    latest = F.greatest("before", "same_day")
    late = F.date_trunc("month", latest) > F.date_trunc("month", "shipped")
    return (
        seen.select("shipped", "rows", late.alias("late"), F.datediff(latest, "shipped").alias("behind"))
        .groupBy(F.date_format("shipped", "yyyy-MM").alias("ship_month"))
        .agg(
            F.sum("rows").alias("arrivals"),
            F.coalesce(F.sum(F.when(F.col("late"), F.col("rows"))), F.lit(0)).alias("late_lines"),
            F.max(F.when(F.col("late"), F.col("behind"))).alias("max_days_late"),
        )
    )
