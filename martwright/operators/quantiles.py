"""Per-group medians and quantiles that never gather a whole group in one task.

Exact median
------------
``F.median`` keeps every distinct value of a group in one aggregation buffer,
which cannot spill; a group holding a third of a large table breaks it.  The
exact median here is computed from ranks instead:

1. Count rows per (group, value).  This is an ordinary partial/final
   aggregation, so a group with few distinct values (a discount, a rate)
   collapses to a handful of rows however many rows it has.
2. Groups that still have about ``hot_values`` distinct values or more are
   split into up to ``slices`` value ranges.  Split points are a deterministic
   sample of the group's values (chosen by a hash of the value, so a recomputed
   task picks the same points) of bounded size.  There are at most as many
   such groups as the table has times ``hot_values`` rows.
3. Per-slice totals of the split groups, reduced map-side, give each slice's
   offset within its group.  An unsplit group is one slice at offset 0.
4. One exchange by (group, slice) feeds a window that gives every value its
   running count within the slice; with the slice's offset that is its rank
   range in the group, and the values covering the middle ranks form the
   median.  Each window partition is one slice, not one group.

Every step is a built-in aggregation, join or window, so Spark can spill and
retry all of them.

Approximate quantiles
---------------------
``percentile_approx`` keeps a Greenwald-Khanna summary per group (bounded
memory, merged across partitions).  It answers rank ``ceil(p * n)`` within
``n / accuracy``.  To return the value nearest to the interpolation position
``1 + p (n - 1)`` even for small groups, the summary is queried on a grid of
``k / 256`` fractions (exact in binary floating point) and the grid point whose
rank is the nearest rank is picked.  The median needs no grid: its own answer is
never more than half a position off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP = "__group"
VALUE = "__value"
COPIES = "__copies"

HOT_VALUES = 1 << 20
SLICES = 256
SAMPLES = 16 * SLICES
GRID = 256
APPROX_ACCURACY = 10_000


def _group_struct(keys: list[str]) -> Column:
    """One non-NULL key column for a group; NULL key parts compare equal."""
    if not keys:
        return F.struct(F.lit(0).alias("all"))
    return F.struct(*[F.col(k) for k in keys])


def _expand(frame: DataFrame, keys: list[str], rest: list[str]) -> DataFrame:
    return frame.select(*[F.col(f"{GROUP}.{k}").alias(k) for k in keys], *rest)


def _median_by_group(
    keyed: DataFrame,
    value: Column,
    name: str,
    hot_values: int,
    slices: int,
) -> DataFrame:
    """Exact median of ``value`` per ``GROUP`` column; groups without values are absent."""
    counted = (
        keyed.select(F.col(GROUP), value.cast("double").alias(VALUE))
        .where(F.col(VALUE).isNotNull())
        .groupBy(GROUP, VALUE)
        .agg(F.count(F.lit(1)).alias(COPIES))
    )
    return _median_from_counts(counted, name, hot_values, slices)


def _median_from_counts(
    counted: DataFrame,
    name: str,
    hot_values: int,
    slices: int,
    scale: float | None = None,
) -> DataFrame:
    """Exact median per ``GROUP`` from one row per (group, value) with its ``COPIES``.

    With ``scale`` the values are integers standing for ``value / scale`` (whole
    cents for amounts); the median is returned in those units.
    """

    # Split points for the largest groups only.  One distinct value in
    # ``sample_every`` is a candidate (by a hash of the value, so recomputation
    # picks the same ones); a group with at least ``slices`` candidates has
    # about ``hot_values`` distinct values or more.
    sample_every = max(1, hot_values // slices)
    samples = F.col("__samples")
    picked = F.least(F.lit(slices), F.size(samples))
    # The test also reads the count column, so the optimizer keeps it above the
    # (group, value) aggregate and this branch reuses that aggregate's shuffle
    # instead of re-reading the input.
    candidate = F.when(F.col(COPIES) > 0, F.pmod(F.xxhash64(F.col(VALUE)), F.lit(sample_every)) == 0)
    # Of its candidates a group keeps those with the lowest hashes, at most ``SAMPLES``,
    # so the list of a group is bounded however large the group is.
    by_hash = Window.partitionBy(GROUP).orderBy(F.xxhash64(VALUE, F.lit(1)), VALUE)
    hot = (
        counted.where(candidate)
        .withColumn("__nth", F.row_number().over(by_hash))
        .where(F.col("__nth") <= SAMPLES)
        .groupBy(GROUP)
        .agg(F.count(F.lit(1)).alias("__sampled"), F.sort_array(F.collect_list(VALUE)).alias("__samples"))
        .where(F.col("__sampled") >= slices)
        .select(
            GROUP,
            F.transform(
                F.sequence(F.lit(1), picked),
                lambda i: F.element_at(samples, F.ceil(i * F.size(samples) / picked).cast("int")),
            ).alias("__splits"),
        )
    )
    sliced = counted.join(hot, GROUP, "left").select(
        GROUP,
        VALUE,
        COPIES,
        F.col("__splits").isNotNull().alias("__hot"),
        F.when(F.col("__splits").isNull(), F.lit(0))
        .otherwise(F.size(F.filter("__splits", lambda s: s <= F.col(VALUE))))
        .alias("__slice"),
    )

    # Offsets of the slices of split groups within their group: from the
    # (group, value) counts of split groups only, reduced per slice before the
    # shuffle.  Unsplit groups are one slice at offset 0.
    totals = sliced.where(F.col("__hot")).groupBy(GROUP, "__slice").agg(F.sum(COPIES).alias("__total"))
    by_slice = Window.partitionBy(GROUP).orderBy("__slice")
    offsets = totals.select(
        GROUP,
        "__slice",
        (
            F.sum("__total").over(by_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow))
            - F.col("__total")
        ).alias("__offset"),
        F.sum("__total").over(Window.partitionBy(GROUP)).alias("__group_n"),
    )

    # One exchange by (group, slice): running counts within each slice and the
    # slice's total, side by side.  Each window partition is one slice.
    slice_window = Window.partitionBy(GROUP, "__slice")
    ranked = sliced.select(
        GROUP,
        "__slice",
        VALUE,
        COPIES,
        F.sum(COPIES)
        .over(slice_window.orderBy(VALUE).rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("__run"),
        F.sum(COPIES).over(slice_window).alias("__in_slice"),
    ).join(offsets, [GROUP, "__slice"], "left")

    n = F.coalesce(F.col("__group_n"), F.col("__in_slice"))
    lower_mid = F.floor((n + 1) / 2)
    upper_mid = F.floor(n / 2) + 1
    high = F.coalesce(F.col("__offset"), F.lit(0)) + F.col("__run")
    low = high - F.col(COPIES)
    holds_lower = (low < lower_mid) & (lower_mid <= high)
    holds_upper = (low < upper_mid) & (upper_mid <= high)
    return (
        ranked.where(holds_lower | holds_upper)
        .groupBy(GROUP)
        .agg(
            F.max(F.when(holds_lower, F.col(VALUE))).alias("__m1"),
            F.max(F.when(holds_upper, F.col(VALUE))).alias("__m2"),
        )
        .select(GROUP, _midpoint(F.col("__m1"), F.col("__m2"), scale).alias(name))
    )


def _midpoint(lower: Column, upper: Column, scale: float | None) -> Column:
    if scale is None:
        return (lower + upper) / 2
    return (lower.cast("double") / F.lit(scale) + upper.cast("double") / F.lit(scale)) / 2


def exact_median(
    frame: DataFrame,
    keys: list[str],
    value: str | Column,
    name: str = "median",
    hot_values: int = HOT_VALUES,
    slices: int = SLICES,
) -> DataFrame:
    """Exact median of the non-NULL ``value`` per group of ``keys``.

    The middle value for an odd count, the midpoint of the two middle values for
    an even count; repeated rows count each time.  NULL key values form their own
    group.  Groups without a non-NULL value are absent from the result.
    """
    value_col = F.col(value) if isinstance(value, str) else value
    keyed = frame.select(_group_struct(keys).alias(GROUP), value_col.alias("__input"))
    medians = _median_by_group(keyed, F.col("__input"), name, hot_values, slices)
    return _expand(medians, keys, [name])


def median_from_value_counts(
    counted: DataFrame,
    keys: list[str],
    value: str,
    copies: str,
    name: str = "median",
    hot_values: int = HOT_VALUES,
    slices: int = SLICES,
) -> DataFrame:
    """Exact median per group of ``keys`` from rows (keys, value, copies).

    The input holds how many times each value occurs in a group, one row per
    (group, value); this is the form an incremental job keeps between runs.
    """
    prepared = counted.select(
        _group_struct(keys).alias(GROUP), F.col(value).cast("double").alias(VALUE), F.col(copies).alias(COPIES)
    )
    medians = _median_from_counts(prepared, name, hot_values, slices)
    return _expand(medians, keys, [name])


def stacked_value_counts(group: Column, measures: dict[str, Column]) -> Column:
    """One array element per measure: (struct(g, m), value), for ``explode``.

    ``group`` is the report's group key; each measure's values must share one
    orderable type (for amounts, whole cents as longs keep sums exact).
    """
    return F.array(
        *[
            F.struct(F.struct(group.alias("g"), F.lit(m).alias("m")).alias(GROUP), v.alias(VALUE))
            for m, v in measures.items()
        ]
    )


def medians_of_stacked(
    counted: DataFrame,
    measures: dict[str, str],
    scale: float | None = None,
    hot_values: int = HOT_VALUES,
    slices: int = SLICES,
) -> DataFrame:
    """Exact medians from value counts keyed by ``struct(g, m)`` (see ``stacked_value_counts``).

    ``measures`` maps a measure name ``m`` to its output column.  Returns one
    row per ``g`` (as column ``GROUP``) that has a value for any of them.
    """
    measure = F.col(f"{GROUP}.m")
    # Spark moves this filter below the counting, so other measures are not counted for it.
    wanted = counted.where(measure.isin(*measures))
    per_measure = _median_from_counts(wanted, "__median", hot_values, slices, scale)
    return per_measure.groupBy(F.col(f"{GROUP}.g").alias(GROUP)).agg(
        *[F.max(F.when(measure == m, F.col("__median"))).alias(out) for m, out in measures.items()]
    )


def grouped_with_medians(
    frame: DataFrame,
    keys: list[str],
    measures: list[Column],
    medians: dict[str, Column],
    output: list[str],
    hot_values: int = HOT_VALUES,
    slices: int = SLICES,
) -> DataFrame:
    """Group ``frame`` by ``keys`` with ordinary ``measures`` and exact ``medians``.

    ``medians`` maps an output name to the value column it is taken over.  NULL
    is a key value like any other.  Returns the key columns and ``output`` (the
    measure and median names in the wanted order).
    """
    keyed = frame.withColumn(GROUP, _group_struct(keys))
    stats = keyed.groupBy(GROUP).agg(*measures)
    if len(medians) == 1:
        (name, value), = medians.items()
        median = _median_by_group(keyed, value, name, hot_values, slices)
    elif medians:
        # Several medians share one pipeline: each row is stacked once per
        # measure and the measure's name joins the group key, so the input is
        # read once and every (group, measure) is ranked on its own.
        stacked = keyed.select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.struct(F.col(GROUP).alias("g"), F.lit(n).alias("m")).alias(GROUP), v.alias("v"))
                        for n, v in medians.items()
                    ]
                )
            ).alias("__stacked")
        ).select(F.col("__stacked." + GROUP).alias(GROUP), F.col("__stacked.v").alias("__input"))
        per_measure = _median_by_group(stacked, F.col("__input"), "__median", hot_values, slices)
        median = per_measure.groupBy(F.col(f"{GROUP}.g").alias(GROUP)).agg(
            *[F.max(F.when(F.col(f"{GROUP}.m") == n, F.col("__median"))).alias(n) for n in medians]
        )
    if medians:
        stats = stats.join(median, GROUP, "left")
    return _expand(stats, keys, output)


def _nearest_rank_pick(grid_values: Column, count: Column, fraction: float) -> Column:
    """From ``percentile_approx`` on the k/GRID grid, the value nearest rank 1 + p (n - 1)."""
    target = F.lit(1.0) + F.lit(fraction) * (count - 1)
    rank = F.floor(target + F.lit(0.5))
    small_index = F.floor((rank - 1) * F.lit(GRID) / count) + 1
    large_index = F.lit(int(round(fraction * GRID)))
    index = F.when(count <= GRID, small_index).otherwise(large_index)
    return F.when(count > 0, F.element_at(grid_values, (index + 1).cast("int")))


def approx_quantiles(
    frame: DataFrame,
    keys: list[str],
    value: str,
    fractions: dict[str, float],
    count_name: str | None = None,
    accuracy: int = APPROX_ACCURACY,
    measures: list[Column] = (),
) -> DataFrame:
    """Approximate quantiles of ``value`` per group, one column per entry of ``fractions``.

    For a group of ``n`` non-NULL values the answer for fraction ``p`` is a value
    of the group whose rank lies within ``max(0.5, n / accuracy + 1)`` of
    ``1 + p (n - 1)``.
    Memory per group is bounded by the sketch, not by the group size.
    ``measures`` are further aggregates computed in the same pass; their names
    follow the keys in the output.
    """
    count = F.count(F.col(value)).alias("__n")
    if set(fractions.values()) == {0.5}:
        middle = F.percentile_approx(F.col(value).cast("double"), 0.5, accuracy)
        summary = frame.groupBy(*keys).agg(count, *measures, *[middle.alias(name) for name in fractions])
        extra = [m for m in summary.columns if m not in (*keys, "__n", *fractions)]
        counted = [F.col("__n").alias(count_name)] if count_name else []
        return summary.select(*keys, *extra, *counted, *fractions)
    for fraction in fractions.values():
        if abs(fraction * GRID - round(fraction * GRID)) > 1e-12:
            raise ValueError(f"fraction {fraction} is not a multiple of 1/{GRID}")
    grid = [k / GRID for k in range(GRID + 1)]
    sketch = F.percentile_approx(F.col(value).cast("double"), grid, accuracy).alias("__grid")
    summary = frame.groupBy(*keys).agg(count, sketch, *measures)
    extra = [m for m in summary.columns if m not in (*keys, "__n", "__grid")]
    picks = [
        _nearest_rank_pick(F.col("__grid"), F.col("__n"), fraction).alias(name)
        for name, fraction in fractions.items()
    ]
    counted = [F.col("__n").alias(count_name)] if count_name else []
    return summary.select(*keys, *extra, *counted, *picks)
