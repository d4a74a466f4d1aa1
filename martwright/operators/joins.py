"""Left lookups into dimension tables.

Every report keeps its fact rows whether or not a dimension row matches, so all
lookups are left outer equi-joins; NULL keys never match.  A dimension is
broadcast only after its row count has been checked against a bound, so a
"small" table that grows cannot turn a broadcast into an out-of-memory error;
above the bound it is a sort-merge join (with adaptive execution splitting skewed
partitions).  Spark would choose by the size of the files, of which a few megabytes
can hold millions of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that a lookup broadcasts.  Nations and regions are
# a few dozen rows; 10,000 rows of a few narrow columns is a broadcast copy of
# well under a megabyte.
BROADCAST_ROW_LIMIT = 10_000


def is_small(frame: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``frame`` has at most ``max_rows`` rows.

    ``take`` scans one partition first and widens only while rows are missing,
    so on a large table the check reads about ``max_rows + 1`` rows, not the
    table; at most that many narrow rows reach the driver.
    """
    return len(frame.take(max_rows + 1)) <= max_rows


def lookup(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Left-join ``fact`` to ``dim`` on ``fact_key = dim_key``.

    Every fact row is kept; a fact row matching several dimension rows appears
    once per match.  ``dim`` is broadcast when its size is within the bound.
    """
    side = F.broadcast(dim) if is_small(dim, max_broadcast_rows) else dim.hint("merge")
    return fact.join(side, F.col(fact_key) == F.col(dim_key), "left")


def lookup_chain(
    fact: DataFrame,
    first: DataFrame,
    first_on: tuple[str, str],
    second: DataFrame,
    second_on: tuple[str, str],
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Two-hop lookup (for example customer -> nation -> region).

    A miss on the first hop leaves the second hop's key NULL, so it misses too.
    """
    hop = lookup(fact, first, first_on[0], first_on[1], max_broadcast_rows)
    return lookup(hop, second, second_on[0], second_on[1], max_broadcast_rows)


# A fact key with at least this many rows is spread over several join tasks.
HOT_KEY_ROWS = 1_000_000
# How many pieces a hot key's rows are spread over.
SALTS = 32


def row_salt(fact: DataFrame, salts: int) -> Column:
    """A number below ``salts`` that depends on nothing but the values of the row."""
    return F.pmod(F.xxhash64(*fact.columns), F.lit(salts)).cast("int")


def skew_safe_left_join(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    hot_key_rows: int = HOT_KEY_ROWS,
    salts: int = SALTS,
    hot_keys_from: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``fact`` to a dimension that grows with the data, splitting hot keys.

    The fact side's key counts (one partial row per key and task) name the keys
    holding at least ``hot_key_rows`` rows, and of those the ``BROADCAST_ROW_LIMIT``
    largest.  That list never outgrows a broadcast, so marking the rows of hot keys
    shuffles neither side.  Their fact rows get a salt in
    ``0 .. salts - 1``, hashed from the row's own columns so that a task that runs
    again deals its rows as before, and their dimension rows are repeated once per
    salt; all other rows keep salt 0.  Joining on (key, salt) gives every fact
    row exactly the matches of a plain left join -- whichever salt it drew --
    while a key holding a third of the rows is spread over ``salts`` tasks.

    Which keys are salted only decides where rows go, never what they match,
    so ``hot_keys_from`` may name a cheaper frame with the same key column to
    count keys in (for instance the table a joined ``fact`` came from).

    A dimension too large for a lookup's broadcast is not broadcast here either:
    without hot keys, Spark would go by the size of its files.
    """
    counted_from = fact if hot_keys_from is None else hot_keys_from
    counts = counted_from.groupBy(F.col(fact_key).alias("__hot_key")).agg(F.count(F.lit(1)).alias("__rows"))
    largest = (
        counts.where(F.col("__hot_key").isNotNull() & (F.col("__rows") >= hot_key_rows))
        .orderBy(F.desc("__rows"), "__hot_key")
        .limit(BROADCAST_ROW_LIMIT)
    )
    hot_keys = F.broadcast(largest.select("__hot_key", F.lit(True).alias("__hot")))
    salted_fact = (
        fact.join(hot_keys, F.col(fact_key) == F.col("__hot_key"), "left")
        .withColumn(
            "__salt",
            F.when(F.col("__hot"), row_salt(fact, salts)).otherwise(F.lit(0)),
        )
        .drop("__hot_key", "__hot")
    )
    repeated_dim = (
        dim.join(hot_keys, F.col(dim_key) == F.col("__hot_key"), "left")
        .withColumn(
            "__dim_salt",
            F.explode(
                F.when(F.col("__hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
            ),
        )
        .drop("__hot_key", "__hot")
    )
    return salted_fact.join(
        repeated_dim if is_small(dim) else repeated_dim.hint("merge"),
        (F.col(fact_key) == F.col(dim_key)) & (F.col("__salt") == F.col("__dim_salt")),
        "left",
    ).drop("__salt", "__dim_salt")
