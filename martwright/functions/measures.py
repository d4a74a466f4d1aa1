"""Aggregate expressions with the exact semantics the reports promise.

Money and rates carry at most two decimals.  Adding them as doubles makes the
last bits depend on the order of addition, which differs between runs,
partitionings and engines.  The sums here add whole cents as 64-bit integers,
which is exact, associative and stays in generated code, and convert to a
double once at the end, giving the double nearest to the exact decimal sum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(value: Column) -> Column:
    """A two-decimal amount as a whole number of hundredths (NULL stays NULL)."""
    return F.round(value.cast("double") * F.lit(100.0)).cast("long")


def sum_from_cents(cent_sum: Column) -> Column:
    """Turn a summed number of hundredths back into a double amount."""
    # Divided as a decimal and rounded once, also where the cents exceed 2**53.
    return (cent_sum.cast("decimal(20,0)") / F.lit(100).cast("decimal(3,0)")).cast("double")


def mean_from_cents(cent_sum: Column, count: Column) -> Column:
    """The exact mean ``cent_sum / (100 * count)`` rounded once to a double.

    Up to 2**53 hundredths the single division is correctly rounded; beyond, the
    sum is rounded to a double first.  A zero count gives NULL.
    """
    return F.when(count > 0, cent_sum.cast("double") / (count.cast("double") * F.lit(100.0)))


def exact_sum(value: Column) -> Column:
    """Sum of two-decimal values, exact to the cent; NULL when all inputs are NULL."""
    return sum_from_cents(F.sum(cents(value)))


def exact_mean(value: Column) -> Column:
    """Mean of two-decimal values from the exact sum; NULL without non-NULL input."""
    return mean_from_cents(F.sum(cents(value)), F.count(value))


def equals_flag(value: Column, literal: str) -> Column:
    """1 when ``value`` equals ``literal`` exactly (case and spaces matter), else 0.

    NULL compares as not equal, so it gives 0.
    """
    return F.when(value == F.lit(literal), F.lit(1)).otherwise(F.lit(0))


def count_equal(value: Column, literal: str) -> Column:
    """Number of rows whose ``value`` is exactly ``literal``; 0 for an empty bucket."""
    return F.count_if(value == F.lit(literal))
