"""Relational building blocks: lookups, skew-safe exact medians, sketches, sorts."""

from martwright.operators.joins import is_small, lookup, lookup_chain
from martwright.operators.quantiles import approx_quantiles, exact_median, grouped_with_medians
from martwright.operators.sorting import sort_nulls_first

__all__ = [
    "approx_quantiles",
    "exact_median",
    "grouped_with_medians",
    "is_small",
    "lookup",
    "lookup_chain",
    "sort_nulls_first",
]
