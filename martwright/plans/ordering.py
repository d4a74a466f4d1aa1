"""Globally ordered extracts of the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martwright.operators.sorting import sort_nulls_first


def sort_lineitem_by_order(lineitem: DataFrame) -> DataFrame:
    """All order lines ascending by order key, NULL keys first.

    The remaining columns act as tie-breakers only for partitioning: with them
    the range partitioner can cut an order that holds a large share of the lines
    across several partitions instead of sending it to one task.
    """
    columns = ["l_orderkey", "l_linenumber", "l_extendedprice", "l_discount", "l_tax", "l_returnflag"]
    return sort_nulls_first(lineitem.select(*columns), columns)


def sort_customers_by_segment_nation(customer: DataFrame) -> DataFrame:
    """Customer rows by segment, nation key and customer key, NULLs first, bytes order."""
    columns = ["c_mktsegment", "c_nationkey", "c_custkey", "c_acctbal"]
    return sort_nulls_first(customer.select(*columns), columns)
