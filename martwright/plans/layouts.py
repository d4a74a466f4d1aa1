"""Published layouts of the five marts: column names and SQL types, in order.

These names are the published interface of the reports, so their spelling is
kept exactly, including ``sum_extendprice`` and ``unique_supplers_count``.
A layout is stored as two parallel lists, names and types, and is checked
before any table is created.
"""

from __future__ import annotations

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

_TYPES = {"bigint": LongType(), "double": DoubleType(), "string": StringType()}

MART_NAMES = ["lineitems", "orders", "customers", "suppliers", "parts"]

LAYOUTS: dict[str, tuple[list[str], list[str]]] = {
    "lineitems": (
        ["l_orderkey", "count", "sum_extendprice", "mean_discount", "mean_tax", "delivery_days",
         "a_return_flags", "r_return_flags", "n_return_flags"],
        ["bigint", "bigint", "double", "double", "double", "double", "bigint", "bigint", "bigint"],
    ),
    "orders": (
        ["o_month", "n_name", "o_orderpriority", "orders_count", "avg_order_price", "sum_order_price",
         "min_order_price", "max_order_price", "f_order_status", "o_order_status", "p_order_status"],
        ["string", "string", "string", "bigint", "double", "double", "double", "double", "bigint",
         "bigint", "bigint"],
    ),
    "customers": (
        ["r_name", "n_name", "c_mktsegment", "unique_customers_count", "avg_acctbal", "mean_acctbal",
         "min_acctbal", "max_acctbal"],
        ["string", "string", "string", "bigint", "double", "double", "double", "double"],
    ),
    "suppliers": (
        ["r_name", "n_name", "unique_supplers_count", "avg_acctbal", "mean_acctbal", "min_acctbal",
         "max_acctbal"],
        ["string", "string", "bigint", "double", "double", "double", "double"],
    ),
    "parts": (
        ["n_name", "p_type", "p_container", "parts_count", "avg_retailprice", "size", "mean_retailprice",
         "min_retailprice", "max_retailprice", "avg_supplycost", "mean_supplycost", "min_supplycost",
         "max_supplycost"],
        ["string", "string", "string", "bigint", "double", "bigint", "double", "double", "double",
         "double", "double", "double", "double"],
    ),
}

# Stored sort order of each mart (all ascending, NULLs first).
SORT_KEYS: dict[str, list[str]] = {
    "lineitems": ["l_orderkey"],
    "orders": ["n_name", "o_orderpriority", "o_month"],
    "customers": ["n_name", "c_mktsegment", "r_name"],
    "suppliers": ["n_name", "r_name"],
    "parts": ["n_name", "p_type", "p_container"],
}


class LayoutError(ValueError):
    """A layout whose names and types do not pair up."""


def check_layout(mart: str, names: list[str], types: list[str]) -> list[tuple[str, str]]:
    """Pair names with types, or fail when the counts differ or a name repeats."""
    if len(names) != len(types):
        raise LayoutError(f"{mart}: {len(names)} column names but {len(types)} types")
    seen = set()
    for name in names:
        if name in seen:
            raise LayoutError(f"{mart}: column {name!r} appears twice")
        seen.add(name)
    return list(zip(names, types))


def layout_schema(mart: str) -> StructType:
    names, types = LAYOUTS[mart]
    pairs = check_layout(mart, names, types)
    return StructType([StructField(n, _TYPES[t], True) for n, t in pairs])


def layout_rows(layouts: dict[str, tuple[list[str], list[str]]] | None = None):
    """(mart, position, column_name, data_type) for every column of every mart.

    Every layout is checked first, so one bad layout yields no rows at all.
    """
    layouts = LAYOUTS if layouts is None else layouts
    checked = {mart: check_layout(mart, *layouts[mart]) for mart in layouts}
    return [
        (mart, position, name, sql_type)
        for mart, pairs in checked.items()
        for position, (name, sql_type) in enumerate(pairs, start=1)
    ]
