"""Declared layouts of the source tables and what the reports need of them.

Keys are widened to 64 bits everywhere (feeds deliver large, sparse keys), money
and rates are doubles, and dates arrive as strings.  A declared type is the type
a column has after a typed scan; the file may hold a narrower or differently
encoded type, which the scan casts.
"""

from __future__ import annotations

# Kinds of column a report can work with; see ``reader.kind_accepts``.
INTEGER = "integer"
NUMBER = "number"
TEXT = "text"
DATE = "date"

# Declared columns of each source table, in declared order: (name, SQL type, kind).
DECLARED: dict[str, list[tuple[str, str, str]]] = {
    "region": [
        ("r_regionkey", "bigint", INTEGER),
        ("r_name", "string", TEXT),
        ("r_comment", "string", TEXT),
    ],
    "nation": [
        ("n_nationkey", "bigint", INTEGER),
        ("n_name", "string", TEXT),
        ("n_regionkey", "bigint", INTEGER),
        ("n_comment", "string", TEXT),
    ],
    "customer": [
        ("c_custkey", "bigint", INTEGER),
        ("c_name", "string", TEXT),
        ("c_address", "string", TEXT),
        ("c_nationkey", "bigint", INTEGER),
        ("c_phone", "string", TEXT),
        ("c_acctbal", "double", NUMBER),
        ("c_mktsegment", "string", TEXT),
        ("c_comment", "string", TEXT),
    ],
    "supplier": [
        ("s_suppkey", "bigint", INTEGER),
        ("s_name", "string", TEXT),
        ("s_address", "string", TEXT),
        ("s_nationkey", "bigint", INTEGER),
        ("s_phone", "string", TEXT),
        ("s_acctbal", "double", NUMBER),
        ("s_comment", "string", TEXT),
    ],
    "part": [
        ("p_partkey", "bigint", INTEGER),
        ("p_name", "string", TEXT),
        ("p_mfgr", "string", TEXT),
        ("p_brand", "string", TEXT),
        ("p_type", "string", TEXT),
        ("p_size", "bigint", INTEGER),
        ("p_container", "string", TEXT),
        ("p_retailprice", "double", NUMBER),
        ("p_comment", "string", TEXT),
    ],
    "partsupp": [
        ("ps_partkey", "bigint", INTEGER),
        ("ps_suppkey", "bigint", INTEGER),
        ("ps_availqty", "int", INTEGER),
        ("ps_supplycost", "double", NUMBER),
        ("ps_comment", "string", TEXT),
    ],
    "orders": [
        ("o_orderkey", "bigint", INTEGER),
        ("o_custkey", "bigint", INTEGER),
        ("o_orderstatus", "string", TEXT),
        ("o_totalprice", "double", NUMBER),
        ("o_orderdate", "string", DATE),
        ("o_orderpriority", "string", TEXT),
        ("o_clerk", "string", TEXT),
        ("o_shippriority", "int", INTEGER),
        ("o_comment", "string", TEXT),
    ],
    "lineitem": [
        ("l_orderkey", "bigint", INTEGER),
        ("l_partkey", "bigint", INTEGER),
        ("l_suppkey", "bigint", INTEGER),
        ("l_linenumber", "int", INTEGER),
        ("l_quantity", "int", INTEGER),
        ("l_extendedprice", "double", NUMBER),
        ("l_discount", "double", NUMBER),
        ("l_tax", "double", NUMBER),
        ("l_returnflag", "string", TEXT),
        ("l_linestatus", "string", TEXT),
        ("l_shipdate", "string", DATE),
        ("l_commitdate", "string", DATE),
        ("l_receiptdate", "string", DATE),
        ("l_shipinstruct", "string", TEXT),
        ("l_shipmode", "string", TEXT),
        ("l_comment", "string", TEXT),
    ],
    # The log of arriving order lines; no report reads it.
    "linearrival": [
        ("la_arrivalkey", "bigint", INTEGER),
        ("la_orderkey", "bigint", INTEGER),
        ("la_linenumber", "int", INTEGER),
        ("la_arrived_at", "bigint", INTEGER),
    ],
}

# Columns the five reports read from each source table, in declared order.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "region": ["r_regionkey", "r_name"],
    "nation": ["n_nationkey", "n_name", "n_regionkey"],
    "customer": ["c_custkey", "c_nationkey", "c_acctbal", "c_mktsegment"],
    "supplier": ["s_suppkey", "s_nationkey", "s_acctbal"],
    "part": ["p_partkey", "p_type", "p_size", "p_container", "p_retailprice"],
    "partsupp": ["ps_partkey", "ps_suppkey", "ps_supplycost"],
    "orders": ["o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate", "o_orderpriority"],
    "lineitem": [
        "l_orderkey",
        "l_extendedprice",
        "l_discount",
        "l_tax",
        "l_returnflag",
        "l_shipdate",
        "l_receiptdate",
    ],
}

SOURCE_TABLES = list(REQUIRED_COLUMNS)
