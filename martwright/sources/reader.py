"""Typed, validated reads of the source tables.

The file's own schema is read first (Parquet keeps it in the footer), so a
missing column fails the job by name instead of silently reading as NULL, and a
column of an unusable type fails before any report runs.  Only the columns a
caller asks for are selected, so the Parquet scan reads nothing else.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from martwright.functions.dates import to_calendar_date
from martwright.sources.schemas import DATE, DECLARED, INTEGER, NUMBER, REQUIRED_COLUMNS, TEXT


class SourceError(ValueError):
    """A source table lacks a required column or holds it in an unusable type."""


@dataclass(frozen=True)
class SourceRoot:
    """Where the source tables live: ``<root>/<prefix><table><suffix>``.

    ``root`` is any Hadoop-compatible URI (a local folder, HDFS or an object
    store).  The default names the order-management feeds ``src_<table>.parquet``.
    """

    root: str
    prefix: str = "src_"
    suffix: str = ".parquet"

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{self.prefix}{table}{self.suffix}"


def as_root(root: str | SourceRoot) -> SourceRoot:
    return root if isinstance(root, SourceRoot) else SourceRoot(root)


def kind_accepts(kind: str, data_type) -> bool:
    """Whether a column of ``data_type`` can serve as a column of ``kind``."""
    if isinstance(data_type, BooleanType):
        return False
    if kind == INTEGER:
        return isinstance(data_type, IntegralType)
    if kind == NUMBER:
        return isinstance(data_type, (IntegralType, DecimalType, DoubleType, FloatType))
    if kind == TEXT:
        return isinstance(data_type, StringType)
    if kind == DATE:
        return isinstance(data_type, (StringType, DateType, TimestampType, TimestampNTZType))
    raise ValueError(f"unknown column kind {kind!r}")


def _find(schema: StructType, column: str):
    """The field named ``column``, matched case-insensitively, or None."""
    for field in schema.fields:
        if field.name.lower() == column.lower():
            return field
    return None


def check_columns(table: str, schema: StructType, columns: list[str]) -> list[str]:
    """Problems with ``columns`` of ``table`` in ``schema``, one message each."""
    problems = []
    for column in columns:
        field = _find(schema, column)
        kind = next(k for name, _, k in DECLARED[table] if name == column)
        if field is None:
            problems.append(f"{table}.{column} is missing")
        elif not kind_accepts(kind, field.dataType):
            problems.append(
                f"{table}.{column} has type {field.dataType.simpleString()}, which is not usable as {kind}"
            )
    return problems


def _typed_column(table: str, field, column: str):
    sql_type = next(t for name, t, _ in DECLARED[table] if name == column)
    kind = next(k for name, _, k in DECLARED[table] if name == column)
    col = F.col(f"`{field.name}`")
    if kind == DATE:
        # Dates keep their stored form; the reports read strings, dates and
        # timestamps alike through ``to_calendar_date`` and the month helpers.
        return col.alias(column)
    return col.cast(sql_type).alias(column)


def read_source(
    spark: SparkSession,
    root: str | SourceRoot,
    table: str,
    columns: list[str] | None = None,
) -> DataFrame:
    """Read one source table with ``columns`` (default: what the reports need).

    Fails with :class:`SourceError` naming every missing or unusable column.
    Names match case-insensitively and come out lower case; integer columns are
    widened to their declared width, amounts become doubles.
    """
    if table not in DECLARED:
        raise SourceError(f"unknown source table {table!r}")
    return typed_frame(spark.read.parquet(as_root(root).path(table)), table, columns)


def typed_frame(frame: DataFrame, table: str, columns: list[str] | None = None) -> DataFrame:
    """Check and type ``columns`` of a DataFrame holding rows of source ``table``."""
    columns = list(REQUIRED_COLUMNS[table] if columns is None else columns)
    problems = check_columns(table, frame.schema, columns)
    if problems:
        raise SourceError("; ".join(problems))
    return frame.select(*[_typed_column(table, _find(frame.schema, c), c) for c in columns])


def declared_schema(table: str) -> StructType:
    """The declared layout of ``table`` as a schema (dates as strings), for streams."""
    return StructType.fromDDL(", ".join(f"{name} {sql_type}" for name, sql_type, _ in DECLARED[table]))


def read_sources(
    spark: SparkSession, root: str | SourceRoot, tables: list[str]
) -> dict[str, DataFrame]:
    """Validate every table in ``tables`` first, then return their typed reads."""
    problems: list[str] = []
    schemas = {}
    for table in tables:
        schemas[table] = spark.read.parquet(as_root(root).path(table)).schema
        problems += check_columns(table, schemas[table], REQUIRED_COLUMNS[table])
    if problems:
        raise SourceError("; ".join(problems))
    return {table: read_source(spark, root, table) for table in tables}


def scan_typed(spark: SparkSession, root: str | SourceRoot, table: str) -> DataFrame:
    """Every declared column of ``table`` under its declared type, dates as dates.

    Date strings that do not count as dates (see ``martwright.functions.dates``)
    become NULL; a malformed date never fails the read.
    """
    columns = [name for name, _, _ in DECLARED[table]]
    frame = spark.read.parquet(as_root(root).path(table))
    problems = check_columns(table, frame.schema, columns)
    if problems:
        raise SourceError("; ".join(problems))
    selected = []
    for name, sql_type, kind in DECLARED[table]:
        field = _find(frame.schema, name)
        col = F.col(f"`{field.name}`")
        if kind == DATE:
            selected.append(to_calendar_date(col, field.dataType).alias(name))
        else:
            selected.append(col.cast(sql_type).alias(name))
    return frame.select(*selected)


def validate_sources(spark: SparkSession, root: str | SourceRoot, tables: list[str] | None = None):
    """One row per required (table, column): the type found and whether it is usable.

    Returns ``(rows, problems)``: ``rows`` are tuples
    ``(source_table, column_name, found_type, ok)`` with ``source_table`` named
    as its file; ``problems`` lists a message for each failing column.
    """
    source = as_root(root)
    rows = []
    problems: list[str] = []
    for table in tables or list(REQUIRED_COLUMNS):
        schema = spark.read.parquet(source.path(table)).schema
        for column in REQUIRED_COLUMNS[table]:
            field = _find(schema, column)
            kind = next(k for name, _, k in DECLARED[table] if name == column)
            found = field.dataType.simpleString() if field is not None else None
            ok = field is not None and kind_accepts(kind, field.dataType)
            rows.append((f"{source.prefix}{table}", column, found, ok))
        problems += check_columns(table, schema, REQUIRED_COLUMNS[table])
    return rows, problems
