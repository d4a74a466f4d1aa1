"""Reports kept as versions, with a SQL table that points at one of them.

Every version is a folder of its own and is never written again.  The table's location
is the pointer: it moves in one catalog update, after the new version is complete, so
readers always find a whole report.  Nothing is renamed, which object stores could not
do at once.  Older versions stay until someone removes them, and the table can be
turned back to them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from martwright.plans.layouts import check_layout
from martwright.sinks.catalog import PublishError, local_part, publish_table, qualified, sql_literal, table_properties

VERSION, ROWS, BEFORE = "martwright.version", "martwright.rows", "martwright.version_before"


def write_version(report: DataFrame, folder: str) -> str:
    """Write the report to a new folder below ``folder``; returns its path.  Later versions have later names."""
    path = f"{folder.rstrip('/')}/version-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    report.write.parquet(path)
    return path


def location(spark: SparkSession, database: str, table: str) -> str | None:
    """The folder that a published table points at; None without such a table."""
    if not spark.catalog.databaseExists(database) or not spark.catalog.tableExists(f"{database}.{table}"):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(database, table)}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"] if rows else None


def point_table_at(
    spark: SparkSession,
    database: str,
    table: str,
    path: str,
    names: list[str],
    types: list[str],
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Let ``database.table`` show the version at ``path``, which must have the given layout.

    The table's properties name the version they describe and its number of rows.  They
    are set before the table moves, so after a stop in between they name another folder
    than the table shows, and ``is_complete`` is false.
    """
    pairs = [(name, kind.lower()) for name, kind in check_layout(table, names, types)]
    stored = spark.read.parquet(path)
    found = [(f.name, f.dataType.simpleString()) for f in stored.schema.fields]
    if found != pairs:
        raise PublishError(f"{path} holds columns {found}, not the layout {pairs} of {table}")
    now = location(spark, database, table)
    described = {VERSION: path, ROWS: str(stored.count()), BEFORE: now or "", **(properties or {})}
    name = qualified(database, table)
    if now is None or [(f.name, f.dataType.simpleString()) for f in spark.table(name).schema.fields] != pairs:
        return publish_table(spark, database, table, path, names, types, described)
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({', '.join(f'{sql_literal(k)} = {sql_literal(v)}' for k, v in described.items())})")
    spark.sql(f"ALTER TABLE {name} SET LOCATION {sql_literal(path)}")
    spark.sql(f"REFRESH TABLE {name}")
    return spark.table(name)


def turn_back(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Show the version that the table showed before the present one; called again, the present one."""
    before = table_properties(spark, database, table).get(BEFORE)
    if not before:
        raise ValueError(f"{database}.{table} has no earlier version")
    schema = spark.table(qualified(database, table)).schema
    return point_table_at(spark, database, table, before, schema.names, [f.dataType.simpleString() for f in schema.fields])


def is_complete(spark: SparkSession, database: str, table: str) -> bool:
    """Whether the table shows the version that it describes, with all rows still there."""
    now = location(spark, database, table)
    described = table_properties(spark, database, table)
    if now is None or local_part(described.get(VERSION, "")) != local_part(now):
        return False
    try:
        return str(spark.read.parquet(now).count()) == described.get(ROWS)
    except AnalysisException:  # the folder is gone or holds no report
        return False
