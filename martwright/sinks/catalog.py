"""Publishing a stored report folder as a typed SQL table in the Spark catalog.

The table is external: it points at the folder and copies nothing, and dropping
it never deletes the folder.  A layout is given as two parallel lists (names
and SQL types) and must pair up; the folder's own schema must equal it, or no
table is created.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.plans.layouts import check_layout


class PublishError(ValueError):
    """The stored folder does not match the layout it is published under."""


def quote(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def qualified(database: str, table: str) -> str:
    return f"{quote(database)}.{quote(table)}"


def publish_table(
    spark: SparkSession,
    database: str,
    table: str,
    path: str,
    names: list[str],
    types: list[str],
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Drop ``database.table`` if it exists and create it over the folder ``path``.

    Fails before touching the catalog when the layout's name and type lists
    differ in length, a name repeats, or the folder's columns or types differ
    from the layout.  Returns the table, read through the catalog.
    """
    pairs = check_layout(table, names, types)
    stored = spark.read.parquet(path).schema
    found = [(f.name, f.dataType.simpleString()) for f in stored.fields]
    if found != [(n, t.lower()) for n, t in pairs]:
        raise PublishError(f"{path} holds columns {found}, not the layout {pairs} of {table}")
    columns = ", ".join(f"{quote(n)} {t.upper()}" for n, t in pairs)
    props = ""
    if properties:
        props = " TBLPROPERTIES (" + ", ".join(f"{sql_literal(k)} = {sql_literal(v)}" for k, v in properties.items()) + ")"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}")
    name = qualified(database, table)
    _make_way(spark, database, table, "TABLE")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION {sql_literal(path)}{props}")
    # Cached file listings of an earlier table over the same folder go stale
    # when the folder is overwritten.
    spark.sql(f"REFRESH TABLE {name}")
    return spark.table(name)


def _is_view(spark: SparkSession, database: str, table: str) -> bool:
    name = f"{quote(database)}.{quote(table)}"
    return spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "VIEW"


def _make_way(spark: SparkSession, database: str, table: str, kind: str) -> None:
    """Drop what stands where a TABLE or a VIEW is to be created; a view can replace a view by itself."""
    if _is_view(spark, database, table):
        if kind == "TABLE":
            spark.sql(f"DROP VIEW {qualified(database, table)}")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {qualified(database, table)}")


def publish_view(spark: SparkSession, database: str, table: str, query: str, names: list[str], types: list[str]) -> DataFrame:
    """Let ``database.table`` show the result of ``query``, which must have the given layout.

    An earlier view of that name is replaced in one step.
    """
    pairs = [(name, kind.lower()) for name, kind in check_layout(table, names, types)]
    found = [(f.name, f.dataType.simpleString()) for f in spark.sql(query).schema.fields]
    if found != pairs:
        raise PublishError(f"the view holds columns {found}, not the layout {pairs} of {table}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}")
    _make_way(spark, database, table, "VIEW")
    spark.sql(f"CREATE OR REPLACE VIEW {qualified(database, table)} AS {query}")
    return spark.table(qualified(database, table))


def drop_table(spark: SparkSession, database: str, table: str) -> None:
    """Remove a published table or view from the catalog; its folders are kept."""
    if spark.catalog.databaseExists(database):
        _make_way(spark, database, table, "TABLE")


def table_properties(spark: SparkSession, database: str, table: str) -> dict[str, str]:
    """The properties of a published table; none when it is absent."""
    if not spark.catalog.databaseExists(database) or not spark.catalog.tableExists(f"{database}.{table}"):
        return {}
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {qualified(database, table)}").collect()}


def table_property(spark: SparkSession, database: str, table: str, key: str) -> str | None:
    """A table property of a published table, or None when table or key is absent."""
    return table_properties(spark, database, table).get(key)


def source_fingerprints(spark: SparkSession, groups: dict[str, list[str]]) -> dict[str, str]:
    """A digest per entry of ``groups`` (name -> table paths) of the files under those paths.

    The digest covers file names, sizes and change times.  All paths are listed
    in one job of the binary-file source with its content column pruned, so this
    costs a directory listing, not a scan, and one row per table reaches the driver.
    """
    paths = sorted({p.rstrip("/") for members in groups.values() for p in members})
    tables = {}
    if paths:
        files = spark.read.format("binaryFile").load(paths)
        place = F.regexp_replace(F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B"))), "^[^/]*:(//[^/]*)?(?=/)", "")
        table = F.coalesce(*[F.when(place == p, i).when(place.startswith(f"{p}/"), i) for i, p in enumerate(map(local_part, paths))])
        digest = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
        rows = files.groupBy(table.alias("table")).agg(F.count("*").alias("files"), digest.alias("digest")).collect()
        tables = {paths[r["table"]]: f"{r['files']}|{r['digest']}" for r in rows if r["table"] is not None}
    return {
        name: hashlib.sha256("\n".join(f"{p}|{tables.get(p.rstrip('/'))}" for p in sorted(members)).encode()).hexdigest()
        for name, members in groups.items()
    }


def local_part(path: str) -> str:
    """A path without its scheme and authority."""
    return re.sub("^[^/]*:(//[^/]*)?(?=/)", "", path)
