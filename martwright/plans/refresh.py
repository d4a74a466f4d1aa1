"""Rebuilding and publishing the five marts in one run.

For each mart: write a new version below ``<target>/<mart>_report``, then let
``<database>.<mart>`` point at it, recording a fingerprint of the source files in a
table property.  Until then the table shows the version before.  Marts are
independent: they run side by side from a thread pool in one Spark application, a
failing mart does not stop the others, and the run raises :class:`RefreshError`
after all were attempted.

A resumed run skips a mart only when its table is published, shows the version it
describes with all rows still there, and was built from the current sources;
everything else (never started, stopped midway, damaged, or built from older
sources) is rebuilt.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from martwright.plans.layouts import LAYOUTS, MART_NAMES
from martwright.plans.marts import MART_INPUTS, build_mart
from martwright.sinks.catalog import source_fingerprints, table_property
from martwright.sinks.versions import is_complete, point_table_at, write_version
from martwright.sources.reader import SourceRoot, as_root, read_sources

FINGERPRINT_PROPERTY = "martwright.source_fingerprint"

SUMMARY_SCHEMA = StructType(
    [
        StructField("mart", StringType(), False),
        StructField("rows", LongType(), True),
        StructField("status", StringType(), False),
    ]
)


class RefreshError(RuntimeError):
    """At least one mart failed; ``summary`` holds every mart's outcome."""

    def __init__(self, summary: list[tuple[str, int | None, str]], errors: dict[str, BaseException]):
        failed = ", ".join(f"{m}: {e}" for m, e in errors.items())
        super().__init__(f"marts failed: {failed}")
        self.summary = summary
        self.errors = errors


@dataclass(frozen=True)
class Target:
    """Where marts go: report folders, each holding versions, under ``root`` and tables in ``database``."""

    root: str
    database: str

    def folder(self, mart: str) -> str:
        return f"{self.root.rstrip('/')}/{mart}_report"


def publish_mart(
    spark: SparkSession,
    mart: str,
    report: DataFrame,
    target: Target,
    fingerprint: str = "",
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Write one mart as a new version and publish it; returns the table.

    If the write fails, the table goes on showing the version before.
    """
    names, types = LAYOUTS[mart]
    version = write_version(report, target.folder(mart))
    properties = {FINGERPRINT_PROPERTY: fingerprint, **(properties or {})}
    return point_table_at(spark, target.database, mart, version, names, types, properties)


def _is_current(spark: SparkSession, mart: str, target: Target, fingerprint: str) -> bool:
    recorded = table_property(spark, target.database, mart, FINGERPRINT_PROPERTY)
    return recorded == fingerprint and is_complete(spark, target.database, mart)


def refresh_marts(
    spark: SparkSession,
    source: str | SourceRoot,
    target: Target,
    marts: list[str] | None = None,
    resume: bool = False,
    parallelism: int = 5,
) -> list[tuple[str, int | None, str]]:
    """Rebuild and publish ``marts`` (default: all five) from ``source`` into ``target``.

    Every source table is validated before any write.  Returns one
    ``(mart, rows, status)`` per mart, status ``'ok'`` or ``'failed'``; raises
    :class:`RefreshError` carrying that summary when any mart failed.  With
    ``resume`` a mart whose published table was built from the current source
    files is kept as it is.
    """
    source = as_root(source)
    marts = list(MART_NAMES if marts is None else marts)
    needed = sorted({t for m in marts for t in MART_INPUTS[m]})
    tables = read_sources(spark, source, needed)
    fingerprints = source_fingerprints(spark, {m: [source.path(t) for t in MART_INPUTS[m]] for m in marts})
    return refresh_from_tables(spark, tables, target, marts, resume, fingerprints, parallelism=parallelism)


def refresh_from_tables(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    target: Target,
    marts: list[str] | None = None,
    resume: bool = False,
    fingerprints: dict[str, str] | None = None,
    builders: dict | None = None,
    parallelism: int = 5,
    properties: dict[str, dict[str, str]] | None = None,
) -> list[tuple[str, int | None, str]]:
    """Build, store and publish marts from already-read tables.

    ``tables`` maps source table names to DataFrames; ``builders`` may replace
    the report function of a mart (name -> callable taking ``tables``).
    ``fingerprints`` identify the inputs of each mart for ``resume``; ``properties`` are
    further ones to store with its table.
    """
    marts = list(MART_NAMES if marts is None else marts)
    fingerprints = fingerprints or {}
    builders = builders or {}

    def run(mart: str) -> tuple[str, int | None, str, BaseException | None]:
        try:
            fingerprint = fingerprints.get(mart, "")
            if resume and fingerprint and _is_current(spark, mart, target, fingerprint):
                published = spark.table(f"`{target.database}`.`{mart}`")
            else:
                build = builders.get(mart, lambda t, m=mart: build_mart(m, t))
                published = publish_mart(spark, mart, build(tables), target, fingerprint, (properties or {}).get(mart))
            return mart, published.count(), "ok", None
        except Exception as error:  # one mart's failure must not stop the others
            return mart, None, "failed", error

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(marts)))) as pool:
        outcomes = list(pool.map(run, marts))
    summary = [(m, rows, status) for m, rows, status, _ in outcomes]
    errors = {m: e for m, _, _, e in outcomes if e is not None}
    if errors:
        raise RefreshError(summary, errors)
    return summary


def summary_frame(spark: SparkSession, summary: list[tuple[str, int | None, str]]) -> DataFrame:
    """The per-mart outcome of a refresh as a DataFrame (mart, rows, status)."""
    return spark.createDataFrame(summary, SUMMARY_SCHEMA)
