"""Command line: ``python -m martwright <command> ...`` under ``spark-submit`` or locally.

Commands:

* ``refresh SOURCE TARGET DATABASE [--resume] [--marts m1,m2]`` rebuilds and
  publishes the marts and prints one line per mart;
* ``sources SOURCE TARGET DATABASE`` does so for all marts and prints one line per
  source table: its name, location below SOURCE and number of rows;
* ``run JOB SOURCE OUTPUT`` runs one job of ``martwright.jobs`` and writes its
  result as Parquet to OUTPUT (replacing what the folder held).

Tables are looked for at ``SOURCE/<prefix><table><suffix>``; ``--prefix "" --suffix ""``
reads plainly named subfolders.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from martwright import jobs
from martwright.plans.refresh import RefreshError, Target, refresh_marts
from martwright.session import apply_recommended_conf
from martwright.sinks.files import overwrite_parquet
from martwright.sources.reader import SourceRoot


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="martwright")
    commands = parser.add_subparsers(dest="command", required=True)
    refresh = commands.add_parser("refresh", help="rebuild and publish the marts")
    refresh.add_argument("source")
    refresh.add_argument("target")
    refresh.add_argument("database")
    refresh.add_argument("--resume", action="store_true", help="keep marts already built from these sources")
    refresh.add_argument("--marts", default=None, help="comma-separated subset of marts")
    sources = commands.add_parser("sources", help="rebuild and publish all marts and list the sources read")
    for name in ("source", "target", "database"):
        sources.add_argument(name)
    run = commands.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("source")
    run.add_argument("output")
    for command in (refresh, sources, run):
        command.add_argument("--prefix", default="src_", help="what stands before each table's name below SOURCE")
        command.add_argument("--suffix", default=".parquet", help="what stands after it")
    args = parser.parse_args(argv)
    source = SourceRoot(args.source, args.prefix, args.suffix)

    spark = SparkSession.builder.appName(f"martwright-{args.command}").getOrCreate()
    apply_recommended_conf(spark)
    if args.command == "refresh":
        marts = args.marts.split(",") if args.marts else None
        try:
            summary = refresh_marts(spark, source, Target(args.target, args.database), marts, args.resume)
        except RefreshError as error:
            summary = error.summary
            for mart, failure in error.errors.items():
                print(f"{mart}: {failure}", file=sys.stderr)
        for mart, rows, status in summary:
            print(f"{mart}\t{rows}\t{status}")
        return 0 if all(status == "ok" for _, _, status in summary) else 1
    if args.command == "sources":
        for row in jobs.refresh_from_base_folder(spark, source, Target(args.target, args.database)).collect():
            print(*row, sep="\t")
        return 0
    job = getattr(jobs, args.job, None)
    if job is None or not callable(job) or args.job.startswith("_"):
        parser.error(f"unknown job {args.job!r}")
    overwrite_parquet(job(spark, source), args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
