"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` file reads the source tables as views named like their
files (``src_orders`` and so on) and is used by the tests to check the Spark
plans row for row.  Sums of money are taken as exact decimals there, the way
the plans promise them.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Every reference query, keyed by query name."""
    folder = resources.files(__name__)
    return {
        entry.name[: -len(".sql")]: entry.read_text()
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
