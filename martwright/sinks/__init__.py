"""Writing reports to storage and publishing them as SQL tables."""

from martwright.sinks.catalog import (
    PublishError,
    publish_table,
    source_fingerprints,
    table_property,
)
from martwright.sinks.files import overwrite_parquet

__all__ = [
    "PublishError",
    "overwrite_parquet",
    "publish_table",
    "source_fingerprints",
    "table_property",
]
