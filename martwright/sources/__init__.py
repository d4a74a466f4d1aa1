"""Reading and validating the raw source tables."""

from martwright.sources.reader import (
    SourceError,
    SourceRoot,
    read_source,
    read_sources,
    scan_typed,
    validate_sources,
)
from martwright.sources.schemas import DECLARED, REQUIRED_COLUMNS

__all__ = [
    "DECLARED",
    "REQUIRED_COLUMNS",
    "SourceError",
    "SourceRoot",
    "read_source",
    "read_sources",
    "scan_typed",
    "validate_sources",
]
