"""Dates as the feeds deliver them: strings that are usually, but not always, dates.

A date string *counts* when, with surrounding spaces removed, it is a real
calendar date written ``YYYY-MM-DD``, optionally followed by one space and a
time ``hh:mm:ss``.  Anything else (other layouts, impossible dates such as
2021-02-30, blanks) reads as NULL instead of failing the job.  Everything here
is a built-in Spark expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

# The accepted layout: a date, then optionally a space and a wall-clock time.
DATE_TEXT_PATTERN = r"^(\d{4}-\d{2}-\d{2})( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
DATE_FORMAT = "yyyy-MM-dd"


def _date_part(text: Column) -> Column:
    """The ``YYYY-MM-DD`` part of a well-laid-out string, NULL otherwise."""
    part = F.regexp_extract(F.trim(text), DATE_TEXT_PATTERN, 1)
    return F.nullif(part, F.lit(""))


def parse_date_text(text: Column) -> Column:
    """The date a string holds, or NULL when it does not count as a date."""
    return F.try_to_date(_date_part(text), DATE_FORMAT)


def to_calendar_date(col: Column, data_type) -> Column:
    """A calendar date from a string, date or timestamp column (time dropped)."""
    if isinstance(data_type, StringType):
        return parse_date_text(col)
    if isinstance(data_type, DateType):
        return col
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return F.to_date(col)
    raise TypeError(f"cannot read a date from a {data_type.simpleString()} column")


def date_text_kind(text: Column) -> Column:
    """Classify a date string: 'missing', 'date', 'time' (date and time) or 'bad'."""
    trimmed = F.trim(text)
    readable = parse_date_text(text).isNotNull()
    return (
        F.when(text.isNull(), F.lit("missing"))
        .when(readable & (F.length(trimmed) == 10), F.lit("date"))
        .when(readable, F.lit("time"))
        .otherwise(F.lit("bad"))
    )


def month_key(date_text: Column) -> Column:
    """The first seven characters of a stored date string, without parsing it.

    '2021-03-05 10:00:00' gives '2021-03'; 'n/a' gives 'n/a'; NULL stays NULL.
    """
    return F.substring(date_text, 1, 7)


def month_of_timestamp(ts: Column) -> Column:
    """``yyyy-MM`` of a date or timestamp column, NULL when NULL."""
    return F.date_format(ts, "yyyy-MM")


def days_between(end: Column, start: Column) -> Column:
    """Signed whole days from ``start`` to ``end`` (negative when end comes first)."""
    return F.datediff(end, start)
