"""Column builders shared by the reports: dates, month keys, exact money sums, flags."""

from martwright.functions.dates import (
    date_text_kind,
    days_between,
    month_key,
    month_of_timestamp,
    parse_date_text,
    to_calendar_date,
)
from martwright.functions.measures import (
    cents,
    count_equal,
    equals_flag,
    exact_mean,
    exact_sum,
    mean_from_cents,
    sum_from_cents,
)

__all__ = [
    "cents",
    "count_equal",
    "date_text_kind",
    "days_between",
    "equals_flag",
    "exact_mean",
    "exact_sum",
    "mean_from_cents",
    "month_key",
    "month_of_timestamp",
    "parse_date_text",
    "sum_from_cents",
    "to_calendar_date",
]
