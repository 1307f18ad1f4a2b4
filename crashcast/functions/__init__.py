"""Column functions: dates, labels, rounding and strict text typing.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation.
"""

from crashcast.functions.dates import (
    feed_date,
    format_day,
    parse_day,
    request_date,
    shift_days,
    to_day,
    to_midnight,
    utc_day,
)
from crashcast.functions.labels import severity_label
from crashcast.functions.numbers import (
    forecast_delta,
    forecast_residual,
    round_count,
    strict_double,
    strict_long,
    zero_if_null,
)

__all__ = [
    "feed_date",
    "forecast_delta",
    "forecast_residual",
    "format_day",
    "parse_day",
    "request_date",
    "round_count",
    "severity_label",
    "shift_days",
    "strict_double",
    "strict_long",
    "to_day",
    "to_midnight",
    "utc_day",
    "zero_if_null",
]
