"""Rounding, NULL handling and strict typing of feed text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LONG_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_count(c: Column | str) -> Column:
    """Rounds half away from zero to a whole number, as ``long``."""
    return F.round(_col(c)).cast("long")


def zero_if_null(c: Column | str) -> Column:
    """Replaces NULL with 0."""
    return F.coalesce(_col(c), F.lit(0))


def forecast_delta(actual: Column | str, yhat: Column | str) -> Column:
    """Actual minus forecast, rounded after subtracting."""
    return round_count(_col(actual) - _col(yhat))


def forecast_residual(yhat: Column | str, y: Column | str) -> Column:
    """Forecast minus actual, unrounded."""
    return _col(yhat) - _col(y)


def strict_long(text: Column | str) -> Column:
    """An optional sign and digits within the ``long`` range; NULL otherwise."""
    t = _col(text)
    return F.when(t.rlike(LONG_PATTERN), t.try_cast("bigint"))


def strict_double(text: Column | str) -> Column:
    """A plain decimal number; NULL otherwise."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
