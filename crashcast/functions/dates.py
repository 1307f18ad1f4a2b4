"""Date parsing and arithmetic as Spark column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feed timestamps: year-month-day 'T' hour:minute:second '.' fraction of one to
# six digits; month, day and the time fields may have one or two digits.
FEED_TIMESTAMP_PATTERN = (
    r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})T([01]?[0-9]|2[0-3]):([0-5]?[0-9]):[0-5]?[0-9]\.[0-9]{1,6}\z"
)

# Scoring requests: year-month-day with dashes, optionally followed by 'T' or a
# space and a time of day.
REQUEST_DATE_PATTERN = (
    r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"
    r"([T ]([01]?[0-9]|2[0-3]):[0-5]?[0-9](:[0-5]?[0-9](\.[0-9]+)?)?)?\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _valid_ymd(text: Column, pattern: str) -> Column:
    """The date named by the first three groups of ``pattern``, NULL if it is not a real date."""
    ymd = F.concat_ws(
        "-",
        F.regexp_extract(text, pattern, 1),
        F.regexp_extract(text, pattern, 2),
        F.regexp_extract(text, pattern, 3),
    )
    return F.when(text.rlike(pattern), F.try_to_date(ymd, "yyyy-M-d"))


def feed_date(text: Column | str) -> Column:
    """Date part of a feed timestamp such as ``2025-01-01T00:00:00.000``.

    Text without the time and fraction, or naming a day that does not exist,
    gives NULL; NULL stays NULL.
    """
    return _valid_ymd(_col(text), FEED_TIMESTAMP_PATTERN)


def request_date(text: Column | str) -> Column:
    """Date asked for by a scoring request, surrounding blanks ignored; NULL when unreadable."""
    return _valid_ymd(F.trim(_col(text)), REQUEST_DATE_PATTERN)


def parse_day(text: Column | str) -> Column:
    """A ``YYYY-MM-DD`` day (one- or two-digit month and day); NULL when invalid."""
    t = _col(text)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"), F.try_to_date(t, "yyyy-M-d"))


def format_day(day: Column | str) -> Column:
    """Prints a date as ``YYYY-MM-DD``."""
    return F.date_format(_col(day), "yyyy-MM-dd")


def shift_days(day: Column | str, n: int) -> Column:
    """Offsets a date by ``n`` whole days (negative goes back)."""
    return F.date_add(_col(day), n)


def to_day(ts: Column | str) -> Column:
    """Timestamp to its calendar date."""
    return _col(ts).cast("date")


def to_midnight(day: Column | str) -> Column:
    """Date to a zoneless timestamp at midnight."""
    return _col(day).cast("timestamp_ntz")


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def as_date(value: dt.date | str) -> dt.date:
    """Validates a ``YYYY-MM-DD`` argument on the driver."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    try:
        return dt.datetime.strptime(value, "%Y-%m-%d").date()
    except ValueError as exc:
        raise ValueError(f"expected a day as YYYY-MM-DD, got {value!r}") from exc


def check_range(start: dt.date | str, end: dt.date | str) -> tuple[dt.date, dt.date]:
    """Validates an inclusive range; a start after the end is an error."""
    s, e = as_date(start), as_date(end)
    if s > e:
        raise ValueError(f"start {s} falls after end {e}")
    return s, e
