"""Date and month expressions. A month is always represented by its first day."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    concat,
    date_from_unix_date,
    dayofweek,
    expr,
    floor,
    lit,
    sequence,
    substring,
    trunc,
    try_to_date,
    unix_seconds,
    when,
    year,
)

from nightledger.functions.text import ColumnOrName, as_column

YEAR = r"(?!0000)\d{4}"

_MONTH_NAMES = "january|february|march|april|may|june|july|august|september|october|november|december"
_SECONDS_PER_DAY = 86_400


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null if it is invalid."""
    text = as_column(text)
    return when(text.rlike(rf"^{YEAR}-\d\d-\d\d\z"), text.try_cast("date"))


def parse_long_date(text: ColumnOrName) -> Column:
    """Parse a date such as ``5 March, 2024``, returning null if it is invalid.

    The month must be a full English name and is matched case-insensitively.
    """
    text = as_column(text)
    is_well_formed = text.rlike(rf"(?i)^\d\d? (?:{_MONTH_NAMES}), {YEAR}\z")
    return when(is_well_formed, try_to_date(text, "d MMMM, yyyy"))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def is_weekend_night(date: ColumnOrName) -> Column:
    """Return whether the night starts on a Friday or Saturday."""
    return dayofweek(date) >= 6


def month_start(date: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def next_month(month: ColumnOrName) -> Column:
    """Return the following month."""
    return add_months(month, 1)


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the difference between two dates in calendar months, or 0 within the same month."""
    return (year(end) - year(start)) * 12 + F.month(end) - F.month(start)


def month_gap(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the months strictly between two months: 0 if consecutive and -1 if equal."""
    return calendar_months_between(start, end) - 1


def month_range(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return an array of months from ``start`` to ``end`` inclusive. Requires ``start <= end``."""
    return sequence(start, end, expr("INTERVAL 1 MONTH"))


def month_label(date: ColumnOrName) -> Column:
    """Format the unpadded month label used in vintage reports, such as ``2024-3``.

    These labels do not sort chronologically.
    """
    return concat(year(date).cast("string"), lit("-"), F.month(date).cast("string"))


def format_year_month(date: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM`` for use in file names, such as ``2024-03``."""
    return substring(as_column(date).cast("string"), 1, 7)
