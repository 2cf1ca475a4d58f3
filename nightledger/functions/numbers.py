"""Column expressions for numbers, percentages and night counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    length,
    lit,
    regexp_replace,
    replace,
    transform,
    try_divide,
    when,
)

from nightledger.functions.text import (
    WHITESPACE_PATTERN,
    ColumnOrName,
    as_column,
    extract_first_match,
    reusable,
)

_NUMERIC_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def clean_numeric_string(cell: ColumnOrName) -> Column:
    """Remove commas and surrounding whitespace, returning null if the result is not numeric.

    Unlike Spark's casts, this rejects strings such as ``NaN``, ``Infinity`` and ``5d``.
    """
    return extract_first_match(
        replace(cell, lit(",")),
        rf"^{WHITESPACE_PATTERN}*+({_NUMERIC_PATTERN}){WHITESPACE_PATTERN}*+\z",
    )


def parse_number(cell: ColumnOrName) -> Column:
    """Parse a string such as ``1,250.5`` or ``1e3`` as a double. Never returns NaN."""
    return clean_numeric_string(cell).cast("double")


@reusable
def parse_whole_number(cell: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse a string like ``2,076`` or ``4.0`` as an integer; null if fractional or out of range."""

    def to_integer(text: Column) -> Column:
        significant_digits = length(
            btrim(regexp_replace(text, r"[eE].*|\D", ""), lit("0"))
        )
        # Within these bounds the decimal cast is lossless, so the fractional part is exact.
        fits_decimal = (significant_digits <= 19) & F.abs(text.cast("double")).between(
            1, 1e19
        )
        value = text.try_cast("decimal(38,18)")
        return (
            when(significant_digits == 0, 0)
            .when(fits_decimal & (value % 1 == 0), value)
            .try_cast(data_type)
        )

    cell = as_column(cell)
    # Wrap the cleaned string in an array so it is evaluated once rather than at each reference.
    fallback = transform(array(clean_numeric_string(cell)), to_integer)[0]
    return when(cell.rlike(r"^\d{1,18}\z"), cell.try_cast(data_type)).otherwise(
        fallback
    )


@reusable
def parse_percent(cell: ColumnOrName, is_text: ColumnOrName) -> Column:
    """Parse a rate from a column containing either percentages or plain numbers.

    In a text column, ``85%`` and ``85`` both become 0.85. In a numeric column, ``85`` is unchanged.
    """
    cell = as_column(cell)
    is_text = as_column(is_text)
    number = parse_number(when(is_text, btrim(cell, lit("%"))).otherwise(cell))
    return number / when(is_text, 100).otherwise(1)


def available_ratio(available: ColumnOrName, total: ColumnOrName) -> Column:
    """Return the fraction of nights that are still available."""
    return try_divide(available, total)


def booked_nights(available: ColumnOrName, total: ColumnOrName) -> Column:
    """Return the number of unavailable nights, whether booked by a guest or blocked by the host."""
    return as_column(total) - as_column(available)
