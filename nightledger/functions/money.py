"""Price expressions. Prices are stored as integer cents so that comparisons are exact."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    lit,
    regexp_replace,
    replace,
    rint,
    shiftright,
    substr,
    when,
)

from nightledger.functions.numbers import clean_numeric_string
from nightledger.functions.text import (
    WHITESPACE_PATTERN,
    ColumnOrName,
    as_column,
    reusable,
)

MONEY_TYPE = "decimal(18,2)"

_LOW_BITS = 30


def parse_price(price: ColumnOrName) -> Column:
    """Parse a price such as ``$1,250.00`` as a decimal, rounding half cents away from zero.

    Returns null if the text is not numeric after removing leading dollar signs (``-$5``, ``€5``)
    or needs more than 16 digits before the decimal point.
    """
    is_standard, numeric_str = _parse_standard_price(price)
    return when(is_standard, numeric_str.cast(MONEY_TYPE)).otherwise(
        _parse_general_amount(price)
    )


@reusable
def price_cents(price: ColumnOrName) -> Column:
    """Parse a price as integer cents, using the same rules as :func:`parse_price`."""
    is_standard, numeric_str = _parse_standard_price(price)
    return when(
        is_standard, rint(numeric_str.cast("double") * 100).cast("bigint")
    ).otherwise((_parse_general_amount(price) * 100).cast("bigint"))


def cents_to_double(cents: ColumnOrName) -> Column:
    """Convert cents to a floating-point amount."""
    return as_column(cents).cast("double") / 100


def cents_to_decimal(cents: ColumnOrName) -> Column:
    """Convert cents to an exact decimal amount."""
    return (as_column(cents).cast("decimal(18,0)") * expr("0.01BD")).cast(MONEY_TYPE)


def exact_sum(cents: Column, weight: Column) -> Column:
    """Return an aggregate expression for the weighted sum of prices as a decimal."""
    high, low = (
        F.sum(part * weight).cast("decimal(20,0)")
        for part in _split_high_low_bits(cents)
    )
    return high * 2**_LOW_BITS + low


def _split_high_low_bits(cents: Column) -> tuple[Column, Column]:
    """Split a price into its high and low bits.

    Summing them separately allows fast 64-bit sums without overflow, even for extreme prices.
    """
    low = cents % 2**_LOW_BITS
    return shiftright(cents - low, _LOW_BITS), low


def _parse_standard_price(price: ColumnOrName) -> tuple[Column, Column]:
    """Return whether a price qualifies for the fast path, along with its numeric string.

    The fast path covers prices in the standard format that fit in a double without losing cents.
    """
    is_standard = as_column(price).rlike(r"^\$[\d,]{1,12}\.\d\d\z")
    return is_standard, replace(substr(price, lit(2)), lit(","))


def _parse_general_amount(price: ColumnOrName) -> Column:
    text = clean_numeric_string(
        regexp_replace(price, rf"^{WHITESPACE_PATTERN}*+\$*+", "")
    )
    # Cast to double first to filter extreme exponents, which a decimal cast expands digit by digit.
    magnitude = F.abs(text.cast("double"))
    return when(magnitude < 0.001, lit(0).cast(MONEY_TYPE)).when(
        magnitude < 1e17, text.try_cast(MONEY_TYPE)
    )
