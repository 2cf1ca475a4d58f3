"""Normalize listing rates and apply the quality filter."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit

from nightledger.functions.numbers import clean_numeric_string, parse_percent
from nightledger.functions.text import has_value
from nightledger.operators.scaling import lookup_join
from nightledger.schemas import LISTING_KEYS, SNAPSHOT_KEYS

# A listing qualifies when its response rate and its rating are both at least this value.
QUALITY_THRESHOLD = 0.85

# Maps each raw rate column to the column that holds its parsed numeric value.
RATE_VALUE_COLUMNS = {
    "host_response_rate": "response_value",
    "review_scores_rating": "rating_value",
}


def with_rate_values(listings: DataFrame) -> DataFrame:
    """Add ``response_value`` and ``rating_value``, parsed from the raw rate columns.

    Publishers switch between percentages and plain scores, so the format is inferred per snapshot
    and column: if any value is not a plain number, all values are parsed as percentages.
    """
    flag_cols = {raw_col: f"_{raw_col}_is_text" for raw_col in RATE_VALUE_COLUMNS}
    format_flags = listings.groupBy(*SNAPSHOT_KEYS).agg(
        *(
            bool_or(has_value(raw_col) & clean_numeric_string(raw_col).isNull()).alias(
                flag_cols[raw_col]
            )
            for raw_col in flag_cols
        )
    )
    parsed_rates = {
        value_col: parse_percent(raw_col, flag_cols[raw_col])
        for raw_col, value_col in RATE_VALUE_COLUMNS.items()
    }
    return (
        lookup_join(listings, format_flags, SNAPSHOT_KEYS)
        .withColumns(parsed_rates)
        .drop(*flag_cols.values())
    )


def normalize_listings(listings: DataFrame) -> DataFrame:
    """Return all listing rows with ``id`` renamed to ``listing_id`` and both rates parsed as numbers."""
    return with_rate_values(listings).select(
        *SNAPSHOT_KEYS,
        col("id").alias("listing_id"),
        "accommodates",
        *(
            col(value_col).alias(raw_col)
            for raw_col, value_col in RATE_VALUE_COLUMNS.items()
        ),
    )


def passes_quality_filter(threshold: float | Column = QUALITY_THRESHOLD) -> Column:
    """Return whether a normalized listing row passes the quality filter. A null rate fails."""
    response_rate, rating = map(col, RATE_VALUE_COLUMNS)
    return coalesce((response_rate >= threshold) & (rating >= threshold), lit(False))


def filter_quality_listings(
    listings: DataFrame, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return normalized listing rows whose response rate and rating are both at least ``threshold``.

    Plain scores are not rescaled, so nearly every rating on a 5 or 100 point scale passes.
    """
    return normalize_listings(listings).where(passes_quality_filter(threshold))


def listing_weights(
    listings: DataFrame, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Aggregate each listing's qualifying rows into a row count (``copies``) and total ``capacity``."""
    return (
        filter_quality_listings(listings, threshold)
        .groupBy(*LISTING_KEYS)
        .agg(count("*").alias("copies"), F.sum("accommodates").alias("capacity"))
    )


def listing_states(
    listings: DataFrame, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return each listing's maximum capacity and whether any row ``qualified``, excluding null IDs."""
    return (
        normalize_listings(listings)
        .where(col("listing_id").isNotNull())
        .groupBy(*LISTING_KEYS)
        .agg(
            F.max("accommodates").alias("accommodates"),
            bool_or(passes_quality_filter(threshold)).alias("qualified"),
        )
    )
