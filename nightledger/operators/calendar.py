"""Calendar transformations: availability filters, price parsing and joins to listings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from nightledger.functions.money import cents_to_double, parse_price, price_cents
from nightledger.operators.listings import QUALITY_THRESHOLD, filter_quality_listings
from nightledger.operators.scaling import prevent_inlining, lookup_join
from nightledger.schemas import LISTING_KEYS


def is_open() -> Column:
    """Return whether a night is available. Any flag but ``t``, including null, means booked."""
    return col("available").eqNullSafe("t")


def asking_price_cents() -> Column:
    """Return the price in cents for an available night, or null for a booked night."""
    return when(is_open(), price_cents("price"))


def filter_available_nights(calendar: DataFrame) -> DataFrame:
    """Return rows marked as available."""
    return calendar.where(is_open())


def filter_dated_rows(calendar: DataFrame) -> DataFrame:
    """Return rows with a non-null stay date."""
    return calendar.where(col("date").isNotNull())


def filter_identified_rows(calendar: DataFrame) -> DataFrame:
    """Return rows with a non-null listing ID and stay date."""
    return filter_dated_rows(calendar).where(col("listing_id").isNotNull())


def filter_priced_offers(calendar: DataFrame) -> DataFrame:
    """Return available rows with a parseable price, adding that price as ``cents``."""
    cents = prevent_inlining(price_cents("price"))
    return (
        filter_available_nights(calendar)
        .withColumn("cents", cents)
        .where(col("cents").isNotNull())
    )


def clean_calendar(calendar: DataFrame) -> DataFrame:
    """Convert the availability flag to the boolean ``is_available`` and the price to a decimal."""
    return calendar.select(
        *LISTING_KEYS,
        "date",
        is_open().alias("is_available"),
        parse_price("price").alias("price"),
    )


def join_qualifying_listings(
    calendar: DataFrame, listings: DataFrame, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Left join the calendar to qualifying listings, adding ``accommodates`` (one row per match).

    The quality filter drops no nights: unmatched rows are kept once, with ``qualified`` set to
    false. The join is null-safe on ``listing_id``.
    """
    qualifying_listings = filter_quality_listings(listings, threshold).select(
        *LISTING_KEYS, lit(True).alias("qualified"), "accommodates"
    )
    joined_df = lookup_join(
        calendar, qualifying_listings, LISTING_KEYS, nulls_match=["listing_id"]
    )
    return joined_df.withColumn("qualified", col("qualified").isNotNull())


def attach_listings(
    calendar: DataFrame, listings: DataFrame, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the result of :func:`join_qualifying_listings` with the price parsed as a double."""
    return join_qualifying_listings(calendar, listings, threshold).select(
        *LISTING_KEYS,
        "date",
        "available",
        cents_to_double(price_cents("price")).alias("price"),
        "qualified",
        "accommodates",
    )


def with_weights(calendar: DataFrame, weights: DataFrame) -> DataFrame:
    """Add each listing's ``copies`` and ``capacity``, defaulting to 1 and 0 for unmatched rows.

    Aggregates using these weights equal those over :func:`join_qualifying_listings`, but avoid
    join fan-out when an ID is duplicated in both tables.
    """
    weighted_df = lookup_join(
        calendar, weights, LISTING_KEYS, nulls_match=["listing_id"]
    )
    return weighted_df.fillna({"copies": 1, "capacity": 0})
