"""Reports that fit models and return their estimates."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from nightledger.models import clusters, price_levels
from nightledger.models.blocks import corrected_bookings
from nightledger.models.listing_price import predict_latest_prices
from nightledger.models.occupancy_forecast import forecast_occupancy
from nightledger.models.price_response import estimate_price_response
from nightledger.operators import pricing
from nightledger.plans.market import score_open_nights
from nightledger.queries.archive import CUTOFF, Archive
from nightledger.sources.tables import read_input_table
from nightledger.storage import new_scratch_folder

TRAIN_BEFORE = CUTOFF.date()


def price_capacity_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Regress asking price on guest capacity for each snapshot."""
    archive = Archive(spark, folder)
    return pricing.fit_price_to_capacity(archive.listings, archive.calendar)


def mix_adjusted_price_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate price levels by city and stay month, adjusted for the mix of available listings."""
    return price_levels.mix_adjusted_price_levels(Archive(spark, folder).calendar)


def listing_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return the asking and predicted price of each listing in its city's latest snapshot."""
    archive = Archive(spark, folder)
    return predict_latest_prices(archive.listings, archive.calendar)


def booking_probability_model(
    spark: SparkSession, folder: str, train_before: datetime.date = TRAIN_BEFORE
) -> DataFrame:
    """Predict the probability that each available night is booked by the next snapshot."""
    model_dir = new_scratch_folder(spark, "booking_models")
    return score_open_nights(Archive(spark, folder).calendar, train_before, model_dir)


def occupancy_forecast(
    spark: SparkSession, folder: str, train_before: datetime.date = TRAIN_BEFORE
) -> DataFrame:
    """Return the forecast and actual occupancy rate for each stay month in the next snapshot."""
    return forecast_occupancy(Archive(spark, folder).calendar, train_before)


def availability_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group listings into five clusters by availability pattern."""
    return clusters.availability_clusters(Archive(spark, folder).calendar)


def separate_blocks_from_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly booked night counts, corrected for host-blocked nights."""
    archive = Archive(spark, folder)
    return corrected_bookings(archive.listings, archive.calendar)


def price_response_estimate(
    spark: SparkSession, folder: str, calendar: str = "calendar_nights"
) -> DataFrame:
    """Estimate the effect of price changes between snapshots on subsequent bookings, per city.

    ``calendar`` can name an alternative calendar table, such as one for closely tracked cities.
    """
    archive = Archive(spark, folder)
    calendar_df = read_input_table(spark, archive.path(calendar), "calendar_nights")
    return estimate_price_response(archive.listings, calendar_df)
