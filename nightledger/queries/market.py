"""Reports on demand, pricing and supply metrics."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from nightledger.operators import (
    duplicates,
    estimates,
    nights,
    occupancy,
    pricing,
    supply,
)
from nightledger.operators.snapshots import landed_before
from nightledger.plans import market as jobs
from nightledger.queries.archive import CUTOFF, Archive
from nightledger.storage import new_scratch_folder


def booking_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each city's occupancy rate by lead time in weeks from the snapshot."""
    return occupancy.booking_curve(Archive(spark, folder).calendar)


def rolling_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily occupancy rate over trailing 7-day and 28-day windows."""
    return occupancy.rolling_occupancy(Archive(spark, folder).calendar)


def demand_spikes(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """Find each snapshot's stay dates with occupancy furthest above baseline."""
    return occupancy.find_demand_spikes(Archive(spark, folder).calendar, top)


def occupancy_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up occupancy by month, year, city and market."""
    return occupancy.occupancy_rollup(Archive(spark, folder).calendar)


def weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the occupancy rate and typical price by month of year and weekday."""
    return occupancy.weekday_profile(Archive(spark, folder).calendar)


def occupancy_without_dormant(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the monthly occupancy rate with and without dormant (fully unavailable) listings."""
    return occupancy.occupancy_without_dormant(Archive(spark, folder).calendar)


def minimum_stay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate supply and bookings by minimum stay requirement."""
    return occupancy.minimum_stay_profile(Archive(spark, folder).calendar)


def night_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Detect new bookings and cancellations between consecutive snapshots."""
    return nights.night_transitions(Archive(spark, folder).calendar)


def booking_rates_by_lead(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly booking and cancellation rates by lead time in months."""
    return nights.booking_rates_by_lead(night_transitions(spark, folder))


def booked_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find each listing's runs of consecutive booked nights."""
    return nights.find_booked_runs(Archive(spark, folder).calendar)


def estimated_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each listing's monthly revenue from nights that changed from available to booked."""
    return nights.estimate_revenue(Archive(spark, folder).calendar)


def latest_night_state(
    spark: SparkSession, folder: str, first_run: datetime.datetime = CUTOFF
) -> DataFrame:
    """Build the current calendar from rows landed before ``first_run``, then upsert the rest."""
    calendar = Archive(spark, folder).calendar
    table_path = new_scratch_folder(spark, "current_calendar")
    jobs.update_current_calendar(calendar.where(landed_before(first_run)), table_path)
    return jobs.update_current_calendar(
        calendar.where(~landed_before(first_run)), table_path
    )


def price_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Report each listing's price changes for the same nights between consecutive snapshots."""
    return pricing.price_revisions(Archive(spark, folder).calendar)


def matched_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a like-for-like asking price index per city."""
    return pricing.matched_price_index(Archive(spark, folder).calendar)


def discount_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the frequency and depth of list price discounts by lead time in months."""
    return pricing.discount_depth(Archive(spark, folder).calendar)


def price_outliers(spark: SparkSession, folder: str, factor: float = 5.0) -> DataFrame:
    """Find asking prices that are outliers relative to the listing's typical price."""
    return pricing.find_price_outliers(Archive(spark, folder).calendar, factor)


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate lower, median and upper asking price quantiles by city and stay month."""
    return estimates.approx_price_quantiles(Archive(spark, folder).calendar)


def frequent_price_points(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent asking prices in each city."""
    return estimates.frequent_price_points(Archive(spark, folder).calendar)


def quality_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compare qualifying listings and their capacity across quality thresholds."""
    archive = Archive(spark, folder)
    return supply.quality_threshold_sweep(archive.listings, archive.calendar)


def quality_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare bookings and prices by the listing's quality filter result: pass, fail or unknown."""
    archive = Archive(spark, folder)
    return supply.quality_comparison(archive.listings, archive.calendar)


def segment_summary(
    spark: SparkSession,
    folder: str,
    fields: Sequence[str] = ("neighbourhood", "room_type"),
) -> DataFrame:
    """Aggregate monthly availability and prices by the given listing fields."""
    archive = Archive(spark, folder)
    return supply.segment_summary(archive.listings, archive.calendar, fields)


def listing_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Count new, retained, reactivated and churned listings per snapshot."""
    return supply.listing_churn(Archive(spark, folder).listings)


def listing_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how long new listings remain on the market in each city."""
    return supply.listing_survival(Archive(spark, folder).listings)


def host_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of supply managed by multi-listing hosts."""
    return supply.host_concentration(Archive(spark, folder).listings)


def listing_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build each listing's history as periods of unchanged capacity and quality."""
    output_dir = new_scratch_folder(spark, "listing_history")
    return jobs.build_listing_history(Archive(spark, folder).listings, output_dir)


def approx_active_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct count of available listings by stay month, per city and market-wide."""
    digest_dir = new_scratch_folder(spark, "listing_digests")
    return jobs.count_active_listings(Archive(spark, folder).calendar, digest_dir)


def sample_listing_panel(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Draw a reproducible, weighted 10% sample of each city's listings."""
    output_dir = new_scratch_folder(spark, "listing_panel")
    return jobs.sample_listing_panel(
        Archive(spark, folder).calendar, output_dir, seed=seed
    )


def similar_calendars(
    spark: SparkSession, folder: str, min_similarity: float = 0.8
) -> DataFrame:
    """Find pairs of listings whose availability changes on nearly the same dates."""
    return duplicates.find_similar_calendars(
        Archive(spark, folder).calendar, min_similarity
    )


def mirrored_listing_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group duplicate listings of the same property across all snapshots."""
    return duplicates.group_duplicate_listings(Archive(spark, folder).calendar)
