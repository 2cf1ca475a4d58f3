"""Daily summaries, the day history, and their intermediate datasets."""

import datetime
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from nightledger.functions.paths import extract_city_folder, file_name, name_to_city
from nightledger.operators import history, snapshots, summary
from nightledger.plans import summaries as jobs
from nightledger.queries.archive import CUTOFF, Archive
from nightledger.schemas import DAY_KEYS
from nightledger.sinks import results as result_sinks
from nightledger.sinks.files import restore_files
from nightledger.sources import results as result_sources
from nightledger.sources.downloads import DownloadFolder
from nightledger.sources.folders import landed_files
from nightledger.storage import new_scratch_folder

PRICE_DISTRIBUTION = {
    "nights": "count",
    "distinct_prices": "distinct",
    "sum_price": "sum",
    "median_price": "median",
    "p90_price": "p90",
}


def daily_summary(
    spark: SparkSession,
    folder: str,
    city: str = "port-velmorra",
    year: int = 2024,
    month: int = 3,
) -> DataFrame:
    """Summarize availability, bookings and above-mean prices per stay date for one snapshot."""
    results_dir = new_scratch_folder(spark, "results")
    return jobs.summarize_month(
        Archive(spark, folder).snapshots, results_dir, city, year, month
    )


def all_summaries(
    spark: SparkSession, folder: str, city: str | None = None
) -> DataFrame:
    """Compute the daily summary of every snapshot and write one CSV file per snapshot."""
    results_dir = new_scratch_folder(spark, "results")
    return jobs.summarize_all_months(
        Archive(spark, folder).snapshots, results_dir, city
    )


def summaries_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily summaries from a download folder of raw gzipped CSV files."""
    downloads = Archive(spark, folder).restore_downloads()
    return jobs.summarize_all_months(downloads, new_scratch_folder(spark, "results"))


def day_history(
    spark: SparkSession,
    folder: str,
    month: int = 12,
    day: int = 31,
    city: str | None = None,
) -> DataFrame:
    """Return one day of the year across all snapshots, using freshly computed summaries."""
    results_dir = new_scratch_folder(spark, "results")
    return jobs.build_day_history(
        Archive(spark, folder).snapshots, results_dir, month, day, city
    )


def day_history_from_store(
    spark: SparkSession, folder: str, month: int = 2, day: int = 29
) -> DataFrame:
    """Store the summaries, then load the history of one day of the year from them."""
    results_dir = new_scratch_folder(spark, "results")
    jobs.store_summaries(Archive(spark, folder).snapshots, results_dir)
    return jobs.load_day_history(spark, results_dir, month, day)


def day_history_from_files(
    spark: SparkSession,
    folder: str,
    month: int = 6,
    day: int = 1,
    city: str | None = None,
    first_run: datetime.datetime = CUTOFF,
) -> DataFrame:
    """Return one day's history, reusing the first run's summaries and building missing ones."""
    files = Archive(spark, folder).table("snapshot_files")
    in_first_run = snapshots.landed_before(first_run)
    downloads_dir = new_scratch_folder(spark, "downloads")
    results_dir = new_scratch_folder(spark, "results")
    restore_files(files.where(in_first_run), downloads_dir)
    jobs.store_summaries(DownloadFolder(spark, downloads_dir, city), results_dir)
    restore_files(files.where(~in_first_run), downloads_dir)
    return jobs.load_or_build_day_history(
        DownloadFolder(spark, downloads_dir), results_dir, month, day, city
    )


def load_or_build_summaries(
    spark: SparkSession, folder: str, first_run: datetime.datetime = CUTOFF
) -> DataFrame:
    """Return the stored summaries after two runs, where the second reuses the first's output."""
    tables = Archive(spark, folder).snapshots
    results_dir = new_scratch_folder(spark, "results")
    jobs.build_missing_summaries(
        tables.where(snapshots.landed_before(first_run)), results_dir
    )
    return jobs.load_or_build_summaries(tables, results_dir)


def refresh_changed_summaries(
    spark: SparkSession, folder: str, first_run: datetime.datetime = CUTOFF
) -> DataFrame:
    """Return the summaries after two refreshes; the second recomputes snapshots with new rows."""
    tables = Archive(spark, folder).snapshots
    results_dir = new_scratch_folder(spark, "results")
    jobs.refresh_changed_summaries(tables, results_dir, until=first_run)
    return jobs.refresh_changed_summaries(tables, results_dir)


def availability_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count available, total and booked nights for each stay date with availability."""
    archive = Archive(spark, folder)
    return summary.availability_counts(archive.listings, archive.calendar)


def availability_with_sold_out(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily counts, including the sold-out dates that the summary excludes."""
    archive = Archive(spark, folder)
    counts = summary.availability_counts(
        archive.listings, archive.calendar, keep_sold_out=True
    )
    return counts.withColumn("sold_out", col("available") == 0)


def total_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Count raw calendar rows per stay date."""
    return summary.total_by_date(Archive(spark, folder).calendar)


def available_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Count raw calendar rows marked as available per stay date."""
    return summary.available_by_date(Archive(spark, folder).calendar)


def price_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute price statistics and guest capacity per date over all available nights."""
    archive = Archive(spark, folder)
    return summary.price_stats(archive.listings, archive.calendar)


def above_mean_price_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute price statistics and guest capacity for nights priced at or above the daily mean."""
    archive = Archive(spark, folder)
    return summary.above_mean_price_stats(archive.listings, archive.calendar)


def custom_price_stats(
    spark: SparkSession,
    folder: str,
    aggregates: Mapping[str, str | Column] = PRICE_DISTRIBUTION,
) -> DataFrame:
    """Compute daily price statistics using the given aggregates."""
    archive = Archive(spark, folder)
    return summary.custom_price_stats(archive.listings, archive.calendar, aggregates)


def attach_price_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Join the daily counts with the price statistics of all available nights."""
    counts = availability_counts(spark, folder)
    return summary.attach_price_stats(counts, price_stats(spark, folder))


def attach_daily_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Add the daily mean price to each available night that has a price."""
    archive = Archive(spark, folder)
    return summary.attach_daily_mean(archive.listings, archive.calendar)


def above_mean_nights(spark: SparkSession, folder: str) -> DataFrame:
    """Return nights priced at or above the daily mean, which feed the published price statistics."""
    archive = Archive(spark, folder)
    return summary.above_mean_nights(archive.listings, archive.calendar)


def with_file_date(spark: SparkSession, folder: str) -> DataFrame:
    """Add each snapshot's earliest date to the daily counts."""
    return history.with_file_date(availability_counts(spark, folder))


def on_month_day(
    spark: SparkSession, folder: str, month: int = 12, day: int = 31
) -> DataFrame:
    """Return the calendar rows matching a month and day across all snapshots."""
    filtered_df = history.filter_by_month_day(
        Archive(spark, folder).calendar, month, day
    )
    return filtered_df.select(*DAY_KEYS, "listing_id", "available", "price")


def chronological(spark: SparkSession, folder: str) -> DataFrame:
    """Sort the daily counts chronologically for display."""
    return snapshots.chronological(availability_counts(spark, folder))


def write_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Export all summaries, and list each city's files."""
    return landed_files(spark, _export_summaries(spark, folder)).select(
        name_to_city(extract_city_folder("path")).alias("city"),
        file_name("path").alias("file_name"),
    )


def scan_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Export all summaries, and read them back from their files."""
    return result_sources.scan_summaries(spark, _export_summaries(spark, folder))


def _export_summaries(spark: SparkSession, folder: str) -> str:
    archive = Archive(spark, folder)
    results_dir = new_scratch_folder(spark, "results")
    result_sinks.write_summaries(
        summary.daily_summary(archive.listings, archive.calendar), results_dir
    )
    return results_dir
