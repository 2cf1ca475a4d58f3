"""Booking vintages: booked nights per stay month as of each snapshot."""

from pyspark.sql import DataFrame, SparkSession

from nightledger.operators import vintages
from nightledger.operators.vintages import HORIZON_MONTHS
from nightledger.plans.summaries import publish_vintage_reports
from nightledger.queries.archive import Archive
from nightledger.queries.summaries import availability_counts
from nightledger.sinks import results as result_sinks
from nightledger.sources.results import scan_vintage_reports
from nightledger.storage import new_scratch_folder


def monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum available, booked and total nights for every month in each snapshot's date range."""
    return vintages.monthly_totals(availability_counts(spark, folder))


def fill_stay_months(spark: SparkSession, folder: str) -> DataFrame:
    """Return booked nights per stay month, zero-filling months with no availability."""
    monthly = vintages.sum_by_month(availability_counts(spark, folder))
    return vintages.fill_stay_months(monthly.drop("days", "available", "total"))


def with_vintage(spark: SparkSession, folder: str) -> DataFrame:
    """Label the monthly totals with their snapshot's vintage."""
    return vintages.with_vintage(monthly_totals(spark, folder))


def limit_horizon(
    spark: SparkSession, folder: str, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Filter the monthly totals to each vintage's horizon."""
    return vintages.limit_horizon(with_vintage(spark, folder), horizon)


def booking_vintages(
    spark: SparkSession, folder: str, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Return booked nights per snapshot and stay month in long format."""
    return vintages.booking_vintages(availability_counts(spark, folder), horizon)


def vintage_matrix(
    spark: SparkSession, folder: str, city: str | None = None
) -> DataFrame:
    """Write each city's vintage report as CSV and return the matrix cells."""
    results_dir = new_scratch_folder(spark, "results")
    return publish_vintage_reports(Archive(spark, folder).snapshots, results_dir, city)


def vintage_report_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Build vintage reports from a download folder of raw files and return their lines."""
    results_dir = new_scratch_folder(spark, "results")
    publish_vintage_reports(Archive(spark, folder).restore_downloads(), results_dir)
    return scan_vintage_reports(spark, results_dir)


def write_vintages(spark: SparkSession, folder: str) -> DataFrame:
    """Write vintage reports from the tables without storing summaries, and return their lines."""
    results_dir = new_scratch_folder(spark, "results")
    result_sinks.write_vintages(
        vintages.build_matrix_rows(booking_vintages(spark, folder)), results_dir
    )
    return scan_vintage_reports(spark, results_dir)


def align_vintages(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot all cities' vintages into one wide table with a column per vintage."""
    return vintages.align_vintages(booking_vintages(spark, folder))


def fill_vintages(spark: SparkSession, folder: str) -> DataFrame:
    """Return a contiguous series of vintages per city, flagging the missing ones."""
    archive = Archive(spark, folder)
    return vintages.fill_vintages(
        vintages.snapshot_vintages(archive.listings, archive.calendar)
    )


def vintage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in each city's vintages, and vintages shared by multiple snapshots."""
    archive = Archive(spark, folder)
    return vintages.vintage_gaps(
        vintages.snapshot_vintages(archive.listings, archive.calendar)
    )


def booking_pickup(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the change in booked nights since the previous snapshot covering the stay month."""
    return vintages.booking_pickup(booking_vintages(spark, folder))


def pace_vs_last_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compare booked nights year over year for the same month and lead time."""
    return vintages.pace_vs_last_year(booking_vintages(spark, folder))


def complete_vintage_triangle(spark: SparkSession, folder: str) -> DataFrame:
    """Project the latest vintage's booked nights to one month before each stay month."""
    return vintages.complete_vintage_triangle(booking_vintages(spark, folder))
