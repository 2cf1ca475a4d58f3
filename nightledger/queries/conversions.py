"""Reports that apply each conversion to archived values, to audit the rules on real input.

Repeated raw values are listed once, with their count in ``occurrences``.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, inline, lit, year

from nightledger.functions import dates, markup, money, numbers, paths
from nightledger.operators.catalog import (
    extract_city_tables,
    extract_dated_rows,
    parse_catalog_bodies,
)
from nightledger.operators.fetching import reconcile_manifest, with_manifest_destination
from nightledger.operators.listings import with_rate_values
from nightledger.operators.snapshots import snapshot_sequence
from nightledger.operators.validation import calendar_profile
from nightledger.queries.archive import CUTOFF, Archive
from nightledger.schemas import SNAPSHOT_KEYS


def parse_price(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each distinct price string in the calendar."""
    prices = _count_occurrences(Archive(spark, folder).calendar, "price")
    return prices.withColumn("amount", money.parse_price("price"))


def parse_percent(spark: SparkSession, folder: str) -> DataFrame:
    """List the parsed values of each response rate string, which can vary by snapshot."""
    rates = with_rate_values(Archive(spark, folder).listings)
    return _count_occurrences(rates, "host_response_rate", "response_value")


def parse_number(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each distinct rating string as a number, where valid."""
    ratings = _count_occurrences(
        Archive(spark, folder).listings, "review_scores_rating"
    )
    return ratings.withColumn("number", numbers.parse_number("review_scores_rating"))


def available_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fraction of calendar rows that are available in each snapshot."""
    ratio = numbers.available_ratio("available", "total").alias("available_ratio")
    return calendar_profile(Archive(spark, folder).calendar).select(
        *SNAPSHOT_KEYS, ratio
    )


def booked_nights(spark: SparkSession, folder: str) -> DataFrame:
    """Count the unavailable calendar rows in each snapshot."""
    booked = numbers.booked_nights("available", "total").alias("booked")
    return calendar_profile(Archive(spark, folder).calendar).select(
        *SNAPSHOT_KEYS, booked
    )


def parse_iso_date(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each distinct ISO date string in the stored catalogs."""
    catalogs = parse_catalog_bodies(Archive(spark, folder).table("city_catalogs"))
    raw_dates = _count_occurrences(
        catalogs.select(explode("entries.date").alias("date_text")), "date_text"
    )
    return raw_dates.withColumn("date", dates.parse_iso_date("date_text"))


def parse_long_date(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each distinct long-form date string in the crawled pages."""
    raw_dates = _count_occurrences(
        extract_dated_rows(extract_city_tables(Archive(spark, folder).pages)),
        "date_text",
    )
    return raw_dates.withColumn("date", dates.parse_long_date("date_text"))


def month_label(spark: SparkSession, folder: str) -> DataFrame:
    """Format each stay date's month as a report label."""
    stay_dates = _count_occurrences(Archive(spark, folder).calendar, "date")
    return stay_dates.withColumn("label", dates.month_label("date"))


def next_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the month each city's next calendar is due, with year, month and label columns."""
    latest = (
        Archive(spark, folder)
        .calendar.groupBy("city")
        .agg(F.max("snapshot").alias("latest"))
    )
    due = dates.next_month("latest")
    date_parts = {
        "year": year(due),
        "month": F.month(due),
        "label": dates.month_label(due),
    }
    return latest.withColumns({"due": due, **date_parts})


def month_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the months skipped between each city's consecutive calendar snapshots."""
    gap = dates.month_gap("previous_snapshot", "snapshot").alias("skipped_months")
    return snapshot_sequence(Archive(spark, folder).calendar).select(
        *SNAPSHOT_KEYS, gap
    )


def snapshot_name(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the source file stem of each loaded calendar snapshot."""
    name = paths.format_snapshot_name(
        year("snapshot"), F.month("snapshot"), lit("calendar")
    )
    return _count_occurrences(
        Archive(spark, folder).calendar, *SNAPSHOT_KEYS
    ).withColumn("name", name)


def parse_snapshot_name(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the snapshot month and kind from each landed file's name."""
    parsed_name = paths.parse_snapshot_name(paths.file_name("path")).alias("name")
    return (
        Archive(spark, folder)
        .landed.select("path", parsed_name)
        .select("path", "name.*")
    )


def link_month(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the month from each manifest link."""
    month = paths.link_month("link").alias("month")
    return Archive(spark, folder).manifest.select("line_id", "link", month)


def catalog_destination(spark: SparkSession, folder: str) -> DataFrame:
    """Count catalog entries per download destination."""
    return _count_occurrences(Archive(spark, folder).catalog, "city", "destination")


def manifest_destination(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the download destination of each manifest line."""
    lines = with_manifest_destination(Archive(spark, folder).manifest)
    return lines.select("line_id", "destination")


def fetch_status(
    spark: SparkSession, folder: str, run_started: datetime.datetime = CUTOFF
) -> DataFrame:
    """Count manifest lines by region and fetch status."""
    archive = Archive(spark, folder)
    reconciled = reconcile_manifest(archive.manifest, archive.landed, run_started)
    return _count_occurrences(reconciled, "region", "result")


def table_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the date string, link and file name from every city table body row, dated or not."""
    tables = extract_city_tables(Archive(spark, folder).pages)
    return tables.select(
        "page_id", "table_no", "city", inline(markup.table_cells("markup"))
    )


def _count_occurrences(df: DataFrame, *columns: str) -> DataFrame:
    return df.groupBy(*columns).agg(count("*").alias("occurrences"))
