"""Inventory and audit the download folder using file names, sizes and headers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    count,
    datediff,
    expr,
    lag,
    lit,
    when,
)

from nightledger.functions.dates import utc_date
from nightledger.functions.paths import (
    extract_city_folder,
    file_name,
    is_snapshot_path,
    parse_snapshot_name,
)
from nightledger.operators.fetching import is_fetchable, with_manifest_destination
from nightledger.operators.quantiles import quantile, with_cumulative_counts
from nightledger.operators.snapshots import snapshot_presence
from nightledger.schemas import REQUIRED_FIELDS, SNAPSHOT_KEYS


def parse_snapshot_paths(files: DataFrame) -> DataFrame:
    """Filter to snapshot files and add the ``city``, ``snapshot`` and ``kind`` parsed from each path."""
    parsed_name = parse_snapshot_name(file_name("path"))
    return files.where(is_snapshot_path("path")).withColumns(
        {
            "city": extract_city_folder("path"),
            "snapshot": parsed_name["snapshot"],
            "kind": parsed_name["kind"],
        }
    )


def filter_listings_and_calendar_files(files: DataFrame) -> DataFrame:
    """Return only the listings and calendar files from :func:`parse_snapshot_paths`."""
    return parse_snapshot_paths(files).where(col("kind").isin(*REQUIRED_FIELDS))


def discover_snapshots(landed: DataFrame) -> DataFrame:
    """List the landed snapshots. A ``complete`` one has non-empty listings and calendar files."""
    is_listings = col("kind") == "listings"
    is_calendar = col("kind") == "calendar"
    is_non_empty = col("length") > 0
    return (
        parse_snapshot_paths(landed)
        .groupBy(*SNAPSHOT_KEYS)
        .agg(
            count("*").alias("files"),
            F.sum("length").alias("bytes"),
            bool_or(is_listings).alias("has_listings"),
            bool_or(is_calendar).alias("has_calendar"),
            (
                bool_or(is_listings & is_non_empty)
                & bool_or(is_calendar & is_non_empty)
            ).alias("complete"),
        )
    )


def snapshot_coverage(
    entries: DataFrame, landed: DataFrame, listings: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return each snapshot's ``published``, ``landed`` and ``loaded`` flags and its ``next_step``."""
    published_files = entries.where(is_fetchable()).select(
        col("destination").alias("path")
    )
    table_presence = snapshot_presence(in_listings=listings, in_calendar=calendar)
    stage_presence = snapshot_presence(
        published=_find_complete_snapshots(published_files),
        landed=_find_complete_snapshots(landed.where(col("length") > 0)),
        loaded=table_presence.where("in_listings AND in_calendar"),
    )
    next_step = (
        when(col("loaded"), "none").when(col("landed"), "load").otherwise("download")
    )
    return stage_presence.withColumn("next_step", next_step)


def audit_downloads(
    landed: DataFrame, entries: DataFrame, manifest: DataFrame
) -> DataFrame:
    """Find landed files that are empty (blocking a re-download) or not in any catalog or manifest."""
    expected_files = (
        entries.where(is_fetchable())
        .select("destination")
        .union(with_manifest_destination(manifest).select("destination"))
        .distinct()
    )
    return (
        landed.join(expected_files, col("path") == col("destination"), "left")
        .select(
            "path",
            "length",
            col("destination").isNull().alias("is_unlisted"),
            (col("length") == 0).alias("is_empty"),
        )
        .where("is_unlisted OR is_empty")
    )


def download_lag(entries: DataFrame, landed: DataFrame) -> DataFrame:
    """Count expected and landed catalog files per city, with the release-to-download lag in days."""
    expected_files = (
        entries.where(is_fetchable())
        .groupBy("city", col("destination").alias("path"))
        .agg(F.min("date").alias("released"))
    )
    histogram = (
        expected_files.join(landed.select("path", "landed_at"), "path", "left")
        .groupBy("city", datediff(utc_date("landed_at"), "released").alias("days"))
        .agg(count("*").alias("files"))
    )
    return (
        with_cumulative_counts(histogram, ["city"], "days", "files")
        .groupBy("city")
        .agg(
            F.sum("files").alias("expected"),
            expr("sum(if(days IS NULL, 0, files))").alias("landed"),
            quantile("days", 0.5).alias("median_lag"),
            F.max("days").alias("max_lag"),
        )
    )


def audit_headers(files: DataFrame, record_counts: DataFrame) -> DataFrame:
    """Report each raw file's header and missing required fields, flagging schema drift as ``changed``."""
    file_keys = [*SNAPSHOT_KEYS, "kind"]
    previous_header = lag("header").over(
        Window.partitionBy("city", "kind").orderBy("snapshot")
    )
    return (
        files.join(record_counts, file_keys, "left")
        .select(
            *file_keys,
            array_join("columns", ",").alias("header"),
            array_join("missing_fields", ",").alias("missing_fields"),
            coalesce("records", lit(0)).alias("records"),
        )
        .withColumn("changed", col("header") != previous_header)
    )


def _find_complete_snapshots(files: DataFrame) -> DataFrame:
    has_both_kinds = bool_or(col("kind") == "listings") & bool_or(
        col("kind") == "calendar"
    )
    return (
        parse_snapshot_paths(files)
        .groupBy(*SNAPSHOT_KEYS)
        .agg(has_both_kinds.alias("whole"))
        .where("whole")
    )
