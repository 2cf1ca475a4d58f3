"""Reports on raw file ingestion, data validation and cleaning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from nightledger.operators import calendar, listings, snapshots, validation
from nightledger.operators.listings import QUALITY_THRESHOLD
from nightledger.plans import loading as jobs
from nightledger.queries.archive import Archive
from nightledger.schemas import CALENDAR_SCHEMA, LISTINGS_SCHEMA, REQUIRED_FIELDS
from nightledger.sources import downloads
from nightledger.sources.tables import read_existing_table
from nightledger.storage import new_scratch_folder

DESCRIPTIVE_FIELDS = ("id", "room_type", "neighbourhood", "description")


def scan_snapshots(
    spark: SparkSession, folder: str, kind: str = "calendar"
) -> DataFrame:
    """Read all raw files of one kind and union them by column name, keeping every column."""
    return downloads.scan_snapshots(
        spark, Archive(spark, folder).restore_downloads().root, kind
    )


def union_listing_fields(
    spark: SparkSession, folder: str, fields: Sequence[str] | None = DESCRIPTIVE_FIELDS
) -> DataFrame:
    """Union all raw listings files, selecting ``fields`` or all columns if none are specified."""
    root = Archive(spark, folder).restore_downloads().root
    return downloads.scan_snapshots(spark, root, "listings", fields)


def ingest_calendar_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all usable raw calendar files into one typed table."""
    source = Archive(spark, folder).restore_downloads()
    return jobs.ingest_files(
        source, "calendar", new_scratch_folder(spark, "calendar")
    ).select(*CALENDAR_SCHEMA)


def ingest_listing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all usable raw listings files into one typed table."""
    source = Archive(spark, folder).restore_downloads()
    listings_df = jobs.ingest_files(
        source, "listings", new_scratch_folder(spark, "listings")
    )
    return listings_df.select(*LISTINGS_SCHEMA).withColumnRenamed("id", "listing_id")


def upsert_calendar_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the raw files into a copy of the loaded calendar and profile each snapshot."""
    archive = Archive(spark, folder)
    table_path = new_scratch_folder(spark, "calendar")
    jobs.store_by_snapshot(archive.calendar, table_path)
    return jobs.merge_calendar_files(archive.restore_downloads(), table_path)


def union_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Union the loaded listings with the listings in the raw files."""
    archive = Archive(spark, folder)
    raw_listings = downloads.scan_snapshots(
        spark, archive.restore_downloads().root, "listings"
    )
    return snapshots.union_snapshots(archive.listings, raw_listings)


def audit_file_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Report each raw file's header, missing required fields and schema drift."""
    return jobs.audit_file_headers(Archive(spark, folder).restore_downloads())


def validate_calendar(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Quarantine invalid calendar rows and return them with their rejection reasons."""
    calendar_df = read_existing_table(
        spark, Archive(spark, folder).path("calendar_nights")
    )
    invalid_df = jobs.quarantine_calendar(
        calendar_df, new_scratch_folder(spark, "checked_calendar"), strict
    )
    return snapshots.select_fields(
        invalid_df, [*REQUIRED_FIELDS["calendar"], "reasons"]
    )


def validate_listings(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Quarantine invalid listing rows and return them with their rejection reasons."""
    listings_df = read_existing_table(
        spark, Archive(spark, folder).path("listing_snapshots")
    )
    invalid_df = jobs.quarantine_listings(
        listings_df, new_scratch_folder(spark, "checked_listings"), strict
    )
    return snapshots.select_fields(
        invalid_df, [*REQUIRED_FIELDS["listings"], "reasons"]
    )


def snapshot_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Check each snapshot for orphan rows, listings with no calendar, duplicate nights and gaps."""
    archive = Archive(spark, folder)
    return validation.snapshot_integrity(archive.listings, archive.calendar)


def clean_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the calendar with decimal prices and boolean flags."""
    table_path = new_scratch_folder(spark, "clean_calendar")
    return jobs.stage_calendar(Archive(spark, folder).calendar, table_path)


def available_nights(spark: SparkSession, folder: str) -> DataFrame:
    """Filter the calendar to available nights."""
    return calendar.filter_available_nights(Archive(spark, folder).calendar).select(
        *CALENDAR_SCHEMA
    )


def select_snapshot(
    spark: SparkSession,
    folder: str,
    city: str = "port-velmorra",
    year: int = 2024,
    month: int = 3,
) -> DataFrame:
    """Return the calendar rows of one snapshot."""
    return snapshots.select_snapshot(Archive(spark, folder).calendar, city, year, month)


def select_fields(
    spark: SparkSession, folder: str, fields: Sequence[str] | None = DESCRIPTIVE_FIELDS
) -> DataFrame:
    """Select the given fields from the loaded listings."""
    return snapshots.select_fields(Archive(spark, folder).listings, fields)


def normalize_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the listings with response rates and ratings parsed as numbers."""
    return listings.normalize_listings(Archive(spark, folder).listings)


def quality_listings(
    spark: SparkSession, folder: str, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the listings whose response rate and rating both meet the threshold."""
    return listings.filter_quality_listings(Archive(spark, folder).listings, threshold)


def attach_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich every calendar row with the capacity of its qualifying listing."""
    archive = Archive(spark, folder)
    return calendar.attach_listings(archive.calendar, archive.listings)
