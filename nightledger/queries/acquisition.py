"""Reports on catalogs of published files, download plans and download folder status."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nightledger.functions.paths import extract_city_folder, file_name
from nightledger.operators import catalog, fetching, inventory
from nightledger.plans import acquisition as jobs
from nightledger.queries.archive import CUTOFF, Archive
from nightledger.sinks import acquisition as sinks
from nightledger.sinks.files import restore_files
from nightledger.sources import acquisition as sources
from nightledger.sources import folders
from nightledger.storage import new_scratch_folder

_PUBLISHED = ["city", "ordinal", "url", "date", "file"]


def city_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the city tables from the crawled pages."""
    return catalog.extract_city_tables(Archive(spark, folder).pages)


def dated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the city table rows that belong to a release, leaving their dates unparsed."""
    return catalog.extract_dated_rows(city_tables(spark, folder))


def extract_catalog(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Extract one catalog entry per dated row of each city table in the crawled pages."""
    return catalog.extract_catalog(Archive(spark, folder).pages, strict)


def publish_city_catalogs(spark: SparkSession, folder: str) -> DataFrame:
    """Write each city's latest crawled table as a JSON catalog and read it back."""
    catalog_dir = new_scratch_folder(spark, "catalogs")
    return jobs.publish_catalogs(Archive(spark, folder).pages, catalog_dir).select(
        *_PUBLISHED
    )


def write_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Write a copy of the stored catalogs with only fetchable entries and read it back."""
    catalog_dir = new_scratch_folder(spark, "catalogs")
    sinks.write_catalog(
        Archive(spark, folder).catalog.where(fetching.is_fetchable()), catalog_dir
    )
    return sources.scan_catalog(spark, catalog_dir).select(*_PUBLISHED)


def scan_catalog(
    spark: SparkSession, folder: str, city: str | None = None
) -> DataFrame:
    """Read a folder of JSON catalogs and add each entry's download destination."""
    catalog_dir = new_scratch_folder(spark, "catalogs")
    sinks.restore_catalogs(Archive(spark, folder).table("city_catalogs"), catalog_dir)
    return jobs.load_catalogs(spark, catalog_dir, reports=catalog_dir, city=city)


def catalog_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect links added to or removed from the index between a city's crawls."""
    return catalog.detect_catalog_changes(extract_catalog(spark, folder))


def missing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find catalog entries whose destination file has not landed."""
    archive = Archive(spark, folder)
    return fetching.find_missing_files(archive.catalog, archive.landed)


def rank_fetch_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Rank fetchable catalog entries by attempt order within each destination."""
    fetchable = Archive(spark, folder).catalog.where(fetching.is_fetchable())
    return fetching.rank_fetch_attempts(fetchable)


def fetch_plan(spark: SparkSession, folder: str, city: str | None = None) -> DataFrame:
    """Return the catalog entries pending download, in attempt order."""
    archive = Archive(spark, folder)
    return jobs.plan_fetches(
        archive.catalog, archive.landed, new_scratch_folder(spark, "plans"), city
    )


def plan_from_download_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each file listed in the catalogs or manifest exists in the download folder."""
    archive = Archive(spark, folder)
    return jobs.plan_from_folder(
        archive.catalog, archive.manifest, _restore_unpacked_downloads(archive)
    )


def crawl_to_fetch_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the catalogs from the crawled pages and create one work order per missing file."""
    archive = Archive(spark, folder)
    catalog_dir = new_scratch_folder(spark, "catalogs")
    orders_dir = new_scratch_folder(spark, "work_orders")
    return jobs.crawl_to_work_orders(
        archive.pages, archive.landed, catalog_dir, orders_dir
    )


def write_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Write the manifest lines pending download to a new manifest and read it back."""
    archive = Archive(spark, folder)
    path = new_scratch_folder(spark, "manifests")
    lines = fetching.with_manifest_destination(archive.manifest)
    sinks.write_manifest(
        fetching.find_missing_files(lines, archive.landed).drop("destination"), path
    )
    return _cast_line_id(sources.scan_manifest(spark, path))


def scan_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Write the link manifest as CSV and read it back."""
    return _cast_line_id(
        sources.scan_manifest(spark, _write_manifest_file(Archive(spark, folder)))
    )


def reconcile_manifest(
    spark: SparkSession, folder: str, run_started: datetime.datetime = CUTOFF
) -> DataFrame:
    """Label each manifest line as ``exists``, ``downloaded`` or ``error``."""
    archive = Archive(spark, folder)
    output_dir = new_scratch_folder(spark, "manifests")
    manifest_path = _write_manifest_file(archive)
    return _cast_line_id(
        jobs.reconcile_manifest_file(
            manifest_path, archive.landed, run_started, output_dir
        )
    )


def merged_fetch_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the catalogs and manifest into one download queue, deduplicated by link."""
    archive = Archive(spark, folder)
    queue_dir = new_scratch_folder(spark, "queues")
    return jobs.queue_fetches(
        archive.catalog, archive.manifest, archive.landed, queue_dir
    )


def build_archive_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Build a manifest of links removed from the index before they were fetched."""
    archive = Archive(spark, folder)
    output_dir = new_scratch_folder(spark, "manifests")
    return jobs.build_archive_manifest(archive.pages, archive.landed, output_dir)


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the file paths in the restored download folder."""
    downloads = Archive(spark, folder).restore_downloads()
    return folders.landed_files(spark, downloads.root).select("path")


def list_download_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List the city, name and size of each non-empty file in a folder of uncompressed downloads."""
    files = folders.landed_files(
        spark, _restore_unpacked_downloads(Archive(spark, folder))
    )
    return files.where(col("length") > 0).select(
        "path",
        extract_city_folder("path").alias("city"),
        file_name("path").alias("file_name"),
        "length",
    )


def discover_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Discover downloaded snapshots by file name and flag those with both listings and calendar."""
    return inventory.discover_snapshots(Archive(spark, folder).landed)


def snapshot_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report each snapshot's pipeline stage, from catalog to loaded tables, and its next step."""
    archive = Archive(spark, folder)
    return inventory.snapshot_coverage(
        archive.catalog, archive.landed, archive.listings, archive.calendar
    )


def audit_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Find landed files that are empty or not referenced by any catalog or manifest."""
    archive = Archive(spark, folder)
    return inventory.audit_downloads(archive.landed, archive.catalog, archive.manifest)


def download_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Report the number of landed catalog files and their download lag per city."""
    archive = Archive(spark, folder)
    return inventory.download_lag(archive.catalog, archive.landed)


def _restore_unpacked_downloads(archive: Archive) -> str:
    root = new_scratch_folder(archive.spark, "unpacked")
    restore_files(archive.table("snapshot_files"), root, compress=False)
    return root


def _write_manifest_file(archive: Archive) -> str:
    path = new_scratch_folder(archive.spark, "manifests")
    sinks.write_manifest(archive.manifest, path)
    return path


def _cast_line_id(manifest: DataFrame) -> DataFrame:
    return manifest.withColumn("line_id", col("line_id").cast("bigint"))
