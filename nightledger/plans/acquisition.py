"""Jobs that update the catalogs and generate fetch plans for a downloader."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from nightledger import storage
from nightledger.operators import fetching
from nightledger.operators.catalog import (
    parse_catalog_entries,
    extract_catalog,
    is_complete,
    malformed_catalogs,
    get_latest_catalogs,
)
from nightledger.operators.scaling import checkpoint_reliably
from nightledger.sinks.acquisition import (
    write_catalog,
    write_city_csv_files,
    write_manifest,
)
from nightledger.sinks.files import move_files
from nightledger.sinks.tables import quarantine_rejects, write_run
from nightledger.sources.acquisition import (
    read_catalog_files,
    scan_catalog,
    scan_manifest,
)
from nightledger.sources.folders import check_gzip_files, landed_files


def publish_catalogs(
    pages: DataFrame, catalog_dir: str, strict: bool = False
) -> DataFrame:
    """Write the latest catalog of each city in ``pages`` to ``catalog_dir``.

    Cities absent from ``pages`` keep their existing catalog. Incomplete rows are quarantined, or
    fail the job if ``strict`` is set. Returns all entries in the directory.
    """
    entries = checkpoint_reliably(extract_catalog(pages, strict))
    quarantine_rejects(entries.where(~is_complete()), catalog_dir, "incomplete_rows")
    write_catalog(get_latest_catalogs(entries), catalog_dir)
    return scan_catalog(pages.sparkSession, catalog_dir)


def load_catalogs(
    spark: SparkSession, catalog_dir: str, reports: str, city: str | None = None
) -> DataFrame:
    """Load the entries in ``catalog_dir`` and report malformed catalogs under ``reports``."""
    files = read_catalog_files(spark, catalog_dir, city)
    quarantine_rejects(malformed_catalogs(files), reports, "malformed_catalogs")
    return parse_catalog_entries(files)


def plan_fetches(
    entries: DataFrame, landed: DataFrame, plan_dir: str, city: str | None = None
) -> DataFrame:
    """Write the pending download URLs to ``{city}.csv``, for one city or all cities.

    The plan depends only on what has landed, so a rerun after an interruption lists just the files
    that are still missing.
    """
    if city is not None:
        entries = entries.where(entries["city"] == city)
        landed = landed.where(landed["path"].startswith(f"{city}/"))
    entries = checkpoint_reliably(entries)
    quarantine_rejects(
        entries.where(~fetching.is_fetchable()), plan_dir, "unusable_entries"
    )
    plan = checkpoint_reliably(fetching.build_fetch_plan(entries, landed))
    write_city_csv_files(plan, entries, plan_dir, order_by="ordinal")
    return plan


def plan_from_folder(
    entries: DataFrame, manifest: DataFrame, download_dir: str
) -> DataFrame:
    """Return the files in the catalogs and manifest that are missing from ``download_dir``.

    Empty files count as present. A nonexistent directory is treated as empty.
    """
    landed = landed_files(entries.sparkSession, download_dir)
    return fetching.build_destination_plan(entries, manifest, landed)


def quarantine_corrupt_downloads(
    entries: DataFrame, download_dir: str, quarantine_dir: str
) -> DataFrame:
    """Quarantine downloads that fail to decompress, since their presence would block a refetch.

    Each run gets a new directory under ``quarantine_dir``. Corrupt files are recorded in
    ``refetch`` before being moved intact to ``files``, so an interruption loses neither a file nor
    its entry. Returns every file with its ``status``.
    """
    spark = entries.sparkSession
    run_dir = storage.new_run_folder(quarantine_dir)
    download_prefix = storage.join(storage.qualified_uri(spark, download_dir), "")
    if storage.qualified_uri(spark, run_dir).startswith(download_prefix):
        raise ValueError("the quarantine must lie outside the download folder")
    statuses = check_gzip_files(landed_files(spark, download_dir), download_dir)
    report = checkpoint_reliably(fetching.with_refetch_url(statuses, entries))
    corrupt_files = report.where("status != 'ok'").drop("unpacked_bytes")
    if not corrupt_files.isEmpty():
        corrupt_files.write.json(storage.join(run_dir, "refetch"))
        move_files(corrupt_files, download_dir, storage.join(run_dir, "files"))
    return report


def crawl_to_work_orders(
    pages: DataFrame, landed: DataFrame, catalog_dir: str, work_order_dir: str
) -> DataFrame:
    """Run the weekly job: publish the catalogs, then write one work order per missing file."""
    entries = checkpoint_reliably(publish_catalogs(pages, catalog_dir))
    orders = checkpoint_reliably(fetching.work_orders(entries, landed))
    write_city_csv_files(orders, entries, work_order_dir, order_by="destination")
    return orders


def queue_fetches(
    entries: DataFrame, manifest: DataFrame, landed: DataFrame, queue_dir: str
) -> DataFrame:
    """Write a single fetch queue of catalog and manifest URLs for the missing files."""
    return write_run(fetching.build_fetch_queue(entries, manifest, landed), queue_dir)


def reconcile_manifest_file(
    manifest_path: str, landed: DataFrame, run_started: datetime.datetime, output: str
) -> DataFrame:
    """Label each row of a CSV manifest with its result and write it to the new path ``output``.

    The output is itself a valid manifest; reconciling it again replaces the labels.
    """
    spark = landed.sparkSession
    manifest = scan_manifest(spark, manifest_path)
    write_manifest(fetching.reconcile_manifest(manifest, landed, run_started), output)
    return scan_manifest(spark, output)


def build_archive_manifest(
    pages: DataFrame, landed: DataFrame, output: str
) -> DataFrame:
    """Write a manifest to ``output`` of the URLs removed from the index before being fetched."""
    manifest = checkpoint_reliably(
        fetching.archive_manifest(extract_catalog(pages), landed)
    )
    write_manifest(manifest.drop("last_seen"), output)
    return manifest
