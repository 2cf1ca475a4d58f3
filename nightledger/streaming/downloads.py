"""Incremental jobs that monitor the index and the download folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, window, year

from nightledger import storage
from nightledger.functions.dates import utc_date
from nightledger.functions.paths import extract_city_folder
from nightledger.operators.catalog import extract_catalog, get_first_seen_links
from nightledger.operators.inventory import filter_listings_and_calendar_files
from nightledger.operators.scaling import checkpoint_reliably, repartition_if_small
from nightledger.plans.summaries import store_summaries
from nightledger.schemas import SNAPSHOT_KEYS
from nightledger.sinks.tables import replace_by_keys, upsert
from nightledger.sources.downloads import DownloadFolder
from nightledger.sources.folders import BINARY_FILE_SCHEMA, with_relative_path
from nightledger.sources.results import scan_summaries
from nightledger.sources.tables import read_table
from nightledger.streaming.runner import (
    append_once,
    read_appended,
    run_available,
    run_batches,
    table_stream,
)

_LINKS_SCHEMA = "city string, url string, first_seen timestamp"


def incremental_refresh(
    spark: SparkSession,
    downloads: str,
    results: str,
    checkpoint: str,
    threshold: float | None = None,
) -> DataFrame:
    """Refresh the summaries of snapshots that have newly landed files.

    The stream carries only file names. Each affected snapshot is rebuilt from its current listings
    and calendar files, so the two may arrive in any order and with any delay. Snapshots with a
    corrupt file are reported and skipped. Returns the stored summaries.
    """

    def refresh_batch(batch_df: DataFrame, _batch_id: int) -> None:
        affected_snapshots = DownloadFolder(spark, downloads).only(
            checkpoint_reliably(batch_df)
        )
        store_summaries(affected_snapshots, results, threshold)

    if storage.exists(spark, downloads):
        files = (
            spark.readStream.format("binaryFile")
            .schema(BINARY_FILE_SCHEMA)
            # Pick up unseen files regardless of their modification time.
            .options(
                recursiveFileLookup=True, pathGlobFilter="*.csv.gz", maxFileAge="36500d"
            )
            .load(storage.glob_with_hidden_folders(spark, downloads))
        )
        affected_keys = filter_listings_and_calendar_files(
            with_relative_path(files, downloads)
        ).select(*SNAPSHOT_KEYS)
        run_batches(affected_keys, refresh_batch, checkpoint)
    return scan_summaries(spark, results)


def append_complete_snapshots(
    spark: SparkSession, landing: str, table: str, checkpoint: str
) -> DataFrame:
    """Append each snapshot to ``table`` once both of its files have landed and are non-empty.

    Unmatched files stay in the stream-stream join state indefinitely, at one small row per file.
    """
    files = filter_listings_and_calendar_files(
        table_stream(spark, landing, "landed_files").where(col("length") > 0)
    )
    listings, calendar = (
        files.where(col("kind") == kind).selectExpr(
            *SNAPSHOT_KEYS, f"landed_at AS {kind}_at"
        )
        for kind in ("listings", "calendar")
    )
    complete_snapshots = listings.join(calendar, SNAPSHOT_KEYS).withColumn(
        "ready_at", greatest("listings_at", "calendar_at")
    )
    run_available(
        complete_snapshots.writeStream.format("parquet").option("path", table),
        checkpoint,
    )
    return read_table(spark, table, complete_snapshots.schema)


def track_weekly_arrivals(
    spark: SparkSession, landing: str, table: str, checkpoint: str
) -> DataFrame:
    """Maintain landed file, byte and empty-file counts per city and week (starting Monday UTC)."""
    # Windows align to the epoch, a Thursday, so offset by four days to start on Monday.
    week = window("landed_at", "7 days", startTime="4 days")
    weekly_totals = (
        table_stream(spark, landing, "landed_files")
        .withColumn("city", extract_city_folder("path"))
        .where(col("city").isNotNull())
        .groupBy("city", week)
        .agg(
            count("*").alias("files"),
            F.sum("length").alias("bytes"),
            count_if(col("length") == 0).alias("empty_files"),
        )
        .withColumn("week_start", utc_date("window.start"))
        .select("city", "week_start", "files", "bytes", "empty_files")
        .withColumn("year", year("week_start"))
    )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        upsert(batch_df, table, ["year"], replace_by_keys(["city", "week_start"]))

    run_batches(weekly_totals, upsert_batch, checkpoint)
    return read_table(spark, table, weekly_totals.schema).drop("year")


def append_new_links(
    spark: SparkSession, landing: str, table: str, checkpoint: str
) -> DataFrame:
    """Append each published link to ``table`` the first time it appears on a crawled page.

    Links are deduplicated against the target table, so the stream is stateless.
    """

    def append_batch(pages: DataFrame, batch_id: int) -> None:
        existing_links = read_appended(
            spark, table, _LINKS_SCHEMA, before_batch=batch_id
        )
        batch_links = get_first_seen_links(extract_catalog(repartition_if_small(pages)))
        append_once(
            batch_links.join(existing_links, ["city", "url"], "left_anti"),
            table,
            batch_id,
        )

    # First-seen times depend on page order, which size-limited batches would not preserve.
    pages = table_stream(spark, landing, "index_pages", batch_bytes=None)
    run_batches(pages, append_batch, checkpoint)
    return read_appended(spark, table, _LINKS_SCHEMA)
