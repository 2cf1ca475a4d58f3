"""Plan pending downloads and reconcile earlier ones. This module does not fetch any files.

``landed`` is a listing of the download folder with one row per ``path``.
"""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count_distinct,
    expr,
    lit,
    row_number,
    struct,
    when,
)

from nightledger.functions.paths import (
    catalog_destination,
    fetch_status,
    manifest_destination,
)
from nightledger.functions.text import extract_first_match, strip
from nightledger.operators.scaling import (
    checkpoint_reliably,
    lookup_join,
    with_row_number,
)
from nightledger.operators.snapshots import landed_before, union_snapshots

# Number of consecutive catalog or manifest positions per block when numbering the fetch queue.
_QUEUE_BLOCK_SIZE = 100_000


def is_fetchable() -> Column:
    """Return whether a catalog entry has a non-null ``url`` and ``destination``."""
    return col("url").isNotNull() & col("destination").isNotNull()


def find_missing_files(expected_files: DataFrame, landed: DataFrame) -> DataFrame:
    """Return the rows whose ``destination`` is not in ``landed``. Empty files count as landed."""
    landed_paths = landed.select(col("path").alias("destination"))
    files_with_destination = expected_files.where(col("destination").isNotNull())
    return files_with_destination.join(landed_paths, "destination", "left_anti").select(
        *expected_files.columns
    )


def rank_fetch_attempts(entries: DataFrame) -> DataFrame:
    """Add ``attempt``, each entry's rank in catalog order within its city and destination.

    Destinations have month granularity, so releases in the same month collide. The first has priority.
    """
    destination_window = Window.partitionBy("city", "destination").orderBy("ordinal")
    return entries.withColumn("attempt", row_number().over(destination_window))


def build_fetch_plan(entries: DataFrame, landed: DataFrame) -> DataFrame:
    """Return the catalog entries whose file is missing, ranked in the order they should be tried."""
    links = entries.where(is_fetchable()).select(
        "city", "ordinal", "url", "date", "destination"
    )
    return rank_fetch_attempts(find_missing_files(links, landed))


def work_orders(entries: DataFrame, landed: DataFrame) -> DataFrame:
    """Return one row per missing file, with the first URL to try and the number of ``candidates``."""
    return (
        find_missing_files(entries.where(is_fetchable()), landed)
        .groupBy("city", "destination")
        .agg(
            F.min(struct("ordinal", "url", "date")).alias("first"),
            count_distinct("url").alias("candidates"),
        )
        .select("city", "destination", "first.url", "first.date", "candidates")
    )


def with_manifest_destination(manifest: DataFrame) -> DataFrame:
    """Add each manifest line's ``destination``."""
    return manifest.withColumn(
        "destination", manifest_destination("region", "link", "data")
    )


def reconcile_manifest(
    manifest: DataFrame, landed: DataFrame, run_started: datetime.datetime
) -> DataFrame:
    """Add ``destination`` and ``result`` to each manifest line, preserving other columns.

    The result is ``exists`` if the file landed before ``run_started``, ``downloaded`` if it landed
    later, and ``error`` otherwise.
    """
    landed_files = landed.select(
        col("path").alias("_path"), landed_before(run_started).alias("_landed_before")
    )
    return (
        with_manifest_destination(manifest)
        .join(landed_files, col("destination") == col("_path"), "left")
        .withColumn("result", fetch_status("_landed_before", col("_path").isNotNull()))
        .drop("_path", "_landed_before")
    )


def build_destination_plan(
    entries: DataFrame, manifest: DataFrame, landed: DataFrame
) -> DataFrame:
    """Return each expected file, the ``source`` that lists it, and a ``fetch`` or ``skip`` action."""
    expected_files = union_snapshots(
        entries.where(is_fetchable()).select(
            "destination", lit(True).alias("catalogued")
        ),
        with_manifest_destination(manifest).select(
            "destination", lit(False).alias("catalogued")
        ),
    )
    source = when(bool_and("catalogued"), "catalog").when(bool_or("catalogued"), "both")
    return (
        expected_files.where(col("destination").isNotNull())
        .groupBy("destination")
        .agg(source.otherwise("manifest").alias("source"))
        .join(landed.selectExpr("path AS destination", "length"), "destination", "left")
        .selectExpr(
            "destination",
            "source",
            "if(length IS NULL, 'fetch', 'skip') action",
            "length",
        )
    )


def with_refetch_url(statuses: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``refetch_url``, the first catalog URL for each file whose ``status`` is not ``ok``."""
    links = (
        entries.where(is_fetchable())
        .groupBy(col("destination").alias("path"))
        .agg(F.min(struct("ordinal", "url"))["url"].alias("refetch_url"))
    )
    refetch_url = when(col("status") != "ok", col("refetch_url"))
    return statuses.join(links, "path", "left").withColumn("refetch_url", refetch_url)


def build_fetch_queue(
    entries: DataFrame, manifest: DataFrame, landed: DataFrame
) -> DataFrame:
    """Rank the distinct catalog and manifest URLs for each missing file, catalog URLs first."""
    catalog_links = entries.where(is_fetchable()).select(
        "destination", "url", "ordinal"
    )
    manifest_links = with_manifest_destination(manifest).select(
        "destination", col("link").alias("url"), "line_id"
    )
    links = (
        find_missing_files(union_snapshots(catalog_links, manifest_links), landed)
        .groupBy("destination", "url")
        .agg(F.min("ordinal").alias("ordinal"), F.min("line_id").alias("line_id"))
        .withColumn("position", coalesce("ordinal", "line_id"))
    )
    is_manifest_only = col("ordinal").isNull()
    block = struct(is_manifest_only, expr(f"floor(position / {_QUEUE_BLOCK_SIZE})"))
    source = (
        when(is_manifest_only, "manifest")
        .when(col("line_id").isNull(), "catalog")
        .otherwise("both")
    )
    return with_row_number(
        links, "attempt", ["destination"], block, ["position", "url"]
    ).select("destination", "url", source.alias("source"), col("attempt").cast("int"))


def archive_manifest(entries: DataFrame, landed: DataFrame) -> DataFrame:
    """Build a manifest of snapshot links that were removed from the index and never downloaded.

    ``entries`` are the rows extracted from all crawled pages.
    """
    links = checkpoint_reliably(
        entries.where(col("url").isNotNull())
        .groupBy("city", "url", "date", "file")
        .agg(F.max("fetched_at").alias("last_seen"))
    )
    latest_crawls = links.groupBy("city").agg(F.max("last_seen").alias("last_seen"))
    current_links = lookup_join(
        links, latest_crawls, ["city", "last_seen"], "left_semi"
    ).select("city", "url")
    removed_links = links.join(current_links, ["city", "url"], "left_anti").select(
        col("url").alias("link"),
        col("city").alias("region"),
        extract_first_match(strip("file"), r"^([a-z]+)\.csv\.gz\z").alias("data"),
        "last_seen",
        catalog_destination("city", "date", "file").alias("destination"),
    )
    return (
        find_missing_files(removed_links.where(col("data").isNotNull()), landed)
        .groupBy("link", "region", "data")
        .agg(F.max("last_seen").alias("last_seen"))
    )
