"""Jobs that build, persist and query daily summaries.

``source`` is a download folder or a pair of loaded tables, and ``results`` is the results folder.
A quality ``threshold`` passed to any job is persisted there and becomes the default for later jobs
that do not specify one.
"""

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from nightledger import storage
from nightledger.operators.history import day_history
from nightledger.operators.listings import QUALITY_THRESHOLD
from nightledger.operators.scaling import checkpoint_reliably, lookup_join
from nightledger.operators.snapshots import (
    landed_before,
    select_snapshot,
    snapshot_date,
)
from nightledger.operators.summary import DailySummaryStages
from nightledger.operators.vintages import (
    HORIZON_MONTHS,
    booking_vintages,
    explode_matrix_rows,
    build_matrix_rows,
)
from nightledger.schemas import SNAPSHOT_KEYS, SUMMARY_SCHEMA, to_ddl
from nightledger.sinks.results import write_summaries, write_threshold, write_vintages
from nightledger.sinks.tables import quarantine_rejects
from nightledger.sources.results import (
    scan_summaries,
    list_stored_snapshots,
    read_threshold,
)
from nightledger.sources.snapshots import LoadedSnapshots, SnapshotSource
from nightledger.sources.tables import empty_frame, read_table

logger = logging.getLogger(__name__)

_PROGRESS_SCHEMA = (
    "city string, snapshot date, kind string, landed_at timestamp, rows bigint"
)


class IncompleteSnapshotError(LookupError):
    """Raised when an explicitly requested snapshot cannot be summarized."""


def store_summaries(
    source: SnapshotSource, results: str, threshold: float | None = None
) -> DataFrame:
    """Write summaries for the complete snapshots in ``source`` and quarantine the rest.

    Returns one status row per snapshot, with the skip reason, if any, in ``problem``.
    """
    threshold = _resolve_threshold(source.spark, results, threshold)
    stages = DailySummaryStages(source.listings, source.calendar, threshold)
    status = checkpoint_reliably(source.status(stages.days))
    quarantine_rejects(
        status.where(col("problem").isNotNull()), results, "skipped_snapshots"
    )
    complete = status.where(col("problem").isNull())
    if not complete.isEmpty():
        write_summaries(stages.summary(), results, complete)
    return status


def summarize_month(
    source: SnapshotSource,
    results: str,
    city: str,
    year: int | str,
    month: int | str,
    strict: bool = False,
    threshold: float | None = None,
) -> DataFrame:
    """Write and return the summary of one snapshot.

    If its listings or calendar are missing, logs a warning and returns an empty DataFrame. With
    ``strict``, raises :class:`IncompleteSnapshotError` instead.
    """
    snapshot = snapshot_date(year, month)
    status = store_summaries(source.select(city, snapshot), results, threshold).first()
    problem = status.problem if status else "no listings; no calendar"
    if problem is None:
        return select_snapshot(
            scan_summaries(source.spark, results, city), city, year, month
        )
    message = f"cannot summarize {city} {snapshot:%Y-%m}: {problem}"
    if strict:
        raise IncompleteSnapshotError(message)
    logger.warning(message)
    return empty_frame(source.spark, to_ddl(SUMMARY_SCHEMA))


def summarize_all_months(
    source: SnapshotSource,
    results: str,
    city: str | None = None,
    threshold: float | None = None,
) -> DataFrame:
    """Recompute and return the summaries of every snapshot, optionally filtered by city."""
    store_summaries(source.select(city), results, threshold)
    return scan_summaries(source.spark, results, city)


def build_missing_summaries(
    source: SnapshotSource,
    results: str,
    city: str | None = None,
    threshold: float | None = None,
) -> DataFrame:
    """Backfill summaries for snapshots with no stored rows and return their status.

    Summary files are written atomically, so an interrupted write counts as missing.
    """
    source = source.select(city)
    if storage.exists(source.spark, results):
        stored = list_stored_snapshots(source.spark, results, city)
        source = source.only(
            checkpoint_reliably(
                source.snapshots().join(stored, SNAPSHOT_KEYS, "left_anti")
            )
        )
    return store_summaries(source, results, threshold)


def load_or_build_summaries(
    source: SnapshotSource,
    results: str,
    city: str | None = None,
    refresh: bool = False,
    threshold: float | None = None,
) -> DataFrame:
    """Return the stored summaries after building the missing ones, or all of them on ``refresh``.

    The ``origin`` column indicates whether a row was ``built`` by this run or ``reused``.
    """
    if refresh:
        status = store_summaries(source.select(city), results, threshold)
    else:
        status = build_missing_summaries(source, results, city, threshold)
    return _with_origin(scan_summaries(source.spark, results, city), status)


def refresh_changed_summaries(
    tables: LoadedSnapshots,
    results: str,
    until: datetime.datetime | None = None,
    threshold: float | None = None,
) -> DataFrame:
    """Incrementally refresh the summaries of snapshots with new rows since the last refresh.

    Tracks each snapshot's row count and latest arrival time, so late-arriving rows are detected
    regardless of their timestamp. Progress is committed only after the summaries are written, so an
    interrupted refresh is safe to rerun. Rows landed at or after ``until`` are deferred to the next
    run.

    Returns the stored summaries with the ``action`` taken: ``kept``, ``replaced`` or ``added``.
    """
    spark = tables.spark
    progress_path = storage.join(results, "_refresh")
    if until is not None:
        tables = tables.where(landed_before(until))
    processed = read_table(spark, progress_path, _PROGRESS_SCHEMA)
    new_arrivals = checkpoint_reliably(
        tables.arrivals().join(processed, processed.columns, "left_anti")
    )
    changed_keys = new_arrivals.select(*SNAPSHOT_KEYS).distinct()
    stored = list_stored_snapshots(spark, results).withColumn("action", lit("replaced"))
    actions = checkpoint_reliably(
        changed_keys.join(stored, SNAPSHOT_KEYS, "left").fillna({"action": "added"})
    )

    is_first_run = not storage.exists(spark, progress_path)
    store_summaries(
        tables if is_first_run else tables.only(changed_keys), results, threshold
    )
    new_arrivals.write.parquet(progress_path, mode="append")
    return lookup_join(scan_summaries(spark, results), actions, SNAPSHOT_KEYS).fillna(
        {"action": "kept"}
    )


def build_day_history(
    source: SnapshotSource,
    results: str,
    month: int,
    day: int,
    city: str | None = None,
    threshold: float | None = None,
) -> DataFrame:
    """Recompute the summaries and return the history of one calendar day across snapshots."""
    store_summaries(source.select(city), results, threshold)
    return load_day_history(source.spark, results, month, day, city)


def load_or_build_day_history(
    source: SnapshotSource,
    results: str,
    month: int,
    day: int,
    city: str | None = None,
    threshold: float | None = None,
) -> DataFrame:
    """Like :func:`build_day_history`, but build only the missing summaries.

    The ``origin`` column indicates whether a row's summary was ``built`` by this run or ``reused``.
    """
    status = build_missing_summaries(source, results, city, threshold)
    return _with_origin(
        load_day_history(source.spark, results, month, day, city), status
    )


def load_day_history(
    spark: SparkSession, results: str, month: int, day: int, city: str | None = None
) -> DataFrame:
    """Read the history of one calendar day from the stored summaries without modifying them."""
    return day_history(scan_summaries(spark, results, city), month, day)


def publish_vintage_reports(
    source: SnapshotSource,
    results: str,
    city: str | None = None,
    horizon: int = HORIZON_MONTHS,
    threshold: float | None = None,
) -> DataFrame:
    """Write vintage reports for one city or all cities, building any missing summaries first.

    Returns one row per report cell.
    """
    build_missing_summaries(source, results, city, threshold)
    vintages = booking_vintages(scan_summaries(source.spark, results, city), horizon)
    matrix_rows = checkpoint_reliably(build_matrix_rows(vintages))
    write_vintages(matrix_rows, results)
    return explode_matrix_rows(matrix_rows)


def _with_origin(df: DataFrame, status: DataFrame) -> DataFrame:
    built = status.where("problem IS NULL").select(
        *SNAPSHOT_KEYS, lit("built").alias("origin")
    )
    return lookup_join(df, built, SNAPSHOT_KEYS).fillna({"origin": "reused"})


def _resolve_threshold(
    spark: SparkSession, results: str, requested: float | None
) -> float:
    stored = read_threshold(spark, results)
    current = QUALITY_THRESHOLD if stored is None else stored
    if requested is None or requested == current:
        return current
    if storage.exists(spark, results):
        logger.warning(
            "summaries that are not rebuilt now keep their threshold of %s", current
        )
    write_threshold(spark, results, requested)
    return requested
