"""Writers for per-run Parquet results, partitioned tables and reports of rejected input."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from nightledger import storage
from nightledger.operators.scaling import checkpoint_reliably, build_key_filter
from nightledger.sources.tables import read_table

logger = logging.getLogger(__name__)

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

_STAGING_DIR = "_staging"


def write_run(df: DataFrame, root: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a new timestamped folder under ``root`` and read it back."""
    run_dir = storage.new_run_folder(root)
    df.write.partitionBy(*partition_by).parquet(run_dir)
    logger.info("wrote %s", run_dir)
    return read_table(df.sparkSession, run_dir, df.schema)


def quarantine_rejects(rejects: DataFrame, root: str, name: str) -> None:
    """Write any rejected rows as JSON under ``root/_reports/name`` and log a warning."""
    sample_row = rejects.first()
    if sample_row is not None:
        report_dir = storage.new_run_folder(storage.join(root, "_reports", name))
        rejects.write.json(report_dir)
        logger.warning(
            "%s, such as %s, are listed in %s", name, sample_row.asDict(), report_dir
        )


def rebalance_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to avoid small files and split large partitions."""
    return df.hint("rebalance", *partition_by)


def replace_partitions(
    df: DataFrame, table_path: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the table partitions present in ``df`` (dynamic partition overwrite)."""
    writer = df.write.partitionBy(*partition_by).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(table_path, mode="overwrite")


def replace_by_keys(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function in which changes replace all existing rows with the same ``keys``."""

    def merge(existing: DataFrame, changes: DataFrame) -> DataFrame:
        return existing.join(
            changes.select(*keys), list(keys), "left_anti"
        ).unionByName(changes)

    return merge


def upsert(
    changes: DataFrame,
    table_path: str,
    partition_by: Sequence[str],
    merge_fn: MergeFunction,
) -> None:
    """Upsert ``changes`` into the table, rewriting only the affected partitions.

    ``merge_fn`` builds the new rows of those partitions from the existing rows and the changes.
    It must be idempotent so that the upsert is safe to retry.

    Plain Parquet cannot swap partitions atomically, so the merged rows are staged first. If a run
    is interrupted during the swap, the next run completes it from the staged copy.
    """
    spark = changes.sparkSession

    def publish(df: DataFrame) -> None:
        replace_partitions(
            rebalance_for_write(df, partition_by), table_path, partition_by
        )

    for uncommitted_dir in _list_uncommitted_staging_dirs(spark, table_path):
        publish(read_table(spark, uncommitted_dir, changes.schema))
        file_system, marker = storage.hadoop_path(
            spark, storage.join(uncommitted_dir, "_PUBLISHED")
        )
        file_system.createNewFile(marker)
    if not storage.exists(spark, table_path):
        publish(changes)
        return

    changes = checkpoint_reliably(changes)
    existing = read_table(spark, table_path, changes.schema).transform(
        build_key_filter(changes, partition_by)
    )
    staging_dir = storage.new_run_folder(storage.join(table_path, _STAGING_DIR))
    merge_fn(existing, changes).write.parquet(staging_dir)
    publish(read_table(spark, staging_dir, changes.schema))
    # Delete the _SUCCESS marker first, so a partially deleted copy is never treated as complete.
    for cleanup_path in (storage.join(staging_dir, "_SUCCESS"), staging_dir):
        file_system, path = storage.hadoop_path(spark, cleanup_path)
        file_system.delete(path, True)


def _list_uncommitted_staging_dirs(spark: SparkSession, table_path: str) -> list[str]:
    """List the fully written but unpublished staging directories left by interrupted upserts."""
    staging_root = storage.join(table_path, _STAGING_DIR)
    staging_dirs = (
        storage.join(staging_root, name)
        for name in storage.child_names(spark, staging_root)
    )
    return [
        staging_dir
        for staging_dir in staging_dirs
        if storage.exists(spark, storage.join(staging_dir, "_SUCCESS"))
        and not storage.exists(spark, storage.join(staging_dir, "_PUBLISHED"))
    ]
