"""Spark session set-up."""

from pyspark.sql import SparkSession

SQL_DEFAULTS = {
    # Calendars compress to a few bytes per row, so even small splits hold enough rows for a task.
    "spark.sql.files.openCostInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting the calendar if all build-side partitions are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Write valid and quarantined rows with concurrent writers to avoid sorting them first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}

CLUSTER_DEFAULTS = {
    # Streaming state grows with the archive, so store it on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Executors may not have registered yet when the default parallelism is read.
_MIN_FILE_LISTING_TASKS = 64


def build_session(
    app_name: str = "nightledger",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session tuned for the library's jobs; ``settings`` override the defaults."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.ui.enabled", "false")
        .config(map=settings or {})
    )
    if master is not None:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply defaults for unset tuning settings. None of them affects query results."""
    mode_defaults = (
        _local_defaults(spark) if is_local(spark) else _cluster_defaults(spark)
    )
    for key, value in (SQL_DEFAULTS | mode_defaults).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def mute_warnings(spark: SparkSession, logger_name: str) -> None:
    """Set a Spark logger's level to ERROR. Remote executors are not affected."""
    spark._jvm.org.apache.logging.log4j.core.config.Configurator.setLevel(
        logger_name, "ERROR"
    )


def _local_defaults(spark: SparkSession) -> dict[str, str]:
    """Limit shuffle and file listing tasks, as Spark's defaults are excessive on one machine."""
    return {
        "spark.sql.shuffle.partitions": str(parallelism(spark)),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            parallelism(spark)
        ),
    }


def _cluster_defaults(spark: SparkSession) -> dict[str, str]:
    """Return cluster defaults, capping file listing tasks to avoid one task per file size lookup."""
    num_tasks = max(parallelism(spark), _MIN_FILE_LISTING_TASKS)
    file_listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks)
    }
    return CLUSTER_DEFAULTS | file_listing_conf
