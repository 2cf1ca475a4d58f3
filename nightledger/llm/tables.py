"""Read input tables from a corpus folder."""

from pyspark.sql import DataFrame, SparkSession

from nightledger.session import apply_defaults
from nightledger.sources.tables import read_existing_table
from nightledger.storage import join

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{name}.parquet``, applying session defaults for long texts unless already set."""
    apply_defaults(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        # Each task holds several Arrow batches off-heap, and small batches are just as fast.
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")
    return read_existing_table(spark, join(folder, f"{name}.parquet"))
