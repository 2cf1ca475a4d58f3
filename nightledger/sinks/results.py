"""Writers for the results folder.

``{city}/monthly/{YYYY}-{MM}-processed.csv``
    One snapshot's daily summary.
``{city}/vintage/{city}-vintage-all.csv``
    One city's vintage matrix.
``_threshold``
    The quality threshold used for the summaries, if one was set.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    lit,
    month,
    when,
    year,
)

from nightledger.functions.paths import city_to_name, format_snapshot_name
from nightledger.operators.vintages import MATRIX_INDEX
from nightledger.schemas import SNAPSHOT_KEYS, SUMMARY_FILE_SCHEMA
from nightledger.sinks.files import write_csv_files, write_files
from nightledger.sources.results import THRESHOLD_FILE
from nightledger.storage import qualified_uri
from nightledger.taskio import Folder


def write_summaries(
    summary: DataFrame, root: str, snapshots: DataFrame | None = None
) -> None:
    """Write each snapshot's summary sorted by date, overwriting only that snapshot's file.

    Any of ``snapshots`` with no rows gets an empty summary, so no stale data remains.
    """
    if snapshots is not None:
        summary = summary.unionByName(
            snapshots.select(*SNAPSHOT_KEYS), allowMissingColumns=True
        )
    stem = format_snapshot_name(year("snapshot"), month("snapshot"), lit("processed"))
    path = concat(city_to_name("city"), lit("/monthly/"), stem, lit(".csv"))
    write_csv_files(summary, root, path, list(SUMMARY_FILE_SCHEMA), order_by="date")


def write_threshold(spark: SparkSession, root: str, threshold: float) -> None:
    """Save the quality threshold for subsequent jobs to use."""
    with Folder(qualified_uri(spark, root)).create(THRESHOLD_FILE) as file:
        file.write(f"{threshold}\n".encode())


def write_vintages(matrix_rows: DataFrame, root: str) -> None:
    """Write each city's vintage matrix as a CSV report with city-specific columns."""
    city_name = city_to_name("city")
    header = concat(concat_ws(",", lit(MATRIX_INDEX), "vintages"), lit("\n"))
    cells = array_join(col("cells").cast("array<string>"), ",", null_replacement="")
    text = concat(
        when(col("row_no") == 1, header).otherwise(""),
        concat_ws(",", "year_month", cells),
        lit("\n"),
    )
    path = concat(city_name, lit("/vintage/"), city_name, lit("-vintage-all.csv"))
    chunks = matrix_rows.select(path.alias("path"), text.alias("text"), "row_no")
    write_files(chunks, root, order_by=["row_no"])
