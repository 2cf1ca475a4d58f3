"""Readers for the results folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    posexplode,
    regexp_extract_all,
    substring_index,
)

from nightledger import storage
from nightledger.functions.paths import (
    MONTH_GLOB,
    decode_uri,
    name_to_city,
    city_to_name_str,
)
from nightledger.schemas import SUMMARY_FILE_SCHEMA, to_ddl
from nightledger.sources.folders import BINARY_FILE_SCHEMA, read_folder
from nightledger.taskio import Folder

# Stores the quality threshold that the results folder was last built with.
THRESHOLD_FILE = "_threshold"

_SUMMARY_FILE_GLOB = f"{MONTH_GLOB}-processed.csv"


def scan_summaries(
    spark: SparkSession, root: str, city: str | None = None
) -> DataFrame:
    """Read the stored daily summaries for one city or all cities.

    Fails on a header mismatch or malformed row rather than returning incorrect values.
    """
    # Other tools write counts as "4.0" when the column has nulls, so read this one as a decimal.
    schema = to_ddl(SUMMARY_FILE_SCHEMA | {"total_accommodates": "decimal(20,1)"})
    reader = spark.read.format("csv").options(
        header=True, enforceSchema=False, mode="FAILFAST"
    )
    df = read_folder(
        spark, reader, schema, root, _city_subfolder(city), _SUMMARY_FILE_GLOB
    )
    return df.select(
        _city_from_path(),
        _snapshot_from_path(),
        *(col(name).cast(data_type) for name, data_type in SUMMARY_FILE_SCHEMA.items()),
    )


def list_stored_snapshots(
    spark: SparkSession, root: str, city: str | None = None
) -> DataFrame:
    """List the snapshots that currently have stored rows, using only file sizes."""
    reader = spark.read.format("binaryFile")
    files = read_folder(
        spark,
        reader,
        BINARY_FILE_SCHEMA,
        root,
        _city_subfolder(city),
        _SUMMARY_FILE_GLOB,
    )
    max_header_bytes = len(f"\N{BOM}{','.join(SUMMARY_FILE_SCHEMA)}\r\n".encode())
    files_with_rows = files.where(col("length") > max_header_bytes)
    return files_with_rows.select(_city_from_path(), _snapshot_from_path())


def read_threshold(spark: SparkSession, root: str) -> float | None:
    """Return the quality threshold last used for a results folder, or None if there is none."""
    if not storage.exists(spark, storage.join(root, THRESHOLD_FILE)):
        return None
    with Folder(storage.qualified_uri(spark, root)).open(THRESHOLD_FILE) as file:
        return float(file.read())


def scan_vintage_reports(
    spark: SparkSession, root: str, city: str | None = None
) -> DataFrame:
    """Read the stored vintage reports as one row per line. ``line_no`` 0 is the header."""
    reader = spark.read.format("text").option("wholetext", True)
    reports = read_folder(
        spark, reader, "value string", root, _city_subfolder(city), "*-vintage-all.csv"
    )
    lines = regexp_extract_all("value", lit(r"[^\r\n]+"), 0)
    return reports.select(_city_from_path(), posexplode(lines).alias("line_no", "line"))


def _city_subfolder(city: str | None) -> str | None:
    return None if city is None else city_to_name_str(city)


def _city_from_path() -> Column:
    """Extract the city from ``uri``. Result files are two levels below their city folder."""
    folder = substring_index(substring_index("uri", "/", -3), "/", 1)
    return name_to_city(decode_uri(folder)).alias("city")


def _snapshot_from_path() -> Column:
    return expr("date(left(substring_index(uri, '/', -1), 7))").alias("snapshot")
