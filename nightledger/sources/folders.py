"""Helpers for reading files along with their paths relative to a root folder."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, substr, timestamp_micros
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nightledger import storage
from nightledger.functions.paths import decode_uri
from nightledger.session import parallelism
from nightledger.sources.tables import empty_frame
from nightledger.taskio import Folder

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

_ROWS_PER_BATCH = 4096


def with_relative_path(files: DataFrame, root: str) -> DataFrame:
    """Add each row's source file ``uri`` and its decoded ``path`` relative to ``root``."""
    root_path = unquote(
        urlsplit(storage.qualified_uri(files.sparkSession, root)).path
    ).rstrip("/")
    uri = col("_metadata.file_path")
    abs_path = decode_uri(regexp_replace(uri, "^[^/]*:(//[^/]*)?", ""))
    return files.withColumns(
        {"uri": uri, "path": substr(abs_path, lit(len(root_path) + 2))}
    )


def read_files(
    spark: SparkSession,
    reader: DataFrameReader,
    schema: str,
    root: str,
    paths: Sequence[str],
) -> DataFrame:
    """Recursively read ``paths`` under ``root``, adding ``uri`` and ``path`` columns."""
    if not paths:
        return empty_frame(spark, schema).withColumns({"uri": lit(""), "path": lit("")})
    escaped_paths = [storage.escape_glob(storage.join(root, path)) for path in paths]
    df = reader.schema(schema).option("recursiveFileLookup", True).load(escaped_paths)
    return with_relative_path(df, root)


def read_folder(
    spark: SparkSession,
    reader: DataFrameReader,
    schema: str,
    root: str,
    subpath: str | None = None,
    name_glob: str = "*",
) -> DataFrame:
    """Recursively read the files whose names match ``name_glob``, using :func:`read_files`.

    If ``subpath`` is given, only that file or subfolder of ``root`` is listed.
    """
    path = subpath or ""
    paths = [path] if storage.exists(spark, storage.join(root, path)) else []
    return read_files(
        spark, reader.option("pathGlobFilter", name_glob), schema, root, paths
    )


def flat_map_files(
    df: DataFrame,
    root: str,
    func: Callable[[Folder, dict], Iterable[dict]],
    output_schema: str,
) -> DataFrame:
    """Repartition rows that reference files under ``root`` and flat-map ``func`` over them."""
    uri = storage.qualified_uri(df.sparkSession, root)
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = Folder(uri)
        records = (
            r
            for batch in batches
            for row in batch.to_pylist()
            for r in func(folder, row)
        )
        while chunk := list(islice(records, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return df.repartition(parallelism(df.sparkSession)).mapInArrow(
        map_partition, output_schema
    )


def landed_files(spark: SparkSession, root: str, city: str | None = None) -> DataFrame:
    """List each file's ``path``, ``length`` and ``landed_at``, including empty and hidden files."""
    names = [name for name in storage.child_names(spark, root) if city in (None, name)]
    table = pa.table({"name": pa.array(names, pa.string())})
    return list_files_recursively(spark.createDataFrame(table), root)


def list_files_recursively(names: DataFrame, root: str) -> DataFrame:
    """List the files under each ``name`` on the executors, in the :func:`landed_files` schema."""

    def list_files(folder: Folder, row: dict) -> Iterator[dict]:
        return (
            dict(zip(("path", "length", "time"), file))
            for file in folder.files(row["name"])
        )

    files = flat_map_files(
        names, root, list_files, "path string, length bigint, time bigint"
    )
    return files.select("path", "length", timestamp_micros("time").alias("landed_at"))


def check_gzip_files(files: DataFrame, root: str) -> DataFrame:
    """Decompress each ``path`` and return its integrity ``status`` and ``unpacked_bytes``."""

    def check_file(folder: Folder, file: dict) -> Iterator[dict]:
        yield file | folder.test_gzip(file["path"])._asdict()

    return flat_map_files(
        files, root, check_file, "path string, status string, unpacked_bytes bigint"
    )
