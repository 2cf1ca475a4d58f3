"""Writers for files whose output paths are derived from the data."""

from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, struct, to_csv, when

from nightledger.sources.folders import flat_map_files
from nightledger.storage import qualified_uri
from nightledger.taskio import Folder

# Standard CSV: quotes are doubled rather than backslash-escaped, and values are not trimmed.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_files(
    chunks: DataFrame,
    root: str,
    *,
    order_by: Sequence[str] = (),
    header: str = "",
    separator: str = "",
    footer: str = "",
    compress: bool = False,
) -> None:
    """Write one UTF-8 file per ``path`` under ``root`` by concatenating its ``text`` chunks.

    Chunks are sorted by Spark and streamed to the file, never collected in memory. Null chunks
    are skipped, so a path with only nulls gets just the header and footer. Each file is replaced
    atomically, and files not referenced in ``chunks`` are left unchanged.
    """
    uri = qualified_uri(chunks.sparkSession, root)

    def split_by_path(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.Array]]:
        for batch in batches:
            encoded_paths = pc.run_end_encode(batch["path"])
            bounds = pairwise([0, *encoded_paths.run_ends.to_pylist()])
            for path, (start, end) in zip(encoded_paths.values.to_pylist(), bounds):
                yield path, batch["text"][start:end].drop_null()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = Folder(uri)
        for path, slices in groupby(split_by_path(batches), itemgetter(0)):
            with folder.create(path, compress) as file:
                file.write(header.encode())
                for index, texts in enumerate(
                    texts for _, texts in slices if len(texts)
                ):
                    text = separator.join(texts.to_numpy(zero_copy_only=False))
                    file.write((separator + text if index else text).encode())
                file.write(footer.encode())
        yield from ()

    sorted_df = chunks.repartition("path").sortWithinPartitions("path", *order_by)
    write_df = sorted_df.select("path", "text").mapInArrow(
        write_partition, "path string"
    )
    write_df.write.format("noop").mode("append").save()


def write_csv_files(
    df: DataFrame, root: str, path: Column, columns: Sequence[str], order_by: str
) -> None:
    """Write ``columns`` as one CSV file per ``path``, with a header.

    A row with a null ``order_by`` is a placeholder: it creates the file but adds no record.
    """
    record = concat(to_csv(struct(*columns), CSV_DIALECT), lit("\n"))
    text = when(col(order_by).isNotNull(), record)
    chunks = df.select(path.alias("path"), text.alias("text"), order_by)
    write_files(chunks, root, order_by=[order_by], header=",".join(columns) + "\n")


def restore_files(files: DataFrame, root: str, compress: bool = True) -> None:
    """Restore files under ``root`` from an archive table of ``(path, body)`` rows."""
    write_files(
        files.select("path", col("body").alias("text")), root, compress=compress
    )


def move_files(files: DataFrame, source_root: str, target_root: str) -> None:
    """Move each ``path`` to ``target_root`` without overwriting or losing any files."""
    target_uri = qualified_uri(files.sparkSession, target_root)

    def move_file(folder: Folder, file: dict) -> list[dict]:
        folder.move(file["path"], Folder(target_uri))
        return []

    flat_map_files(files, source_root, move_file, "path string").write.format(
        "noop"
    ).mode("append").save()
