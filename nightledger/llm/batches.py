"""Helpers for running NumPy code on executors over size-limited Arrow batches of text."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Mapping[str, np.ndarray | pa.Array | list]

SLICE_BYTES = 2 * 2**20


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split an array into slices of whole texts that exceed ``max_bytes`` by at most one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    chunk_ids = (np.cumsum(sizes) - sizes) // max_bytes
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(texts)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from named columns, casting them to the types in ``schema``."""
    return pa.record_batch(
        [pa.array(columns[f.name], f.type) for f in schema], schema=schema
    )


def make_text_udf(
    func: Callable[..., Columns], output_ddl: str, max_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function mapping texts and extra arrays to one struct per row."""
    schema = ddl_to_arrow_schema(output_ddl)

    def apply_in_chunks(texts, *extra_arrays):
        batches = (
            to_record_batch(
                func(texts[chunk], *(array[chunk] for array in extra_arrays)), schema
            )
            for chunk in slice_by_bytes(texts, max_bytes)
        )
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    return arrow_udf(apply_in_chunks, output_ddl)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[Columns]],
    output_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each partition's record batches, producing any number of rows."""
    schema = ddl_to_arrow_schema(output_ddl)
    return df.mapInArrow(
        lambda batches: (to_record_batch(c, schema) for c in func(batches)), output_ddl
    )


def flat_map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], output_ddl: str
) -> DataFrame:
    """Flat-map ``func`` over size-limited batches of rows with a ``text`` column."""
    return map_batches(
        df, lambda batches: map(func, split_batches(batches)), output_ddl
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches to limit the byte size of ``column`` in each batch."""
    return (
        batch[chunk] for batch in batches for chunk in slice_by_bytes(batch[column])
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Resize batches sorted by ``key`` to about ``max_bytes``, keeping each key in one batch."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= max_bytes:
            combined = pa.concat_batches(buffer)
            keys = combined[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            buffer = [combined[last_group_start:]]
            if last_group_start:
                yield combined[:last_group_start]
    if buffer:
        yield pa.concat_batches(buffer)
