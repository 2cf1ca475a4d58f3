"""Count each row's signatures that also occur elsewhere, without exploding to one row per signature.

Signatures are shuffled as arrays, one per input batch and destination bucket, which is much smaller
and faster than shuffling individual rows. Duplicates are counted and removed eagerly on both sides
of the shuffle, so a frequent signature is emitted once per batch and stored once per reducer.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from nightledger.llm.arrays import build_list_array, flatten_lists, is_run_start, mix64
from nightledger.llm.batches import Columns, map_batches

_SIGNATURES_PER_BUCKET = 2**20

# Sentinel owner for a signature whose occurrences so far have already been counted.
_NO_OWNER = -1


def count_shared_signatures(df: DataFrame) -> DataFrame:
    """Count the non-unique ``signatures`` of each ``owner``, returned as ``shared``.

    Owner IDs must be non-negative. Owners with no shared signatures are omitted.
    """
    total_signatures = df.agg(F.sum(size("signatures"))).first()[0] or 0
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(parallelism, math.ceil(total_signatures / _SIGNATURES_PER_BUCKET))

    def bucket_signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            signatures, row_indices = flatten_lists(batch["signatures"])
            dup_owners, signatures, owners = _deduplicate_signatures(
                signatures.to_numpy(), batch["owner"].to_numpy()[row_indices]
            )
            packed = _pack_by_bucket(
                signatures, num_buckets, signatures=signatures, owners=owners
            )
            # Duplicates found map-side can go to any reducer, so spread them evenly across buckets.
            output_rows = np.linspace(
                0, len(packed["bucket"]), len(dup_owners), endpoint=False
            )
            yield {
                **packed,
                "counted": build_list_array(
                    dup_owners, output_rows, len(packed["bucket"])
                ),
            }

    def count_duplicates(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        signatures = owners = np.zeros(0, np.int64)
        for batch in batches:
            dup_owners, signatures, owners = _deduplicate_signatures(
                np.append(signatures, batch["signatures"].flatten()),
                np.append(owners, batch["owners"].flatten()),
            )
            dup_owners = np.append(dup_owners, batch["counted"].flatten())
            unique_owners, counts = np.unique(dup_owners, return_counts=True)
            yield _pack_by_bucket(
                unique_owners, num_buckets, owner=unique_owners, shared=counts
            )

    def sum_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        unique_owners = counts = np.zeros(0, np.int64)
        for batch in batches:
            owners = np.append(unique_owners, batch["owner"].flatten())
            unique_owners, inverse = np.unique(owners, return_inverse=True)
            counts = np.bincount(inverse, np.append(counts, batch["shared"].flatten()))
        yield {"owner": unique_owners, "shared": counts.astype(np.int64)}

    packed_schema = (
        "bucket int, signatures array<long>, owners array<long>, counted array<long>"
    )
    return (
        map_batches(df.select("owner", "signatures"), bucket_signatures, packed_schema)
        .repartitionById(num_buckets, "bucket")
        .transform(
            map_batches,
            count_duplicates,
            "bucket int, owner array<long>, shared array<long>",
        )
        .repartitionById(num_buckets, "bucket")
        .transform(map_batches, sum_counts, "owner long, shared long")
    )


def _pack_by_bucket(
    keys: np.ndarray, num_buckets: int, **columns: np.ndarray
) -> Columns:
    """Hash-partition ``columns`` by ``keys`` into one row of lists per non-empty bucket."""
    bucket_ids = (mix64(keys.view(np.uint64)) % num_buckets).astype(np.int32)
    order = np.argsort(bucket_ids, kind="stable")
    is_bucket_start = is_run_start(bucket_ids[order])
    row_ids = np.cumsum(is_bucket_start) - 1
    num_rows = is_bucket_start.sum()
    lists = {
        name: build_list_array(values[order], row_ids, num_rows)
        for name, values in columns.items()
    }
    return {"bucket": bucket_ids[order][is_bucket_start], **lists}


def _deduplicate_signatures(
    signatures: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the owner of each duplicated occurrence, the distinct signatures, and their owners.

    Duplicated signatures are assigned ``_NO_OWNER`` so that no occurrence is counted twice.
    """
    order = np.argsort(signatures)
    run_starts = is_run_start(signatures[order])
    is_first = np.empty_like(run_starts)
    is_unique = np.empty_like(run_starts)
    is_first[order], is_unique[order] = (
        run_starts,
        run_starts & np.append(run_starts, True)[1:],
    )
    dup_owners = owners[~is_unique & (owners != _NO_OWNER)]
    return (
        dup_owners,
        signatures[is_first],
        np.where(is_unique, owners, _NO_OWNER)[is_first],
    )
