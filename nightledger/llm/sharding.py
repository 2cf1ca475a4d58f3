"""Split a corpus into byte-balanced shards using only the DataFrame API.

Uses the histogram sort of Kale and Krishnan, "A Comparison Based Parallel Sorting Algorithm"
(1993). The splitter search reads only keys and sizes, and collects only one histogram bucket per
probe. The documents themselves are shuffled once.
"""

import math
from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    floor,
    get,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    row_number,
    substring,
    when,
    xxhash64,
)

from nightledger.llm.frames import (
    literal_array,
    materialize,
    private_name,
    text_or_empty,
)

_PROBES_PER_SPLITTER = 16
_MIN_PROBES = 2048
_HASH_DIGITS = 16


class _Splitter(NamedTuple):
    """A partition's upper bound, cumulative row count, and whether tied keys blocked the split."""

    key: str
    rows: int
    tied: bool


def assign_shards(
    docs: DataFrame,
    shards: int = 16,
    tolerance: float = 0.005,
    seed: int = 0,
    scatter_copies: bool = False,
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus 1), ``shard`` and ``slot`` (0-based position in the shard).

    Documents are ordered by a seeded hash of their text, then of their id. This randomizes the
    order and keeps duplicate texts together unless balancing requires a split. Each shard boundary
    is within ``tolerance`` times the shard size of its target, or at the nearer end of a document
    too large to allow that. Shards are further range-partitioned, so no task sorts a whole shard.

    Duplicate texts get adjacent slots and would land in the same training batch. ``scatter_copies``
    spreads them across their partition instead, adding a second sort per task but no extra shuffle.

    A null text has size 1. Duplicate rows each get their own slot and are split like other
    duplicate texts. With fewer documents than shards, some shards are empty.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitions_per_shard = math.ceil(shuffle_partitions / shards)
    key_col, row_id_col, dup_rank_col, partition_col = map(
        private_name, ("key", "serial", "copy", "range")
    )

    def hash_to_hex(value: Column | str) -> Column:
        return lpad(F.hex(xxhash64(lit(seed), value)), _HASH_DIGITS, "0")

    def compute_splitters(df: DataFrame) -> list[_Splitter]:
        key_sizes = materialize(df.select(col(key_col).alias("key"), "size"))
        return _find_splitters(key_sizes, shards, partitions_per_shard, tolerance)

    size = octet_length(text_or_empty()).cast("bigint") + 1
    docs = docs.withColumns(
        {
            "size": size,
            key_col: concat(hash_to_hex(text_or_empty()), hash_to_hex("doc_id")),
        }
    )
    splitters = compute_splitters(docs)
    if any(splitter.tied for splitter in splitters):
        # Break ties between duplicate rows with a row id, materialized to survive task retries.
        docs = materialize(docs.withColumn(row_id_col, monotonically_increasing_id()))
        docs = docs.withColumn(key_col, concat(key_col, hash_to_hex(row_id_col)))
        splitters = compute_splitters(docs)

    row_offsets = [0, *(splitter.rows for splitter in splitters)]
    slot_offsets = (
        offset - row_offsets[i - i % partitions_per_shard]
        for i, offset in enumerate(row_offsets)
    )
    docs = docs.withColumn(
        partition_col,
        _count_below(col(key_col), [splitter.key for splitter in splitters]),
    )
    docs = docs.repartitionById(shards * partitions_per_shard, partition_col)
    sort_keys = [key_col]
    if scatter_copies:
        # Exclude the row id from the hash because it depends on the input partitioning.
        doc_key = substring(key_col, 1, 2 * _HASH_DIGITS)
        dup_window = Window.partitionBy(partition_col, doc_key).orderBy(key_col)
        docs = docs.withColumn(dup_rank_col, row_number().over(dup_window))
        sort_keys = [xxhash64(doc_key, dup_rank_col), key_col, dup_rank_col]
    row_index = (
        row_number().over(Window.partitionBy(partition_col).orderBy(*sort_keys)) - 1
    )
    return (
        docs.withColumn(
            "shard", floor(col(partition_col) / partitions_per_shard).cast("int")
        )
        .withColumn(
            "slot",
            literal_array(slot_offsets, "bigint")[col(partition_col)] + row_index,
        )
        .drop(key_col, row_id_col, dup_rank_col, partition_col)
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard to a new ``path``, with each file sorted by slot."""
    sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _find_splitters(
    key_sizes: DataFrame, shards: int, partitions_per_shard: int, tolerance: float
) -> list[_Splitter]:
    """Find all partition boundaries, refining the histogram around those outside tolerance."""
    n_partitions = shards * partitions_per_shard
    splitters = []
    pending = range(1, n_partitions)
    probes = set()
    while pending and (buckets := _compute_histogram(key_sizes, sorted(probes))):
        cumulative_bytes = [0, *accumulate(bucket.bytes for bucket in buckets)]
        cumulative_rows = [0, *accumulate(bucket.rows for bucket in buckets)]
        edge_keys = ["", *(bucket.last for bucket in buckets)]
        partition_bytes = cumulative_bytes[-1] / n_partitions
        buckets_to_refine: dict[int, Row] = {}
        for boundary in pending:
            target_offset = boundary * partition_bytes
            upper_edge = bisect_left(cumulative_bytes, target_offset)
            edge = min(
                upper_edge - 1,
                upper_edge,
                key=lambda i: abs(cumulative_bytes[i] - target_offset),
            )
            max_error = (
                0.25
                if boundary % partitions_per_shard
                else min(0.25, tolerance * partitions_per_shard)
            )
            exceeds_tolerance = (
                abs(cumulative_bytes[edge] - target_offset)
                > max_error * partition_bytes
            )
            bucket = buckets[upper_edge - 1]
            if exceeds_tolerance and bucket.first != bucket.last:
                buckets_to_refine[boundary] = bucket
            else:
                is_tied = exceeds_tolerance and bucket.rows > 1
                splitters.append(
                    _Splitter(edge_keys[edge], cumulative_rows[edge], is_tied)
                )
        pending = list(buckets_to_refine)
        probes = _generate_probes(list(buckets_to_refine.values()))
    return sorted(splitters)


def _generate_probes(buckets: Sequence[Row]) -> set[str]:
    """Return keys that bound and evenly subdivide each bucket. Repeated buckets get more probes."""
    probes_per_bucket = max(_PROBES_PER_SPLITTER, _MIN_PROBES // max(len(buckets), 1))
    probe_counts: dict[tuple[str, str], int] = {}
    for bucket in buckets:
        probe_counts[bucket.first, bucket.last] = (
            probe_counts.get((bucket.first, bucket.last), 0) + probes_per_bucket
        )
    probes = set()
    for (min_key, max_key), count in probe_counts.items():
        low, high = max(int(min_key, 16) - 1, 0), int(max_key, 16)
        probes |= {
            f"{low + (high - low) * i // count:0{len(min_key)}X}"
            for i in range(count + 1)
        }
    return probes


def _compute_histogram(key_sizes: DataFrame, probes: Sequence[str]) -> list[Row]:
    """Collect exact byte and row counts and min/max keys for each bucket between probes."""
    buckets = key_sizes.groupBy(_count_below(col("key"), probes).alias("bucket")).agg(
        F.sum("size").alias("bytes"),
        F.count("*").alias("rows"),
        F.min("key").alias("first"),
        F.max("key").alias("last"),
    )
    return sorted(buckets.collect())


def _count_below(key: Column, sorted_keys: Sequence[str]) -> Column:
    """Count the entries of ascending ``sorted_keys`` less than ``key``, using binary search."""
    bounds = literal_array(sorted_keys, "string")
    steps = literal_array(
        (2**n for n in reversed(range(len(sorted_keys).bit_length()))), "int"
    )

    def advance(acc: Column, step: Column) -> Column:
        return when(get(bounds, acc + step - 1) < key, acc + step).otherwise(acc)

    return aggregate(steps, lit(0), advance)
