"""Joins and rankings that handle data skew, where one key holds a large share of the rows."""

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bit_get,
    broadcast,
    ceil,
    coalesce,
    col,
    conv,
    count,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    shiftright,
    substring,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from nightledger.functions.text import is_in_values, quoted
from nightledger.session import parallelism
from nightledger.storage import get_shared_folder

BROADCAST_SETTING = "spark.nightledger.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

# Maximum keys in an IN-list scan filter. Larger key sets are hashed into a bitmap of _FILTER_BITS.
MAX_FILTER_KEYS = 10_000
_FILTER_BITS = 2**21

# Spark's default auto-broadcast threshold, which applies to a table's estimated size.
_SMALL_TABLE_BYTES = 10 * 2**20

# Input of at least this size per core is read in enough splits to keep all cores busy.
_AMPLE_BYTES_PER_CORE = 128 * 2**20


def checkpoint_reliably(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint directory so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def prevent_inlining(value: Column) -> Column:
    """Wrap an expensive expression so that Spark does not inline it into pushed-down filters."""
    return explode(array(value))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def measure_size_bytes(df: DataFrame) -> int:
    """Compute an upper bound on in-memory size. Supports scalar and numeric array columns only."""
    row_bytes = lit(16 * (len(df.columns) + 1)).cast("bigint")
    for field in df.schema:
        match field.dataType:
            case StringType() | BinaryType():
                row_bytes += coalesce(octet_length(quoted(field.name)), lit(0))
            case ArrayType(elementType=NumericType()):
                row_bytes += 9 * coalesce(array_size(quoted(field.name)), lit(0))
            case ArrayType() | MapType() | StructType():
                raise TypeError(f"cannot measure the nested column {field.name}")
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to the smaller side of a join if it is within the size limit.

    Spark estimates a filtered or aggregated table at about the size of its input, and would shuffle
    the other side before seeing the actual size. So a table whose estimate is too large is
    checkpointed and measured. Above ``spark.nightledger.broadcastBytes`` it uses a shuffle join.
    """
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    if estimate_size_bytes(df) <= min(max_bytes, _SMALL_TABLE_BYTES):
        return broadcast(df)
    df = df if _is_checkpoint_scan(df) else checkpoint_reliably(df)
    return broadcast(df) if measure_size_bytes(df) <= max_bytes else df


def _is_checkpoint_scan(df: DataFrame) -> bool:
    """Return whether ``df`` only filters and projects a checkpoint, and so is cheap to reread."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.nodeName() == "LogicalRDD" and plan.rdd().isCheckpointed()


def skew_aware_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: Sequence[str] = (),
) -> DataFrame:
    """Build an equi-join whose skewed keys AQE can split. Keys in ``nulls_match`` are null-safe."""
    aliases = {key: f"_table_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} {'<=>' if key in nulls_match else '='} {aliases[key]}" for key in keys
    )
    # AQE splits a skewed key only if both sides come directly from a shuffle. This coalesce merges
    # no partitions, but it stops the join from reusing an aggregated lookup table's partitioning.
    lookup = lookup.withColumnsRenamed(aliases).coalesce(2**31 - 1)
    return facts.join(lookup, expr(condition), how).drop(*aliases.values())


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: Sequence[str] = (),
) -> DataFrame:
    """Apply :func:`skew_aware_join`, broadcasting a small ``lookup`` to avoid shuffling ``facts``."""
    return skew_aware_join(facts, broadcast_if_small(lookup), keys, how, nulls_match)


def build_key_filter(
    wanted: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that keeps the rows whose keys are in ``wanted``, which is read eagerly.

    The keys become scan filters for partition pruning and file skipping: IN lists for a small key
    set, and otherwise a bitmap of key hashes. A semi-join removes any false positives.
    """
    wanted = wanted.select(*keys).distinct()
    collected_keys = wanted.limit(MAX_FILTER_KEYS + 1).toArrow()
    if collected_keys.num_rows > MAX_FILTER_KEYS:
        checkpointed_keys = checkpoint_reliably(wanted)
        hash_predicate = _key_hash_predicate(checkpointed_keys)
        return lambda df: lookup_join(
            df.where(hash_predicate), checkpointed_keys, keys, "left_semi"
        )
    filters = [
        is_in_values(key, collected_keys[key].unique().to_pylist(), data_type)
        for key, data_type in wanted.dtypes
    ]

    def filter_by_keys(df: DataFrame) -> DataFrame:
        pruned = reduce(lambda acc, condition: acc.where(condition), filters, df)
        if len(keys) == 1:
            return pruned
        return skew_aware_join(
            pruned, df.sparkSession.createDataFrame(collected_keys), keys, "left_semi"
        )

    return filter_by_keys


def _key_hash_predicate(keys_df: DataFrame) -> Column:
    """Build a fixed-size bitmap predicate matching all of ``keys_df``, with few false positives."""
    key_cols = (col(name).cast(data_type) for name, data_type in keys_df.dtypes)
    bit_index = pmod(xxhash64(*key_cols), _FILTER_BITS).cast("int")
    bits = np.zeros(_FILTER_BITS, bool)
    bits[keys_df.select(bit_index).distinct().toArrow()[0].to_numpy()] = True
    bitmap = lit(np.packbits(bits, bitorder="little").tobytes())
    byte = conv(F.hex(substring(bitmap, shiftright(bit_index, 3) + 1, 1)), 16, 10).cast(
        "int"
    )
    return bit_get(byte, bit_index % 8) == 1


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores, for steps with a high per-row cost.

    A large input already has enough splits and is not shuffled.
    """
    num_cores = parallelism(df.sparkSession)
    if estimate_size_bytes(df) >= num_cores * _AMPLE_BYTES_PER_CORE:
        return df
    return df.repartition(num_cores, *keys)


def repartition_for_aggregation(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before an aggregation, so that no task has to aggregate a whole input split.

    Partial and final aggregation then run in the same task, so this uses twice the session's
    shuffle partitions. AQE does not coalesce them, regardless of how well the rows compress.
    """
    return df.repartition(
        2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def with_row_number(
    df: DataFrame,
    name: str,
    keys: Sequence[str],
    block_id: Column,
    order: Sequence[str],
) -> DataFrame:
    """Add a 1-based row number per key, ordered by ``block_id`` and then ``order``.

    To avoid sorting a whole key in one task, rows are numbered within each block and offset by the
    sizes of the preceding blocks. Also adds ``group_size``, the row count for the key.
    """
    rows = checkpoint_reliably(df.withColumn("_block", block_id))
    group_window = Window.partitionBy(*keys)
    offsets = (
        rows.groupBy(*keys, "_block")
        .count()
        .select(
            *keys,
            "_block",
            (F.sum("count").over(group_window.orderBy("_block")) - col("count")).alias(
                "_offset"
            ),
            F.sum("count").over(group_window).alias("group_size"),
        )
    )
    block_row_number = row_number().over(
        Window.partitionBy(*keys, "_block").orderBy(*order)
    )
    return (
        rows.join(offsets, [*keys, "_block"])
        .withColumn(name, col("_offset") + block_row_number)
        .drop("_block", "_offset")
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    row_id: str,
    tile_rows: int = 512,
) -> DataFrame:
    """Build a many-to-many inner join, salting hot keys to spread their output across tasks.

    AQE balances input bytes, but here the skew is in the output. So each key's left rows are hashed
    by ``row_id`` into salt buckets of about ``tile_rows`` rows, and its right rows are replicated
    once per bucket. Every matching pair is still produced exactly once.
    """
    spark = left.sparkSession
    num_partitions = max(
        parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    hot_keys = broadcast_if_small(
        left.groupBy(*keys)
        .agg(ceil(count("*") / tile_rows).alias("_tiles"))
        .where(col("_tiles") > 1)
    )
    num_salts = coalesce("_tiles", lit(1))
    join_keys = [*keys, "_tile"]

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        df = (
            df.join(hot_keys, list(keys), "left")
            .withColumn("_tile", salt)
            .drop("_tiles")
        )
        return df.repartition(num_partitions, *join_keys)

    salted_left = salt_and_repartition(left, pmod(xxhash64(row_id), num_salts))
    replicated_right = salt_and_repartition(
        right, explode(sequence(lit(0), num_salts - 1))
    )
    return replicated_right.join(salted_left.hint("merge"), join_keys).drop("_tile")
