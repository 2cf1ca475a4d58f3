"""Exact quantiles from a histogram.

Spark's built-in ``percentile`` collects each group's values in one in-memory map. Counting by value
first reduces a group to its distinct values before the shuffle, and the window over them can
spill to disk. High-cardinality groups are split into blocks that are sorted in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    expr,
    floor,
    isnotnull,
    lit,
    shiftright,
    when,
)

from nightledger.operators.scaling import checkpoint_reliably, lookup_join

# Integers that differ only in this many low bits share a block, which bounds the rows per block.
_BLOCK_BITS = 16


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Prepare a histogram for this module's quantile aggregates, which ignore null values.

    Adds ``_through``, the cumulative count up to and including the row, and the group's ``_size``.
    """
    value_window = Window.partitionBy(*keys).orderBy(value_col)
    value_count = F.sum(when(col(value_col).isNotNull(), col(weight_col)))
    running_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    group_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {
            "_through": value_count.over(running_window),
            "_size": value_count.over(group_window),
        }
    )


def with_cumulative_counts_by_block(
    histogram: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Like :func:`with_cumulative_counts`, for integer values and non-null keys.

    To avoid sorting a whole group in one task, counts are accumulated within each block and offset
    by the sizes of the preceding blocks. Also adds ``peak``, the group's maximum value.
    """
    block_keys = [*keys, "_block"]
    block_id = coalesce(shiftright(value_col, _BLOCK_BITS), lit(0))
    rows = checkpoint_reliably(histogram.withColumn("_block", block_id))
    block_sizes = (
        rows.where(isnotnull(value_col))
        .groupBy(*block_keys)
        .agg(F.sum(weight_col).alias("_weight"), F.max(value_col).alias("peak"))
    )
    offsets = with_cumulative_counts(block_sizes, keys, "_block", "_weight").select(
        *block_keys,
        expr("_through - _weight AS _below"),
        "_size",
        F.max("peak").over(Window.partitionBy(*keys)).alias("peak"),
    )
    joined = lookup_join(
        with_cumulative_counts(rows, block_keys, value_col, weight_col).drop("_size"),
        offsets,
        block_keys,
    )
    return joined.withColumn("_through", expr("_below + _through")).drop(
        "_block", "_below"
    )


def quantile_bounds(value_col: str, q: float) -> tuple[Column, Column]:
    """Return aggregates for the two adjacent values that bound quantile ``q``."""
    if not 0 <= q <= 1:
        raise ValueError(f"a quantile lies between 0 and 1, not at {q}")
    position = (col("_size") - 1) * q
    return (
        F.min(when(col("_through") > floor(position), col(value_col))),
        F.min(when(col("_through") > ceil(position), col(value_col))),
    )


def quantile(value_col: str, q: float) -> Column:
    """Return an aggregate for quantile ``q``, linearly interpolated between adjacent values."""
    lower, upper = quantile_bounds(value_col, q)
    position = (F.max("_size") - 1) * float(q)
    return lower + (upper - lower) * (position - floor(position))


def median_by_key(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of ``value_col`` per key as ``output_col``."""
    histogram = with_cumulative_counts(
        df.groupBy(*keys, value_col).count(), keys, value_col, "count"
    )
    return histogram.groupBy(*keys).agg(quantile(value_col, 0.5).alias(output_col))
