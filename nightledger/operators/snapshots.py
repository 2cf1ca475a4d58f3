"""Selecting, combining and ordering snapshots."""

import datetime
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, lit, unix_date

from nightledger.functions.text import quoted
from nightledger.schemas import DAY_KEYS, SNAPSHOT_KEYS


def snapshot_date(year: int | str, month: int | str) -> datetime.date:
    """Return the first day of a snapshot's month. Raises ``ValueError`` unless month is 1 to 12."""
    if int(month) not in range(1, 13):
        raise ValueError(f"month must be from 1 to 12, not {month}")
    return datetime.date(int(year), int(month), 1)


def select_snapshot(
    df: DataFrame, city: str, year: int | str, month: int | str
) -> DataFrame:
    """Filter to the rows of one snapshot."""
    return df.where(
        (col("city") == city) & (col("snapshot") == snapshot_date(year, month))
    )


def select_fields(df: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """Select the snapshot keys and ``fields``, or all columns if no fields are given."""
    return df.select(*SNAPSHOT_KEYS, *map(quoted, fields)) if fields else df


def union_snapshots(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def snapshot_presence(**tables: DataFrame) -> DataFrame:
    """Return every snapshot in any table, with one presence flag per table, named by its keyword."""
    presence_flags = union_snapshots(
        *(
            table.select(*SNAPSHOT_KEYS, lit(True).alias(name))
            for name, table in tables.items()
        )
    )
    return presence_flags.groupBy(*SNAPSHOT_KEYS).agg(
        *((count(name) > 0).alias(name) for name in tables)
    )


def snapshot_sequence(df: DataFrame) -> DataFrame:
    """Return each distinct snapshot with its city's ``previous_snapshot`` and ``next_snapshot``."""
    snapshot_window = Window.partitionBy("city").orderBy("snapshot")
    return (
        df.select(*SNAPSHOT_KEYS)
        .distinct()
        .withColumn("previous_snapshot", lag("snapshot").over(snapshot_window))
        .withColumn("next_snapshot", lead("snapshot").over(snapshot_window))
    )


def previous_snapshot_column() -> Column:
    """Return the city's previous snapshot. Intended for tables with only a few rows per snapshot."""
    snapshot_window = Window.partitionBy("city").orderBy(unix_date("snapshot"))
    return F.max("snapshot").over(
        snapshot_window.rangeBetween(Window.unboundedPreceding, -1)
    )


def landed_before(cutoff: datetime.datetime) -> Column:
    """Return whether a row landed before ``cutoff``. A naive datetime is treated as UTC."""
    if cutoff.tzinfo is None:
        cutoff = cutoff.replace(tzinfo=datetime.UTC)
    return col("landed_at") < lit(cutoff)


def chronological(df: DataFrame) -> DataFrame:
    """Sort daily rows for display: by city, snapshot and stay date."""
    return df.orderBy(*DAY_KEYS)
