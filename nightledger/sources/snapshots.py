"""The input protocol for summary jobs, and a DataFrame-backed implementation."""

import datetime
from dataclasses import dataclass
from typing import Protocol, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from nightledger.operators.scaling import build_key_filter
from nightledger.operators.snapshots import snapshot_presence
from nightledger.schemas import SNAPSHOT_KEYS


class SnapshotSource(Protocol):
    """A source of snapshots: either :class:`LoadedSnapshots` or a download folder."""

    @property
    def spark(self) -> SparkSession:
        """The Spark session used to read the snapshots."""

    @property
    def listings(self) -> DataFrame:
        """The listing rows."""

    @property
    def calendar(self) -> DataFrame:
        """The calendar rows."""

    def snapshots(self) -> DataFrame:
        """Return the keys of potentially complete snapshots without scanning calendar data."""

    def status(self, calendar_keys: DataFrame | None = None) -> DataFrame:
        """Return each snapshot with the ``problem`` that prevents summarizing it, if any.

        Pass any DataFrame with the calendar's snapshot keys as ``calendar_keys`` to avoid a rescan.
        """

    def select(
        self, city: str | None = None, snapshot: datetime.date | None = None
    ) -> Self:
        """Return this source filtered by city, snapshot month or both."""

    def only(self, snapshots: DataFrame) -> Self:
        """Return this source filtered to the given snapshots."""


@dataclass(frozen=True)
class LoadedSnapshots:
    """A snapshot source backed by listings and calendar DataFrames."""

    listings: DataFrame
    calendar: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.calendar.sparkSession

    def snapshots(self) -> DataFrame:
        return self.listings.select(*SNAPSHOT_KEYS).distinct()

    def status(self, calendar_keys: DataFrame | None = None) -> DataFrame:
        calendar = self.calendar if calendar_keys is None else calendar_keys
        presence = snapshot_presence(listings=self.listings, calendar=calendar)
        problem = when(~col("listings"), "no listings").when(
            ~col("calendar"), "no calendar"
        )
        return presence.select(*SNAPSHOT_KEYS, problem.alias("problem"))

    def select(
        self, city: str | None = None, snapshot: datetime.date | None = None
    ) -> Self:
        condition = lit(True)
        if city is not None:
            condition &= col("city") == city
        if snapshot is not None:
            condition &= col("snapshot") == snapshot
        return self.where(condition)

    def only(self, snapshots: DataFrame) -> Self:
        key_filter = build_key_filter(snapshots, SNAPSHOT_KEYS)
        return type(self)(key_filter(self.listings), key_filter(self.calendar))

    def where(self, condition: Column) -> Self:
        """Filter both tables by ``condition``."""
        return type(self)(
            self.listings.where(condition), self.calendar.where(condition)
        )

    def arrivals(self) -> DataFrame:
        """Return the row count (``rows``) and latest ``landed_at`` per snapshot and ``kind``."""
        listings, calendar = (
            df.select(*SNAPSHOT_KEYS, lit(kind).alias("kind"), "landed_at")
            for kind, df in (("listings", self.listings), ("calendar", self.calendar))
        )
        aggregations = (F.max("landed_at").alias("landed_at"), count("*").alias("rows"))
        return (
            listings.union(calendar).groupBy(*SNAPSHOT_KEYS, "kind").agg(*aggregations)
        )
