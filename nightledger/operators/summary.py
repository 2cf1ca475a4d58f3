"""Availability and price statistics per stay date.

The summary scans the calendar twice. The first pass computes night counts and the mean price per
date, and the second computes statistics for the offers at or above that mean. Both use partial
aggregation before the shuffle, so no task has to hold all rows for a date.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    greatest,
    hypot,
    least,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from nightledger.functions.money import cents_to_double, exact_sum, price_cents
from nightledger.functions.numbers import available_ratio, booked_nights
from nightledger.functions.text import reusable
from nightledger.operators.calendar import (
    asking_price_cents,
    filter_available_nights,
    filter_dated_rows,
    is_open,
    filter_priced_offers,
    join_qualifying_listings,
    with_weights,
)
from nightledger.operators.listings import QUALITY_THRESHOLD, listing_weights
from nightledger.operators.quantiles import quantile, with_cumulative_counts_by_block
from nightledger.operators.scaling import checkpoint_reliably, lookup_join
from nightledger.schemas import DAY_KEYS, SNAPSHOT_KEYS, SUMMARY_SCHEMA

PRICE_STATISTICS = [
    "min_price",
    "max_price",
    "mean_price",
    "std_price",
    "total_accommodates",
]

# Aggregates that do not require prices to be ordered within each date.
_ORDER_INDEPENDENT_AGGREGATES = {
    "count",
    "distinct",
    "capacity",
    "min",
    "max",
    "sum",
    "mean",
}


def total_by_date(calendar: DataFrame) -> DataFrame:
    """Count the rows per stay date as ``total``."""
    return filter_dated_rows(calendar).groupBy(*DAY_KEYS).agg(count("*").alias("total"))


def available_by_date(calendar: DataFrame) -> DataFrame:
    """Count the available rows per stay date as ``available``, omitting dates with none."""
    return total_by_date(filter_available_nights(calendar)).withColumnRenamed(
        "total", "available"
    )


def availability_counts(
    listings: DataFrame,
    calendar: DataFrame,
    threshold: float = QUALITY_THRESHOLD,
    keep_sold_out: bool = False,
) -> DataFrame:
    """Compute the counts and availability ratio of :func:`daily_summary` without reading prices."""
    weighted = with_weights(
        filter_dated_rows(calendar), _get_duplicate_listings(listings, threshold)
    )
    daily_counts = weighted.groupBy(*DAY_KEYS).agg(*_night_count_aggregates())
    return _add_booking_metrics(
        filter_snapshots_with_listings(daily_counts, listings), keep_sold_out
    )


def daily_summary(
    listings: DataFrame,
    calendar: DataFrame,
    threshold: float = QUALITY_THRESHOLD,
    keep_sold_out: bool = False,
) -> DataFrame:
    """Summarize availability, bookings and prices per stay date for snapshots in both inputs.

    The counts cover all rows. The price statistics and ``total_accommodates`` cover only the
    available rows priced at or above that date's mean. Dates with no availability are dropped
    unless ``keep_sold_out`` is set.
    """
    return DailySummaryStages(listings, calendar, threshold).summary(keep_sold_out)


@dataclass(frozen=True)
class DailySummaryStages:
    """The two passes of :func:`daily_summary`, exposed so that jobs can reuse the first."""

    listings: DataFrame
    calendar: DataFrame
    threshold: float = QUALITY_THRESHOLD

    @cached_property
    def days(self) -> DataFrame:
        """Counts, mean price (rounded up) and maximum price per date, including the null date."""
        cents, copies = col("cents"), col("copies")
        calendar_with_cents = self.calendar.withColumn("cents", asking_price_cents())
        daily_totals = (
            with_weights(calendar_with_cents, self._weights.where(copies > 1))
            .groupBy(*DAY_KEYS)
            .agg(
                *_night_count_aggregates(),
                *_price_total_aggregates(),
                F.max(cents).alias("peak"),
            )
        )
        return checkpoint_reliably(
            daily_totals.select(
                *DAY_KEYS, "available", "total", "peak", _ceil_mean_cents()
            )
        )

    def summary(self, keep_sold_out: bool = False) -> DataFrame:
        """Run the second pass, unioning the daily counts into its input as null-price rows."""
        daily_totals = self.days.where("date IS NOT NULL")
        price_bounds = daily_totals.where("peak IS NOT NULL").drop("available", "total")
        priced = filter_priced_offers(self.calendar).select(
            *DAY_KEYS, "listing_id", "cents"
        )
        above_mean = lookup_join(priced, price_bounds, DAY_KEYS, "inner").where(
            "cents >= least_above"
        )
        weighted = with_weights(above_mean, self._weights).withColumnRenamed(
            "copies", "available"
        )
        counts = daily_totals.selectExpr(*DAY_KEYS, "available AS open", "total")
        daily_stats = (
            weighted.unionByName(counts, allowMissingColumns=True)
            .groupBy(*DAY_KEYS)
            .agg(
                expr("sum(open) AS available"),
                expr("sum(total) AS total"),
                expr("sum(capacity) AS total_accommodates"),
                *_price_stat_aggregates(),
            )
        )
        return _add_booking_metrics(
            filter_snapshots_with_listings(daily_stats, self.listings), keep_sold_out
        ).select(*SUMMARY_SCHEMA)

    @cached_property
    def _weights(self) -> DataFrame:
        return checkpoint_reliably(listing_weights(self.listings, self.threshold))


def price_stats(
    listings: DataFrame, calendar: DataFrame, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Compute daily price statistics and guest capacity over all available rows, priced or not."""
    offers = filter_available_nights(filter_dated_rows(calendar)).withColumn(
        "cents", price_cents("price")
    )
    # Spark has no weighted variance, so aggregate rows of equal weight first, then pool the groups.
    stats_by_weight = (
        with_weights(offers, listing_weights(listings, threshold))
        .groupBy(*DAY_KEYS, "copies")
        .agg(
            (count("cents") * col("copies")).alias("available"),
            F.min("cents").alias("least"),
            F.max("cents").alias("greatest"),
            avg("cents").alias("cents"),
            var_pop("cents").alias("variance"),
            F.sum("capacity").alias("capacity"),
        )
        .withColumn("peak", F.max("cents").over(Window.partitionBy(*DAY_KEYS)))
    )
    within_group_variance = try_divide(
        expr("sum(variance * available)"), F.sum("available") - 1
    )
    daily_stats = stats_by_weight.groupBy(*DAY_KEYS).agg(
        cents_to_double(F.min("least")).alias("min_price"),
        cents_to_double(F.max("greatest")).alias("max_price"),
        price_aggregate("mean").alias("mean_price"),
        hypot(price_aggregate("std"), sqrt(within_group_variance) / 100).alias(
            "std_price"
        ),
        F.sum("capacity").alias("total_accommodates"),
    )
    return filter_snapshots_with_listings(daily_stats, listings)


def above_mean_price_stats(
    listings: DataFrame, calendar: DataFrame, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the price statistics of :func:`daily_summary` for the dates that have a price."""
    summary = daily_summary(listings, calendar, threshold)
    return summary.where(col("min_price").isNotNull()).select(
        *DAY_KEYS, *PRICE_STATISTICS
    )


def attach_price_stats(counts: DataFrame, stats: DataFrame) -> DataFrame:
    """Left-join daily price statistics onto the daily counts; dates without prices get nulls."""
    return counts.join(stats, DAY_KEYS, "left")


def custom_price_stats(
    listings: DataFrame,
    calendar: DataFrame,
    aggregates: Mapping[str, str | Column],
    threshold: float = QUALITY_THRESHOLD,
) -> DataFrame:
    """Compute the given aggregates per stay date over the available rows that have a price.

    ``aggregates`` maps each output column to one of ``count``, ``distinct``, ``sum``, ``min``,
    ``max``, ``mean``, ``std``, ``median``, ``capacity`` or a percentile such as ``p90``. Any Spark
    aggregate expression over the columns of :func:`price_histogram` is also accepted. Percentiles
    are exact, and no task has to hold all of a date's distinct prices.
    """
    if not aggregates:
        raise ValueError("name at least one aggregate")
    agg_exprs = [
        (price_aggregate(spec) if isinstance(spec, str) else spec).alias(name)
        for name, spec in aggregates.items()
    ]
    histogram = price_histogram(listings, calendar, threshold)
    if not all(
        isinstance(spec, str) and spec in _ORDER_INDEPENDENT_AGGREGATES
        for spec in aggregates.values()
    ):
        histogram = with_cumulative_counts_by_block(
            histogram, DAY_KEYS, "cents", "available"
        )
    return filter_snapshots_with_listings(
        histogram.groupBy(*DAY_KEYS).agg(*agg_exprs), listings
    )


def attach_daily_mean(
    listings: DataFrame, calendar: DataFrame, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return available, priced rows with their date's ``day_mean`` and an ``above_mean`` flag."""
    priced = filter_priced_offers(filter_dated_rows(calendar))
    daily_totals = (
        with_weights(priced, _get_duplicate_listings(listings, threshold))
        .groupBy(*DAY_KEYS)
        .agg(*_price_total_aggregates())
    )
    daily_means = filter_snapshots_with_listings(daily_totals, listings).select(
        *DAY_KEYS,
        cents_to_double(col("sum_cents").cast("double") / col("nights")).alias(
            "day_mean"
        ),
        _ceil_mean_cents(),
    )
    return join_qualifying_listings(
        lookup_join(priced, daily_means, DAY_KEYS, "inner"), listings, threshold
    ).select(
        *DAY_KEYS,
        "listing_id",
        cents_to_double("cents").alias("price"),
        "day_mean",
        (col("cents") >= col("least_above")).alias("above_mean"),
    )


def above_mean_nights(
    listings: DataFrame, calendar: DataFrame, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the available rows priced at or above the daily mean, as used for summary prices."""
    return (
        attach_daily_mean(listings, calendar, threshold)
        .where("above_mean")
        .drop("above_mean")
    )


def price_histogram(
    listings: DataFrame, calendar: DataFrame, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Sum the ``available`` nights and guest ``capacity`` by date and price in ``cents``."""
    return (
        with_weights(
            filter_priced_offers(filter_dated_rows(calendar)),
            listing_weights(listings, threshold),
        )
        .groupBy(*DAY_KEYS, "cents")
        .agg(F.sum("copies").alias("available"), F.sum("capacity").alias("capacity"))
    )


@reusable
def price_aggregate(name: str) -> Column:
    """Build the aggregate expression for ``name`` over a price histogram."""
    cents = col("cents")
    weight = when(cents.isNotNull(), col("available"))
    match name:
        case "count":
            return F.sum(weight)
        case "distinct":
            return count(cents)
        case "capacity":
            return F.sum("capacity")
        case "min":
            return cents_to_double(F.min(cents))
        case "max":
            return cents_to_double(F.max(cents))
        case "sum":
            return F.sum(cents.cast("double") * weight) / 100
        case "mean":
            mean = F.sum(cents.cast("double") * weight) / F.sum(weight)
            # Clamp to [min, max]: rounding error on extreme prices can push the mean out of range.
            return cents_to_double(least(greatest(mean, F.min(cents)), F.max(cents)))
        case "std":
            # Shift by the date's max price to keep the squares small and avoid cancellation error.
            offset = (cents - col("peak")).cast("double")
            total_weight = F.sum(weight)
            sum_of_squares = (
                F.sum(offset * offset * weight)
                - F.sum(offset * weight) ** 2 / total_weight
            )
            return sqrt(try_divide(F.abs(sum_of_squares), total_weight - 1)) / 100
        case "median":
            return price_aggregate("p50")
        case _ if re.fullmatch(r"p\d+(\.\d+)?", name):
            return quantile("cents", float(name[1:]) / 100) / 100
    raise ValueError(f"unknown price aggregate {name!r}")


def filter_snapshots_with_listings(
    aggregated: DataFrame, listings: DataFrame
) -> DataFrame:
    """Drop the snapshots that have no listings."""
    # Use an inner join: Spark would push a semi-join below the aggregation and probe every row.
    return lookup_join(
        aggregated, listings.select(*SNAPSHOT_KEYS).distinct(), SNAPSHOT_KEYS, "inner"
    )


@reusable
def _price_total_aggregates() -> list[Column]:
    cents, copies = col("cents"), col("copies")
    priced_nights = F.sum(when(cents.isNotNull(), copies))
    return [exact_sum(cents, copies).alias("sum_cents"), priced_nights.alias("nights")]


def _ceil_mean_cents() -> Column:
    """Return the exact mean price, rounded up to whole cents."""
    return expr("sum_cents div nights + if(sum_cents % nights > 0, 1, 0)").alias(
        "least_above"
    )


def _get_duplicate_listings(listings: DataFrame, threshold: float) -> DataFrame:
    """Return the weights of duplicate listings, the only ones that affect counts.

    There are few of them, so they can be joined without shuffling the calendar.
    """
    return listing_weights(listings, threshold).where(col("copies") > 1)


@reusable
def _night_count_aggregates() -> list[Column]:
    return [
        F.sum(when(is_open(), col("copies")).otherwise(0)).alias("available"),
        F.sum("copies").alias("total"),
    ]


def _price_stat_aggregates() -> list[Column]:
    return [
        price_aggregate(name).alias(f"{name}_price")
        for name in ("min", "max", "mean", "std")
    ]


def _add_booking_metrics(daily_counts: DataFrame, keep_sold_out: bool) -> DataFrame:
    if not keep_sold_out:
        daily_counts = daily_counts.where(col("available") > 0)
    return daily_counts.withColumns(
        {
            "booked": booked_nights("available", "total"),
            "available_ratio": available_ratio("available", "total"),
        }
    )
