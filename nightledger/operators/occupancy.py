"""Booked shares by lead time, season and period. Sold-out dates are included."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    expr,
    floor,
    grouping,
    lit,
    max_by,
    month,
    row_number,
    struct,
    unix_date,
    weekday,
    when,
    year,
)

from nightledger.operators.calendar import (
    asking_price_cents,
    filter_dated_rows,
    is_open,
)
from nightledger.operators.nights import count_days, listing_months
from nightledger.operators.quantiles import quantile, with_cumulative_counts_by_block
from nightledger.operators.scaling import lookup_join
from nightledger.schemas import DAY_KEYS, LISTING_KEYS, SNAPSHOT_KEYS, STAY_MONTH_KEYS

# Lower bounds of the minimum-stay bands, in nights.
MIN_STAY_BANDS = (1, 2, 4, 7, 28)


def daily_bookings(calendar: DataFrame) -> DataFrame:
    """Count ``total`` and ``booked`` calendar rows per snapshot and stay date."""
    return filter_dated_rows(calendar).groupBy(*DAY_KEYS).agg(*booking_counts())


def booking_counts() -> list[Column]:
    """Return the ``total`` and ``booked`` count aggregates for calendar rows."""
    return [count("*").alias("total"), count_if(~is_open()).alias("booked")]


def booking_curve(calendar: DataFrame) -> DataFrame:
    """Compute each city's booked share by lead time, in whole weeks from the snapshot's first date."""
    start_date = F.min("date").over(Window.partitionBy(*SNAPSHOT_KEYS))
    return (
        daily_bookings(calendar)
        .withColumn("lead_week", floor(datediff("date", start_date) / 7).cast("int"))
        .groupBy("city", "lead_week")
        .agg(count_distinct("snapshot").alias("snapshots"), *_pooled_counts())
    )


def rolling_occupancy(
    calendar: DataFrame, window_days: Sequence[int] = (7, 28)
) -> DataFrame:
    """Compute the booked share per date and pooled over each trailing window of calendar days."""
    date_window = Window.partitionBy(*SNAPSHOT_KEYS).orderBy(unix_date("date"))

    def trailing_share(days: int) -> Column:
        window = date_window.rangeBetween(1 - days, 0)
        return (F.sum("booked").over(window) / F.sum("total").over(window)).alias(
            f"share_{days}"
        )

    return daily_bookings(calendar).select(
        *DAY_KEYS,
        expr("booked / total").alias("booked_share"),
        *map(trailing_share, window_days),
    )


def find_demand_spikes(
    calendar: DataFrame, top_n: int = 10, weeks: int = 4
) -> DataFrame:
    """Find the ``top_n`` dates per snapshot whose bookings most exceed their baseline.

    The baseline is the median of the same weekday up to ``weeks`` weeks before and after, so
    neither weekends nor seasonality count as a spike.
    """
    baseline_window = (
        Window.partitionBy(*SNAPSHOT_KEYS, weekday("date"))
        .orderBy(unix_date("date"))
        .rangeBetween(-7 * weeks, 7 * weeks)
    )
    nearby_counts_sql = "sort_array(filter(nearby, other -> other.date != date).booked)"
    median_sql = "(get(levels, int((size(levels) - 1) / 2)) + get(levels, int(size(levels) / 2))) / 2"
    rank_window = Window.partitionBy(*SNAPSHOT_KEYS).orderBy(desc("excess"), "date")
    return (
        daily_bookings(calendar)
        .repartition(*SNAPSHOT_KEYS)
        .withColumn(
            "nearby", collect_list(struct("date", "booked")).over(baseline_window)
        )
        .withColumn("levels", expr(nearby_counts_sql))
        .withColumn("usual", expr(median_sql))
        .withColumn("excess", col("booked") - col("usual"))
        .withColumn("place", row_number().over(rank_window))
        .where((col("place") <= top_n) & (col("excess") > 0))
        .select(*SNAPSHOT_KEYS, "place", "date", "booked", "usual", "excess")
    )


def occupancy_rollup(calendar: DataFrame) -> DataFrame:
    """Roll up occupancy by month, year, city and market, using each date's latest snapshot."""
    latest_counts = (
        daily_bookings(calendar)
        .groupBy("city", "date")
        .agg(*(max_by(name, "snapshot").alias(name) for name in ("total", "booked")))
        .withColumns({"stay_year": year("date"), "stay_month": month("date")})
    )
    level = (
        when(grouping("city") == 1, "all")
        .when(grouping("stay_year") == 1, "city")
        .when(grouping("stay_month") == 1, "year")
        .otherwise("month")
    )
    return (
        latest_counts.rollup("city", "stay_year", "stay_month")
        .agg(level.alias("level"), *_pooled_counts())
        .select(
            "level",
            "city",
            "stay_year",
            "stay_month",
            "total",
            "booked",
            "booked_share",
        )
    )


def weekday_profile(calendar: DataFrame) -> DataFrame:
    """Compute booked share and median asking price by month of year and weekday (Monday = 1).

    Each date is counted once, using its latest snapshot.
    """
    keys = ["city", "month_of_year", "weekday"]
    latest_snapshots = (
        filter_dated_rows(calendar)
        .groupBy("city", "date")
        .agg(F.max("snapshot").alias("snapshot"))
    )
    histogram = (
        lookup_join(calendar, latest_snapshots, DAY_KEYS, "left_semi")
        .groupBy(
            "city",
            month("date").alias("month_of_year"),
            (weekday("date") + 1).alias("weekday"),
            asking_price_cents().alias("cents"),
        )
        .agg(*booking_counts())
    )
    return (
        with_cumulative_counts_by_block(histogram, keys, "cents", "total")
        .groupBy(*keys)
        .agg(*_pooled_counts(), (quantile("cents", 0.5) / 100).alias("median_price"))
        .drop("booked")
    )


def occupancy_without_dormant(calendar: DataFrame) -> DataFrame:
    """Compute monthly booked share with and without dormant listings (those with no open nights)."""
    is_dormant = F.max("open_days").over(Window.partitionBy(*LISTING_KEYS)) == 0
    active_share = expr("try_divide(booked - dormant_nights, nights - dormant_nights)")
    return (
        listing_months(calendar)
        .withColumn("dormant", is_dormant)
        .groupBy(*STAY_MONTH_KEYS)
        .agg(
            count_days("open_days | booked_days").alias("nights"),
            count_days("booked_days").alias("booked"),
            count_days("if(dormant, booked_days, 0)").alias("dormant_nights"),
        )
        .withColumns(
            {"booked_share": expr("booked / nights"), "active_share": active_share}
        )
    )


def minimum_stay_profile(
    calendar: DataFrame, bands: Sequence[int] = MIN_STAY_BANDS
) -> DataFrame:
    """Compute supply share and booked share per snapshot and minimum-stay band.

    A band spans ``from_nights`` up to the next band; it is null if there is no valid minimum stay.
    Hosts typically respond to short-term rental restrictions by switching to month-long minimums.
    """
    band = array_max(
        F.filter(lit(list(bands)), lambda bound: bound <= col("minimum_nights"))
    )
    supply_share = col("total") / F.sum("total").over(
        Window.partitionBy(*SNAPSHOT_KEYS)
    )
    return (
        filter_dated_rows(calendar)
        .groupBy(*SNAPSHOT_KEYS, "minimum_nights")
        .agg(*booking_counts())
        .withColumn("from_nights", band)
        .groupBy(*SNAPSHOT_KEYS, "from_nights")
        .agg(*_pooled_counts())
        .withColumn("supply_share", supply_share)
    )


def _pooled_counts() -> list[Column]:
    total, booked = F.sum("total"), F.sum("booked")
    return [
        total.alias("total"),
        booked.alias("booked"),
        (booked / total).alias("booked_share"),
    ]
