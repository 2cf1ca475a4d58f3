"""Booked nights per snapshot and stay month, and the metrics derived from them.

A snapshot's *vintage* is the first month of its summary. These operators work on one row per
snapshot and month, so a city's row count is bounded by the time span, regardless of its size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_contains,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    get,
    lag,
    lead,
    lit,
    map_from_entries,
    posexplode,
    product,
    row_number,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    year,
)

from nightledger.functions.dates import (
    month_gap,
    month_label,
    month_range,
    month_start,
    calendar_months_between,
    next_month,
)
from nightledger.operators.calendar import filter_available_nights, filter_dated_rows
from nightledger.operators.scaling import checkpoint_reliably
from nightledger.operators.summary import filter_snapshots_with_listings
from nightledger.schemas import SNAPSHOT_KEYS, STAY_MONTH_KEYS

# Number of stay months that a vintage covers.
HORIZON_MONTHS = 12

# Header of the stay-month column in a wide vintage matrix.
MATRIX_INDEX = "year-month"

_MEASURES = ["available", "booked", "total"]


def sum_by_month(summary: DataFrame) -> DataFrame:
    """Sum a daily summary's counts by stay month, omitting months with no ``days``."""
    return summary.groupBy(*SNAPSHOT_KEYS, month_start("date").alias("stay_month")).agg(
        count("*").alias("days"), *(F.sum(name).alias(name) for name in _MEASURES)
    )


def fill_stay_months(monthly: DataFrame) -> DataFrame:
    """Zero-fill the missing months between each snapshot's first and last stay month."""
    next_stay_month = lead("stay_month").over(
        Window.partitionBy(*SNAPSHOT_KEYS).orderBy("stay_month")
    )
    spans = monthly.withColumn(
        "_last", coalesce(add_months(next_stay_month, -1), "stay_month")
    )
    month_spine = spans.withColumn(
        "_month", explode(month_range("stay_month", "_last"))
    )
    is_original = col("_month") == col("stay_month")
    measures = [name for name in monthly.columns if name not in STAY_MONTH_KEYS]
    return month_spine.select(
        *SNAPSHOT_KEYS,
        col("_month").alias("stay_month"),
        *(when(is_original, col(name)).otherwise(0).alias(name) for name in measures),
    )


def monthly_totals(summary: DataFrame) -> DataFrame:
    """Sum available, booked and total nights for every month in each snapshot's date range."""
    return fill_stay_months(sum_by_month(summary))


def with_vintage(monthly: DataFrame) -> DataFrame:
    """Add ``vintage``, the snapshot's first stay month, which can differ from its file's month."""
    return monthly.withColumn(
        "vintage", F.min("stay_month").over(Window.partitionBy(*SNAPSHOT_KEYS))
    )


def limit_horizon(monthly: DataFrame, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Keep at most the first ``horizon`` stay months of each vintage."""
    if horizon < 1:
        raise ValueError(f"the horizon must be at least one month, not {horizon}")
    return monthly.where(calendar_months_between("vintage", "stay_month") < horizon)


def booking_vintages(summary: DataFrame, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Return booked nights per snapshot and stay month in long format."""
    monthly = limit_horizon(with_vintage(monthly_totals(summary)), horizon)
    return monthly.select(*SNAPSHOT_KEYS, "vintage", "stay_month", "booked")


def latest_per_vintage(vintages: DataFrame) -> DataFrame:
    """Keep only the latest snapshot for each city and vintage."""
    latest_snapshot = F.max("snapshot").over(Window.partitionBy("city", "vintage"))
    return (
        vintages.withColumn("_latest", latest_snapshot)
        .where("snapshot = _latest")
        .drop("_latest")
    )


def fill_vintages(vintages: DataFrame) -> DataFrame:
    """List every month from a city's first vintage to its last, flagging gaps as ``skipped``."""
    city_vintages = vintages.groupBy("city").agg(collect_set("vintage").alias("seen"))
    month_spine = explode(month_range(array_min("seen"), array_max("seen")))
    return city_vintages.withColumn("vintage", month_spine).select(
        "city", "vintage", (~array_contains("seen", col("vintage"))).alias("skipped")
    )


def build_matrix_rows(vintages: DataFrame) -> DataFrame:
    """Build each city's vintage matrix, with one row per stay month.

    The output's ``vintages`` array holds the city's column labels in chronological order, including
    skipped months. ``cells`` holds the corresponding booked nights, null where a vintage does not
    cover the stay month.
    """
    matrix_rows = (
        latest_per_vintage(vintages)
        .groupBy("city", "stay_month")
        .agg(
            map_from_entries(collect_list(struct("vintage", "booked"))).alias("booked"),
            F.min("vintage").alias("first"),
            F.max("vintage").alias("last"),
        )
    )
    city_window = Window.partitionBy("city")
    matrix_rows = matrix_rows.withColumns(
        {
            "months": month_range(
                F.min("first").over(city_window), F.max("last").over(city_window)
            ),
            "row_no": row_number().over(city_window.orderBy("stay_month")),
        }
    )
    return matrix_rows.select(
        "city",
        "row_no",
        month_label("stay_month").alias("year_month"),
        transform("months", month_label).alias("vintages"),
        transform("months", lambda month: try_element_at("booked", month)).alias(
            "cells"
        ),
    )


def explode_matrix_rows(matrix_rows: DataFrame) -> DataFrame:
    """Explode :func:`build_matrix_rows` output into one row per cell, including null cells."""
    cells = matrix_rows.select("*", posexplode("cells").alias("place", "booked"))
    return cells.select(
        "city",
        "year_month",
        get("vintages", "place").alias("vintage"),
        "row_no",
        (col("place") + 1).alias("column_no"),
        "booked",
    )


def vintage_matrix(vintages: DataFrame) -> DataFrame:
    """Build each city's matrix of booked nights by stay month and vintage, one row per cell."""
    return explode_matrix_rows(build_matrix_rows(vintages))


def align_vintages(vintages: DataFrame) -> DataFrame:
    """Pivot the matrices of all cities into one wide table with a shared column per vintage."""
    latest_vintages = checkpoint_reliably(latest_per_vintage(vintages))
    months = month_range(F.min("vintage"), F.max("vintage"))
    labels = latest_vintages.agg(transform(months, month_label)).first()[0] or []
    return (
        latest_vintages.withColumn("label", month_label("vintage"))
        .groupBy("city", "stay_month")
        .pivot("label", labels)
        .sum("booked")
    )


def snapshot_vintages(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the vintage of each snapshot that has one, without computing its summary."""
    first_available_months = (
        filter_available_nights(filter_dated_rows(calendar))
        .groupBy(*SNAPSHOT_KEYS)
        .agg(month_start(F.min("date")).alias("vintage"))
    )
    return filter_snapshots_with_listings(first_available_months, listings)


def vintage_gaps(vintages: DataFrame) -> DataFrame:
    """Count snapshots per city and vintage, and the months skipped since the previous vintage."""
    previous_vintage = lag("vintage").over(
        Window.partitionBy("city").orderBy("vintage")
    )
    first_missing = when(
        col("gap_months") > 0, month_label(next_month("previous_vintage"))
    )
    return (
        vintages.groupBy("city", "vintage")
        .agg(count_distinct("snapshot").alias("snapshots"))
        .withColumn("previous_vintage", previous_vintage)
        .withColumn("gap_months", month_gap("previous_vintage", "vintage"))
        .withColumn("first_missing", first_missing)
    )


def booking_pickup(vintages: DataFrame) -> DataFrame:
    """Compute each stay month's change in booked nights since the previous snapshot covering it."""
    stay_month_window = Window.partitionBy("city", "stay_month").orderBy("snapshot")
    return vintages.select(
        *STAY_MONTH_KEYS,
        "booked",
        lag("snapshot").over(stay_month_window).alias("previous_snapshot"),
        (col("booked") - lag("booked").over(stay_month_window)).alias("pickup"),
    )


def pace_vs_last_year(vintages: DataFrame) -> DataFrame:
    """Compare booked nights with the same stay month and lead time exactly one year earlier."""
    season_window = Window.partitionBy("city", "lead_months", F.month("snapshot"))
    previous_year_window = season_window.orderBy(year("snapshot")).rangeBetween(-1, -1)
    lead_months = calendar_months_between("snapshot", "stay_month")
    return (
        vintages.select(*STAY_MONTH_KEYS, lead_months.alias("lead_months"), "booked")
        .withColumn("booked_last_year", F.max("booked").over(previous_year_window))
        .withColumn("pace", try_divide("booked", "booked_last_year"))
    )


def complete_vintage_triangle(vintages: DataFrame) -> DataFrame:
    """Project the bookings of each city's latest vintage to one month before every stay month.

    Uses the chain-ladder method. The growth factor for a lead time is the ratio of bookings one
    month later to bookings at that lead time. A projection multiplies current bookings by the
    factors of the remaining lead times.
    """
    stay_month_window = Window.partitionBy("city", "stay_month").orderBy("vintage")
    is_consecutive = lead("vintage").over(stay_month_window) == next_month("vintage")
    transitions = latest_per_vintage(vintages).withColumns(
        {
            "lead_months": calendar_months_between("vintage", "stay_month"),
            "before": when(is_consecutive, col("booked")),
            "after": when(is_consecutive, lead("booked").over(stay_month_window)),
            "newest": F.max("vintage").over(Window.partitionBy("city")),
        }
    )
    growth_by_lead = (
        transitions.where(col("lead_months") >= 1)
        .groupBy("city", "newest", "lead_months")
        .agg(
            try_divide(F.sum("after"), F.sum("before")).alias("growth"),
            F.max(when(col("vintage") == col("newest"), col("booked"))).alias("booked"),
        )
    )
    growth_factor = coalesce(when(col("lead_months") > 1, col("growth")), lit(1.0))
    remaining_growth = product(growth_factor).over(
        Window.partitionBy("city").orderBy("lead_months")
    )
    return growth_by_lead.select(
        "city",
        add_months("newest", col("lead_months")).alias("stay_month"),
        col("newest").alias("vintage"),
        "lead_months",
        "booked",
        (col("booked") * remaining_growth).alias("projected"),
    ).where(col("booked").isNotNull())
