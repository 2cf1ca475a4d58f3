"""Classify unavailable nights as guest bookings or host blocks.

A calendar shows both as unavailable, which inflates booking counts. The following rules, applied
in order, classify a night as blocked:

``dormant``
    The listing has no open nights.
``weekly``
    The listing is almost never open on that weekday.
``long``
    The night is part of a closure longer than a plausible stay. Only nights that closed between
    the same two snapshots count as one closure, so a gradually booked season is not flagged.

Closures shorter than the minimum stay do not indicate a block: hosts report most as guest stays.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bit_count,
    col,
    count,
    count_if,
    expr,
    unix_date,
    when,
)

from nightledger.models.listing_price import extract_listing_features
from nightledger.operators.nights import (
    count_days,
    has_day,
    listing_months,
    unpack_days,
    weekday_mask,
    with_earlier_observations,
)
from nightledger.operators.scaling import checkpoint_reliably
from nightledger.operators.snapshots import union_snapshots
from nightledger.schemas import LISTING_KEYS, STAY_MONTH_KEYS

BLOCK_KINDS = ["dormant", "weekly", "long"]
MAX_STAY_NIGHTS = 28

# A weekday counts as closed if it is observed at least _MIN_WEEKS times and is open at most
# _CLOSED_RATIO times as often as the listing's most frequently open weekday.
_MIN_WEEKS = 8
_CLOSED_RATIO = 0.1


def corrected_bookings(
    listings: DataFrame, calendar: DataFrame, max_stay_nights: int = MAX_STAY_NIGHTS
) -> DataFrame:
    """Split ``unavailable`` nights into ``booked`` and blocked counts per snapshot and stay month.

    ``unavailable_share`` is the uncorrected rate, and ``occupancy`` is the booked share excluding
    blocked nights. ``guest_nights`` weights booked nights by listing capacity.
    """
    months = checkpoint_reliably(_listing_months_with_history(calendar))
    open_nights = months.select(
        *LISTING_KEYS, "stay_month", bit_count("open_days").alias("available")
    )
    kinds = {"booked": "booked", **{f"blocked_{kind}": kind for kind in BLOCK_KINDS}}
    listing_counts = (
        union_snapshots(_classify_nights(months, max_stay_nights), open_nights)
        .groupBy(*LISTING_KEYS, "stay_month")
        .agg(
            F.sum("available").alias("available"),
            count("kind").alias("unavailable"),
            *(
                count_if(col("kind") == kind).alias(name)
                for name, kind in kinds.items()
            ),
        )
    )
    return (
        listing_counts.join(extract_listing_features(listings), LISTING_KEYS, "left")
        .groupBy(*STAY_MONTH_KEYS)
        .agg(
            *(F.sum(name).alias(name) for name in ["available", "unavailable", *kinds]),
            expr("sum(booked * greatest(accommodates, 0))").alias("guest_nights"),
        )
        .withColumns(
            {
                "unavailable_share": expr("unavailable / (unavailable + available)"),
                "occupancy": expr("try_divide(booked, booked + available)"),
            }
        )
    )


def classify_unavailable_nights(
    calendar: DataFrame, max_stay_nights: int = MAX_STAY_NIGHTS
) -> DataFrame:
    """Label each unavailable night with its ``kind``: ``booked`` or one of :data:`BLOCK_KINDS`."""
    return _classify_nights(
        _listing_months_with_history(calendar), max_stay_nights
    ).drop("stay_month")


def _listing_months_with_history(calendar: DataFrame) -> DataFrame:
    """Return listing months with earlier observations, a dormant flag and a closed-weekday mask."""
    listing_window = Window.partitionBy(*LISTING_KEYS)

    def count_by_weekday(mask: str) -> Column:
        counts = (
            count_days(f"({mask}) & {weekday_mask(day)}").over(listing_window)
            for day in range(7)
        )
        return array(*counts)

    closed_days_sql = " | ".join(
        f"if(seen[{day}] >= {_MIN_WEEKS} AND opened[{day}] <= {_CLOSED_RATIO} * array_max(opened)"
        f" AND array_max(opened) >= {_MIN_WEEKS}, {weekday_mask(day)}, 0)"
        for day in range(7)
    )
    return (
        with_earlier_observations(listing_months(calendar))
        .withColumns(
            {
                "opened": count_by_weekday("open_days"),
                "seen": count_by_weekday("open_days | booked_days"),
            }
        )
        .withColumns(
            {"dormant": array_max("opened") == 0, "shut_days": expr(closed_days_sql)}
        )
        .drop("opened", "seen")
    )


def _classify_nights(months: DataFrame, max_stay_nights: int) -> DataFrame:
    last_open_sql = (
        "get(filter(earlier, e -> bit_get(e.open_days, day) = 1), 0).snapshot"
    )
    nights = unpack_days(months.repartition(*LISTING_KEYS), "booked_days").select(
        *LISTING_KEYS,
        "stay_month",
        "date",
        when(col("dormant"), "dormant")
        .when(has_day("shut_days"), "weekly")
        .alias("habit"),
        expr(last_open_sql).alias("last_open"),
    )
    # Gaps and islands: day number minus row number is constant across consecutive dates.
    partition_keys = [*LISTING_KEYS, "habit", "last_open"]
    row_number = F.row_number().over(
        Window.partitionBy(*partition_keys).orderBy("date")
    )
    closure_length = count("*").over(Window.partitionBy(*partition_keys, "closure"))
    kind = (
        when(col("habit").isNotNull(), col("habit"))
        .when(closure_length > max_stay_nights, "long")
        .otherwise("booked")
    )
    return nights.withColumn("closure", unix_date("date") - row_number).select(
        *LISTING_KEYS, "stay_month", "date", kind.alias("kind")
    )
