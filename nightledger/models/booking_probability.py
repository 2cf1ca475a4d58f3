"""Predict the probability that an open night is booked by the city's next snapshot.

Bookings cluster shortly before the stay, so the strongest predictor is the lead time at the next
snapshot. The model is a logistic regression on that lead time, the time until the next snapshot,
a weekend flag, the status of adjacent nights and the listing's current booked share.
"""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    exp,
    expr,
    floor,
    greatest,
    lead,
    lit,
    log,
    when,
)

from nightledger.functions.dates import (
    is_weekend_night,
    calendar_months_between,
    next_month,
)
from nightledger.models.linear import LinearModel, fit_logistic
from nightledger.operators.nights import (
    snapshot_history_window,
    count_days,
    has_day,
    listing_months,
    unpack_days,
    with_adjacent_days,
)
from nightledger.operators.scaling import checkpoint_reliably, lookup_join
from nightledger.operators.snapshots import snapshot_sequence
from nightledger.schemas import LISTING_KEYS, SNAPSHOT_KEYS

# These columns have low cardinality, so any number of nights aggregates to a small table of counts.
_FEATURE_INPUT_COLUMNS = [
    "lead_days",
    "gap_months",
    "weekend",
    "booked_neighbours",
    "booked_tenths",
]


def with_next_outcome(months: DataFrame) -> DataFrame:
    """Add the city's previous and next snapshots, and the month's bitmasks in the next snapshot."""
    months = checkpoint_reliably(months)
    history_window = snapshot_history_window()
    in_next_snapshot = lead("snapshot").over(history_window) == col("next_snapshot")
    return lookup_join(months, snapshot_sequence(months), SNAPSHOT_KEYS).withColumns(
        {
            f"next_{mask}": when(
                in_next_snapshot, lead(mask).over(history_window)
            ).otherwise(0)
            for mask in ("open_days", "booked_days")
        }
    )


def open_nights(calendar: DataFrame) -> DataFrame:
    """Return open nights with feature inputs and the ``became_booked`` label (null if unknown)."""
    listing_window = Window.partitionBy(*LISTING_KEYS)
    booked_share = count_days("booked_days").over(listing_window) / count_days(
        "open_days | booked_days"
    ).over(listing_window)
    months = with_adjacent_days(listing_months(calendar)).withColumn(
        "booked_tenths", floor(booked_share * 10)
    )
    horizon = coalesce("next_snapshot", next_month("snapshot"))
    outcome = when(
        has_day("next_open_days | next_booked_days"), has_day("next_booked_days")
    )
    booked_neighbours = expr("bit_get(booked_before, day) + bit_get(booked_after, day)")
    return unpack_days(with_next_outcome(months), "open_days").select(
        *LISTING_KEYS,
        "date",
        "next_snapshot",
        outcome.alias("became_booked"),
        greatest(datediff("date", horizon), lit(0)).alias("lead_days"),
        calendar_months_between("snapshot", horizon).alias("gap_months"),
        is_weekend_night("date").alias("weekend"),
        booked_neighbours.alias("booked_neighbours"),
        "booked_tenths",
    )


def train(nights: DataFrame, cutoff_date: datetime.date) -> LinearModel:
    """Fit the model on the :func:`open_nights` whose outcome was known before ``cutoff_date``."""
    train_df = nights.where(
        (col("next_snapshot") < cutoff_date) & col("became_booked").isNotNull()
    )
    counts = train_df.groupBy(
        *_FEATURE_INPUT_COLUMNS, col("became_booked").cast("int").alias("label")
    ).count()
    features = _build_features()
    return fit_logistic(counts.withColumns(features), list(features), "label", "count")


def score(nights: DataFrame, model: LinearModel) -> DataFrame:
    """Predict the booking ``probability`` for each row of :func:`open_nights`."""
    probability = 1 / (1 + exp(-model.score()))
    return nights.withColumns(_build_features()).select(
        *LISTING_KEYS, "date", "became_booked", probability.alias("probability")
    )


def _build_features() -> dict[str, Column]:
    return {
        "within_weeks": expr("exp(-lead_days / 30)"),
        "within_months": expr("exp(-lead_days / 90)"),
        "log_gap": log("gap_months"),
        "is_weekend": col("weekend").cast("double"),
        "beside_bookings": col("booked_neighbours") / 2,
        "listing_booked_share": col("booked_tenths") / 10,
    }
