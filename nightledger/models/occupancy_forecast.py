"""Forecast each stay month's booked share in the city's next snapshot.

Open nights are booked faster as the stay month approaches. The forecast adds this expected pickup
to the current share, using a fast and a slow booking curve with learned weights.
"""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    expr,
    greatest,
    lead,
    least,
    lit,
    unix_date,
    when,
)

from nightledger.functions.dates import month_start, calendar_months_between, next_month
from nightledger.models.linear import fit_least_squares
from nightledger.operators.calendar import filter_dated_rows
from nightledger.operators.occupancy import booking_counts
from nightledger.operators.scaling import checkpoint_reliably
from nightledger.schemas import SNAPSHOT_KEYS, STAY_MONTH_KEYS

# Time constant of each booking curve: the lead time in months at which it decays to 1/e.
_BOOKING_CURVES = {"late_pickup": 1, "early_pickup": 3}


def forecast_occupancy(calendar: DataFrame, cutoff_date: datetime.date) -> DataFrame:
    """Train on snapshots before ``cutoff_date`` and forecast for those on or after it.

    ``next_share`` is the actual share in the next snapshot, for evaluating the ``forecast``.
    """
    shares = checkpoint_reliably(_monthly_shares(calendar)).withColumns(
        {
            name: _expected_pickup(decay_months)
            for name, decay_months in _BOOKING_CURVES.items()
        }
    )
    labeled_df = shares.where(
        (col("next_snapshot") < cutoff_date) & col("next_share").isNotNull()
    )
    train_df = labeled_df.withColumn("pickup", col("next_share") - col("booked_share"))
    model = fit_least_squares(
        train_df, list(_BOOKING_CURVES), "pickup", intercept=False
    )
    forecast = least(greatest(col("booked_share") + model.score(), lit(0.0)), lit(1.0))
    return shares.where(col("snapshot") >= cutoff_date).select(
        *STAY_MONTH_KEYS, "booked_share", "next_share", forecast.alias("forecast")
    )


def _monthly_shares(calendar: DataFrame) -> DataFrame:
    later_snapshots_window = (
        Window.partitionBy("city")
        .orderBy(unix_date("snapshot").desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    history_window = Window.partitionBy("city", "stay_month").orderBy("snapshot")
    in_next_snapshot = lead("snapshot").over(history_window) == col("next_snapshot")
    return (
        filter_dated_rows(calendar)
        .groupBy(*SNAPSHOT_KEYS, month_start("date").alias("stay_month"))
        .agg(*booking_counts())
        .select(*STAY_MONTH_KEYS, expr("booked / total").alias("booked_share"))
        .withColumn("next_snapshot", F.min("snapshot").over(later_snapshots_window))
        .withColumn(
            "next_share",
            when(in_next_snapshot, lead("booked_share").over(history_window)),
        )
    )


def _expected_pickup(decay_months: int) -> Column:
    """Return the unbooked share times the booking curve's increase up to the next snapshot."""

    def evaluate_curve(as_of: Column) -> Column:
        return exp(
            -greatest(calendar_months_between(as_of, "stay_month"), lit(0))
            / decay_months
        )

    horizon = coalesce("next_snapshot", next_month("snapshot"))
    return (1 - col("booked_share")) * (
        evaluate_curve(horizon) - evaluate_curve(col("snapshot"))
    )
