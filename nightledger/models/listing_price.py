"""Predict a listing's fair asking price from its features alone.

The log price is the sum of three terms: capacity and room type effects shared by all cities, a
city intercept that absorbs currency differences, and a neighbourhood premium. Room type, city and
neighbourhood effects stay in DataFrames, so the model's size on any one machine does not grow with
their cardinality.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    expr,
    lit,
    log,
    lower,
    try_divide,
)

from nightledger.functions.text import strip
from nightledger.models.linear import fit_least_squares
from nightledger.operators.pricing import median_listing_prices
from nightledger.operators.scaling import checkpoint_reliably, lookup_join
from nightledger.schemas import LISTING_KEYS, SNAPSHOT_KEYS

_CAPACITY_FEATURES = {
    "log_capacity": "ln(greatest(accommodates, 1))",
    "capacity_unknown": "if(accommodates >= 1, 0D, 1D)",
}

# Pseudo-count that shrinks room type and neighbourhood effects towards zero.
_PRIOR_EXAMPLES = 2


def predict_latest_prices(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return ``price`` and ``predicted_price`` for the listings in each city's latest snapshot.

    The model is trained on all earlier snapshots, with the latest snapshot held out.
    """
    examples = checkpoint_reliably(
        median_listing_prices(calendar).join(
            extract_listing_features(listings), LISTING_KEYS
        )
    )
    latest_snapshots = examples.groupBy("city").agg(F.max("snapshot").alias("latest"))
    examples = lookup_join(examples, latest_snapshots, ["city"]).withColumn(
        "log_price", log("price")
    )
    examples = examples.withColumns(
        {name: expr(sql) for name, sql in _CAPACITY_FEATURES.items()}
    )
    room_effects = checkpoint_reliably(
        _estimate_room_type_effects(examples.where("snapshot < latest"))
    )
    feature_cols = [*_CAPACITY_FEATURES, *room_effects.drop("room_type").columns]
    examples = lookup_join(
        examples, room_effects, ["room_type"], nulls_match=["room_type"]
    )
    examples = checkpoint_reliably(examples.fillna(0.0, feature_cols))
    train_df = examples.where("snapshot < latest")
    holdout_df = examples.where("snapshot = latest")

    feature_effect = fit_least_squares(
        _demean_by_city(train_df, feature_cols), feature_cols, "log_price"
    ).score()
    residual_sums = checkpoint_reliably(
        train_df.groupBy("city", "neighbourhood").agg(
            count("*").alias("examples"),
            F.sum(col("log_price") - feature_effect).alias("rest"),
        )
    )
    mean_residual = try_divide(F.sum("rest"), F.sum("examples")).alias("level")
    global_intercept = residual_sums.agg(mean_residual).first().level or 0.0
    joined_df = lookup_join(
        holdout_df, residual_sums.groupBy("city").agg(mean_residual), ["city"]
    )
    joined_df = lookup_join(joined_df, residual_sums, ["city", "neighbourhood"])
    premium = expr(
        f"coalesce((rest - examples * level) / (examples + {_PRIOR_EXAMPLES}), 0)"
    )
    log_price = feature_effect + coalesce("level", lit(global_intercept)) + premium
    predicted_price = exp(log_price).alias("predicted_price")
    return joined_df.select("city", "listing_id", "snapshot", "price", predicted_price)


def extract_listing_features(listings: DataFrame) -> DataFrame:
    """Deduplicate listings per snapshot, trimming and lowercasing their categorical features."""
    return listings.groupBy(*SNAPSHOT_KEYS, col("id").alias("listing_id")).agg(
        F.max("accommodates").alias("accommodates"),
        *(
            F.min(lower(strip(name))).alias(name)
            for name in ("room_type", "neighbourhood")
        ),
    )


def _estimate_room_type_effects(train_df: DataFrame) -> DataFrame:
    """Estimate each room type's deviation from the city means in log price and capacity.

    Using both as features lets the regression estimate room type effects controlling for capacity.
    """
    effects = (
        expr(f"sum({name}) / (count(*) + {_PRIOR_EXAMPLES}) AS room_{name}")
        for name in (*_CAPACITY_FEATURES, "log_price")
    )
    return (
        _demean_by_city(train_df, list(_CAPACITY_FEATURES))
        .groupBy("room_type")
        .agg(*effects)
    )


def _demean_by_city(train_df: DataFrame, feature_cols: list[str]) -> DataFrame:
    """Subtract city means from the features and log price to remove the city fixed effect."""
    columns = [*feature_cols, "log_price"]
    means = train_df.groupBy("city").agg(
        *(avg(name).alias(f"mean_{name}") for name in columns)
    )
    demeaned_cols = {name: expr(f"{name} - mean_{name}") for name in columns}
    return lookup_join(train_df, means, ["city"]).withColumns(demeaned_cols)
