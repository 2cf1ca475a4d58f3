"""Estimate how subsequent bookings respond to changes in the asking price.

A night that is available in two consecutive snapshots has a price change, and the third snapshot
shows whether it was then booked. Listings are compared only within their peer group: the same city,
snapshot, stay date and room type. This controls for lead time and date-specific demand, and
differencing the price removes time-invariant listing effects.

Estimates for small cities are noisy, so each city is shrunk towards the market mean, with more
shrinkage where there is less data. This is the DerSimonian and Laird (1986) random-effects model.

Hosts choose their price changes, so the estimate is not causal. Hosts who cut prices because demand
for their own listing is weak bias the response towards zero.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lag,
    lit,
    nullifzero,
    sqrt,
    try_divide,
    when,
)

from nightledger.models.booking_probability import with_next_outcome
from nightledger.models.listing_price import extract_listing_features
from nightledger.operators.nights import (
    snapshot_history_window,
    has_day,
    listing_months,
    unpack_days,
)
from nightledger.operators.scaling import checkpoint_reliably, lookup_join
from nightledger.schemas import DAY_KEYS, LISTING_KEYS

# Minimum effective number of listings for a city's own estimate to be considered reliable.
MIN_EFFECTIVE_SAMPLE_SIZE = 20

_PEER_GROUP_KEYS = [*DAY_KEYS, "room_type"]


def estimate_price_response(
    listings: DataFrame, calendar: DataFrame, outlier_ratio: float = 3.0
) -> DataFrame:
    """Estimate the response of the booking rate to the log price change for each city.

    ``own_slope`` uses only the city's data, and ``slope`` is shrunk towards the market mean. Both
    are in booking probability per unit of log price; 1.96 standard errors give an approximate 95%
    confidence interval. ``elasticity`` is ``slope`` divided by ``booking_rate``: at -1, a 1% price
    increase reduces bookings by 1%. It is null unless ``has_evidence`` is true.

    Extreme price changes are usually placeholders or typos. They are smoothly downweighted rather
    than dropped, with a weight of 0.5 when the price changes by a factor of ``outlier_ratio``.
    """
    if outlier_ratio <= 1:
        raise ValueError(f"a repricing factor must be above 1, not {outlier_ratio}")
    city_stats = _with_city_estimates(
        checkpoint_reliably(_regression_sums(listings, calendar, outlier_ratio))
    )
    between_variance = _estimate_between_city_variance(city_stats)
    precision = 1 / (col("variance") + between_variance)
    market_totals = city_stats.agg(
        F.sum(precision * col("own_slope")), F.sum(precision)
    ).first()
    weighted_slope_sum, market_precision = (
        lit(total).cast("double") for total in market_totals
    )
    market_slope = weighted_slope_sum / market_precision
    city_weight = coalesce(between_variance * precision, lit(0.0))
    slope = market_slope + city_weight * coalesce(
        col("own_slope") - market_slope, lit(0.0)
    )
    has_evidence = coalesce(col("evidence") >= MIN_EFFECTIVE_SAMPLE_SIZE, lit(False))
    return city_stats.select(
        "city",
        "listings",
        "nights",
        "booking_rate",
        "own_slope",
        sqrt("variance").alias("own_error"),
        slope.alias("slope"),
        sqrt(
            (1 - city_weight) * between_variance
            + (1 - city_weight) ** 2 / market_precision
        ).alias("standard_error"),
        has_evidence.alias("has_evidence"),
        when(has_evidence, try_divide(slope, "booking_rate")).alias("elasticity"),
    )


def _with_city_estimates(city_stats: DataFrame) -> DataFrame:
    """Add each city's ``own_slope``, its ``variance`` and the effective sample size (``evidence``).

    Errors are clustered by listing, since one stay books many nights at once. The variance estimate
    is unreliable with few listings, so it is blended with the pooled market estimate. Each listing
    also contributes to its own peer mean, which biases the variance down; ``seen`` corrects this.
    """
    pooled_slope = (
        city_stats.agg(try_divide(F.sum("xy"), F.sum("xx"))).first()[0] or 0.0
    )
    # Expanded form of the sum of (xy - pooled_slope * xx) ** 2 over listings.
    squares_sql = f"greatest(xy_xy - 2 * {pooled_slope!r}D * xy_xx + {pooled_slope**2!r}D * xx_xx, 0)"
    corrected_sql = f"try_divide({squares_sql} * xx, seen) AS squares"
    city_stats = city_stats.selectExpr(
        "*", "try_divide(xx * xx, xx_xx) AS evidence", corrected_sql
    )
    pooled_variance = (
        city_stats.agg(try_divide(F.sum("squares"), F.sum("xx"))).first()[0] or 0.0
    )
    shrinkage = 1 / (1 + (col("evidence") / MIN_EFFECTIVE_SAMPLE_SIZE) ** 2)
    blended_squares = shrinkage * pooled_variance * col("xx") + (1 - shrinkage) * col(
        "squares"
    )
    variance = try_divide(nullifzero(blended_squares), col("xx") ** 2)
    return city_stats.withColumns(
        {"own_slope": try_divide("xy", "xx"), "variance": variance}
    )


def _estimate_between_city_variance(city_stats: DataFrame) -> float:
    """Estimate the variance of the true city slopes (tau squared), net of sampling error."""
    weighted_slopes = city_stats.where("variance > 0").selectExpr(
        "own_slope AS b", "1 / variance AS w"
    )
    excess_q_sql = "sum(w * b * b) - pow(sum(w * b), 2) / sum(w) - (count(*) - 1)"
    variance_sql = (
        f"if(count(*) > 1, try_divide({excess_q_sql}, sum(w) - sum(w * w) / sum(w)), 0)"
    )
    return max(weighted_slopes.agg(expr(variance_sql)).first()[0] or 0.0, 0.0)


def _regression_sums(
    listings: DataFrame, calendar: DataFrame, outlier_ratio: float
) -> DataFrame:
    """Sum the cross products of peer-demeaned price change ``x`` and booking ``y`` per city."""
    nights = checkpoint_reliably(_repricings(listings, calendar, outlier_ratio))
    peer_stats = nights.groupBy(*_PEER_GROUP_KEYS).agg(
        F.sum("weight").alias("peer_weight"),
        expr("sum(weight * change) / sum(weight)").alias("peer_change"),
        expr("sum(weight * booked) / sum(weight)").alias("peer_rate"),
    )
    listing_stats = (
        lookup_join(nights, peer_stats, _PEER_GROUP_KEYS, nulls_match=["room_type"])
        # Round off floating-point error so a listing without peers has a deviation of exactly 0.
        .withColumn("surprise", expr("round(change - peer_change, 9)"))
        .groupBy("city", "listing_id")
        .agg(
            count("*").alias("nights"),
            F.sum("booked").alias("booked"),
            expr("sum(weight * surprise * surprise)").alias("xx"),
            expr(
                "sum(weight * surprise * surprise * (1 - weight / peer_weight))"
            ).alias("seen"),
            expr("sum(weight * surprise * (booked - peer_rate))").alias("xy"),
        )
    )
    return listing_stats.groupBy("city").agg(
        count("*").alias("listings"),
        expr("sum(booked) / sum(nights)").alias("booking_rate"),
        *(F.sum(name).alias(name) for name in ("nights", "xx", "seen", "xy")),
        expr("sum(xy * xy)").alias("xy_xy"),
        expr("sum(xy * xx)").alias("xy_xx"),
        expr("sum(xx * xx)").alias("xx_xx"),
    )


def _repricings(
    listings: DataFrame, calendar: DataFrame, outlier_ratio: float
) -> DataFrame:
    """Return comparable nights with log price ``change``, ``weight`` and a 0/1 ``booked`` label."""
    history_window = snapshot_history_window()
    in_previous_snapshot = lag("snapshot").over(history_window) == col(
        "previous_snapshot"
    )
    months = (
        with_next_outcome(listing_months(calendar, with_prices=True))
        .withColumn(
            "previous_prices",
            when(in_previous_snapshot, lag("prices").over(history_window)),
        )
        .join(extract_listing_features(listings), LISTING_KEYS, "left")
    )
    return (
        unpack_days(months, "priced_days & (next_open_days | next_booked_days)")
        .withColumn("change", expr("ln(prices[day - 1] / previous_prices[day - 1])"))
        .where(col("change").isNotNull())
        .withColumn(
            "weight", 1 / (1 + F.pow(col("change") / math.log(outlier_ratio), 8))
        )
        .withColumn("booked", has_day("next_booked_days").cast("int"))
        .select(*_PEER_GROUP_KEYS, "listing_id", "change", "weight", "booked")
    )
