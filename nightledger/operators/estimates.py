"""Compute fast archive-wide statistics from sketches, counts and samples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    shiftright,
    when,
    xxhash64,
)

from nightledger.functions.dates import month_start
from nightledger.functions.money import cents_to_decimal, cents_to_double
from nightledger.operators.calendar import (
    filter_available_nights,
    filter_dated_rows,
    filter_identified_rows,
    filter_priced_offers,
)
from nightledger.operators.occupancy import booking_counts
from nightledger.operators.scaling import (
    checkpoint_reliably,
    lookup_join,
    with_row_number,
)

# A HyperLogLog sketch with 2**14 registers has a standard error below 1%.
_SKETCH_PRECISION = 14

# Each city's listings are split into 2**8 blocks by sampling hash for ranking.
_SAMPLE_BLOCK_BITS = 8


def approx_price_quantiles(calendar: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentile asking prices per city and stay month.

    The relative rank error is at most ``1 / accuracy``.
    """
    quantiles = percentile_approx(cents_to_double("cents"), [0.1, 0.5, 0.9], accuracy)
    return (
        filter_priced_offers(filter_dated_rows(calendar))
        .groupBy("city", month_start("date").alias("stay_month"))
        .agg(count("*").alias("nights"), quantiles.alias("q"))
        .selectExpr(
            "city", "stay_month", "nights", "q[0] AS p10", "q[1] AS p50", "q[2] AS p90"
        )
    )


def listing_digests(calendar: DataFrame) -> DataFrame:
    """Count available nights per city and stay month, with a HyperLogLog sketch of their listings."""
    return (
        filter_available_nights(filter_identified_rows(calendar))
        .groupBy("city", month_start("date").alias("stay_month"), "listing_id")
        .count()
        .groupBy("city", "stay_month")
        .agg(
            F.sum("count").alias("open_nights"),
            hll_sketch_agg("listing_id", _SKETCH_PRECISION).alias("digest"),
        )
    )


def estimate_active_listings(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct available listings by city and month, by city and overall."""
    level = (
        when(grouping("city") == 1, "all")
        .when(grouping("stay_month") == 1, "city")
        .otherwise("month")
    )
    return (
        sketches.rollup("city", "stay_month")
        .agg(
            level.alias("level"),
            F.sum("open_nights").alias("open_nights"),
            hll_sketch_estimate(hll_union_agg("digest")).alias("listings"),
        )
        .select("level", "city", "stay_month", "open_nights", "listings")
    )


def frequent_price_points(calendar: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return the prices that account for at least ``min_percent`` of a city's priced offers.

    Prices have low cardinality, so exact counts combine map-side as efficiently as a sketch would.
    """
    price_counts = checkpoint_reliably(
        filter_priced_offers(calendar)
        .groupBy("city", "cents")
        .agg(count("*").alias("nights"))
    )
    city_totals = price_counts.groupBy("city").agg(F.sum("nights").alias("city_nights"))
    return (
        lookup_join(price_counts, city_totals, ["city"])
        .where(col("nights") * 100 >= col("city_nights") * min_percent)
        .select(
            "city", cents_to_decimal("cents").alias("price"), "nights", "city_nights"
        )
    )


def draw_listing_panel(
    calendar: DataFrame, one_in_n: int = 10, seed: int = 0
) -> DataFrame:
    """Sample ``1 / one_in_n`` of each city's listings, with a ``weight`` to scale to city totals.

    The listings with the lowest seeded hashes are selected, so the sample is deterministic
    regardless of row order and stays mostly stable as listings are added or removed.
    """
    if one_in_n < 1:
        raise ValueError(f"cannot draw one listing in {one_in_n}")
    listings = (
        calendar.where(col("listing_id").isNotNull())
        .groupBy("city", "listing_id")
        .agg(*booking_counts())
        .withColumn("draw", xxhash64(lit(seed), "city", "listing_id"))
    )
    block = shiftright("draw", 64 - _SAMPLE_BLOCK_BITS)
    ranked = with_row_number(listings, "place", ["city"], block, ["draw", "listing_id"])
    sample_size = ceil(col("group_size") / one_in_n)
    return ranked.where(col("place") <= sample_size).select(
        "city",
        "listing_id",
        (col("group_size") / sample_size).alias("weight"),
        "total",
        "booked",
    )
