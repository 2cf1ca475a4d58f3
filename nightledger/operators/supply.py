"""Listing supply metrics: quality, segmentation and churn.

Both inputs are pre-aggregated to a few rows per listing, so no join here has a hot key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lag,
    lit,
    max_by,
    product,
    struct,
    try_divide,
    unix_micros,
    when,
)

from nightledger.functions.dates import month_start, calendar_months_between
from nightledger.functions.text import quoted
from nightledger.operators.calendar import (
    asking_price_cents,
    filter_available_nights,
    filter_dated_rows,
    filter_identified_rows,
)
from nightledger.operators.listings import (
    QUALITY_THRESHOLD,
    listing_states,
    normalize_listings,
    passes_quality_filter,
)
from nightledger.operators.occupancy import booking_counts
from nightledger.operators.scaling import lookup_join
from nightledger.operators.snapshots import (
    previous_snapshot_column,
    snapshot_sequence,
    union_snapshots,
)
from nightledger.schemas import LISTING_KEYS, SNAPSHOT_KEYS, STAY_MONTH_KEYS

SWEEP_PERCENTAGES = (50, 70, 80, 85, 90, 95, 100)

# Sort columns that determine a listing's current version, in order of precedence.
_VERSION_COLUMNS = [
    "snapshot",
    "landed_at",
    "accommodates",
    "host_response_rate",
    "review_scores_rating",
]


def quality_threshold_sweep(
    listings: DataFrame,
    calendar: DataFrame,
    percentages: Sequence[int] = SWEEP_PERCENTAGES,
) -> DataFrame:
    """Count qualifying listing rows and their available nights and guest nights per threshold."""
    is_qualified = passes_quality_filter(col("threshold_pct") / 100)
    qualifying = (
        normalize_listings(listings)
        .withColumn("threshold_pct", explode(lit(sorted(set(percentages)))))
        .groupBy(*LISTING_KEYS, "threshold_pct")
        .agg(
            count_if(is_qualified).alias("copies"),
            F.sum(when(is_qualified, col("accommodates"))).alias("capacity"),
        )
    )
    available_counts = (
        filter_available_nights(filter_dated_rows(calendar))
        .groupBy(*LISTING_KEYS)
        .agg(count("*").alias("nights"))
    )
    return (
        lookup_join(
            qualifying, available_counts, LISTING_KEYS, nulls_match=["listing_id"]
        )
        .fillna(0, ["nights", "capacity"])
        .groupBy(*SNAPSHOT_KEYS, "threshold_pct")
        .agg(
            F.sum("copies").alias("listings"),
            expr("sum(copies * nights)").alias("open_nights"),
            expr("sum(capacity * nights)").alias("guest_nights"),
        )
    )


def quality_comparison(
    listings: DataFrame, calendar: DataFrame, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Aggregate bookings and prices by quality tier: ``qualified``, ``failed`` or ``unknown``."""
    is_qualified = col("qualified")
    tier = (
        when(is_qualified, "qualified")
        .when(~is_qualified, "failed")
        .otherwise("unknown")
    )
    return (
        _aggregate_calendar(filter_identified_rows(calendar), LISTING_KEYS)
        .join(listing_states(listings, threshold), LISTING_KEYS, "left")
        .groupBy(*SNAPSHOT_KEYS, tier.alias("tier"))
        .agg(
            count("*").alias("listings"),
            F.sum("total").alias("total"),
            (F.sum("booked") / F.sum("total")).alias("booked_share"),
            _mean_price(),
        )
    )


def segment_summary(
    listings: DataFrame, calendar: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Compute monthly availability and mean asking price, grouped by the listing ``fields``."""
    dated_rows = filter_dated_rows(calendar).withColumn(
        "stay_month", month_start("date")
    )
    return (
        _aggregate_calendar(dated_rows, [*LISTING_KEYS, "stay_month"])
        .join(get_latest_listing_fields(listings, fields), LISTING_KEYS, "left")
        .groupBy(*STAY_MONTH_KEYS, *map(quoted, fields))
        .agg(
            F.sum("total").alias("total"),
            expr("sum(total - booked)").alias("available"),
            F.sum("booked").alias("booked"),
            _mean_price(),
        )
    )


def get_latest_listing_fields(listings: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return ``fields`` from the row with the latest ``landed_at`` per listing and snapshot.

    Ties are broken by the field values in ascending order, nulls last.
    """
    sort_keys = [(-unix_micros("landed_at")).alias("age")]
    for index, field in enumerate(fields):
        value = col(quoted(field))
        sort_keys += [
            value.isNull().alias(f"absent_{index}"),
            value.alias(f"value_{index}"),
        ]
    output_columns = (
        col(f"kept.value_{index}").alias(field) for index, field in enumerate(fields)
    )
    return (
        listings.where(col("id").isNotNull())
        .groupBy(*SNAPSHOT_KEYS, col("id").alias("listing_id"))
        .agg(F.min(struct(*sort_keys)).alias("kept"))
        .select(*LISTING_KEYS, *output_columns)
    )


def listing_churn(listings: DataFrame) -> DataFrame:
    """Count the ``kept``, ``added``, ``returned`` and ``lost`` listings per snapshot."""
    listing_window = Window.partitionBy("city", "id").orderBy("snapshot")
    cohorts = (
        listings.where(col("id").isNotNull())
        .select(*SNAPSHOT_KEYS, "id")
        .distinct()
        .withColumn("last_seen", lag("snapshot").over(listing_window))
        .groupBy(*SNAPSHOT_KEYS, "last_seen")
        .agg(count("*").alias("ids"))
        .withColumn("previous_snapshot", previous_snapshot_column())
    )
    previous_count = lag("listings", 1, 0).over(
        Window.partitionBy("city").orderBy("snapshot")
    )
    return (
        cohorts.groupBy(*SNAPSHOT_KEYS)
        .agg(
            F.sum("ids").alias("listings"),
            expr("sum(if(last_seen = previous_snapshot, ids, 0))").alias("kept"),
            expr("sum(if(last_seen IS NULL, ids, 0))").alias("added"),
            expr("sum(if(last_seen < previous_snapshot, ids, 0))").alias("returned"),
        )
        .withColumn("lost", previous_count - col("kept"))
    )


def listing_survival(listings: DataFrame) -> DataFrame:
    """Estimate a Kaplan-Meier survival curve for each city's new listings.

    A listing counts as ``departed`` at the age at which it was last seen, or is right-censored if
    it is in the city's latest snapshot. ``survival`` is the share that survives beyond each age.
    Listings in a city's first snapshot are excluded because their age is unknown.
    """
    city_window = Window.partitionBy("city")
    lifetimes = (
        listings.where(col("id").isNotNull())
        .groupBy("city", "id")
        .agg(
            F.min("snapshot").alias("first_seen"), F.max("snapshot").alias("last_seen")
        )
        .groupBy("city", "first_seen", "last_seen")
        .agg(count("*").alias("ids"))
        .withColumn("is_new", col("first_seen") > F.min("first_seen").over(city_window))
        .withColumn("is_gone", col("last_seen") < F.max("last_seen").over(city_window))
    )
    older_ages_window = city_window.orderBy(desc("age_months")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    conditional_survival = 1 - col("departed") / col("at_risk")
    return (
        lifetimes.where("is_new")
        .groupBy(
            "city",
            calendar_months_between("first_seen", "last_seen").alias("age_months"),
        )
        .agg(
            F.sum("ids").alias("ids"),
            expr("sum(if(is_gone, ids, 0))").alias("departed"),
        )
        .withColumn(
            "at_risk",
            col("departed") + coalesce(F.sum("ids").over(older_ages_window), lit(0)),
        )
        .where(col("at_risk") > 0)
        .withColumn(
            "survival",
            product(conditional_survival).over(city_window.orderBy("age_months")),
        )
        .select("city", "age_months", "at_risk", "departed", "survival")
    )


def host_concentration(listings: DataFrame) -> DataFrame:
    """Measure how much of each snapshot's supply belongs to hosts with multiple listings.

    ``herfindahl`` is the probability that two randomly drawn listings have the same host. Listings
    with a null id or host are excluded.
    """
    return (
        get_latest_listing_fields(listings, ["host_id"])
        .where(col("host_id").isNotNull())
        .groupBy(*SNAPSHOT_KEYS, "host_id")
        .agg(count("*").alias("portfolio"))
        .groupBy(*SNAPSHOT_KEYS)
        .agg(
            F.sum("portfolio").alias("listings"),
            count("*").alias("hosts"),
            F.max("portfolio").alias("largest_portfolio"),
            expr("1 - count_if(portfolio = 1) / sum(portfolio)").alias(
                "multi_listing_share"
            ),
            expr("sum(portfolio * portfolio) / pow(sum(portfolio), 2)").alias(
                "herfindahl"
            ),
        )
    )


def listing_history(
    listings: DataFrame, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Build an SCD Type 2 history of listing capacity and quality.

    Each row covers a period in which a listing was present and unchanged, from ``valid_from``
    (inclusive) to ``valid_to`` (exclusive).
    """
    states = lookup_join(
        listing_states(listings, threshold), snapshot_sequence(listings), SNAPSHOT_KEYS
    )
    listing_window = Window.partitionBy("city", "listing_id").orderBy("snapshot")
    tracked_columns = ["accommodates", "qualified"]
    is_same_period = (
        lag(struct("next_snapshot", *tracked_columns))
        .over(listing_window)
        .eqNullSafe(struct("snapshot", *tracked_columns))
    )
    return (
        states.withColumn("continues", is_same_period)
        .withColumn(
            "valid_from",
            expr("max(if(continues, NULL, snapshot))").over(listing_window),
        )
        .groupBy("city", "listing_id", "valid_from", *tracked_columns)
        .agg(
            max_by("next_snapshot", "snapshot").alias("valid_to"),
            count("*").alias("snapshots"),
        )
        .select(
            "city",
            "listing_id",
            "valid_from",
            "valid_to",
            "snapshots",
            *tracked_columns,
        )
    )


def listing_versions(listings: DataFrame) -> DataFrame:
    """Return each listing's latest version and first snapshot, ready for incremental merges."""
    return merge_listing_versions(
        listings.where(col("id").isNotNull()).withColumns(
            {"listing_id": col("id"), "first_snapshot": col("snapshot")}
        )
    )


def merge_listing_versions(*versions: DataFrame) -> DataFrame:
    """Merge versions into one row per listing. The merge is order-independent and idempotent."""
    return (
        union_snapshots(*versions)
        .groupBy("city", "listing_id")
        .agg(
            F.min("first_snapshot").alias("first_snapshot"),
            F.max(struct(*_VERSION_COLUMNS)).alias("newest"),
        )
        .select("city", "listing_id", "first_snapshot", "newest.*")
    )


def _aggregate_calendar(calendar: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    return (
        calendar.withColumn("cents", asking_price_cents().cast("double"))
        .groupBy(*group_keys)
        .agg(
            *booking_counts(),
            F.sum("cents").alias("sum_cents"),
            count("cents").alias("priced"),
        )
    )


def _mean_price() -> Column:
    return (try_divide(F.sum("sum_cents"), F.sum("priced")) / 100).alias("mean_price")
