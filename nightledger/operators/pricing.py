"""Asking-price changes between snapshots, and price outlier detection."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exp,
    expr,
    floor,
    lag,
    lit,
    log,
    regr_intercept,
    regr_slope,
    when,
)

from nightledger.functions.dates import calendar_months_between
from nightledger.functions.money import cents_to_double, price_cents
from nightledger.operators.calendar import (
    filter_available_nights,
    filter_dated_rows,
    filter_identified_rows,
    filter_priced_offers,
)
from nightledger.operators.nights import (
    snapshot_history_window,
    listing_months,
    unpack_days,
)
from nightledger.operators.quantiles import (
    median_by_key,
    quantile_bounds,
    with_cumulative_counts,
)
from nightledger.operators.scaling import lookup_join
from nightledger.operators.snapshots import snapshot_sequence
from nightledger.schemas import LISTING_KEYS, SNAPSHOT_KEYS

_SNAPSHOT_PAIR_KEYS = [*SNAPSHOT_KEYS, "previous_snapshot"]


def price_revisions(calendar: DataFrame) -> DataFrame:
    """Summarize each listing's same-night price changes between its city's consecutive snapshots."""
    revisions = (
        _matched_prices(calendar)
        .groupBy(*LISTING_KEYS, "previous_snapshot")
        .agg(
            expr("count_if(cents > previous_cents)").alias("raised"),
            expr("count_if(cents < previous_cents)").alias("cut"),
            expr("count_if(cents = previous_cents)").alias("unchanged"),
            expr("sum(double(cents)) / sum(double(previous_cents))").alias(
                "price_ratio"
            ),
        )
    )
    return lookup_join(
        revisions, _consecutive_snapshots(calendar), _SNAPSHOT_PAIR_KEYS, "left_semi"
    )


def matched_price_index(calendar: DataFrame) -> DataFrame:
    """Compute a chained asking-price index per city, with a base of 100.

    Each ``link`` is the geometric mean price change of the same listings on the same nights, so
    the index is not affected by seasonality or by changes in the listing mix.
    """
    links = (
        _matched_prices(calendar)
        .groupBy(*_SNAPSHOT_PAIR_KEYS)
        .agg(
            count("*").alias("matched"),
            expr("avg(ln(cents / previous_cents))").alias("log_link"),
        )
    )
    cumulative_log_link = F.sum("log_link").over(
        Window.partitionBy("city").orderBy("snapshot")
    )
    return (
        _consecutive_snapshots(calendar)
        .join(links, _SNAPSHOT_PAIR_KEYS, "left")
        .select(
            *SNAPSHOT_KEYS,
            coalesce("matched", lit(0)).alias("matched"),
            exp("log_link").alias("link"),
            (100 * exp(coalesce(cumulative_log_link, lit(0.0)))).alias("price_index"),
        )
    )


def discount_depth(calendar: DataFrame) -> DataFrame:
    """Compute discount counts and the mean discount per city and lead time in months.

    An open row is ``discounted`` if its adjusted price is below its list price. Rows where either
    price is missing or not positive are excluded.
    """
    list_cents = col("listed")
    adjusted_cents = col("adjusted")
    discount = when(
        adjusted_cents.between(1, list_cents - 1), 1 - adjusted_cents / list_cents
    )
    return (
        filter_available_nights(filter_dated_rows(calendar))
        .withColumns(
            {"listed": price_cents("price"), "adjusted": price_cents("adjusted_price")}
        )
        .groupBy(
            "city", calendar_months_between("snapshot", "date").alias("lead_months")
        )
        .agg(
            count_if((list_cents > 0) & (adjusted_cents > 0)).alias("nights"),
            count(discount).alias("discounted"),
            avg(discount).alias("mean_discount"),
        )
        .where(col("nights") > 0)
    )


def find_price_outliers(calendar: DataFrame, factor: float = 5) -> DataFrame:
    """Find open rows whose price is non-positive or over ``factor`` times off the listing's median.

    The first pass finds the few listings that have outliers, and the second selects their rows.
    """
    if factor < 1:
        raise ValueError(f"the factor must be at least 1, not {factor}")
    open_rows = filter_available_nights(filter_identified_rows(calendar))
    histogram = filter_priced_offers(open_rows).groupBy(*LISTING_KEYS, "cents").count()
    lower, upper = quantile_bounds("cents", 0.5)
    median = (lower + upper).cast("decimal(19,0)") * Decimal("0.5")
    decimal_factor = lit(Decimal(str(factor)))
    outlier_listings = (
        with_cumulative_counts(histogram, LISTING_KEYS, "cents", "count")
        .groupBy(*LISTING_KEYS)
        .agg(
            cents_to_double(median).alias("median_price"),
            floor(median * decimal_factor).alias("highest"),
            ceil(median / decimal_factor).alias("lowest"),
            F.min("cents").alias("least"),
            F.max("cents").alias("greatest"),
        )
        .where("least <= 0 OR least < lowest OR greatest > highest")
        .drop("least", "greatest")
    )
    cents = col("cents")
    reason = (
        when(cents <= 0, "not_positive")
        .when(cents > col("highest"), "high")
        .when(cents < col("lowest"), "low")
    )
    return (
        filter_priced_offers(
            lookup_join(open_rows, outlier_listings, LISTING_KEYS, "inner")
        )
        .withColumns({"price": cents_to_double(cents), "reason": reason})
        .where(col("reason").isNotNull())
        .select(*LISTING_KEYS, "date", "price", "median_price", "reason")
    )


def median_listing_prices(calendar: DataFrame) -> DataFrame:
    """Compute ``price``, the median positive asking price per snapshot and listing."""
    offers = filter_priced_offers(calendar).where(
        col("listing_id").isNotNull() & (col("cents") > 0)
    )
    return median_by_key(offers, LISTING_KEYS, "cents", "price").withColumn(
        "price", cents_to_double("price")
    )


def fit_price_to_capacity(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fit a least-squares regression of log median price on log guest capacity per snapshot.

    The ``slope`` is an elasticity: at 0.5, doubling capacity raises the price by about 41%.
    """
    capacities = (
        listings.groupBy(*SNAPSHOT_KEYS, col("id").alias("listing_id"))
        .agg(F.max("accommodates").alias("capacity"))
        .where(col("capacity") >= 1)
    )
    log_price = log("price")
    log_capacity = log("capacity")
    capacity_varies = F.min("capacity") < F.max("capacity")
    return (
        median_listing_prices(calendar)
        .join(capacities, LISTING_KEYS)
        .groupBy(*SNAPSHOT_KEYS)
        .agg(
            count("*").alias("listings"),
            when(capacity_varies, regr_slope(log_price, log_capacity)).alias("slope"),
            when(capacity_varies, regr_intercept(log_price, log_capacity)).alias(
                "intercept"
            ),
        )
    )


def _matched_prices(calendar: DataFrame) -> DataFrame:
    """Return nights priced in both a snapshot and the previous observation of their stay month."""
    history_window = snapshot_history_window()
    months = listing_months(calendar, with_prices=True).withColumns(
        {
            f"previous_{name}": lag(name).over(history_window)
            for name in ("snapshot", "priced_days", "prices")
        }
    )
    return unpack_days(months, "priced_days & previous_priced_days").selectExpr(
        *LISTING_KEYS,
        "previous_snapshot",
        "prices[day - 1] AS cents",
        "previous_prices[day - 1] AS previous_cents",
    )


def _consecutive_snapshots(calendar: DataFrame) -> DataFrame:
    return snapshot_sequence(filter_identified_rows(calendar)).select(
        *_SNAPSHOT_PAIR_KEYS
    )
