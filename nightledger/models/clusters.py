"""Cluster listings by availability pattern, such as dormant, busy or mostly available."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    expr,
    lit,
    try_divide,
)

from nightledger.operators.nights import count_days, listing_months, weekday_mask
from nightledger.operators.scaling import checkpoint_reliably
from nightledger.schemas import LISTING_KEYS

SHARE_COLUMNS = ["share_all", "share_weekend", "share_near"]

_FRIDAY, _SATURDAY = 4, 5
_NEAR_TERM_DAYS = 90


def booked_shares(calendar: DataFrame) -> DataFrame:
    """Compute each listing's booked share over all nights, weekend nights and its first 90 days."""
    first_date = F.min("first_date").over(Window.partitionBy(*LISTING_KEYS))
    near_days_sql = (
        f"least(greatest(datediff(first_date, stay_month) + {_NEAR_TERM_DAYS}, 0), 31)"
    )
    masks = [
        "-1L",
        f"({weekday_mask(_FRIDAY)} | {weekday_mask(_SATURDAY)})",
        f"(shiftleft(2L, {near_days_sql}) - 1)",
    ]

    def booked_share(mask: str) -> Column:
        num_nights = count_days(f"(open_days | booked_days) & {mask}")
        return coalesce(
            try_divide(count_days(f"booked_days & {mask}"), num_nights), lit(0.0)
        )

    return (
        listing_months(calendar, extras=[F.min("date").alias("first_date")])
        .withColumn("first_date", first_date)
        .groupBy(*LISTING_KEYS)
        .agg(
            *(
                booked_share(mask).alias(name)
                for name, mask in zip(SHARE_COLUMNS, masks)
            )
        )
    )


def availability_clusters(
    calendar: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Return :func:`booked_shares` with a ``cluster`` ID, numbered from least to most booked."""
    shares = checkpoint_reliably(booked_shares(calendar))
    distance_exprs = [
        " + ".join(
            f"pow({name} - {value!r}D, 2)"
            for name, value in zip(SHARE_COLUMNS, centroid)
        )
        for centroid in _fit_centroids(shares, num_clusters, seed)
    ]
    nearest_cluster = array_position("distances", array_min("distances")) - 1
    return shares.withColumn("distances", array(*map(expr, distance_exprs))).select(
        *LISTING_KEYS, *SHARE_COLUMNS, nearest_cluster.cast("int").alias("cluster")
    )


def _fit_centroids(
    shares: DataFrame, num_clusters: int, seed: int
) -> list[list[float]]:
    """Fit k-means centroids on the distinct share combinations, weighted by listing count."""
    share_counts = checkpoint_reliably(
        shares.groupBy(*SHARE_COLUMNS).count().sortWithinPartitions(*SHARE_COLUMNS)
    )
    sample_rows = share_counts.select(*SHARE_COLUMNS).take(num_clusters + 1)
    if len(sample_rows) <= num_clusters:
        return sorted(map(list, sample_rows)) or [[0.0] * len(SHARE_COLUMNS)]
    points = VectorAssembler(inputCols=SHARE_COLUMNS, outputCol="features").transform(
        share_counts
    )
    kmeans = KMeans(
        k=num_clusters, seed=seed, weightCol="count", initSteps=4, maxIter=50, tol=1e-5
    )
    return sorted(centroid.tolist() for centroid in kmeans.fit(points).clusterCenters())
