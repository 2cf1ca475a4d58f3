"""Estimate each city's price level by stay month, adjusted for changes in the listing mix.

A listing's mean log price in a month is modelled as a listing effect plus a month effect, with a
ridge penalty on the month effects. The listing effects can be eliminated exactly. That leaves one
equation per month, whose coefficients are sums over listings, so the size of each city's linear
system depends only on the number of months, not the number of listings.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    date_from_unix_date,
    explode,
    log,
    size,
    sort_array,
    unix_date,
)

from nightledger.functions.dates import month_start
from nightledger.operators.calendar import filter_identified_rows, filter_priced_offers


def mix_adjusted_price_levels(calendar: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Return the ``listings`` count and ``price_level`` (baseline 1) per city and stay month."""
    if penalty <= 0:
        raise ValueError("the penalty must be positive for the levels to be unique")

    def solve_city_levels(terms: pd.DataFrame) -> pd.DataFrame:
        months = terms[terms.stay_month == terms.other_month].sort_values("stay_month")
        coupling = terms.pivot(
            index="stay_month", columns="other_month", values="coupling"
        )
        normal_matrix = (
            np.diag(months.listings + penalty) - coupling.fillna(0.0).to_numpy()
        )
        levels = np.exp(np.linalg.solve(normal_matrix, months.deviation.to_numpy()))
        return months[["city", "stay_month", "listings"]].assign(price_level=levels)

    return (
        _build_normal_equations(calendar)
        .groupBy("city")
        .applyInPandas(
            solve_city_levels,
            "city string, stay_month int, listings bigint, price_level double",
        )
        .withColumn("stay_month", date_from_unix_date("stay_month"))
    )


def _build_normal_equations(calendar: DataFrame) -> DataFrame:
    """Return one row per city and month pair sharing a listing, with months as epoch days."""
    listing_window = Window.partitionBy("city", "listing_id")
    monthly_prices = (
        filter_priced_offers(filter_identified_rows(calendar))
        .where(col("cents") > 0)
        .groupBy(
            "city", "listing_id", unix_date(month_start("date")).alias("stay_month")
        )
        .agg(avg(log("cents")).alias("log_price"))
        .withColumns(
            {
                "deviation": col("log_price") - avg("log_price").over(listing_window),
                "months": sort_array(collect_list("stay_month").over(listing_window)),
            }
        )
    )
    # Listings available in the same months have identical coupling terms, so pre-aggregate them.
    aggregated = monthly_prices.groupBy("city", "stay_month", "months").agg(
        count("*").alias("listings"), F.sum("deviation").alias("deviation")
    )
    return (
        aggregated.withColumn("other_month", explode("months"))
        .groupBy("city", "stay_month", "other_month")
        .agg(
            F.sum("listings").alias("listings"),
            F.sum("deviation").alias("deviation"),
            F.sum(col("listings") / size("months")).alias("coupling"),
        )
    )
