"""Validate the models against held-out data, reference implementations and simulated effects."""

import math
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from nightledger.models import blocks, clusters
from nightledger.models.listing_price import predict_latest_prices
from nightledger.models.occupancy_forecast import forecast_occupancy
from nightledger.models.price_response import estimate_price_response
from nightledger.plans.market import score_open_nights
from nightledger.queries import models as reports
from nightledger.queries.archive import Archive
from nightledger.queries.models import TRAIN_BEFORE
from nightledger.schemas import (
    LISTING_KEYS,
    SNAPSHOT_KEYS,
    STAY_MONTH_KEYS,
    TABLE_SCHEMAS,
)
from tests.helpers import (
    as_pandas,
    assert_same_table,
    make_calendar_df,
    day,
    make_df,
    collect_sorted_rows,
    run_sql,
    calendar_rows_from_pattern,
)


@pytest.fixture(scope="module")
def market(samples) -> str:
    """Return the path of a sample archive large enough for model training."""
    return str(samples / "sf0.01")


def test_booking_probabilities_meet_auc_and_brier_thresholds(spark, market):
    scored = reports.booking_probability_model(spark, market).toArrow()
    outcomes_sql = f"""
        SELECT n.city, n.snapshot, n.listing_id, n.date, NOT later.is_open AS became_booked
        FROM nights n
        LEFT JOIN snapshot_steps s ON s.city = n.city AND s.previous_snapshot = n.snapshot
        LEFT JOIN nights later ON later.city = n.city AND later.snapshot = s.snapshot
                              AND later.listing_id = n.listing_id AND later.date = n.date
        WHERE n.is_open AND n.snapshot >= '{TRAIN_BEFORE}'
    """
    expected = run_sql(market, outcomes_sql, "nights", "snapshot_steps")
    assert_same_table(scored.drop_columns("probability"), expected)
    assert scored.to_pandas().probability.between(0, 1).all()

    labeled_pdf = scored.drop_null().to_pandas()
    is_booked = labeled_pdf.became_booked
    mean_rank = labeled_pdf.probability.rank()[is_booked].mean()
    assert (mean_rank - (is_booked.sum() + 1) / 2) / (~is_booked).sum() > 0.8
    assert ((labeled_pdf.probability - is_booked) ** 2).mean() < 0.95 * is_booked.var()


def test_occupancy_forecast_outperforms_naive_baseline(spark, market):
    forecast_pdf = as_pandas(reports.occupancy_forecast(spark, market))
    assert forecast_pdf.forecast.between(0, 1).all()
    snapshots_pdf = (
        forecast_pdf[SNAPSHOT_KEYS].drop_duplicates().sort_values(SNAPSHOT_KEYS)
    )
    snapshots_pdf["following"] = snapshots_pdf.groupby("city").snapshot.shift(-1)
    booked_shares = forecast_pdf.set_index(STAY_MONTH_KEYS).booked_share.to_dict()
    eval_pdf = forecast_pdf.merge(snapshots_pdf)
    expected_next_shares = [
        booked_shares.get(k, math.nan)
        for k in zip(eval_pdf.city, eval_pdf.following, eval_pdf.stay_month)
    ]
    np.testing.assert_array_equal(eval_pdf.next_share, expected_next_shares)

    mse = (
        eval_pdf[["forecast", "booked_share"]]
        .sub(eval_pdf.next_share, axis=0)
        .pow(2)
        .mean()
    )
    assert mse.forecast < 0.8 * mse.booked_share


def test_predictions_have_no_leakage_from_future_snapshots(spark, market, tmp_path):
    def predict(input_df):
        scored_df = score_open_nights(input_df, TRAIN_BEFORE, str(tmp_path)).drop(
            "became_booked"
        )
        forecast_df = forecast_occupancy(input_df, TRAIN_BEFORE).drop("next_share")
        return [
            df.where(col("snapshot") == TRAIN_BEFORE).toArrow()
            for df in (scored_df, forecast_df)
        ]

    calendar_df = Archive(spark, market).calendar
    masked_availability = when(col("snapshot") <= TRAIN_BEFORE, col("available"))
    masked_predictions = predict(
        calendar_df.withColumn("available", masked_availability)
    )
    for original, masked in zip(predict(calendar_df), masked_predictions):
        assert original.num_rows > 0
        assert_same_table(original, masked)


def test_price_model_outperforms_city_median_baseline(spark, market):
    median_prices_sql = """
        SELECT city, listing_id, snapshot, median(amount::DOUBLE) AS price
        FROM priced_rows
        SEMI JOIN (SELECT *, id AS listing_id FROM listing_snapshots)
            USING (city, snapshot, listing_id)
        WHERE is_open AND amount > 0
        GROUP BY ALL
    """
    median_prices = run_sql(market, median_prices_sql, "priced_rows")
    prices_pdf = median_prices.to_pandas()
    is_holdout = prices_pdf.snapshot == prices_pdf.groupby("city").snapshot.transform(
        "max"
    )
    predictions = reports.listing_price_model(spark, market).toArrow()
    assert_same_table(
        predictions.drop_columns("predicted_price"),
        median_prices.filter(is_holdout.values),
    )

    predictions = predictions.to_pandas()
    train_pdf = prices_pdf[~is_holdout]
    baseline = predictions.city.map(train_pdf.groupby("city").price.median())
    log_mae = (
        np.log(predictions.predicted_price / predictions.price).abs().mean(skipna=False)
    )
    assert log_mae < 0.5 * np.log(baseline / predictions.price).abs().mean()


def test_price_model_handles_missing_features_and_unseen_city(spark):
    observations = [("a", "2024-01", 100), ("a", "2024-02", 7), ("b", "2024-02", 9)]
    calendar_rows = [
        row
        for city, m, price in observations
        for row in calendar_rows_from_pattern(m, 1, m, ".", price, city)
    ]
    listings_df = make_df(
        spark,
        [(city, day(m), 1) for city, m, _ in observations],
        TABLE_SCHEMAS["listing_snapshots"],
    )
    predictions_df = predict_latest_prices(
        listings_df, make_calendar_df(spark, calendar_rows)
    )
    assert collect_sorted_rows(predictions_df, "price", "round(predicted_price)") == [
        (7, 100),
        (9, 100),
    ]


def test_price_model_fits_separate_effect_per_room_type(spark):
    listings, calendar_rows = [], []
    for month in ("2024-01", "2024-02"):
        for listing_id in range(300):
            room_type = listing_id % 15
            guests = 1 + listing_id % 4
            listings.append(
                (
                    "a",
                    day(month),
                    listing_id,
                    guests,
                    None,
                    None,
                    None,
                    f"type {room_type}",
                )
            )
            calendar_rows += calendar_rows_from_pattern(
                month, listing_id, month, ".", 40 * 1.3**room_type * guests**0.5
            )
    listings = make_df(spark, listings, TABLE_SCHEMAS["listing_snapshots"])
    predictions_pdf = as_pandas(
        predict_latest_prices(listings, make_calendar_df(spark, calendar_rows))
    )
    assert np.allclose(
        predictions_pdf.predicted_price, predictions_pdf.price, rtol=0.02
    )


def test_price_levels_match_dense_least_squares_fit(spark, archive):
    cell_means_sql = """
        SELECT city, listing_id, stay_month, avg(ln(amount)) AS y FROM priced_rows
        WHERE is_open AND amount > 0 AND listing_id IS NOT NULL AND date IS NOT NULL
        GROUP BY ALL
    """
    expected = []
    for city, cells_pdf in (
        run_sql(archive, cell_means_sql, "priced_rows").to_pandas().groupby("city")
    ):
        month_dummies = pd.get_dummies(cells_pdf.stay_month)
        design_matrix = np.hstack([month_dummies, pd.get_dummies(cells_pdf.listing_id)])
        penalty = np.eye(month_dummies.shape[1], design_matrix.shape[1])
        targets = np.append(cells_pdf.y, np.zeros(len(penalty)))
        levels = np.exp(
            np.linalg.lstsq(np.vstack([design_matrix, penalty]), targets)[0]
        )
        expected += [
            (city, m, month_dummies[m].sum(), pytest.approx(x))
            for m, x in zip(month_dummies, levels)
        ]
    assert (
        collect_sorted_rows(reports.mix_adjusted_price_levels(spark, archive))
        == expected
    )


def test_clustering_converges_with_low_inertia(spark, archive):
    shares_sql = """
        SELECT city, snapshot, listing_id, avg(booked) AS share_all,
               coalesce(avg(booked) FILTER (isodow(date) IN (5, 6)), 0) AS share_weekend,
               avg(booked) FILTER (date - first_date < 90) AS share_near
        FROM (SELECT *, (NOT is_open)::INT AS booked,
                     min(date) OVER (PARTITION BY city, snapshot, listing_id) AS first_date
              FROM nights)
        GROUP BY ALL
    """
    clustered = reports.availability_clusters(spark, archive).toArrow()
    assert_same_table(
        clustered.drop_columns("cluster"), run_sql(archive, shares_sql, "nights")
    )

    clustered_pdf = clustered.to_pandas()
    points = clustered_pdf[clusters.SHARE_COLUMNS].to_numpy()
    centroids = (
        clustered_pdf.groupby("cluster")[clusters.SHARE_COLUMNS].mean().to_numpy()
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    inertia = squared_distances[clustered_pdf.index, clustered_pdf.cluster].sum()
    assert inertia < 0.3 * ((points - points.mean(axis=0)) ** 2).sum()
    assert (squared_distances.argmin(axis=1) == clustered_pdf.cluster).mean() > 0.95


def test_clustering_handles_fewer_distinct_points_than_clusters(spark):
    patterns = enumerate(["..", "..", "##"])
    rows = [
        row
        for n, pattern in patterns
        for row in calendar_rows_from_pattern("2024-01", n, "2024-01", pattern)
    ]
    clustered_df = clusters.availability_clusters(make_calendar_df(spark, rows))
    assert collect_sorted_rows(clustered_df, "listing_id", "cluster") == [
        (0, 0),
        (1, 0),
        (2, 1),
    ]


def test_clustering_separates_listings_that_differ_by_one_night(spark):
    patterns = ["." * (364 - booked) + "#" * booked for booked in range(6)]
    rows = [
        row
        for n in range(6)
        for row in calendar_rows_from_pattern("2024-01", n, "2024-01", patterns[n])
    ]
    clustered_pdf = as_pandas(
        clusters.availability_clusters(make_calendar_df(spark, rows))
    )
    shares = clustered_pdf[clusters.SHARE_COLUMNS]
    residuals = shares - shares.groupby(clustered_pdf.cluster).transform("mean")
    assert (residuals**2).sum().sum() < 0.3 * (
        (shares - shares.mean()) ** 2
    ).sum().sum()


def test_distinguishes_each_block_kind_from_bookings(spark):
    march_patterns = {
        1: "#" * 10,
        2: ".....##" * 10,
        3: "." + "#" * 40 + "..###.",
        4: "..#..",
        5: "." + "#" * 40 + ".",
    }
    rows = [
        row
        for n in march_patterns
        for row in calendar_rows_from_pattern(
            "2024-03", n, "2024-03", march_patterns[n]
        )
    ]
    # Half of listing 5's 40-night run was still open a month earlier, so it was booked gradually.
    rows += calendar_rows_from_pattern(
        "2024-02", 5, "2024-03", "." + "#" * 20 + "." * 21
    )
    calendar_df = make_calendar_df(spark, rows)
    classified_df = blocks.classify_unavailable_nights(calendar_df).where(
        "snapshot = '2024-03-01'"
    )
    assert collect_sorted_rows(classified_df.groupBy("listing_id", "kind").count()) == [
        (1, "dormant", 10),
        (2, "weekly", 20),
        (3, "booked", 3),
        (3, "long", 40),
        (4, "booked", 1),
        (5, "booked", 40),
    ]


def test_block_classification_matches_host_reported_reasons(spark, market):
    classified_df = blocks.classify_unavailable_nights(Archive(spark, market).calendar)
    reasons_df = spark.read.parquet(f"{market}/night_reasons.parquet")
    labeled_pdf = as_pandas(
        classified_df.join(
            reasons_df.where("reason IN ('guest', 'host')"), [*LISTING_KEYS, "date"]
        )
    )
    is_correct = (labeled_pdf.kind == "booked") == (labeled_pdf.reason == "guest")
    assert (is_correct.groupby(labeled_pdf.kind).mean() > 0.9).all()


def test_blocks_and_bookings_sum_to_unavailable_nights(spark, archive):
    sum_expr = " + ".join(
        ["booked", *(f"blocked_{kind}" for kind in blocks.BLOCK_KINDS)]
    )
    breakdown_df = reports.separate_blocks_from_bookings(spark, archive)
    counts_sql = """
        SELECT city, snapshot, stay_month, count(*) FILTER (is_open) AS available,
               count(*) FILTER (NOT is_open) AS unavailable, unavailable AS parts
        FROM nights GROUP BY city, snapshot, stay_month
    """
    totals_df = breakdown_df.selectExpr(
        *STAY_MONTH_KEYS, "available", "unavailable", f"{sum_expr} AS parts"
    )
    assert_same_table(totals_df.toArrow(), run_sql(archive, counts_sql, "nights"))


def test_price_response_recovers_simulated_slopes(spark):
    rng, rows = Random(4), []
    for city, num_listings, slope in [
        ("keen", 1500, -0.9),
        ("calm", 1500, -0.1),
        ("tiny", 3, 0.9),
    ]:
        for listing_id in range(num_listings):
            old_price = rng.uniform(50, 300)
            log_change = rng.uniform(-0.4, 0.4)
            new_price, booking_probability = (
                old_price * math.exp(log_change),
                0.4 + slope * log_change,
            )
            outcome = "".join(
                "#" if rng.random() < booking_probability else "." for _ in range(4)
            )
            rows += calendar_rows_from_pattern(
                "2024-01", listing_id, "2024-05", "....", old_price, city
            )
            rows += calendar_rows_from_pattern(
                "2024-02", listing_id, "2024-05", "....", new_price, city
            )
            rows += calendar_rows_from_pattern(
                "2024-03", listing_id, "2024-05", outcome, old_price, city
            )
    empty_listings_df = make_df(spark, [], TABLE_SCHEMAS["listing_snapshots"])
    estimates_df = estimate_price_response(
        empty_listings_df, make_calendar_df(spark, rows)
    )
    inelastic, elastic, small_sample = estimates_df.orderBy("city").collect()
    assert abs(elastic.slope + 0.9) < 3 * elastic.standard_error < 0.15
    assert abs(inelastic.slope + 0.1) < 3 * inelastic.standard_error < 0.15
    assert abs(small_sample.slope + 0.5) < abs(small_sample.own_slope + 0.5)
    assert small_sample.standard_error > 5 * elastic.standard_error
    assert elastic.has_evidence and elastic.elasticity < -2
    assert not small_sample.has_evidence and small_sample.elasticity is None


def test_price_response_controls_for_demand_confounding(spark):
    rng, rows = Random(9), []
    for listing_id in range(2000):
        for date, demand in (("2024-05-03", 0.15), ("2024-05-06", -0.15)):
            exogenous_change = rng.uniform(-0.2, 0.2)
            outcome = (
                "#" if rng.random() < 0.5 + 2 * demand - 0.8 * exogenous_change else "."
            )
            rows += calendar_rows_from_pattern("2024-01", listing_id, date, ".")
            rows += calendar_rows_from_pattern(
                "2024-02",
                listing_id,
                date,
                ".",
                100 * math.exp(demand + exogenous_change),
            )
            rows += calendar_rows_from_pattern("2024-03", listing_id, date, outcome)
    empty_listings_df = make_df(spark, [], TABLE_SCHEMAS["listing_snapshots"])
    estimate = estimate_price_response(
        empty_listings_df, make_calendar_df(spark, rows)
    ).first()
    assert abs(estimate.slope + 0.8) < 3 * estimate.standard_error < 0.2


def test_confidence_intervals_cover_zero_when_price_has_no_effect(spark):
    rng, rows = Random(8), []
    for city in map(str, range(400)):
        for listing_id in range(rng.randint(6, 8)):
            # Simulate correlated bookings from multi-night stays and price outliers from typos.
            num_nights, booking_probability = rng.randint(2, 12), rng.choice(
                [0.05, 0.3, 0.9]
            )
            price_factor = 100 if rng.random() < 0.02 else math.exp(rng.gauss(0, 0.15))
            outcome = "".join(
                "#" if rng.random() < booking_probability else "."
                for _ in range(num_nights)
            )
            rows += calendar_rows_from_pattern(
                "2024-01", listing_id, "2024-05", "." * num_nights, 100, city
            )
            rows += calendar_rows_from_pattern(
                "2024-02",
                listing_id,
                "2024-05",
                "." * num_nights,
                100 * price_factor,
                city,
            )
            rows += calendar_rows_from_pattern(
                "2024-03", listing_id, "2024-05", outcome, 100, city
            )
    empty_listings_df = make_df(spark, [], TABLE_SCHEMAS["listing_snapshots"])
    estimates_pdf = as_pandas(
        estimate_price_response(empty_listings_df, make_calendar_df(spark, rows))
    )
    assert estimates_pdf.nights.sum() == len(rows) / 3
    assert (
        0.92
        < (estimates_pdf.own_slope.abs() < 1.96 * estimates_pdf.own_error).mean()
        < 0.985
    )
    assert (
        estimates_pdf.slope.abs() < 1.96 * estimates_pdf.standard_error
    ).mean() > 0.92
    assert not estimates_pdf.has_evidence.any()
