"""Tests that sketch and sample estimates are within their error bounds of the exact results."""

import math

import pytest

from nightledger.operators.estimates import draw_listing_panel
from nightledger.plans.market import sample_listing_panel
from nightledger.queries import market as reports
from nightledger.queries.archive import Archive
from tests.helpers import as_pandas, collect_sorted_rows, run_sql


def test_quantile_rank_error_is_within_one_percent(spark, archive):
    open_prices_sql = """
        SELECT city, stay_month, amount::DOUBLE AS amount FROM priced_rows
        WHERE is_open AND amount IS NOT NULL AND date IS NOT NULL
    """
    groups = (
        run_sql(archive, open_prices_sql, "priced_rows")
        .to_pandas()
        .groupby(["city", "stay_month"])
    )
    estimates = reports.approx_price_quantiles(spark, archive).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        amounts = groups.get_group((row.city, row.stay_month)).amount
        assert row.nights == len(amounts)
        for q, estimate in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert (
                (amounts < estimate).mean() - 0.01
                <= q
                <= (amounts <= estimate).mean() + 0.01
            )


def test_merged_sketches_approximate_distinct_counts_at_each_rollup_level(
    spark, archive
):
    counts_sql = """
        SELECT ['month', 'city', NULL, 'all'][grouping(city, stay_month) + 1], city, stay_month,
               count(*), count(DISTINCT listing_id)
        FROM priced_rows WHERE is_open AND listing_id IS NOT NULL AND date IS NOT NULL
        GROUP BY ROLLUP (city, stay_month)
    """
    exact_counts = [
        tuple(row.values())
        for row in run_sql(archive, counts_sql, "priced_rows").to_pylist()
    ]
    estimates = {
        row[:4]: row[4]
        for row in collect_sorted_rows(reports.approx_active_listings(spark, archive))
    }
    assert estimates == pytest.approx(
        {row[:4]: row[4] for row in exact_counts}, rel=0.03
    )


def test_panel_is_weighted_ten_percent_sample_with_complete_calendars(
    spark, archive, tmp_path
):
    counts_sql = """
        SELECT city, listing_id, count(*) AS total,
               count(*) FILTER (available IS DISTINCT FROM 't') AS booked
        FROM calendar_nights WHERE listing_id IS NOT NULL GROUP BY ALL
    """
    listings_pdf = run_sql(archive, counts_sql).to_pandas()
    panel_pdf = as_pandas(
        sample_listing_panel(Archive(spark, archive).calendar, str(tmp_path))
    )
    assert len(panel_pdf.merge(listings_pdf)) == len(panel_pdf)
    for city, listing_count in listings_pdf.groupby("city").size().items():
        weights = panel_pdf.weight[panel_pdf.city == city]
        assert (len(weights), weights.sum()) == (
            math.ceil(listing_count / 10),
            pytest.approx(listing_count),
        )
    assert spark.read.parquet(f"{tmp_path}/*").count() == panel_pdf.total.sum()


def test_sample_is_uniform_and_depends_on_seed_not_row_order(spark):
    calendar_df = spark.range(20_000).selectExpr(
        "'a' AS city", "id AS listing_id", "'t' AS available"
    )
    sample = collect_sorted_rows(draw_listing_panel(calendar_df), "listing_id")
    assert sample == collect_sorted_rows(
        draw_listing_panel(calendar_df.repartition(5)), "listing_id"
    )
    assert sample != collect_sorted_rows(
        draw_listing_panel(calendar_df, seed=1), "listing_id"
    )
    assert sum(listing_id < 10_000 for (listing_id,) in sample) == pytest.approx(
        1000, abs=80
    )
