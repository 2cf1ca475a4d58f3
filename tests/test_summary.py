"""Test the business rules for daily summaries and booking vintages."""

import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from nightledger.operators import summary, vintages
from nightledger.queries import vintages as reports
from tests.helpers import (
    make_calendar_df,
    day,
    make_listings_df,
    collect_sorted_rows,
    run_reference_sql,
    calendar_rows_from_pattern,
)

JANUARY = day("2024-01")


def make_available_calendar_rows(*prices: str, listing: int | None = 1) -> list[tuple]:
    return [("a", JANUARY, listing, JANUARY, "t", price) for price in prices]


def make_qualifying_listing_row(
    listing: int | None = 1, accommodates: int | None = 2, month: str = "2024-01"
) -> tuple:
    return ("a", day(month), listing, accommodates, "100%", "95")


@pytest.mark.parametrize(
    ("prices", "kept"),
    [
        (["$0.10"] * 3, [0.1] * 3),
        (["$-3", "$-2", "$-1"], [-2, -1]),
        (["$1.00", "$1.00", "$1.01"], [1.01]),
        (["9999999999999999.99"] * 20 + ["9999999999999999.98"], [1e16] * 20),
        (["$1.00", "$99,999,999.01", "$99,999,999.02"], [99_999_999.01, 99_999_999.02]),
    ],
)
def test_price_filter_uses_exact_mean(spark, prices, kept):
    inputs = make_listings_df(spark, [make_qualifying_listing_row()]), make_calendar_df(
        spark, make_available_calendar_rows(*prices)
    )
    assert collect_sorted_rows(summary.above_mean_nights(*inputs), "price") == [
        (price,) for price in kept
    ]
    (row,) = summary.daily_summary(*inputs).collect()
    assert (row.min_price, row.total_accommodates) == (kept[0], 2 * len(kept))
    expected_stddev = (
        pytest.approx(statistics.stdev(kept), rel=1e-5) if len(kept) > 1 else None
    )
    assert row.std_price == expected_stddev


def test_duplicate_listings_fan_out_nights_even_with_null_id(spark):
    listings_df = make_listings_df(
        spark,
        [
            make_qualifying_listing_row(None, 2),
            make_qualifying_listing_row(None, 3),
            make_qualifying_listing_row(0, 50),
        ],
    )
    calendar_df = make_calendar_df(
        spark,
        make_available_calendar_rows("$9", listing=None)
        + make_available_calendar_rows("$3", listing=7),
    )
    totals = collect_sorted_rows(
        summary.daily_summary(listings_df, calendar_df), "total", "total_accommodates"
    )
    assert totals == [(3, 5)]


def test_threshold_changes_capacity_but_not_night_count(spark):
    inputs = make_listings_df(spark, [make_qualifying_listing_row()]), make_calendar_df(
        spark, make_available_calendar_rows("$9")
    )
    assert collect_sorted_rows(
        summary.daily_summary(*inputs, 1.01), "total", "total_accommodates"
    ) == [(1, 0)]


def test_custom_price_stats_computes_requested_aggregates(spark):
    inputs = make_listings_df(spark, [make_qualifying_listing_row()]), make_calendar_df(
        spark, make_available_calendar_rows("1", "1", "2", "6")
    )
    cheap_count_expr = F.sum(when(col("cents") < 500, col("available")))
    stats_df = summary.custom_price_stats(
        *inputs, {"q3": "p75", "mean": "mean", "cheap": cheap_count_expr}
    )
    assert collect_sorted_rows(stats_df, "q3", "mean", "cheap") == [(3.0, 2.5, 3)]
    with pytest.raises(ValueError, match="unknown price aggregate"):
        summary.custom_price_stats(*inputs, {"x": "mode"})


@pytest.mark.parametrize(
    ("span", "horizon", "kept"), [(11, 12, 11), (14, 12, 12), (14, 3, 3)]
)
def test_vintage_is_truncated_only_beyond_horizon(spark, span, horizon, kept):
    last_date = f"{2024 + (span - 1) // 12}-{(span - 1) % 12 + 1:02}-01"
    rows = calendar_rows_from_pattern(
        "2024-01", 1, "2024-01-01", "."
    ) + calendar_rows_from_pattern("2024-01", 1, last_date, ".")
    listings_df = make_listings_df(spark, [make_qualifying_listing_row()])
    counts_df = summary.availability_counts(listings_df, make_calendar_df(spark, rows))
    assert vintages.booking_vintages(counts_df, horizon).count() == kept


def test_vintage_matrix_uses_latest_snapshot_per_vintage(spark):
    listings_df = make_listings_df(
        spark,
        [make_qualifying_listing_row(), make_qualifying_listing_row(month="2024-02")],
    )
    rows = [
        *calendar_rows_from_pattern("2024-01", 1, "2024-01-31", "#."),
        *calendar_rows_from_pattern("2024-02", 1, "2024-02-01", "."),
        *calendar_rows_from_pattern("2024-02", 2, "2024-02-01", "#"),
    ]
    counts_df = summary.availability_counts(listings_df, make_calendar_df(spark, rows))
    vintages_df = vintages.booking_vintages(counts_df)
    assert collect_sorted_rows(vintages_df, "vintage", "booked") == [
        (day("2024-02"), 0),
        (day("2024-02"), 1),
    ]
    assert collect_sorted_rows(vintages.vintage_matrix(vintages_df)) == [
        ("a", "2024-2", "2024-2", 1, 1, 1)
    ]


def test_wide_vintage_table_matches_reference_matrix(spark, archive):
    wide_df = reports.align_vintages(spark, archive)
    vintage_labels = wide_df.columns[2:]
    actual_cells = {
        (row.city, f"{row.stay_month.year}-{row.stay_month.month}", label, row[label])
        for row in wide_df.collect()
        for label in vintage_labels
        if row[label] is not None
    }
    expected_matrix = (
        run_reference_sql(archive, "vintage_matrix")
        .drop_columns(["row_no", "column_no"])
        .drop_null()
    )
    assert actual_cells == {
        tuple(cell.values()) for cell in expected_matrix.to_pylist()
    }
    assert vintage_labels == sorted(
        vintage_labels, key=lambda label: tuple(map(int, label.split("-")))
    )
