"""Tests for the market reports, using small inputs with hand-computed expected results."""

import math

import pytest
from pytest import approx

from nightledger.operators import nights, occupancy, pricing, supply, vintages
from nightledger.schemas import SNAPSHOT_KEY_SCHEMA, TABLE_SCHEMAS
from tests.helpers import (
    make_calendar_df,
    day,
    make_df,
    make_listings_df,
    collect_sorted_rows,
    calendar_rows_from_pattern,
)

JAN, FEB, MAR, APR, MAY, JUN = (day(f"2024-0{month}") for month in range(1, 7))

# Availability of two listings from 30 May to 2 June. The city has no March snapshot.
CALENDAR_OBSERVATIONS = [
    ("2024-01", 1, "....", 100),
    ("2024-02", 1, ".##.", 110),
    ("2024-04", 1, "### ", 120),
    ("2024-01", 2, "##..", 50),
    ("2024-02", 2, ".#..", 40),
    ("2024-04", 2, ".# .", 40),
]


@pytest.fixture(scope="module")
def calendar(spark):
    batches = (
        calendar_rows_from_pattern(month, n, "2024-05-30", *rest)
        for month, n, *rest in CALENDAR_OBSERVATIONS
    )
    return make_calendar_df(spark, [row for batch in batches for row in batch])


def test_booked_runs_span_months_and_end_at_missing_nights(calendar):
    assert collect_sorted_rows(nights.find_booked_runs(calendar).drop("city")) == [
        (JAN, 2, day("2024-05-30"), day("2024-05-31"), 2, False),
        (FEB, 1, day("2024-05-31"), day("2024-06-01"), 2, True),
        (FEB, 2, day("2024-05-31"), day("2024-05-31"), 1, True),
        (APR, 1, day("2024-05-30"), day("2024-06-01"), 3, False),
        (APR, 2, day("2024-05-31"), day("2024-05-31"), 1, False),
    ]


def test_transitions_compare_only_nights_in_both_snapshots(calendar):
    assert collect_sorted_rows(nights.night_transitions(calendar).drop("city")) == [
        (FEB, JAN, MAY, 1, 1, 1, 1),
        (FEB, JAN, JUN, 1, 0, 3, 0),
        (APR, FEB, MAY, 1, 0, 1, 2),
        (APR, FEB, JUN, 0, 0, 1, 1),
    ]


def test_booking_rates_exclude_transitions_across_missing_snapshot(calendar):
    rates_df = nights.booking_rates_by_lead(nights.night_transitions(calendar))
    assert collect_sorted_rows(rates_df.drop("city")) == [
        (4, 2, 0.5, 2, 0.5),
        (5, 4, 0.25, 0, None),
    ]


def test_revenue_uses_last_asking_price_before_booking(calendar):
    assert collect_sorted_rows(nights.estimate_revenue(calendar).drop("city")) == [
        (1, MAY, 2, 2, 210, 105),
        (1, JUN, 1, 1, 100, 100),
    ]


def test_price_revisions_require_price_in_both_snapshots(calendar):
    assert collect_sorted_rows(pricing.price_revisions(calendar).drop("city")) == [
        (FEB, 1, JAN, 2, 0, 0, approx(1.1)),
        (FEB, 2, JAN, 0, 2, 0, approx(0.8)),
        (APR, 2, FEB, 0, 0, 2, approx(1.0)),
    ]


def test_price_index_chains_geometric_means(calendar):
    link_ratio = math.sqrt(1.1 * 0.8)
    assert collect_sorted_rows(pricing.matched_price_index(calendar).drop("city")) == [
        (JAN, 0, None, 100),
        (FEB, 4, approx(link_ratio), approx(100 * link_ratio)),
        (APR, 2, approx(1), approx(100 * link_ratio)),
    ]


def test_demand_spikes_use_same_weekday_baseline(spark):
    patterns = enumerate([".#     #      #", ".#     #      #", ".#     #      ."])
    rows = [
        row
        for n, pattern in patterns
        for row in calendar_rows_from_pattern("2024-01", n, "2024-05", pattern)
    ]
    assert collect_sorted_rows(
        occupancy.find_demand_spikes(make_calendar_df(spark, rows)).drop(
            "city", "snapshot"
        )
    ) == [
        (1, day("2024-05-08"), 3, 1, 2),
        (2, day("2024-05-15"), 2, 1.5, 0.5),
    ]


def test_latest_vintage_is_projected_from_prior_vintage_growth(spark):
    bookings = {
        JAN: {JAN: 9, FEB: 8, MAR: 10, APR: 4},
        FEB: {FEB: 9, MAR: 15, APR: 8, MAY: 2},
    }
    rows = [
        ("a", snapshot, snapshot, *entry)
        for snapshot in bookings
        for entry in bookings[snapshot].items()
    ]
    schema = SNAPSHOT_KEY_SCHEMA | {
        "vintage": "date",
        "stay_month": "date",
        "booked": "bigint",
    }
    projection_df = vintages.complete_vintage_triangle(make_df(spark, rows, schema))
    assert collect_sorted_rows(projection_df.drop("city", "vintage")) == [
        (MAR, 1, 15, 15),
        (APR, 2, 8, approx(8 * 1.5)),
        (MAY, 3, 2, approx(2 * 1.5 * 2)),
    ]


def test_history_period_spans_missing_snapshot_but_ends_when_listing_is_absent(spark):
    rows = [("a", month, 1, 2, "90%", "95") for month in (JAN, FEB, APR)]
    rows += [("a", MAY, 1, 2, "50%", "95"), ("a", JAN, 2), ("a", APR, 2)]
    assert collect_sorted_rows(
        supply.listing_history(make_listings_df(spark, rows)).drop("city")
    ) == [
        (1, JAN, MAY, 3, 2, True),
        (1, MAY, None, 1, 2, False),
        (2, JAN, FEB, 1, None, False),
        (2, APR, MAY, 1, None, False),
    ]


def test_survival_excludes_preexisting_listings_and_censored_ages(spark):
    months_by_listing = {
        1: [JAN, APR],
        2: [FEB],
        3: [FEB, MAR],
        4: [FEB, APR],
        5: [APR],
    }
    listings_df = make_listings_df(
        spark,
        [("a", month, n) for n in months_by_listing for month in months_by_listing[n]],
    )
    assert collect_sorted_rows(supply.listing_survival(listings_df).drop("city")) == [
        (0, 3, 1, approx(2 / 3)),
        (1, 2, 1, approx(1 / 3)),
    ]


def test_host_concentration_deduplicates_listings_and_excludes_null_hosts(spark):
    listing_hosts = [(1, 7), (1, 7), (2, 7), (3, 7), (4, 8), (5, None)]
    rows = [
        ("a", JAN, listing_id, None, None, None, host_id)
        for listing_id, host_id in listing_hosts
    ]
    metrics_df = supply.host_concentration(
        make_df(spark, rows, TABLE_SCHEMAS["listing_snapshots"])
    )
    assert collect_sorted_rows(metrics_df) == [("a", JAN, 4, 2, 3, 0.75, 10 / 16)]


def test_minimum_stays_and_discounts(spark):
    night_values = [
        ("t", "$80", 1),
        ("f", "$50", 3),
        ("t", "$100", 2),
        ("t", None, None),
    ]
    rows = [
        ("a", JAN, 1, MAR, available, "$100", *rest)
        for available, *rest in night_values
    ]
    calendar_df = make_df(spark, rows, TABLE_SCHEMAS["calendar_nights"])
    profile_df = occupancy.minimum_stay_profile(calendar_df)
    assert collect_sorted_rows(
        profile_df, "from_nights", "total", "booked_share", "supply_share"
    ) == [
        (None, 1, 0, 0.25),
        (1, 1, 0, 0.25),
        (2, 2, 0.5, 0.5),
    ]
    assert collect_sorted_rows(pricing.discount_depth(calendar_df)) == [
        ("a", 2, 2, 1, approx(0.2))
    ]
