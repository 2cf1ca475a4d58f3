"""Tests for duplicate listing detection, checked against brute-force pairwise comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest

from nightledger.operators import duplicates
from nightledger.operators.components import connected_components
from nightledger.operators.duplicates import (
    group_duplicate_listings,
    find_similar_calendars,
)
from tests.helpers import (
    make_calendar_df,
    make_df,
    collect_sorted_rows,
    calendar_rows_from_pattern,
)


def changing_on(days: set[int], span: int = 100) -> str:
    return "".join(
        ".#"[sum(change_day <= night for change_day in days) % 2]
        for night in range(span)
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1])
def test_similar_pairs_match_brute_force_jaccard(spark, threshold):
    rng, change_sets = Random(5), []
    for size in [5, 6, 7, 8, 9, 10, 12, 15, 16, 20, 25, 31, 40, 60]:
        base_days = set(rng.sample(range(1, 100), size))
        for _ in range(12):
            removed = rng.sample(sorted(base_days), rng.randint(0, size // 5))
            added = rng.sample(range(1, 100), rng.randint(0, size // 6))
            change_sets.append(base_days.difference(removed).union(added))
    patterns = enumerate(map(changing_on, change_sets))
    rows = [
        row
        for n, pattern in patterns
        for row in calendar_rows_from_pattern("2024-01", n, "2024-01-20", pattern)
    ]
    expected = [
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(change_sets), 2)
        if min(len(x), len(y)) >= 6 and len(x & y) / len(x | y) >= threshold
    ]
    pairs_df = find_similar_calendars(make_calendar_df(spark, rows), threshold)
    assert (
        collect_sorted_rows(pairs_df, "listing_a", "listing_b", "similarity")
        == expected
    )


def test_candidate_count_scales_with_duplicates_not_all_pairs(spark):
    rng = Random(7)
    epoch_days = range(19_700, 20_065)
    change_days = []
    for listing_id in range(8000):
        listing_days = (
            change_days[-1][1:]
            if listing_id % 10 == 9
            else rng.sample(epoch_days, rng.randint(6, 60))
        )
        change_days.append(sorted(listing_days))
    table = pa.table(
        {"pattern": range(8000), "changes": pa.array(change_days, pa.list_(pa.int32()))}
    )
    patterns_df = spark.createDataFrame(table).selectExpr(
        "'a' city", "date'2024-01-01' snapshot", "*"
    )
    pairs = collect_sorted_rows(
        duplicates._find_candidate_pairs(patterns_df, Fraction(4, 5)),
        "pattern_a",
        "pattern_b",
    )
    for listing_count in (2000, 4000, 8000):
        duplicate_count = listing_count / 10
        candidate_count = sum(max(pair) < listing_count for pair in pairs)
        assert duplicate_count <= candidate_count < 1.25 * duplicate_count


def test_duplicates_are_grouped_transitively_across_snapshots(spark):
    listing_ids_by_month = {
        "2024-01": (5, 7),
        "2024-02": (7, 3),
        "2024-03": (8, 9),
        "2024-04": (4,),
    }
    rows = [
        row
        for month, listing_ids in listing_ids_by_month.items()
        for listing_id in listing_ids
        for row in calendar_rows_from_pattern(
            month, listing_id, "2024-06-27", ".#.#.#."
        )
    ]
    groups_df = group_duplicate_listings(make_calendar_df(spark, rows)).drop("city")
    assert collect_sorted_rows(groups_df) == [
        (3, 3, 3),
        (4, 4, 1),
        (5, 3, 3),
        (7, 3, 3),
        (8, 8, 2),
        (9, 8, 2),
    ]


def test_connected_components_match_set_union_reference(spark):
    rng = Random(6)
    path_nodes = rng.sample(range(1000, 1200), 200)
    random_edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(200)]
    edges = [*zip(path_nodes, path_nodes[1:]), *random_edges]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(group))
        for node, group in component_by_node.items()
        if node != min(group)
    )
    components_df = connected_components(
        make_df(spark, edges, {"node": "bigint", "root": "bigint"}), []
    )
    assert collect_sorted_rows(components_df) == expected
