"""Tests for exact deduplication of byte-identical documents."""

from collections import Counter

import pytest
from pyspark.sql.functions import length, md5

from nightledger.llm.exact_dedup import mark_exact_copies
from tests.helpers import collect_row_counts
from tests.llm.corpora import documents

ROWS = [
    (1, "a"),
    (5, "a"),
    (5, "a"),
    (None, "a"),
    (2, "A"),
    (3, None),
    (4, ""),
    (None, "b"),
]


def collect_dedup_results(spark, **options) -> Counter:
    result = mark_exact_copies(documents(spark, ROWS), **options)
    return collect_row_counts(result.select("doc_id", "keep_id", "group_size", "kept"))


@pytest.mark.parametrize("content_hash", [md5, length], ids=["sound", "colliding"])
def test_keeps_smallest_id_per_duplicate_group(spark, content_hash):
    assert collect_dedup_results(spark, content_hash=content_hash) == Counter(
        [(1, 1, 4, True), (5, 1, 4, False), (5, 1, 4, False), (None, 1, 4, False)]
        + [(2, 2, 1, True), (3, 3, 2, True), (4, 3, 2, False), (None, None, 1, True)]
    )


def test_keeps_one_row_when_largest_ids_tie(spark):
    assert collect_dedup_results(spark, keep="largest") == Counter(
        [(1, 5, 4, False), (5, 5, 4, True), (5, 5, 4, False), (None, 5, 4, False)]
        + [(2, 2, 1, True), (3, 4, 2, False), (4, 4, 2, True), (None, None, 1, True)]
    )
