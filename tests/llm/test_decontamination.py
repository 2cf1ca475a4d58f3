"""Tests that decontamination flags exactly the words covered by a benchmark n-gram."""

import random
from collections import Counter

import pytest

from nightledger.llm.decontamination import find_benchmark_passages
from nightledger.llm.words import ALPHANUMERIC_PATTERN
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpora import (
    ITEMS_SCHEMA,
    documents,
    apply_random_edits,
    prose,
    word_ngrams,
    with_edge_case_rows,
    tokenize_words,
)


def tokenize_alphanumeric(text: str | None) -> list[str]:
    return tokenize_words(text, lower=True, pattern=ALPHANUMERIC_PATTERN)


def expected(doc_id: int | None, text: str | None, items: list[tuple]) -> tuple:
    words = tokenize_alphanumeric(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        n = max(min(10, len(tokenize_alphanumeric(item_text))), 1)
        item_ngrams = set(word_ngrams(tokenize_alphanumeric(item_text), n))
        for i, ngram in enumerate(word_ngrams(words, n)):
            if ngram in item_ngrams:
                hit_positions.update(range(i, i + n))
                matched_ids.update([] if item_id is None else [str(item_id)])
    clean_words = tuple(word for i, word in enumerate(words) if i not in hit_positions)
    return (
        doc_id,
        len(words),
        len(hit_positions),
        tuple(sorted(matched_ids)),
        clean_words,
    )


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 500, "block_bytes": 150}])
def test_matches_brute_force_reference(spark, sizes):
    rng = random.Random(0)
    long_text, short_text, null_id_text = (prose(rng, count) for count in (30, 14, 12))
    items = [
        (10, long_text),
        (9, long_text),
        (9, short_text),
        (2, "The, KA"),
        (3, "?!"),
        (4, None),
    ]
    items.append((None, null_id_text))
    halves = [" ".join(short_text.split(" ")[start : start + 7]) for start in (0, 7)]
    rows = with_edge_case_rows(
        [long_text.upper(), long_text.replace(" ", ",\n"), null_id_text, *halves]
        + [
            f"{prose(rng, 20)} {apply_random_edits(rng, rng.choice([long_text, short_text]), n % 3)}"
            for n in range(30)
        ]
        + ["the ka the ka, the", "ka the"]
    )
    result = find_benchmark_passages(
        documents(spark, rows), make_df(spark, items, ITEMS_SCHEMA), **sizes
    )
    actual = Counter(
        (
            r.doc_id,
            r.n_words,
            r.n_hit,
            tuple(r.item_ids),
            tuple(tokenize_alphanumeric(r.kept_text)),
        )
        for r in result.collect()
    )
    assert actual == Counter(expected(*row, items) for row in rows)


def test_merges_overlapping_matches_into_one_span(spark):
    docs = documents(spark, [(1, "X a b c d. Y")])
    items = make_df(spark, [(7, "A B C D")], ITEMS_SCHEMA)
    result = find_benchmark_passages(docs, items, window=2)
    assert collect_sorted_rows(result, "hit_spans", "kept_text") == [([(1, 5)], "X Y")]


def test_empty_benchmark_produces_no_matches(spark):
    result = find_benchmark_passages(
        documents(spark, [(1, "a b")]), make_df(spark, [], ITEMS_SCHEMA)
    )
    assert collect_sorted_rows(result, "n_words", "n_hit", "item_ids", "kept_text") == [
        (2, 0, [], "a b")
    ]
