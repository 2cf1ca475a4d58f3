"""Tests that Jaccard components match brute force and large clusters avoid all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from nightledger.llm import jaccard_join
from nightledger.llm.jaccard_join import mark_similar_documents
from tests.helpers import collect_row_counts, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    sort_by_doc_id,
    prose,
    word_ngrams,
    with_edge_case_rows,
    tokenize_words,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def expected(rows: list[tuple], shingle_words: int, threshold: float) -> Counter:
    rows, min_similarity = sort_by_doc_id(rows), Fraction(str(threshold))
    tokenized_docs = [tokenize_words(text, lower=True) for _, text in rows]
    shingle_sets = [
        set(word_ngrams(words, max(min(shingle_words, len(words)), 1)))
        for words in tokenized_docs
    ]
    roots = list(range(len(rows)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if roots[i] != roots[j] and (overlap := len(a & b)):
            if overlap >= min_similarity * (len(a) + len(b) - overlap):
                low, high = sorted((roots[i], roots[j]))
                roots = [low if root == high else root for root in roots]
    return Counter(
        (rows[n][0], len(shingle_sets[n]), rows[r][0], n == r)
        for n, r in enumerate(roots)
    )


@pytest.mark.parametrize(
    "width, threshold, crowd",
    [(4, 0.85, 10**6), (4, 0.85, 0), (5, 0.8, 4), (1, 0.5, 16), (3, 1, 2)],
)
def test_components_match_brute_force(spark, width, threshold, crowd):
    rng = random.Random(width)
    texts = ["one", "ONE ", "one two", "One\ttwo", "É", "é"]
    for length in (6, 19, 36, 67, 130, 260):
        edited = base = prose(rng, length)
        texts += [
            apply_random_edits(rng, base, rng.randint(0, 1 + length // 25))
            for _ in range(14)
        ]
        texts += [
            f"{base} {prose(rng, rng.randint(1, 1 + length // 3))}" for _ in range(8)
        ]
        texts += [
            edited := apply_random_edits(rng, edited, 1 + length // 70)
            for _ in range(12)
        ]
    rows = with_edge_case_rows(texts + [prose(rng, 50) for _ in range(20)])
    marked_df = mark_similar_documents(documents(spark, rows), width, threshold, crowd)
    assert collect_row_counts(marked_df.select(*COLUMNS)) == expected(
        rows, width, threshold
    )


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix: str, count: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(count))

    texts = [
        make_text("a", 20),
        make_text("a", 17),
        make_text("b", 20),
        make_text("b", 16),
    ]
    docs = documents(spark, enumerate(texts))
    marked_df = mark_similar_documents(docs, shingle_words=1, threshold=0.85)
    assert collect_sorted_rows(marked_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(0)
    pair_counts = []
    original_verify = jaccard_join._verified

    def spy_verify(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_verified", spy_verify)
    base = prose(rng, 150)
    rows = list(
        enumerate(
            [base] * 300
            + [apply_random_edits(rng, base, 1 + n % 9) for n in range(900)]
        )
    )
    marked_df = mark_similar_documents(documents(spark, rows), 4, 0.85)
    assert collect_row_counts(marked_df.select(*COLUMNS)) == expected(rows, 4, 0.85)
    assert sum(pair_counts) < 20 * 900


def test_cluster_missed_by_pivots_avoids_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_verify = jaccard_join._verified

    def spy_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_verified", spy_verify)
    monkeypatch.setattr(jaccard_join, "_PIVOTS_PER_NODE", 0)
    base = prose(random.Random(0), 100)
    rows = [(n, f"{base} ending{n}") for n in range(300)]
    marked_df = mark_similar_documents(documents(spark, rows), 5, 0.8)
    assert collect_row_counts(marked_df.select(*COLUMNS)) == expected(rows, 5, 0.8)
    assert sum(pair_counts) < 20 * len(rows)
