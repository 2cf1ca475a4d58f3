"""Tests that both passage deduplication operators match a brute-force n-gram count."""

import random
from collections import Counter

import pytest

from nightledger.llm.substring_dedup import remove_repeated_passages
from nightledger.llm.suffix_dedup import remove_later_passages
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    sort_by_doc_id,
    prose,
    word_ngrams,
    with_edge_case_rows,
    tokenize_words,
)


def corpus(window: int) -> list[tuple]:
    rng = random.Random(window)
    base = prose(rng, 4 * window)
    intra_doc_repeat = prose(rng, window)
    at_threshold = prose(rng, window)
    below_threshold = prose(rng, window - 1)
    return with_edge_case_rows(
        [
            base,
            base.replace(" ", "\n "),
            base.upper(),
            f"{intra_doc_repeat} between {intra_doc_repeat}",
        ]
        + [apply_random_edits(rng, base, rng.randint(1, 5)) for _ in range(12)]
        + [
            f"{prose(rng, n % 9)} {at_threshold} {prose(rng, n % 7)}"
            for n in range(600)
        ]
        + [f"before{n} {below_threshold} after{n}" for n in range(600)]
        + ["la " * window, "lu " * (window + 1), "tick tock " * 3 * window]
        + [" ".join(rng.choices("01", k=window + 40)) for _ in range(20)]
    )


def expected(rows: list[tuple], window: int, spare_first: bool) -> Counter:
    counts = Counter(
        ngram for _, text in rows for ngram in word_ngrams(tokenize_words(text), window)
    )
    seen, results = set(), Counter()
    for doc_id, text in sort_by_doc_id(rows):
        words, repeated_positions, removed_positions = (
            tokenize_words(text),
            set(),
            set(),
        )
        for pos, ngram in enumerate(word_ngrams(words, window)):
            if counts[ngram] > 1:
                repeated_positions.update(range(pos, pos + window))
                if ngram in seen or not spare_first:
                    removed_positions.update(range(pos, pos + window))
            seen.add(ngram)
        kept_words = tuple(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        results[
            doc_id,
            len(words),
            len(repeated_positions),
            len(removed_positions),
            kept_words,
        ] += 1
    return results


@pytest.mark.parametrize("window, crowd", [(1, 1024), (9, 2), (35, 2), (50, 1024)])
@pytest.mark.parametrize("operator", [remove_later_passages, remove_repeated_passages])
def test_passage_dedup_matches_brute_force(spark, operator, window, crowd):
    rows = corpus(window)
    actual = Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_repeated,
            row.n_removed,
            tuple(tokenize_words(row.kept_text)),
        )
        for row in operator(documents(spark, rows), window, crowd).collect()
    )
    assert actual == expected(
        rows, window, spare_first=operator is remove_later_passages
    )


def test_merges_spans_and_preserves_whitespace(spark):
    docs = documents(spark, [(1, "a b c d"), (2, "x\n\ty a b  c d z\n"), (3, "b c d")])
    assert collect_sorted_rows(
        remove_later_passages(docs, 3), "doc_id", "removed_spans", "kept_text"
    ) == [
        (1, [], "a b c d"),
        (2, [(2, 6)], "x\n\ty z\n"),
        (3, [(0, 3)], ""),
    ]
