"""Tests that a non-blank line is removed if and only if it exactly or fuzzily matches an earlier line."""

import random
from collections import Counter
from os.path import commonprefix

import pytest

from nightledger.llm.line_dedup import remove_repeated_lines
from tests.helpers import collect_row_counts, collect_sorted_rows
from tests.llm.corpora import documents, sort_by_doc_id, with_edge_case_rows


def is_within_edit_distance(max_edits: int, a: str, b: str) -> bool:
    if a == b or not max_edits:
        return a == b
    prefix_len = len(commonprefix([a, b]))
    return any(
        is_within_edit_distance(max_edits - 1, a[prefix_len + i :], b[prefix_len + j :])
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def expected(rows: list[tuple], max_edits: int, min_fuzzy_chars: int) -> Counter:
    seen_lines, results = [], Counter()
    for doc_id, text in sort_by_doc_id(rows):
        lines, kept_lines = (text or "").split("\n"), []
        for line in lines:
            fuzzy_candidates = (
                other
                for other in seen_lines
                if min(len(line), len(other)) >= min_fuzzy_chars
            )
            is_duplicate = line in seen_lines or any(
                is_within_edit_distance(max_edits, line, other)
                for other in fuzzy_candidates
            )
            if not line.encode().strip():
                kept_lines.append(line)
                continue
            kept_lines.extend([] if is_duplicate else [line])
            seen_lines.append(line)
        results[
            doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)
        ] += 1
    return results


@pytest.mark.parametrize(
    "edits, long_lines", [(0, ()), (1, (1024, 5000)), (2, (12, 24, 49))]
)
def test_line_dedup_matches_brute_force(spark, edits, long_lines):
    rng = random.Random(1)
    lines = ["", " ", "", "ab", "ab", "ac"]
    for length in (4, 5, 6, 7, 8, 9, 15, 16, 17, 31, 32, 33, 64, 200, *long_lines):
        base = "".join(rng.choices("abé\U0001f600", k=length))
        for _ in range(14):
            line = base
            for _ in range(rng.randint(0, edits + 1)):
                pos = rng.choice(
                    [0, len(line) // 2, len(line) - 1, rng.randrange(len(line) + 1)]
                )
                line = (
                    line[:pos]
                    + rng.choice(["", "a", "ß"])
                    + line[pos + rng.randint(0, 1) :]
                )
            lines.append(line)
    rng.shuffle(lines)
    rows = with_edge_case_rows(["\n".join(lines[pos::40]) for pos in range(40)])
    result_df = remove_repeated_lines(documents(spark, rows), edits, min_fuzzy_chars=5)
    actual = collect_row_counts(
        result_df.select("doc_id", "n_lines", "n_removed", "kept_text")
    )
    assert actual == expected(rows, edits, 5)


def test_transposition_costs_two_edits_and_removed_lines_still_match(spark):
    texts = ["abcdefgh", "abdcefgh\nabcdefgX", "abcdefYX\n\nend"]
    result_df = remove_repeated_lines(
        documents(spark, enumerate(texts)), min_fuzzy_chars=5
    )
    assert collect_sorted_rows(result_df, "doc_id", "removed_lines", "kept_text") == [
        (0, [], "abcdefgh"),
        (1, [1], "abdcefgh"),
        (2, [0], "\nend"),
    ]
