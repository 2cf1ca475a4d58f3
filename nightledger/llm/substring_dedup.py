"""Remove all occurrences of long duplicate passages using a compressed FM-index per shard.

A vectorized backward search over all texts in a shard computes their *matching statistics*: for
each word, the length of the longest passage starting there that occurs at least twice.
See Ohlebusch, Gog and Kügel, "Computing Matching Statistics and Maximal Exact Matches on Compressed
Full-Text Indexes" (2010).
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from nightledger.llm.fm_index import BitVector, FMIndex, suffix_array
from nightledger.llm.passages import REMOVED, UNIQUE, Anchoring, remove_repeated_spans
from nightledger.llm.words import TokenizedTexts


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 35, skew_threshold: int = 1024
) -> DataFrame:
    """Remove every window of ``min_words`` words that also occurs elsewhere in the corpus.

    Words are split on whitespace and compared without normalization. Duplicates are detected on the
    original input, including within a document, so no occurrence is kept. Adds ``n_words``,
    ``n_repeated`` and ``n_removed`` (the last two are equal), the merged ``removed_spans`` and
    ``kept_text``. ``skew_threshold`` only affects how work is distributed across tasks.

    Nothing is removed from null or empty texts, or those shorter than ``min_words``. Identical rows
    count as duplicates of each other.
    """
    anchoring = Anchoring.for_window(min_words)
    return remove_repeated_spans(
        docs, anchoring, partial(_mark_windows, min_words), skew_threshold
    )


def _mark_windows(
    threshold: int, words: TokenizedTexts, copies: np.ndarray
) -> np.ndarray:
    text = np.insert(words.ids(), words.offsets[1:], 0)
    match_lengths = compute_matching_statistics(
        text, np.repeat(copies > 1, words.counts + 1)
    )
    return np.where(match_lengths[text > 0] >= threshold, REMOVED, UNIQUE)


def compute_matching_statistics(
    text: np.ndarray, is_duplicate: np.ndarray
) -> np.ndarray:
    """Return the length of the longest repeated substring starting at each position of ``text``.

    Sequences are 0-terminated, as in :class:`FMIndex`. Positions flagged in ``is_duplicate`` count
    as two occurrences.
    """
    order = suffix_array(text)
    index = FMIndex(text, order, int(text.max()) + 1)
    duplicate_bits = BitVector(is_duplicate[order])
    parent_intervals = _ParentIntervals(text, order)
    match_lengths = np.zeros(len(text), np.int32)
    positions = np.flatnonzero(text == 0) - 1
    low, high, length = (
        np.zeros_like(positions),
        np.full_like(positions, len(text)),
        np.zeros_like(positions),
    )
    while len(active := np.flatnonzero(text[positions])):
        positions, low, high, length = (
            state[active] for state in (positions, low, high, length)
        )
        new_low, new_high = index.prepend(text[positions], low, high)
        is_repeated = (
            new_high
            - new_low
            + duplicate_bits.rank(new_high)
            - duplicate_bits.rank(new_low)
            > 1
        )
        # If a match cannot be extended left, shorten it from the right and retry.
        is_resolved = is_repeated | (length == 0)
        low, high, length = np.where(
            is_repeated, (new_low, new_high, length + 1), parent_intervals(low, high)
        )
        match_lengths[positions[is_resolved]] = length[is_resolved]
        positions = positions - is_resolved
    return match_lengths


class _ParentIntervals:
    """Parent interval lookup over the longest common prefix (LCP) array.

    Maps a match's suffix array interval to the interval and length of its longest prefix that has
    more occurrences.
    """

    def __init__(self, text: np.ndarray, order: np.ndarray):
        self._common = np.zeros(len(text) + 1, np.int32)
        rows = np.arange(1, len(text))
        prev_suffixes = order[:-1]
        suffixes = order[1:]
        depth = 0
        while len(rows):
            symbols = text[prev_suffixes + depth]
            matches = np.flatnonzero(
                (symbols == text[suffixes + depth]) & (symbols > 0)
            )
            rows = rows[matches]
            prev_suffixes = prev_suffixes[matches]
            suffixes = suffixes[matches]
            depth = depth + 1
            self._common[rows] = depth
        self._first = _previous_smaller(self._common)
        self._end = len(text) - _previous_smaller(self._common[::-1].copy())[::-1]

    def __call__(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        boundary = np.where(self._common[low] >= self._common[high], low, high)
        return self._first[boundary], self._end[boundary], self._common[boundary]


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each previous smaller value, or 0 for zeros. ``values[0]`` must be 0."""
    previous = np.where(values > 0, np.arange(len(values)) - 1, 0)
    pending = np.flatnonzero(values)
    while len(pending := pending[values[previous[pending]] >= values[pending]]):
        previous[pending] = previous[previous[pending]]
    return previous
