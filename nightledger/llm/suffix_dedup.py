"""Deduplicate long passages using sparse suffix arrays, keeping the first occurrence.

Each shard sorts only the suffixes that start at a minimiser. Comparing adjacent suffixes extends
matches to the right, and a second sort extends them to the left. Every window contains a minimiser
at a content-defined offset, so no duplicate window is missed.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from nightledger.llm.arrays import RangeHasher, is_run_start
from nightledger.llm.passages import (
    REMOVED,
    SPARED,
    UNIQUE,
    Anchoring,
    remove_repeated_spans,
)
from nightledger.llm.words import TokenizedTexts


def remove_later_passages(
    docs: DataFrame, min_words: int = 50, skew_threshold: int = 1024
) -> DataFrame:
    """Remove every window of ``min_words`` words that also occurs earlier in the corpus.

    Words are split on whitespace and compared without normalization. Duplicates are detected on the
    original input before any removal, including within a document. Adds ``n_words``, ``n_repeated``
    (words in any duplicate window, including first occurrences), ``n_removed``, the merged
    ``removed_spans`` and ``kept_text``. ``skew_threshold`` only affects how work is distributed
    across tasks.

    Nothing is removed from null or empty texts, or those shorter than ``min_words``. Among
    identical rows, exactly one counts as the first occurrence.
    """
    anchoring = Anchoring.for_window(min_words)
    return remove_repeated_spans(
        docs, anchoring, partial(_mark_windows, anchoring), skew_threshold
    )


def _mark_windows(
    anchoring: Anchoring, words: TokenizedTexts, copies: np.ndarray
) -> np.ndarray:
    starts, text_idx, anchor_positions, _ = anchoring.anchors(
        words, RangeHasher(words.hashes())
    )
    is_new_suffix = is_run_start(anchor_positions)
    suffixes = anchor_positions[is_new_suffix]
    suffix_text_idx = text_idx[is_new_suffix]
    suffix_idx = np.cumsum(is_new_suffix) - 1
    ids = words.ids()
    bounds = (words.offsets[suffix_text_idx], words.offsets[suffix_text_idx + 1])
    max_offset = anchoring.window - anchoring.seed
    right_contexts = _SortedContexts(
        ids, suffixes, np.arange(anchoring.window), *bounds
    )
    left_contexts = _SortedContexts(ids, suffixes, -np.arange(max_offset + 1), *bounds)

    marks = np.full(len(words), UNIQUE, np.int8)
    anchor_offsets = anchor_positions - starts
    for offset in range(max_offset + 1):
        windows = np.flatnonzero(anchor_offsets == offset)
        right_ids = right_contexts.classes(anchoring.window - offset)[
            suffix_idx[windows]
        ]
        left_ids = left_contexts.classes(offset + 1)[suffix_idx[windows]]
        _, first_idx, counts = np.unique(
            right_ids * (len(suffixes) + 1) + left_ids,
            return_index=True,
            return_counts=True,
        )
        first_idx = windows[first_idx]
        is_repeated = (counts > 1) | (copies[text_idx[first_idx]] > 1)
        marks[starts[windows]] = REMOVED
        marks[starts[first_idx]] = np.where(is_repeated, SPARED, UNIQUE)
    return marks


class _SortedContexts:
    """Positions sorted by the words at relative offsets ``steps``, limited to ``[low, high)``."""

    def __init__(
        self,
        ids: np.ndarray,
        positions: np.ndarray,
        steps: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
    ):
        word_idx = positions[:, None] + steps
        in_bounds = (word_idx >= low[:, None]) & (word_idx < high[:, None])
        contexts = np.where(in_bounds, ids.take(word_idx, mode="clip"), 0).astype(">u4")
        self._order = np.argsort(contexts.view(f"V{4 * len(steps)}").ravel())
        contexts = contexts[self._order]
        matches_previous = (contexts[1:] == contexts[:-1]) & (contexts[1:] > 0)
        common_prefix_lengths = np.minimum.accumulate(matches_previous, axis=1).sum(
            axis=1
        )
        self._shared_with_previous = np.append(0, common_prefix_lengths)

    def classes(self, length: int) -> np.ndarray:
        """Return equivalence class ids, grouping positions by their first ``length`` words."""
        class_ids = np.empty_like(self._order)
        class_ids[self._order] = np.cumsum(self._shared_with_previous < length)
        return class_ids
