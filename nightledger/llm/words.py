"""Vectorized word tokenization for batches of texts. This code runs on the executors."""

import re

import numpy as np
import pyarrow as pa

from nightledger.llm.arrays import (
    GOLDEN_GAMMA,
    build_list_array,
    flatten_lists,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    is_run_start,
    sum_segments,
    mix64,
)

# Word patterns: split on ASCII whitespace, or match lowercase letters, digits and all non-ASCII.
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Zero-based, half-open [start, end) ranges of word indices within a document.
SPANS_TYPE = "array<struct<start: int, end: int>>"

_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


class TokenizedTexts:
    """A batch of texts tokenized into words, indexed consecutively across the batch.

    ``offsets`` holds the index of each text's first word and ``counts`` its word count. With
    ``lower``, ASCII letters are lowercased before tokenizing.
    """

    def __init__(
        self,
        texts: pa.Array,
        pattern: str = NON_WHITESPACE_PATTERN,
        lower: bool = False,
    ):
        encoded_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        # Newlines separate the texts; trailing padding keeps 8-byte reads of any word in bounds.
        self._original = b"\n".join([b"", *encoded_texts, b"\n" * 8])
        self._bytes = self._original.lower() if lower else self._original
        self._text_starts = 1 + lengths_to_offsets(
            [len(text) + 1 for text in encoded_texts]
        )
        word_byte_table = bytes(
            re.match(pattern, chr(byte)) is not None for byte in range(256)
        )
        is_word_byte = np.frombuffer(self._bytes.translate(word_byte_table), bool)
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self._starts, self._ends = self._edges[0::2], self._edges[1::2]
        self.offsets = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self._starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return lengths_to_segment_ids(self.counts)

    def strings(self, end_marks: bool = False) -> pa.LargeBinaryArray:
        """Return the words. With ``end_marks``, append an empty sentinel after each text."""
        byte_offsets = np.concatenate([[0, 0], self._edges])
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(self._bytes)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(byte_offsets) - 1, buffers
        )
        word_indices = np.arange(2, len(byte_offsets), 2)
        return segments.take(
            np.insert(word_indices, self.offsets[1:], 0) if end_marks else word_indices
        )

    def ids(self) -> np.ndarray:
        """Dictionary-encode the words as integer IDs starting at 1."""
        return self.strings().dictionary_encode().indices.to_numpy() + 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        blocks = np.ndarray(len(self._bytes) - 7, "<u8", self._bytes, strides=(1,))
        lengths = self._ends - self._starts
        heads = blocks[self._starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(heads + lengths.astype(np.uint64) * GOLDEN_GAMMA)
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, tail_counts)
        offsets = 8 * concat_ranges(1, tail_counts)
        remaining = lengths[word_idx] - offsets
        tails = (
            blocks[self._starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        tails = mix64(tails ^ mix64(hashes[word_idx] + remaining.astype(np.uint64)))
        hashes[long_words] = sum_segments(tails, lengths_to_offsets(tail_counts))
        return hashes

    def windows(self, length: int, short_texts: bool = False) -> tuple[np.ndarray, ...]:
        """Return the start, end and text index of every ``length``-word window within a text.

        With ``short_texts``, a shorter text yields one window if it has at least one word.
        """
        counts = np.maximum(self.counts - length + 1, short_texts & (self.counts > 0))
        starts = concat_ranges(self.offsets[:-1], counts)
        text_ids = lengths_to_segment_ids(counts)
        return starts, starts + np.minimum(self.counts, length)[text_ids], text_ids

    def passages(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the original text of each word range."""
        bounds = zip(self._starts[starts].tolist(), self._ends[ends - 1].tolist())
        return [self._original[start:end] for start, end in bounds]

    def covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the words covered by any of the given ranges."""
        size = len(self) + 1
        deltas = np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        return np.cumsum(deltas[:-1]) > 0

    def covered_by(self, spans: pa.ListArray) -> np.ndarray:
        """Return a boolean mask of the words covered by their text's :data:`SPANS_TYPE` spans."""
        values, text_ids = flatten_lists(spans)
        offsets = self.offsets[text_ids]
        return self.covered(
            *(offsets + values.field(name).to_numpy() for name in ("start", "end"))
        )

    def runs(self, labels: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, end and text index of each maximal run of the same nonzero label."""
        text_ids = self.owners()
        starts = np.flatnonzero(is_run_start(labels, text_ids))
        ends = np.append(starts, len(self))[1:]
        is_labeled = labels[starts] != 0
        return starts[is_labeled], ends[is_labeled], text_ids[starts[is_labeled]]

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Convert a word ``mask`` to merged :data:`SPANS_TYPE` spans for each text."""
        starts, ends, text_ids = self.runs(mask)
        bounds = [
            (bound - self.offsets[text_ids]).astype(np.int32)
            for bound in (starts, ends)
        ]
        spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
        return build_list_array(spans, text_ids, len(self.counts))

    def without(self, mask: np.ndarray) -> pa.StringArray:
        """Remove masked words and their trailing separators; return null for unchanged texts."""
        starts, ends, text_ids = self.runs(mask)
        text_ends = self._text_starts[1:] - 1
        cut_ends = np.minimum(
            np.append(self._starts, len(self._bytes))[ends], text_ends[text_ids]
        )
        bounds_by_text: dict[int, list[int]] = {}
        for text_id, cut_start, cut_end in zip(
            text_ids.tolist(), self._starts[starts], cut_ends
        ):
            bounds_by_text.setdefault(text_id, [self._text_starts[text_id]]).extend(
                (cut_start, cut_end)
            )
        cleaned_texts = [None] * len(self.counts)
        for text_id, bounds in bounds_by_text.items():
            slices = zip(bounds[0::2], [*bounds[1::2], text_ends[text_id]])
            cleaned_texts[text_id] = b"".join(
                self._original[start:end] for start, end in slices
            )
        return pa.array(cleaned_texts, pa.binary()).view(pa.string())
