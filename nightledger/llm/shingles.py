"""Build word shingle sets and partition them into segments. This code runs on executors.

A *band* covers the set sizes between consecutive powers of two. Within a band, shingles are
hash-partitioned into more *segments* than the maximum symmetric difference of two similar sets. By
the pigeonhole principle, similar sets must then have some identical segments.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from nightledger.llm.arrays import (
    GOLDEN_GAMMA,
    RangeHasher,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    is_run_start,
    mix64,
)
from nightledger.llm.words import TokenizedTexts


class ShingleSets:
    """Sorted, distinct ``values`` for ``count`` sets. ``owners`` gives each value's set index."""

    def __init__(self, values: np.ndarray, owners: np.ndarray, count: int):
        for start, end in pairwise(
            np.searchsorted(owners, np.arange(count + 1)).tolist()
        ):
            values[start:end].sort()
        is_first = is_run_start(values, owners)
        self.values = values[is_first]
        self.sizes = np.bincount(owners[is_first], minlength=count)
        self.offsets = lengths_to_offsets(self.sizes)

    def __getitem__(self, owner: int) -> np.ndarray:
        return self.values[self.offsets[owner] : self.offsets[owner + 1]]

    def sketches(self, n_blocks: int, seed: int = 0) -> np.ndarray:
        """Build XOR bitmap sketches whose Hamming distance never exceeds that of their sets."""
        sketches = np.zeros((len(self.sizes), n_blocks), np.uint64)
        hashes = mix64(self.values + np.uint64(seed))
        block_idx = ((hashes >> 6) % n_blocks).view(np.int64)
        np.bitwise_xor.at(
            sketches,
            (lengths_to_segment_ids(self.sizes), block_idx),
            1 << (hashes & 63),
        )
        return sketches.view(np.int64)


@dataclass(frozen=True)
class JaccardThreshold:
    """A minimum Jaccard similarity of ``part / whole`` over shingles of ``shingle_words`` words."""

    shingle_words: int
    part: int
    whole: int

    def hashed_sets(self, texts: pa.Array) -> ShingleSets:
        words = TokenizedTexts(texts, lower=True)
        starts, ends, doc_idx = words.windows(self.shingle_words, short_texts=True)
        return ShingleSets(
            RangeHasher(words.hashes())(starts, ends), doc_idx, len(texts)
        )

    def linked(self, left_texts: pa.Array, right_texts: pa.Array) -> np.ndarray:
        """Check whether each text pair meets the threshold, comparing exact words, not hashes."""
        encoded_texts = pa.concat_arrays([left_texts, right_texts]).dictionary_encode()
        words = TokenizedTexts(encoded_texts.dictionary, lower=True)
        starts, ends, doc_idx = words.windows(self.shingle_words, short_texts=True)
        word_ids = words.ids()
        shingle_ids = np.zeros_like(starts)
        for offset in range(self.shingle_words):
            next_word_ids = np.where(
                starts + offset < ends, word_ids.take(starts + offset, mode="clip"), 0
            )
            encoded_prefixes = pa.array(
                shingle_ids * (len(word_ids) + 1) + next_word_ids
            ).dictionary_encode()
            shingle_ids = encoded_prefixes.indices.to_numpy().astype(np.int64)
        sets = ShingleSets(shingle_ids, doc_idx, len(encoded_texts.dictionary))
        left, right = np.split(encoded_texts.indices.to_numpy(), 2)
        intersections = (
            np.intersect1d(sets[a], sets[b], assume_unique=True)
            for a, b in zip(left, right)
        )
        overlap = np.fromiter(map(len, intersections), np.int64)
        return (
            overlap * self.whole
            >= (sets.sizes[left] + sets.sizes[right] - overlap) * self.part
        )


class SetPartitions:
    """Partitions of each set for its own size band and any lower bands that may contain a match.

    A pair is compared in the band of its smaller set. Each partition has a set index (``owner``),
    a ``band``, a flag for the set's own band (``home``) and a segment count (``segments``). It also
    has the maximum symmetric difference to a match that is no larger (``downward``) or of any size
    (``any_way``). ``subsets`` holds the signature of each segment.
    """

    def __init__(self, sets: ShingleSets, threshold: JaccardThreshold):
        numer, denom = threshold.part, threshold.whole
        own_band = _size_band(sets.sizes)
        min_band = _size_band(-(-sets.sizes * numer // denom))
        self.owner = lengths_to_segment_ids(own_band - min_band + 1)
        self.band = concat_ranges(min_band, own_band - min_band + 1)
        self.home = self.band == own_band[self.owner]
        sizes = sets.sizes[self.owner]
        band_max_size = 2**self.band - 1
        self.downward = (
            (sizes + np.minimum(sizes, band_max_size))
            * (denom - numer)
            // (denom + numer)
        )
        self.any_way = np.where(
            self.home, sizes * (denom - numer) // numer, self.downward
        )
        # Add extra segments so a few empty or boilerplate ones do not produce a candidate pair.
        self.segments = band_max_size * (denom - numer) // numer * 8 // 7 + 3

        self.partition, self.segment = lengths_to_segment_ids(
            self.segments
        ), concat_ranges(0, self.segments)
        segment_keys = self.band[self.partition] << 32 | self.segment
        self.subsets = mix64(segment_keys.view(np.uint64) + GOLDEN_GAMMA)
        partition_idx = lengths_to_segment_ids(sizes)
        self._shingles = sets.values[concat_ranges(sets.offsets[self.owner], sizes)]
        segment_idx = (self._shingles >> 33).view(np.int64) * self.segments[
            partition_idx
        ] >> 31
        self._subset_of = lengths_to_offsets(self.segments)[partition_idx] + segment_idx
        np.add.at(self.subsets, self._subset_of, self._shingles)

    def deletions(self) -> tuple[np.ndarray, np.ndarray]:
        """Return every single-shingle deletion signature and the index of its subset."""
        return self.subsets[self._subset_of] - self._shingles, self._subset_of


def _size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the band of each size, which is its bit length."""
    return np.frexp(sizes)[1].astype(np.int64)
