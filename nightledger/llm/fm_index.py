"""An FM-index over one shard of word ids. All queries are vectorized over NumPy arrays.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000), and Grossi,
Gupta and Vitter, "High-Order Entropy-Compressed Text Indexes" (2003). Id 0 is a sentinel that
terminates a sequence and matches nothing, not even another 0. The indexed text must end with it.
"""

import numpy as np

from nightledger.llm.arrays import lengths_to_offsets, is_run_start


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes still tied."""
    size = len(text)
    order = np.sort(text.astype(np.int64) * size + np.arange(size)) % size
    run_starts = is_run_start(text[order]) | (text[order] == 0)
    rank = np.empty(size, np.int64)
    tied = np.arange(size)
    prefix_len = 1
    while True:
        rank[order[tied]] = np.maximum.accumulate(np.where(run_starts, tied, 0))
        tied = tied[~(run_starts & np.append(run_starts[1:], True))]
        if not len(tied):
            return order
        suffixes = order[tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_len]
        key_order = np.argsort(keys)
        order[tied], run_starts, prefix_len = (
            suffixes[key_order],
            is_run_start(keys[key_order]),
            2 * prefix_len,
        )


class BitVector:
    """A packed bit vector with constant-time rank (number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
        self._blocks = np.packbits(padded, bitorder="little").view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._blocks))

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._blocks[positions >> 6] >> (positions & 63).view(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        block = positions >> 6
        remaining_bits = self._blocks[block] >> (positions & 63).view(np.uint64)
        return self._ones_before[block + 1] - np.bitwise_count(remaining_bits)


class WaveletTree:
    """A wavelet tree that stores a sequence in about as many bits per symbol as its entropy.

    Each node splits its symbol range into two of roughly equal frequency, so frequent symbols have
    short paths. A child is a node index or, if negative, the bitwise complement of a leaf symbol.
    """

    def __init__(self, sequence: np.ndarray, alphabet: int):
        counts = np.bincount(sequence, minlength=max(alphabet, 2))
        self.smaller = lengths_to_offsets(counts)
        cum_weights = lengths_to_offsets(counts + 1)
        low = np.array([0])
        high = np.array([len(counts)])
        num_nodes = 0
        levels = []
        while len(low):
            middle = np.searchsorted(
                cum_weights, (cum_weights[low] + cum_weights[high]) // 2
            )
            split = np.clip(middle, low + 1, high - 1)
            sizes = self.smaller[high] - self.smaller[low]
            bits = sequence >= np.repeat(split.astype(sequence.dtype), sizes)
            num_nodes += len(low)
            low = np.concatenate([low, split])
            high = np.concatenate([split, high])
            is_internal = high - low > 1
            children = np.where(
                is_internal, num_nodes + np.cumsum(is_internal) - 1, ~low
            )
            levels.append((bits, sizes, split, children.reshape(2, -1).T.ravel()))
            sequence = np.concatenate(
                [sequence.compress(~bits), sequence.compress(bits)]
            )
            sequence = sequence[
                np.repeat(is_internal, self.smaller[high] - self.smaller[low])
            ]
            low, high = low[is_internal], high[is_internal]
        bits, sizes, self._split, self._children = map(np.concatenate, zip(*levels))
        self.bit_count = len(bits)
        self._bits = BitVector(bits)
        self._start = lengths_to_offsets(sizes)[:-1]
        self._ones_before = self._bits.rank(self._start)

    def rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbols (default: those at ``positions``) and their counts before each position."""
        leaf_symbols = np.empty_like(positions)
        ranks = np.empty_like(positions)
        query_ids = np.arange(len(positions))
        node = np.zeros_like(positions)
        while len(query_ids):
            bit_pos = self._start[node] + positions
            ones = self._bits.rank(bit_pos) - self._ones_before[node]
            go_right = (
                self._bits[bit_pos]
                if symbols is None
                else symbols[query_ids] >= self._split[node]
            )
            positions = np.where(go_right, ones, positions - ones)
            node = self._children[2 * node + go_right]
            if len(leaves := np.flatnonzero(node < 0)):
                leaf_symbols[query_ids[leaves]], ranks[query_ids[leaves]] = (
                    ~node[leaves],
                    positions[leaves],
                )
                active = np.flatnonzero(node >= 0)
                query_ids = query_ids[active]
                node = node[active]
                positions = positions[active]
        return leaf_symbols, ranks


class FMIndex:
    """The Burrows-Wheeler transform of a text in a wavelet tree, with a sampled suffix array.

    A *row* is an index into the suffix array, so a phrase's occurrences form a contiguous row range.
    """

    def __init__(
        self, text: np.ndarray, order: np.ndarray, alphabet: int, sample_rate: int = 8
    ):
        self.size = len(text)
        bwt = text[order - 1]
        self._tree = WaveletTree(bwt, alphabet)
        is_sampled = (order % sample_rate == 0) | (bwt == 0)
        self._sampled = BitVector(is_sampled)
        self._samples = order[is_sampled]

    def prepend(
        self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> list[np.ndarray]:
        """Return the row ranges after prepending a symbol to each phrase (one backward search step)."""
        return np.split(
            self._step_back(np.concatenate([low, high]), np.tile(symbols, 2)), 2
        )

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row range of each phrase. Shorter phrases must be left-padded with 0."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.size)
        for symbols in phrases.T[::-1]:
            active = np.flatnonzero((low < high) & (symbols > 0))
            low[active], high[active] = self.prepend(
                symbols[active], low[active], high[active]
            )
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row by following the LF mapping to a sampled row."""
        positions = np.empty_like(rows)
        query_ids = np.arange(len(rows))
        steps = 0
        while len(query_ids):
            is_sampled = self._sampled[rows]
            positions[query_ids[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            query_ids = query_ids[~is_sampled]
            rows = self._step_back(rows[~is_sampled])
            steps = steps + 1
        return positions

    def _step_back(
        self, rows: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        symbols, ranks = self._tree.rank(rows, symbols)
        return self._tree.smaller[symbols] + ranks
