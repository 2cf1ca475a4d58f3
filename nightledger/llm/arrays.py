"""NumPy utilities for ragged arrays and hashing. This code runs on executors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values with full avalanche."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment. Empty segments sum to zero, and unsigned sums wrap on overflow."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros(
        len(offsets) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def build_list_array(
    values: np.ndarray | pa.Array, segment_ids: np.ndarray, num_lists: int
) -> pa.ListArray:
    """Group ``values`` into ``num_lists`` lists. ``segment_ids`` must be in ascending order."""
    offsets = np.searchsorted(segment_ids, np.arange(num_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def flatten_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and their parent list indices, treating null lists as empty."""
    return lists.flatten(), lengths_to_segment_ids(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


class RangeHasher:
    """Position-independent rolling hash for any range of a hash sequence, in constant time."""

    def __init__(self, hashes: np.ndarray, base: np.uint64 = GOLDEN_GAMMA):
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * np.cumprod(np.full(len(hashes), base)), out=self._sums[1:])
        inverse = np.uint64(pow(int(base), -1, 2**64))
        self._to_front = np.cumprod(np.full(len(hashes) + 1, inverse))

    def __call__(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._to_front[starts])

    def of_length(self, length: int) -> np.ndarray:
        """Hash every sliding window of the given length."""
        return self(slice(None, -length), slice(length, None))
