"""Tests that vectorized tokenization and the FM-index match pure-Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from nightledger.llm.arrays import RangeHasher
from nightledger.llm.batches import slice_by_bytes, rebatch_by_key
from nightledger.llm.fm_index import FMIndex, WaveletTree, suffix_array
from nightledger.llm.substring_dedup import compute_matching_statistics
from nightledger.llm.words import (
    ALPHANUMERIC_PATTERN,
    NON_WHITESPACE_PATTERN,
    TokenizedTexts,
)
from tests.llm.corpora import tokenize_words

examples = settings(max_examples=60, deadline=None, database=None)
texts = st.lists(
    st.none() | st.text("aAb \t\n,é\x00 ", max_size=40), min_size=1, max_size=6
)
token_sequences = st.lists(st.integers(0, 3), max_size=80).map(
    lambda ids: np.array([*ids, 0], np.int32)
)


@examples
@given(
    texts,
    st.sampled_from(
        [
            (NON_WHITESPACE_PATTERN, False),
            (NON_WHITESPACE_PATTERN, True),
            (ALPHANUMERIC_PATTERN, True),
        ]
    ),
)
def test_tokenization_matches_regex_reference(batch, tokenizer_config):
    pattern, lower = tokenizer_config
    words = TokenizedTexts(pa.array(batch, pa.string()), pattern, lower)
    expected = [tokenize_words(text, lower, pattern) for text in batch]
    flat_words = [word.encode() for tokens in expected for word in tokens]
    assert words.counts.tolist() == [len(tokens) for tokens in expected]
    assert words.strings().to_pylist() == flat_words
    assert (
        len(set(zip(flat_words, words.hashes())))
        == len(set(flat_words))
        == len(set(words.hashes()))
    )


@examples
@given(texts, st.randoms(use_true_random=False))
def test_removes_only_masked_words(batch, rng):
    words = TokenizedTexts(pa.array(batch, pa.string()))
    remove_mask = np.array([rng.random() < 0.5 for _ in range(len(words))], bool)
    edited_texts = words.without(remove_mask).to_pylist()
    result_texts = [
        text if edited is None else edited for text, edited in zip(batch, edited_texts)
    ]
    kept_words = [
        word.decode() for word in words.strings().filter(~remove_mask).to_pylist()
    ]
    assert [
        word for text in result_texts for word in tokenize_words(text)
    ] == kept_words
    assert (words.covered_by(words.spans(remove_mask)) == remove_mask).all()


def test_passage_hash_is_independent_of_batching():
    unbatched_hashes = RangeHasher(
        TokenizedTexts(pa.array(["a rather-long-word c"])).hashes()
    ).of_length(3)
    batched_hashes = RangeHasher(
        TokenizedTexts(pa.array(["x", "y a\nrather-long-word  c a"])).hashes()
    ).of_length(3)
    assert (batched_hashes == unbatched_hashes[0]).tolist() == [
        False,
        False,
        True,
        False,
    ]


def occurrences(tokens: np.ndarray, phrase: list[int]) -> list[int]:
    return [
        pos
        for pos in range(len(tokens))
        if tokens[pos : pos + len(phrase)].tolist() == phrase
    ]


@examples
@given(token_sequences, st.lists(st.integers(1, 4), min_size=1, max_size=4))
def test_fm_index_locates_every_occurrence(tokens, phrase):
    index = FMIndex(tokens, suffix_array(tokens), alphabet=5, sample_rate=5)
    (low,), (high,) = index.search(np.array([[0] * (4 - len(phrase)) + phrase]))
    assert sorted(index.locate(np.arange(low, high))) == occurrences(tokens, phrase)


@examples
@given(token_sequences)
def test_matching_statistics_equal_longest_repeat_lengths(tokens):
    def get_longest_repeat_length(pos: int) -> int:
        suffix = tokens[pos:].tolist()
        lengths = range(1, suffix.index(0) + 1)
        return max(
            (n for n in lengths if len(occurrences(tokens, suffix[:n])) > 1), default=0
        )

    actual = compute_matching_statistics(tokens, np.zeros(len(tokens), bool))
    assert actual.tolist() == [
        get_longest_repeat_length(pos) for pos in range(len(tokens))
    ]


def test_wavelet_tree_size_is_near_entropy_bound():
    sequence = np.minimum(np.random.default_rng(0).zipf(1.5, 20_000), 4095).astype(
        np.int32
    )
    frequencies = np.unique(sequence, return_counts=True)[1] / len(sequence)
    bits_per_symbol = WaveletTree(sequence, 4096).bit_count / len(sequence)
    assert bits_per_symbol < -(frequencies * np.log2(frequencies)).sum() + 2 < 12


def test_slices_are_bounded_and_complete():
    batch = pa.array(["a" * 5, None, "b" * 30, "", "c" * 9])
    chunks = [batch[row_slice].to_pylist() for row_slice in slice_by_bytes(batch, 10)]
    assert chunks == [["a" * 5, None, "b" * 30], ["", "c" * 9]]


def test_rebatching_never_splits_a_key_across_batches():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1, 2], [2, 2], [3, 4], [4])
    ]
    groups = [group["key"].to_pylist() for group in rebatch_by_key(batches, "key", 16)]
    assert groups == [[1, 1, 1], [2, 2, 2, 3], [4, 4]]
