"""Detect and remove benchmark contamination in training documents.

Each task splits its documents into shards, builds an FM-index over each shard's words, and searches
it for all benchmark n-grams at once. The documents are never shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    array_union,
    coalesce,
    col,
    concat_ws,
    octet_length,
    pmod,
    xxhash64,
)

from nightledger.llm.arrays import (
    build_list_array,
    lengths_to_segment_ids,
    concat_ranges,
    is_run_start,
    sum_segments,
)
from nightledger.llm.batches import Columns, make_text_udf
from nightledger.llm.fm_index import FMIndex, suffix_array
from nightledger.llm.frames import (
    materialize,
    private_name,
    text_or_empty,
    with_struct_fields,
)
from nightledger.llm.words import ALPHANUMERIC_PATTERN, SPANS_TYPE, TokenizedTexts

_MATCH_SCHEMA = f"n_words long, n_hit long, hit_spans {SPANS_TYPE}, item_ids array<string>, kept_text string"


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 4 * 2**20,
    block_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Annotate documents with their n-gram overlap with a benchmark.

    Adds ``n_words``, ``n_hit``, the merged ``hit_spans``, ``item_ids`` and ``kept_text``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are alphanumeric runs with ASCII
    letters lowercased, so matching ignores ASCII case and punctuation. A word matches if it is part
    of an occurrence of ``window`` consecutive words from an item, or of an entire shorter item.
    ``item_ids`` lists the matched items as sorted strings, and ``kept_text`` omits the matched words.

    The benchmark is sent to tasks in blocks whose measured size exceeds ``block_bytes`` by at most
    one item. Each block requires one pass over the documents.

    Null texts have no words, and items with no words never match. Duplicate item IDs are listed
    once. Items with a null ID can match but are not listed. Documents are processed independently,
    so their IDs and duplicates do not affect the result.
    """
    if window < 1:
        raise ValueError("a window must have at least one word")
    previous_ids_col = private_name("items")
    spans = array().cast(SPANS_TYPE)
    item_ids = array().cast("array<string>")
    for block_idx, items in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        if block_idx:
            docs = materialize(docs)
            spans = col("hit_spans")
            item_ids = col("item_ids")
        search_udf = make_text_udf(
            _NgramIndex(items, window).search_shard, _MATCH_SCHEMA, shard_bytes
        )
        docs = with_struct_fields(
            docs.withColumn(previous_ids_col, item_ids),
            search_udf(text_or_empty(), spans),
        )
        docs = docs.withColumn(
            "item_ids", array_sort(array_union(previous_ids_col, "item_ids"))
        )
        docs = docs.drop(previous_ids_col)
    return docs.withColumn("kept_text", coalesce("kept_text", text_or_empty()))


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    item_id = col("item_id").cast("string").alias("item_id")
    items = benchmark.select(item_id, text_or_empty().alias("text")).distinct()
    item_bytes = octet_length(concat_ws(" ", "item_id", "text"))
    item_hash = xxhash64("item_id", "text")

    def fits_size_limit(num_blocks: int) -> bool:
        block_sizes = items.groupBy(pmod(item_hash, num_blocks)).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("load")
        )
        return block_sizes.where(col("load") > block_bytes).isEmpty()

    num_blocks = 1
    while not fits_size_limit(num_blocks):
        num_blocks += 1 + num_blocks // 4
    return (
        items.where(pmod(item_hash, num_blocks) == block_idx).toArrow()
        for block_idx in range(num_blocks)
    )


class _NgramIndex:
    """Inverted index from distinct n-grams, stored as rows of word IDs, to benchmark items."""

    def __init__(self, items: pa.Table, window: int):
        words = TokenizedTexts(
            items["text"].combine_chunks(), ALPHANUMERIC_PATTERN, lower=True
        )
        encoded = words.strings().dictionary_encode()
        word_ids = encoded.indices.to_numpy() + 1
        starts, ends, item_idx = words.windows(window, short_texts=True)
        positions = ends[:, None] - np.arange(window, 0, -1)
        ngrams = np.where(
            positions >= starts[:, None], word_ids[np.maximum(positions, 0)], 0
        )
        postings = np.unique(
            np.column_stack([ngrams, item_idx]).astype(np.int32), axis=0
        )
        posting_starts = np.flatnonzero(is_run_start(*postings.T[:-1]))
        self._vocabulary = encoded.dictionary
        self._item_ids = items["item_id"].combine_chunks()
        self._phrases = postings[posting_starts, :-1]
        self._holders = postings[:, -1].copy()
        self._holder_offsets = np.append(posting_starts, len(postings))

    def search_shard(self, texts: pa.Array, previous_spans: pa.ListArray) -> Columns:
        words = TokenizedTexts(texts, ALPHANUMERIC_PATTERN, lower=True)
        index, word_positions = self._index(words)
        low, high = index.search(self._phrases)
        ngram_idx = lengths_to_segment_ids(high - low)
        starts = word_positions[index.locate(concat_ranges(low, high - low))]
        lengths = np.count_nonzero(self._phrases[ngram_idx], axis=1)
        hit_mask = words.covered(starts, starts + lengths) | words.covered_by(
            previous_spans
        )
        return {
            "n_words": words.counts,
            "n_hit": sum_segments(hit_mask, words.offsets),
            "hit_spans": words.spans(hit_mask),
            "item_ids": self._items_by_text(
                words.owners()[starts], ngram_idx, len(texts)
            ),
            "kept_text": words.without(hit_mask),
        }

    def _index(self, words: TokenizedTexts) -> tuple[FMIndex, np.ndarray]:
        """Build the shard's FM-index and a mapping from index positions to word positions.

        Out-of-vocabulary words cannot be part of a match, so each run of them is collapsed into a
        single separator.
        """
        word_ids = (
            pc.index_in(words.strings(), self._vocabulary).fill_null(-1).to_numpy() + 1
        )
        sequence = np.insert(word_ids, words.offsets[1:], 0)
        word_positions = np.insert(np.arange(len(words)), words.offsets[1:], -1)
        keep_idx = np.flatnonzero((sequence > 0) | is_run_start(sequence))
        sequence = sequence[keep_idx]
        return (
            FMIndex(sequence, suffix_array(sequence), len(self._vocabulary) + 1),
            word_positions[keep_idx],
        )

    def _items_by_text(
        self, text_idx: np.ndarray, ngram_idx: np.ndarray, num_texts: int
    ) -> pa.ListArray:
        text_idx, ngram_idx = _distinct_pairs(text_idx, ngram_idx)
        posting_starts = self._holder_offsets[ngram_idx]
        item_counts = self._holder_offsets[ngram_idx + 1] - posting_starts
        text_idx, item_idx = _distinct_pairs(
            text_idx.repeat(item_counts),
            self._holders[concat_ranges(posting_starts, item_counts)],
        )
        item_ids = self._item_ids.take(item_idx)
        has_id = item_ids.is_valid().to_numpy(zero_copy_only=False)
        return build_list_array(item_ids.drop_null(), text_idx[has_id], num_texts)


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(first * 2**32 + second), 2**32)
