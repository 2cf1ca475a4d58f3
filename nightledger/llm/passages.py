"""Deduplicate passages by co-locating all their occurrences in one shard and removing the matches.

A per-shard index only finds duplicates within that shard, and checking every document against every
shard would be quadratic, so the data is partitioned by content. A *window* is a word n-gram of the
minimum match length, and its *anchor* is the minimum hash of its shorter n-grams of ``seed`` words:
the minimiser of Roberts et al., "Reducing Storage Requirements for Biological Sequence Comparison"
(2004). Identical windows have the same anchor. Adjacent windows usually do too, in which case they
are merged into one *piece* and shuffled to that anchor's shard.

Three optimisations reduce shuffle size and skew without losing any matches:

* Pieces with a unique anchor cannot be duplicated, so they are filtered out.
* Identical pieces, identified by 128 bits of hash, are shuffled once with an occurrence count.
* Pieces with a hot anchor, one shared by many distinct pieces, are distributed window by window.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    inline,
    struct,
    when,
)

from nightledger.llm.arrays import (
    MIX_MULTIPLIERS,
    RangeHasher,
    build_list_array,
    flatten_lists,
    lengths_to_segment_ids,
    concat_ranges,
    is_run_start,
    sum_segments,
)
from nightledger.llm.batches import (
    Columns,
    flat_map_texts,
    map_batches,
    make_text_udf,
    rebatch_by_key,
)
from nightledger.llm.frames import Corpus, materialize, text_or_empty
from nightledger.llm.words import SPANS_TYPE, TokenizedTexts
from nightledger.operators.scaling import skew_aware_join

# Labels a matcher assigns to the window starting at each word. SPARED means the window is
# duplicated, but its earliest occurrence is kept.
UNIQUE, SPARED, REMOVED = 0, 1, 2

# Takes a shard's distinct pieces, earliest first, and their counts. Returns one label per word.
Matcher = Callable[[TokenizedTexts, np.ndarray], np.ndarray]

_SHARD_BYTES = 2 * 2**20
_PIECE_KEYS = ["anchor", "digest"]
_POSITION_TYPE = "struct<row: long, start: int>"
_REMOVAL_SCHEMA = f"n_words long, n_repeated long, n_removed long, removed_spans {SPANS_TYPE}, kept_text string"


@dataclass(frozen=True)
class Anchoring:
    """Minimiser scheme for windows of ``window`` words, anchored by n-grams of ``seed`` words."""

    window: int
    seed: int

    @classmethod
    def for_window(cls, window: int) -> "Anchoring":
        """Create a scheme whose seed length is about a third of the window.

        Seeds of this length rarely match by chance, while still keeping anchors sparse.
        """
        if window < 1:
            raise ValueError("a window must have at least one word")
        return cls(window, max(window // 3, min(window, 4)))

    def anchors(
        self, words: TokenizedTexts, hasher: RangeHasher
    ) -> tuple[np.ndarray, ...]:
        """Return each window's start offset, text index, anchor offset and anchor hash."""
        starts, _, text_ids = words.windows(self.window)
        seed_hashes = hasher.of_length(self.seed)
        # Pack the position into the low bits so that ties resolve to the leftmost minimum hash.
        minima = (seed_hashes >> 32 << 32) | np.arange(
            len(seed_hashes), dtype=np.uint64
        )
        width = 1
        seeds_per_window = self.window - self.seed + 1
        while width < seeds_per_window:
            shift = min(width, seeds_per_window - width)
            minima = np.minimum(minima[:-shift], minima[shift:])
            width = width + shift
        positions = (minima[starts] & 0xFFFFFFFF).view(np.int64)
        return starts, text_ids, positions, seed_hashes[positions].view(np.int64)

    def pieces(
        self, words: TokenizedTexts, hasher: RangeHasher
    ) -> tuple[np.ndarray, ...]:
        """Return each piece's start, end, text index, anchor, and whether the anchor recurs in it."""
        starts, text_ids, positions, anchors = self.anchors(words, hasher)
        first_idx = np.flatnonzero(is_run_start(anchors, text_ids))
        run_ends = np.append(first_idx, len(starts))[1:]
        # Split long runs, since periodic text can keep the same anchor indefinitely.
        pieces_per_run = -((first_idx - run_ends) // self.window)
        run_ids = lengths_to_segment_ids(pieces_per_run)
        first_idx = first_idx[run_ids] + self.window * concat_ranges(0, pieces_per_run)
        last_idx = np.minimum(first_idx + self.window, run_ends[run_ids]) - 1
        recurs = positions[first_idx] != positions[last_idx]
        return (
            starts[first_idx],
            starts[last_idx] + self.window,
            text_ids[first_idx],
            anchors[first_idx],
            recurs,
        )


def remove_repeated_spans(
    docs: DataFrame, anchoring: Anchoring, matcher: Matcher, skew_threshold: int
) -> DataFrame:
    """Add ``n_words``, ``n_repeated``, ``n_removed``, ``removed_spans`` and ``kept_text``.

    An anchor with more than ``skew_threshold`` pieces, many of them distinct, is treated as a hot
    key and its windows are distributed individually.
    """
    corpus = Corpus(docs)
    shared_anchors = materialize(
        _find_shared_anchors(corpus.texts(), anchoring, skew_threshold)
    )
    pieces = _extract_pieces(corpus.texts_for(shared_anchors), anchoring)
    position = struct("row", "start")
    matches = _match_in_shards(
        _deduplicate_pieces(pieces, corpus), anchoring.window, matcher
    )
    matched_pieces = skew_aware_join(pieces, matches, _PIECE_KEYS, "inner")
    span = expr("struct(start + match_start AS start, start + match_end AS end)")
    spans = matched_pieces.groupBy("row").agg(
        collect_list(span).alias("repeated"),
        collect_list(when(~position.eqNullSafe(col("spared")), span)).alias("removed"),
    )

    def apply_removals(doc_spans: Column) -> Column:
        return make_text_udf(_remove_spans, _REMOVAL_SCHEMA)(
            text_or_empty(), doc_spans["repeated"], doc_spans["removed"]
        )

    annotated = corpus.annotated(spans, apply_removals)
    return annotated.withColumn("kept_text", coalesce("kept_text", text_or_empty()))


def _find_shared_anchors(
    texts: DataFrame, anchoring: Anchoring, skew_threshold: int
) -> DataFrame:
    """Return each row's non-unique (``shared``) and hot (``crowded``) anchors.

    Rows with no shared anchors are omitted.
    """

    def extract_anchors(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts(batch["text"])
        hasher = RangeHasher(words.hashes())
        starts, ends, text_ids, anchors, recurs = anchoring.pieces(words, hasher)
        hash_buckets = (hasher(starts, ends) % 64).astype(np.int8)
        piece_ids = lengths_to_segment_ids(1 + recurs)
        return {
            "row": batch["row"],
            "anchor": build_list_array(
                anchors[piece_ids], text_ids[piece_ids], len(batch)
            ),
            "colour": build_list_array(
                hash_buckets[piece_ids], text_ids[piece_ids], len(batch)
            ),
        }

    schema = "row long, anchor array<long>, colour array<tinyint>"
    anchors_by_row = materialize(flat_map_texts(texts, extract_anchors, schema))
    anchors = anchors_by_row.select("row", inline(arrays_zip("anchor", "colour")))
    # Identical pieces share a hash bucket ("colour"), so filling all 64 implies high cardinality.
    is_hot = expr(
        f"count(*) > {skew_threshold} AND bit_or(shiftleft(1L, colour)) = -1"
    ).alias("crowded")
    shared_anchors = (
        anchors.groupBy("anchor").agg(count("*").alias("n"), is_hot).where("n > 1")
    )
    return (
        skew_aware_join(
            anchors.drop("colour"), shared_anchors.drop("n"), ["anchor"], "inner"
        )
        .groupBy("row")
        .agg(
            collect_set("anchor").alias("shared"),
            collect_set(when(col("crowded"), col("anchor"))).alias("crowded"),
        )
    )


def _extract_pieces(texts: DataFrame, anchoring: Anchoring) -> DataFrame:
    """Return the position, length and hash keys of each piece with a shared anchor."""

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts(batch["text"])
        hashes = words.hashes()
        hasher = RangeHasher(hashes)
        starts, ends, text_ids, anchors, _ = anchoring.pieces(words, hasher)
        is_shared, is_hot = (
            np.isin(anchors, batch[key].flatten()) for key in ("shared", "crowded")
        )
        num_splits = np.where(is_hot, ends - starts - anchoring.window + 1, is_shared)
        piece_ids = lengths_to_segment_ids(num_splits)
        starts = concat_ranges(starts, num_splits)
        ends = np.where(is_hot[piece_ids], starts + anchoring.window, ends[piece_ids])
        return {
            "row": batch["row"].take(text_ids[piece_ids]),
            "start": starts - words.offsets[text_ids[piece_ids]],
            "length": ends - starts,
            "anchor": np.where(
                is_hot[piece_ids],
                hasher(starts, ends).view(np.int64),
                anchors[piece_ids],
            ),
            "digest": RangeHasher(hashes, MIX_MULTIPLIERS[0])(starts, ends).view(
                np.int64
            ),
        }

    schema = "row long, start int, length int, anchor long, digest long"
    return flat_map_texts(texts.drop("doc_id"), extract_batch, schema)


def _deduplicate_pieces(pieces: DataFrame, corpus: Corpus) -> DataFrame:
    """Return distinct pieces with their number of ``copies``, ``earliest`` position and ``words``."""

    def attach_text(batch: pa.RecordBatch) -> Columns:
        words, (batch_pieces, text_ids) = TokenizedTexts(batch["text"]), flatten_lists(
            batch["wanted"]
        )
        fields = dict(zip(batch_pieces.type.names, batch_pieces.flatten()))
        starts = words.offsets[text_ids] + fields["earliest"].field("start").to_numpy()
        return fields | {
            "words": words.passages(starts, starts + fields["length"].to_numpy())
        }

    distinct_pieces = pieces.groupBy(*_PIECE_KEYS, "length").agg(
        count("*").alias("copies"), F.min(struct("row", "start")).alias("earliest")
    )
    by_row = distinct_pieces.groupBy("earliest.row").agg(
        collect_list(struct("*")).alias("wanted")
    )
    schema = f"anchor long, digest long, copies long, earliest {_POSITION_TYPE}, words binary"
    return flat_map_texts(corpus.texts_for(by_row).drop("doc_id"), attach_text, schema)


def _match_in_shards(
    distinct_pieces: DataFrame, window: int, matcher: Matcher
) -> DataFrame:
    """Return the duplicated spans of each distinct piece and the occurrence to keep, if any."""

    def match_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in rebatch_by_key(batches, "anchor", _SHARD_BYTES):
            rows, starts = (field.to_numpy() for field in shard["earliest"].flatten())
            shard = shard.take(np.lexsort([starts, rows]))
            words = TokenizedTexts(shard["words"])
            labels = matcher(words, shard["copies"].to_numpy())
            starts, ends, piece_ids = words.runs(labels)
            yield {
                **{name: shard[name].take(piece_ids) for name in _PIECE_KEYS},
                "match_start": starts - words.offsets[piece_ids],
                "match_end": ends - 1 + window - words.offsets[piece_ids],
                "spared": shard["earliest"].take(
                    pa.array(piece_ids, mask=labels[starts] != SPARED)
                ),
            }

    schema = f"anchor long, digest long, match_start int, match_end int, spared {_POSITION_TYPE}"
    by_anchor = distinct_pieces.repartition("anchor").sortWithinPartitions("anchor")
    return map_batches(by_anchor, match_partition, schema)


def _remove_spans(
    texts: pa.Array, repeated: pa.ListArray, removed: pa.ListArray
) -> Columns:
    words = TokenizedTexts(texts)
    is_removed = words.covered_by(removed)
    return {
        "n_words": words.counts,
        "n_repeated": sum_segments(words.covered_by(repeated), words.offsets),
        "n_removed": sum_segments(is_removed, words.offsets),
        "removed_spans": words.spans(is_removed),
        "kept_text": words.without(is_removed),
    }
