"""Document scoring with a class-based neural language model trained on the corpus itself.

A token's probability has two factors. A log-bilinear network predicts its class, or *symbol*: the
most frequent tokens each have their own symbol, and the rest are grouped by byte suffix. Exact
corpus-wide counts then give the token's probability within its symbol. This keeps the network
small, while the full vocabulary is unbounded and never collected to the driver.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    length,
    lit,
    log10,
    pmod,
    struct,
    substring,
    xxhash64,
)

from nightledger.llm.arrays import (
    build_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    sum_segments,
)
from nightledger.llm.batches import Columns, flat_map_texts, map_batches, split_batches
from nightledger.llm.frames import Corpus, materialize, text_or_empty
from nightledger.llm.log_bilinear import LogBilinear, Trigrams, build_trigrams
from nightledger.llm.words import TokenizedTexts
from nightledger.operators.scaling import skew_aware_join

_SMOOTHING = 0.5
_ENDING_BYTES = 3
_MAX_BROADCAST_TOKEN_LENGTH = 64
_SLICES_PER_COUNT = 8

_STEPS_PER_BLOCK = 40
_NOISE_SAMPLES_PER_TOKEN = 3
_INITIAL_LEARNING_RATE = 0.02


def score_language(
    docs: DataFrame,
    training: Column,
    symbols: int = 1024,
    dimensions: int = 16,
    epochs: int = 2,
    shipped_tokens: int = 2**18,
    block_tokens: int = 2**21,
    seed: int = 0,
) -> DataFrame:
    """Train on every token of the ``training`` documents, then score every token of all documents.

    Text is split on whitespace, ASCII-lowercased and followed by one end-of-sequence token. Adds
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``score`` (the model's
    log10 probability of the text), ``perplexity``, and ``base_score`` (the log10 probability under
    a unigram baseline). Counts use additive smoothing of 0.5, so unseen tokens have a smoothed
    count of 0.5.

    Each epoch trains in parallel on blocks of about ``block_tokens`` tokens and averages the weights.
    Counts for the ``shipped_tokens`` most frequent tokens are sent to every task. All others are
    looked up with a join, so this setting affects performance but not the result.

    A null or empty text is just the end-of-sequence token. Rows where ``training`` is null are
    excluded from training, and duplicate rows count once per occurrence. Without training rows all
    scores are 0.
    """
    corpus = Corpus(docs)
    texts = corpus.select(
        text_or_empty().alias("text"), training.eqNullSafe(True).alias("trains")
    )
    partial_counts = map_batches(
        texts.where("trains").select("text"), _count_tokens, "token binary, count long"
    )
    counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    vocabulary = _Vocabulary.of(counts, symbols, max(shipped_tokens, symbols))
    encoded = materialize(flat_map_texts(texts, vocabulary.encode, _Vocabulary.ENCODED))

    model = LogBilinear.untrained(
        vocabulary.mass / vocabulary.mass.sum(), dimensions, seed
    )
    if num_blocks := math.ceil(vocabulary.total / block_tokens):
        model = _train(model, encoded.where("trains"), num_blocks, epochs, seed)

    sum_cols = ("n_tokens", "n_known", "log_counts", "log_shares")
    totals = (
        _score_with_network(encoded, model, vocabulary.mass)
        .unionByName(_score_rare_tokens(encoded, counts), allowMissingColumns=True)
        .groupBy("row")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
    )
    log_total = math.log10(vocabulary.total + _SMOOTHING * (vocabulary.distinct + 1))
    score = col("log_counts") + col("log_shares")
    scores = totals.select(
        "row",
        "n_tokens",
        "n_known",
        lit(vocabulary.total).cast("bigint").alias("train_tokens"),
        (col("log_counts") - col("n_tokens") * log_total).alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / col("n_tokens")).alias("perplexity"),
    )
    return corpus.annotated(scores)


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    tokens = (
        TokenizedTexts(b["text"], lower=True).strings(end_marks=True)
        for b in split_batches(batches)
    )
    while chunks := list(islice(tokens, _SLICES_PER_COUNT)):
        counts = pa.chunked_array(chunks).value_counts()
        yield {"token": counts.field("values"), "count": counts.field("counts")}


@dataclass(frozen=True)
class _Vocabulary:
    """The subset of the token counts that tasks hold in memory.

    Symbol ids cover the first ``own`` entries of ``tokens``, then the suffixes in ``endings``, then
    one catch-all. ``mass`` is each symbol's smoothed count.
    """

    ENCODED = (
        "row long, trains boolean, symbols binary,"
        " n_known long, log_counts double, rare array<binary>"
    )

    total: int
    distinct: int
    tokens: pa.Array
    counts: np.ndarray
    own: int
    endings: pa.Array
    mass: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame, symbols: int, max_tokens: int) -> "_Vocabulary":
        def collect_top_tokens(
            df: DataFrame, limit: int
        ) -> tuple[pa.Array, np.ndarray]:
            table = df.orderBy(desc("count"), "token").limit(limit).toArrow()
            tokens = table["token"].cast(pa.large_binary()).combine_chunks()
            return tokens, table["count"].to_numpy()

        total, distinct = counts.agg(
            coalesce(F.sum("count"), lit(0)), F.count("*")
        ).first()
        candidates = counts.where(length("token") <= _MAX_BROADCAST_TOKEN_LENGTH)
        candidates = candidates.where(
            col("count") >= _find_count_threshold(candidates, max_tokens)
        )
        tokens, token_counts = collect_top_tokens(candidates, max_tokens)
        num_dedicated = min(symbols // 2, len(tokens))
        suffix = substring("token", -_ENDING_BYTES, _ENDING_BYTES).alias("token")
        tail_counts = counts.where(
            ~col("token").isin(tokens[:num_dedicated].to_pylist())
        )
        suffix_counts = tail_counts.groupBy(suffix).agg(
            F.sum(col("count") + _SMOOTHING).alias("count")
        )
        suffixes, suffix_mass = collect_top_tokens(
            suffix_counts, symbols - num_dedicated - 1
        )
        mass = np.concatenate([token_counts[:num_dedicated] + _SMOOTHING, suffix_mass])
        mass = np.append(mass, total + _SMOOTHING * distinct - mass.sum())
        mass[num_dedicated:] += _SMOOTHING
        return cls(total, distinct, tokens, token_counts, num_dedicated, suffixes, mass)

    def encode(self, batch: pa.RecordBatch) -> Columns:
        """Encode each text as symbols, with totals for in-memory tokens and a list of the rest."""
        words = TokenizedTexts(batch["text"], lower=True)
        tokens = words.strings(end_marks=True)
        offsets = lengths_to_offsets(words.counts + 1)
        rank = pc.index_in(tokens, self.tokens).fill_null(len(self.tokens)).to_numpy()
        suffix_index = pc.index_in(
            pc.binary_slice(tokens, -_ENDING_BYTES), self.endings
        )
        suffix_symbols = self.own + suffix_index.fill_null(len(self.endings)).to_numpy()
        symbols = np.where(rank < self.own, rank, suffix_symbols).astype("<u2")
        is_rare = rank == len(self.tokens)
        log_counts = np.append(np.log10(self.counts + _SMOOTHING), 0)
        return {
            "row": batch["row"],
            "trains": batch["trains"],
            "symbols": [
                sequence.tobytes() for sequence in np.split(symbols, offsets[1:-1])
            ],
            "n_known": sum_segments(~is_rare, offsets),
            "log_counts": sum_segments(log_counts[rank], offsets),
            "rare": build_list_array(
                tokens.filter(is_rare),
                lengths_to_segment_ids(words.counts + 1)[is_rare],
                len(batch),
            ),
        }


def _find_count_threshold(counts: DataFrame, top_k: int) -> int:
    """Return the count of the ``top_k``-th most frequent token, to avoid sorting rarer tokens."""
    histogram = (
        counts.groupBy("count").agg(F.count("*").alias("alike")).orderBy(desc("count"))
    )
    running_total = 0
    for count, num_tokens in histogram.take(top_k):
        if (running_total := running_total + num_tokens) >= top_k:
            return count
    return 0


def _unpack_trigrams(
    packed: pa.Array, model: LogBilinear
) -> tuple[Trigrams, np.ndarray]:
    buffers = packed.to_pylist()
    lengths = np.array([len(buffer) // 2 for buffer in buffers])
    return (
        build_trigrams(
            np.frombuffer(b"".join(buffers), "<u2"), lengths, len(model.prior)
        ),
        lengths,
    )


def _train(
    model: LogBilinear, encoded: DataFrame, num_blocks: int, epochs: int, seed: int
) -> LogBilinear:
    """Train on randomly assigned blocks of documents, so all blocks give similar weight updates."""
    block_id = pmod(xxhash64(lit(seed), "row"), num_blocks).cast("int").alias("block")
    texts = array_sort(collect_list(struct("row", "symbols")))["symbols"].alias("texts")
    partitioned = encoded.select(block_id, "row", "symbols").repartitionById(
        num_blocks, "block"
    )
    packed = materialize(partitioned.groupBy("block").agg(texts))
    learning_rates = np.linspace(_INITIAL_LEARNING_RATE, 0, epochs + 1)
    for epoch in range(epochs):
        model = _train_epoch(
            model, packed, learning_rates[epoch : epoch + 2], [seed, epoch]
        )
    return model


def _train_epoch(
    model: LogBilinear, packed: DataFrame, learning_rates: np.ndarray, seed: list[int]
) -> LogBilinear:
    """Train a copy of the model on each block and average the parameters, weighted by token count."""

    def train_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        weighted_sum, num_tokens = 0.0, 0
        for batch in batches:
            for block_id, texts in zip(batch["block"].to_pylist(), batch["texts"]):
                examples, lengths = _unpack_trigrams(texts.values, model)
                local_model = model.trained(
                    examples,
                    _STEPS_PER_BLOCK,
                    _NOISE_SAMPLES_PER_TOKEN,
                    learning_rates,
                    [*seed, block_id],
                )
                weighted_sum += local_model.flat().astype(float) * lengths.sum()
                num_tokens += lengths.sum()
        if num_tokens:
            indices = np.arange(len(weighted_sum))
            yield {
                "place": indices,
                "weighted": weighted_sum,
                "tokens": np.full_like(indices, num_tokens),
            }

    partial_sums = map_batches(
        packed, train_blocks, "place long, weighted double, tokens long"
    )
    means = partial_sums.groupBy("place").agg(
        (F.sum("weighted") / F.sum("tokens")).alias("mean")
    )
    return model.with_flat(means.toArrow().sort_by("place")["mean"].to_numpy())


def _score_with_network(
    encoded: DataFrame, model: LogBilinear, mass: np.ndarray
) -> DataFrame:
    """Add ``log_shares``: log10(symbol probability / symbol mass) summed over each text's tokens."""

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        scorer = None
        for batch in split_batches(batches, "symbols"):
            scorer = scorer or model.scorer()
            examples, lengths = _unpack_trigrams(batch["symbols"], model)
            log_ratios = scorer(*examples) / math.log(10) - np.log10(mass)[examples[0]]
            yield {
                **{name: batch[name] for name in ("row", "n_known", "log_counts")},
                "n_tokens": lengths,
                "log_shares": sum_segments(log_ratios, lengths_to_offsets(lengths)),
            }

    schema = (
        "row long, n_tokens long, n_known long, log_counts double, log_shares double"
    )
    return map_batches(encoded.drop("trains", "rare"), score_batches, schema)


def _score_rare_tokens(encoded: DataFrame, counts: DataFrame) -> DataFrame:
    rare_tokens = skew_aware_join(
        encoded.select("row", explode("rare").alias("token")), counts, ["token"]
    )
    count = coalesce("count", lit(0))
    return rare_tokens.select(
        "row",
        (count > 0).cast("bigint").alias("n_known"),
        log10(count + _SMOOTHING).alias("log_counts"),
    )
