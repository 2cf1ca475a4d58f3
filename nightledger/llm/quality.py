"""A byte-level CNN quality classifier that is tokenizer-free and language-agnostic.

Each text is split into overlapping chunks, so every filter-width window is fully contained in some
chunk. A 1D convolution over the byte embeddings is max-pooled and passed through a hidden layer to
produce one logit per chunk. The document's probability is the sigmoid of its mean chunk logit.

Filters match specific bytes and cannot detect repetition itself, so they would have to learn every
word that a text might repeat. Repeated bytes are therefore replaced with a shared marker byte.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from nightledger.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    sum_segments,
)
from nightledger.llm.batches import Columns, make_text_udf
from nightledger.llm.frames import text_or_empty, with_struct_fields
from nightledger.llm.training import Adam, Weights, sigmoid

EMBEDDING, WIDTH, FILTERS, HIDDEN = 4, 8, 64, 16
STRIDE = 192
CHUNK_BYTES = STRIDE + WIDTH - 1

# Pads texts shorter than one chunk. This byte never occurs in valid UTF-8.
_PADDING = b"\xff"

# Repeat marker (also unused in UTF-8) and maximum lookback in bytes. The marker replaces the last
# byte of any 8-byte sequence that already occurred within the lookback distance.
_ECHO, _ECHO_REACH = 0xFE, 24

_CHUNKS_PER_BATCH = 512
_DOCUMENTS_PER_STEP, _CHUNKS_PER_STEP = 48, 2
_INITIAL_LEARNING_RATE = 0.007

# Fraction of training examples to truncate, since short texts are rare in the labelled data.
_TRUNCATION_RATE = 0.1

# Untruncated examples get a prefix of up to this many bytes from a positive example, since a few
# good words should not make a low-quality text pass. This forces the model to detect low-quality
# features rather than rely on the absence of high-quality ones.
_GOOD_PREFIX_BYTES = CHUNK_BYTES // 3


@dataclass(frozen=True)
class QualityModel:
    """A byte-level CNN classifier and its trained weights."""

    weights: Weights

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, using all of its chunks."""
        chunks, chunk_counts = _chunk_texts(texts)
        logits = np.concatenate(
            [self._votes(self._pooled(batch))[0] for batch in _batch_chunks(chunks)]
        )
        return sigmoid(
            sum_segments(logits.astype(float), lengths_to_offsets(chunk_counts))
            / chunk_counts
        )

    def gradients(
        self, chunks: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
    ) -> Weights:
        """Compute weighted log loss gradients. All documents must have the same chunk count."""
        weights = self.weights
        chunks_per_doc = len(chunks) // len(labels)
        activations = self._windows(chunks) @ weights["filters"]
        max_positions = activations.argmax(axis=0)
        pooled = np.take_along_axis(activations, max_positions[None], axis=0)[0]
        logits, hidden = self._votes(pooled)
        errors = sigmoid(logits.reshape(-1, chunks_per_doc).mean(axis=1)) - labels
        grad_logits = np.repeat(
            errors * sample_weights / chunks_per_doc, chunks_per_doc
        ).astype(pooled.dtype)
        grad_hidden = np.outer(grad_logits, weights["output"]) * (1 - hidden**2)
        grad_pooled = grad_hidden @ weights["hidden"].T
        chunk_indices = np.arange(len(chunks))[:, None]
        max_windows = sliding_window_view(chunks, WIDTH, axis=1)[
            chunk_indices, max_positions
        ]
        inputs = weights["bytes"][max_windows].reshape(len(chunks), FILTERS, -1)
        grad_inputs = (grad_pooled[:, :, None] * weights["filters"].T).reshape(
            -1, EMBEDDING
        )
        return {
            "bytes": np.column_stack(
                [np.bincount(max_windows.ravel(), grad, 256) for grad in grad_inputs.T]
            ),
            "filters": np.einsum("cfi,cf->if", inputs, grad_pooled),
            "hidden": (pooled - weights["centre"]).T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": grad_logits @ hidden,
            "output_bias": grad_logits.sum(keepdims=True),
        }

    def _windows(self, chunks: np.ndarray) -> np.ndarray:
        """Return a sliding-window view of the byte embeddings, indexed by position and chunk."""
        embedded = self.weights["bytes"].take(chunks, axis=0).reshape(len(chunks), -1)
        windows = sliding_window_view(embedded, WIDTH * EMBEDDING, axis=1)[
            :, ::EMBEDDING
        ]
        return windows.transpose(1, 0, 2)

    def _pooled(self, chunks: np.ndarray) -> np.ndarray:
        """Max-pool each filter's activations. One column per chunk keeps windows contiguous."""
        filters = self.weights["filters"].T.copy()
        embedded = (
            self.weights["bytes"].take(chunks, axis=0).reshape(len(chunks), -1).T.copy()
        )
        pooled = np.full((FILTERS, len(chunks)), -np.inf, filters.dtype)
        for start in range(0, STRIDE * EMBEDDING, EMBEDDING):
            np.maximum(
                pooled,
                filters @ embedded[start : start + WIDTH * EMBEDDING],
                out=pooled,
            )
        return pooled.T.copy()

    def _votes(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the logit and hidden-layer activations for each chunk."""
        weights = self.weights
        hidden = np.tanh(
            (pooled - weights["centre"]) @ weights["hidden"] + weights["hidden_bias"]
        )
        return hidden @ weights["output"] + weights["output_bias"], hidden

    @classmethod
    def fitted(
        cls,
        chunks: np.ndarray,
        chunk_counts: np.ndarray,
        labels: np.ndarray,
        steps: int,
        seed: int,
    ) -> "QualityModel":
        """Train a model on ``chunks``, where ``chunk_counts`` gives the number per document."""
        rng = np.random.default_rng(seed)
        class_counts = np.bincount(labels, minlength=2)
        initial_weights = {
            "bytes": rng.normal(0, 0.5, (256, EMBEDDING)),
            "filters": rng.normal(0, 0.25, (WIDTH * EMBEDDING, FILTERS)),
            "centre": np.zeros(FILTERS),
            "hidden": rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN)),
            "hidden_bias": np.zeros(HIDDEN),
            "output": np.zeros(HIDDEN),
            "output_bias": np.log([(class_counts[1] + 1) / (class_counts[0] + 1)]),
        }
        model = cls(
            {name: value.astype(np.float32) for name, value in initial_weights.items()}
        )
        if not class_counts.all():
            return model
        sample_chunks = chunks[rng.integers(len(chunks), size=_CHUNKS_PER_BATCH)]
        model.weights["centre"][:] = model._pooled(sample_chunks).mean(axis=0)
        # Use class-balanced sampling, then weight the loss to restore the true class proportions.
        sample_probs = 0.5 / class_counts[labels]
        sample_weights = 2 * class_counts[labels] / len(labels)
        optimizer = Adam(model.weights)
        offsets = lengths_to_offsets(chunk_counts)
        positives = chunks[np.repeat(labels == 1, chunk_counts)]
        for step in range(steps):
            batch = rng.choice(len(labels), _DOCUMENTS_PER_STEP, p=sample_probs)
            doc_idx = np.repeat(batch, _CHUNKS_PER_STEP)
            augmented = _augment_chunks(
                chunks[offsets[doc_idx] + rng.integers(chunk_counts[doc_idx])],
                positives,
                rng,
            )
            gradients = model.gradients(
                augmented, labels[batch], sample_weights[batch] / len(batch)
            )
            optimizer.descend(
                gradients, rate=_INITIAL_LEARNING_RATE * (1 - step / steps)
            )
        return model


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    max_chunks: int = 16,
    steps: int = 500,
    seed: int = 0,
) -> QualityModel:
    """Train a text classifier on the binary ``quality`` in ``labels``, joined on ``doc_id``.

    To bound the data collected to the driver, training uses a deterministic random sample of at
    most ``max_examples`` labelled documents, with at most ``max_chunks`` evenly spaced chunks each.

    Labels with a null id or a value other than 0 or 1 are ignored. Duplicate labels count once, and
    conflicting labels are both used. Unless both classes are present, the model scores every text
    with the smoothed positive rate, which is 0.5 when there are no labels.
    """
    valid_labels = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select(
        "doc_id", "quality"
    )
    sample_key = xxhash64(lit(seed), "doc_id", "quality")
    sampled_labels = valid_labels.distinct().orderBy(sample_key).limit(max_examples)

    def subsample_chunks(texts: pa.Array) -> Columns:
        chunks, chunk_counts = _chunk_texts(texts)
        n_sampled = np.minimum(chunk_counts, max_chunks)
        doc_idx = lengths_to_segment_ids(n_sampled)
        chunk_idx = (
            lengths_to_offsets(chunk_counts)[doc_idx]
            + concat_ranges(0, n_sampled) * chunk_counts[doc_idx] // n_sampled[doc_idx]
        )
        chunks_by_doc = np.split(chunks[chunk_idx], np.cumsum(n_sampled)[:-1])
        return {"chunks": [doc_chunks.tobytes() for doc_chunks in chunks_by_doc]}

    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = (
        with_struct_fields(
            labelled_docs,
            make_text_udf(subsample_chunks, "chunks binary")(text_or_empty()),
        )
        .select(sample_key.alias("draw"), "chunks", col("quality").cast("int"))
        .orderBy("draw", "chunks")
        .limit(max_examples)
        .toArrow()
    )
    buffers = examples["chunks"].to_pylist()
    chunks = np.frombuffer(b"".join(buffers), np.uint8).reshape(-1, CHUNK_BYTES)
    chunk_counts = np.array(
        [len(buffer) // CHUNK_BYTES for buffer in buffers], np.int64
    )
    return QualityModel.fitted(
        chunks, chunk_counts, examples["quality"].to_numpy(), steps, seed
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the probability of label 1, based only on the full text.

    Null and empty texts are scored as a single chunk of padding. No shuffle is required.
    """
    score_udf = make_text_udf(
        lambda texts: {"score": model.probabilities(texts)}, "score double"
    )
    return with_struct_fields(docs, score_udf(text_or_empty()))


def _augment_chunks(
    chunks: np.ndarray, positives: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Truncate some documents in a batch and replace the others' prefixes from ``positives``."""
    positions = np.arange(CHUNK_BYTES)
    n_chunks = len(chunks)
    is_truncated = rng.random(_DOCUMENTS_PER_STEP) < _TRUNCATION_RATE
    ends = np.where(
        is_truncated, CHUNK_BYTES ** rng.random(len(is_truncated)), CHUNK_BYTES
    ).repeat(_CHUNKS_PER_STEP)
    prefix_lengths = np.where(
        ends < CHUNK_BYTES, 0, rng.integers(_GOOD_PREFIX_BYTES, size=n_chunks)
    )
    prefixes = positives[rng.integers(len(positives), size=n_chunks)]
    is_unpadded = (chunks[:, -1] != ord(_PADDING)) & (prefixes[:, -1] != ord(_PADDING))
    prefixed = np.where(
        positions < (prefix_lengths * is_unpadded)[:, None], prefixes, chunks
    )
    return np.where(positions < ends[:, None], prefixed, ord(_PADDING))


def _chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all chunks and the count per text. Each text's last chunk is aligned to its end."""
    buffers = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    buffers = [buffer.ljust(CHUNK_BYTES, _PADDING) for buffer in buffers]
    sizes = np.array([len(buffer) for buffer in buffers])
    chunk_counts = 1 + (sizes - CHUNK_BYTES + STRIDE - 1) // STRIDE
    doc_idx = lengths_to_segment_ids(chunk_counts)
    relative_starts = np.minimum(
        concat_ranges(0, chunk_counts) * STRIDE, sizes[doc_idx] - CHUNK_BYTES
    )
    starts = lengths_to_offsets(sizes)[doc_idx] + relative_starts
    chunks = sliding_window_view(
        np.frombuffer(b"".join(buffers), np.uint8), CHUNK_BYTES
    )[starts]
    for batch in _batch_chunks(chunks):
        _mark_repeats(batch)
    return chunks, chunk_counts


def _mark_repeats(chunks: np.ndarray) -> None:
    """Replace repeats with the marker byte in place, looking back only within each chunk."""
    ngrams = sliding_window_view(chunks, 8, axis=1).view("<u8")[:, :, 0]
    ngrams = (ngrams * GOLDEN_GAMMA >> 32).T.astype(np.uint32, order="C")
    is_repeat = np.zeros(ngrams.shape, bool)
    for distance in range(1, _ECHO_REACH + 1):
        is_repeat[distance:] |= ngrams[distance:] == ngrams[:-distance]
    last_bytes = chunks[:, -len(ngrams) :]
    last_bytes[is_repeat.T & (last_bytes != ord(_PADDING))] = _ECHO


def _batch_chunks(chunks: np.ndarray) -> list[np.ndarray]:
    """Split chunks into views small enough to process within the CPU cache."""
    return np.split(chunks, range(_CHUNKS_PER_BATCH, len(chunks), _CHUNKS_PER_BATCH))
