"""Tests that the quality classifier learns from raw bytes and scores texts without truncation."""

import random

import numpy as np
import pyarrow as pa
import pytest

from nightledger.llm.quality import (
    CHUNK_BYTES,
    QualityModel,
    score_quality,
    train_quality_model,
)
from tests.helpers import as_pandas, make_df, collect_sorted_rows
from tests.llm.corpora import LABELS_SCHEMA, documents, generate_words, prose


def junk(rng: random.Random, count: int) -> str:
    """Generate synthetic, deliberately corrupted text."""
    words = generate_words(rng, count)
    return rng.choice(["$$$ ".join(words), " ".join(words).upper(), " | ".join(words)])


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    texts = [(prose if n % 4 else junk)(rng, rng.randint(8, 200)) for n in range(600)]
    return documents(
        spark, [*enumerate(texts), (1, texts[1]), (None, "no id"), (-1, None)]
    )


@pytest.fixture(scope="module")
def model(spark, docs) -> QualityModel:
    labels = [(n, int(n % 4 > 0)) for n in range(400)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (3, 7),
    ]
    return train_quality_model(
        docs, make_df(spark, labels, LABELS_SCHEMA), max_examples=300, steps=200
    )


def test_classifies_held_out_documents(docs, model):
    scores = as_pandas(score_quality(docs, model))
    assert scores.score.between(0, 1).all()
    held_out = scores[scores.doc_id >= 400]
    assert ((held_out.score >= 0.7) == (held_out.doc_id % 4 > 0)).mean() > 0.97


def test_corruption_anywhere_in_long_text_lowers_score(model):
    rng = random.Random(1)
    clean = prose(rng, 20_000)
    corrupt = "$$$ ".join(generate_words(rng, 100))
    texts = [
        clean,
        corrupt + clean,
        clean[:60_000] + corrupt + clean[60_000:],
        clean + corrupt,
        clean + corrupt * 900,
    ]
    clean_score, *partly_corrupt_scores, mostly_corrupt_score = model.probabilities(
        pa.array(texts)
    )
    assert max(partly_corrupt_scores) < clean_score
    assert mostly_corrupt_score < 0.5 < clean_score


def test_learns_to_detect_word_repetition_from_few_examples(spark):
    rng = random.Random(2)
    # Synthetic corrupted texts, each repeating a single word.
    repetitive_texts = [f"{word} " * 80 for word in generate_words(rng, 106)]
    texts = [*repetitive_texts[:6], *(prose(rng, 80) for _ in range(40))]
    labels_df = make_df(
        spark, [(n, int(n >= 6)) for n in range(len(texts))], LABELS_SCHEMA
    )
    model = train_quality_model(
        documents(spark, enumerate(texts)), labels_df, steps=200
    )
    assert model.probabilities(pa.array(repetitive_texts[6:])).max() < 0.5
    assert (
        model.probabilities(pa.array([prose(rng, 80) for _ in range(100)])).min() > 0.7
    )


def test_scores_are_independent_of_batching(model):
    texts = [None, "", "a", "é" * CHUNK_BYTES, "ka lo " * 500]
    unbatched_scores = [
        model.probabilities(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert model.probabilities(pa.array(texts)) == pytest.approx(
        unbatched_scores, rel=1e-4
    )


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(2, 1), (3, 1)], 0.75)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, docs, labels, score):
    scored_df = score_quality(
        docs, train_quality_model(docs, make_df(spark, labels, LABELS_SCHEMA))
    )
    assert set(collect_sorted_rows(scored_df, "round(score, 5)")) == {(score,)}


def test_log_loss_gradients_match_finite_differences(model):
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.3, value.shape) for name, value in model.weights.items()
    }
    network = QualityModel(weights)
    labels = np.array([0, 1, 1])
    chunks = rng.integers(32, 127, (3, CHUNK_BYTES), np.uint8)

    def compute_loss() -> float:
        probabilities = network.probabilities(
            pa.array([chunk.tobytes() for chunk in chunks])
        )
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).sum()

    for name, gradient in network.gradients(chunks, labels, np.ones(3)).items():
        loss_before = compute_loss()
        perturbation = rng.normal(0, 1e-7, gradient.shape)
        weights[name] += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
