"""Tests for language model token counts, normalization and held-out gain over the unigram baseline."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from nightledger.llm.language_model import score_language
from nightledger.llm.log_bilinear import LogBilinear
from tests.helpers import as_pandas, collect_sorted_rows
from tests.llm.corpora import documents, prose, with_edge_case_rows, tokenize_words

EVEN_DOC_FILTER = "doc_id % 2 = 0"


def test_counts_match_brute_force_for_any_broadcast_vocab_size(spark):
    rng = random.Random(0)
    rows = with_edge_case_rows(
        [prose(rng, rng.randint(1, 60)).title() for _ in range(80)]
    )
    tokenized_docs = [[*tokenize_words(text, lower=True), ""] for _, text in rows]
    train_mask = [doc_id is not None and doc_id % 2 == 0 for doc_id, _ in rows]
    counts = Counter(
        token
        for tokens, is_train in zip(tokenized_docs, train_mask)
        if is_train
        for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = sorted(
        (
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens),
        )
        for tokens in tokenized_docs
    )
    docs = documents(spark, rows)
    results = [
        collect_sorted_rows(
            score_language(
                docs, expr(EVEN_DOC_FILTER), symbols=16, shipped_tokens=broadcast_limit
            ),
            *("n_tokens", "n_known", "train_tokens", "base_score", "score"),
        )
        for broadcast_limit in (16, 10**5)
    ]
    assert np.array(results[0])[:, :4] == pytest.approx(np.array(expected))
    assert np.sort(results[0], axis=0) == pytest.approx(np.sort(results[1], axis=0))


def test_word_order_is_learned_across_blocks(spark):
    rng = random.Random(0)

    def generate_cyclic_tokens() -> list[str]:
        start = rng.randrange(20)
        return [f"n{(start + step) % 20}" for step in range(60)]

    texts = [generate_cyclic_tokens() for _ in range(200)] + [
        rng.sample(generate_cyclic_tokens(), 60) for _ in range(20)
    ]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    scored_df = score_language(docs, col("doc_id") < 180, symbols=64, block_tokens=3000)
    scores = as_pandas(scored_df).set_index("doc_id").sort_index()
    held_out = scores.loc[180:199]
    shuffled = scores.loc[200:]
    assert (held_out.score > held_out.base_score / 3).all()
    assert shuffled.perplexity.min() > 10 * held_out.perplexity.max()


def test_scores_are_zero_without_training_rows(spark):
    scored_df = score_language(
        documents(spark, [(1, "a b"), (3, None)]), expr(EVEN_DOC_FILTER)
    )
    assert collect_sorted_rows(
        scored_df, "n_tokens", "n_known", "round(base_score, 9)", "round(score, 9)"
    ) == [
        (1, 0, 0, 0),
        (3, 0, 0, 0),
    ]


@pytest.fixture
def model() -> LogBilinear:
    rng = np.random.default_rng(0)
    untrained_model = LogBilinear.untrained(
        rng.dirichlet(np.ones(7)), dimensions=3, seed=0
    )
    weights = {
        name: rng.normal(0, 0.6, value.shape)
        for name, value in untrained_model.weights.items()
    }
    return LogBilinear(untrained_model.prior, weights)


def test_probabilities_sum_to_one_in_every_context(model):
    symbols, first, second = np.meshgrid(range(7), range(8), range(8), indexing="ij")
    assert np.exp(model.scorer()(symbols, first, second)).sum(axis=0) == pytest.approx(
        1
    )


def test_contrastive_loss_gradients_match_finite_differences(model):
    rng = np.random.default_rng(1)
    weights = model.weights
    candidates, (first, second) = rng.integers(7, size=(4, 30)), rng.integers(
        8, size=(2, 30)
    )

    def compute_loss() -> float:
        embeddings = weights["inputs"]
        predicted = (
            embeddings[first] @ weights["near"] + embeddings[second] @ weights["far"]
        )
        scores = (predicted * weights["outputs"][candidates]).sum(axis=2)
        logits = scores + weights["bias"][candidates] - math.log(3)
        return (
            np.logaddexp(0, -logits[0]).sum() + np.logaddexp(0, logits[1:]).sum()
        ) / 30

    for name, gradient in model.gradients(candidates, [first, second]).items():
        loss_before = compute_loss()
        perturbation = rng.normal(0, 1e-6, gradient.shape)
        weights[name] += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
