"""Tests for corpus reports on a simulated cluster with a shared mount."""

import random

import pyarrow.parquet as pq
import pytest

from nightledger.llm import queries
from tests.helpers import make_arrow_table, collect_sorted_rows
from tests.llm.corpora import DOCUMENTS_SCHEMA, apply_random_edits, prose

REPORTS = [
    "byte_balanced_shards",
    "language_model_scores",
    "later_passages",
    "repeated_lines",
    "repeated_passages",
    "source_mix",
]


@pytest.fixture
def corpus(tmp_path):
    """Write a corpus of 60 synthetic documents, including exact and near duplicates."""
    rng = random.Random(0)
    texts = [f"{prose(rng, 120)}\n{prose(rng, 8)}" for _ in range(40)]
    texts += [
        apply_random_edits(rng, text, edits) for text in texts[:10] for edits in (0, 1)
    ]
    rows = [(n, text, f"source-{n % 4}") for n, text in enumerate(texts)]
    pq.write_table(
        make_arrow_table(rows, DOCUMENTS_SCHEMA), tmp_path / "documents.parquet"
    )
    return str(tmp_path)


@pytest.mark.parametrize("name", REPORTS)
def test_cluster_results_match_local_results(spark, cluster, monkeypatch, corpus, name):
    report = getattr(queries, name)
    cluster_rows = collect_sorted_rows(report(cluster, corpus))
    monkeypatch.undo()
    assert [row[0] for row in cluster_rows] == list(range(60))
    assert cluster_rows == [
        tuple(
            pytest.approx(cell, rel=1e-9) if isinstance(cell, float) else cell
            for cell in row
        )
        for row in collect_sorted_rows(report(spark, corpus))
    ]
