"""Tests that each pipeline stage applies its transformation and clean documents pass the filters."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from nightledger.llm.frames import materialize
from tests.helpers import make_arrow_table, collect_row_counts
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    ITEMS_SCHEMA,
    LABELS_SCHEMA,
    documents,
    apply_random_edits,
    prose,
)

CLEAN = range(100)
JUNK = range(100, 140)
COPIES = range(140, 150)
LEAKS = range(150, 153)


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write a synthetic corpus with low-quality, duplicate and benchmark-contaminated documents."""
    rng = random.Random(0)
    root = tmp_path_factory.mktemp("corpus")
    benchmark_text, texts = prose(rng, 20), [prose(rng, 150) for _ in CLEAN]
    texts += [prose(rng, 150).replace(" ", "### ") for _ in JUNK]
    texts += [apply_random_edits(rng, texts[n % 5], n % 2) for n in COPIES]
    texts += [f"{prose(rng, 90)} {benchmark_text} {prose(rng, 40)}" for _ in LEAKS]
    rows = [(n, text, ("a", "b", None)[n % 3]) for n, text in enumerate(texts)]
    rows += [rows[9], (None, texts[8]), (-1, None), (-2, "")]
    labels = [(n, int(n not in JUNK)) for n in range(0, len(texts), 2)] + [
        (-1, 0),
        (-2, 0),
    ]
    tables = {
        "documents": make_arrow_table(rows, DOCUMENTS_SCHEMA),
        "labels": make_arrow_table(labels, LABELS_SCHEMA),
        "benchmark": make_arrow_table([(1, benchmark_text)], ITEMS_SCHEMA),
    }
    for name, table in tables.items():
        pq.write_table(table, root / f"{name}.parquet")
    return str(root)


def test_stages_filter_expected_rows_and_match_end_to_end_run(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.withColumns(
        {name: lit("mine") for name in ("score", "kept", "n_hit", "copies")}
    )
    input_dtypes, ids_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, folder))
        ids_by_stage[name] = Counter(row.doc_id for row in docs.collect())
    assert ids_by_stage["quality"] == Counter([*CLEAN, *COPIES, *LEAKS, 9, None])
    assert ids_by_stage["near_duplicates"] == Counter([*CLEAN, *LEAKS])
    assert ids_by_stage["decontamination"] == Counter(CLEAN)
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"]
    source_counts = Counter(row.source for row in docs.collect())
    assert source_counts == {"a": 17, "b": 33, None: 50}
    corpus_pipeline.main([folder, str(tmp_path / "shards")])
    output_df = spark.read.parquet(str(tmp_path / "shards"))
    assignment_columns = ("doc_id", "shard", "slot")
    assert collect_row_counts(
        output_df.select(*assignment_columns)
    ) == collect_row_counts(docs.select(*assignment_columns))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, folder, name, stage):
    assert stage(spark, documents(spark, []), folder).count() == 0


@pytest.mark.parametrize(
    "name, expected",
    [("quality", 5), ("near_duplicates", 4), ("decontamination", 5), ("mixing", 5)],
)
def test_stage_handles_null_empty_duplicate_and_long_rows(
    spark, folder, name, expected
):
    long_row = (999, prose(random.Random(1), 30_000))
    docs = documents(spark, [(None, None), (None, None), (997, ""), long_row, long_row])
    assert dict(corpus_pipeline.STAGES)[name](spark, docs, folder).count() == expected
