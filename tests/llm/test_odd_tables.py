"""Tests that every operator handles empty tables, very long texts and column name collisions."""

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import create_map, lit

from nightledger.llm.decontamination import find_benchmark_passages
from nightledger.llm.exact_dedup import mark_exact_copies
from nightledger.llm.jaccard_join import mark_similar_documents
from nightledger.llm.language_model import score_language
from nightledger.llm.line_dedup import remove_repeated_lines
from nightledger.llm.mixing import assign_cyclic_weights, plan_mix
from nightledger.llm.quality import score_quality, train_quality_model
from nightledger.llm.sharding import assign_shards
from nightledger.llm.substring_dedup import remove_repeated_passages
from nightledger.llm.suffix_dedup import remove_later_passages
from tests.llm.corpora import documents, get_executed_plan, prose

CONFLICTING_COLUMNS = (
    "row",
    "key",
    "count",
    "size",
    "node",
    "root",
    "digest",
    "line",
    "place",
    "start",
    "token",
    "anchor",
    "score",
    "kept",
    "kept_text",
    "n_words",
    "item_ids",
    "hit_spans",
    "shard",
    "slot",
    "copies",
    "weight",
    "quality",
    "Keep_Id",
    "odd.name `",
)


def classify(docs):
    labels_df = docs.selectExpr("doc_id", "int(doc_id % 2) AS quality")
    return score_quality(docs, train_quality_model(docs, labels_df, steps=5))


OPERATORS = {
    "language": lambda docs: score_language(docs, lit(True), symbols=32),
    "mixing": lambda docs: plan_mix(docs, assign_cyclic_weights(docs, (1, 2))),
    "later_passages": remove_later_passages,
    "decontamination": lambda docs: find_benchmark_passages(
        docs, docs.selectExpr("doc_id AS item_id", "right(text, 300) AS text")
    ),
    "exact": mark_exact_copies,
    "lines": remove_repeated_lines,
    "sharding": assign_shards,
    "repeated_passages": remove_repeated_passages,
    "jaccard": mark_similar_documents,
    "quality": classify,
}

LONG_TEXT = prose(random.Random(0), 60_000)
ROWS = [
    (1, LONG_TEXT, "a"),
    (2, f"x{LONG_TEXT}", None),
    (3, None, "a"),
    (4, "y" * 200_000, "b"),
]

# Expected (column, value) per operator for document 2, which differs from document 1 by one character.
EXPECTED_METRICS = {
    "language": ("n_known", 60_001),
    "mixing": ("size", 60_000),
    "later_passages": ("n_removed", 59_999),
    "decontamination": ("item_ids", ["1", "2"]),
    "exact": ("kept", True),
    "lines": ("kept_text", ""),
    "sharding": ("size", len(LONG_TEXT.encode()) + 2),
    "repeated_passages": ("n_removed", 59_999),
    "jaccard": ("component_id", 1),
    "quality": ("score", pytest.approx(0.5, abs=0.5)),
}


@pytest.fixture(scope="module")
def results(spark):
    """Yield futures per operator for populated and empty input; these small jobs share one session."""

    def run_operator(operator, rows):
        docs = documents(spark, rows).withColumns(
            {name: lit("mine") for name in CONFLICTING_COLUMNS}
        )
        result_df = operator(docs.withColumn("tags", create_map(lit("k"), lit(1))))
        return result_df.dtypes, result_df.collect()

    with ThreadPoolExecutor(3) as pool:
        yield {
            name: [pool.submit(run_operator, operator, rows) for rows in (ROWS, [])]
            for name, operator in OPERATORS.items()
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_long_texts_are_not_truncated_and_extra_columns_pass_through(results, name):
    dtypes, rows = results[name][0].result()
    assert Counter((row.doc_id, row.text, row.source) for row in rows) == Counter(ROWS)
    assert len({column.lower() for column, _ in dtypes}) == len(dtypes)
    assert not any(column.startswith("_") for column, _ in dtypes)
    second_doc, (column, expected) = (
        next(row for row in rows if row.doc_id == 2),
        EXPECTED_METRICS[name],
    )
    assert second_doc[column] == expected
    assert (
        second_doc["row"]
        == second_doc["key"]
        == second_doc["count"]
        == second_doc["odd.name `"]
        == "mine"
    )
    assert second_doc["tags"] == {"k": 1}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows_with_same_schema(results, name):
    populated, empty = (future.result() for future in results[name])
    assert empty == (populated[0], [])


@pytest.mark.parametrize("name", ["exact", "lines", "sharding"])
def test_native_operators_avoid_python_udfs_and_cartesian_joins(spark, name):
    plan = get_executed_plan(OPERATORS[name](documents(spark, [(1, "a"), (2, "a")])))
    assert not any(
        keyword in plan for keyword in ("Python", "Pandas", "Arrow", "Cartesian")
    )
