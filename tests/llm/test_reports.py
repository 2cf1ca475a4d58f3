"""Tests that sample corpus reports match their reference SQL or, if they have none, meet metric thresholds."""

import duckdb
import pytest

from nightledger.llm import queries, statements
from tests.helpers import as_pandas, assert_same_table


def run_sample_sql(data_dir, query: str):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "labels"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


REFERENCE_SQL = {
    queries.exact_copies: statements.EXACT_DUPLICATES_SQL,
    queries.repeated_passages: statements.REPEATED_PASSAGES_SQL,
    queries.similar_documents: statements.SIMILAR_DOCUMENTS_SQL,
    queries.benchmark_contamination: statements.BENCHMARK_CONTAMINATION_SQL,
}


@pytest.mark.parametrize("report", REFERENCE_SQL)
def test_report_matches_reference_sql(spark, samples, report):
    data_dir = samples / "sf0.001"
    assert_same_table(
        report(spark, str(data_dir)).toArrow(),
        run_sample_sql(data_dir, REFERENCE_SQL[report]),
    )


def test_language_model_outperforms_unigram_baseline_on_held_out_texts(spark, samples):
    scores = as_pandas(queries.language_model_scores(spark, str(samples / "sf0.001")))
    held_out = scores[scores.held_out]
    assert 0.1 < len(held_out) / len(scores) < 0.3
    assert (held_out.score > held_out.base_score).mean() > 0.9


def test_quality_model_predicts_held_out_labels(spark, samples):
    data_dir = samples / "sf0.01"
    scores = as_pandas(queries.quality_scores(spark, str(data_dir)))
    held_out = scores[scores.held_out].merge(
        run_sample_sql(data_dir, "FROM labels").to_pandas()
    )
    assert (
        (held_out.predicted == held_out.quality).groupby(held_out.quality).mean() > 0.9
    ).all()
