"""Tests that source mixing meets its word and document targets without sampling bias."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from nightledger.llm.mixing import assign_cyclic_weights, plan_mix, repeat_rows
from tests.helpers import as_pandas, collect_row_counts, make_df, collect_sorted_rows
from tests.llm.corpora import documents

WEIGHTS_SCHEMA = {"source": "string", "weight": "int"}


def test_weights_cycle_by_code_point_with_null_last(spark):
    docs = documents(
        spark, [(0, "", source) for source in (None, "é", "a", "B", "a", "z")]
    )
    weights = dict(collect_sorted_rows(assign_cyclic_weights(docs, (1, 2, 3))))
    assert weights == {"B": 1, "a": 2, "z": 3, "é": 1, None: 2}


def test_shortfall_is_redistributed_to_other_sources(spark):
    sizes = {"tiny": 2, "small": 11, None: 77, "unweighted": 10, "wordless": 0}
    docs = documents(
        spark, [(None, "w " * size, source) for source, size in sizes.items()]
    )
    rows = [("tiny", 4), ("small", 2), (None, 1), (None, 1), ("wordless", 2)]
    weights_df = make_df(spark, rows, WEIGHTS_SCHEMA)
    assert collect_sorted_rows(
        plan_mix(docs, weights_df), "source", "source_size", "target", "copies"
    ) == [
        (None, 77, 61.0, 1),
        ("small", 11, 33.0, 3),
        ("tiny", 2, 6.0, 3),
        ("unweighted", 10, 0.0, 0),
        ("wordless", 0, 0.0, 0),
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    sources = ["hot"] * 4000 + ["mid"] * 900 + [None] * 500 + ["rare"] * 40
    rows = [
        (n, "w " * int(rng.lognormvariate(3, 1)), source)
        for n, source in enumerate(sources)
    ]
    return documents(
        spark, rows + [(7, "same size", "hot")] * 300 + [(None, None, "mid")]
    )


@pytest.mark.parametrize("block_rows", [128, 8192])
def test_words_and_documents_are_balanced(docs, block_rows):
    plan = as_pandas(
        plan_mix(docs, assign_cyclic_weights(docs, (1, 1, 1)), block_rows=block_rows)
    )
    source_groups = plan.groupby("source", dropna=False)
    assert source_groups.target.max().sum() == pytest.approx(plan["size"].sum())
    for _, group in source_groups:
        epochs = group.target.max() / group["size"].sum()
        assert set(group.copies) <= {np.floor(epochs), np.ceil(epochs)} <= {0, 1, 2, 3}
        assert abs((group.copies - epochs) @ group["size"]) <= group["size"].max() / 2
        assert abs((group.copies - epochs).sum()) < 2
    hot_source_plan = plan[plan.source == "hot"].sort_values("size")
    for quartile in np.array_split(hot_source_plan.copies.to_numpy(), 4):
        assert quartile.mean() == pytest.approx(
            hot_source_plan.target.max() / hot_source_plan["size"].sum(), abs=0.05
        )


def test_plan_is_independent_of_partitioning_and_matches_output_count(docs):
    weights_df = assign_cyclic_weights(docs, (1, 2, 3))
    plan_df = plan_mix(docs, weights_df)
    assert collect_row_counts(
        plan_mix(docs.repartition(5), weights_df)
    ) == collect_row_counts(plan_df)
    assert (
        repeat_rows(plan_df, col("copies")).count()
        == plan_df.agg(F.sum("copies")).first()[0]
    )
