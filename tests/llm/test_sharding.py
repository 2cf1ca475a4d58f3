"""Tests that shards are balanced by byte size and have contiguous slot numbers."""

import random

import pytest

from nightledger.llm.sharding import assign_shards, write_shards
from tests.helpers import as_pandas, collect_row_counts
from tests.llm.corpora import documents, get_executed_plan, prose, with_edge_case_rows


def corpus(skew_type: str) -> list[tuple]:
    rng = random.Random(0)
    rows = with_edge_case_rows([prose(rng, rng.randint(1, 40)) for _ in range(2000)])
    skewed_doc_ids = {
        "none": [],
        "copies": range(10**6, 10**6 + 1000),
        "one row": [7] * 1000,
    }[skew_type]
    return rows + [(doc_id, "the same text " * 9) for doc_id in skewed_doc_ids]


@pytest.mark.parametrize("hot", ["none", "copies", "one row"])
def test_shards_are_balanced_with_contiguous_slots(spark, setting, hot):
    setting("spark.sql.shuffle.partitions", "18")
    docs = documents(spark, corpus(hot))
    sharded_df = assign_shards(docs, shards=5, tolerance=0.005)
    assert collect_row_counts(sharded_df.select(docs.columns)) == collect_row_counts(
        docs
    )
    shards = as_pandas(sharded_df).groupby("shard")
    sizes = shards["size"].sum()
    assert list(sizes.index) == list(range(5))
    assert (abs(sizes / sizes.mean() - 1) <= 0.01).all()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in shards["slot"])
    tasks = as_pandas(
        sharded_df.selectExpr("spark_partition_id() AS task", "size", "slot")
    )
    assert tasks.groupby("task")["size"].sum().max() < 0.4 * sizes.mean()


def test_sharding_shuffles_once_and_is_independent_of_partitioning(spark):
    docs = documents(spark, corpus("none")[:2000])
    sharded_df = assign_shards(docs, shards=4)
    assert get_executed_plan(sharded_df).count("Exchange") == 1
    assert collect_row_counts(
        assign_shards(docs.repartition(7), shards=4)
    ) == collect_row_counts(sharded_df)


def test_scatter_copies_shuffles_once_and_rarely_leaves_duplicates_adjacent(spark):
    docs = documents(spark, corpus("none") * 3)
    sharded_df = assign_shards(docs, shards=4, scatter_copies=True)
    assert get_executed_plan(sharded_df).count("Exchange") == 1
    assert collect_row_counts(sharded_df.drop("slot")) == collect_row_counts(
        assign_shards(docs, shards=4).drop("slot")
    )
    assert collect_row_counts(
        assign_shards(docs.repartition(7), shards=4, scatter_copies=True)
    ) == collect_row_counts(sharded_df)
    for _, shard in as_pandas(sharded_df).sort_values("slot").groupby("shard"):
        assert list(shard.slot) == list(range(len(shard)))
        assert (shard.text == shard.text.shift()).mean() < 0.02


def test_parquet_round_trip_with_fewer_documents_than_shards(spark, tmp_path):
    sharded_df = assign_shards(
        documents(spark, [(1, "é"), (2, None), (3, "x" * 1000)]), shards=16
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert collect_row_counts(
        spark.read.parquet(str(tmp_path / "shards")).select(sharded_df.columns)
    ) == collect_row_counts(sharded_df)
    assert sorted(row.size for row in sharded_df.collect()) == [1, 3, 1001]
