"""Test physical plans and results when tables are too large to broadcast or keys are skewed."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, percentile

from nightledger import queries
from nightledger.operators import nights, quantiles, scaling, summary
from nightledger.plans import summaries
from nightledger.queries.archive import Archive
from nightledger.sources.snapshots import LoadedSnapshots
from tests.helpers import (
    make_calendar_df,
    make_listings_df,
    collect_sorted_rows,
    calendar_rows_from_pattern,
)


def get_physical_plan(df) -> str:
    """Return the physical plan, or the final adaptive plan if an action has already run."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def nothing_is_small(setting):
    setting(scaling.BROADCAST_SETTING, "0")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")


def make_skewed_df(spark, num_rows):
    return spark.range(num_rows, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )


def test_summary_prunes_scan_and_avoids_expensive_operators(spark, archive, setting):
    setting("spark.sql.maxMetadataStringLength", "1000")
    snapshots = Archive(spark, archive).snapshots.select("alpha")
    plan = get_physical_plan(
        summary.daily_summary(snapshots.listings, snapshots.calendar)
    )
    (scan,) = re.findall(r"FileScan.*calendar_nights.*", plan)
    assert "EqualTo(city,alpha)" in scan
    assert "adjusted_price" not in scan
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|SinglePartition|SortAgg|Window", plan
    )


@pytest.mark.parametrize(
    "job", [summaries.store_summaries, summaries.build_missing_summaries]
)
def test_summary_job_scans_calendar_twice(spark, archive, tmp_path, job):
    snapshots = Archive(spark, archive).snapshots
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    calendar_df = snapshots.calendar.mapInArrow(count_rows, snapshots.calendar.schema)
    job(LoadedSnapshots(snapshots.listings, calendar_df), str(tmp_path))
    assert rows_read.value == 2 * snapshots.calendar.count()


@pytest.mark.parametrize("partitions", [3, 40])
def test_night_states_are_aggregated_only_after_final_shuffle(
    spark, archive, setting, partitions
):
    setting("spark.sql.shuffle.partitions", str(partitions))
    states_df = nights.night_states(Archive(spark, archive).calendar)
    checkpointed_df = scaling.checkpoint_reliably(states_df)
    for aggregated_df in (
        states_df,
        nights.merge_night_states(checkpointed_df, checkpointed_df),
    ):
        post_shuffle, exchange, pre_shuffle = re.split(
            "(Exchange .*)", get_physical_plan(aggregated_df), maxsplit=1
        )
        assert "partial_max_by" in post_shuffle
        assert "partial_max_by" not in pre_shuffle
        assert f", {2 * partitions})" in exchange


def test_mean_price_stays_within_min_and_max(spark):
    rows = [
        row
        for n in range(3)
        for row in calendar_rows_from_pattern("2024-01", n, "2024-01", ".", 92.6)
    ]
    summary_df = summary.daily_summary(
        make_listings_df(spark, [rows[0][:2]]), make_calendar_df(spark, rows)
    )
    assert collect_sorted_rows(summary_df, "min_price", "mean_price", "max_price") == [
        (92.6, 92.6, 92.6)
    ]


def test_lookup_join_broadcasts_based_on_measured_size(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting(scaling.BROADCAST_SETTING, "2000")
    skewed_df = make_skewed_df(spark, 3000)
    for predicate, expected_join in (
        ("key < 10", "BroadcastHashJoin"),
        ("key < 2000", "SortMergeJoin"),
    ):
        lookup_df = skewed_df.groupBy("key").count().where(predicate)
        assert expected_join in get_physical_plan(
            scaling.lookup_join(skewed_df, lookup_df, ["key"])
        )


def test_lookup_join_broadcasts_lookup_even_when_fact_table_is_smaller(spark):
    fact_df = spark.range(10)
    lookup_df = spark.range(1000)
    assert "BuildRight" in get_physical_plan(
        scaling.lookup_join(fact_df, lookup_df, ["id"], "inner")
    )


def test_skew_aware_join_splits_hot_key_when_joining_an_aggregate(
    spark, setting, nothing_is_small
):
    setting("spark.sql.shuffle.partitions", "30")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    skewed_df = make_skewed_df(spark, 60_000)
    joined_df = scaling.skew_aware_join(
        skewed_df, skewed_df.groupBy("key").count(), ["key"]
    )
    assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_row_numbers_are_consecutive_across_blocks(spark):
    skewed_df = make_skewed_df(spark, 900)
    block_expr = floor(col("id") / 70)
    numbered_df = scaling.with_row_number(
        skewed_df, "place", ["key"], block_expr, ["id"]
    ).where("key = 0")
    expected = [(3 * i, i + 1, 300) for i in range(300)]
    assert collect_sorted_rows(numbered_df, "id", "place", "group_size") == expected


def test_quantiles_are_exact_when_hot_key_spans_partitions(
    spark, setting, nothing_is_small
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 0, id % 7) AS key",
        "if(id % 11 = 0 OR key = 5, NULL, xxhash64(id % 900) % 2000000) AS value",
    )
    histogram_df = skewed_df.groupBy("key", "value").count()
    cumulative_df = quantiles.with_cumulative_counts_by_block(
        histogram_df, ["key"], "value", "count"
    )
    levels = (0, 0.25, 0.5, 1)
    quantile_exprs = (quantiles.quantile("value", q) for q in levels)
    actual_df = cumulative_df.groupBy("key").agg(F.min("peak"), *quantile_exprs)
    expected_df = skewed_df.groupBy("key").agg(
        F.max("value"), *(percentile("value", q) for q in levels)
    )
    assert sorted(map(tuple, actual_df.collect())) == sorted(
        map(tuple, expected_df.collect())
    )
    hot_key_partitions = {
        partition_id
        for key, partition_id in collect_sorted_rows(
            cumulative_df, "key", "spark_partition_id()"
        )
        if key == 0
    }
    assert len(hot_key_partitions) > 1


def test_salted_join_distributes_hot_key_and_emits_each_pair_once(spark):
    left_df = make_skewed_df(spark, 300)
    right_df = left_df.withColumnRenamed("id", "other")
    joined_df = scaling.salted_join(left_df, right_df, ["key"], "id", tile_rows=8)
    assert collect_sorted_rows(joined_df, "id", "other") == collect_sorted_rows(
        left_df.join(right_df, "key"), "id", "other"
    )
    hot_key_partitions = {
        partition_id
        for key, partition_id in collect_sorted_rows(
            joined_df, "key", "spark_partition_id()"
        )
        if key == 0
    }
    assert len(hot_key_partitions) > 1


@pytest.mark.parametrize("most_keys", [100, 1])
def test_key_filter_is_exact_below_and_above_key_limit(spark, monkeypatch, most_keys):
    monkeypatch.setattr(scaling, "MAX_FILTER_KEYS", most_keys)
    key_pairs_df = spark.range(9).selectExpr("string(id % 3) AS a", "id div 3 AS b")
    key_filter = scaling.build_key_filter(key_pairs_df.where("a = b"), ["a", "b"])
    assert collect_sorted_rows(key_filter(key_pairs_df)) == [
        ("0", 0),
        ("1", 1),
        ("2", 2),
    ]


@pytest.mark.parametrize("most_keys", [100, 1])
def test_key_filter_prunes_unmatched_partitions(
    spark, monkeypatch, tmp_path, most_keys
):
    monkeypatch.setattr(scaling, "MAX_FILTER_KEYS", most_keys)
    spark.range(6).selectExpr("id", "id AS part").write.parquet(
        f"{tmp_path}/t", partitionBy="part"
    )
    for file in tmp_path.glob("t/part=5/*.parquet"):
        file.write_text("Damage that is made up for the test.")
    key_filter = scaling.build_key_filter(spark.range(3).toDF("part"), ["part"])
    partitioned_df = spark.read.schema("id long, part long").parquet(f"{tmp_path}/t")
    assert re.search(
        r"PartitionFilters: \[[^]]*( IN |bit_get)",
        get_physical_plan(key_filter(partitioned_df)),
    )
    assert collect_sorted_rows(key_filter(partitioned_df), "id") == [(0,), (1,), (2,)]
