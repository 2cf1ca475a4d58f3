"""Test that incremental jobs produce the same tables regardless of batching or restarts."""

import pyarrow.parquet as pq
import pytest

from nightledger.plans.market import update_current_calendar
from nightledger.sinks import tables
from nightledger.sources.tables import read_table
from nightledger.streaming import downloads
from tests import worked_example as example
from tests.helpers import (
    SimulatedFailure,
    make_calendar_df,
    day,
    file_versions,
    make_df,
    find_changed_files,
    collect_sorted_rows,
    fail_after,
    calendar_rows_from_pattern,
    write_gzip_files,
)


def split_into_three_batches(table, sort_column):
    """Split a table into three batches, keeping rows with equal ``sort_column`` values together."""
    table = table.sort_by(sort_column)
    values = table[sort_column].to_pylist()
    boundaries = [
        0,
        *(values.index(values[len(values) * n // 3]) for n in (1, 2)),
        len(values),
    ]
    return [table[start:end] for start, end in zip(boundaries, boundaries[1:])]


def remove_last_commit(checkpoint_dir):
    """Delete the latest commit to simulate a crash between writing a batch and committing it."""
    commits_dir = checkpoint_dir / "commits"
    last_batch_id = max(int(commit.name) for commit in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_incremental_refresh_processes_snapshot_once_both_files_arrive(spark, tmp_path):
    def ingest_files(*names):
        write_gzip_files(
            tmp_path / "raw", {name: example.files()[name] for name in names}
        )
        folders = (str(tmp_path / folder) for folder in ("raw", "results", "state"))
        return collect_sorted_rows(
            downloads.incremental_refresh(spark, *folders), *example.SUMMARY_COLUMNS
        )

    january_listings, january_calendar, march_listings, march_calendar = example.files()
    assert ingest_files() == []
    assert (
        ingest_files(january_listings, january_calendar, march_calendar)
        == example.EXPECTED_SUMMARY[:4]
    )
    versions_before = file_versions(tmp_path, "*.csv")
    assert ingest_files(march_listings) == example.EXPECTED_SUMMARY
    remove_last_commit(tmp_path / "state")
    assert ingest_files() == example.EXPECTED_SUMMARY
    assert find_changed_files(tmp_path, "*.csv", versions_before) == {
        "results/alpha/monthly/2020-03-processed.csv"
    }
    versions_before = file_versions(tmp_path, "*.csv")
    assert ingest_files() == example.EXPECTED_SUMMARY
    assert file_versions(tmp_path, "*.csv") == versions_before


def test_incremental_refresh_skips_corrupt_file_and_reads_hidden_city_folders(
    spark, tmp_path
):
    def run_refresh():
        folders = (str(tmp_path / folder) for folder in ("raw [1]", "results", "state"))
        summaries_df = downloads.incremental_refresh(spark, *folders)
        return set(collect_sorted_rows(summaries_df, "city", "month(snapshot)"))

    write_gzip_files(tmp_path / "raw [1]", example.files())
    corrupt_file = tmp_path / "raw [1]/alpha/2020-01-listings.csv.gz"
    corrupt_file.write_bytes(corrupt_file.read_bytes()[:40])
    assert run_refresh() == {("alpha", 3)}
    hidden_city_folders = ["_b", ".c, {d}*"]
    for city in hidden_city_folders:
        write_gzip_files(tmp_path / "raw [1]", example.files(city))
    assert run_refresh() == {
        ("alpha", 3),
        *((city, month) for city in hidden_city_folders for month in (1, 3)),
    }


def make_first_night_rows(city, pattern, listing_id=1):
    """Build one calendar row per pattern character, all for the January snapshot's first night."""
    return [
        calendar_rows_from_pattern("2024-01", listing_id, "2024-01", symbol, city=city)[
            0
        ]
        for symbol in pattern
    ]


def test_late_arriving_snapshot_does_not_overwrite_newer_calendar_state(
    spark, tmp_path
):
    def apply_snapshot(snapshot, pattern, price):
        calendar_df = make_calendar_df(
            spark, calendar_rows_from_pattern(snapshot, 1, "2024-05-01", pattern, price)
        )
        current_df = update_current_calendar(calendar_df, str(tmp_path / "current"))
        return collect_sorted_rows(
            current_df, "first_snapshot", "last_snapshot", "is_open", "last_price"
        )

    apply_snapshot("2024-03", "#", 300)
    apply_snapshot("2024-02", ".", 200)
    for _ in range(2):
        assert apply_snapshot("2024-01", ".", 100) == [
            (day("2024-01"), day("2024-03"), False, 200)
        ]


def test_current_calendar_handles_malformed_and_duplicate_rows(spark, tmp_path):
    def apply_batch(rows):
        return collect_sorted_rows(
            update_current_calendar(
                make_calendar_df(spark, rows), str(tmp_path / "current")
            )
        )

    january, february, leap_day, pre_epoch_day = map(
        day, ("2024-01", "2024-02", "2024-02-29", "1969-12-31")
    )
    # The invalid flags and prices are synthetic test data.
    first_batch = [
        *[("a", january, 1, leap_day, "t", "$30.00")] * 2,
        ("a", january, 1, leap_day, "f", "$1.00"),
        ("a", january, 1, leap_day, "t", "$-5.00"),
        ("a", january, 1, pre_epoch_day, "t", "$70.00"),
        ("a", january, 2, pre_epoch_day, None, None),
        ("a", None, 3, pre_epoch_day, "t", "$9.00"),
        ("a", january, None, pre_epoch_day, "t", "$9.00"),
        ("a", january, 1, None, "t", "$9.00"),
    ]
    second_batch = [
        ("a", january, 1, leap_day, "t", "$20.00"),
        ("a", february, 1, leap_day, "t", "n/a"),
        ("a", february, 1, pre_epoch_day, "T", "$60.00"),
    ]
    assert apply_batch([]) == []
    apply_batch(first_batch)
    for rows in (second_batch, second_batch, []):
        assert apply_batch(rows) == [
            ("a", 1, pre_epoch_day, january, february, False, 70),
            ("a", 1, leap_day, january, february, True, 20),
            ("a", 2, pre_epoch_day, january, january, False, None),
            ("a", 3, pre_epoch_day, None, None, True, None),
        ]


def test_upsert_recovers_from_interrupted_partition_swap_without_data_loss(
    spark, tmp_path
):
    table_path = tmp_path / "table"
    schema = {"key": "int", "value": "string", "part": "int"}

    def upsert(*rows):
        updates_df = make_df(spark, rows, schema)
        tables.upsert(
            updates_df, str(table_path), ["part"], tables.replace_by_keys(["key"])
        )
        return collect_sorted_rows(
            read_table(spark, str(table_path), updates_df.schema), "key", "value"
        )

    upsert((1, "old", 1), (2, "old", 1))
    with fail_after(tables, "replace_partitions"), pytest.raises(SimulatedFailure):
        upsert((2, "new", 1))
    for data_file in table_path.glob("part=1/*.parquet"):
        data_file.unlink()
    assert upsert((3, "new", 2)) == [(1, "old"), (2, "new"), (3, "new")]
    assert upsert((2, "newer", 1)) == [(1, "old"), (2, "newer"), (3, "new")]
    assert upsert() == [(1, "old"), (2, "newer"), (3, "new")]
