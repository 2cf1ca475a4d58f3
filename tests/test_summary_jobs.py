"""Test how the summary jobs write, reuse and overwrite their output."""

import csv
from pathlib import Path

import pytest

from nightledger.plans import summaries as jobs
from nightledger.schemas import CALENDAR_SCHEMA, LISTINGS_SCHEMA, SUMMARY_FILE_SCHEMA
from nightledger.sources.downloads import DownloadFolder
from nightledger.sources.results import scan_summaries
from nightledger.sources.snapshots import LoadedSnapshots
from nightledger.streaming.downloads import incremental_refresh
from tests import worked_example as example
from tests.helpers import (
    SimulatedFailure,
    day,
    file_versions,
    make_df,
    utc_datetime,
    read_quarantined_rows,
    find_changed_files,
    collect_sorted_rows,
    fail_after,
    write_gzip_files,
)


@pytest.fixture
def results(tmp_path):
    return tmp_path / "results [1]"


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes download files and returns an up-to-date ``DownloadFolder``."""
    return lambda files: DownloadFolder(
        spark, write_gzip_files(tmp_path / "downloads", files)
    )


def test_worked_example_end_to_end(spark, deliver, results):
    folder = deliver(
        example.files() | {"alpha/2020-04-calendar.csv.gz": example.MARCH_CALENDAR_CSV}
    )
    jobs.publish_vintage_reports(folder, str(results))
    assert (
        results / "alpha/vintage/alpha-vintage-all.csv"
    ).read_text() == example.EXPECTED_VINTAGE_REPORT
    assert (
        collect_sorted_rows(
            scan_summaries(spark, str(results)), *example.SUMMARY_COLUMNS
        )
        == example.EXPECTED_SUMMARY
    )
    assert read_quarantined_rows(results, "skipped_snapshots") == [
        {"city": "alpha", "snapshot": "2020-04-01", "problem": "no listings"}
    ]
    with (results / "alpha/monthly/2020-01-processed.csv").open() as summary_file:
        header, *records = csv.reader(summary_file)
    assert header == list(SUMMARY_FILE_SCHEMA)
    assert records[2] == ["2020-01-04", "1", "2", "0.5", "", "", "", "", "", "1"]
    assert records == sorted(records)

    versions_before = file_versions(results, "*")
    history_df = jobs.load_day_history(spark, str(results), 3, 1)
    assert collect_sorted_rows(
        history_df, "snapshot", "booked", "calendar_file_date"
    ) == [
        (day("2020-01"), 1, day("2020-01-02")),
        (day("2020-03"), 2, day("2020-03-01")),
    ]
    assert jobs.load_day_history(spark, str(results), 2, 30).isEmpty()
    assert file_versions(results, "*") == versions_before


def test_summarize_month_overwrites_only_target_snapshot(deliver, results):
    jobs.store_summaries(deliver(example.files() | example.files("beta")), str(results))
    versions_before = file_versions(results, "*.csv")
    fully_booked_folder = deliver(
        {
            "alpha/2020-03-calendar.csv.gz": example.MARCH_CALENDAR_CSV.replace(
                ",t,", ",f,"
            )
        }
    )
    assert jobs.summarize_month(
        fully_booked_folder, str(results), "alpha", "2020", "03"
    ).isEmpty()
    assert find_changed_files(results, "*.csv", versions_before) == {
        "alpha/monthly/2020-03-processed.csv"
    }


def test_summarize_month_reports_invalid_month_and_missing_files(
    deliver, results, caplog
):
    folder = deliver({"alpha/2020-01-listings.csv.gz": example.LISTINGS_CSV})
    with pytest.raises(ValueError, match="1 to 12"):
        jobs.summarize_month(folder, str(results), "alpha", 2020, 13)
    with pytest.raises(
        jobs.IncompleteSnapshotError, match="alpha 2020-01: no calendar"
    ):
        jobs.summarize_month(folder, str(results), "alpha", 2020, 1, strict=True)
    assert jobs.summarize_month(folder, str(results), "beta", 2020, 1).isEmpty()
    assert "beta 2020-01: no listings; no calendar" in caplog.text


def test_builds_only_missing_summaries_unless_refresh_is_requested(deliver, results):
    def run_and_get_origins(**options):
        summaries_df = jobs.load_or_build_summaries(folder, str(results), **options)
        return set(collect_sorted_rows(summaries_df, "city", "origin"))

    folder = deliver(example.files() | example.files("beta"))
    assert run_and_get_origins(city="alpha") == {("alpha", "built")}
    # Simulate a partial temp file left by a task that failed mid-write.
    (results / "beta/monthly").mkdir(parents=True)
    (results / "beta/monthly/.0123.draft").write_text(
        ",".join(SUMMARY_FILE_SCHEMA) + "\n2020-01-02,3"
    )
    versions_before = file_versions(results / "alpha", "*.csv")
    assert run_and_get_origins() == {("alpha", "reused"), ("beta", "built")}
    assert file_versions(results / "alpha", "*.csv") == versions_before
    assert run_and_get_origins() == {("alpha", "reused"), ("beta", "reused")}
    assert run_and_get_origins(refresh=True) == {("alpha", "built"), ("beta", "built")}


def test_truncated_file_is_reported_without_blocking_other_snapshots(deliver, results):
    folder = deliver(example.files() | example.files("_beta"))
    corrupt_file = Path(folder.root, "alpha/2020-01-calendar.csv.gz")
    corrupt_file.write_bytes(corrupt_file.read_bytes()[:-6])
    summarized_months = collect_sorted_rows(
        jobs.summarize_all_months(folder, str(results)), "city", "month(snapshot)"
    )
    assert set(summarized_months) == {("_beta", 1), ("_beta", 3), ("alpha", 3)}
    assert read_quarantined_rows(results, "skipped_snapshots") == [
        {
            "city": "alpha",
            "snapshot": "2020-01-01",
            "problem": "calendar file is damaged",
        }
    ]


def test_day_history_builds_only_missing_summaries(deliver, results):
    def run_and_get_origins(files):
        history_df = jobs.load_or_build_day_history(deliver(files), str(results), 3, 1)
        return collect_sorted_rows(history_df, "city", "booked", "origin")

    assert run_and_get_origins(example.files()) == [
        ("alpha", 1, "built"),
        ("alpha", 2, "built"),
    ]
    invalid_files = dict.fromkeys(example.files(), "no longer usable")
    assert run_and_get_origins(invalid_files | example.files("beta")) == [
        ("alpha", 1, "reused"),
        ("alpha", 2, "reused"),
        ("beta", 1, "built"),
        ("beta", 2, "built"),
    ]
    assert not (results / "_reports").exists()


def test_subsequent_jobs_reuse_persisted_threshold(spark, deliver, results, tmp_path):
    def get_capacity(summaries_df):
        return collect_sorted_rows(
            summaries_df.where("date = '2020-01-02'"), "total_accommodates"
        )

    folder = deliver(example.files())
    results_path = str(results)
    assert get_capacity(
        jobs.summarize_all_months(folder, results_path, threshold=0.9)
    ) == [(0,)]
    assert get_capacity(jobs.build_day_history(folder, results_path, 1, 2)) == [(0,)]
    assert get_capacity(
        incremental_refresh(spark, folder.root, results_path, str(tmp_path / "state"))
    ) == [(0,)]
    assert get_capacity(
        jobs.load_or_build_summaries(folder, results_path, None, True, 0.85)
    ) == [(4,)]
    assert get_capacity(jobs.build_day_history(folder, results_path, 1, 2)) == [(4,)]


def test_reads_summaries_written_by_other_tools(spark, results):
    (results / "50% off/monthly").mkdir(parents=True)
    lines = [
        ",".join(SUMMARY_FILE_SCHEMA),
        "2020-01-02,3,4,0.75,200.0,300.0,250.0,,4.0,1",
    ]
    (results / "50% off/monthly/2020-01-processed.csv").write_text("\r\n".join(lines))
    summaries_df = scan_summaries(spark, str(results), "50% off")
    assert collect_sorted_rows(
        summaries_df, "city", "std_price", "total_accommodates"
    ) == [("50% off", None, 4)]


def loaded(spark, listings, calendar) -> LoadedSnapshots:
    """Build listings and calendar tables with one row per (city, arrival time) pair."""
    january = day("2024-01")
    metadata_schema = {"landed_at": "timestamp"}
    listings = [
        (city, january, 9, 2, "", "", utc_datetime(landed_at))
        for city, landed_at in listings
    ]
    calendar = [
        (city, january, 1, january, "t", "$5", utc_datetime(landed_at))
        for city, landed_at in calendar
    ]
    return LoadedSnapshots(
        make_df(spark, listings, LISTINGS_SCHEMA | metadata_schema),
        make_df(spark, calendar, CALENDAR_SCHEMA | metadata_schema),
    )


def test_refresh_detects_rows_loaded_out_of_order(spark, results):
    listings = [("a", "2024-01-08 10:05")]
    calendar = [("a", "2024-01-08 10:00")]
    assert jobs.refresh_changed_summaries(
        loaded(spark, listings, []), str(results)
    ).isEmpty()
    summaries_df = jobs.refresh_changed_summaries(
        loaded(spark, listings, calendar), str(results)
    )
    assert collect_sorted_rows(summaries_df, "city", "action") == [("a", "added")]


def test_refresh_includes_backdated_rows(spark, results):
    initial_arrivals = [("a", "2024-06-01")]
    jobs.refresh_changed_summaries(
        loaded(spark, initial_arrivals, initial_arrivals), str(results)
    )
    listings = [*initial_arrivals, ("b", "2021-04-01")]
    snapshots = loaded(spark, listings, [*listings, ("a", "2024-05-31")])
    summaries_df = jobs.refresh_changed_summaries(snapshots, str(results))
    assert collect_sorted_rows(summaries_df, "city", "total", "action") == [
        ("a", 2, "replaced"),
        ("b", 1, "added"),
    ]


def test_refresh_reprocesses_after_failure_and_is_noop_after_success(spark, results):
    early, late = "2024-01-02", "2024-05-01"
    arrivals = [("a", early), ("b", early), ("b", late), ("c", late)]
    snapshots = loaded(spark, arrivals, arrivals)

    def run_refresh(until=None):
        summaries_df = jobs.refresh_changed_summaries(snapshots, str(results), until)
        return collect_sorted_rows(summaries_df, "city", "total", "action")

    assert run_refresh(until=utc_datetime(late)) == [
        ("a", 1, "added"),
        ("b", 1, "added"),
    ]
    with fail_after(jobs, "write_summaries"), pytest.raises(SimulatedFailure):
        run_refresh()
    assert run_refresh() == [
        ("a", 1, "kept"),
        ("b", 2, "replaced"),
        ("c", 1, "replaced"),
    ]
    versions_before = file_versions(results, "*.csv")
    assert run_refresh() == [("a", 1, "kept"), ("b", 2, "kept"), ("c", 1, "kept")]
    assert file_versions(results, "*.csv") == versions_before
