"""Tests for jobs in a session with a cluster master and a shared directory mounted on all nodes."""

import uuid

import pytest

from nightledger import queries
from nightledger.session import apply_defaults
from nightledger.sources.downloads import scan_snapshots
from tests.helpers import collect_sorted_rows, write_gzip_files

LISTING_PARALLELISM_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@pytest.fixture
def stage_sizes(spark):
    """Yield a function that returns the task count of each stage the test has run."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    tracker = sc.statusTracker()

    def get_task_counts() -> list[int]:
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
        stages = (
            tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
        )
        return [stage.numTasks for stage in stages if stage is not None]

    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    yield get_task_counts
    sc.setLocalProperty("spark.jobGroup.id", None)


def test_scan_reads_all_files_without_one_task_per_file(cluster, stage_sizes, tmp_path):
    files = {f"c{n}/2024-01-calendar.csv.gz": f"listing_id\n{n}\n" for n in range(150)}
    calendar_df = scan_snapshots(cluster, write_gzip_files(tmp_path, files), "calendar")
    assert collect_sorted_rows(calendar_df, "listing_id", "city") == [
        (n, f"c{n}") for n in range(150)
    ]
    assert max(stage_sizes()) == 64


def test_file_listing_uses_all_cores_on_large_cluster(cluster, monkeypatch):
    monkeypatch.setattr("nightledger.session.parallelism", lambda _: 500)
    cluster.conf.unset(LISTING_PARALLELISM_SETTING)
    assert apply_defaults(cluster).conf.get(LISTING_PARALLELISM_SETTING) == "500"


def test_explicit_file_listing_parallelism_is_preserved(cluster):
    cluster.conf.set(LISTING_PARALLELISM_SETTING, "7")
    assert apply_defaults(cluster).conf.get(LISTING_PARALLELISM_SETTING) == "7"


MODULES_WITHOUT_CLUSTER_CONFIG = [
    "align_vintages",
    "approx_active_listings",
    "availability_clusters",
    "booking_probability_model",
]
