"""Test shared storage for intermediate data and write atomicity on task failure."""

from unittest.mock import Mock

import pytest

from nightledger import storage
from nightledger.operators.scaling import checkpoint_reliably
from nightledger.sinks.files import restore_files
from nightledger.sources.folders import landed_files
from nightledger.taskio import Folder
from tests.helpers import SimulatedFailure, make_df, collect_sorted_rows


def test_intermediate_data_uses_session_shared_folder(spark):
    shared_folder = spark.conf.get("spark.checkpoint.dir")
    assert storage.new_scratch_folder(spark, "results").startswith(shared_folder)
    assert shared_folder in spark.sparkContext.getCheckpointDir()


def test_cluster_without_shared_folder_raises():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(mock_spark)


def test_cluster_accepts_local_folder_only_on_shared_mount(spark, setting, monkeypatch):
    monkeypatch.setattr(storage, "is_local", lambda _: False)
    assert storage.get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    setting(storage.SHARED_MOUNT_SETTING, "false")
    with pytest.raises(RuntimeError, match="only one machine"):
        storage.get_shared_folder(spark)
    setting(storage.SHARED_MOUNT_SETTING, "true")
    assert storage.get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")


def test_cluster_writes_checkpoints_and_results_to_shared_mount(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    checkpoint_reliably(spark.range(3)).write.parquet(
        results_path := storage.new_scratch_folder(spark, "results")
    )
    assert collect_sorted_rows(spark.read.parquet(results_path), "id") == [
        (0,),
        (1,),
        (2,),
    ]


def test_mount_validation_fails_when_driver_cannot_see_a_task_file(spark, monkeypatch):
    original_child_names = storage.child_names
    monkeypatch.setattr(storage, "is_local", lambda _: False)
    monkeypatch.setattr(storage, "_PROVEN_MOUNTS", set())
    monkeypatch.setattr(
        storage, "child_names", lambda *args: original_child_names(*args)[:-1]
    )
    with pytest.raises(RuntimeError, match="only one machine"):
        storage.get_shared_folder(spark)


def test_shared_mount_is_validated_only_once(spark, monkeypatch):
    monkeypatch.setattr(storage, "is_local", lambda _: False)
    monkeypatch.setattr(storage, "_PROVEN_MOUNTS", set())
    monkeypatch.setattr(
        storage, "child_names", child_names_spy := Mock(wraps=storage.child_names)
    )
    assert storage.new_scratch_folder(spark, "results") != storage.new_scratch_folder(
        spark, "results"
    )
    assert child_names_spy.call_count == 1


def test_task_failure_during_write_preserves_existing_file(spark, tmp_path):
    folder = Folder(tmp_path.as_uri())
    with folder.create("a/report.csv") as file:
        file.write(b"whole")
    with pytest.raises(SimulatedFailure), folder.create("a/report.csv") as file:
        file.write(b"ha")
        raise SimulatedFailure
    assert (tmp_path / "a/report.csv").read_text() == "whole"
    assert collect_sorted_rows(landed_files(spark, str(tmp_path)), "path") == [
        ("a/report.csv",)
    ]


@pytest.mark.parametrize("spelling", ["{}/é a+%20#", "file:{}/b/", "file://{}/c"])
def test_paths_with_special_characters_round_trip(spark, tmp_path, spelling):
    paths = sorted(
        ["top", "a b/c+d%20é.txt", "x=1/[y]*{z}?#/deep", "10:30/it's;", "_a/.b"]
    )
    files_df = make_df(
        spark, [(path, "é") for path in paths], {"path": "string", "body": "string"}
    )
    root = spelling.format(tmp_path)
    restore_files(files_df, root, compress=False)
    assert collect_sorted_rows(landed_files(spark, root), "path", "length") == [
        (path, 2) for path in paths
    ]
