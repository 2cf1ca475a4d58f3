"""Shared fixtures for Spark sessions and sample archives."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from nightledger.session import apply_defaults, build_session
from tests.odd_archive import write_edge_case_archive


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--archive", help="check the reports over this folder of tables instead"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.log.level": "OFF",
        "spark.sql.codegen.cache.maxEntries": "5000",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Honolulu",
        "spark.sql.shuffle.partitions": "3",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", "local[4]", settings)
    yield session
    session.stop()


@pytest.fixture
def cluster(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> SparkSession:
    """Return a session that simulates a cluster, without the local-mode defaults."""
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    return apply_defaults(spark.newSession())


@pytest.fixture
def setting(spark: SparkSession) -> Iterator:
    """Yield a function that overrides a session setting for the duration of the test."""
    original_values = {}

    def set_conf(key: str, value: str) -> None:
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the folder containing the sample archives."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def archive(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Return ``--archive`` if set, or the smallest sample archive with edge-case rows added."""
    return request.config.getoption("--archive") or write_edge_case_archive(
        tmp_path_factory.mktemp("archive"),
        request.getfixturevalue("samples") / "sf0.001",
    )
