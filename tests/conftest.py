from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from creditclose import build_session
from creditclose.catalog import JOBS
from tests import awkward, worked_example
from tests.building import make_review_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone with daylight saving time; results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("creditclose-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def set_conf(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def override_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, str(value))

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcasts(set_conf) -> None:
    """Disable automatic broadcast joins to get the plans used for large tables."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def rows_of(spark, tmp_path):
    """Run a job on the given reviews and tables, and return its rows sorted with nulls first."""

    def run_job(job: str, *reviews: dict, **tables: list) -> list[tuple]:
        data_dir = write_tables(
            tmp_path / "data", **make_review_tables(*reviews), **tables
        )
        rows = map(tuple, JOBS[job](spark, data_dir).collect())
        return sorted(
            rows, key=lambda row: [(value is not None, value) for value in row]
        )

    return run_job


@pytest.fixture(scope="session")
def sample_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> Path:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def example_data(tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("example"), **worked_example.TABLES)
