"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from cohortscope.session import build_session
from tests import awkward_tables
from tests.edge_cases import EDGE_CSV


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with DST to expose code that treats wall-clock times as instants.
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_partitions(spark):
    """Disable partition coalescing and automatic broadcast joins to mimic plans on large data."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, small_dir):
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), small_dir, n_rows=600
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, small_dir):
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), small_dir, n_rows=0)


@pytest.fixture(scope="session")
def edge_csv(tmp_path_factory):
    path = tmp_path_factory.mktemp("edge") / "patients.csv"
    path.write_text(EDGE_CSV)
    return str(path)
