"""Session-scoped fixtures for the shared SparkSession and test data directories."""

import os
from pathlib import Path

import pytest

from floorpulse.session import build_session
from tests.builders import write_tables
from tests.odd_fleet import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.host": "127.0.0.1",
        "spark.driver.bindAddress": "127.0.0.1",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use an unusual UTC offset so tests fail if results depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    return build_session("floorpulse-tests", "local[*]", spark_conf)


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_rows():
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, odd_rows):
    return write_tables(tmp_path_factory.mktemp("odd-fleet"), **odd_rows)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("no-fleet"))
