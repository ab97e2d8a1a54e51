"""Shared fixtures for the Spark session and the test data folders."""

import os
from pathlib import Path

import pytest

from catchment.session import create_session_builder, settings
from catchment.sources.paths import SharedPath
from tests.edge_tables import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        create_session_builder("catchment tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        # Disable the optimizing JIT compiler: its overhead outweighs the gain on thousands of tiny queries.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def get_sample_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def edge_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("edges"), **generate_edge_case_tables())


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so that small test data stays in multiple partitions."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def folder(spark, tmp_path):
    """Return the path of an output folder that does not exist yet."""
    return SharedPath(spark, str(tmp_path / "output"))
