"""Shared fixtures for the Spark session and sample tables."""

import os

import pytest

from adtally.session import local_session
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "2",
        # Use a zone with a large UTC offset and DST to expose time zone dependencies.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = local_session(4, conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def sample_tables(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_tables():
    return sample_tables("sf0.001")


@pytest.fixture(scope="session")
def large_tables():
    return sample_tables("sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(small_tables, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(small_tables, output_dir)
    return str(output_dir)
