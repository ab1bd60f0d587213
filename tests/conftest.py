"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from roadpulse.runtime import build_session
from roadpulse.sources.schemas import SCHEMAS
from tests.helpers import write_table
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    session = build_session("roadpulse tests", "local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    # Use a time zone with DST to expose results that depend on the session time zone.
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir(sample_dir):
    return os.path.join(os.path.dirname(sample_dir), "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_table(data_dir, name, [])
    return str(data_dir)


@pytest.fixture
def as_if_large(spark):
    """Force the large-table code paths (series slicing and salted lookup joins) on small inputs."""
    thresholds = {
        "spark.roadpulse.minSliceRows": "10",
        "spark.roadpulse.maxBroadcastBytes": "-1",
    }
    for name, value in thresholds.items():
        spark.conf.set(name, value)
    yield
    for name in thresholds:
        spark.conf.unset(name)
