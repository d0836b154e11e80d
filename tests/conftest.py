"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from tallyrun.session import build_session
from tallyrun.sources.workspace import scratch_scope
from tests import odd_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def session():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # On tables this small the JVM's optimizing compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.sql.maxMetadataStringLength": "2000",
        # A time zone with DST exposes accidental conversions of timezone-naive timestamps.
        "spark.sql.session.timeZone": "America/New_York",
    }
    with build_session("tallyrun-tests", "local[*,2]", spark_conf) as spark:
        spark.sparkContext.setLogLevel("OFF")
        yield spark


@pytest.fixture
def spark(session):
    """Yield the shared session and clean up the test's working directories afterwards."""
    with scratch_scope(session):
        yield session


def get_sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_dir():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("odd"), **odd_tables.make_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Create a data directory with config tables but no transactions, uploads or runs."""
    return odd_tables.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")
