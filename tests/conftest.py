"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from staymart.runtime import SHORT_RUN_SETTINGS, default_settings
from tests.odd_data import generate_edge_case_tables
from tests.support import CLUSTER_LIKE_CONF, write_raw_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a zone with daylight saving time to verify that results are independent of the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = SparkSession.builder.config(
        map=SHORT_RUN_SETTINGS | settings
    ).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    return session


def _tables(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _tables("sf0.01")


@pytest.fixture(scope="session")
def large_data_dir() -> str:
    return _tables("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_raw_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_raw_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_on_a_cluster(spark: SparkSession) -> Iterator[None]:
    with default_settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the realistic and edge-case data directories."""
    return request.getfixturevalue(request.param)
