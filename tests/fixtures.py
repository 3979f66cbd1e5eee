"""Shared pytest fixtures for the Spark session, test data directories and temporary databases."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lakewright.plans.workspace import create_temp_database
from lakewright.session import create_local_session
from tests.scrambled_tables import write_fuzzed_tables
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = create_local_session(
        4,
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the data folders sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=os.environ.get("TEST_SCALES", "sf0.01").split())
def data_dir(data_root, request) -> str:
    """Return the data directory for each scale factor in ``TEST_SCALES``."""
    return str(data_root / request.param)


@pytest.fixture(scope="session", params=["sample", "scrambled"])
def any_data_dir(spark, data_dir, tmp_path_factory, request) -> str:
    """Return each data directory, parametrized over the original data and a fuzzed copy."""
    if request.param == "sample":
        return data_dir
    return write_fuzzed_tables(data_dir, tmp_path_factory.mktemp("scrambled"))


@pytest.fixture
def database(spark) -> str:
    return create_temp_database(spark, "test")


@pytest.fixture
def no_broadcast(spark) -> Iterator[None]:
    """Disable automatic broadcast joins to simulate lookup tables that are too large to broadcast."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
