"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from pressgauge.session import get_session
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "8g",
        "spark.log.level": "ERROR",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a zone far from UTC and with daylight saving time to expose any time zone dependence.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = get_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory of the provided sample tables, at a scale factor large enough to train the models."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small edge-case tables with many invalid records, ties and boundary values."""
    return samples.write_data_dir(
        tmp_path_factory.mktemp("awkward"), samples.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory in which every table is empty."""
    return samples.write_data_dir(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable partition coalescing and automatic broadcast joins, so that operators run as they do on large data."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
