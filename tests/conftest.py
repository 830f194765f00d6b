"""Shared test fixtures: one Spark session and four datasets."""

import os
from collections.abc import Iterator

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from tests.support.awkward import make_edge_case_tables
from tests.support.rows import write_lake
from tillhouse.session import build_session, scoped_settings

# Every example runs a Spark job, so property tests use a few examples with many values each.
settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=HealthCheck,
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A local session that retries failed tasks, as a cluster would."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tillhouse-tests",
        "local[4,2]",
        {
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.driver.memory": "4g",
            "spark.log.level": "OFF",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        },
    )
    yield session
    session.stop()


@pytest.fixture
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Treat every table as too large to broadcast."""
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[int]:
    """Force 16 shuffle partitions, which AQE would otherwise coalesce into one for such small inputs."""
    with scoped_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    ):
        yield 16


def _sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample data {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_lake() -> str:
    """Sample data with 2,500 orders."""
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_lake() -> str:
    """Sample data with 25,000 orders, enough for statistical checks."""
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_lake(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Small tables in which nearly every row is an edge case."""
    return write_lake(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_lake(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A dataset in which every table is empty."""
    return write_lake(tmp_path_factory.mktemp("empty"))
