"""Shared fixtures for the Spark session and the input data directories."""

import os

import pytest

from sensefinder import build_session
from tests import sample_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return sample_tables.write(
        tmp_path_factory.mktemp("awkward"), sample_tables.awkward()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a data directory in which every table except ``search_queries`` is empty."""
    tables = {name: [] for name in sample_tables.awkward()} | {
        "search_queries": sample_tables.QUERIES
    }
    return sample_tables.write(tmp_path_factory.mktemp("empty"), tables)
