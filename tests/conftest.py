"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator

import pytest
from pyspark import SparkConf
from pyspark.sql import SparkSession

from tests.builders import make_edge_case_tables, write_data
from tests.sessions import LARGE_DATA_SETTINGS, settings

QUICK_START_JVM = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    conf = SparkConf().setAll(
        [
            ("spark.sql.shuffle.partitions", "2"),
            ("spark.sql.session.timeZone", "UTC"),
            ("spark.ui.enabled", "false"),
            ("spark.ui.showConsoleProgress", "false"),
            # The remaining settings only speed up the many small jobs in a test run.
            ("spark.driver.memory", "4g"),
            ("spark.driver.extraJavaOptions", QUICK_START_JVM),
            ("spark.python.sql.dataFrameDebugging.enabled", "false"),
            ("spark.sql.artifact.isolation.enabled", "false"),
            ("spark.sql.codegen.cache.maxEntries", "5000"),
            ("spark.sql.ui.explainMode", "simple"),
            ("spark.sql.ui.retainedExecutions", "10"),
        ]
    )
    session = SparkSession.builder.master("local[4]").config(conf=conf).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    return session


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def sample_data() -> str:
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_data() -> str:
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_data(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_data(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(make_edge_case_tables(), [])
    )


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def as_if_huge(spark) -> Iterator[None]:
    with settings(spark, LARGE_DATA_SETTINGS):
        yield
