"""Shared fixtures for the local Spark session and the sample data directories."""

import os
from contextlib import chdir
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

pytest.register_assert_rewrite("tests.support")

# Test jobs are too short to benefit from the optimizing JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a local Spark session configured to expose time zone and worker import bugs.

    The session time zone has a DST transition within the data's date range. Workers start in a
    directory from which they cannot import the package, as they would on a cluster.
    """
    builder = (
        SparkSession.builder.master("local[*, 2]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.default.parallelism", "8")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("scratch")))
    )
    with chdir(tmp_path_factory.mktemp("elsewhere")):
        session = builder.getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory of the medium-sized sample tables."""
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    """Return the directory of the smallest sample tables."""
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    """Return the directory of the sample tables with extra nulls and duplicates, or skip if it is missing."""
    if not Path(_get_data_dir("odd")).is_dir():
        pytest.skip("TEST_DATA_DIR has no odd tables")
    return _get_data_dir("odd")
