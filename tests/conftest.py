"""Shared fixtures for the Spark session and input tables."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from logtally.session import build_session
from tests import awkward_logs
from tests.support import LARGE_SCALE_CONF, TABLE_SCHEMAS, temporary_conf, write_tables

# Test jobs are too short to benefit from the optimising JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return build_session(
        "logtally-tests",
        "8",
        {
            "spark.sql.shuffle.partitions": 8,
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.ui.showConsoleProgress": False,
            "spark.log.level": "ERROR",
        },
    )


@pytest.fixture
def as_if_huge(spark) -> Iterator[None]:
    with temporary_conf(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to one week of sample logs (about 36,000 records and 15,000 raw lines)."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    tables = {name: getattr(awkward_logs, name)() for name in TABLE_SCHEMAS}
    return write_tables(tmp_path_factory.mktemp("awkward"), **tables)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
