"""Shared Spark session and data directory fixtures."""

import os
from pathlib import Path

import pytest

from pricemend.operators.skew import GROUP_LIMIT_SETTING
from pricemend.session import build_session
from tests import odd_marketplace


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # This time zone has a DST transition on 2024-03-10, which must not affect any result.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        # Small test inputs need neither a task per core nor a checksum file per write.
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        # Codegen for thousands of distinct query plans overflows the default JVM code cache.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def split_spark(spark):
    """Return a session with a 25-row group limit, so small inputs cover both the regular and the skew path."""
    session = spark.newSession()
    session.conf.set(GROUP_LIMIT_SETTING, "25")
    return session


def get_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_marketplace.write(
        tmp_path_factory.mktemp("odd"), odd_marketplace.build()
    )
