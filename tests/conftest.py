import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from comptoir.session import build_session
from tests.builders import write_tables
from tests.rough_tables import generate_dirty_tables

# The tests run thousands of tiny jobs, too short to benefit from the optimising JIT compiler.
SHORT_JOB_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:+UseSerialGC -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": SHORT_JOB_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # DST starts here on 2024-03-31, which exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Europe/Paris",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def rough_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("rough"), **generate_dirty_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
