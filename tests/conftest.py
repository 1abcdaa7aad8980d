from __future__ import annotations

import os

import pytest

from tests.awkward_tables import write_edge_case_tables, write_tables
from vehiclepaths.session import get_session
from vehiclepaths.streaming.replay import RENAMING_FILE_MANAGER


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession outside UTC and Pacific time, to catch results that depend on the session time zone."""
    spark_conf = {
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.streaming.checkpointFileManagerClass": RENAMING_FILE_MANAGER,
        "spark.log.level": "ERROR",
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the optimizing (C2) JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    return get_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def sample_dir() -> str:
    data_dir = os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "TEST_DATA_DIR is not set"
    )
    return f"{data_dir}/sf0.01"
