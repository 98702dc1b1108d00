"""Shared fixtures for Spark sessions and test data folders."""

import os
from collections.abc import Callable
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from reachline.operators.skew import HOT_KEY_ROWS_SETTING
from reachline.session import build_session
from reachline.sources.csv_files import WHOLE_FILE_BYTES_SETTING
from reachline.sources.raw import RawTables
from reachline.sources.scratch import CHECKPOINT_SETTING
from reachline.sources.warehouse import Warehouse
from tests.datasets import make_edge_case_tables, make_sample_audience, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        # Thousands of distinct queries would fill the JVM's default code cache.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def strained(spark) -> SparkSession:
    """Return a session that forces large-data code paths: hot keys, split files, no auto-broadcast.

    Its time zone observes daylight saving time, which must not affect results either.
    """
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_SETTING, "9")
    session.conf.set(WHOLE_FILE_BYTES_SETTING, "1500")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def given_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def traced(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("traced"), **make_sample_audience())


@pytest.fixture(scope="session")
def settings(
    spark, strained, given_data, awkward, empty
) -> dict[str, tuple[SparkSession, str]]:
    """Return the (session, folder) pairs used to compare each query with its reference SQL."""
    return {
        "given": (spark, str(given_data / "sf0.01")),
        "awkward": (strained, awkward),
        "empty": (spark, empty),
    }


@pytest.fixture
def folder_of(tmp_path) -> Callable[..., str]:
    """Return a factory that writes the tables passed as keyword arguments to a new folder."""
    folder_ids = count()
    return lambda **tables: write_tables(
        tmp_path / f"tables-{next(folder_ids)}", **tables
    )


@pytest.fixture
def raw_of(spark, folder_of) -> Callable[..., RawTables]:
    return lambda **tables: RawTables.in_folder(spark, folder_of(**tables))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
