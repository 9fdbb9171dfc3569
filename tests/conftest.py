"""Shared fixtures: one local Spark session and helpers to build landing rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import DataFrame, SparkSession

from salesmatch.session import local_session
from salesmatch.sources.feeds import LANDING_SCHEMA

os.environ.setdefault("TZ", "UTC")

LOADED_AT = dt.datetime(2026, 9, 2, 6, 0, 0)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = local_session("local[8]", app="salesmatch-tests", **{"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch() -> str:
    """A new folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture()
def no_broadcasts(spark):
    """Joins shuffle both sides, as they do when no side is small."""
    from tests.helpers import settings

    off = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    with settings(spark, off):
        yield


def landing(spark: SparkSession, lines: list[str], src_file: str = "feed/test.csv", first_id: int = 1) -> DataFrame:
    """A landing table holding ``lines`` in order, one delivered file."""
    rows = [
        (first_id + i, src_file, i + 1, line, LOADED_AT) for i, line in enumerate(lines)
    ]
    return spark.createDataFrame(rows, LANDING_SCHEMA)
