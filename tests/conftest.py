from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from feedloom.operators.running import MIN_CHUNK_ROWS_SETTING
from feedloom.session import build_session, session_settings
from feedloom.storage.files import Location
from tests.feeds import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "feedloom-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The tests run many tiny jobs, for which the optimizing JIT compiler costs more than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # A half-hour offset and daylight saving time expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the stored feeds at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Create a small data directory with many hot keys, ties, nulls, duplicates and malformed payloads."""
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Location:
    return Location(spark, str(tmp_path))


@pytest.fixture
def tiny_pieces(spark: SparkSession) -> Iterator[None]:
    """Lower the hot-key threshold to a few rows so that small inputs exercise the chunking path."""
    with session_settings(spark, {MIN_CHUNK_ROWS_SETTING: "3"}):
        yield
