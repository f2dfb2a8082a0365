"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.samples import StreamInputDir, make_edge_case_tables, write_tables
from wordtide.operators.skew import BROADCAST_SETTING
from wordtide.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.driver.memory": "2g",
        # Thousands of tiny queries run faster without the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
        "spark.sql.shuffle.partitions": "2",
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("wordtide-tests", "local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of edge-case tables.

    Each table is split into three files with overlapping timestamps and offsets.
    """
    return str(
        write_tables(
            tmp_path_factory.mktemp("awkward"), make_edge_case_tables(), files=3
        )
    )


@pytest.fixture
def inbox(tmp_path: Path) -> StreamInputDir:
    """Return an empty directory for line-delimited streaming input."""
    return StreamInputDir(tmp_path / "inbox")


@pytest.fixture
def folder(tmp_path: Path) -> str:
    """Return the path of a job directory that does not exist yet."""
    return str(tmp_path / "job")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides session settings for the duration of one test."""
    original_conf: dict[str, str | None] = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def no_broadcast(configure: Callable[[str, object], None]) -> None:
    """Treat every table as too large to broadcast."""
    configure(BROADCAST_SETTING, -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
