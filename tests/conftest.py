"""Fixtures for Spark sessions, test data, and settings that exercise large-data code paths."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from hearthwalk.operators.joins import BROADCAST_LIMIT
from hearthwalk.session import get_or_create_session
from tests.odd_tables import write_edge_case_tables
from tests.side_by_side import (
    pytest_collection_modifyitems,
    pytest_pyfunc_call,
    start_independent_tests,
)

__all__ = [
    "pytest_collection_modifyitems",
    "pytest_pyfunc_call",
    "start_independent_tests",
]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "8g",
        # Tests run thousands of tiny jobs, which are faster with only the C1 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.maxMetadataStringLength": "1000",
        # Use an unusual time zone, since results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = get_or_create_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def large(spark: SparkSession) -> SparkSession:
    """Return a session with shuffle partition coalescing and size-based broadcasts disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(BROADCAST_LIMIT, 0)
    return session


@pytest.fixture(scope="session")
def engines(spark: SparkSession, large: SparkSession) -> dict[str, SparkSession]:
    """Return both sessions, keyed by join strategy."""
    return {"broadcast": spark, "shuffled": large}


def sample_folder(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        raise LookupError(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_folder() -> str:
    """Return the path to the 500-session sample dataset."""
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_folder() -> str:
    """Return the path to the 5,000-session sample, large enough to test estimates and models."""
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write tables with nulls, duplicates, unusual ids and skew, and return their folder."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=1)


@pytest.fixture(scope="session")
def folders(small_folder: str, medium_folder: str, odd_folder: str) -> dict[str, str]:
    """Return all three dataset folders, keyed by name."""
    return {"small": small_folder, "medium": medium_folder, "odd": odd_folder}


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides session settings, and restore them after the test."""
    original_conf: dict[str, str | None] = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
