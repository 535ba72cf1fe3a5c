"""Shared Spark session and configuration fixtures."""

from __future__ import annotations

import pytest

from claimstrata.model.catalog import Warehouse
from claimstrata.session import build_session
from tests.support import large_data_paths

# The JVM's optimising JIT compiler is not worth its overhead for thousands of tiny jobs.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_JIT_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark):
    with large_data_paths(spark):
        yield
