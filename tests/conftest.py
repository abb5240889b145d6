"""Shared fixtures: a local Spark session in UTC and the test-data folder from TEST_DATA_DIR."""

from __future__ import annotations

import os
import tempfile

import pytest

os.environ.setdefault("TZ", "UTC")


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    checkpoint = tempfile.mkdtemp(prefix="tidemark-tests-")
    session = (SparkSession.builder.master("local[4]")
               .appName("tidemark-tests")
               .config("spark.sql.shuffle.partitions", "8")
               # Results must not depend on the session zone; TIDEMARK_TEST_SESSION_TZ runs the
               # suite under another one.
               .config("spark.sql.session.timeZone", os.environ.get("TIDEMARK_TEST_SESSION_TZ", "UTC"))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.checkpoint.dir", checkpoint)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"
