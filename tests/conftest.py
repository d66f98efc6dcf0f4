"""Shared fixtures: one local Spark session and the test table folders.

The folder holding the sf0.001, sf0.01, sf0.1 and odd table sets comes from
the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[8]")
               .appName("matchday-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "8g"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def tables():
    """Map of table-set name to folder: small, medium and the odd-rows copy."""
    root = data_root().rstrip("/")
    return {"sf0.001": f"{root}/sf0.001", "sf0.01": f"{root}/sf0.01", "odd": f"{root}/odd"}


@pytest.fixture()
def workdir():
    """A fresh scratch folder for one test."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
