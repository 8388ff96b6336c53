"""Shared fixtures: one local Spark session and the test data folders.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding the test data sets", returncode=2)
    return root


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="shipflow-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("shipflow-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="shipflow-scratch-")


def data_set(name: str) -> str:
    path = f"{data_root()}/{name}"
    if not os.path.isdir(path):
        pytest.skip(f"data set {name} is not in TEST_DATA_DIR")
    return path


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_set("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    """The small data set with NULLs, repeated rows and repeated keys."""
    return data_set("odd")
