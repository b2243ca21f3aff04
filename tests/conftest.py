"""Shared fixtures: one local Spark session per test run and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from meterloom.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "meterloom-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "8",
              "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="meterloom-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows tables")
    return path


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="meterloom-test-")
