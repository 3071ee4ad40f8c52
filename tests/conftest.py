"""Shared fixtures: one local Spark session per test run and the test-table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from roadledger.session import build_session


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="roadledger-tests-")
    session = build_session(
        "local[4]",
        shuffle_partitions=8,
        spark_checkpoint_dir=os.path.join(scratch, "checkpoints"),
        spark_driver_memory="6g",
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "rdd-checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return data_dir("odd")
