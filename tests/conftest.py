"""Shared fixtures: one local Spark session and the folder of sample tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from farelens.session import build_session


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="farelens-test-ckpt-")
    session = build_session(
        "farelens-tests", master="local[4]", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": ckpt, "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_root) -> str:
    """The small sample scale used by the result checks."""
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    """Sample tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")
