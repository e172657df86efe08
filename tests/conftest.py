"""Shared fixtures: one local Spark session and the test data folder.

The folder holding sf0.001, sf0.01 and sf0.1 comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from tutorgrid.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    extra = {}
    scratch = tempfile.mkdtemp(prefix="tutorgrid-tests-")
    extra["spark.checkpoint.dir"] = os.path.join(scratch, "checkpoints")
    session = build_session(master="local[4]", shuffle_partitions=4, extra=extra)
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.conf.set("spark.checkpoint.dir", extra["spark.checkpoint.dir"])
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
