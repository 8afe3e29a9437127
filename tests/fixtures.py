"""Session-wide fixtures: one local Spark session, scratch storage and the test-table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from wattlake.session import local_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="wattlake-test-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch_dir):
    session = local_session(
        "wattlake-tests",
        cores=4,
        shuffle_partitions=8,
        extra={
            "spark.wattlake.lake.root": os.path.join(scratch_dir, "lake"),
            "spark.sql.warehouse.dir": os.path.join(scratch_dir, "warehouse"),
            "spark.checkpoint.dir": os.path.join(scratch_dir, "checkpoints"),
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


