"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from ballotbox.session import build_session


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="ballotbox-tests-")
    session = build_session(
        "local[4]",
        app_name="ballotbox-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": checkpoint},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root
