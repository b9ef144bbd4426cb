"""Shared fixtures: a local session and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from alertlens.session import build_session
    session = build_session("local[4]", conf={"spark.sql.shuffle.partitions": "8"})
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()
