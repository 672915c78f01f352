"""Shared fixtures: one local Spark session and the stored test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from pitlane.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("pitlane-tests", master="local[4]", shuffle_partitions=4,
                            extra_conf={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pitlane-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    """Each data test runs on a regular scale and on the copy with odd rows."""
    return os.path.join(data_root, request.param)


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
