from __future__ import annotations

import os
import tempfile

import pytest

from reviewhouse.session import WAREHOUSE_CONF, create_session


def data_root() -> str:
    """Folder holding the sample folders sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


def sample(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="reviewhouse-tests-")
    session = create_session(
        app_name="reviewhouse-tests",
        master="local[*]",
        shuffle_partitions=8,
        extra={WAREHOUSE_CONF: os.path.join(scratch, "warehouse")},
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="reviewhouse-case-")
