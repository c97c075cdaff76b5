import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from shoplens.session import build_session

    scratch = tempfile.mkdtemp(prefix="shoplens-tests-")
    session = build_session(
        "local[4]",
        shuffle_partitions=8,
        extra={"spark.checkpoint.dir": f"{scratch}/checkpoints", "spark.local.dir": f"{scratch}/local"},
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")
