import os
import tempfile

import pytest

from changelake.session import build_session
from comparison import duck_for


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def folder() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_folder() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="changelake-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get(
            "spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck(folder):
    return duck_for(folder)
