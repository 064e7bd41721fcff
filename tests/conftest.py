import os
import tempfile

import pytest

from logwarden.session import build_session

TABLES = ("log_messages", "landed_messages", "alerts_bruteforce", "alerts_portscan", "alerts_sqli")


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, named by TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def scale(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="logwarden-tests-")
    session = build_session(app="logwarden-tests", master="local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return scale("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return scale("odd")
