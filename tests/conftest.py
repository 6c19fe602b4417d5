import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from cadenza.session import local_session

    session = local_session(cores=8, shuffle_partitions=8, app="cadenza-tests",
                            checkpoint_dir=tempfile.mkdtemp(prefix="cadenza-tests-"))
    yield session
    session.stop()
