import os

import pytest

from cardsentry.session import build_session, work_dir


@pytest.fixture(scope="session")
def spark():
    # spark.checkpoint.dir is taken from the session's settings; work_dir
    # creates a temporary one only when it is unset.
    session = build_session("local[4]", shuffle_partitions=4)
    work_dir(session)
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)
