import os

import pytest

from kestrel.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="kestrel-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")
