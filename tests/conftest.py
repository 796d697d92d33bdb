import os

import pytest

from cadence.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(app_name="cadence-tests", cores=8, shuffle_partitions=8)
    yield session


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
