import os
import tempfile

import pytest

from placeframe.session import build_session, use_checkpoint_dir_if_unset


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=4, driver_memory="4g")
    use_checkpoint_dir_if_unset(s, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_dir):
    return os.path.join(data_dir, "sf0.001")
