import os

import pytest

from starmart.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("spark"))
    session = build_session("local[4]", shuffle_partitions=8, extra={"spark.checkpoint.dir": folder})
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return data_root()
