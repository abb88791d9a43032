import os

import pytest

from spendmill import build_session
from tests.odd_tables import write_empty_tables, write_edge_case_tables
from tests.support import LARGE_DATA_SETTINGS, NON_UTC_SETTINGS, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    local_settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    # Allow one retry per task, since tasks are also retried on a cluster.
    session = build_session("local[*,2]", local_settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, small_dir) -> str:
    return write_edge_case_tables(small_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, small_dir) -> str:
    return write_empty_tables(small_dir, tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["odd_dir", "medium_dir", "large_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def far_from_utc(spark):
    with settings(spark, NON_UTC_SETTINGS):
        yield
