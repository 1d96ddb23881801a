"""Shared fixtures for the local Spark session and the test data directories."""

import os

import hypothesis
import pytest

from parwatch.config import GROUP_LIMIT_SETTING
from parwatch.session import get_local_session, overridden
from parwatch.sources.warehouse import Warehouse
from tests import odd_tables

# Each example runs a Spark job, so use a few examples with many rows each and disable shrinking.
hypothesis.settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    database=None,
    phases=[hypothesis.Phase.generate],
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with DST, to catch results that depend on the session time zone."""
    session = get_local_session(
        4,
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return a directory containing the smallest sample tables plus handwritten edge-case rows."""
    data_dir = tmp_path_factory.mktemp("odd")
    odd_tables.write(get_test_data_dir("sf0.001"), data_dir)
    return str(data_dir)


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.temporary(spark)


@pytest.fixture
def small_groups(spark):
    """Lower the group limit so that small inputs exercise the hot-key code paths."""
    with overridden(spark, {GROUP_LIMIT_SETTING: "12"}):
        yield


@pytest.fixture(params=["usual", "general"])
def either_way(request):
    """Run a test twice: once with the default group limit and once with ``small_groups``."""
    if request.param == "general":
        request.getfixturevalue("small_groups")
