"""Shared fixtures for the Spark session and test data directories."""

import functools
import os

import pytest

from barwright.config import Settings
from barwright.session import build_session, overridden
from barwright.sources import layer
from tests import odd_market


def sample_tables(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a fractional-hour UTC offset to catch results that depend on the time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configured(spark):
    """Return a context manager that temporarily overrides the session config."""
    return functools.partial(overridden, spark)


@pytest.fixture(scope="session")
def small_dir():
    return sample_tables("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_tables("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return sample_tables("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_market.write_tables(tmp_path_factory.mktemp("odd"), odd_market.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_market.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def settings(tmp_path, odd_dir):
    return Settings.under(str(tmp_path), odd_dir)


@pytest.fixture
def large_cells(monkeypatch):
    """Force merges to use the large-partition code path for every partition."""
    monkeypatch.setattr(layer, "MOVED_CELL_BYTES", 0)
