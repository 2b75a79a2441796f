"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from tests import odd_rows
from tests.support import start_session, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(odd_rows.TABLES, [])
    )


@pytest.fixture
def settings(spark):
    """Yield a function that overrides a Spark config value for the duration of one test."""
    originals = {}

    def set_conf(key, value):
        originals.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in originals.items():
        spark.conf.set(key, value)
