"""Shared Spark session and data directory fixtures."""

import pytest

from tests.awkward import EdgeCaseTableGenerator, write_tables
from tests.support import (
    SPLIT_SMALL_GROUPS_CONF,
    data_folder,
    local_session,
    session_with_conf,
)
from tidyreel.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    return local_session()


@pytest.fixture(scope="session")
def splitting(spark):
    """Return a session that treats even tiny groups as skewed and splits them across partitions."""
    return session_with_conf(spark, SPLIT_SMALL_GROUPS_CONF)


@pytest.fixture(scope="session")
def awkward_rows():
    return EdgeCaseTableGenerator(0).tables()


@pytest.fixture(scope="session")
def awkward(spark, awkward_rows, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward_rows)


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def sample():
    return data_folder("sf0.01")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
