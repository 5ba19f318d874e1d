"""Shared Spark session and dataset fixtures."""

import os
import pathlib

import pytest

from tests.stores import make_edge_case_tables, write_store
from tillroll.session import start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # ``rows_scanned`` looks up every stage, and Spark evicts skipped stages first, even recent ones.
        "spark.ui.retainedStages": "100000",
        "spark.log.level": "ERROR",
    }
    session = start_session("local[*]", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark):
    """Return a session that plans small data as if it were large.

    Automatic broadcast joins and partition coalescing are disabled, and the session time zone has
    a DST gap at midnight.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "America/Havana")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return pathlib.Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_store(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_store(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def setting(request):
    """Return a session and dataset path for sample, edge-case (using ``strained``) or empty data."""
    session_fixture = "strained" if request.param == "awkward" else "spark"
    return request.getfixturevalue(session_fixture), request.getfixturevalue(
        request.param
    )


@pytest.fixture
def store_of(tmp_path_factory):
    """Return a factory that writes a dataset with the given rows, leaving other tables empty."""
    return lambda **tables: write_store(tmp_path_factory.mktemp("store"), **tables)
