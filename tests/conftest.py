"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from tests.awkward import make_edge_case_tables
from tests.support import session_setting, write_tables
from viewguard.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """SparkSession whose time zone has a half-hour offset and a DST change in the 3-day dataset."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of sample tables with about 40,000 views and 1,000 documents."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Directory of small edge-case tables with ties, boundary values and malformed input."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Directory containing an empty version of every table."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to exercise the plans used for large tables."""
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield
