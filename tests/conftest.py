"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from loglantern.session import build_session, session_settings
from loglantern.sinks.files import FileStore
from loglantern.sources.tables import SCHEMAS
from loglantern.streaming.control import StreamRunner
from tests import awkward
from tests.building import LARGE_DATA_SETTINGS, FakeTopic, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a deliberately non-UTC session whose time zone has a DST change in the test data's week."""
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-Xms2g -XX:+UseParallelGC",
            "spark.buffer.pageSize": "2m",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def as_if_huge(spark):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["small", "huge"])
def any_size(request):
    """Run a test with the query plans for small data and again with those for large, skewed data."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
    )


@pytest.fixture
def topic(tmp_path):
    return FakeTopic(tmp_path / "topic")


@pytest.fixture
def store(spark, tmp_path):
    return FileStore(spark, str(tmp_path / "tables"))


@pytest.fixture
def streams(tmp_path):
    return StreamRunner(str(tmp_path / "checkpoints"), catch_up=True)
