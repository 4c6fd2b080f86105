"""Shared pytest fixtures for the Spark session and test data snapshots."""

import os

import pytest

from plotveil.session import build_session
from tests.support import odd_rows
from tests.support.forum import write_snapshot

_SPARK_CONFIG = {
    "spark.master": "local[*]",
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Use a large UTC offset to verify that no result depends on the session time zone.
    "spark.sql.session.timeZone": "Pacific/Chatham",
    # The remaining settings only reduce the startup overhead of thousands of small queries.
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("plotveil tests", _SPARK_CONFIG)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides the session config for the duration of one test."""
    original_settings = {}

    def override_config(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_config
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_snapshot():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_snapshot(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("odd"), **odd_rows.tables())


@pytest.fixture(scope="session")
def empty_snapshot(tmp_path_factory):
    allowlist = [{"line_no": 1, "line": "books"}]
    return write_snapshot(tmp_path_factory.mktemp("empty"), allowlist=allowlist)
