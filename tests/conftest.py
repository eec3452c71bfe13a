"""Shared fixtures, including a single local Spark session for all tests."""

import pytest
from pyspark import cloudpickle

import tests
from feedbrief.session import build_session
from tests.odd_rows import EDGE_CASE_TABLES
from tests.support import get_data_dir, write_dataset

cloudpickle.register_pickle_by_value(tests)


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # On tiny inputs, the optimizing JIT compiler and streaming checkpoint checksums only add overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Use a DST zone that is neither UTC nor Seoul to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("feedbrief-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def set_conf(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_tasks(set_conf):
    """Disable partition coalescing and automatic broadcast joins so tiny inputs are executed like large ones."""
    set_conf(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def sample():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("odd"), **EDGE_CASE_TABLES)


@pytest.fixture(params=["sample", "odd"])
def tables(request):
    """Return a folder of input tables, parametrized over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)
