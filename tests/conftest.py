import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import awkward_tables
from tests.support import write_sources

# These settings only reduce per-query overhead, as the suite runs thousands of tiny queries.
FAST_STARTUP_CONF = {
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.retainedExecutions": "20",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.buffer.pageSize": "256k",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A SparkSession whose time zone has a DST transition within the test data, which must not affect results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.ui.enabled", "false")
        .config(map=FAST_STARTUP_CONF)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def typical_source(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_source(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def awkward_source(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("awkward"), **awkward_tables())


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory):
    """A source with populated reference tables but no events, assignments or visitors."""
    reference_tables = ("experiments", "test_windows", "dashboard_filters")
    return write_sources(
        tmp_path_factory.mktemp("empty"),
        **{name: awkward_tables()[name] for name in reference_tables}
    )
