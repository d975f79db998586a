"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from loglantern.schema import TABLE_SCHEMAS
from loglantern.session import get_session
from tests.awkward_data import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.driver.memory": "6g",
        # The suite runs thousands of tiny jobs, which are faster without the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "3",
        # Use a time zone with a DST gap in the test month to expose unintended timestamp conversions.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Force the large-table code paths by disabling broadcast joins and treating most keys as skewed."""
    monkeypatch.setattr("loglantern.plans.sizing.BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr("loglantern.operators.skew.HOT_KEY_ROWS", 2)
    monkeypatch.setattr("loglantern.operators.graph.EDGES_PER_TASK", 2)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(params=["broadcast", "salted"])
def either_size(request):
    """Run a test with both the broadcast and salted join strategies."""
    if request.param == "salted":
        request.getfixturevalue("as_if_huge")


@pytest.fixture(scope="session")
def data_root():
    """Return the root directory of the sample datasets, with one subdirectory per scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    """Return a directory with one month of realistic logs at the smallest scale factor."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small tables with nulls, duplicates, ties and boundary values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory in which every table exists but is empty."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, [])
    )
