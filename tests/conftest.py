"""Shared fixtures for the Spark session and test data directories."""

import logging
import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from quayside.lake import Lake
from quayside.session import TASK_ROWS_CONF, build_session, overriding
from tests.awkward import write_edge_case_tables
from tests.samples import write_tables

# "as_if_huge" forces small inputs through the code paths meant for billions of rows.
SCALE_CONFIGS = {
    "ordinary": {},
    "as_if_huge": {TASK_ROWS_CONF: "20", "spark.sql.autoBroadcastJoinThreshold": "-1"},
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    scratch_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.hadoop.fs.viewfs.mounttable.store.link./data": scratch_dir.parent.as_uri(),
        "spark.log.level": "ERROR",
        "spark.buffer.pageSize": "1m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Dderby.system.home={scratch_dir}",
    }
    return build_session("quayside tests", settings)


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, medium_dir, tmp_path_factory) -> str:
    """Build a copy of the medium dataset with hot keys and edge cases for every rule."""
    return write_edge_case_tables(medium_dir, tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def tables(spark, tmp_path_factory):
    """Return a factory that writes lists of rows, keyed by table name, to a new data directory."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), rows_by_table
    )


@pytest.fixture
def lake(tmp_path_factory) -> Lake:
    return Lake(str(tmp_path_factory.mktemp("lake")))


@pytest.fixture
def remote_path(tmp_path) -> str:
    """Return a URI for ``tmp_path`` that only Hadoop can open, simulating an object store."""
    return f"viewfs://store/data/{tmp_path.name}"


@pytest.fixture
def logged(caplog) -> pytest.LogCaptureFixture:
    """Capture job logs at INFO level and above."""
    caplog.set_level(logging.INFO, "quayside")
    return caplog


@pytest.fixture
def as_if_huge(spark) -> Iterator[None]:
    with overriding(spark, SCALE_CONFIGS["as_if_huge"]):
        yield


@pytest.fixture(params=SCALE_CONFIGS)
def any_size(request, spark) -> Iterator[None]:
    """Run a test on both the default code path and the one for large groups."""
    with overriding(spark, SCALE_CONFIGS[request.param]):
        yield
