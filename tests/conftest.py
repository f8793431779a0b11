"""Shared fixtures."""

import os
from pathlib import Path

import pytest

from linkloom.plans.scratch import release_scratch
from linkloom.plans.sizing import (
    BLOCK_DOCUMENTS,
    HOT_KEY_ROWS,
    PAIR_TILE_ROWS,
    overridden,
)
from linkloom.session import build_session
from tests.odd_tables import write_edge_case_tables

# Lower the thresholds so a few dozen rows trigger the salting, tiling and folding of large inputs.
FORCE_SKEW_CONF = {
    HOT_KEY_ROWS.key: 8,
    PAIR_TILE_ROWS.key: 4,
    BLOCK_DOCUMENTS.key: 30,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A half-hour offset with daylight saving exposes any dependence on the time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages -Xms4g",
        "spark.buffer.pageSize": "2m",
    }
    session = build_session("linkloom-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    release_scratch()
    session.stop()


@pytest.fixture
def crowded(spark):
    with overridden(spark, FORCE_SKEW_CONF):
        yield


@pytest.fixture(params=[{}, FORCE_SKEW_CONF], ids=["roomy", "crowded"])
def any_skew(spark, request):
    with overridden(spark, request.param):
        yield


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(spark, tiny_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("tables")
    write_edge_case_tables(spark, tiny_dir, output_dir)
    return str(output_dir)


@pytest.fixture
def executed_plans(spark):
    """Return a function that collects the test's physical plans, including intermediate steps."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return -1 if executions.isEmpty() else executions.last().executionId()

    def get_plans() -> str:
        executions = map(
            status_store.execution, range(first_id, get_last_execution_id() + 1)
        )
        return "".join(
            run.get().physicalPlanDescription() for run in executions if run.isDefined()
        )

    first_id = get_last_execution_id() + 1
    return get_plans


@pytest.fixture(scope="session")
def make_edges(spark):
    return lambda pairs: spark.createDataFrame(
        list(pairs), "src long, dst long"
    ).coalesce(2)


@pytest.fixture(scope="session")
def make_files(spark):
    return lambda files: spark.createDataFrame(
        files, "id long, words array<string>"
    ).coalesce(2)
