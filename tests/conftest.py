"""Shared fixtures for the Spark session, test table sets and named query results."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import Row

from rookery.queries.catalog import QUERIES
from rookery.session import create_spark_session
from rookery.sources.tables import SCHEMAS
from tests.builders import write_rows
from tests.odd_tables import EdgeCaseTables

# Query plans would dominate the event log, and no test reads them from it.
UNLOGGED_EVENTS = (
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(UNLOGGED_EVENTS),
    }
    session = create_spark_session("rookery-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def set_conf(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> Path:
    return EdgeCaseTables(seed=1).write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> Path:
    tables_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_rows(tables_dir / f"{name}.parquet", name, [])
    return tables_dir


@pytest.fixture(scope="session")
def table_sets(data_dir, odd_tables, empty_tables) -> dict[str, Path]:
    sample_dirs = {"sample": data_dir / "sf0.01", "large": data_dir / "sf0.1"}
    return {**sample_dirs, "odd": odd_tables, "empty": empty_tables}


@pytest.fixture
def tables(table_sets, table_set) -> Path:
    """Return the folder for the test's `table_set` parameter."""
    return table_sets[table_set]


@pytest.fixture(scope="module")
def running_queries(request, spark, table_sets):
    """Run the queries for a module's selected tests concurrently, since one leaves most cores idle."""

    def run_query(query, table_set):
        return QUERIES[query](spark, str(table_sets[table_set])).toArrow()

    tests = [item for item in request.session.items if item.module is request.module]
    cases = [test.callspec.params for test in tests if "result" in test.fixturenames]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["query"], case["table_set"]): pool.submit(run_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running_queries, query, table_set) -> pa.Table:
    """Return the output of the test's `query` on its `table_set` as an Arrow table."""
    return running_queries[query, table_set].result()


@pytest.fixture
def found(result) -> list[Row]:
    """Return `result` as a list of Spark rows."""
    return [Row(**values) for values in result.to_pylist()]
