"""Shared fixtures for Spark sessions, data directories and warehouses."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.support.frames import write_tables
from tillwatch.session import ROWS_PER_TASK, build_session
from tillwatch.sources.landing import Landing
from tillwatch.storage.warehouse import State, Warehouse

# Codegen for hundreds of distinct query plans overflows the default JVM code cache.
JAVA_OPTIONS = (
    "-XX:+UseParallelGC -XX:InitialRAMPercentage=12 -XX:ReservedCodeCacheSize=1g"
)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with daylight saving time to expose unintended conversions.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.driver.extraJavaOptions": JAVA_OPTIONS,
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tight_spark(spark):
    """Return a session with the rows-per-task limit lowered to 12."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK, "12")
    return session


@pytest.fixture(scope="session")
def data_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def landing(spark, tmp_path):
    return Landing(spark, str(tmp_path / "landing"))


@pytest.fixture
def opened(monkeypatch):
    """Record each (table, partition) read from the warehouse. Clear the set to reset tracking."""
    read_partitions = set()
    original_load = State._load

    def load_spy(state, table, folders):
        read_partitions.update(
            (table.name, folder.rpartition("=")[2]) for folder in folders
        )
        return original_load(state, table, folders)

    monkeypatch.setattr(State, "_load", load_spy)
    return read_partitions


@pytest.fixture(scope="module")
def side_by_side(request):
    """Run ``job(**parameters)`` concurrently for all selected cases of a parametrized test.

    Query planning dominates small Spark jobs, so concurrency makes the suite several times faster.
    """
    futures = {}

    def get_result(node, job):
        if node not in futures:
            for case in request.session.items:
                if getattr(case, "function", None) is node.function:
                    futures[case] = pool.submit(job, **case.callspec.params)
        return futures[node].result()

    with ThreadPoolExecutor(6) as pool:
        yield get_result
        pool.shutdown(cancel_futures=True)
