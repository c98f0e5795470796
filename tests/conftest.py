"""Shared fixtures for Spark sessions and test tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rentlens import cli
from rentlens.session import build_session
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import write_tables

MAX_CONCURRENT_CASES = 6


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "rentlens-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.default.parallelism": "4",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Fail on accidental Cartesian products.
            "spark.sql.crossJoin.enabled": "false",
            # Use a non-UTC zone to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Chicago",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large(spark):
    """Return a session that mimics large inputs: no auto-broadcast or partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), EDGE_CASE_TABLES)


@pytest.fixture
def rentlens(spark, monkeypatch):
    """Return a function that runs a CLI command in the test Spark session."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda command: cli.main(command.split())


@pytest.fixture(scope="session")
def started_cases(spark):
    pool = ThreadPoolExecutor(MAX_CONCURRENT_CASES)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def concurrently(request, started_cases):
    """Run a check concurrently for all cases of a parametrized test and await the current case.

    Small Spark jobs spend most of their time waiting, so running them serially leaves cores idle.
    """
    pool, futures = started_cases

    def run(check):
        if request.node not in futures:
            for case in request.session.items:
                if case.function is request.function:
                    futures[case] = pool.submit(check, **case.callspec.params)
        futures[request.node].result()

    return run
