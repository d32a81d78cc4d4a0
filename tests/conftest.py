"""Shared fixtures for Spark sessions and raw table directories."""

import inspect
import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from fleetlake.session import build_session
from tests.failures import CommitFailureInjector
from tests.made_up import write_tables
from tests.odd_tables import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "8g",
        # Jobs on small inputs finish before the optimising JIT compiler pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def unusual_spark(spark) -> SparkSession:
    """Return a session in another time zone, with ANSI mode, auto-broadcast joins and partition coalescing off."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/Santiago")
    session.conf.set("spark.sql.ansi.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1), files=3
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def failing_commit() -> Iterator[CommitFailureInjector]:
    with pytest.MonkeyPatch.context() as monkeypatch:
        yield CommitFailureInjector(monkeypatch)


@pytest.fixture(scope="module")
def side_by_side(request, tmp_path_factory) -> Iterator[dict[pytest.Function, Future]]:
    """Run a module's selected tests concurrently, since one small Spark job uses only a few cores.

    These tests may take parametrized arguments, ``tmp_path``, and module- or session-scoped fixtures.
    """

    def resolve_arg(test: pytest.Function, name: str):
        if hasattr(test, "callspec") and name in test.callspec.params:
            return test.callspec.params[name]
        return (
            tmp_path_factory.mktemp("case")
            if name == "tmp_path"
            else request.getfixturevalue(name)
        )

    tests = [test for test in request.session.items if test.module is request.module]
    calls = {
        test: {
            name: resolve_arg(test, name)
            for name in inspect.signature(test.obj).parameters
        }
        for test in tests
    }
    pool = ThreadPoolExecutor(max_workers=8)
    yield {test: pool.submit(test.obj, **kwargs) for test, kwargs in calls.items()}
    pool.shutdown(cancel_futures=True)


def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Wait for the result of a test already submitted by ``side_by_side`` instead of running it again."""
    if futures := pyfuncitem.funcargs.get("side_by_side"):
        futures[pyfuncitem].result()
        return True
    return None
