"""Spark session and data fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession

from clickmill.operators.lookup import BROADCAST_BYTES_SETTING
from clickmill.operators.slices import HOT_KEY_ROWS_SETTING
from clickmill.plans.ingest import read_log
from clickmill.schema import LOG_ORDER
from clickmill.session import start_session
from clickmill.sources.scratch import CHECKPOINT_SETTING
from tests import odd_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """A session with the library's default thresholds."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": (
            "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages -XX:+UseParallelGC"
            " -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m -Xms4g"
        ),
        "spark.sql.codegen.cache.maxEntries": "3000",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.showConsoleProgress": "false",
    }
    session = start_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark) -> SparkSession:
    """A session with low size thresholds and a time zone that observes daylight saving time.

    It splits hot keys and disables broadcast joins, so small tables exercise large-scale code paths.
    """
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_SETTING, "20")
    session.conf.set(BROADCAST_BYTES_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_tables.write(odd_tables.build(), tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    tables = {name: df.head(0) for name, df in odd_tables.build().items()}
    return odd_tables.write(tables, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def odd_log(strained, odd_dir) -> DataFrame:
    """The combined click log of the edge-case tables, read with the `strained` session."""
    return read_log(strained, odd_dir)


@pytest.fixture(scope="session")
def odd_frame(odd_log) -> pd.DataFrame:
    """`odd_log` as a pandas DataFrame, sorted by `LOG_ORDER`."""
    return odd_log.toArrow().to_pandas().sort_values(list(LOG_ORDER), ignore_index=True)


@pytest.fixture(scope="module")
def ahead(request) -> Iterator[Callable[[Callable], dict[Callable, Future]]]:
    """A function that submits `fn(query)` for each `query` parameter of the module's selected tests.

    Small queries mostly wait between Spark jobs, so running them concurrently is much faster.
    """
    tests = [item for item in request.session.items if item.module is request.module]
    cases = [test.callspec.params for test in tests if hasattr(test, "callspec")]
    queries = dict.fromkeys(case["query"] for case in cases if "query" in case)
    pool = ThreadPoolExecutor(6)
    yield lambda fn: {query: pool.submit(fn, query) for query in queries}
    pool.shutdown(cancel_futures=True)
