"""Shared fixtures for the Spark session, its configuration and the sample archives."""

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_archive import write_edge_case_archive
from tickloom.operators.series import SEGMENT_ROWS_SETTING
from tickloom.session import build_session, overridden

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session whose unusual time zone and small Arrow batches must not affect results."""
    spark_conf = {
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "257",
    }
    session = build_session("tickloom-tests", "local[4]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def archive() -> str:
    """Return the path to the medium sample archive."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_archive(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small archive with nulls, duplicates, ties and malformed records in every table."""
    return write_edge_case_archive(tmp_path_factory.mktemp("odd-archive"))


@pytest.fixture(params=["archive", "odd_archive"])
def any_archive(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample and edge-case archives."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides Spark config values for the duration of one test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(overridden(spark, key, value))


@pytest.fixture
def short_segments(setting: Callable[[str, str], None]) -> None:
    """Lower the segment size so that series longer than about 100 rows are split."""
    setting(SEGMENT_ROWS_SETTING, "100")


@pytest.fixture(params=["whole", "cut"])
def any_segments(request: pytest.FixtureRequest) -> None:
    """Parametrize a test over unsegmented series and series split into short segments."""
    if request.param == "cut":
        request.getfixturevalue("short_segments")
