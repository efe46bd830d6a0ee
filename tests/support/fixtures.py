"""Shared fixtures for the Spark session and test data."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager, suppress

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from geovalue.session import MAX_GROUP_ROWS, build_session, session_setting
from geovalue.sources.warehouse import Warehouse
from tests.support import odd_tables
from tests.support.plans import executed_plan

_SMALL_DATA_SPARK_CONF = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.default.parallelism": "2",
    "spark.sql.maxMetadataStringLength": "2000",
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.showConsoleProgress": "false",
}


@contextmanager
def session_settings(
    session: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(session_setting(session, key, str(value)))
        yield


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    dir_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = SparkSession.getActiveSession() or build_session(
        "local[4]", _SMALL_DATA_SPARK_CONF | dir_conf
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the smallest provided dataset."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small synthetic dataset with every edge case the jobs must handle."""
    return odd_tables.write_tables(tmp_path_factory.mktemp("odd"), odd_tables.TABLES)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def cluster_limits(spark: SparkSession) -> Iterator[None]:
    """Force large-data code paths by disabling broadcast joins and lowering the group size limit."""
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1, MAX_GROUP_ROWS: 40}
    ):
        yield


@pytest.fixture
def written_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plan of every table written during the test, including intermediates."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


class SimulatedFailure(Exception):
    """Injected to simulate a job failing mid-run."""


def run_with_failure_after_each_write(job: Callable[[], object], root: str) -> int:
    """Retry a job to completion, failing it after each new write under `root`. Return the failure count."""
    original_write = DataFrameWriter.parquet
    failed_steps = set()

    def write_and_fail(writer: DataFrameWriter, path: str, **options) -> None:
        original_write(writer, path, **options)
        step = re.sub(r"version-[0-9]+|-[0-9a-f]{32}$", "", path)
        if path.startswith(root) and step not in failed_steps:
            failed_steps.add(step)
            raise SimulatedFailure

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_and_fail)
        while True:
            with suppress(SimulatedFailure):
                job()
                return len(failed_steps)
