"""Helpers to inspect Spark physical plans and execution metrics."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import redirect_stdout
from dataclasses import dataclass
from io import StringIO

from pyspark.sql import DataFrame, SparkSession


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan, including adaptive execution changes if an action has run on `df`."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def assert_scalable(plans: Iterable[str], *also_forbidden: str) -> None:
    """Assert that no plan has a Cartesian product, nested loop join or row-at-a-time Python UDF."""
    forbidden = (
        "CartesianProduct",
        "NestedLoopJoin",
        "BatchEvalPython",
        *also_forbidden,
    )
    assert not [node for plan in plans for node in forbidden if node in plan]


def count_scanned_rows(df: DataFrame) -> int:
    """Execute a shuffle-free plan and return the number of rows scanned after data skipping."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@dataclass
class IOMetrics:
    """Shuffle and output totals across the stages of a job group."""

    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    written_rows: int = 0


def _iter_stage_metrics(
    spark: SparkSession, job_group: str
) -> Iterator[tuple[int, int, int]]:
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    # Spark evicts skipped stages from the status store first, so some may have no stage info.
    for stage_id in filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    ):
        stage = context.statusStore().lastStageAttempt(stage_id)
        yield stage.shuffleWriteRecords(), stage.shuffleWriteBytes(), stage.outputRecords()


def measure_io(spark: SparkSession, job: Callable[[], object]) -> IOMetrics:
    """Run `job` and sum the I/O metrics of all stages it triggered."""
    job_group = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        job()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return IOMetrics(*map(sum, zip(*_iter_stage_metrics(spark, job_group))))
