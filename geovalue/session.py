"""SparkSession setup, and the size limits that jobs read from the session config."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

MAX_GROUP_ROWS = "spark.geovalue.maxGroupRows"
MAX_BROADCAST_ROWS = "spark.geovalue.maxBroadcastRows"

SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Spatial joins fan out, so split skewed partitions well below the default threshold.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Prefer shuffled hash join to sort-merge join when every partition of one side is this small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A valuation generates more than the default 100 classes, and streams rerun it every batch.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.session.timeZone": "UTC",
    # Streaming queries accept arbitrarily late data, so their state must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("geovalue")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def target_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to use every core.

    A cluster may still be scaling up, so its shuffle partition count is used as a lower bound.
    """
    sc = spark.sparkContext
    if sc.master.partition("[")[0] == "local":
        return sc.defaultParallelism
    return max(
        sc.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per group that a single task may hold; larger groups are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "500000"))


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum rows that a join may broadcast, or 0 if broadcast joins are disabled."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return 0
    return int(spark.conf.get(MAX_BROADCAST_ROWS, "500000"))
