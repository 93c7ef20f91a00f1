"""SparkSession factory and the default Spark configuration for the jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

STATE_STORE_CONFIG = {
    # Streams accept arbitrarily late rows, so their state must not be limited by heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Otherwise each stateful operator preallocates megabytes of disk per partition, even if empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # One sender or pair can account for a third of the traffic, so split skewed join partitions
    # even when that introduces an extra shuffle downstream.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Beyond 2000 partitions Spark reports average shuffle block sizes, which would hide that skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Use a shuffled hash join when every rule partition fits in memory, to avoid sorting messages.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Reduce the overhead of rebuilding the same plans in each micro-batch and graph iteration.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **STATE_STORE_CONFIG,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "chatsieve",
    master: str | None = None,
    overrides: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session; ``master`` and resources are normally set by ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SPARK_CONFIG, **(overrides or {})}
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()
