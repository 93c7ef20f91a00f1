"""Helpers for stateful streaming queries that use Spark's state store."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsieve.functions.clock import to_instant

NUM_SALTS = 64


def with_event_time(
    stream: DataFrame, column_name: str, lateness: timedelta | None
) -> DataFrame:
    """Add an event-time column derived from ``ts``, with an optional watermark.

    Without ``lateness``, no late rows are dropped and state is kept indefinitely. With it, Spark
    may drop rows behind the watermark and evicts the state that only they could need.
    """
    timestamped = stream.withColumn(column_name, to_instant(F.col("ts")))
    if lateness is None:
        return timestamped
    return timestamped.withWatermark(
        column_name, f"{lateness.total_seconds():f} seconds"
    )


def deduplicate_stream(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate the stream, emitting one row per key.

    Streaming deduplication has no map-side combine, so rows are deduplicated on a salted key
    first. This keeps the duplicates of a hot key from all going to a single task.
    """
    salt = F.pmod(F.hash("seq", F.spark_partition_id()), F.lit(NUM_SALTS))
    salted = stream.withColumn("_salt", salt)
    return salted.dropDuplicates([*keys, "_salt"]).dropDuplicates(keys).drop("_salt")
