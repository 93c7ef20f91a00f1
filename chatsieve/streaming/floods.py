"""Alert on senders who message many distinct receivers within a short time window."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatsieve.functions.clock import to_utc_ntz
from chatsieve.sources.files import Location
from chatsieve.sources.keyed_table import KeyedTable
from chatsieve.streaming.runner import StreamRunner
from chatsieve.streaming.state import deduplicate_stream, with_event_time


def alert_table(location: Location) -> KeyedTable:
    """Return the flood alert table, keyed by sender and window start."""
    schema = (
        "sender STRING, window_start TIMESTAMP_NTZ, receivers BIGINT, messages BIGINT"
    )
    return KeyedTable(location, schema, ["sender", "window_start"])


def start_flood_alerts(
    messages: DataFrame,
    alerts: KeyedTable,
    run: StreamRunner,
    min_receivers: int = 10,
    window_duration: str = "10 minutes",
    slide_duration: str = "5 minutes",
    lateness: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that upserts flood alerts with exact counts per sliding window.

    Distinct receivers are counted by deduplicating rather than by collecting a set, so no state
    row grows with the size of a flood.
    """
    windowed = (
        with_event_time(messages, "sent", lateness)
        .filter(F.col("sender").isNotNull())
        .select(
            "seq",
            "sender",
            "receiver",
            F.window("sent", window_duration, slide_duration),
        )
    )
    distinct_receivers = deduplicate_stream(
        windowed.filter(F.col("receiver").isNotNull()), ["sender", "window", "receiver"]
    )
    floods = (
        distinct_receivers.withColumn("is_sighting", F.lit(True))
        .unionByName(windowed.withColumn("is_sighting", F.lit(False)))
        .groupBy("sender", "window")
        .agg(
            F.count_if("is_sighting").alias("receivers"),
            F.count_if(~F.col("is_sighting")).alias("messages"),
        )
        .filter(F.col("receivers") >= min_receivers)
        .withColumn("window_start", to_utc_ntz(F.col("window.start")))
    )
    return run.upsert(floods, alerts)
