"""Sessionize the message stream into conversations between two accounts.

Spark's ``session_window`` either drops late rows or re-emits every session in each batch.
Instead, each batch is merged with the stored sessions of its account pairs and only the changes
are written, so an arbitrarily late row can extend a session or merge two.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatsieve.functions.clock import time_bucket
from chatsieve.sources.files import Location
from chatsieve.sources.keyed_table import KeyedTable
from chatsieve.sources.workspace import cached
from chatsieve.streaming.live_rules import LiveWords
from chatsieve.streaming.runner import MicroBatch, StreamRunner

_PAIR_COLUMNS = ["account_a", "account_b"]


def session_table(location: Location) -> KeyedTable:
    """Return the table with one row per session; ``account_a`` sorts first in byte order."""
    schema = (
        "account_a STRING, account_b STRING, started TIMESTAMP_NTZ, ended TIMESTAMP_NTZ, "
        "messages BIGINT, sent_by_a BIGINT, masked BIGINT"
    )
    return KeyedTable(
        location, schema, [*_PAIR_COLUMNS, "started"], lookup_by=_PAIR_COLUMNS
    )


def start_sessions(
    messages: DataFrame,
    words: LiveWords,
    table: KeyedTable,
    run: StreamRunner,
    gap: timedelta = timedelta(minutes=30),
) -> StreamingQuery:
    """Maintain the sessions in ``table``; inactivity longer than ``gap`` ends a session."""

    def merge_batch(batch: MicroBatch) -> None:
        flagged = words.for_batch(batch).flag(batch.rows)
        existing = table.read(matching=batch.rows.select(*_PAIR_COLUMNS)).withColumn(
            "is_new", F.lit(False)
        )
        incoming = _build_partial_sessions(flagged, gap).withColumn(
            "is_new", F.lit(True)
        )
        with cached(
            _assign_sessions(existing.unionByName(incoming), gap)
        ) as partial_sessions:
            table.merge(
                _get_session_changes(partial_sessions),
                F.col("ended").isNull(),
                batch.token,
            )

    paired = messages.dropna(subset=["sender", "receiver"]).withColumns(
        {
            "account_a": F.least("sender", "receiver"),
            "account_b": F.greatest("sender", "receiver"),
        }
    )
    return run.each_batch(paired, merge_batch)


def _build_partial_sessions(messages: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate messages by account pair and ``gap``-sized time bucket.

    Messages in one bucket always share a session, so a hot pair reduces to one row per bucket.
    """
    return (
        messages.groupBy(*_PAIR_COLUMNS, time_bucket(F.col("ts"), gap).alias("cell"))
        .agg(
            F.min("ts").alias("started"),
            F.max("ts").alias("ended"),
            F.count("*").alias("messages"),
            F.count_if(F.col("sender") == F.col("account_a")).alias("sent_by_a"),
            F.count_if("is_masked").alias("masked"),
        )
        .drop("cell")
    )


def _assign_sessions(partial_sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Add a ``session`` column with the start time of the session each row belongs to."""
    pair_window = Window.partitionBy(*_PAIR_COLUMNS).orderBy("started", "is_new")
    last_activity = F.max("ended").over(
        pair_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = (F.col("started") <= last_activity + gap).eqNullSafe(True)
    with_boundaries = partial_sessions.withColumn(
        "opens_at", F.when(~is_within_gap, F.col("started"))
    )
    return with_boundaries.withColumn("session", F.max("opens_at").over(pair_window))


def _get_session_changes(partial_sessions: DataFrame) -> DataFrame:
    """Return upserts for sessions with new messages and deletes for stored ones merged into them.

    Deletes are marked by a null ``ended``.
    """
    upserts = (
        partial_sessions.groupBy(*_PAIR_COLUMNS, F.col("session").alias("started"))
        .agg(
            F.max("ended").alias("ended"),
            F.max("is_new").alias("is_new"),
            *_sum_aggregates(),
        )
        .filter("is_new")
    )
    deletes = partial_sessions.filter(
        ~F.col("is_new") & (F.col("started") != F.col("session"))
    )
    return upserts.unionByName(
        deletes.select(*_PAIR_COLUMNS, "started"), allowMissingColumns=True
    )


def _sum_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("messages", "sent_by_a", "masked")]
