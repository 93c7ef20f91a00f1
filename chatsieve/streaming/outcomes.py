"""Hourly counts of moderation outcomes for a live dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatsieve.operators.codec import classify_records, value_size_bytes
from chatsieve.sources.files import Location
from chatsieve.sources.keyed_table import KeyedTable
from chatsieve.streaming.live_rules import LiveRules
from chatsieve.streaming.runner import MicroBatch, StreamRunner

_KEY_COLUMNS = ["hour_start", "outcome"]


def outcome_table(location: Location) -> KeyedTable:
    """Return the table of outcome counts, keyed by hour and outcome."""
    schema = (
        "hour_start TIMESTAMP_NTZ, outcome STRING, records BIGINT, value_bytes BIGINT"
    )
    return KeyedTable(location, schema, _KEY_COLUMNS)


def start_hourly_outcomes(
    records: DataFrame, rules: LiveRules, table: KeyedTable, run: StreamRunner
) -> StreamingQuery:
    """Add each micro-batch to the hourly event-time totals exactly once.

    The table is the only state, so records are counted however late they arrive.
    """

    def upsert_batch(batch: MicroBatch) -> None:
        moderated = rules.for_batch(batch).judge(batch.rows)
        increments = moderated.select(
            *_KEY_COLUMNS, F.lit(1).alias("records"), "value_bytes"
        )
        existing_totals = table.read(matching=batch.rows.select("hour_start"))
        totals = (
            increments.unionByName(existing_totals)
            .groupBy(*_KEY_COLUMNS)
            .agg(
                F.sum("records").alias("records"),
                F.sum("value_bytes").alias("value_bytes"),
            )
        )
        table.merge(totals, token=batch.token)

    classified = classify_records(records).select(
        F.window("ts", "1 hour")["start"].alias("hour_start"),
        value_size_bytes().alias("value_bytes"),
        "status",
        "sender",
        "receiver",
        "text",
    )
    return run.each_batch(classified, upsert_batch)
