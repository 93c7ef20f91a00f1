"""Flag senders with several masked messages within a short time window."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatsieve.functions.clock import time_bucket
from chatsieve.operators.ordered import top_n_per_key
from chatsieve.sources.files import Location
from chatsieve.sources.keyed_table import KeyedTable
from chatsieve.sources.workspace import cached
from chatsieve.streaming.live_rules import LiveWords
from chatsieve.streaming.runner import MicroBatch, StreamRunner


def strike_table(location: Location) -> KeyedTable:
    """Return the strike table, keyed by sender. A strike is a message changed by masking."""
    schema = (
        "sender STRING, flagged_seq BIGINT, flagged_at TIMESTAMP_NTZ, strikes BIGINT, "
        "earliest ARRAY<STRUCT<ts: TIMESTAMP_NTZ, seq: BIGINT>>"
    )
    return KeyedTable(location, schema, ["sender"], lookup_by=["sender"])


def get_flagged_senders(table: KeyedTable) -> DataFrame:
    """Return flagged senders with their first triggering strike and total strike count."""
    return table.read().filter(F.col("flagged_seq").isNotNull()).drop("earliest")


def start_repeat_offenders(
    messages: DataFrame,
    words: LiveWords,
    table: KeyedTable,
    run: StreamRunner,
    threshold: int = 3,
    window_duration: timedelta = timedelta(hours=24),
) -> StreamingQuery:
    """Flag each sender the first time they reach ``threshold`` strikes in ``window_duration``.

    A late strike can only move the trigger earlier, so only the strikes up to the trigger are
    kept in state. These are sparse by definition, which keeps each sender's row small.
    """

    def upsert_batch(batch: MicroBatch) -> None:
        flagged = words.for_batch(batch).flag(batch.rows)
        strikes = flagged.filter("is_masked").select("sender", "ts", "seq")
        with cached(strikes):
            existing = table.read(matching=strikes.select("sender"))
            table.merge(
                _merge_strikes(existing, strikes, threshold, window_duration),
                token=batch.token,
            )

    return run.each_batch(messages.filter(F.col("sender").isNotNull()), upsert_batch)


def _merge_strikes(
    existing: DataFrame, strikes: DataFrame, threshold: int, window_duration: timedelta
) -> DataFrame:
    # Only the first `threshold` strikes in each window-sized time bucket can affect the trigger.
    bucketed = strikes.withColumn("cell", time_bucket(F.col("ts"), window_duration))
    candidates = top_n_per_key(
        bucketed, ["sender", "cell"], [F.col("ts"), F.col("seq")], threshold
    )
    combined = (
        candidates.select("sender", F.array(F.struct("ts", "seq")).alias("earliest"))
        .unionByName(
            strikes.select("sender", F.lit(1).alias("strikes")),
            allowMissingColumns=True,
        )
        .unionByName(existing.select("sender", "earliest", "strikes"))
    )
    merged = combined.groupBy("sender").agg(
        F.sum("strikes").alias("strikes"),
        F.sort_array(F.flatten(F.collect_list("earliest"))).alias("earliest"),
    )

    earliest = F.col("earliest")
    triggers = F.filter(
        earliest,
        lambda strike, index: strike["ts"]
        - F.get(earliest, index - (threshold - 1))["ts"]
        <= window_duration,
    )
    first_trigger = F.col("first")
    return merged.withColumn("first", F.get(triggers, 0)).select(
        "sender",
        first_trigger["seq"].alias("flagged_seq"),
        first_trigger["ts"].alias("flagged_at"),
        "strikes",
        F.filter(
            earliest, lambda strike: first_trigger.isNull() | (strike <= first_trigger)
        ).alias("earliest"),
    )
