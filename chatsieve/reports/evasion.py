"""Detect alternate accounts that resend a blocked sender's text to the same receiver.

A delivered message is a resend (counted in ``echoes``) if it closely follows a blocked message with
the same receiver and text from another sender. Copies of one text can be a large share of all
messages, so both sides are aggregated first to avoid a message-level self-join.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.functions.clock import time_bucket
from chatsieve.functions.keys import digest
from chatsieve.operators.blocking import lookup_blocks_as_of
from chatsieve.operators.joins import skewed_join
from chatsieve.sources.workspace import drop_materialized, materialize

_BUCKET_KEYS = ["receiver", "content", "cell"]
_BURST_KEYS = [*_BUCKET_KEYS, "sender", "second"]


def block_evasion(
    messages: DataFrame,
    block_log: DataFrame,
    max_delay: timedelta = timedelta(hours=1),
    min_length: int = 20,
) -> DataFrame:
    """Count resends within ``max_delay`` for each pair of blocked sender and other sender.

    Time is split into buckets of length ``max_delay``. A message is a resend if it follows a blocked
    sender's first attempt in the same bucket, or is within ``max_delay`` of the last attempt in the
    previous bucket. A sender's copies within one second are evaluated as a single burst, unless
    one of those bounds splits the burst.
    """
    hashed = _hash_long_messages(messages, block_log, max_delay, min_length)
    attempts = materialize(
        _aggregate_blocked_attempts(hashed.filter("is_blocked"), max_delay), "attempts"
    )
    attempt_buckets = attempts.select(*_BUCKET_KEYS).distinct()
    candidates = skewed_join(
        hashed.filter(~F.col("is_blocked")),
        attempt_buckets,
        *_BUCKET_KEYS,
        how="left_semi",
    )
    second = time_bucket(F.col("ts"), timedelta(seconds=1))
    candidates = materialize(candidates.withColumn("second", second), "suspects")
    drop_materialized(hashed)

    bursts = candidates.groupBy(*_BURST_KEYS).agg(
        F.count("*").alias("echoes"),
        F.min("ts").alias("first"),
        F.max("ts").alias("last"),
    )
    pairs = skewed_join(bursts, attempts, *_BUCKET_KEYS).filter(
        F.col("sender") != F.col("blocked_sender")
    )
    all_in_window = _in_evasion_window("first", "last")
    any_in_window = _in_evasion_window("first", "first") | _in_evasion_window(
        "last", "last"
    )
    boundary_matches = (
        skewed_join(
            candidates, pairs.filter(any_in_window & ~all_in_window), *_BURST_KEYS
        )
        .filter(_in_evasion_window("ts", "ts"))
        .withColumns({"echoes": F.lit(1), "first": F.col("ts")})
    )
    return (
        pairs.filter(all_in_window)
        .unionByName(boundary_matches.select(*pairs.columns))
        .groupBy("blocked_sender", F.col("sender").alias("other_sender"))
        .agg(
            F.sum("echoes").alias("echoes"),
            F.count_distinct("receiver").alias("receivers"),
            F.min("first").alias("first_echo"),
        )
    )


def _hash_long_messages(
    messages: DataFrame, block_log: DataFrame, max_delay: timedelta, min_length: int
) -> DataFrame:
    """Return long messages with a non-null sender and receiver, replacing the text with a hash."""
    with_accounts = messages.dropna(subset=["sender", "receiver"])
    hashed = with_accounts.filter(F.length("text") >= min_length).select(
        "sender",
        "receiver",
        "ts",
        digest("text").alias("content"),
        time_bucket(F.col("ts"), max_delay).alias("cell"),
    )
    is_blocked = F.col("block_reason").isNotNull().alias("is_blocked")
    with_block_status = lookup_blocks_as_of(hashed, block_log).select(
        *hashed.columns, is_blocked
    )
    return materialize(with_block_status, "sent")


def _aggregate_blocked_attempts(blocked: DataFrame, max_delay: timedelta) -> DataFrame:
    """Compute resend bounds (``ts <= up_to`` or ``ts > after``) per bucket and blocked sender."""
    is_same_bucket = F.col("ahead") == 0
    return (
        blocked.withColumn("ahead", F.explode(F.lit([0, 1])))
        .withColumn("cell", F.col("cell") + F.col("ahead"))
        .groupBy(*_BUCKET_KEYS, F.col("sender").alias("blocked_sender"))
        .agg(
            F.max(F.when(~is_same_bucket, F.col("ts") + max_delay)).alias("up_to"),
            F.min(F.when(is_same_bucket, F.col("ts"))).alias("after"),
        )
    )


def _in_evasion_window(start_column: str, end_column: str) -> Column:
    """Return whether the time range ends by ``up_to`` or starts later than ``after``; never null."""
    return (
        (F.col(end_column) <= F.col("up_to")) | (F.col(start_column) > F.col("after"))
    ).eqNullSafe(True)
