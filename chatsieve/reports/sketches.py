"""Approximate reports using bounded-size sketches where exact aggregation is too expensive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatsieve.functions.clock import day_of, micros_between, week_start
from chatsieve.functions.text import decode_utf8
from chatsieve.operators.blocking import (
    build_block_history,
    is_block,
    lookup_blocks_as_of,
)
from chatsieve.operators.dictionary import Dictionary

DAILY_SKETCH_SCHEMA = (
    "sent_on DATE, messages BIGINT, senders BINARY, blocked_senders BINARY"
)

# 2^14 HyperLogLog registers: at most 16 KB per sketch and a standard error of 0.8%.
HLL_PRECISION = 14
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def daily_sender_sketches(messages: DataFrame, block_log: DataFrame) -> DataFrame:
    """Build mergeable daily HyperLogLog sketches of active and blocked senders."""
    blocked_sender = F.when(F.col("block_reason").isNotNull(), F.col("sender"))
    return (
        lookup_blocks_as_of(messages, block_log)
        .groupBy(day_of(F.col("ts")).alias("sent_on"))
        .agg(
            F.count("*").alias("messages"),
            _account_sketch(F.col("sender")).alias("senders"),
            _account_sketch(blocked_sender).alias("blocked_senders"),
        )
    )


def daily_reach(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate daily and rolling distinct sender counts; a day may have multiple sketches."""
    is_same_day = F.col("age") == 0

    def estimate_distinct(sketch: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketch, True))

    sketch_cols = ("senders", "blocked_senders")
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy(F.date_add("sent_on", "age").alias("sent_on"))
        .agg(
            F.sum(F.when(is_same_day, F.col("messages"))).alias("messages"),
            *(
                estimate_distinct(F.when(is_same_day, F.col(name))).alias(name)
                for name in sketch_cols
            ),
            *(
                estimate_distinct(F.col(name)).alias(f"{name}_{window_days}d")
                for name in sketch_cols
            ),
        )
        .filter(F.col("messages").isNotNull())
    )


def word_spread(messages: DataFrame, word_log: DataFrame) -> DataFrame:
    """Estimate distinct sender and receiver counts for each forbidden word."""
    return (
        Dictionary.current(word_log)
        .occurrences(messages)
        .groupBy("word")
        .agg(
            F.count("*").alias("messages"),
            F.hll_sketch_estimate(_account_sketch(F.col("sender"))).alias("senders"),
            F.hll_sketch_estimate(_account_sketch(F.col("receiver"))).alias(
                "receivers"
            ),
        )
    )


def block_durations(block_log: DataFrame) -> DataFrame:
    """Estimate duration quantiles of lifted blocks, grouped by start week."""
    duration_seconds = (
        micros_between(F.col("valid_from"), F.col("valid_until")) / 1_000_000
    )
    quantiles = F.percentile_approx(
        duration_seconds, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        build_block_history(block_log)
        .periods(is_block())
        .groupBy(week_start(F.col("valid_from")).alias("week_start"))
        .agg(
            F.count("valid_until").alias("lifted"),
            F.count_if(F.col("valid_until").isNull()).alias("still_open"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def heavy_senders(records: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find senders with at least ``min_share`` of all keyed records, without counting every sender.

    A Misra-Gries summary with ``2 / min_share`` counters yields candidates with no false
    negatives. A second scan of the key column computes exact counts for those candidates only.
    """
    keyed_records = records.filter(F.col("record_key").isNotNull())
    senders = keyed_records.select(decode_utf8(F.col("record_key")).alias("sender"))
    hashed_senders = senders.withColumn("hash", F.xxhash64("sender"))
    frequent_hashes = hashed_senders.stat.freqItems(["hash"], min_share / 2).toDF(
        "hashes"
    )
    candidates = frequent_hashes.select(F.explode("hashes").alias("candidate"))
    counts = (
        hashed_senders.join(
            F.broadcast(candidates), F.col("hash") == F.col("candidate"), "left"
        )
        .groupBy(
            F.when(F.col("candidate").isNotNull(), F.col("sender")).alias("sender")
        )
        .agg(F.count("*").alias("records"))
    )
    # An unpartitioned window is safe: there is one row per candidate plus one for all other senders.
    total = F.sum("records").over(Window.partitionBy())
    return counts.withColumn("total_records", total).filter(
        F.col("sender").isNotNull()
        & (F.col("records") / F.col("total_records") >= min_share)
    )


def _account_sketch(account: Column) -> Column:
    """Build an HLL sketch of account names, hashed first because the sketch skips empty strings."""
    return F.hll_sketch_agg(
        F.when(account.isNotNull(), F.xxhash64(account)), HLL_PRECISION
    )
