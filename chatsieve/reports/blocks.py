"""Reports on blocks: their history, the traffic they stop and their side effects."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatsieve.functions.clock import day_of
from chatsieve.functions.keys import block_key
from chatsieve.operators.blocking import (
    build_block_history,
    parse_block_pairs,
    get_current_blocks,
    is_block,
    lookup_blocks_as_of,
    with_block_key,
)
from chatsieve.operators.changelog import get_latest_by_key
from chatsieve.operators.joins import skewed_join
from chatsieve.operators.ordered import SlicedOrder, top_n_per_key
from chatsieve.sources.workspace import materialize


def block_periods(block_log: DataFrame) -> DataFrame:
    """Return one row per key and continuous block period; the end is exclusive, or null if open."""
    periods = build_block_history(block_log).periods(is_block())
    return periods.select(
        "block_key",
        F.col("valid_from").alias("blocked_from"),
        F.col("valid_until").alias("blocked_until"),
        F.col("reason").alias("first_reason"),
    )


def daily_blocks_in_force(block_log: DataFrame) -> DataFrame:
    """Count the blocks started, ended and active at end of day for each date the log spans."""
    day = day_of(F.col("ts"))
    calendar = block_log.agg(F.sequence(F.min(day), F.max(day)).alias("days")).select(
        F.explode("days").alias("on_date")
    )
    daily_counts = (
        build_block_history(block_log)
        .switches(is_block())
        .select(day.alias("on_date"), "turns_on")
        .unionByName(calendar, allowMissingColumns=True)
        .groupBy("on_date")
        .agg(
            F.count_if("turns_on").alias("started"),
            F.count_if(~F.col("turns_on")).alias("ended"),
        )
    )
    # One row per day, so the running total needs no partitioning.
    active_count = F.sum(F.col("started") - F.col("ended")).over(
        Window.orderBy("on_date")
    )
    return daily_counts.withColumn("in_force", active_count)


def blocked_attempts(messages: DataFrame, block_log: DataFrame) -> DataFrame:
    """Summarize the send attempts made during each block period."""
    keyed_messages = messages.select(block_key().alias("block_key"), "ts")
    history = build_block_history(block_log)
    return (
        history.cells.join(keyed_messages, history.periods(is_block()), "block_key")
        .groupBy("block_key", F.col("valid_from").alias("blocked_from"))
        .agg(
            F.count("*").alias("attempts"),
            F.min("ts").alias("first_attempt"),
            F.max("ts").alias("last_attempt"),
            F.count_distinct(day_of(F.col("ts"))).alias("active_days"),
        )
    )


def messages_before_block(
    messages: DataFrame, block_log: DataFrame, count: int = 3
) -> DataFrame:
    """Return the pair's last ``count`` messages before each block, unmasked, as evidence.

    A message is a candidate only if it is among the last ``count`` before the pair's next block.
    Candidates are indexed per pair and joined to each block by index, which avoids a join
    explosion for pairs with many messages or many blocks.
    """
    key_columns = ["block_key"]
    history = build_block_history(block_log)
    block_starts = (
        history.switches(is_block()).filter("turns_on").select(*key_columns, "ts")
    )
    block_starts = materialize(
        history.with_preceding(
            block_starts, "valid_from", F.max, F.col("ts"), SlicedOrder.by_time("ts")
        ),
        "block-starts",
    )
    pre_block_periods = block_starts.withColumnRenamed("ts", "valid_until")
    keyed_messages = with_block_key(messages).select(*key_columns, "seq", "ts", "text")
    pre_block_messages = history.cells.join(
        keyed_messages, pre_block_periods, "block_key"
    )
    newest_first = [F.desc("ts"), F.desc("seq")]
    candidates = top_n_per_key(
        pre_block_messages, [*key_columns, "valid_until"], newest_first, count
    )
    candidates = materialize(candidates.select(*keyed_messages.columns), "evidence")

    # A block has a null seq, so it sorts before a message with the same timestamp.
    timeline = candidates.unionByName(
        block_starts.select(*key_columns, "ts"), allowMissingColumns=True
    )
    is_message = F.col("seq").isNotNull()
    indexed = history.with_preceding(
        timeline,
        "number",
        F.sum,
        is_message.cast("bigint"),
        SlicedOrder.by_time("ts", "seq"),
    ).fillna(0, "number")
    lookup_keys = (
        indexed.filter(~is_message)
        .withColumn("recency", F.explode(F.sequence(F.lit(1), F.lit(count))))
        .withColumn("number", F.col("number") - F.col("recency"))
        .select(*key_columns, F.col("ts").alias("blocked_from"), "recency", "number")
    )
    return lookup_keys.join(indexed.filter(is_message), [*key_columns, "number"]).drop(
        "number"
    )


def mutual_blocks(block_log: DataFrame) -> DataFrame:
    """Return account pairs that currently block each other, and whose active block came first."""
    a_is_blocker = F.col("blocker") < F.col("blocked")
    a_ts = F.col("a_blocked_at")
    b_ts = F.col("b_blocked_at")
    first_blocker = F.when(a_ts < b_ts, F.col("account_a")).when(
        b_ts < a_ts, F.col("account_b")
    )
    return (
        parse_block_pairs(get_current_blocks(block_log))
        .groupBy(
            F.least("blocker", "blocked").alias("account_a"),
            F.greatest("blocker", "blocked").alias("account_b"),
        )
        .agg(
            F.max(F.when(a_is_blocker, F.col("ts"))).alias("a_blocked_at"),
            F.max(F.when(~a_is_blocker, F.col("ts"))).alias("b_blocked_at"),
        )
        .dropna()
        .withColumn("first_blocker", first_blocker)
    )


def block_key_collisions(messages: DataFrame, block_log: DataFrame) -> DataFrame:
    """Find block keys shared by multiple pairs, where blocking one pair also blocks the others."""
    # A key is ambiguous only if a name contains a colon, is missing, or is the string "null".
    is_ambiguous = F.col("block_key").rlike(r":[^:]*:|\Anull:|:null\z")
    collisions = (
        with_block_key(messages)
        .filter(is_ambiguous)
        .groupBy("block_key")
        .agg(
            F.count_distinct(F.struct("receiver", "sender")).alias("pairs"),
            F.count("*").alias("messages"),
        )
        .filter(F.col("pairs") > 1)
    )
    return collisions.join(get_current_blocks(block_log), "block_key", "left").select(
        *collisions.columns, is_block().alias("blocked")
    )


def block_request_impact(
    requests: DataFrame, block_log: DataFrame, messages: DataFrame
) -> DataFrame:
    """Preview the effect of each key's latest pending request, along with the key's traffic."""
    latest_requests = get_latest_by_key(
        with_block_key(requests), "block_key", "reason"
    ).select("block_key", is_block().alias("wants_block"))
    traffic = (
        skewed_join(
            with_block_key(messages), latest_requests, "block_key", how="left_semi"
        )
        .groupBy("block_key")
        .agg(F.count("*").alias("messages"), F.max("ts").alias("last_message"))
    )
    is_block_request = F.col("wants_block")
    action = F.when(is_block_request, "block").otherwise("unblock")
    effect = F.when(is_block_request != is_block(), action).otherwise("none")
    return (
        latest_requests.join(get_current_blocks(block_log), "block_key", "left")
        .join(traffic, "block_key", "left")
        .select("block_key", effect.alias("effect"), "messages", "last_message")
        .fillna(0, "messages")
    )


def block_race_messages(
    messages: DataFrame, block_log: DataFrame, margin: timedelta = timedelta(seconds=5)
) -> DataFrame:
    """Find messages whose outcome would change if the block log ran ``margin`` behind or ahead."""
    shifts = {
        "blocked_before": -margin,
        "blocked_at": timedelta(0),
        "blocked_after": margin,
    }
    probes = F.array(
        *(
            F.struct(F.lit(name).alias("probe"), (F.col("ts") + shift).alias("ts"))
            for name, shift in shifts.items()
        )
    )
    ever_blocked_keys = block_log.filter(is_block()).select("block_key").distinct()
    candidates = skewed_join(
        with_block_key(messages), ever_blocked_keys, "block_key", how="left_semi"
    )
    probe_rows = candidates.select("seq", "sender", "receiver", F.inline(probes))
    return (
        lookup_blocks_as_of(probe_rows, block_log)
        .filter(F.col("block_reason").isNotNull())
        .groupBy("seq", block_key().alias("block_key"))
        .agg(*(F.bool_or(F.col("probe") == name).alias(name) for name in shifts))
        .filter(
            ~(F.col("blocked_before") & F.col("blocked_at") & F.col("blocked_after"))
        )
    )
