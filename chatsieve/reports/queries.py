"""Entry points that run each report against the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatsieve.operators.blocking import get_current_blocks
from chatsieve.reports import (
    block_screen,
    blocks,
    evasion,
    logs,
    network,
    senders,
    sketches,
    spelling,
    words,
)
from chatsieve.sources.tables import Tables, ensure_parallelism
from chatsieve.sources.workspace import materialize


def block_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the history table of block periods for each account pair."""
    return materialize(
        blocks.block_periods(Tables(spark, data_dir).block_log), "block-periods"
    )


def daily_blocks_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily size and churn of the block table."""
    return blocks.daily_blocks_in_force(Tables(spark, data_dir).block_log)


def blocked_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the messages dropped during each block period."""
    tables = Tables(spark, data_dir)
    return blocks.blocked_attempts(tables.chat_messages, tables.block_log)


def messages_before_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last three messages from the sender to the receiver before each block."""
    tables = Tables(spark, data_dir)
    return blocks.messages_before_block(tables.chat_messages, tables.block_log)


def mutual_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that currently block each other."""
    return blocks.mutual_blocks(Tables(spark, data_dir).block_log)


def block_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find block keys shared by different account pairs."""
    tables = Tables(spark, data_dir)
    return blocks.block_key_collisions(tables.chat_messages, tables.block_log)


def block_request_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which pending block requests would change state, and the traffic affected."""
    tables = Tables(spark, data_dir)
    return blocks.block_request_impact(
        tables.block_requests, tables.block_log, tables.chat_messages
    )


def block_race_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages sent within five seconds of a block or unblock that determines their outcome."""
    tables = Tables(spark, data_dir)
    return blocks.block_race_messages(tables.chat_messages, tables.block_log)


def block_evasion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alternate accounts that deliver a blocked sender's text within an hour."""
    tables = Tables(spark, data_dir)
    return evasion.block_evasion(tables.chat_messages, tables.block_log)


def word_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per active word to identify unused and shadowed entries."""
    tables = Tables(spark, data_dir)
    return words.word_hit_counts(tables.chat_messages, tables.word_log)


def mask_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's masked spans and the words that matched them, for appeals."""
    tables = Tables(spark, data_dir)
    return words.mask_spans(tables.chat_messages, tables.word_log)


def word_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period in which a word was forbidden, with its usage in that period."""
    tables = Tables(spark, data_dir)
    return words.word_periods(tables.chat_messages, tables.word_log)


def word_proposal_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages and senders that each pending dictionary edit would affect."""
    tables = Tables(spark, data_dir)
    return words.word_proposal_impact(
        tables.word_proposals, tables.word_log, tables.chat_messages
    )


def word_ban_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each word's usage in the week before and the week after it was first forbidden."""
    tables = Tables(spark, data_dir)
    return words.word_ban_effect(tables.chat_messages, tables.word_log)


def daily_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten masked words per day by delivered message count."""
    tables = Tables(spark, data_dir)
    return words.daily_top_words(
        tables.chat_messages, tables.block_log, tables.word_log
    )


def dictionary_vs_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly precision and recall of word masking against moderator verdicts."""
    tables = Tables(spark, data_dir)
    return words.dictionary_vs_reviews(
        tables.chat_messages, tables.word_log, tables.message_reviews
    )


def overmasked_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tokens partially masked by a substring match, which may be false positives."""
    tables = Tables(spark, data_dir)
    return spelling.overmasked_tokens(tables.chat_messages, tables.word_log)


def mask_evasions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find obfuscated forbidden words that evade masking."""
    tables = Tables(spark, data_dir)
    return spelling.mask_evasions(
        ensure_parallelism(tables.chat_messages), tables.word_log
    )


def near_miss_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmasked tokens at edit distance 1 from a forbidden word."""
    tables = Tables(spark, data_dir)
    return spelling.near_miss_spellings(tables.chat_messages, tables.word_log)


def suggest_forbidden_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fifty unmasked words most predictive of an abusive moderator verdict."""
    tables = Tables(spark, data_dir)
    return spelling.suggest_forbidden_words(
        tables.chat_messages, tables.message_reviews, tables.word_log
    )


def daily_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw records per day by outcome: invalid, empty, blocked, masked or clean."""
    tables = Tables(spark, data_dir)
    return logs.daily_outcomes(
        tables.message_records, tables.block_log, tables.word_log
    )


def partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute load, key skew and lateness per partition of the message log."""
    return logs.partition_health(Tables(spark, data_dir).message_records)


def validate_rule_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rule updates that fail validation and need review."""
    tables = Tables(spark, data_dir)
    return logs.validate_rule_logs(tables.block_log, tables.word_log)


def sender_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sent, blocked and masked message counts per sender."""
    tables = Tables(spark, data_dir)
    return senders.sender_scorecard(
        tables.chat_messages, tables.block_log, tables.word_log
    )


def suggest_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to three senders for each receiver to block."""
    tables = Tables(spark, data_dir)
    return senders.suggest_blocks(
        tables.chat_messages, tables.block_log, tables.word_log
    )


def inbox_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each receiver's twenty latest messages with the current rules applied."""
    tables = Tables(spark, data_dir)
    return senders.inbox_latest(tables.chat_messages, tables.block_log, tables.word_log)


def copy_paste_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find texts sent to ten or more receivers, with each campaign's blocked message count."""
    tables = Tables(spark, data_dir)
    return senders.copy_paste_campaigns(tables.chat_messages, tables.block_log)


def spam_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of accounts that send identical long texts."""
    return network.spam_rings(Tables(spark, data_dir).chat_messages)


def account_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account by PageRank over unblocked sender-receiver edges."""
    tables = Tables(spark, data_dir)
    return network.account_reputation(tables.chat_messages, tables.block_log)


def offender_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's hop count to the nearest widely blocked sender."""
    tables = Tables(spark, data_dir)
    return network.offender_distance(tables.chat_messages, tables.block_log)


def block_graph_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts in the k-core of the block graph."""
    return network.block_graph_core(Tables(spark, data_dir).block_log)


def chat_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of mutual contacts and compute their masking rates."""
    tables = Tables(spark, data_dir)
    return network.chat_communities(
        tables.chat_messages, tables.block_log, tables.word_log
    )


def approx_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling seven-day active and blocked sender counts from stored sketches."""
    tables = Tables(spark, data_dir)
    daily_sketches = sketches.daily_sender_sketches(
        tables.chat_messages, tables.block_log
    )
    return sketches.daily_reach(materialize(daily_sketches, "sender-sketches"))


def approx_word_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sender and receiver counts for each forbidden word."""
    tables = Tables(spark, data_dir)
    return sketches.word_spread(tables.chat_messages, tables.word_log)


def approx_block_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate block duration quantiles, grouped by start week."""
    return sketches.block_durations(Tables(spark, data_dir).block_log)


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter senders in the raw message log."""
    return sketches.heavy_senders(Tables(spark, data_dir).message_records)


def approx_block_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check messages against a materialized Bloom filter of the block table."""
    tables = Tables(spark, data_dir)
    bloom_filter = materialize(
        block_screen.build_bloom_filter(get_current_blocks(tables.block_log)), "screen"
    )
    return block_screen.probe_bloom_filter(tables.chat_messages, bloom_filter)
