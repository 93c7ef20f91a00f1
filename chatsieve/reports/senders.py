"""Reports aggregated by sender, receiver and duplicate text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsieve.functions.keys import digest
from chatsieve.functions.text import ascii_lower
from chatsieve.operators.blocking import lookup_blocks_as_of
from chatsieve.operators.joins import skewed_join
from chatsieve.operators.moderation import Rules
from chatsieve.operators.ordered import top_n_per_key
from chatsieve.sources.workspace import materialize


def sender_scorecard(
    messages: DataFrame, block_log: DataFrame, word_log: DataFrame
) -> DataFrame:
    """Count sent, blocked and masked messages per sender, using the rules as of event time."""
    pair_stats = (
        Rules.as_of(block_log, word_log)
        .assess(messages.filter(F.col("sender").isNotNull()))
        .groupBy("sender", "receiver")
        .agg(
            F.count("*").alias("sent"),
            F.count_if("is_blocked").alias("blocked"),
            F.count_if("is_masked").alias("masked"),
        )
    )
    return (
        pair_stats.groupBy("sender")
        .agg(
            F.sum("sent").alias("sent"),
            F.count("receiver").alias("receivers"),
            F.sum("blocked").alias("blocked"),
            F.sum("masked").alias("masked"),
            F.count(F.when(F.col("blocked") > 0, F.col("receiver"))).alias(
                "blocking_receivers"
            ),
        )
        .withColumn(
            "trouble_share", (F.col("blocked") + F.col("masked")) / F.col("sent")
        )
    )


def suggest_blocks(
    messages: DataFrame,
    block_log: DataFrame,
    word_log: DataFrame,
    top_n: int = 3,
    min_offences: int = 2,
) -> DataFrame:
    """Return each receiver's top unblocked senders, ranked by masked message count."""
    rules = Rules.current(block_log, word_log)
    offences = (
        rules.dictionary.flag(messages.filter(F.col("sender") != F.col("receiver")))
        .filter("is_masked")
        .groupBy("receiver", "sender")
        .agg(F.count("*").alias("offending"), F.max("ts").alias("last_offence"))
    )
    unblocked_pairs = materialize(rules.drop_blocked(offences), "offences")
    other_receiver_counts = unblocked_pairs.groupBy("sender").agg(
        (F.count("*") - 1).alias("other_receivers")
    )
    candidates = unblocked_pairs.filter(F.col("offending") >= min_offences)
    return (
        top_n_per_key(
            candidates, ["receiver"], [F.desc("offending"), F.asc("sender")], top_n
        )
        .transform(skewed_join, other_receiver_counts, "sender")
        .select(
            "receiver",
            "place",
            "sender",
            "offending",
            "last_offence",
            "other_receivers",
        )
    )


def inbox_latest(
    messages: DataFrame, block_log: DataFrame, word_log: DataFrame, limit: int = 20
) -> DataFrame:
    """Return each receiver's latest messages with the current rules applied.

    Masking runs only on the selected messages. Counting in the ranking window would shuffle every
    text, so inbox sizes are computed from the sender and receiver columns alone, pre-aggregated
    per pair before the block lookup.
    """
    rules = Rules.current(block_log, word_log)
    with_receiver = messages.filter(F.col("receiver").isNotNull())
    newest_first = [F.desc("ts"), F.desc("seq")]
    latest_messages = top_n_per_key(
        rules.drop_blocked(with_receiver), ["receiver"], newest_first, limit
    )
    pair_counts = rules.drop_blocked(
        with_receiver.groupBy("receiver", "sender").count()
    )
    inbox_sizes = pair_counts.groupBy("receiver").agg(
        F.sum("count").alias("inbox_size")
    )
    return rules.dictionary.mask(latest_messages.join(inbox_sizes, "receiver")).select(
        "receiver", "place", "seq", "ts", "sender", "text", "inbox_size"
    )


def copy_paste_campaigns(
    messages: DataFrame,
    block_log: DataFrame,
    min_receivers: int = 10,
    min_length: int = 40,
) -> DataFrame:
    """Find texts sent to many receivers and count how many copies were blocked.

    Texts are compared after normalizing ASCII case and whitespace.
    """
    normalized_text = F.trim(F.regexp_replace(ascii_lower("text"), r"[ \t\r\n]+", " "))
    hashed_messages = (
        messages.filter(F.length("text") >= min_length)
        .select("ts", "sender", "receiver", normalized_text.alias("plain_text"))
        .withColumn("content", digest("plain_text"))
    )
    # Nearly all texts are unique, so identify campaigns by digest before shuffling any text.
    campaigns = materialize(
        hashed_messages.groupBy("content")
        .agg(F.count_distinct("receiver").alias("receivers"))
        .filter(F.col("receivers") >= min_receivers),
        "campaigns",
    )
    return (
        lookup_blocks_as_of(
            skewed_join(hashed_messages, campaigns, "content"), block_log
        )
        .groupBy("plain_text")
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct("sender").alias("senders"),
            F.max("receivers").alias("receivers"),
            F.count("block_reason").alias("blocked"),
            F.min("ts").alias("first_sent"),
            F.max("ts").alias("last_sent"),
        )
        .filter(F.length("plain_text") >= min_length)
    )
