"""A stream-stream interval join that finds messages followed shortly by a block."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsieve.functions.clock import millis_between, time_bucket, to_utc_ntz
from chatsieve.functions.keys import block_key
from chatsieve.streaming.state import deduplicate_stream, with_event_time


def block_triggers(
    messages: DataFrame,
    block_log: DataFrame,
    within: timedelta = timedelta(minutes=10),
    lateness: timedelta | None = None,
    salts: int = 8,
) -> DataFrame:
    """Join each message to every block for the same user pair that follows it by up to ``within``.

    The join key includes a time bucket, so rows are compared only with rows close in event time.
    To reduce skew, each bucket's messages are salted into ``salts`` groups and the blocks are
    replicated to every group. More salts spread a hot key further but use more state. Message text
    is never stored in the join state.
    """
    bucket = time_bucket(F.col("ts"), within)
    salted_messages = with_event_time(messages, "sent_at", lateness).select(
        F.col("seq").alias("message_seq"),
        block_key().alias("message_key"),
        (bucket * salts + F.pmod(F.hash("seq"), F.lit(salts))).alias("message_group"),
        "sent_at",
    )
    block_events = block_log.dropna(subset=["block_key", "reason"])
    timed_events = with_event_time(block_events, "blocked_at", lateness)
    replicated_blocks = deduplicate_stream(timed_events, ["seq", "blocked_at"]).select(
        F.col("seq").alias("block_seq"),
        "block_key",
        "reason",
        "blocked_at",
        F.explode(F.sequence((bucket - 1) * salts, (bucket + 1) * salts - 1)).alias(
            "block_group"
        ),
    )
    sent_at = F.col("sent_at")
    blocked_at = F.col("blocked_at")
    join_condition = (
        (F.col("message_key") == F.col("block_key"))
        & (F.col("message_group") == F.col("block_group"))
        & (blocked_at > sent_at)
        & (blocked_at <= sent_at + within)
    )
    return salted_messages.join(replicated_blocks, join_condition).select(
        "message_seq",
        "block_seq",
        "block_key",
        "reason",
        millis_between(to_utc_ntz(sent_at), to_utc_ntz(blocked_at)).alias("delay_ms"),
    )
