"""Deduplicate messages that producers resend after a timeout."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsieve.functions.keys import digest
from chatsieve.streaming.state import deduplicate_stream, with_event_time


def drop_resends(messages: DataFrame, lateness: timedelta | None = None) -> DataFrame:
    """Deduplicate messages by timestamp, sender, receiver and text.

    The state store holds a timestamp and a content hash per message, never its text.
    """
    content_hash = digest(F.to_json(F.array("sender", "receiver", "text")))
    keyed = with_event_time(messages, "_sent", lateness).withColumn(
        "_content", content_hash
    )
    return deduplicate_stream(keyed, ["_sent", "_content"]).select(*messages.columns)
