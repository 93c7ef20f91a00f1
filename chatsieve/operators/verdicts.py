"""Label messages with moderator verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_labels(messages: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add ``abusive`` from each message's latest non-null verdict; drop messages without one."""
    labels = (
        reviews.filter(F.col("abusive").isNotNull())
        .groupBy(F.col("message_seq").alias("seq"))
        .agg(F.max_by("abusive", "review_id").alias("abusive"))
    )
    return messages.join(labels, "seq")
