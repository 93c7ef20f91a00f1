"""ML jobs that run on a directory of stored tables and save their models to scratch space."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chatsieve.learning import abuse, block_risk, segments, substitutes, topics
from chatsieve.reports.queries import sender_scorecard
from chatsieve.sources.tables import Tables, ensure_parallelism
from chatsieve.sources.workspace import create_scratch_folder

# Default train/test cutoff: models train on data before this date and are evaluated on the rest.
HOLDOUT_START_DATE = date(2025, 3, 24)


def abuse_classifier(
    spark: SparkSession, data_dir: str, cut: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Train an abuse classifier on moderator verdicts and score every stored message."""
    tables = Tables(spark, data_dir)
    model_dir = create_scratch_folder(spark, "abuse-model")
    abuse.train(tables.chat_messages, tables.message_reviews, cut, model_dir)
    return abuse.score(ensure_parallelism(tables.chat_messages), model_dir).select(
        "seq", "score"
    )


def block_risk_model(
    spark: SparkSession, data_dir: str, cut: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict the risk that a receiver blocks a sender who has messaged them, within a week."""
    tables = Tables(spark, data_dir)
    model_dir = create_scratch_folder(spark, "risk-model")
    return block_risk.predict(
        tables.chat_messages, tables.block_log, tables.word_log, cut, model_dir
    )


def sender_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster senders into five segments by behaviour."""
    model_dir = create_scratch_folder(spark, "segments")
    return segments.segment_senders(sender_scorecard(spark, data_dir), model_dir)


def word_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unlisted words that appear in the same contexts as forbidden words."""
    tables = Tables(spark, data_dir)
    return substitutes.word_substitutes(tables.chat_messages, tables.word_log)


def blocked_message_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from the messages that were blocked at send time."""
    tables = Tables(spark, data_dir)
    return topics.blocked_message_topics(tables.chat_messages, tables.block_log)
