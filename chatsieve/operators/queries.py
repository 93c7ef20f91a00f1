"""Standalone queries that run each operator against a directory of stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chatsieve import schemas
from chatsieve.operators import (
    blocking,
    changelog,
    codec,
    dictionary,
    redaction,
    transactions,
)
from chatsieve.operators.dictionary import Dictionary
from chatsieve.sources.tables import Tables, ensure_parallelism

# Default literals redacted by ``mask_word``.
URGENT_WORDS = ("uzu", "vex.q", "$9z", "drüx", "🦂")


def read_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the raw rule records from both topics into a text changelog."""
    return changelog.decode_changelog(Tables(spark, data_dir).rule_records)


def read_committed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset, timestamp and size of broker records visible under ``read_committed``."""
    committed = transactions.get_committed_records(
        Tables(spark, data_dir).broker_records
    )
    return committed.select(
        "partition_id", "seq", "ts", codec.value_size_bytes().alias("value_bytes")
    )


def validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each raw record as valid, empty or invalid, with the reason."""
    validated = codec.validate_records(Tables(spark, data_dir).message_records)
    return validated.select("partition_id", "seq", "status", "problem")


def drop_empty_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset, timestamp and size of non-empty raw records, valid or not."""
    non_empty = codec.drop_empty_records(Tables(spark, data_dir).message_records)
    return non_empty.select(
        "partition_id", "seq", "ts", codec.value_size_bytes().alias("value_bytes")
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid raw records into typed messages."""
    return codec.decode_messages(Tables(spark, data_dir).message_records)


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the stored messages as keyed JSON records, with their bytes rendered as text."""
    records = codec.encode_messages(
        Tables(spark, data_dir).chat_messages, schemas.MESSAGES_TOPIC
    )
    return codec.decode_as_text(records)


def current_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currently blocked user pairs."""
    return blocking.get_current_blocks(Tables(spark, data_dir).block_log)


def current_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's current flag and active status, and the masking order of active words."""
    return dictionary.get_current_words(Tables(spark, data_dir).word_log)


def block_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the directional block lookup key for each stored message."""
    keyed = blocking.with_block_key(Tables(spark, data_dir).chat_messages)
    return keyed.select("seq", "sender", "receiver", "block_key")


def lookup_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored message with its block key and current block reason."""
    return blocking.lookup_blocks(
        block_key(spark, data_dir), current_blocks(spark, data_dir)
    )


def drop_blocked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored messages whose sender is not currently blocked by the receiver."""
    messages = Tables(spark, data_dir).chat_messages
    return blocking.drop_blocked(messages, current_blocks(spark, data_dir))


def drop_blocked_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored messages that were not blocked when they were sent."""
    tables = Tables(spark, data_dir)
    return blocking.drop_blocked_as_of(tables.chat_messages, tables.block_log)


def mask_word(
    spark: SparkSession, data_dir: str, words: Sequence[str] = URGENT_WORDS
) -> DataFrame:
    """Redact a few literals: one row per message and matching word, with only that word masked."""
    redacted = redaction.redact_per_word(Tables(spark, data_dir).chat_messages, words)
    return redacted.select("seq", "word", "text")


def mask_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask the currently forbidden words in every stored message."""
    tables = Tables(spark, data_dir)
    return Dictionary.current(tables.word_log).mask(tables.chat_messages).drop("ts")


def mask_words_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask the words that were forbidden when each stored message was sent."""
    tables = Tables(spark, data_dir)
    return (
        Dictionary.as_of(tables.word_log)
        .mask(tables.chat_messages)
        .select("seq", "ts", "text")
    )


def mask_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask long non-chat documents and count the masked units in each."""
    tables = Tables(spark, data_dir)
    documents = ensure_parallelism(tables.documents)
    return redaction.mask_and_count(documents, Dictionary.current(tables.word_log))
