"""Append typed messages and rule updates to their logs or topics as keyed records.

In a folder log the caller's ``seq`` becomes the record's position, so it must exceed the log's
highest ``seq``. A topic assigns its own offsets, so the latest write always takes precedence.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve import schemas
from chatsieve.functions.keys import block_key, log_partition
from chatsieve.functions.text import decode_utf8
from chatsieve.operators.codec import (
    decode_as_text,
    encode_messages,
    encode_records,
    value_size_bytes,
)
from chatsieve.operators.ordered import SlicedOrder, with_preceding
from chatsieve.sources.folder_log import FolderLog
from chatsieve.sources.kafka import (
    Topic,
    restore_source_positions,
    open_topic,
    has_token,
)
from chatsieve.sources.logs import ServiceLogs

DEFAULT_PARTITIONS = 12

_RECEIPT_SCHEMA = (
    "topic STRING, seq BIGINT, ts TIMESTAMP_NTZ, record_key STRING, record_value STRING, "
    "log_offset BIGINT, replaced_value STRING"
)
_UNSENT_SCHEMA = "topic STRING, seq BIGINT, bytes INT"


class StalePositionError(ValueError):
    """Raised when new records would be superseded by those already in the log."""


@dataclass(frozen=True)
class PendingInputs:
    """The inputs to publish, each of which is optional."""

    block_requests: DataFrame | None = None
    word_edits: DataFrame | None = None
    messages: DataFrame | None = None

    def records(self) -> dict[str, DataFrame]:
        """Return the encoded inputs by name. Rules come first so they apply to every message."""
        inputs = {
            "blocks": (_encode_block_records, self.block_requests),
            "words": (_encode_word_records, self.word_edits),
            "messages": (_encode_message_records, self.messages),
        }
        return {
            name: encode(df) for name, (encode, df) in inputs.items() if df is not None
        }


@dataclass(frozen=True)
class TopicNames:
    """The names of the three input topics."""

    blocks: str = schemas.BLOCKS_TOPIC
    words: str = schemas.WORDS_TOPIC
    messages: str = schemas.MESSAGES_TOPIC


@dataclass(frozen=True)
class PublishResult:
    """The result of publishing records to topics.

    ``receipts`` holds each published record as text, with its ``log_offset`` and, for a rule, the
    ``replaced_value`` of its key. ``unsent`` holds the ``topic``, ``seq`` and size in ``bytes`` of
    records that exceeded their topic's size limit.
    """

    receipts: DataFrame
    unsent: DataFrame


def publish_to_logs(
    pending: PendingInputs, logs: ServiceLogs, token: str | None = None
) -> None:
    """Append blocks, word flags and then messages to the logs of one deployment."""
    for name, records in pending.records().items():
        publish_records(records, getattr(logs, name), token)


def publish_to_topics(
    spark: SparkSession,
    pending: PendingInputs,
    address: str,
    names: TopicNames = TopicNames(),
    options: Mapping[str, str] | None = None,
    token: str | None = None,
) -> PublishResult:
    """Create any missing topics at ``address`` and send blocks, word flags and then messages.

    A failure on one topic aborts the job before the next is attempted. Retrying with the same
    ``token`` marks the records as duplicates, so consumers can deduplicate them.
    """
    topics = {
        key: open_topic(spark, address, name, options)
        for key, name in vars(names).items()
    }
    for topic in topics.values():
        topic.create()
    token = token or uuid.uuid4().hex
    receipts = [spark.createDataFrame([], _RECEIPT_SCHEMA)]
    unsent = [spark.createDataFrame([], _UNSENT_SCHEMA)]
    for key, records in pending.records().items():
        topic, name = topics[key], F.lit(getattr(names, key))
        size_bytes = (
            F.coalesce(F.octet_length("record_key"), F.lit(0)) + value_size_bytes()
        )
        within_limit = (
            F.lit(True)
            if topic.max_record_bytes is None
            else size_bytes <= topic.max_record_bytes
        )
        topic.append(
            records.filter(within_limit).withColumn("partition_id", F.lit(0)), token
        )
        receipts.append(_build_receipts(topic, token, is_changelog=key != "messages"))
        unsent.append(records.filter(~within_limit).select(name, "seq", size_bytes))
    return PublishResult(*(reduce(DataFrame.union, dfs) for dfs in (receipts, unsent)))


def publish_messages(
    messages: DataFrame, log: FolderLog, token: str | None = None
) -> None:
    """Append one JSON record per message, keyed by its sender."""
    publish_records(_encode_message_records(messages), log, token)


def publish_blocks(
    requests: DataFrame, log: FolderLog, token: str | None = None
) -> None:
    """Append block requests; a null reason means an unblock."""
    publish_records(_encode_block_records(requests), log, token)


def publish_words(edits: DataFrame, log: FolderLog, token: str | None = None) -> None:
    """Append dictionary edits; a null flag deletes the word."""
    publish_records(_encode_word_records(edits), log, token)


def publish_records(
    records: DataFrame,
    log: FolderLog,
    token: str | None = None,
    num_partitions: int = DEFAULT_PARTITIONS,
) -> None:
    """Append encoded records, assigning ``partition_id`` by record key.

    Raises ``StalePositionError`` and appends nothing unless every ``seq`` exceeds the log's highest.
    """
    partition = log_partition(F.col("record_key"), F.col("seq"), num_partitions)
    log.append(
        records.withColumn("partition_id", partition),
        token,
        partial(_validate_new_max_seq, log),
    )


def _encode_message_records(messages: DataFrame) -> DataFrame:
    return encode_messages(messages, schemas.MESSAGES_TOPIC)


def _encode_block_records(requests: DataFrame) -> DataFrame:
    return _encode_update_records(
        requests, schemas.BLOCKS_TOPIC, block_key(), F.col("reason")
    )


def _encode_word_records(edits: DataFrame) -> DataFrame:
    return _encode_update_records(
        edits, schemas.WORDS_TOPIC, F.col("word"), F.col("flag")
    )


def _encode_update_records(
    updates: DataFrame, topic: str, key: Column, value: Column
) -> DataFrame:
    """Encode all updates in ``seq`` order, dropping exact duplicate rows."""
    return encode_records(updates.distinct().orderBy("seq"), topic, key, value)


def _validate_new_max_seq(log: FolderLog, written: DataFrame) -> int | None:
    """Reject stale positions and return the new max ``seq``, stored as the append's metadata."""
    min_seq, max_seq = written.agg(F.min("seq"), F.max("seq")).first()
    if (
        min_seq is not None
        and (log_max_seq := _get_max_seq(log)) is not None
        and min_seq <= log_max_seq
    ):
        raise StalePositionError(
            f"seq {min_seq} does not continue {log.location.path}, which has reached seq {log_max_seq}"
        )
    return max_seq


def _get_max_seq(log: FolderLog) -> int | None:
    """Return the log's max ``seq`` without scanning appends covered by the last recorded max."""
    recorded_max = None
    covered_entries = list(log.tokens().values())
    while (
        covered_entries and (recorded_max := log.note_of(covered_entries[-1])) is None
    ):
        covered_entries.pop()
    entries_to_scan = sorted(set(log.entries()) - set(covered_entries))
    if not entries_to_scan:
        return recorded_max
    return (
        log.read(entries_to_scan)
        .agg(F.greatest(F.max("seq"), F.lit(recorded_max)))
        .first()[0]
    )


def _build_receipts(topic: Topic, token: str, is_changelog: bool) -> DataFrame:
    published = decode_as_text(
        restore_source_positions(topic.fetch().filter(has_token(token)))
    )
    replaced_value = F.lit(None)
    if is_changelog:
        log = topic.read().filter(F.col("record_key").isNotNull())
        update = F.struct("seq", "record_value")
        order = SlicedOrder.by_seq(log)
        with_previous = with_preceding(
            log, "before", F.max, update, ["record_key"], order
        )
        previous_values = decode_as_text(with_previous).withColumnRenamed(
            "seq", "offset"
        )
        join_keys = ["record_key", "offset"]
        published = published.join(
            previous_values.select(*join_keys, "before"), join_keys, "left"
        )
        replaced_value = decode_utf8(F.col("before.record_value"))
    return published.select(
        "topic", "seq", "ts", "record_key", "record_value", "offset", replaced_value
    )
