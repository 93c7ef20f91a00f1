"""Batch jobs over a folder of stored tables.

Each function writes its output to scratch space, then reads it back and returns it. The CLI
runs the same jobs with persistent output locations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve import schemas
from chatsieve.operators.codec import (
    decode_as_text,
    decode_valid_records,
    encode_records,
    get_invalid_records,
)
from chatsieve.operators.moderation import Rules
from chatsieve.plans import (
    archive,
    backfill,
    block_store,
    delivery,
    publishing,
    quarantine,
)
from chatsieve.plans.ordered_log import OrderedLog
from chatsieve.sources.day_table import DatePartitionedTable
from chatsieve.sources.folder_log import FolderLog
from chatsieve.sources.kafka import FileBackedTopic
from chatsieve.sources.logs import ServiceLogs
from chatsieve.sources.tables import Tables
from chatsieve.sources.workspace import create_scratch_folder


def moderate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: drop blocked messages, mask forbidden words and write the output log."""
    tables = Tables(spark, data_dir)
    logs = ServiceLogs.in_scratch_space(spark)
    delivery.moderate_records(
        tables.message_records,
        _load_current_rules(tables),
        logs.output,
        logs.quarantine,
    )
    return decode_valid_records(logs.output.read()).drop("ts")


def moderate_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moderate each partition up to its first invalid record and report where it stopped."""
    tables = Tables(spark, data_dir)
    logs = ServiceLogs.in_scratch_space(spark)
    return delivery.moderate_until_invalid(
        tables.message_records, _load_current_rules(tables), logs.output
    )


def audit_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moderate messages and return an audit trail of each as received and as delivered."""
    tables = Tables(spark, data_dir)
    logs = ServiceLogs.in_scratch_space(spark)
    audit = FolderLog(create_scratch_folder(spark, "audit"), delivery.AUDIT_SCHEMA)
    delivery.moderate_with_audit(
        tables.message_records,
        _load_current_rules(tables),
        logs.output,
        logs.quarantine,
        audit,
    )
    return audit.read().drop("ts")


def moderate_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily delivery history, applying the rules as of each record's timestamp."""
    tables = Tables(spark, data_dir)
    logs = ServiceLogs.in_scratch_space(spark)
    history = DatePartitionedTable(create_scratch_folder(spark, "history"))
    backfill.backfill(
        tables.message_records,
        tables.block_log,
        tables.word_log,
        history,
        logs.quarantine,
    )
    return history.read().select(
        "partition_id", "seq", "sent_on", "sender", "receiver", "text"
    )


def remoderate_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the current rules to the archive of delivered messages and return the changes."""
    tables = Tables(spark, data_dir)
    archive_table = archive.archive_table(create_scratch_folder(spark, "archive"))
    archive.initialize_archive(
        archive_table, tables.chat_messages, tables.block_log, tables.word_log
    )
    return archive.remoderate(
        archive_table, tables.chat_messages, _load_current_rules(tables)
    )


def write_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write moderated messages to a partitioned log that preserves order per sender."""
    tables = Tables(spark, data_dir)
    log = OrderedLog(create_scratch_folder(spark, "ordered"))
    log.deliver(tables.chat_messages, _load_current_rules(tables))
    return log.messages().drop("partition_id", "ts")


def publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the stored messages to the message log as keyed JSON records."""
    logs = ServiceLogs.in_scratch_space(spark)
    publishing.publish_messages(Tables(spark, data_dir).chat_messages, logs.messages)
    published = decode_as_text(logs.messages.read())
    return published.select("seq", "ts", "topic", "record_key", "record_value")


def publish_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append pending blocks and dictionary edits to their respective logs."""
    tables = Tables(spark, data_dir)
    logs = ServiceLogs.in_scratch_space(spark)
    publishing.publish_blocks(tables.block_requests, logs.blocks)
    publishing.publish_words(tables.word_proposals, logs.words)
    published = decode_as_text(logs.blocks.read().unionByName(logs.words.read()))
    return published.select("topic", "seq", "ts", "record_key", "record_value")


def publish_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all pending rule updates and messages to the three input logs."""
    logs = ServiceLogs.in_scratch_space(spark)
    publishing.publish_to_logs(_pending(Tables(spark, data_dir)), logs)
    published = (
        logs.blocks.read()
        .unionByName(logs.words.read())
        .unionByName(logs.messages.read())
    )
    return decode_as_text(published).select(
        "topic", "seq", "ts", "record_key", "record_value"
    )


def publish_broker_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run publishing all pending inputs to topics preloaded with the stored rule logs.

    Returns one receipt per record, with its assigned offset and the rule value that it replaced.
    """
    tables = Tables(spark, data_dir)
    broker_dir = create_scratch_folder(spark, "topics")
    rule_logs = {
        schemas.BLOCKS_TOPIC: tables.block_log,
        schemas.WORDS_TOPIC: tables.word_log,
    }
    for name, log in rule_logs.items():
        key, value = map(F.col, log.columns[-2:])
        records = encode_records(log.distinct(), name, key, value)
        FileBackedTopic(broker_dir / name).load(
            records.withColumn("partition_id", F.lit(0))
        )
    return publishing.publish_to_topics(
        spark, _pending(tables), broker_dir.path
    ).receipts


def merge_block_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new records into the block table and return the updated table with its changes."""
    tables = Tables(spark, data_dir)
    block_table = block_store.block_table(create_scratch_folder(spark, "blocks"))
    block_store.initialize_block_table(block_table, tables.block_log)
    return block_store.merge_block_updates(block_table, tables.rule_records)


def compact_block_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the block log to one row per key, retaining recent unblocks."""
    log = FolderLog(create_scratch_folder(spark, "compacted"), schemas.BLOCK_LOG)
    log.append(block_store.compact_log(Tables(spark, data_dir).block_log))
    return log.read().select("block_key", "seq", "ts", "reason")


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid records, recover those that only have extra fields, and list outcomes."""
    tables = Tables(spark, data_dir)
    logs = ServiceLogs.in_scratch_space(spark)
    logs.quarantine.append(get_invalid_records(tables.message_records))
    quarantine.replay_quarantine(
        logs.quarantine, _load_current_rules(tables), logs.output
    )
    return quarantine.get_replay_outcomes(logs.quarantine)


def _load_current_rules(tables: Tables) -> Rules:
    return Rules.current(tables.block_log, tables.word_log)


def _pending(tables: Tables) -> publishing.PendingInputs:
    return publishing.PendingInputs(
        tables.block_requests, tables.word_proposals, tables.chat_messages
    )
