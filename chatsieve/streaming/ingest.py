"""Ingest the raw message stream into a typed, date-partitioned table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatsieve.functions.clock import day_of
from chatsieve.functions.payloads import INVALID, OK
from chatsieve.operators.codec import decode_valid_records, validate_records
from chatsieve.sources.day_table import DAY_COLUMN, DatePartitionedTable
from chatsieve.sources.folder_log import FolderLog
from chatsieve.streaming.runner import MicroBatch, StreamRunner


def start_ingest(
    records: DataFrame,
    table: DatePartitionedTable,
    quarantine: FolderLog,
    run: StreamRunner,
) -> StreamingQuery:
    """Write each message exactly once to its event-date partition, however late it arrives."""

    def write_batch(batch: MicroBatch) -> None:
        messages = decode_valid_records(batch.rows.filter(F.col("status") == OK))
        table.append(messages.withColumn(DAY_COLUMN, day_of(F.col("ts"))), batch.token)
        invalid_records = batch.rows.filter(F.col("status") == INVALID)
        if not invalid_records.isEmpty():
            quarantine.append(invalid_records, batch.token)

    return run.each_batch(validate_records(records), write_batch)


def summarize_ingested(messages: DataFrame) -> DataFrame:
    """Aggregate messages by day and log partition for reconciliation with the producer."""
    return messages.groupBy(DAY_COLUMN, "partition_id").agg(
        F.count("*").alias("messages"),
        F.min("seq").alias("min_seq"),
        F.max("seq").alias("max_seq"),
        F.count_distinct("sender").alias("senders"),
        F.sum(F.coalesce(F.length("text"), F.lit(0))).alias("text_chars"),
    )
