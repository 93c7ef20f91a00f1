"""Backfill the history of delivered messages from stored raw records."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsieve.functions.clock import day_of, timestamp_ntz_lit
from chatsieve.functions.payloads import INVALID
from chatsieve.operators.codec import (
    unpack_invalid_records,
    pack_invalid_records,
    classify_records,
)
from chatsieve.operators.moderation import Rules, is_delivered
from chatsieve.sources.commits import DIVERTED
from chatsieve.sources.day_table import DAY_COLUMN, DatePartitionedTable
from chatsieve.sources.folder_log import FolderLog


def backfill(
    records: DataFrame,
    block_log: DataFrame,
    word_log: DataFrame,
    table: DatePartitionedTable,
    quarantine: FolderLog,
    start_date: date = date.min,
    end_date: date = date.max,
) -> None:
    """Moderate records sent from ``start_date`` through ``end_date`` using point-in-time rules.

    Only those date partitions of ``table`` are overwritten. Invalid records are quarantined
    unless already present, so reruns are idempotent for both outputs. The records are read
    once.
    """
    in_range = F.col("ts").between(
        timestamp_ntz_lit(start_date),
        timestamp_ntz_lit(datetime.combine(end_date, time.max)),
    )
    moderated = Rules.as_of(block_log, word_log).judge(
        classify_records(records.filter(in_range))
    )
    is_invalid = F.col("outcome") == INVALID
    routing_columns = day_of(F.col("ts")).alias(DAY_COLUMN), is_invalid.alias(DIVERTED)
    routed = pack_invalid_records(
        moderated.filter(is_delivered() | is_invalid), is_invalid
    ).select(
        "partition_id", "seq", "ts", "sender", "receiver", "text", *routing_columns
    )

    def quarantine_records(invalid: DataFrame) -> None:
        existing = quarantine.read().filter(in_range)
        quarantine.append(
            unpack_invalid_records(invalid).join(
                existing, ["partition_id", "seq"], "anti"
            )
        )

    table.replace_days(routed, start_date, end_date, quarantine_records)
