"""Tests for the jobs' read volume and partition skew. All messages are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chatsieve import Rules, Tables, decode_messages, schemas
from chatsieve.functions.clock import timestamp_ntz_lit
from chatsieve.operators.ordered import SlicedOrder, partition_by_range, with_row_index
from chatsieve.plans import delivery
from chatsieve.plans.backfill import backfill
from chatsieve.plans.ordered_log import OrderedLog
from chatsieve.sources.day_table import DatePartitionedTable
from chatsieve.sources.folder_log import FolderLog
from chatsieve.sources.logs import ServiceLogs
from chatsieve.streaming import ingest, offenders, sessions
from chatsieve.streaming.live_rules import LiveRules
from chatsieve.streaming.runner import StreamRunner
from chatsieve.streaming.service import start_service
from tests.helpers import (
    START_TIME,
    encode_payload,
    records,
    rows,
    count_rows_read,
    settings,
)

NUM_KEYS = 300_000


@pytest.mark.parametrize(
    "job", ["moderate", "audit", "backfill", "ingest", "write in order"]
)
def test_job_reads_source_once(spark, home, odd_tables, job):
    tables = Tables(spark, odd_tables)
    logs = ServiceLogs.create(home)
    daily_table = DatePartitionedTable(home / "days")
    rows_read = spark.sparkContext.accumulator(0)
    rules = Rules.current(tables.block_log, tables.word_log)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    source_df = (
        tables.chat_messages if job == "write in order" else tables.message_records
    )
    instrumented_df = source_df.mapInArrow(count_rows, source_df.schema)
    if job == "moderate":
        delivery.moderate_records(instrumented_df, rules, logs.output, logs.quarantine)
    elif job == "audit":
        audit_log = FolderLog(home / "audit", delivery.AUDIT_SCHEMA)
        delivery.moderate_with_audit(
            instrumented_df, rules, logs.output, logs.quarantine, audit_log
        )
    elif job == "backfill":
        backfill(
            instrumented_df,
            tables.block_log,
            tables.word_log,
            daily_table,
            logs.quarantine,
        )
    elif job == "ingest":
        logs.messages.append(source_df)
        stream_df = logs.messages.stream().mapInArrow(count_rows, source_df.schema)
        ingest.start_ingest(
            stream_df, daily_table, logs.quarantine, StreamRunner(home / "run")
        ).awaitTermination()
    else:
        OrderedLog(home / "ordered").deliver(instrumented_df, rules)
    assert rows_read.value == source_df.count()
    assert logs.quarantine.read().isEmpty() == (job == "write in order")


def test_small_batch_after_restart_does_not_rescan_block_history(spark, home):
    logs = ServiceLogs.create(home)
    block_log = FolderLog(home / "blocks", schemas.BLOCK_LOG)
    block_key = F.format_string("a:pest%d", F.col("id") % NUM_KEYS)
    history_df = spark.range(2 * NUM_KEYS).select(
        "id", timestamp_ntz_lit(START_TIME), block_key, F.lit("spam")
    )
    block_log.append(history_df.toDF(*block_log.schema.names))

    def run_service(start_seq):
        messages = [
            (sender, encode_payload("hi", "a")) for sender in ("pest7", "friend")
        ]
        logs.messages.append(records(spark, messages, start_seq))
        live_rules = LiveRules(block_log, logs.words)
        runner = StreamRunner(home / "checkpoint")
        start_service(
            logs.messages.stream(), live_rules, logs.output, None, runner
        ).awaitTermination()

    assert count_rows_read(spark, lambda: run_service(0)) >= 2 * NUM_KEYS
    assert count_rows_read(spark, lambda: run_service(2)) < NUM_KEYS / 4
    assert rows(decode_messages(logs.output.read()), "seq") == [(1,), (3,)]


@pytest.mark.parametrize(
    ("open_table", "keys"),
    [
        (offenders.strike_table, ["sender"]),
        (sessions.session_table, ["account_a", "account_b"]),
    ],
)
def test_monitor_key_lookup_avoids_full_table_scan(spark, home, open_table, keys):
    table = open_table(home / "table")
    keys_df = spark.range(NUM_KEYS).select(
        *(F.md5(F.hex("id")).alias(key) for key in keys)
    )
    seed_df = keys_df.withColumn("started", timestamp_ntz_lit(START_TIME))
    table.merge(table.read().unionByName(seed_df, allowMissingColumns=True))
    lookup_df = spark.createDataFrame(keys_df.take(1))
    matched_rows = []
    assert (
        count_rows_read(
            spark, lambda: matched_rows.extend(rows(table.read(lookup_df), *keys))
        )
        < NUM_KEYS / 4
    )
    assert matched_rows == rows(lookup_df)


@pytest.mark.parametrize(
    "seq",
    ["id", "id * 4194304", "id * 400000000000000", "id + id % 2 * 1000000000000000"],
    ids=["dense", "sparse", "huge", "clustered"],
)
def test_slices_are_balanced_regardless_of_seq_distribution(spark, seq):
    df = spark.range(20_000).select(F.expr(seq).alias("seq"))
    order = SlicedOrder.by_seq(df)
    assert max(size for _, size in rows(df.groupBy(order.slice).count())) < 20_000 / 10
    indexed_rows = rows(with_row_index(df, "position", [], order))
    assert [position for _, position in indexed_rows] == list(range(20_000))


def test_range_partitioning_splits_hot_key_with_custom_sort_order(spark):
    df = spark.range(3000).select(
        (F.col("id") % 10 > 0).alias("key"), F.hex("id").alias("name")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partitioned_df, order = partition_by_range(df, ["key"], ["name"])
    assert partitioned_df.filter("key").select(order.slice).distinct().count() == 4
    indexed_rows = rows(
        with_row_index(partitioned_df, "position", ["key"], order),
        "key",
        "name",
        "position",
    )
    assert [position for *_, position in indexed_rows] == [*range(300), *range(2700)]
