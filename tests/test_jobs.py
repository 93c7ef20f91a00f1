"""Tests for batch job outputs and idempotency. All messages are synthetic."""

from __future__ import annotations

from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chatsieve import Rules, Tables, decode_messages, encode_messages, schemas
from chatsieve.operators.blocking import get_current_blocks
from chatsieve.operators.codec import get_invalid_records
from chatsieve.plans import (
    archive,
    block_store,
    delivery,
    publishing,
    quarantine,
    queries,
)
from chatsieve.plans.backfill import backfill
from chatsieve.plans.ordered_log import OrderedLog
from chatsieve.plans.reconcile import reconcile
from chatsieve.sources.day_table import DatePartitionedTable
from chatsieve.sources.folder_log import FolderLog
from chatsieve.sources.logs import ServiceLogs
from tests import model
from tests.helpers import (
    assert_matches_sql,
    at,
    frame,
    sort_rows,
    create_sequenced_df,
    encode_payload,
    records,
    rows,
)

SAMPLE_RECORDS = [
    ("friend", encode_payload("red sky", "me")),
    ("pest", encode_payload("hello", "me")),
    ("friend", None),
    ("friend", b'{"text":"\xff'),
    (None, encode_payload(None, "me")),
]


def make_rules(spark, blocks=(("me:pest", "spam"),), words=(("red", "yes"),)):
    return Rules.current(
        create_sequenced_df(spark, blocks, schemas.BLOCK_LOG),
        create_sequenced_df(spark, words, schemas.WORD_LOG),
    )


class FailingLog(FolderLog):
    def append(self, rows, token=None, note=None):
        raise OSError("disk full")


def test_moderation_counts_every_record_and_is_idempotent(spark, home):
    logs = ServiceLogs.create(home)
    job_args = (
        records(spark, SAMPLE_RECORDS),
        make_rules(spark),
        logs.output,
        logs.quarantine,
        "monday",
    )
    for _ in range(2):
        counts = delivery.moderate_records(*job_args)
        assert counts == delivery.OutcomeCounts(
            invalid=1, empty=1, blocked=1, masked=1, clean=1
        )
        assert rows(
            logs.output.read(), "seq", "topic", "record_key", "record_value"
        ) == [
            (0, "filtered-messages", b"friend", b'{"text":"*** sky","receiver":"me"}'),
            (4, "filtered-messages", None, b'{"text":null,"receiver":"me"}'),
        ]
        assert rows(logs.quarantine.read(), "seq", "record_value") == [
            (3, SAMPLE_RECORDS[3][1])
        ]


def test_strict_moderation_halts_only_partition_with_invalid_record(spark, home):
    logs = ServiceLogs.create(home)
    raw_df = records(spark, SAMPLE_RECORDS).unionByName(
        records(spark, SAMPLE_RECORDS[:3], first=9, partition=1)
    )
    report_df = delivery.moderate_until_invalid(raw_df, make_rules(spark), logs.output)
    assert rows(report_df) == [(0, 3, 1, 1, 1, 1, 2), (1, None, 1, 1, 1, 1, 0)]
    assert rows(logs.output.read(), "partition_id", "seq") == [(0, 0), (1, 9)]
    with pytest.raises(delivery.InvalidRecordError, match="partition 0 at seq 3$"):
        delivery.fail_if_halted(report_df)


def test_auditing_does_not_change_the_output(spark, home):
    baseline_logs = ServiceLogs.create(home / "plain")
    audited_logs = ServiceLogs.create(home / "audited")
    raw_df = records(spark, SAMPLE_RECORDS)
    rules = make_rules(spark)
    delivery.moderate_records(
        raw_df, rules, baseline_logs.output, baseline_logs.quarantine
    )
    audit_log = FolderLog(home / "audit", delivery.AUDIT_SCHEMA)
    counts = delivery.moderate_with_audit(
        raw_df, rules, audited_logs.output, audited_logs.quarantine, audit_log
    )
    assert counts == {"received": 4, "delivered": 2}
    assert rows(audited_logs.output.read()) == rows(baseline_logs.output.read())
    assert rows(audited_logs.quarantine.read()) == rows(baseline_logs.quarantine.read())


def test_publishing_appends_in_order_and_partitions_by_key(spark, home):
    log = ServiceLogs.create(home).blocks
    requests = [("a", "b", "spam"), (None, "b", ""), ("a", "b", None)]
    first_batch_df = create_sequenced_df(spark, requests, schemas.BLOCK_REQUEST)
    publishing.publish_blocks(
        first_batch_df.unionByName(first_batch_df).repartition(3), log
    )
    publishing.publish_blocks(
        create_sequenced_df(spark, requests[:1], schemas.BLOCK_REQUEST, first=3), log
    )
    files = sorted(Path(log.location.path).glob("entry=*/*.parquet"))
    stored_rows = [
        row for file in files for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert [
        (row["seq"], row["record_key"], row["record_value"]) for row in stored_rows
    ] == [
        (0, b"a:b", b"spam"),
        (1, b"null:b", b""),
        (2, b"a:b", None),
        (3, b"a:b", b"spam"),
    ]
    assert (
        len({row["partition_id"] for row in stored_rows if row["record_key"] == b"a:b"})
        == 1
    )


def test_ordered_log_writes_contiguous_sorted_offsets_across_batches(spark, home):
    messages_df = spark.range(3000).select(
        (F.col("id") * 9973).alias("seq"),
        F.lit("2025-03-03").cast("timestamp_ntz").alias("ts"),
        F.when(F.col("id") % 3 == 0, "bot")
        .when(F.col("id") % 50 != 1, (F.col("id") % 1000).cast("string"))
        .alias("sender"),
        F.lit("me").alias("receiver"),
        F.lit("red").alias("text"),
    )
    log = OrderedLog(home / "ordered")
    rules = make_rules(spark)
    log.deliver(messages_df.filter(F.col("seq") < 9_000_000), rules)
    log.deliver(messages_df.filter(F.col("seq") >= 9_000_000), rules)

    total_rows = 0
    for partition_dir in Path(log.location.path).glob("partition_id=*"):
        files = sorted(partition_dir.glob("*/*.parquet"))
        stored_rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert [row["seq"] for row in stored_rows] == list(range(len(stored_rows)))
        assert stored_rows == sorted(stored_rows, key=lambda row: row["message_seq"])
        total_rows += len(stored_rows)
    assert total_rows == 3000

    sender_partitions = set(
        rows(log.messages().dropna(subset="sender"), "sender", "out_partition")
    )
    assert len(sender_partitions) == len(dict(sender_partitions))
    assert (
        max(Counter(dict(sender_partitions).values()).values())
        <= len(sender_partitions) / 6
    )


def test_ordered_log_contains_delivered_messages(spark, odd_tables):
    assert_matches_sql(
        queries.write_messages(spark, odd_tables).drop("out_partition", "out_offset"),
        "SELECT * FROM ${mask_words} SEMI JOIN ${drop_blocked} USING (seq)",
        odd_tables,
    )


def test_backfill_overwrites_only_partitions_in_date_range(spark, home):
    raw_records = [
        (0, 0, "messages", at(days=0), b"friend", encode_payload("red", "me")),
        (1, 0, "messages", at(days=1), b"pest", encode_payload("red", "me")),
        (
            2,
            0,
            "messages",
            at(days=3, microseconds=-1),
            b"friend",
            encode_payload("red", "me"),
        ),
        (3, 0, "messages", at(days=3), b"pest", encode_payload("red", "me")),
        (4, 0, "messages", at(days=1), b"pest", b"{"),
    ]
    table = DatePartitionedTable(home / "history")
    quarantine_log = ServiceLogs.create(home).quarantine
    raw_df = frame(spark, raw_records, schemas.RECORD)
    empty_blocks_df = frame(spark, [], schemas.BLOCK_LOG)
    empty_words_df = frame(spark, [], schemas.WORD_LOG)
    backfill(raw_df, empty_blocks_df, empty_words_df, table, quarantine_log)
    assert table.read().count() == 4

    blocks_df = create_sequenced_df(spark, [("me:pest", "spam")], schemas.BLOCK_LOG)
    words_df = create_sequenced_df(spark, [("red", "yes")], schemas.WORD_LOG)
    backfill(
        raw_df,
        blocks_df,
        words_df,
        table,
        quarantine_log,
        date(2025, 3, 4),
        date(2025, 3, 5),
    )
    assert rows(spark.read.parquet(table.location.path), "seq", "sent_on", "text") == [
        (0, date(2025, 3, 3), "red"),
        (2, date(2025, 3, 5), "***"),
        (3, date(2025, 3, 6), "red"),
    ]
    assert rows(quarantine_log.read(), "seq") == [(4,)]


def test_remoderation_applies_current_rules_and_is_idempotent(spark, home, odd_tables):
    tables = Tables(spark, odd_tables)
    archive_table = archive.archive_table(home / "archive")
    rules = Rules.current(tables.block_log, tables.word_log)
    archive.initialize_archive(
        archive_table, tables.chat_messages, tables.block_log, tables.word_log
    )
    assert archive.remoderate(archive_table, tables.chat_messages, rules).count() > 0
    assert rows(archive_table.read()) == rows(rules.moderate(tables.chat_messages))
    assert archive.remoderate(archive_table, tables.chat_messages, rules).count() == 0


def test_block_updates_are_merged_once(spark, home):
    table = block_store.block_table(home / "blocks")
    log_df = create_sequenced_df(
        spark, [("a", "x"), ("b", "x"), ("c", "x")], schemas.BLOCK_LOG
    )
    block_store.initialize_block_table(table, log_df)
    changes = [("a", None), ("b", b""), ("d", b"y"), ("e", None), (None, b"y")]
    updates_df = records(spark, changes, first=2**33, topic=schemas.BLOCKS_TOPIC)
    assert rows(block_store.merge_block_updates(table, updates_df)) == [
        ("a", None, "deleted"),
        ("b", "", "updated"),
        ("c", "x", "unchanged"),
        ("d", "y", "inserted"),
    ]

    later_updates_df = records(
        spark, [("d", None)], partition=1, topic=schemas.BLOCKS_TOPIC
    )
    block_store.merge_block_updates(table, later_updates_df)
    rerun_df = block_store.merge_block_updates(
        table, updates_df.unionByName(later_updates_df)
    )
    assert rows(rerun_df) == [("b", "", "unchanged"), ("c", "x", "unchanged")]
    assert rows(table.read()) == [("b", ""), ("c", "x")]
    assert block_store.get_applied_offsets(table) == {0: 2**33 + 4, 1: 0}


def test_compaction_preserves_current_blocks(spark, odd_tables):
    log_df = Tables(spark, odd_tables).block_log
    assert rows(get_current_blocks(block_store.compact_log(log_df))) == rows(
        get_current_blocks(log_df)
    )


def test_compaction_retains_tombstones_for_exactly_one_day(spark):
    log_rows = [
        (0, at(microseconds=-1), "too old", None),
        (1, at(), "a day old", None),
        (2, at(days=1), None, "the newest row, although it has no key"),
    ]
    compacted_df = block_store.compact_log(frame(spark, log_rows, schemas.BLOCK_LOG))
    assert rows(compacted_df) == [log_rows[1]]


def test_interrupted_or_repeated_replay_delivers_exactly_once(spark, home):
    logs = ServiceLogs.create(home)
    invalid_records = [
        ("friend", encode_payload("red", "me", client="web")),
        ("pest", encode_payload("hi", "me", meta={"retry": 1})),
        ("friend", b'{"text":"hi","client":"web"}'),
    ]
    logs.quarantine.append(get_invalid_records(records(spark, invalid_records)))
    with pytest.raises(OSError, match="disk full"):
        quarantine.replay_quarantine(
            logs.quarantine, make_rules(spark), FailingLog(home / "broken")
        )
    for _ in range(2):
        quarantine.replay_quarantine(
            logs.quarantine, make_rules(spark, [], []), logs.output
        )
        assert rows(decode_messages(logs.output.read()), "seq", "text") == [(0, "***")]
    unrecovered_df = quarantine.get_unrecovered_records(logs.quarantine)
    assert rows(unrecovered_df, "record_value") == [(invalid_records[2][1],)]


@pytest.mark.parametrize("tables", ["odd_tables", "medium_tables"])
def test_replay_outcomes_match_reference_model(spark, request, tables):
    dataset = Tables(spark, request.getfixturevalue(tables))
    blocks = model.table_as_of(dataset.block_log.collect())
    words = model.active_words_as_of(dataset.word_log.collect())

    def get_expected_outcome(record):
        if not (message := model.recover_payload(record.record_value)):
            return "rejected", None, None, None
        text, receiver = message
        sender = (
            None
            if record.record_key is None
            else record.record_key.decode(errors="replace")
        )
        if model.block_key(receiver, sender) in blocks:
            return "blocked", None, None, None
        return "delivered", sender, receiver, model.mask(text, words)

    expected = sort_rows(
        (record.partition_id, record.seq, *get_expected_outcome(record))
        for record in dataset.message_records.collect()
        if model.decode(record.record_value)[0] == "invalid"
    )
    assert rows(queries.replay_quarantine(spark, dataset.folder)) == expected


def test_reconciliation_reports_missing_duplicate_and_incorrectly_masked_messages(
    spark,
):
    raw_df = records(
        spark,
        ((None, encode_payload(text, "me")) for text in ("ok", "lost", "twice", "red")),
    )
    output_rows = [(0, "ok"), (2, "twice"), (2, "twice"), (3, "red")]
    output_df = frame(
        spark,
        ((0, at(seconds=n), None, "me", text) for n, text in output_rows),
        schemas.MESSAGE,
    )
    log_df = encode_messages(output_df).withColumn("partition_id", F.lit(5))
    assert rows(
        reconcile(raw_df, make_rules(spark), log_df), "text", "expected", "found"
    ) == [
        ("***", 1, 0),
        ("lost", 1, 0),
        ("red", 0, 1),
        ("twice", 1, 2),
    ]
