"""Topic read and write tests using rows in the Kafka connector's schema. No broker is used.

All messages are synthetic.
"""

from __future__ import annotations

from datetime import datetime

from chatsieve import Rules, decode_messages, schemas
from chatsieve.operators.transactions import get_committed_records
from chatsieve.plans.publishing import PendingInputs, publish_to_topics
from chatsieve.plans.reconcile import reconcile
from chatsieve.sources.kafka import (
    KafkaTopic,
    FileBackedTopic,
    restore_source_positions,
    open_topic,
)
from chatsieve.streaming.application import start_topic_service
from chatsieve.streaming.runner import StreamRunner
from tests.helpers import at, frame, create_sequenced_df, records, rows


def test_reader_restores_source_position_and_timestamp_and_deduplicates_retries(
    spark, home
):
    dst_gap_ts = datetime(2025, 3, 9, 2, 30, 0, 1)
    data = [
        (2**40, 3, "out", dst_gap_ts, b"a", b"{}"),
        (2**40, 4, "out", at(), None, None),
    ]
    records_df = frame(spark, data, schemas.RECORD)
    topic = FileBackedTopic(home / "out").create()
    for token in ("first", "first", "another run"):
        topic.append(records_df, token)
    assert rows(topic.read(), "seq", "ts") == list(enumerate([dst_gap_ts, at()] * 3))
    assert rows(topic.read_once()) == [
        (*data[0], 0),
        (*data[0], 4),
        (*data[1], 1),
        (*data[1], 5),
    ]

    StreamRunner(home / "run").append_files(
        restore_source_positions(topic.follow()), home / "once"
    ).awaitTermination()
    assert spark.read.parquet((home / "once").path).count() == 4


def test_published_rules_override_stored_rules_and_are_applied_by_service(
    spark, home, monkeypatch
):
    topic_names = (
        schemas.MESSAGES_TOPIC,
        schemas.BLOCKS_TOPIC,
        schemas.WORDS_TOPIC,
        "out",
    )
    messages, blocks, words, output = (
        open_topic(spark, home.path, name) for name in topic_names
    )
    blocks.load(
        records(
            spark, [("a:b", b"spam"), ("a:c", None)], first=500, topic=topic_names[1]
        )
    )
    monkeypatch.setattr(FileBackedTopic, "max_record_bytes", 100)
    message_rows = [("b", "a", "red"), ("c", "a", "hi"), ("b", "a", "x" * 99)]
    pending = PendingInputs(
        create_sequenced_df(
            spark, [("a", "b", None), ("a", "c", "rude")], schemas.BLOCK_REQUEST
        ),
        create_sequenced_df(spark, [("red", "no"), ("red", "yes")], schemas.WORD_LOG),
        create_sequenced_df(spark, message_rows, schemas.MESSAGE),
    )
    publish_result = publish_to_topics(spark, pending, home.path)
    assert rows(
        publish_result.receipts, "topic", "seq", "log_offset", "replaced_value"
    ) == [
        ("blocked-users", 0, 502, "spam"),
        ("blocked-users", 1, 503, None),
        ("forbidden-words", 0, 0, None),
        ("forbidden-words", 1, 1, "no"),
        ("messages", 0, 0, None),
        ("messages", 1, 1, None),
    ]
    assert rows(publish_result.unsent) == [("messages", 2, 126)]

    runner = StreamRunner(home / "checkpoint")
    start_topic_service(messages, blocks, words, output.create(), None, runner)[
        0
    ].awaitTermination()
    assert rows(decode_messages(output.read()), "sender", "text") == [("b", "***")]
    rules = Rules.current(
        create_sequenced_df(spark, [("a:c", "rude")], schemas.BLOCK_LOG),
        pending.word_edits,
    )
    assert rows(reconcile(messages.read(), rules, output.read())) == []


def test_address_without_path_opens_kafka_topic(spark):
    topic = open_topic(
        spark, "one.example:9092", "messages", {"kafka.max.request.size": "2512"}
    )
    assert isinstance(topic, KafkaTopic) and topic.max_record_bytes == 2000


def test_reads_only_committed_records_before_first_open_transaction(spark):
    # (partition, producer ID, transaction marker, visible to consumers)
    log = [
        (0, 1, None, True),
        (0, 2, None, False),
        (0, None, None, True),
        (1, 1, None, False),
        (0, 2, "abort", False),
        (0, 1, "commit", False),
        (0, 1, "abort", False),
        (0, 2, None, True),
        (0, 3, None, False),
        (0, None, None, False),
        (0, 2, "commit", False),
        (2, None, None, True),
    ]
    broker_rows = (
        (seq, row[0], "messages", at(), None, None, *row[1:3])
        for seq, row in enumerate(log)
    )
    committed_df = get_committed_records(
        frame(spark, broker_rows, schemas.BROKER_RECORD)
    )
    assert rows(committed_df, "seq") == [
        (seq,) for seq, row in enumerate(log) if row[-1]
    ]
