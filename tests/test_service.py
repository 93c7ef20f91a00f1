"""Streaming service tests for rule changes, restarts and failures. All messages are synthetic."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from chatsieve import Rules, decode_messages, encode_messages, schemas
from chatsieve.sources.folder_log import FolderLog
from chatsieve.sources.kafka import to_kafka_rows
from chatsieve.sources.logs import ServiceLogs
from chatsieve.streaming import application
from chatsieve.streaming.live_rules import LiveRules
from chatsieve.streaming.runner import StreamRunner, running
from chatsieve.streaming.service import start_service
from tests.helpers import create_sequenced_df, encode_payload, records, rows

VALID_RECORD = ("b", encode_payload("red sky", "a"))
MALFORMED_RECORD = ("b", b"{")


def start(logs, home, every=None, output=None, max_tail=16, **options):
    rules = LiveRules(logs.blocks, logs.words, max_tail)
    runner = StreamRunner(home / "checkpoint", every)
    options.setdefault("quarantine", logs.quarantine)
    return start_service(
        logs.messages.stream(), rules, output or logs.output, run=runner, **options
    )


def delivered(logs):
    return rows(decode_messages(logs.output.read()), "seq", "text")


def crash(*_):
    raise RuntimeError("power cut")


class CrashingLog(FolderLog):
    append = crash


@pytest.mark.parametrize("max_tail", [16, 0], ids=["from the log", "from snapshots"])
def test_rule_changes_affect_later_messages_only(spark, home, max_tail):
    logs, batch_metrics = ServiceLogs.create(home), []
    changes = [
        None,
        (logs.words, "red", b"yes"),
        (logs.blocks, "a:b", b"blocked"),
        (logs.blocks, "a:b", None),
        (logs.words, "red", b"no"),
    ]

    def record_metrics(batch_id, metrics):
        batch_metrics.append((batch_id, metrics.received, metrics.delivered))

    for steps in (range(3), range(3, 5)):
        service = start(
            logs, home, "50 milliseconds", max_tail=max_tail, report=record_metrics
        )
        with running(service):
            for step in steps:
                if changes[step]:
                    log, *update = changes[step]
                    log.append(records(spark, [update], first=step))
                logs.messages.append(records(spark, [VALID_RECORD], first=step))
                service.processAllAvailable()
        assert not service.isActive and service.exception() is None

    assert delivered(logs) == [
        (0, "red sky"),
        (1, "*** sky"),
        (3, "*** sky"),
        (4, "red sky"),
    ]
    assert batch_metrics == [(0, 1, 1), (1, 1, 1), (2, 1, 0), (3, 1, 1), (4, 1, 1)]


@pytest.mark.parametrize("failing", ["output", "quarantine", "report"])
def test_retried_batch_is_written_once_with_original_rules(spark, home, failing):
    logs = ServiceLogs.create(home)
    logs.messages.append(records(spark, [VALID_RECORD, MALFORMED_RECORD]))
    fault_options = {
        failing: crash if failing == "report" else CrashingLog(home / "unused")
    }
    with pytest.raises(StreamingQueryException, match="power cut"):
        start(logs, home, **fault_options).awaitTermination()

    logs.words.append(records(spark, [("red", b"yes")]))
    logs.messages.append(records(spark, [VALID_RECORD], first=2))
    for _ in range(2):
        start(logs, home).awaitTermination()
        assert delivered(logs) == [(0, "red sky"), (2, "*** sky")]
        assert rows(logs.quarantine.read(), "seq", "record_value") == [(1, b"{")]
        assert len(logs.output.entries()) == 2


def test_invalid_records_are_quarantined_when_batch_output_is_empty(spark, home):
    class NoopSink:
        def append(self, df, token=None):
            to_kafka_rows(df).write.format("noop").mode("append").save()
            return True

    logs = ServiceLogs.create(home)
    logs.messages.append(records(spark, [MALFORMED_RECORD]))
    start(logs, home, output=NoopSink()).awaitTermination()
    assert rows(logs.quarantine.read(), "record_value") == [(b"{",)]


def test_static_rules_apply_directly_to_stream(spark, home):
    logs = ServiceLogs.create(home)
    logs.messages.append(
        records(spark, [VALID_RECORD, MALFORMED_RECORD, ("c", VALID_RECORD[1])])
    )
    rules = Rules.current(
        create_sequenced_df(spark, [("a:c", "spam")], schemas.BLOCK_LOG),
        create_sequenced_df(spark, [("red", "yes")], schemas.WORD_LOG),
    )
    moderated_df = encode_messages(
        rules.moderate(decode_messages(logs.messages.stream()))
    )
    StreamRunner(home / "checkpoint").append_files(
        moderated_df, logs.output.location
    ).awaitTermination()
    assert delivered(logs) == [(0, "*** sky")]


def test_backlog_is_processed_in_bounded_batches(spark, home):
    logs, batch_sizes = ServiceLogs.create(home), []
    for seq in range(3):
        logs.messages.append(records(spark, [VALID_RECORD], seq).coalesce(1))
    backlog = logs.messages.stream(max_bytes_per_batch=1)
    StreamRunner(home / "run").each_batch(
        backlog, lambda batch: batch_sizes.append(batch.size)
    ).awaitTermination()
    assert batch_sizes == [1, 1, 1]


def test_batches_from_different_checkpoints_do_not_collide(spark, home):
    first_logs = ServiceLogs.create(home / "first")
    second_logs = ServiceLogs.create(home / "second")
    first_logs.messages.append(records(spark, [VALID_RECORD]))
    second_logs.messages.append(records(spark, [VALID_RECORD], first=1))
    start(first_logs, home / "first").awaitTermination()
    start(second_logs, home / "second", output=first_logs.output).awaitTermination()
    assert delivered(first_logs) == [(0, "red sky"), (1, "red sky")]


def test_invalid_record_fails_service_without_quarantine(spark, home):
    logs = ServiceLogs.create(home)
    logs.messages.append(records(spark, [VALID_RECORD, MALFORMED_RECORD], partition=4))
    with pytest.raises(StreamingQueryException, match="partition 4 at seq 1"):
        start(logs, home, quarantine=None).awaitTermination()
    assert delivered(logs) == []


def test_missing_rule_log_raises_file_not_found(home):
    with pytest.raises(FileNotFoundError):
        LiveRules(FolderLog(home / "mistyped"), ServiceLogs.create(home).words)


def test_restart_preserves_logs_and_moderates_only_new_messages(spark, home):
    def run_application(start_seq, requests, edits):
        return application.publish_and_moderate(
            home,
            create_sequenced_df(spark, requests, schemas.BLOCK_REQUEST, start_seq),
            create_sequenced_df(spark, edits, schemas.WORD_LOG, start_seq),
            create_sequenced_df(
                spark,
                [("b", "a", "red sky"), ("c", "a", "red sky")],
                schemas.MESSAGE,
                start_seq,
            ),
        )

    run_application(0, [("a", "c", "spam")], [("red", "yes")])
    assert delivered(run_application(10, [], [("sky", "yes")])) == [
        (0, "*** sky"),
        (10, "*** ***"),
    ]


def test_topic_service_loads_rules_at_startup_and_applies_updates(spark, home):
    logs = ServiceLogs.create(home)
    logs.words.append(records(spark, [("red", b"yes")]))
    logs.messages.append(records(spark, [VALID_RECORD]))
    runner = StreamRunner(home / "checkpoint", "50 milliseconds")
    topics = (logs.messages, logs.blocks, logs.words, logs.output)
    service, *mirror_queries = application.start_topic_service(
        *topics, logs.quarantine, runner
    )
    with running(service, *mirror_queries):
        service.processAllAvailable()
        logs.blocks.append(records(spark, [("a:b", b"spam")]))
        for query in mirror_queries:
            query.processAllAvailable()
        logs.messages.append(
            records(spark, [VALID_RECORD, ("c", VALID_RECORD[1])], first=1)
        )
        service.processAllAvailable()
    assert delivered(logs) == [(0, "*** sky"), (2, "*** sky")]
