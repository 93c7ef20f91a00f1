"""End-to-end entry points for running the application on folder logs or Kafka topics."""

from __future__ import annotations

from dataclasses import replace
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chatsieve.plans.delivery import RecordSink
from chatsieve.plans.publishing import PendingInputs, publish_to_logs
from chatsieve.sources.files import Location
from chatsieve.sources.folder_log import FolderLog
from chatsieve.sources.logs import ServiceLogs
from chatsieve.streaming.live_rules import LiveRules
from chatsieve.streaming.runner import MicroBatch, StreamRunner
from chatsieve.streaming.service import start_service


class RecordSource(Protocol):
    """A streaming source of records: a ``Topic`` or a ``FolderLog``."""

    def stream(self) -> DataFrame: ...


def publish_and_moderate(
    root: Location,
    block_requests: DataFrame,
    word_edits: DataFrame,
    messages: DataFrame,
    token: str | None = None,
) -> ServiceLogs:
    """Create the logs, publish rules and then messages, and moderate all unprocessed messages.

    Rules are published before the first message, so they apply to every message. With a ``token``,
    publishing is idempotent across reruns.
    """
    logs = ServiceLogs.create(root)
    publish_to_logs(PendingInputs(block_requests, word_edits, messages), logs, token)
    rules = LiveRules(logs.blocks, logs.words)
    runner = StreamRunner(root / "checkpoint")
    service = start_service(
        logs.messages.stream(), rules, logs.output, logs.quarantine, runner
    )
    service.awaitTermination()
    return logs


def start_topic_service(
    messages: RecordSource,
    blocks: RecordSource,
    words: RecordSource,
    output: RecordSink,
    quarantine: RecordSink | None,
    runner: StreamRunner,
) -> list[StreamingQuery]:
    """Start the topic-to-topic moderation service and return its streaming queries.

    Both rule topics are mirrored into the checkpoint folder, so that neither a micro-batch nor a
    restart has to read them from the broker again. The mirrors catch up before the first message
    is moderated.
    """
    mirror_queries, mirrors = [], []
    for name, topic in (("blocks", blocks), ("words", words)):
        mirror = FolderLog(runner.checkpoint / f"{name}-mirror").create()
        _start_mirror(
            topic, mirror, replace(runner.part(name), every=None)
        ).awaitTermination()
        if runner.every:
            mirror_queries.append(_start_mirror(topic, mirror, runner.part(name)))
        mirrors.append(mirror)
    rules = LiveRules(*mirrors)
    service = start_service(
        messages.stream(), rules, output, quarantine, runner.part("service")
    )
    return [service, *mirror_queries]


def _start_mirror(
    topic: RecordSource, mirror: FolderLog, runner: StreamRunner
) -> StreamingQuery:
    def append_batch(batch: MicroBatch) -> None:
        mirror.append(batch.rows, batch.token)

    return runner.each_batch(topic.stream(), append_batch)
