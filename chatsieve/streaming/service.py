"""Streaming service that moderates raw records against live rules and delivers the messages."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatsieve.functions.payloads import INVALID
from chatsieve.operators.codec import classify_records, get_invalid_records
from chatsieve.plans.delivery import (
    RecordSink,
    OutcomeCounts,
    deliver,
    fail_if_halted,
    find_first_invalid,
)
from chatsieve.streaming.live_rules import LiveRules
from chatsieve.streaming.runner import MicroBatch, StreamRunner

logger = logging.getLogger(__name__)


def log_batch(number: int, tally: OutcomeCounts) -> None:
    """Log a micro-batch's counts, without message text. This is the default ``report`` callback."""
    logger.info(
        "batch %d: received %d, delivered %d", number, tally.received, tally.delivered
    )


def start_service(
    records: DataFrame,
    rules: LiveRules,
    output: RecordSink,
    quarantine: RecordSink | None,
    run: StreamRunner,
    report: Callable[[int, OutcomeCounts], None] = log_batch,
) -> StreamingQuery:
    """Moderate a stream of raw records. Rule changes take effect in the next micro-batch.

    Folder logs receive each record exactly once across restarts and crashes: a batch's records
    and rules are checkpointed before anything is written, and each append is idempotent.
    Without a ``quarantine``, an invalid record fails the query before any of its batch is
    delivered.

    An ``OrderedLog`` as ``output`` also preserves per-sender order, provided that every partition
    of ``records`` arrives in order, as from a topic or ``FolderLog.stream_whole_entries``.
    """

    def moderate_batch(batch: MicroBatch) -> None:
        if quarantine is None:
            fail_if_halted(find_first_invalid(batch.rows))
        counts = deliver(rules.for_batch(batch).judge(batch.rows), output, batch.token)
        if counts.invalid:
            invalid_records = batch.rows.filter(F.col("status") == INVALID)
            quarantine.append(get_invalid_records(invalid_records), batch.token)
        report(batch.number, counts)

    return run.each_batch(classify_records(records), moderate_batch)
