"""Moderate raw records into an output log in permissive, strict or audited mode."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from chatsieve.functions.payloads import EMPTY, INVALID
from chatsieve.operators import codec
from chatsieve.operators.moderation import (
    BLOCKED,
    MASKED,
    Rules,
    is_delivered,
    outcome_counts,
)
from chatsieve.sources.commits import DIVERTED
from chatsieve.sources.folder_log import FolderLog
from chatsieve.sources.workspace import materialize

AUDIT_SCHEMA = (
    "partition_id INT, seq BIGINT, ts TIMESTAMP_NTZ, stage STRING, has_message BOOLEAN, "
    "sender STRING, receiver STRING, text STRING"
)

_MAX_REPORTED_PARTITIONS = 100

logger = logging.getLogger(__name__)


class RecordSink(Protocol):
    """A sink that supports appending records: a ``FolderLog``, ``OrderedLog`` or ``Topic``."""

    def append(self, rows: DataFrame, token: str | None = None) -> bool: ...


class InvalidRecordError(RuntimeError):
    """Raised when a strict job encounters an invalid payload."""


@dataclass(frozen=True)
class OutcomeCounts:
    """Record counts by moderation outcome."""

    invalid: int
    empty: int
    blocked: int
    masked: int
    clean: int

    @property
    def delivered(self) -> int:
        return self.masked + self.clean

    @property
    def received(self) -> int:
        return self.invalid + self.empty + self.blocked + self.delivered


def moderate_records(
    records: DataFrame,
    rules: Rules,
    output: FolderLog,
    quarantine: RecordSink,
    token: str | None = None,
) -> OutcomeCounts:
    """Append the delivered messages to ``output`` and the invalid records to ``quarantine``.

    The records are read once. With a ``token``, the job is idempotent: a rerun completes any
    missing writes without creating duplicates.
    """
    moderated = rules.judge(codec.classify_records(records))
    observation = Observation()
    is_invalid = F.col("outcome") == INVALID
    raw_columns = ("topic", "record_key", "record_value")
    to_write = moderated.observe(observation, *outcome_counts()).filter(
        is_delivered() | is_invalid
    )
    encoded = codec.encode_messages(
        to_write.withColumns({DIVERTED: is_invalid, "raw": F.struct(*raw_columns)})
    )
    routed = encoded.withColumns(
        {
            name: F.when(is_invalid, F.col("raw")[name]).otherwise(F.col(name))
            for name in raw_columns
        }
    )
    written = output.append(
        routed,
        token,
        divert=lambda df: quarantine.append(codec.get_invalid_records(df), token),
    )
    counts = _get_outcome_counts(moderated, observation if written else None)
    logger.info(
        "received %d, delivered %d: %s", counts.received, counts.delivered, counts
    )
    return counts


def deliver(
    moderated: DataFrame, output: RecordSink, token: str | None = None
) -> OutcomeCounts:
    """Append the deliverable records to ``output``, counting all outcomes in the same pass.

    An output record keeps the ``partition_id``, ``seq`` and ``ts`` of its input record.
    """
    observation = Observation()
    delivered = moderated.observe(observation, *outcome_counts()).filter(is_delivered())
    written = output.append(codec.encode_messages(delivered), token)
    return _get_outcome_counts(moderated, observation if written else None)


def moderate_until_invalid(
    records: DataFrame, rules: Rules, output: RecordSink, token: str | None = None
) -> DataFrame:
    """Moderate each log partition up to its first invalid record and report per partition.

    ``stop_seq`` is the position of that record, or null, and ``unprocessed`` counts the records
    from that position onward. Pass the report to ``fail_if_halted`` to raise an error if any
    partition halted. With a ``token``, the job is idempotent.
    """
    partitions = materialize(
        find_first_invalid(codec.validate_records(records)), "stops"
    )
    before_stop = records.join(partitions, "partition_id").filter(
        F.col("stop_seq").isNull() | (F.col("seq") < F.col("stop_seq"))
    )
    moderated = rules.judge(codec.classify_records(before_stop))
    moderated = materialize(
        moderated.select(
            "partition_id", "seq", "ts", "sender", "receiver", "text", "outcome"
        ),
        "judged",
    )
    deliver(moderated, output, token)

    counts = moderated.groupBy("partition_id").agg(
        F.count("*").alias("processed"),
        F.count_if(is_delivered()).alias("delivered"),
        *outcome_counts(),
    )
    return (
        partitions.join(counts, "partition_id", "left")
        .fillna(0, counts.columns)
        .withColumn("unprocessed", F.col("records") - F.col("processed"))
        .select(
            "partition_id",
            "stop_seq",
            "delivered",
            MASKED,
            BLOCKED,
            EMPTY,
            "unprocessed",
        )
    )


def find_first_invalid(validated: DataFrame) -> DataFrame:
    """Return each partition's record count and the first ``seq`` with an invalid ``status``."""
    return validated.groupBy("partition_id").agg(
        F.count("*").alias("records"),
        F.min(F.when(F.col("status") == INVALID, F.col("seq"))).alias("stop_seq"),
    )


def fail_if_halted(partitions: DataFrame) -> None:
    """Raise ``InvalidRecordError`` if any partitions halted, with the count and first positions."""
    halted = partitions.filter(F.col("stop_seq").isNotNull()).orderBy("partition_id")
    stop_positions = halted.select("partition_id", "stop_seq").take(
        _MAX_REPORTED_PARTITIONS
    )
    if stop_positions:
        details = ", ".join(
            f"partition {partition} at seq {seq}" for partition, seq in stop_positions
        )
        raise InvalidRecordError(
            f"invalid records halted {halted.count()} of {partitions.count()} partitions: {details}"
        )


def moderate_with_audit(
    records: DataFrame,
    rules: Rules,
    output: RecordSink,
    quarantine: RecordSink,
    audit: FolderLog,
    token: str | None = None,
) -> dict[str, int]:
    """Moderate like ``moderate_records``, also storing each message as received and as delivered.

    The audit table holds unmasked text, so restrict access to it. Returns the row count per stage.
    """
    token = token or uuid.uuid4().hex
    moderated = rules.judge(codec.classify_records(records))
    observation = Observation()
    written = audit.append(
        build_audit_trail(moderated.observe(observation, *outcome_counts())),
        token,
        divert=lambda df: quarantine.append(codec.unpack_invalid_records(df), token),
    )
    audit_trail = audit.read([audit.tokens()[token]])
    output.append(
        codec.encode_messages(audit_trail.filter(F.col("stage") == "delivered")), token
    )
    if written:
        counts = OutcomeCounts(**observation.get)
        stage_counts = {
            "received": counts.received - counts.invalid,
            "delivered": counts.delivered,
        }
    else:
        stage_counts = {
            "received": 0,
            "delivered": 0,
            **dict(audit_trail.groupBy("stage").count().collect()),
        }
    logger.info("received %(received)d, delivered %(delivered)d", stage_counts)
    return stage_counts


def build_audit_trail(moderated: DataFrame) -> DataFrame:
    """Return one row per record and stage reached, flagging invalid records for quarantine."""

    def build_stage(name: str, text_column: str) -> Column:
        return F.struct(F.lit(name).alias("stage"), F.col(text_column).alias("text"))

    is_invalid = F.col("outcome") == INVALID
    received = build_stage("received", "original_text")
    delivered = build_stage("delivered", "text")
    stages = (
        F.when(is_delivered(), F.array(received, delivered))
        .when(is_invalid, F.array(build_stage(INVALID, "text")))
        .otherwise(F.array(received))
    )
    flags = (F.col("outcome") != EMPTY).alias("has_message"), is_invalid.alias(DIVERTED)
    return codec.pack_invalid_records(moderated, is_invalid).select(
        "partition_id", "seq", "ts", *flags, "sender", "receiver", F.inline(stages)
    )


def _get_outcome_counts(
    moderated: DataFrame, observation: Observation | None
) -> OutcomeCounts:
    """Return the counts observed during the write, or recompute them if the write was skipped."""
    counts = (
        observation.get
        if observation
        else moderated.agg(*outcome_counts()).first().asDict()
    )
    return OutcomeCounts(**counts)
