"""Reprocess quarantined records that are invalid only because of extra JSON fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsieve import schemas
from chatsieve.functions.payloads import is_recoverable
from chatsieve.operators.codec import decode_valid_records, encode_messages
from chatsieve.operators.moderation import Rules
from chatsieve.sources.folder_log import FolderLog

_POSITION_COLUMNS = ["partition_id", "seq"]
_MESSAGE_COLUMNS = ["sender", "receiver", "text"]


def replay_quarantine(quarantine: FolderLog, rules: Rules, output: FolderLog) -> None:
    """Moderate the recoverable records that no earlier replay has processed.

    Their outcomes are committed to a ledger first and delivered from there, one append per ledger
    entry. Each message is therefore delivered exactly once, even if a replay is interrupted or rerun.
    """
    ledger = _open_ledger(quarantine)
    pending = get_unrecovered_records(quarantine).dropDuplicates(_POSITION_COLUMNS)
    recovered = decode_valid_records(
        pending.filter(is_recoverable(F.col("record_value")))
    )
    moderated = rules.lookup_blocks(rules.dictionary.mask(recovered))
    is_allowed = F.col("block_reason").isNull()
    redacted_columns = {
        name: F.when(is_allowed, F.col(name)) for name in _MESSAGE_COLUMNS
    }
    outcome = F.when(is_allowed, "delivered").otherwise("blocked")
    ledger.append(moderated.withColumns({**redacted_columns, "outcome": outcome}))

    delivered_tokens = output.tokens()
    for token, entry in ledger.tokens().items():
        if token not in delivered_tokens:
            delivered = ledger.read([entry]).filter(F.col("outcome") == "delivered")
            output.append(encode_messages(delivered), token)


def get_unrecovered_records(quarantine: FolderLog) -> DataFrame:
    """Return the records that no replay has recovered, with their original bytes."""
    return quarantine.read().join(
        _open_ledger(quarantine).read(), _POSITION_COLUMNS, "left_anti"
    )


def get_replay_outcomes(quarantine: FolderLog) -> DataFrame:
    """Return each quarantined record's outcome: ``delivered``, ``blocked`` or ``rejected``."""
    recovered = (
        _open_ledger(quarantine)
        .read()
        .select(*_POSITION_COLUMNS, "outcome", *_MESSAGE_COLUMNS)
    )
    rejected = get_unrecovered_records(quarantine).select(
        *_POSITION_COLUMNS, F.lit("rejected").alias("outcome")
    )
    return recovered.unionByName(rejected.distinct(), allowMissingColumns=True)


def _open_ledger(quarantine: FolderLog) -> FolderLog:
    schema = f"partition_id INT, {schemas.MESSAGE}, outcome STRING"
    return FolderLog(quarantine.location / "_recovered", schema)
