"""Look up which receivers have blocked which senders, currently or as of a message's timestamp.

Blocks are directional. Any non-null reason blocks, even ``no`` or the empty string; only a delete
removes a block. The block table grows with the number of accounts, so a broadcast is never forced:
Spark broadcasts it while it is small and otherwise splits skewed join keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsieve.functions.keys import block_key, is_valid_block_key
from chatsieve.operators import changelog
from chatsieve.operators.history import ChangelogHistory
from chatsieve.operators.joins import skewed_join


def get_current_blocks(block_log: DataFrame) -> DataFrame:
    """Return the active blocks after applying the full log: ``block_key, reason, seq, ts``."""
    return changelog.get_current_state(block_log, "block_key", "reason")


def build_block_history(block_log: DataFrame) -> ChangelogHistory:
    """Build the version history of the block table."""
    return ChangelogHistory(block_log, "block_key", "reason")


def is_block() -> Column:
    """Return whether the ``reason`` column marks its key as blocked."""
    return F.col("reason").isNotNull()


def parse_block_pairs(blocks: DataFrame) -> DataFrame:
    """Return ``blocker``, ``blocked`` and ``ts`` for blocks between two different accounts.

    Keys with no colon, multiple colons or an empty account cannot be attributed and are dropped.
    """
    key_parts = F.split("block_key", ":")
    return (
        blocks.filter(is_valid_block_key(F.col("block_key")))
        .select(
            F.get(key_parts, 0).alias("blocker"),
            F.get(key_parts, 1).alias("blocked"),
            "ts",
        )
        .filter(F.col("blocker") != F.col("blocked"))
    )


def with_block_key(messages: DataFrame) -> DataFrame:
    """Add the ``block_key`` under which the receiver would block the sender."""
    return messages.withColumn("block_key", block_key())


def lookup_blocks(messages: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add ``block_reason`` from a block table; null where the message is not blocked."""
    reasons = blocks.select(
        F.col("block_key").alias("_key"), F.col("reason").alias("block_reason")
    )
    return skewed_join(_keyed(messages), reasons, "_key", how="left").drop("_key")


def drop_blocked(messages: DataFrame, blocks: DataFrame) -> DataFrame:
    """Drop messages that match an entry in the block table. ``messages`` may be a stream."""
    keys = blocks.select(F.col("block_key").alias("_key"))
    return skewed_join(_keyed(messages), keys, "_key", how="left_anti").drop("_key")


def lookup_blocks_as_of(
    messages: DataFrame, block_log: DataFrame, at: str = "ts"
) -> DataFrame:
    """Add the ``block_reason`` as of each message's timestamp; null if it was not blocked."""
    return _join_block_history(messages, block_log, at, "left")


def drop_blocked_as_of(
    messages: DataFrame, block_log: DataFrame, at: str = "ts"
) -> DataFrame:
    """Drop messages that were blocked as of their timestamp."""
    return _join_block_history(messages, block_log, at, "left_anti")


def _keyed(messages: DataFrame) -> DataFrame:
    return messages.withColumn("_key", block_key())


def _join_block_history(
    messages: DataFrame, block_log: DataFrame, at: str, how: str
) -> DataFrame:
    history = build_block_history(block_log)
    active_versions = history.versions().filter(is_block())
    joined = history.cells.join(
        _keyed(messages),
        active_versions.withColumnsRenamed(
            {"block_key": "_key", "reason": "block_reason"}
        ),
        "_key",
        at,
        how,
    )
    return joined.drop("_key", "valid_from", "valid_until")
