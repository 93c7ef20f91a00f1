"""Moderation rules that are refreshed from their changelogs while a stream runs.

A stream-static join would never see new files, so the logs are listed again for every
micro-batch. Each new entry is read once and merged into a table of the latest updates, which is
stored in the checkpoint and so survives a restart. The checkpoint also records which entries a
batch consumed, so a retry gets the same rules. A log may contain typed rows or raw records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsieve.functions.keys import block_key
from chatsieve.operators.blocking import is_block
from chatsieve.operators.changelog import get_latest_by_key, normalize_changelog
from chatsieve.operators.dictionary import Dictionary
from chatsieve.operators.moderation import Rules
from chatsieve.sources.folder_log import FolderLog
from chatsieve.sources.keyed_table import KeyedTable
from chatsieve.streaming.runner import MicroBatch

# A large block table is filtered by the batch's join keys before any shuffle. The keys are
# broadcast as one 8-byte hash each, so this only applies to batches of a bounded size.
LARGE_LOG_BYTES = 16 * 1024 * 1024
MAX_BROADCAST_KEYS = 2_000_000


class LiveRules:
    """Provides the current blocks and forbidden words for each micro-batch of messages."""

    def __init__(
        self, block_log: FolderLog, word_log: FolderLog, max_tail: int = 16
    ) -> None:
        self._blocks = LiveBlocks(block_log, max_tail)
        self._words = LiveWords(word_log, max_tail)

    def for_batch(self, batch: MicroBatch) -> Rules:
        return Rules.from_tables(
            self._blocks.for_batch(batch), self._words.for_batch(batch)
        )


class LiveWords:
    """Provides the dictionary for each micro-batch, rebuilding it only after an update."""

    def __init__(self, log: FolderLog, max_tail: int = 16) -> None:
        self._edits = LatestUpdates(log, "word", "flag", max_tail)
        self._dictionary: Dictionary | None = None

    def for_batch(self, batch: MicroBatch) -> Dictionary:
        table, has_changed = self._edits.catch_up(batch)
        if self._dictionary is None or has_changed:
            if self._dictionary is not None:
                self._dictionary.release()
            self._dictionary = Dictionary.current(table.read())
        return self._dictionary


class LiveBlocks:
    """Provides the blocks for each micro-batch, reading only a few buckets for a small batch."""

    def __init__(self, log: FolderLog, max_tail: int) -> None:
        self._updates = LatestUpdates(log, "block_key", "reason", max_tail)

    def for_batch(self, batch: MicroBatch) -> DataFrame:
        """Return active blocks, including at least those that match the batch's messages."""
        table, _ = self._updates.catch_up(batch)
        batch_keys = batch.rows.select(block_key().alias("block_key"))
        blocks = table.read_buckets(batch_keys).filter(is_block())
        if table.size() > LARGE_LOG_BYTES and batch.size <= MAX_BROADCAST_KEYS:
            key_hashes = batch_keys.select(
                F.xxhash64("block_key").alias("wanted")
            ).distinct()
            join_condition = F.xxhash64("block_key") == F.col("wanted")
            blocks = blocks.join(F.broadcast(key_hashes), join_condition, "left_semi")
        return blocks


class LatestUpdates:
    """Tracks the latest update per key, including tombstones, across the batches of one stream.

    The table consists of a snapshot and at most ``max_tail`` deltas. Every merge records its
    source log entries.
    """

    def __init__(self, log: FolderLog, key: str, value: str, max_tail: int) -> None:
        self._log = log.existing()
        self._key = key
        self._value = value
        self._max_tail = max_tail
        self._merged: set[str] | None = None

    def catch_up(self, batch: MicroBatch) -> tuple[KeyedTable, bool]:
        """Merge new log entries into the table.

        Return the table as of the batch's first attempt, and whether there were new entries.
        """
        key, value = self._key, self._value
        schema = f"seq BIGINT, ts TIMESTAMP_NTZ, {key} STRING, {value} STRING"
        table = KeyedTable(
            batch.checkpoint / "rules" / key, schema, [key], self._max_tail, [key]
        )
        if self._merged is None:
            self._merged = {entry for entries in table.notes() for entry in entries}

        new_entries = batch.remember(f"new-{key}-entries", self._unmerged)
        if new_entries and not table.holds(batch.token):
            updates = normalize_changelog(self._log.read(new_entries), key, value)
            if table.exists():
                # An entry can arrive late, so a stored update may supersede the incoming ones.
                updates = updates.unionByName(table.read(matching=updates.select(key)))
            table.merge(
                get_latest_by_key(updates, key, value),
                token=batch.token,
                note=new_entries,
            )
        self._merged.update(new_entries)
        return table, bool(new_entries)

    def _unmerged(self) -> list[str]:
        return [entry for entry in self._log.entries() if entry not in self._merged]
