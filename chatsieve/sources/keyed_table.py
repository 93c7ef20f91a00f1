"""A Parquet table with upserts and deletes by key."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.sources.files import Location
from chatsieve.sources.folder_log import FolderLog

NUM_BUCKETS = 1 << 16
# Skip pruning above this many buckets or for small tables: most pages would be read anyway.
MAX_LOOKUP_BUCKETS = 4096
SMALL_TABLE_BYTES = 1024 * 1024
# Compaction writes a new snapshot once the deltas reach this fraction of the snapshot's size.
SNAPSHOT_AT = 0.25

_SNAPSHOT = "snapshot"
_COMPACTED = "folded"


class KeyedTable:
    """A merge-on-read table: a snapshot plus deltas, each committed atomically and at most once.

    A merge writes only a delta of changed rows. A read applies the deltas to the snapshot, without
    shuffling the snapshot as long as they are small. After ``max_changes`` merges, the deltas are
    compacted into one, or into a new snapshot once they are large, and the superseded entries are
    no longer read. Keys must not be null.

    With ``lookup_by``, rows are sorted by a hash bucket of those key columns, so that a lookup of
    a few keys skips all other row groups and pages.
    """

    def __init__(
        self,
        location: Location,
        schema: str,
        keys: Sequence[str],
        max_changes: int = 32,
        lookup_by: Sequence[str] = (),
    ) -> None:
        self._log = FolderLog(
            location, f"{schema}, _version BIGINT, _deleted BOOLEAN, _bucket INT"
        )
        self._keys = list(keys)
        self._max_changes = max_changes
        self._lookup_by = list(lookup_by)
        self.columns = self._log.schema.names[:-3]

    def exists(self) -> bool:
        return bool(self._log.entries())

    def holds(self, token: str) -> bool:
        """Return whether a merge was committed with ``token``."""
        return self._log.holds(token)

    def last_note(self) -> Any:
        return self._log.last_note()

    def notes(self) -> list[Any]:
        """Return the commit metadata of every merge that has any, oldest first."""
        return [
            note
            for note in map(self._log.note_of, self._log.entries())
            if note is not None
        ]

    def size(self) -> int:
        """Return the number of bytes a full scan reads."""
        return self._size(self._live_entries())

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined to the key columns in ``matching``."""
        if matching is None:
            return self._current(lambda df: df)
        in_buckets = self._in_buckets_of(matching)
        keys_df = matching.distinct()
        return self._current(
            lambda df: df.filter(in_buckets).join(keys_df, keys_df.columns, "semi")
        )

    def read_buckets(self, keys_df: DataFrame) -> DataFrame:
        """Read a superset of the current rows matching ``keys_df``, for callers that join later."""
        in_buckets = self._in_buckets_of(keys_df)
        return self._current(lambda df: df.filter(in_buckets))

    def merge(
        self,
        changes: DataFrame,
        delete_where: Column | None = None,
        token: str | None = None,
        note: Any = None,
    ) -> None:
        """Upsert ``changes``, one row per key; rows matching ``delete_where`` delete their key.

        ``token`` and ``note`` work as in ``FolderLog.append``.
        """
        self._append(changes, delete_where, token, note)
        snapshot, *changes = self._live_entries()
        if len(changes) < max(self._max_changes, 1):
            return
        version = self._log.next_number()
        if self._size(changes) >= SNAPSHOT_AT * self._size([snapshot]):
            self._append(self.read(), None, f"{version}.{_SNAPSHOT}", None)
        else:
            compacted_df = self._latest(self._log.read(changes))
            self._append(
                compacted_df, F.col("_deleted"), f"{version}.{_COMPACTED}", None
            )

    def _append(
        self, df: DataFrame, delete_where: Column | None, token: str | None, note: Any
    ) -> None:
        version = F.lit(self._log.next_number()).cast("bigint")
        is_deleted = (
            F.lit(False) if delete_where is None else delete_where.eqNullSafe(True)
        )
        metadata_cols = {
            "_version": version,
            "_deleted": is_deleted,
            "_bucket": self._bucket(),
        }
        df = df.withColumns(metadata_cols)
        if self._lookup_by:
            df = df.repartitionByRange("_bucket").sortWithinPartitions("_bucket")
        self._log.append(df, token, note)

    def _live_entries(self) -> list[str]:
        """Return the latest snapshot and later deltas, excluding those superseded by compaction."""
        entries = _entries_from_latest(self._log.entries(), _SNAPSHOT)
        return entries[:1] + _entries_from_latest(entries[1:], _COMPACTED)

    def _current(self, apply_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        entries = self._live_entries()
        df = apply_filter(self._log.read(entries[:1]))
        if len(entries) > 1:
            changes_df = apply_filter(self._log.read(entries[1:]))
            unchanged_df = df.join(
                changes_df.select(*self._keys), self._keys, "left_anti"
            )
            df = unchanged_df.unionByName(self._latest(changes_df))
        return df.filter(~F.col("_deleted")).select(*self.columns)

    def _latest(self, changed: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct(*changed.columns), "_version").alias("row")
        return changed.groupBy(*self._keys).agg(latest_row).select("row.*")

    def _bucket(self) -> Column:
        key_hash = F.xxhash64(*self._lookup_by) if self._lookup_by else F.lit(None)
        return F.pmod(key_hash, F.lit(NUM_BUCKETS)).cast("int")

    def _in_buckets_of(self, keys_df: DataFrame) -> Column:
        if not self._lookup_by or self.size() <= SMALL_TABLE_BYTES:
            return F.lit(True)
        buckets = keys_df.select(self._bucket()).distinct().take(MAX_LOOKUP_BUCKETS + 1)
        if not 0 < len(buckets) <= MAX_LOOKUP_BUCKETS:
            return F.lit(bool(buckets))
        bucket_list = ", ".join(str(bucket) for (bucket,) in buckets)
        # Rows written without ``lookup_by`` have a null bucket.
        return F.expr(f"_bucket IN ({bucket_list}) OR _bucket IS NULL")

    def _size(self, entries: Sequence[str]) -> int:
        return sum(Location(self._log.spark, entry).size() for entry in entries)


def _entries_from_latest(entries: list[str], kind: str) -> list[str]:
    indices = [index for index, path in enumerate(entries) if path.endswith(f".{kind}")]
    return entries[max(indices, default=0) :]
