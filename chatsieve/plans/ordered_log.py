"""An output log that preserves message order per sender."""

from __future__ import annotations

import uuid
from bisect import bisect_right
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsieve import schemas
from chatsieve.functions.keys import log_partition
from chatsieve.operators.codec import encode_messages, with_message_fields
from chatsieve.operators.moderation import Rules
from chatsieve.operators.ordered import SlicedOrder, with_row_index
from chatsieve.sources.commits import CommitJournal, draft
from chatsieve.sources.files import Location
from chatsieve.sources.workspace import drop_materialized, materialize

_STORAGE_SCHEMA = (
    f"{schemas.RECORD}, message_partition INT, message_seq BIGINT, first_offset BIGINT"
)


@dataclass(frozen=True)
class OrderedLog:
    """Keyed JSON records in one folder per partition, each with contiguous offsets from 0.

    A record's ``seq`` is its offset; ``message_partition`` and ``message_seq`` are its source
    position. Every append adds a ``first_offset=...`` folder to the partitions it writes to, so
    reading a partition's files by name yields its records in offset order. A record never moves
    once it is visible. Concurrent writers are not supported.
    """

    location: Location
    partitions: int = 12

    def deliver(
        self, messages: DataFrame, rules: Rules, token: str | None = None
    ) -> None:
        """Moderate typed ``messages`` and append them."""
        records = encode_messages(rules.moderate(messages))
        self.append(records.withColumn("partition_id", F.lit(None).cast("int")), token)

    def append(self, rows: DataFrame, token: str | None = None) -> bool:
        """Append records in ``seq`` order, starting at each partition's end offset.

        ``rows`` is evaluated once. Each partition is indexed and written in slices, which spreads
        a skewed sender across many tasks. An interrupted append is completed by the next one.
        Returns ``False`` without appending if ``token`` was already committed, otherwise ``True``.
        """
        journal = CommitJournal(self.location)
        token = token or uuid.uuid4().hex
        if journal.holds(token):
            return False
        partition_columns = {
            "message_partition": F.col("partition_id"),
            "partition_id": log_partition(
                F.col("record_key"), F.col("seq"), self.partitions
            ),
        }
        records = rows.select(
            "seq", "partition_id", "topic", "ts", "record_key", "record_value"
        )
        routed = materialize(records.withColumns(partition_columns), "routed")
        order = SlicedOrder.by_seq(routed, "message_partition")
        indexed = with_row_index(
            routed, "position", ["partition_id"], order, keep_ranges=True
        )

        start_offsets = self.end_offsets()
        offset = F.get(F.lit(start_offsets), F.col("partition_id")) + F.col("position")
        with_offsets = indexed.withColumns(
            {"message_seq": F.col("seq"), "seq": offset}
        ).drop("position")
        sorted_records = with_offsets.sortWithinPartitions("partition_id", "seq")
        with draft(
            sorted_records, self.location, partition_by=["partition_id"]
        ) as staged:
            staged_path = journal.keep(staged)
        drop_materialized(routed)
        moves = [
            (
                f"{staged_path}/partition_id={partition}",
                f"partition_id={partition}/first_offset={start:019d}",
            )
            for partition, start in enumerate(start_offsets)
        ]
        journal.commit(token, moves)
        return True

    def end_offsets(self) -> list[int]:
        """Return the next offset to be assigned in each partition."""
        latest_paths = [
            latest.path
            for folder in self.location.children()
            for latest in folder.children()[-1:]
        ]
        if not latest_paths:
            return [0] * self.partitions
        max_offsets = dict(
            self._read(latest_paths).groupBy("partition_id").max("seq").collect()
        )
        return [
            max_offsets.get(partition, -1) + 1 for partition in range(self.partitions)
        ]

    def records(self) -> DataFrame:
        """Read the stored records in the same raw form as any other log."""
        return self._read([self.location.path])

    def records_from(self, partition: int, offset: int) -> DataFrame:
        """Read one partition starting at ``offset``, skipping the files of earlier appends."""
        append_folders = (self.location / f"partition_id={partition}").children()
        first_offsets = [
            int(folder.name.removeprefix("first_offset=")) for folder in append_folders
        ]
        paths = [
            folder.path
            for folder in append_folders[
                max(bisect_right(first_offsets, offset) - 1, 0) :
            ]
        ]
        return self._read(paths).filter(F.col("seq") >= offset)

    def messages(self) -> DataFrame:
        """Read the messages with their source position, ``out_partition`` and ``out_offset``."""
        return with_message_fields(self.records()).select(
            F.col("message_partition").alias("partition_id"),
            F.col("message_seq").alias("seq"),
            "ts",
            "sender",
            "receiver",
            "text",
            F.col("partition_id").alias("out_partition"),
            F.col("seq").alias("out_offset"),
        )

    def _read(self, folders: list[str]) -> DataFrame:
        reader = self.location.spark.read.schema(_STORAGE_SCHEMA).option(
            "basePath", self.location.path
        )
        return reader.parquet(*folders).drop("first_offset")
