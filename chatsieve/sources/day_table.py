"""A date-partitioned Parquet table of typed messages."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from chatsieve import schemas
from chatsieve.sources.commits import DivertHandler, CommitJournal, draft
from chatsieve.sources.files import Location

DAY_COLUMN = "sent_on"


@dataclass(frozen=True)
class DatePartitionedTable:
    """Messages partitioned by ``sent_on``, readable by any Parquet reader.

    If a write is interrupted after its files are staged, the next write completes it. For
    ``divert``, see ``commits.draft``.
    """

    location: Location

    def read(self) -> DataFrame:
        return self.location.spark.read.schema(schemas.DAILY_MESSAGE).parquet(
            self.location.path
        )

    def append(
        self, df: DataFrame, token: str, divert: DivertHandler | None = None
    ) -> None:
        """Append ``df`` to its date partitions, unless ``token`` is already committed."""
        journal = CommitJournal(self.location)
        if journal.holds(token):
            return
        staged_path = self._write(df, journal, divert)
        partitions = (self.location / staged_path).children()
        files = [
            f"{part.name}/{file.name}"
            for part in partitions
            for file in part.children()
        ]
        journal.commit(token, [(f"{staged_path}/{file}", file) for file in files])

    def replace_days(
        self,
        df: DataFrame,
        start: date = date.min,
        end: date = date.max,
        divert: DivertHandler | None = None,
    ) -> None:
        """Overwrite the partitions from ``start`` to ``end`` inclusive with ``df``.

        All rows must fall in that range. Unlike a dynamic partition overwrite, this also drops
        partitions that have no rows in ``df``. Partitions are swapped one at a time, so at most one
        is ever missing. The old data stays under ``_replaced``, hidden from readers, for rollback.
        """
        journal = CommitJournal(self.location)
        run_id = uuid.uuid4().hex
        journal.finish()
        staged_path = self._write(df, journal, divert)
        new_partitions = {
            part.name for part in (self.location / staged_path).children()
        }
        old_partitions = {
            part.name
            for part in self.location.children()
            if start
            <= date.fromisoformat(part.name.removeprefix(f"{DAY_COLUMN}="))
            <= end
        }
        renames = []
        for partition in sorted(old_partitions | new_partitions):
            if partition in old_partitions:
                renames.append((partition, f"_replaced/{run_id}/{partition}"))
            if partition in new_partitions:
                renames.append((f"{staged_path}/{partition}", partition))
        journal.commit(run_id, renames)

    def _write(
        self, df: DataFrame, journal: CommitJournal, divert: DivertHandler | None
    ) -> str:
        if (self.location / "_spark_metadata").exists():
            raise OSError(
                f"{self.location.path} is written by a stream, which tracks its files"
            )
        # Rebalance to avoid small files while still splitting partitions too large for one task.
        with draft(
            df.hint("rebalance", DAY_COLUMN), self.location, divert, [DAY_COLUMN]
        ) as staging_dir:
            return journal.keep(staging_dir)
