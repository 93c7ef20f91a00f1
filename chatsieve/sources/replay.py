"""Replay historical data through a streaming job, to rebuild its output or backtest a change."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.sources.folder_log import FolderLog
from chatsieve.sources.workspace import create_scratch_folder


class TableReplay:
    """Replays a table's rows unchanged into an initially empty ``log``, one step at a time.

    ``step`` assigns each row to a step; steps are ordered lexicographically.
    """

    def __init__(self, df: DataFrame, step: Column) -> None:
        scratch_dir = create_scratch_folder(df.sparkSession, "replay")
        staging_dir = scratch_dir / "waiting"
        # Small row groups let all cores read a step in parallel even if it has only a file or two.
        writer = df.withColumn("step", step).write.option("parquet.block.size", 1 << 20)
        writer.partitionBy("step").parquet(staging_dir.path)
        self._waiting = {
            part.name.removeprefix("step="): part for part in staging_dir.children()
        }
        self.steps = sorted(self._waiting)
        self.log = FolderLog(scratch_dir / "log", df.schema.toDDL()).create()

    @classmethod
    def in_arrival_order(cls, df: DataFrame, num_steps: int) -> TableReplay:
        """Split ``df`` by ``seq`` quantiles into steps of roughly equal size."""
        bounds = df.approxQuantile(
            "seq", [i / num_steps for i in range(1, num_steps)], 0.01
        )
        step = sum(((F.col("seq") > bound).cast("int") for bound in bounds), F.lit(0))
        return cls(df, F.format_string("%06d", step))

    def release_through(self, step: str) -> None:
        """Publish all pending steps up to and including ``step`` to the log."""
        for name in sorted(name for name in self._waiting if name <= step):
            self._waiting.pop(name).move(self.log.location / f"step={name}")

    def __iter__(self) -> Iterator[str]:
        """Publish one step per iteration. An empty table yields a single empty step."""
        for step in self.steps or [""]:
            self.release_through(step)
            yield step
