"""Start and stop streaming queries, and process their micro-batches exactly once."""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from chatsieve.session import STATE_STORE_CONFIG
from chatsieve.sources.files import Location
from chatsieve.sources.keyed_table import KeyedTable
from chatsieve.sources.workspace import cached

_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. Its idempotency ``token`` is stable on retry and unique across streams."""

    rows: DataFrame
    size: int
    number: int
    token: str
    checkpoint: Location

    def remember(self, name: str, compute: Callable[[], Any]) -> Any:
        """Return the result of ``compute``, checkpointed as JSON on the batch's first attempt."""
        return (self.checkpoint / "decisions" / f"{self.number}-{name}.json").remember(
            compute
        )


@dataclass(frozen=True)
class StreamRunner:
    """Starts streaming queries with a given checkpoint location and trigger.

    If ``every`` is a trigger interval such as ``"5 seconds"``, the query runs until it is stopped.
    Otherwise it processes the available data and terminates.
    """

    checkpoint: Location
    every: str | None = None

    def part(self, name: str) -> StreamRunner:
        """Return a runner with its own checkpoint subdirectory, for one of a job's queries."""
        return replace(self, checkpoint=self.checkpoint / name)

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query with a disk-backed state store, unless the session configures another."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", self.checkpoint.path).trigger(
            **trigger
        )
        with _use_state_store_config(self.checkpoint.spark):
            return writer.start()

    def append_files(
        self, stream: DataFrame, target: Location, *partition_by: str
    ) -> StreamingQuery:
        """Append a stream to a Parquet directory through Spark's exactly-once file sink."""
        writer = stream.writeStream.format("parquet").option("path", target.path)
        return self.start(writer.partitionBy(*partition_by) if partition_by else writer)

    def upsert(self, aggregates: DataFrame, table: KeyedTable) -> StreamingQuery:
        """Upsert the updated rows of a streaming aggregation into a table."""
        return self.each_batch(
            aggregates,
            lambda batch: table.merge(batch.rows, token=batch.token),
            "update",
        )

    def each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[MicroBatch], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call ``handler`` on every non-empty micro-batch, which is computed once and cached."""
        stream_id = (self.checkpoint / "stream-id.json").remember(
            lambda: uuid.uuid4().hex
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Spark 4.1 cannot read back a cached batch that declares a sort order. Coalescing to
            # the same number of partitions drops the declared ordering without a shuffle.
            with cached(
                batch_df.coalesce(max(batch_df.rdd.getNumPartitions(), 1))
            ) as cached_df:
                # Counting also commits upstream state when a retry has nothing left to write.
                if row_count := cached_df.count():
                    handler(
                        MicroBatch(
                            cached_df,
                            row_count,
                            batch_id,
                            f"{stream_id}-{batch_id}",
                            self.checkpoint,
                        )
                    )

        return self.start(
            stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        )


@contextmanager
def running(*queries: StreamingQuery) -> Iterator[None]:
    """Stop the queries gracefully when the context exits, even on an exception."""
    try:
        yield
    finally:
        for query in queries:
            stop_gracefully(query)


def stop_gracefully(query: StreamingQuery) -> None:
    """Wait for the current micro-batch to finish and commit its offsets, then stop the query."""
    last_timestamp = _last_progress_timestamp(query)
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and _last_progress_timestamp(query) == last_timestamp
    ):
        time.sleep(0.02)
    query.stop()


@contextmanager
def _use_state_store_config(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any unset state store settings; a query copies them when it starts."""
    with _START_LOCK:
        unset_keys = [
            key for key in STATE_STORE_CONFIG if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, STATE_STORE_CONFIG[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def _last_progress_timestamp(query: StreamingQuery) -> str | None:
    progress = query.lastProgress
    return progress["timestamp"] if progress else None
