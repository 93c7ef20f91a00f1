"""Kafka topics with the same ``read``, ``stream`` and ``append`` interface as a ``FolderLog``.

A ``KafkaTopic`` needs Spark's ``spark-sql-kafka-0-10`` connector on the classpath. A
``FileBackedTopic`` stores rows with the connector's schema in a folder, for dry runs and exports.
"""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.functions.clock import to_instant, to_utc_ntz
from chatsieve.operators.ordered import SlicedOrder, top_n_per_key, with_row_index
from chatsieve.sources.files import Location
from chatsieve.sources.folder_log import FolderLog
from chatsieve.sources.workspace import drop_materialized, materialize

KAFKA_ROW_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, "
    "headers ARRAY<STRUCT<key: STRING, value: BINARY>>"
)
# Skip aborted transactions, and start from the earliest offset when there is no checkpoint yet.
READ_OPTIONS = {
    "kafka.isolation.level": "read_committed",
    "startingOffsets": "earliest",
    "includeHeaders": "true",
}
# An idempotent producer preserves per-partition order and avoids duplicates on its own retries.
WRITE_OPTIONS = {"kafka.enable.idempotence": "true", "kafka.acks": "all"}
RECORDS_PER_CORE = 1_000_000
# The producer's default request size limit, and the bytes reserved for headers and framing.
MAX_REQUEST_BYTES = 1024 * 1024
RECORD_OVERHEAD_BYTES = 512


class Topic(ABC):
    """Base class that converts between records and Kafka rows. Subclasses implement the I/O."""

    max_record_bytes: int | None = None

    def read(self) -> DataFrame:
        """Read all currently committed records, using their offsets as ``seq``."""
        return from_kafka_rows(self.fetch())

    def stream(self) -> DataFrame:
        """Stream the committed records."""
        return from_kafka_rows(self.follow())

    def read_once(self) -> DataFrame:
        """Read the records as they were passed to ``append``, deduplicating retries."""
        return restore_source_positions(self.fetch())

    def append(self, df: DataFrame, token: str | None = None) -> bool:
        """Produce ``df``. Spark's sink is not transactional, so a retry can write duplicates.

        ``token`` cannot prevent that here, but it is sent in a header along with the record's
        source position so that ``restore_source_positions`` can deduplicate on read.
        """
        self.produce(to_kafka_rows(df, token or uuid.uuid4().hex))
        return True

    @abstractmethod
    def create(self) -> Topic:
        """Create the topic with one partition if it does not already exist."""

    @abstractmethod
    def fetch(self) -> DataFrame:
        """Read the topic's current contents with ``KAFKA_ROW_SCHEMA``."""

    @abstractmethod
    def follow(self) -> DataFrame:
        """Stream the topic with ``KAFKA_ROW_SCHEMA``."""

    @abstractmethod
    def produce(self, df: DataFrame) -> None:
        """Write the output of ``to_kafka_rows`` to the topic."""


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A live Kafka topic. ``options``, such as credentials or batch sizes, go to the connector."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def max_record_bytes(self) -> int:
        limit = int(self.options.get("kafka.max.request.size", MAX_REQUEST_BYTES))
        return limit - RECORD_OVERHEAD_BYTES

    def read_options(self) -> dict[str, str]:
        """Return options that cap the micro-batch size and split hot partitions across tasks."""
        cores = self.spark.sparkContext.defaultParallelism
        max_offsets = cores * RECORDS_PER_CORE
        sizing_options = {
            "minPartitions": str(cores),
            "maxOffsetsPerTrigger": str(max_offsets),
        }
        return self._options({"subscribe": self.name, **READ_OPTIONS, **sizing_options})

    def write_options(self) -> dict[str, str]:
        return self._options({"topic": self.name, **WRITE_OPTIONS})

    def create(self) -> KafkaTopic:
        jvm = self.spark.sparkContext._jvm
        properties = jvm.java.util.Properties()
        clients = jvm.org.apache.kafka.clients
        for option, value in self._options({}).items():
            if option.startswith("kafka."):
                properties.setProperty(option.removeprefix("kafka."), value)
        admin = clients.admin.AdminClient.create(properties)
        try:
            if not admin.listTopics().names().get().contains(self.name):
                optional = jvm.java.util.Optional
                topic = clients.admin.NewTopic(
                    self.name, optional.of(1), optional.empty()
                )
                admin.createTopics([topic]).all().get()
        finally:
            admin.close()
        return self

    def fetch(self) -> DataFrame:
        return self.spark.read.load(format="kafka", **self.read_options())

    def follow(self) -> DataFrame:
        return self.spark.readStream.load(format="kafka", **self.read_options())

    def produce(self, df: DataFrame) -> None:
        df.write.save(format="kafka", mode="append", **self.write_options())

    def _options(self, defaults: Mapping[str, str]) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


class FileBackedTopic(Topic):
    """A topic stored in a folder. New records go to partition 0, ordered by source ``seq``."""

    def __init__(self, location: Location) -> None:
        self.log = FolderLog(location, KAFKA_ROW_SCHEMA)

    def create(self) -> FileBackedTopic:
        self.log.create()
        return self

    def load(self, records: DataFrame) -> FileBackedTopic:
        """Import records from another topic or log, preserving their partitions and offsets."""
        self.log.append(
            records.select(
                F.col("record_key").alias("key"),
                F.col("record_value").alias("value"),
                "topic",
                F.col("partition_id").alias("partition"),
                F.col("seq").alias("offset"),
                to_instant(F.col("ts")).alias("timestamp"),
                F.lit(None).cast(self.log.schema["headers"].dataType).alias("headers"),
            )
        )
        return self

    def fetch(self) -> DataFrame:
        return self.log.existing().read()

    def follow(self) -> DataFrame:
        return self.log.stream()

    def produce(self, df: DataFrame) -> None:
        (last_offset,) = (
            self.fetch().filter(F.col("partition") == 0).agg(F.max("offset")).first()
        )
        batch_df = materialize(df.withColumns(_parse_source_position()), "sent")
        indexed_df = with_row_index(
            batch_df, "offset", [], SlicedOrder.by_seq(batch_df, "partition_id")
        )
        metadata_cols = {
            "topic": F.lit(self.log.location.name),
            "partition": F.lit(0),
            "offset": F.col("offset") + (0 if last_offset is None else last_offset + 1),
            "timestamp": F.current_timestamp(),
        }
        self.log.append(indexed_df.withColumns(metadata_cols))
        drop_materialized(batch_df)


def open_topic(
    spark: SparkSession,
    address: str,
    name: str,
    options: Mapping[str, str] | None = None,
) -> Topic:
    """Open a Kafka topic at ``host:port,...``, or a file-backed topic if ``address`` is a path."""
    if "/" in address:
        return FileBackedTopic(Location(spark, address) / name)
    return KafkaTopic(spark, address, name, options or {})


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Convert Kafka rows to records, using offsets as ``seq`` and the producer's ``ts`` if set."""
    return df.select(
        F.col("offset").alias("seq"),
        F.col("partition").alias("partition_id"),
        *_content_columns(),
    )


def restore_source_positions(df: DataFrame) -> DataFrame:
    """Convert Kafka rows to records with their source positions and Kafka ``offset``.

    Retries are deduplicated: a batch read keeps the lowest offset and a stream keeps the first row
    to arrive. Records without our headers fall back to their Kafka partition and offset.
    """
    position = _parse_source_position()
    restored_df = df.select(
        F.coalesce(position["seq"], "offset").alias("seq"),
        F.coalesce(position["partition_id"], "partition").alias("partition_id"),
        *_content_columns(),
        "offset",
        _get_header("token").alias("token"),
    )
    dedup_keys = ["topic", "token", "partition_id", "seq"]
    if df.isStreaming:
        return restored_df.dropDuplicates(dedup_keys).drop("token")
    return top_n_per_key(restored_df, dedup_keys, [F.col("offset")], 1).drop(
        "token", "place"
    )


def has_token(token: str) -> Column:
    """Return a predicate matching Kafka rows that were appended with ``token``."""
    return _get_header("token") == token


def to_kafka_rows(records: DataFrame, token: str = "") -> DataFrame:
    """Convert records to Kafka rows, with the source position, ``ts`` and ``token`` in headers.

    Kafka orders records by arrival, so each key must be produced by a single task.
    """
    source_position = F.concat_ws("-", "partition_id", "seq").cast("binary")
    values = {
        "source": source_position,
        "ts": F.col("ts").cast("string"),
        "token": F.lit(token),
    }
    headers = (
        F.struct(F.lit(name).alias("key"), value.cast("binary").alias("value"))
        for name, value in values.items()
    )
    return (
        records.repartition(F.coalesce("record_key", source_position))
        .sortWithinPartitions("seq")
        .select(
            F.col("record_key").alias("key"),
            F.col("record_value").alias("value"),
            F.array(*headers).alias("headers"),
        )
    )


def _get_header(name: str) -> Column:
    matching_headers = F.filter("headers", lambda header: header["key"] == name)
    return F.try_element_at(matching_headers, F.lit(-1))["value"].cast("string")


def _parse_source_position() -> dict[str, Column]:
    parts = (
        F.regexp_extract(_get_header("source"), r"^(-?\d+)-(-?\d+)$", group)
        for group in (1, 2)
    )
    return {
        "partition_id": next(parts).try_cast("int"),
        "seq": next(parts).try_cast("bigint"),
    }


def _content_columns() -> list[Column]:
    ts = F.coalesce(
        _get_header("ts").try_cast("timestamp_ntz"), to_utc_ntz(F.col("timestamp"))
    )
    key = F.col("key").alias("record_key")
    value = F.col("value").alias("record_value")
    return [F.col("topic"), ts.alias("ts"), key, value]
