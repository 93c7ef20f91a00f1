"""The stored tables of a chat service, read with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chatsieve import schemas
from chatsieve.sources.files import Location
from chatsieve.sources.folder_log import FolderLog


@dataclass(frozen=True)
class Tables:
    """A folder that holds each table as a Parquet file or folder named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    @property
    def message_records(self) -> DataFrame:
        """The raw message log: the sender as key and a JSON payload as value."""
        return self._read("message_records", schemas.RECORD)

    @property
    def broker_records(self) -> DataFrame:
        """A message topic as the broker stores it, with transactions and their markers."""
        return self._read("broker_records", schemas.BROKER_RECORD)

    @property
    def rule_records(self) -> DataFrame:
        """Raw updates from both rule topics."""
        return self._read("rule_records", schemas.RECORD)

    @property
    def chat_messages(self) -> DataFrame:
        """Typed, unmoderated messages."""
        return self._read("chat_messages", schemas.MESSAGE)

    @property
    def block_log(self) -> DataFrame:
        """The block changelog; a null reason marks an unblock."""
        return self._read("block_log", schemas.BLOCK_LOG)

    @property
    def word_log(self) -> DataFrame:
        """The dictionary changelog; a null flag deletes the word."""
        return self._read("word_log", schemas.WORD_LOG)

    @property
    def block_requests(self) -> DataFrame:
        """Unpublished block and unblock requests."""
        return self._read("block_requests", schemas.BLOCK_REQUEST)

    @property
    def word_proposals(self) -> DataFrame:
        """Unpublished dictionary edits."""
        return self._read("word_proposals", schemas.WORD_LOG)

    @property
    def message_reviews(self) -> DataFrame:
        """Moderators' verdicts on messages."""
        return self._read("message_reviews", schemas.VERDICT)

    @property
    def documents(self) -> DataFrame:
        """Long-form documents from non-chat sources."""
        return self._read("documents", schemas.DOCUMENT)

    @property
    def live_block_log(self) -> FolderLog:
        """The block changelog as a streaming source."""
        return FolderLog(self._location("block_log"), schemas.BLOCK_LOG)

    @property
    def live_word_log(self) -> FolderLog:
        """The dictionary changelog as a streaming source."""
        return FolderLog(self._location("word_log"), schemas.WORD_LOG)

    def _location(self, table: str) -> Location:
        return Location(self.spark, self.folder) / f"{table}.parquet"

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._location(table).path)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores before expensive text processing.

    A DataFrame with more partitions than cores is returned unchanged, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() <= cores else df
