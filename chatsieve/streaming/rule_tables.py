"""Keep the stored block table and word table up to date from the stream of raw rule records."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatsieve import schemas
from chatsieve.operators.changelog import decode_changelog
from chatsieve.operators.dictionary import get_latest_word_flags
from chatsieve.plans.block_store import block_table, initialize_block_table
from chatsieve.sources.files import Location
from chatsieve.sources.keyed_table import KeyedTable
from chatsieve.streaming.runner import MicroBatch, StreamRunner


@dataclass(frozen=True)
class RuleTables:
    """The block table (``block_key`` to ``reason``) and word table (``word`` to ``flag``)."""

    blocks: KeyedTable
    words: KeyedTable

    @classmethod
    def at(cls, base_dir: Location) -> RuleTables:
        words = KeyedTable(
            base_dir / schemas.WORDS_TOPIC, "word STRING, flag STRING", ["word"]
        )
        return cls(block_table(base_dir / schemas.BLOCKS_TOPIC), words)

    def load(self, block_log: DataFrame, word_log: DataFrame) -> None:
        """Initialize any missing table from its stored changelog."""
        initialize_block_table(self.blocks, block_log)
        if not self.words.exists():
            self.words.merge(get_latest_word_flags(word_log))

    def follow(self, records: DataFrame, run: StreamRunner) -> StreamingQuery:
        """Apply a stream of raw records from both topics as upserts and deletes.

        The streaming state keeps the latest record per key, including tombstones, so a stale
        record that arrives out of order has no effect.
        """
        tables = self._by_topic()
        latest_value = F.max_by("rule_value", F.struct("seq", "partition_id"))
        latest_updates = (
            decode_changelog(records)
            .filter(F.col("rule_key").isNotNull() & F.col("topic").isin(*tables))
            .groupBy("topic", "rule_key")
            .agg(latest_value.alias("rule_value"))
        )

        def merge_batch(batch: MicroBatch) -> None:
            for topic, table in tables.items():
                key_col, value_col = table.columns
                changes = batch.rows.filter(F.col("topic") == topic).toDF(
                    "topic", key_col, value_col
                )
                table.merge(
                    changes, delete_where=F.col(value_col).isNull(), token=batch.token
                )

        return run.each_batch(latest_updates, merge_batch, "update")

    def entries(self) -> DataFrame:
        """Return the union of both tables as ``topic, rule_key, rule_value``."""
        topic_dfs = (
            table.read()
            .toDF("rule_key", "rule_value")
            .select(F.lit(topic).alias("topic"), "*")
            for topic, table in self._by_topic().items()
        )
        return reduce(DataFrame.unionByName, topic_dfs)

    def _by_topic(self) -> dict[str, KeyedTable]:
        return {schemas.BLOCKS_TOPIC: self.blocks, schemas.WORDS_TOPIC: self.words}
