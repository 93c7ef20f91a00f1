"""Block store maintenance: incremental merges into the table and log compaction."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsieve import schemas
from chatsieve.operators.blocking import get_current_blocks
from chatsieve.operators.changelog import decode_changelog, get_latest_by_key
from chatsieve.sources.files import Location
from chatsieve.sources.keyed_table import KeyedTable
from chatsieve.sources.workspace import materialize


def block_table(location: Location) -> KeyedTable:
    """Return the table of block reasons, keyed by ``block_key``."""
    return KeyedTable(location, "block_key STRING, reason STRING", ["block_key"])


def initialize_block_table(table: KeyedTable, block_log: DataFrame) -> None:
    """Create the block table from the full changelog if it does not exist."""
    if not table.exists():
        table.merge(get_current_blocks(block_log))


def get_applied_offsets(table: KeyedTable) -> dict[int, int]:
    """Return the last ``seq`` applied by ``merge_block_updates`` for each log partition."""
    return dict(table.last_note() or [])


def merge_block_updates(
    table: KeyedTable, records: DataFrame, topic: str = schemas.BLOCKS_TOPIC
) -> DataFrame:
    """Merge unprocessed raw block records into ``table``.

    The changes and the new offsets are committed atomically. Returns ``block_key, reason, change``
    for every key present in the table before or after the merge.
    """
    applied_offsets = get_applied_offsets(table)
    new_records = decode_changelog(
        _filter_after_offsets(records.filter(F.col("topic") == topic), applied_offsets)
    )
    latest_offsets = dict(
        new_records.groupBy("partition_id").agg(F.max("seq")).collect()
    )
    updates = materialize(
        new_records.filter(F.col("rule_key").isNotNull())
        .groupBy(F.col("rule_key").alias("block_key"))
        .agg(F.max_by("rule_value", F.struct("seq", "partition_id")).alias("reason"))
        .withColumn("is_update", F.lit(True)),
        "updates",
    )
    existing = table.read().withColumnRenamed("reason", "old_reason")
    if latest_offsets:
        offsets = sorted({**applied_offsets, **latest_offsets}.items())
        table.merge(updates, delete_where=F.col("reason").isNull(), note=offsets)

    old_reason = F.col("old_reason")
    new_reason = F.when(F.col("is_update"), F.col("reason")).otherwise(old_reason)
    change_type = (
        F.when(old_reason.isNull(), "inserted")
        .when(new_reason.isNull(), "deleted")
        .when(old_reason != new_reason, "updated")
        .otherwise("unchanged")
    )
    return (
        existing.join(updates, "block_key", "full")
        .filter(old_reason.isNotNull() | new_reason.isNotNull())
        .select("block_key", new_reason.alias("reason"), change_type.alias("change"))
    )


def compact_log(
    block_log: DataFrame, tombstone_retention: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Compact the log to the latest row per key, which yields the same block table.

    A tombstone (unblock) is retained while it is at most ``tombstone_retention`` older than the
    newest row, so a consumer lagging by that much still sees it.
    """
    max_ts = block_log.agg(F.max("ts")).scalar()
    within_retention = F.col("ts") >= max_ts - F.lit(tombstone_retention)
    latest = get_latest_by_key(block_log, "block_key", "reason")
    return latest.filter(F.col("reason").isNotNull() | within_retention).select(
        *block_log.columns
    )


def _filter_after_offsets(records: DataFrame, offsets: dict[int, int]) -> DataFrame:
    """Return the records after the given offset of their partition."""
    if not offsets:
        return records
    offset_map = F.map_from_arrays(F.lit(list(offsets)), F.lit(list(offsets.values())))
    is_new_partition = ~F.col("partition_id").isin(list(offsets))
    # The first filter is logically redundant, but only it pushes down to skip Parquet row groups.
    return records.filter(
        is_new_partition | (F.col("seq") > min(offsets.values()))
    ).filter(
        is_new_partition
        | (F.col("seq") > F.try_element_at(offset_map, F.col("partition_id")))
    )
