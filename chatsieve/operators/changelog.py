"""Reconstruct table state from a changelog of keyed updates.

A changelog has the columns ``seq``, ``ts``, a key and a value. The highest ``seq`` per key wins, a
null value is a tombstone that deletes the key, and rows with a null key are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.functions.text import decode_utf8


def decode_changelog(records: DataFrame) -> DataFrame:
    """Decode raw rule records to text and classify each as a ``put``, ``delete`` or ``skip``."""
    key = F.col("record_key")
    value = F.col("record_value")
    operation = (
        F.when(key.isNull(), "skip").when(value.isNull(), "delete").otherwise("put")
    )
    return records.select(
        "topic",
        "partition_id",
        "seq",
        "ts",
        decode_utf8(key).alias("rule_key"),
        decode_utf8(value).alias("rule_value"),
        operation.alias("effect"),
    )


def normalize_changelog(log: DataFrame, key: str, value: str) -> DataFrame:
    """Convert typed rows, raw records or both to a changelog with the given key and value columns."""

    def coalesce_columns(typed_col: str, raw_col: str) -> Column:
        candidates = {typed_col: F.col(typed_col), raw_col: decode_utf8(F.col(raw_col))}
        available = (
            column for name, column in candidates.items() if name in log.columns
        )
        return F.coalesce(*available).alias(typed_col)

    return log.select(
        "seq",
        "ts",
        coalesce_columns(key, "record_key"),
        coalesce_columns(value, "record_value"),
    )


def get_latest_by_key(log: DataFrame, key: str, value: str) -> DataFrame:
    """Compact the log to the latest row per key, including tombstones."""
    return (
        log.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(F.struct("seq", "ts", value)).alias("winner"))
        .select(key, f"winner.{value}", "winner.seq", "winner.ts")
    )


def get_current_state(log: DataFrame, key: str, value: str) -> DataFrame:
    """Return the latest row per key, excluding deleted keys."""
    return get_latest_by_key(log, key, value).filter(F.col(value).isNotNull())
