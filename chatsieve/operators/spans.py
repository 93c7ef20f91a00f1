"""Bucketed range join: match each row to its key's validity interval at the row's timestamp.

Joining on the key alone would compare every message of a user pair with every interval of that
pair, which is quadratic for a busy pair that is frequently blocked and unblocked. The time range
of such a hot key is split into buckets of a few changes each, and the bucket becomes part of the
join key. This also spreads the key's rows over many tasks.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.functions.clock import micros_between

# A key or bucket with more changes than this threshold is split into much smaller buckets.
CROWDED = 256
CHANGES_PER_CELL = 8
MAX_BUCKETS_PER_SPLIT = 1 << 20
# Caps the splits collected and broadcast per level, at four numbers each. Beyond this limit the
# smallest hot buckets stay unsplit, which adds comparisons but does not affect the result.
MAX_CUTS = 200_000

_SPLIT_SCHEMA = (
    "_cell BIGINT, _changes BIGINT, _first TIMESTAMP_NTZ, _last TIMESTAMP_NTZ"
)


class TimeBuckets:
    """Adaptive per-key time buckets, fitted to the timestamp column ``at`` in ``changelog``.

    A hot key is split into equal-width buckets. Buckets that are still hot because of a burst of
    changes are split again, so the work per row is bounded for any timestamp distribution.
    """

    def __init__(self, changelog: DataFrame, key: str, at: str = "ts") -> None:
        self._levels: list[DataFrame] = []
        changes = changelog.select(
            F.xxhash64(key).alias("_cell"), F.col(at).alias("_time")
        )
        self._crowded_keys = hot_buckets = _find_hot_buckets(changes)
        while (
            splits := hot_buckets.filter(pc.field("_first") < pc.field("_last"))
        ).num_rows:
            level = F.broadcast(
                changelog.sparkSession.createDataFrame(splits, _SPLIT_SCHEMA)
            )
            self._levels.append(level)
            sub_bucket = F.xxhash64("_cell", _place(F.col("_time"))).alias("_cell")
            changes = changes.join(level, "_cell").select(sub_bucket, "_time")
            hot_buckets = _find_hot_buckets(changes)

    def busiest(self, min_changes: int, max_keys: int) -> list[int]:
        """Return the ``xxhash64`` of the top ``max_keys`` keys with at least ``min_changes``."""
        hot_keys = self._crowded_keys.filter(pc.field("_changes") >= min_changes)[
            :max_keys
        ]
        return hot_keys["_cell"].to_pylist()

    def join(
        self,
        df: DataFrame,
        intervals: DataFrame,
        key: str,
        at: str = "ts",
        how: str = "inner",
    ) -> DataFrame:
        """Join on ``key`` and ``valid_from <= at < valid_until``; a null bound means unbounded.

        The intervals of a key must not overlap. ``how`` is ``inner``, ``left``, ``left_semi`` or
        ``left_anti``.
        """
        start = F.col("valid_from")
        end = F.col("valid_until")
        ts = F.col(at)
        df = df.withColumn("_cell", F.xxhash64(key))
        intervals = intervals.withColumn("_cell", F.xxhash64(key))
        bucket_indices = F.sequence(
            _place(F.coalesce(start, "_first")), _place(F.coalesce(end, "_last"))
        )
        for level in self._levels:
            df = _assign_sub_buckets(df, level, _place(ts))
            intervals = _assign_sub_buckets(
                intervals, level, F.explode_outer(bucket_indices)
            )

        intervals = intervals.withColumnsRenamed(
            {key: "_span_key", "_cell": "_span_cell"}
        )
        join_condition = (
            (F.col(key) == F.col("_span_key"))
            & (F.col("_cell") == F.col("_span_cell"))
            & (start.isNull() | (start <= ts))
            & (end.isNull() | (ts < end))
        )
        return df.join(intervals, join_condition, how).drop(
            "_cell", "_span_key", "_span_cell"
        )


def _find_hot_buckets(changes: DataFrame) -> pa.Table:
    return (
        changes.groupBy("_cell")
        .agg(
            F.count("*").alias("_changes"),
            F.min("_time").alias("_first"),
            F.max("_time").alias("_last"),
        )
        .filter(F.col("_changes") > CROWDED)
        .orderBy(F.desc("_changes"))
        .limit(MAX_CUTS)
        .toArrow()
    )


def _assign_sub_buckets(
    frame: DataFrame, level: DataFrame, bucket_index: Column
) -> DataFrame:
    """Reassign rows in the buckets split by ``level`` to the sub-bucket at ``bucket_index``."""
    sub_bucket = F.when(F.col("_place").isNotNull(), F.xxhash64("_cell", "_place"))
    return (
        frame.join(level, "_cell", "left")
        .withColumn("_place", bucket_index)
        .withColumn("_cell", F.coalesce(sub_bucket, "_cell"))
        .select(*frame.columns)
    )


def _place(ts: Column) -> Column:
    """Return the sub-bucket index of ``ts``, clamped to the split's range, or null if unsplit."""
    first, last = F.col("_first"), F.col("_last")
    num_buckets = F.least(
        F.col("_changes") / CHANGES_PER_CELL, F.lit(MAX_BUCKETS_PER_SPLIT)
    )
    elapsed = micros_between(first, F.least(F.greatest(ts, first), last))
    return F.floor(elapsed / micros_between(first, last) * num_buckets)
