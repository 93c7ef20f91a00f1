"""Pairwise comparison within buckets of any size.

Candidate pairs are never materialized as rows: tasks compare members in memory and emit only a
spanning forest of the edges they find.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsieve.operators.joins import skewed_join
from chatsieve.sources.workspace import materialize

CompareTiles = Callable[[pa.RecordBatch, np.ndarray], Iterator[pa.RecordBatch]]


def map_tiles(
    members: DataFrame,
    bucket_cols: Sequence[str],
    shard_size: int,
    compare: CompareTiles,
    schema: str,
) -> DataFrame:
    """Call ``compare`` with batches of complete tiles and the tile offsets within each batch.

    ``members`` must have a ``node`` that is unique within ``bucket_cols``, and none of these
    columns may be null. Each bucket is hashed into shards of about ``shard_size`` rows. A tile is
    either one shard, with ``side`` 0, or two shards, with sides -1 and 1. Each pair of members thus
    appears exactly once with sides that sum to zero, and a skewed bucket is spread over many tasks.

    Members with the same non-null ``clique`` need not be compared. The largest clique of a skewed
    bucket gets dedicated shards that are paired only with the other members' shards, so its cost
    is linear in its size.
    """
    skewed_buckets = materialize(
        _find_skewed_buckets(members, bucket_cols, shard_size), "crowded"
    )
    num_shards = F.coalesce("shards", F.lit(1))
    num_open_shards = F.coalesce("open_shards", F.lit(1))
    in_largest_clique = F.col("clique") == F.col("largest")
    node_hash = F.xxhash64("node")
    shard = F.when(
        in_largest_clique,
        num_open_shards + F.pmod(node_hash, num_shards - num_open_shards),
    )
    shard = shard.otherwise(F.pmod(node_hash, num_open_shards))
    other_shard = F.col("other")
    num_replicas = F.when(in_largest_clique, num_open_shards).otherwise(num_shards)
    tiled = (
        skewed_join(members, skewed_buckets, *bucket_cols, how="left")
        .filter(num_replicas > 0)
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_replicas - 1)))
        .select(
            *members.columns,
            (
                F.least(shard, other_shard) * num_shards
                + F.greatest(shard, other_shard)
            ).alias("tile"),
            F.signum(shard - other_shard).cast("tinyint").alias("side"),
        )
    )
    return map_groups(tiled, [*bucket_cols, "tile"], compare, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], compare: CompareTiles, schema: str
) -> DataFrame:
    """Call ``compare`` with batches of complete groups. The caller must bound the group size."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, offsets in _rebatch_by_group(batches, keys):
            yield from compare(batch, offsets)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )


def connected_component_labels(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the smallest node in its connected component."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
        left, right = roots[left], roots[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return roots


def _find_skewed_buckets(
    members: DataFrame, bucket_cols: Sequence[str], shard_size: int
) -> DataFrame:
    """Return the buckets with more than ``shard_size`` members.

    Each row has the ``largest`` clique, the shard count for members outside that clique
    (``open_shards``) and the total shard count (``shards``).
    """
    clique_size = F.when(F.col("clique").isNotNull(), F.col("count")).otherwise(0)
    num_open_shards = F.ceil((F.sum("count") - F.max(clique_size)) / shard_size)
    return (
        members.groupBy(*bucket_cols, "clique")
        .count()
        .groupBy(*bucket_cols)
        .agg(
            F.sum("count").alias("members"),
            F.max_by("clique", clique_size).alias("largest"),
            num_open_shards.alias("open_shards"),
            (num_open_shards + F.ceil(F.max(clique_size) / shard_size)).alias("shards"),
        )
        .filter(F.col("members") > shard_size)
    )


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted input so that no group of equal keys is split across batches."""
    pending_group = None
    for batch in batches:
        if pending_group is not None:
            (batch,) = (
                pa.Table.from_batches([pending_group, batch])
                .combine_chunks()
                .to_batches()
            )
        key_changes = [
            np.asarray(pc.not_equal(batch[key][1:], batch[key][:-1])) for key in keys
        ]
        offsets = np.flatnonzero(np.concatenate([[True], np.any(key_changes, axis=0)]))
        if offsets[-1]:
            yield batch.slice(0, offsets[-1]), offsets
        pending_group = batch.slice(offsets[-1])
    if pending_group is not None:
        yield pending_group, np.array([0, len(pending_group)])
