"""Find near-duplicate embeddings by joining on spherical-cap filters and verifying the cosine.

Each vector falls into dozens of filter buckets, most of which contain no match for it. The join
therefore shuffles compact sketches, and full vectors are shuffled only to the buckets where the
sketches indicate a possible near duplicate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.functions.arrays import let
from chatsieve.llm.batches import lengths_to_offsets, list_element_indices
from chatsieve.llm.buckets import connected_component_labels, map_groups, map_tiles
from chatsieve.llm.product_code import Decoder, ProductCode
from chatsieve.llm.rows import left_join_as_struct
from chatsieve.llm.sign_sketch import SignSketch
from chatsieve.operators.graphs import connected_components
from chatsieve.operators.joins import skewed_join
from chatsieve.sources.workspace import drop_materialized, materialize

_BUCKET_COLUMNS = ("filter", "label", "dimension")
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class EmbeddingDedup:
    """Links vectors of the same label and dimension with cosine similarity >= ``min_cosine``.

    Every link is verified in double precision. Pairs at the threshold are found with a probability
    of about ``recall``, more similar pairs with a higher probability, and identical vectors always.
    """

    min_cosine: float = 0.93
    recall: float = 0.999
    shard_size: int = 1024
    seed: int = 0

    def groups(self, embeddings_df: DataFrame) -> DataFrame:
        """Return the link count and duplicate group of each ``vec_id, embedding, label`` row.

        ``n_links`` counts the other rows linked directly, ``component_id`` is the minimum id in the
        row's connected component, and ``kept`` is true if that is the row's own id. A row has no
        links if its label is null, or its vector is null, zero, or has a null or non-finite value.
        Duplicate rows link to each other. A null id is never the minimum and is never kept.
        """
        nodes_df = _distinct_vectors(embeddings_df)
        candidates_df = self._candidates(nodes_df)
        cliques_df = self._with_cliques(candidates_df)
        edges_df = materialize(
            self._compared_links(cliques_df).union(_clique_edges(cliques_df)), "links"
        )
        degrees_df = edges_df.groupBy(F.col("src").alias("node")).agg(
            F.sum("links").alias("links")
        )
        components_df = materialize(
            nodes_df.select("node", "digest", "least_id", "copies")
            .join(degrees_df, "node", "left")
            .join(connected_components(edges_df), "node", "left")
            .withColumn("component", F.coalesce("component", "node")),
            "groups",
        )
        for df in (nodes_df, candidates_df, edges_df):
            drop_materialized(df)
        min_ids_df = components_df.groupBy("component").agg(
            F.min("least_id").alias("component_id")
        )
        groups_df = skewed_join(components_df, min_ids_df, "component")

        digests_df = embeddings_df.select(
            "vec_id", F.when(_is_valid_embedding(), _digest()).alias("digest")
        )
        copies = F.coalesce("found.copies", F.lit(1))
        component_id = F.coalesce("found.component_id", "vec_id")
        return left_join_as_struct(
            digests_df, groups_df, {"digest": F.col("digest")}, "found"
        ).select(
            "vec_id",
            (copies - 1 + F.coalesce("found.links", F.lit(0))).alias("n_links"),
            component_id.alias("component_id"),
            (F.col("vec_id") == component_id).eqNullSafe(True).alias("kept"),
        )

    def _candidates(self, nodes_df: DataFrame) -> DataFrame:
        """Return the candidate vectors, each with the ``filters`` to search for its matches.

        Small buckets are replaced by the candidate groups (``circle``) their members' sketches
        form. Oversized buckets are left intact, to be pruned by clique and compared in tiles.
        """
        sizes_df = nodes_df.groupBy("label", "dimension").count()
        max_size, max_dim = (
            sizes_df.agg(F.max("count"), F.max("dimension")).fillna(0).first()
        )
        code = ProductCode.design(
            max_size, max_dim, self.min_cosine, self.recall, self.seed
        )
        sketch = SignSketch.design(max_dim, self.min_cosine, self.seed)
        decoded_df = nodes_df.withColumn(
            "decoded", _compute_filters_and_sketch("embedding", code, sketch)
        )
        decoded_df = materialize(
            decoded_df.select("node", "label", "dimension", "decoded.*"), "filters"
        )

        members_df = decoded_df.withColumn("filter", F.explode("filters")).drop(
            "filters"
        )
        oversized_df = materialize(self._crowds(members_df), "crowds")
        dense_df = skewed_join(members_df, oversized_df, *_BUCKET_COLUMNS).select(
            "node", "filter"
        )
        sparse_df = skewed_join(
            members_df, oversized_df, *_BUCKET_COLUMNS, how="left_anti"
        )
        sketch_groups_df = map_groups(
            sparse_df, _BUCKET_COLUMNS, sketch.circles, "node BIGINT, circle BIGINT"
        )
        filters = F.sort_array(F.collect_set("filter")).alias("filters")
        node_filters_df = dense_df.union(sketch_groups_df).groupBy("node").agg(filters)
        candidates_df = materialize(
            nodes_df.drop("digest").join(node_filters_df, "node"), "candidates"
        )
        drop_materialized(decoded_df)
        drop_materialized(oversized_df)
        return candidates_df

    def _crowds(self, members_df: DataFrame) -> DataFrame:
        """Return the buckets that are too large for one task, with their member ``count``."""
        return (
            members_df.groupBy(*_BUCKET_COLUMNS)
            .count()
            .filter(F.col("count") > self.shard_size)
        )

    def _with_cliques(self, nodes_df: DataFrame) -> DataFrame:
        """Add a ``clique`` id for groups of near duplicates that are guaranteed to match.

        Each vector is compared with the centroid of its largest bucket. Vectors within half the
        threshold angle of it are within the full angle of each other, so need no pairwise check.
        """
        members_df = nodes_df.select(
            "node", "label", "dimension", F.explode("filters").alias("filter")
        )
        oversized_df = self._crowds(members_df).withColumn(
            "clique", F.monotonically_increasing_id()
        )
        oversized_df = materialize(oversized_df, "crowds")
        if oversized_df.isEmpty():
            return nodes_df.withColumn("clique", F.lit(None).cast("bigint"))
        candidates_df = (
            skewed_join(members_df, oversized_df, *_BUCKET_COLUMNS)
            .groupBy("node")
            .agg(F.max(F.struct("count", "clique"))["clique"].alias("clique"))
            .join(nodes_df.select("node", "embedding"), "node")
            .select("node", "clique", _l2_normalize(F.col("embedding")).alias("unit"))
        )
        centroids_df = (
            candidates_df.select("clique", F.posexplode("unit").alias("axis", "value"))
            .groupBy("clique", "axis")
            .agg(F.sum("value").alias("sum"))
            .groupBy("clique")
            .agg(
                F.sort_array(F.collect_list(F.struct("axis", "sum")))["sum"].alias(
                    "sums"
                )
            )
            .select("clique", _l2_normalize(F.col("sums")).alias("centre"))
        )
        half_angle_cosine = math.sqrt((1 + self.min_cosine) / 2) + _ROUNDING_MARGIN
        is_near_centroid = _dot(F.col("unit"), F.col("centre")) >= half_angle_cosine
        cliques_df = skewed_join(candidates_df, centroids_df, "clique").filter(
            is_near_centroid
        )
        return nodes_df.join(
            materialize(cliques_df.select("node", "clique"), "cliques"), "node", "left"
        )

    def _compared_links(self, nodes_df: DataFrame) -> DataFrame:
        """Return spanning edges ``src, dst``, each with a partial ``links`` count for ``src``."""
        members_df = (
            nodes_df.select("*", F.posexplode("filters").alias("place", "filter"))
            .withColumn("earlier", F.slice("filters", 1, F.col("place")))
            .select(
                *_BUCKET_COLUMNS, "node", "copies", "clique", "embedding", "earlier"
            )
        )
        verify_pairs = partial(_verify_candidate_pairs, self.min_cosine)
        schema = "src BIGINT, dst BIGINT, links BIGINT"
        return map_tiles(
            members_df, _BUCKET_COLUMNS, self.shard_size, verify_pairs, schema
        )


def _distinct_vectors(embeddings_df: DataFrame) -> DataFrame:
    """Assign one ``node`` per distinct valid label and vector, so duplicates are compared once."""
    return materialize(
        embeddings_df.filter(_is_valid_embedding())
        .groupBy(
            "label", _normalize_negative_zeros(F.col("embedding")).alias("embedding")
        )
        .agg(F.min("vec_id").alias("least_id"), F.count("*").alias("copies"))
        .withColumns({"dimension": F.size("embedding"), "digest": _digest()})
        .withColumn("node", F.monotonically_increasing_id()),
        "vectors",
    )


def _is_valid_embedding() -> Column:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return F.col("label").isNotNull() & is_finite & is_nonzero


def _digest() -> Column:
    """Hash a valid label and vector to the 128-bit key that joins input rows to their results."""
    hash_inputs = "label", _normalize_negative_zeros(F.col("embedding"))
    return F.array(*(F.xxhash64(F.lit(salt), *hash_inputs) for salt in range(2)))


def _clique_edges(nodes_df: DataFrame) -> DataFrame:
    """Return the edges within cliques, in the same column order as ``_compared_links``."""
    members_df = nodes_df.dropna(subset="clique").select("node", "copies", "clique")
    agg_exprs = F.min("node").alias("dst"), F.sum("copies").alias("rows")
    joined_df = skewed_join(
        members_df, members_df.groupBy("clique").agg(*agg_exprs), "clique"
    )
    return joined_df.select("node", "dst", F.col("rows") - F.col("copies"))


def _dot(left: Column, right: Column) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b
    )


def _l2_normalize(vector: Column) -> Column:
    """L2-normalize an array column like ``_l2_normalize_rows``; a zero vector becomes all nulls."""

    def divide(values: Column, divisor: Column) -> Column:
        return let(
            divisor, lambda d: F.transform(values, lambda value: F.try_divide(value, d))
        )

    scaled = divide(vector, F.greatest(F.array_max(vector), -F.array_min(vector)))
    return let(scaled, lambda values: divide(values, F.sqrt(_dot(values, values))))


def _normalize_negative_zeros(embedding: Column) -> Column:
    """Replace -0.0 with 0.0 so that equal vectors have the same hash."""
    return F.transform(
        embedding, lambda value: F.when(value == 0, F.abs(value)).otherwise(value)
    )


def _l2_normalize_rows(values: np.ndarray, num_rows: int) -> np.ndarray:
    """Reshape flat values into L2-normalized rows, scaling first so squaring cannot overflow."""
    vectors = values.astype(np.float64).reshape(num_rows, -1)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def _compute_filters_and_sketch(
    embedding_col: str, code: ProductCode, sketch: SignSketch
) -> Column:
    """Return a struct of the ``filters`` each vector passes and its ``sketch``."""

    @F.arrow_udf("STRUCT<filters: ARRAY<BIGINT>, sketch: BINARY>")
    def list_decode(vectors: pa.Array) -> pa.Array:
        dimensions = vectors.value_lengths().to_numpy()
        filter_lists = [pa.array([], pa.list_(pa.int64()))]
        sketches = [pa.array([], pa.binary())]
        for dimension in np.unique(dimensions).tolist():
            group = vectors.filter(dimensions == dimension)
            unit_vectors = _l2_normalize_rows(group.flatten().to_numpy(), len(group))
            rows, filters = Decoder(code, dimension).decode(unit_vectors)
            filter_lists.append(
                pa.ListArray.from_arrays(lengths_to_offsets(np.bincount(rows)), filters)
            )
            sketches.append(sketch.of(unit_vectors))
        fields = [pa.concat_arrays(filter_lists), pa.concat_arrays(sketches)]
        inverse_order = np.argsort(np.argsort(dimensions, kind="stable"))
        return pa.StructArray.from_arrays(fields, ["filters", "sketch"]).take(
            inverse_order
        )

    return list_decode(embedding_col)


def _verify_candidate_pairs(
    min_cosine: float, batch: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield spanning edges and link counts for the matching pairs in each tile.

    A pair is counted only in the first filter its two vectors share.
    """
    nodes, copies, sides = (
        batch[name].to_numpy() for name in ("node", "copies", "side")
    )
    vectors = batch["embedding"]
    earlier_filters = batch["earlier"]
    cliques = batch["clique"].fill_null(-1).to_numpy()
    cliques = np.where(cliques < 0, -1 - np.arange(len(nodes)), cliques)
    roots = np.arange(len(nodes))
    degrees = np.zeros(len(nodes))
    for start, stop in pairwise(offsets.tolist()):
        tile_size = stop - start
        tile_sides = sides[start:stop]
        unit_vectors = _l2_normalize_rows(
            vectors[start:stop].flatten().to_numpy(), tile_size
        )
        left = np.flatnonzero(tile_sides <= 0)
        right = np.flatnonzero(tile_sides >= 0)
        is_match = unit_vectors[left] @ unit_vectors[right].T >= min_cosine
        is_match &= cliques[start + left, None] != cliques[start + right]
        if not tile_sides[0]:
            is_match = np.triu(is_match, 1)
        if not is_match.any():
            continue
        incidence = _incidence_matrix(earlier_filters[start:stop])
        left_idx, right_idx = np.nonzero(
            is_match & (incidence[left] @ incidence[right].T == 0)
        )
        left, right = left[left_idx], right[right_idx]
        roots[start:stop] = start + connected_component_labels(tile_size, left, right)
        degrees[start:stop] += np.bincount(left, copies[start + right], tile_size)
        degrees[start:stop] += np.bincount(right, copies[start + left], tile_size)
    linked_rows = np.flatnonzero(degrees)
    counts = degrees[linked_rows].astype(np.int64)
    yield pa.record_batch(
        {"src": nodes[linked_rows], "dst": nodes[roots[linked_rows]], "links": counts}
    )


def _incidence_matrix(lists: pa.ListArray) -> np.ndarray:
    """Build a 0/1 matrix with a row per list and a column per value found in at least two lists."""
    rows, _ = list_element_indices(pc.list_value_length(lists).to_numpy())
    _, value_idx, counts = np.unique(
        lists.flatten(), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    entry_mask = is_shared[value_idx]
    matrix = np.zeros((len(lists), is_shared.sum()), np.float32)
    matrix[rows[entry_mask], (np.cumsum(is_shared) - 1)[value_idx[entry_mask]]] = 1
    return matrix
