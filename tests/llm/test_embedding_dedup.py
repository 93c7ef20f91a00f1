"""Tests for embedding deduplication with spherical-cap filters, against an all-pairs reference."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chatsieve.llm import queries
from chatsieve.llm.embedding_dedup import EmbeddingDedup, _distinct_vectors
from chatsieve.llm.product_code import Decoder, ProductCode
from chatsieve.llm.sign_sketch import SignSketch
from tests.helpers import frame, sort_rows, rows, settings
from tests.llm.corpus import reference_components, with_colliding_columns

EMBEDDING_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"


def units(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(rng, vectors, cosine):
    noise = rng.normal(size=vectors.shape)
    orthogonal = units(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def reference_groups(data):
    ids, vectors, labels = map(np.array, zip(*data))
    adjacency = (units(vectors) @ units(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    groups = reference_components(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    degrees = (adjacency.sum(axis=1) - 1).tolist()
    return sorted(
        (n, degree, groups[n], groups[n] == n)
        for n, degree in zip(ids.tolist(), degrees)
    )


@pytest.mark.parametrize("blocks", [2, 3])
def test_list_decoding_returns_exactly_the_directions_meeting_threshold(blocks):
    decoder = Decoder(ProductCode(blocks, 12, min_filters=3, height=2.2, seed=0), 30)
    vectors = units(np.random.default_rng(0).normal(size=(150, 30)))
    directions = np.zeros((1, 30))
    for codewords in decoder._words:
        directions = (directions[:, None] + codewords.T).reshape(-1, 30)
    assert np.allclose(np.linalg.norm(directions, axis=1), math.sqrt(30))
    projections = vectors @ directions.T
    thresholds = np.minimum(np.sort(projections, axis=1)[:, [-3]], 2.2)
    assert np.array_equal(
        decoder.decode(vectors), np.nonzero(projections >= thresholds)
    )


@pytest.mark.parametrize("dimension", [3, 64, 400])
def test_sketches_accept_pairs_at_threshold_and_reject_orthogonal_pairs(dimension):
    rng = np.random.default_rng(3)
    sketch = SignSketch.design(dimension, 0.93)
    originals = units(rng.normal(size=(5000, dimension)))

    def count_accepted_pairs(cosine):
        pairs = np.stack(
            [originals, rotate_vectors(rng, originals, cosine)], axis=1
        ).reshape(-1, dimension)
        batch = pa.record_batch(
            {"node": np.arange(len(pairs)), "sketch": sketch.of(pairs)}
        )
        (candidates,) = sketch.circles(batch, np.arange(0, len(pairs) + 1, 2))
        return len(candidates) // 2

    assert (count_accepted_pairs(0.93), count_accepted_pairs(0.0)) == (5000, 0)


def test_candidate_groups_stay_within_buckets_and_are_keyed_by_members():
    sketch = SignSketch.design(8, 0.93)
    axes = np.eye(8)
    vectors = {1: axes[0], 2: axes[0], 3: axes[1], 4: axes[0]}
    nodes = [1, 3, 2, 2, 1, 4, 1, 2, 4]
    sketches = sketch.of(np.array([vectors[node] for node in nodes]))
    batch = pa.record_batch({"node": nodes, "sketch": sketches})
    (result,) = sketch.circles(batch, np.array([0, 3, 5, 6, 9]))
    assert result["node"].to_pylist() == [1, 2, 2, 1, 1, 2, 4]
    assert result["circle"].dictionary_encode().indices.to_pylist() == [0] * 4 + [1] * 3


def test_only_near_duplicate_vectors_are_shuffled_and_only_once(spark):
    rng = np.random.default_rng(4)
    originals = units(rng.normal(size=(1500, 128)))
    vectors = [*originals, *rotate_vectors(rng, originals[:100], 0.99)]
    df = frame(
        spark,
        ((n, vector.tolist(), 0) for n, vector in enumerate(vectors)),
        EMBEDDING_SCHEMA,
    )
    candidates = EmbeddingDedup()._candidates(_distinct_vectors(df))
    expected = [(n, 1) for n in (*range(100), *range(1500, 1600))]
    assert rows(candidates.select("least_id", F.size("filters"))) == expected


def test_links_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(1)
    originals = units(rng.normal(size=(2000, 64)))
    above = rotate_vectors(rng, originals[:1000], 0.930001)
    below = rotate_vectors(rng, originals[1000:], 0.929999)
    vectors = [*originals, *above, *below]
    df = frame(
        spark,
        ((n, vector.tolist(), 0) for n, vector in enumerate(vectors)),
        EMBEDDING_SCHEMA,
    )
    degrees = [
        count for _, count in rows(EmbeddingDedup().groups(df), "vec_id", "n_links")
    ]
    assert (
        990 <= sum(degrees[:1000])
        and max(degrees) == 1
        and sum(degrees[1000:2000]) == 0
    )


@pytest.mark.parametrize("shard_size", [1024, 40])
def test_dense_cluster_and_chain_match_reference(spark, shard_size):
    rng = np.random.default_rng(2)
    centre, *chain = units(rng.normal(size=(2, 32)))[:, None]
    for _ in range(40):
        chain.append(rotate_vectors(rng, chain[-1], 0.96))
    cluster = np.vstack(
        [rotate_vectors(rng, np.repeat(centre, 100, axis=0), c) for c in (0.99, 0.96)]
    )
    vectors = np.vstack(
        [cluster, cluster[:50], 3 * cluster[:9], *chain, rng.normal(size=(300, 32))]
    )
    data = [
        (7 * n, vector.tolist(), int(n % 50 == 3)) for n, vector in enumerate(vectors)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "150"}):
        actual = rows(
            EmbeddingDedup(shard_size=shard_size).groups(
                frame(spark, data, EMBEDDING_SCHEMA)
            )
        )
    assert actual == reference_groups(data)


def test_large_near_duplicate_group_avoids_pairwise_comparison(spark):
    """Comparing this group pairwise would take 800 million comparisons per filter."""
    size = 40_000
    embedding = F.array(*(F.randn(axis) / 20 + axis % 3 - 1 for axis in range(16)))
    df = (
        spark.range(size)
        .select("id", embedding, F.lit(0))
        .toDF("vec_id", "embedding", "label")
    )
    result = EmbeddingDedup().groups(df).groupBy("n_links", "component_id").count()
    assert rows(result) == [(size - 1, 0, size)]


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    data = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    data += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0, 0.0], 1)]
    expected = [(n, 0, n, True) for n, _, _ in data]
    near_duplicates = [
        (30, [1.0, 0.0]),
        (31, [1.0, -0.0]),
        (31, [1e300, 1.0]),
        (None, [1e-300, 0.0]),
    ]
    data += [(n, vector, 1) for n, vector in near_duplicates]
    expected += [(n, 3, 30, n == 30) for n, _ in near_duplicates]
    result = EmbeddingDedup().groups(
        with_colliding_columns(frame(spark, data, EMBEDDING_SCHEMA))
    )
    assert rows(result) == sort_rows(expected)


def test_vector_with_null_element_does_not_match_shorter_vector(spark):
    df = frame(
        spark, [(1, [1.0], 1), (2, [1.0, None], 1), (3, [1.0], 2)], EMBEDDING_SCHEMA
    )
    assert rows(EmbeddingDedup().groups(df)) == [(n, 0, n, True) for n in (1, 2, 3)]


def test_empty_input(spark):
    assert EmbeddingDedup().groups(frame(spark, [], EMBEDDING_SCHEMA)).count() == 0


def test_stored_vectors_match_reference(spark, small_tables):
    embeddings = queries.read_table(spark, small_tables, "embeddings")
    expected = reference_groups(
        embeddings.select("vec_id", "embedding", "label").collect()
    )
    assert rows(queries.embedding_groups(spark, small_tables)) == expected
