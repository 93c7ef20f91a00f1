"""Tests for graph algorithms on worst-case topologies."""

from __future__ import annotations

import random

import pytest

from chatsieve.operators import graphs
from tests.helpers import frame, rows, count_rows_read


def make_edges(spark, pairs):
    return frame(spark, pairs, "src INT, dst INT")


def make_nodes(spark, node_ids):
    return frame(spark, zip(node_ids), "node INT")


def test_long_chain_and_star_each_form_one_component(spark):
    chain = random.Random(1).sample(range(300), 300)
    star = [(1999, leaf) for leaf in range(1000, 1200)]
    edges = make_edges(spark, [*zip(chain, chain[1:]), *star, *star, (5000, 5000)])
    expected = {node: 0 for node in chain} | {
        node: 1000 for pair in star for node in pair
    }
    assert rows(graphs.connected_components(edges)) == sorted(expected.items())


def test_nearest_source_breaks_ties_by_smallest_id(spark):
    edges = graphs.add_reverse_edges(
        make_edges(spark, [(9, 1), (1, 2), (2, 3), (3, 7), (20, 21)])
    )
    nearest = graphs.find_nearest_sources(make_nodes(spark, [9, 7, 30]), edges)
    assert rows(nearest) == [
        (1, 1, 9),
        (2, 2, 7),
        (3, 1, 7),
        (7, 0, 7),
        (9, 0, 9),
        (30, 0, 30),
    ]


def test_k_core_prunes_nodes_until_convergence(spark):
    triangle = [(0, 1), (1, 2), (2, 0)]
    tail = [(n, n + 1) for n in range(2, 7)]
    core = graphs.k_core(
        graphs.add_reverse_edges(make_edges(spark, triangle + tail)), 2
    )
    assert rows(core, "src", "dst") == rows(
        graphs.add_reverse_edges(make_edges(spark, triangle))
    )


def test_bfs_and_k_core_avoid_full_edge_scan_per_iteration(spark):
    clique = spark.range(200 * 200).selectExpr(
        "int(id div 200) AS src", "int(id % 200) AS dst"
    )
    chain = graphs.add_reverse_edges(
        make_edges(spark, [(n, n + 1) for n in range(199, 214)])
    )
    edges = clique.filter("src <> dst").union(chain)
    results = {}

    def run_algorithms():
        nearest = graphs.find_nearest_sources(make_nodes(spark, [214]), edges)
        results["hops"] = dict(rows(nearest, "node", "hops"))
        results["core"] = graphs.k_core(edges, 2).count()

    assert count_rows_read(spark, run_algorithms) < 14 * 200 * 200
    assert results["hops"] == {node: min(214 - node, 16) for node in range(215)}
    assert results["core"] == 200 * 199


def test_page_rank_matches_reference(spark):
    edges = [(0, 1), (0, 2), (1, 2), (2, 0), (3, 4)]
    scores = [1 / 6] * 6
    for _ in range(7):
        next_scores = [0.15 / 6] * 6
        for node, score in enumerate(scores):
            targets = [dst for src, dst in edges if src == node] or range(6)
            for target in targets:
                next_scores[target] += 0.85 * score / len(targets)
        scores = next_scores
    ranked = rows(
        graphs.page_rank(make_nodes(spark, range(6)), make_edges(spark, edges), 7, 0.85)
    )
    assert [score for _, score, _ in ranked] == pytest.approx(scores, rel=1e-12)
    assert [in_degree for *_, in_degree in ranked] == [1, 1, 2, 0, 1, 0]
