"""Graph algorithms over an edge DataFrame with columns ``src, dst``.

Each iteration is a join followed by an aggregation with a map-side combine, so no task ever
collects a node's adjacency list. State is materialized to a scratch table between iterations,
which truncates lineage and limits recomputation after an executor failure.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from chatsieve.operators.joins import skewed_join
from chatsieve.sources.workspace import (
    cached,
    drop_materialized,
    materialize,
    create_scratch_folder,
)

# Target shard size when splitting the outgoing edges of a high-degree node.
EDGES_PER_SHARD = 50_000
# Number of iterations chained into one query plan when no convergence check is needed.
STEPS_PER_PLAN = 4


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return every edge and its reverse in a single scan."""
    src, dst = F.col("src"), F.col("dst")
    forward = F.struct(*_edge_columns(src, dst))
    backward = F.struct(*_edge_columns(dst, src))
    return edges.select(F.inline(F.array(forward, backward)))


def canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient each edge so that ``src > dst`` and drop self-loops."""
    return edges.filter(F.col("src") != F.col("dst")).select(
        *_edge_columns(F.greatest("src", "dst"), F.least("src", "dst"))
    )


def compute_degrees(edges: DataFrame, end: str = "src") -> DataFrame:
    """Return each ``node`` and its ``degree``: out-degree for ``src``, in-degree for ``dst``."""
    return edges.groupBy(F.col(end).alias("node")).agg(F.count("*").alias("degree"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` and its ``component``, identified by its minimum node ID.

    Alternates the large-star and small-star contractions of Kiveris et al. (2014), which flatten
    even a long chain in a logarithmic number of iterations.
    """
    links = materialize(canonicalize_edges(edges).distinct(), "links")
    while not _is_star_forest(links):
        previous = links
        links = materialize(_small_star(_large_star(links)), "links")
        drop_materialized(previous)
    members = links.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    roots = members.select(F.col("component").alias("node"), "component").distinct()
    return members.unionByName(roots)


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Run fixed-iteration PageRank and return ``node``, ``score`` and ``in_links``.

    ``edges`` must be distinct, with both endpoints in ``nodes``. Scores start out uniform.
    Dangling nodes redistribute their score to all nodes, so the scores always sum to 1.
    """

    def materialize_state(state: DataFrame) -> tuple[DataFrame, Column]:
        """Return the materialized state and its score: inflow plus an equal share of the rest."""
        materialized, (num_nodes, total_inflow) = _materialize_with_metrics(
            state, F.count("*"), F.sum("inflow")
        )
        return materialized, F.col("inflow") + (
            (1.0 - total_inflow) / num_nodes if num_nodes else 0.0
        )

    zero_inflow = F.lit(0.0).alias("inflow")
    state, score = materialize_state(
        nodes.join(compute_degrees(edges), "node", "left").select("*", zero_inflow)
    )
    with _message_passing(edges) as send_messages:
        for _ in range(iterations):
            contributions = send_messages(
                state.withColumn("inflow", damping * score / F.col("degree"))
            )
            previous = state
            state, score = materialize_state(
                state.select("node", "degree", zero_inflow)
                .unionByName(contributions, allowMissingColumns=True)
                .groupBy("node")
                .agg(F.max("degree").alias("degree"), F.sum("inflow").alias("inflow"))
            )
            drop_materialized(previous)

    in_degrees = compute_degrees(edges, "dst").withColumnRenamed("degree", "in_links")
    scores = state.select("node", score.alias("score"))
    return scores.join(in_degrees, "node", "left").fillna(0, "in_links")


def find_nearest_sources(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``node``, ``hops`` and nearest ``source`` per reachable node, using multi-source BFS.

    Ties go to the smallest source. ``edges`` must contain both directions. The frontier's
    neighbours then lie in the previous, current or next layer, so no iteration has to scan the
    full visited set.
    """
    spark = edges.sparkSession
    edges = materialize(edges, "links")
    layers_dir, degrees, hops = (
        create_scratch_folder(spark, "layers"),
        compute_degrees(edges),
        0,
    )

    def write_layer(layer: DataFrame) -> tuple[DataFrame, int]:
        path = (layers_dir / f"layer={hops}").path
        observation = Observation()
        layer.observe(observation, F.count("*").alias("nodes")).write.parquet(path)
        return spark.read.schema(layer.schema).parquet(path), observation.get["nodes"]

    initial_columns = {"hops": F.lit(hops), "source": F.col("node")}
    frontier, frontier_size = write_layer(
        sources.select("node")
        .join(degrees, "node", "left")
        .withColumns(initial_columns)
    )
    recent_layers = frontier
    # Attach the destination's degree to each edge; that node needs it once it joins the frontier.
    with _message_passing(
        skewed_join(edges, degrees.toDF("dst", "next_degree"), "dst")
    ) as send_messages:
        while frontier_size:
            hops += 1
            candidates = send_messages(frontier).select(
                "node", "next_degree", F.lit(hops), "source"
            )
            next_frontier, frontier_size = write_layer(
                recent_layers.union(candidates)
                .groupBy("node")
                .agg(
                    *(F.min(name).alias(name) for name in ("degree", "hops", "source"))
                )
                .filter(F.col("hops") == hops)
            )
            recent_layers, frontier = frontier.union(next_frontier), next_frontier
    drop_materialized(edges)
    return (
        spark.read.schema(frontier.schema)
        .parquet(layers_dir.path)
        .select("node", "hops", "source")
    )


def k_core(edges: DataFrame, k: int) -> DataFrame:
    """Return the edges of the largest subgraph in which every node has degree at least ``k``.

    ``edges`` must be distinct and contain both directions. They are not rewritten between
    iterations: pruned nodes send a decrement to their neighbours, whose remaining degree is
    tracked in the ``left`` column.
    """
    edges = materialize(edges, "links")
    is_below_k = F.col("left") < k
    nodes = compute_degrees(edges).withColumn("left", F.col("degree"))
    nodes, (num_below_k,) = _materialize_with_metrics(nodes, F.count_if(is_below_k))
    with _message_passing(edges) as send_messages:
        while num_below_k:
            decrements = send_messages(
                nodes.filter(is_below_k).withColumn("left", F.lit(-1))
            )
            previous = nodes
            nodes, (num_below_k,) = _materialize_with_metrics(
                nodes.filter(~is_below_k)
                .unionByName(decrements, allowMissingColumns=True)
                .groupBy("node")
                .agg(F.max("degree").alias("degree"), F.sum("left").alias("left"))
                .dropna(subset="degree"),
                F.count_if(is_below_k),
            )
            drop_materialized(previous)
    for end in ("src", "dst"):
        edges = skewed_join(
            edges, nodes.select(F.col("node").alias(end)), end, how="left_semi"
        )
    return edges


def propagate_labels(edges: DataFrame, iterations: int) -> DataFrame:
    """Return ``node`` and ``label`` after ``iterations`` rounds of synchronous label propagation.

    Each node starts with its own ID and then adopts the most frequent label among itself and its
    neighbours, the smallest on a tie. ``edges`` must be distinct and contain both directions.
    """
    self_loops = edges.select(*_edge_columns(F.col("src"), F.col("src"))).distinct()
    edges = materialize(edges.unionByName(self_loops), "links")
    labels = checkpoint = materialize(
        compute_degrees(edges).withColumn("label", F.col("node")), "labels"
    )
    top_label = F.min(F.struct(-F.col("count"), "label"))["label"].alias("label")
    with _message_passing(edges) as send_messages:
        for iteration in range(1, iterations + 1):
            label_counts = send_messages(labels).groupBy("node", "label").count()
            labels = label_counts.groupBy("node").agg(
                F.sum("count").alias("degree"), top_label
            )
            if iteration % STEPS_PER_PLAN == 0 or iteration == iterations:
                labels = materialize(labels, "labels")
                drop_materialized(checkpoint)
                checkpoint = labels
    drop_materialized(edges)
    return labels.drop("degree")


@contextmanager
def _message_passing(edges: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that sends rows with ``node`` and ``degree`` to the node's out-neighbours.

    The edges are partitioned once and cached, so each iteration shuffles only the values. The
    edges of a high-degree node are sharded, and its value is replicated to every shard. Any extra
    edge columns are included in the output.
    """
    num_shards = F.ceil(F.col("degree") / EDGES_PER_SHARD)
    hubs = (
        compute_degrees(edges).filter(num_shards > 1).withColumnRenamed("node", "src")
    )
    shard = F.pmod(F.xxhash64("dst"), F.coalesce(num_shards, F.lit(1))).alias("shard")
    num_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sharded_edges = (
        skewed_join(edges, hubs, "src", how="left")
        .select(F.col("src").alias("node"), shard, *edges.drop("src").columns)
        .repartition(num_partitions, "node", "shard")
        .sortWithinPartitions("node", "shard")
    )

    def send_messages(values: DataFrame) -> DataFrame:
        replicated = values.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), num_shards - 1))
        )
        messages = sharded_edges.join(replicated, ["node", "shard"]).drop(
            "node", "shard", "degree"
        )
        return messages.withColumnRenamed("dst", "node")

    with cached(sharded_edges):
        yield send_messages


def _edge_columns(src: Column, dst: Column) -> tuple[Column, Column]:
    return src.alias("src"), dst.alias("dst")


def _min_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("src").agg(F.min("dst").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbour(links).withColumnRenamed("src", "dst")
    joined = skewed_join(links, min_neighbours, "dst", how="left")
    return joined.select(
        *_edge_columns(F.col("src"), F.coalesce("least", "dst"))
    ).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    node = F.when(F.col("dst") == F.col("least"), F.col("src")).otherwise(F.col("dst"))
    joined = skewed_join(links, _min_neighbour(links), "src")
    return joined.select(*_edge_columns(node, F.col("least"))).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has no other incident edge."""
    edges_by_node = add_reverse_edges(links).groupBy("src")
    node_stats = edges_by_node.agg(
        F.count("*").alias("links"), F.max(F.col("dst") < F.col("src")).alias("leaf")
    )
    return node_stats.filter(F.col("leaf") & (F.col("links") > 1)).isEmpty()


def _materialize_with_metrics(
    frame: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Materialize ``frame`` and compute ``aggregates`` over it in the same pass."""
    metrics = {
        f"total_{index}": aggregate for index, aggregate in enumerate(aggregates)
    }
    observation = Observation()
    observed = frame.observe(
        observation, *(column.alias(name) for name, column in metrics.items())
    )
    return materialize(observed, "graph"), [observation.get[name] for name in metrics]
