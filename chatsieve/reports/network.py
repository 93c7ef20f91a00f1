"""Reports on the account graphs built from messages and blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsieve.functions.keys import digest
from chatsieve.operators import graphs
from chatsieve.operators.blocking import (
    parse_block_pairs,
    get_current_blocks,
    lookup_blocks,
)
from chatsieve.operators.dictionary import Dictionary
from chatsieve.operators.joins import skewed_join
from chatsieve.sources.workspace import materialize


def spam_rings(messages: DataFrame, min_length: int = 40) -> DataFrame:
    """Find connected components of accounts linked by sending identical long texts.

    Each sender of a text is linked only to that text's minimum sender. This yields the same
    components as linking every pair of senders, with just one edge per sender.
    """
    long_texts = messages.filter(
        F.col("sender").isNotNull() & (F.length("text") >= min_length)
    )
    sender_digests = long_texts.select(
        digest("text").alias("content"), F.col("sender").alias("src")
    )
    sender_digests = materialize(sender_digests.distinct(), "texts")
    shared_digests = (
        sender_digests.groupBy("content")
        .agg(F.min("src").alias("dst"), F.count("*").alias("senders"))
        .filter(F.col("senders") > 1)
    )
    edges = skewed_join(sender_digests, shared_digests, "content")
    members = graphs.connected_components(edges).toDF("sender", "ring")
    ring_sizes = members.groupBy("ring").agg(F.count("*").alias("ring_size"))
    return skewed_join(members, ring_sizes, "ring")


def account_reputation(
    messages: DataFrame,
    block_log: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Run PageRank on unblocked sender-receiver edges; throwaway accounts score near the minimum."""
    pairs = _get_account_pairs(messages, block_log)
    accounts = (
        pairs.select(F.explode(F.array("src", "dst")).alias("node")).dropna().distinct()
    )
    ranks = graphs.page_rank(accounts, _get_unblocked_edges(pairs), iterations, damping)
    return ranks.withColumnRenamed("node", "account")


def offender_distance(
    messages: DataFrame, block_log: DataFrame, min_blockers: int = 3
) -> DataFrame:
    """Compute each account's hop count to the nearest offender in the mutual contact graph.

    An offender is a sender blocked by at least ``min_blockers`` of their receivers.
    """
    pairs = _get_account_pairs(messages, block_log)
    offenders = (
        pairs.dropna()
        .filter("is_blocked")
        .groupBy(F.col("src").alias("node"))
        .count()
        .filter(F.col("count") >= min_blockers)
    )
    distances = graphs.find_nearest_sources(offenders, _get_mutual_contacts(pairs))
    return distances.toDF("account", "hops", "nearest_offender")


def block_graph_core(block_log: DataFrame, min_degree: int = 3) -> DataFrame:
    """Return the accounts in the undirected block graph's k-core, with core and total degrees."""
    blocks = parse_block_pairs(get_current_blocks(block_log)).select(
        "blocker", "blocked"
    )
    canonical_edges = graphs.canonicalize_edges(blocks.toDF("src", "dst")).distinct()
    edges = materialize(graphs.add_reverse_edges(canonical_edges), "opponents")
    core_degrees = graphs.compute_degrees(graphs.k_core(edges, min_degree)).toDF(
        "account", "core_opponents"
    )
    return core_degrees.join(
        graphs.compute_degrees(edges).toDF("account", "all_opponents"), "account"
    )


def chat_communities(
    messages: DataFrame, block_log: DataFrame, word_log: DataFrame, iterations: int = 10
) -> DataFrame:
    """Detect mutual contact communities by label propagation and compute their masking rates."""
    contacts = _get_mutual_contacts(_get_account_pairs(messages, block_log))
    members = graphs.propagate_labels(contacts, iterations).toDF("account", "community")
    sender_stats = (
        Dictionary.current(word_log)
        .flag(messages)
        .groupBy(F.col("sender").alias("account"))
        .agg(F.count("*").alias("sent"), F.count_if("is_masked").alias("masked"))
    )
    community_stats = (
        members.join(sender_stats, "account")
        .groupBy("community")
        .agg(
            F.count("*").alias("community_size"),
            (F.sum("masked") / F.sum("sent")).alias("masked_share"),
        )
    )
    return skewed_join(members, community_stats, "community")


def _get_account_pairs(messages: DataFrame, block_log: DataFrame) -> DataFrame:
    """Return distinct sender (``src``) and receiver (``dst``) pairs with an ``is_blocked`` flag."""
    pairs = messages.select("sender", "receiver").distinct()
    flagged_pairs = lookup_blocks(pairs, get_current_blocks(block_log)).select(
        F.col("sender").alias("src"),
        F.col("receiver").alias("dst"),
        F.col("block_reason").isNotNull().alias("is_blocked"),
    )
    return materialize(flagged_pairs, "pairs")


def _get_unblocked_edges(pairs: DataFrame) -> DataFrame:
    return pairs.filter(~F.col("is_blocked") & (F.col("src") != F.col("dst"))).select(
        "src", "dst"
    )


def _get_mutual_contacts(pairs: DataFrame) -> DataFrame:
    """Return edges in both directions between accounts that message each other unblocked."""
    direction_counts = (
        graphs.canonicalize_edges(_get_unblocked_edges(pairs))
        .groupBy("src", "dst")
        .count()
    )
    return graphs.add_reverse_edges(direction_counts.filter(F.col("count") == 2))
