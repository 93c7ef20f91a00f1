"""Near-duplicate text clustering using only native Spark expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsieve.operators.graphs import connected_components
from chatsieve.operators.joins import skewed_join
from chatsieve.sources.workspace import drop_materialized, materialize

SHINGLE_WORDS = 5
KEYS_PER_TEXT = 16


def cluster_near_duplicates(texts_df: DataFrame) -> DataFrame:
    """Return a materialized table with the cluster id (``family``) of each ``digest, words`` row.

    A text's smallest shingle hashes are its blocking keys, and it is compared with the text that
    has the minimum digest for each key. Two texts are linked if their common shingles make up more
    than half of each text's shingles.
    """
    words = F.col("words")
    hashes = F.transform(
        words, lambda _, i: F.xxhash64(F.slice(words, i + 1, SHINGLE_WORDS))
    )
    shingles = F.sort_array(F.array_distinct(hashes)).alias("shingles")
    shingles_df = materialize(
        texts_df.select(F.col("digest").alias("src"), shingles), "shingles"
    )
    keys_df = shingles_df.select(
        "src", F.explode(F.slice("shingles", 1, KEYS_PER_TEXT)).alias("key")
    )
    min_digests_df = keys_df.groupBy("key").agg(F.min("src").alias("dst"))
    pairs_df = (
        skewed_join(keys_df, min_digests_df, "key")
        .filter("src != dst")
        .select("src", "dst")
        .distinct()
    )
    pairs_df = skewed_join(
        skewed_join(pairs_df, shingles_df, "src"),
        shingles_df.toDF("dst", "others"),
        "dst",
    )
    overlap = F.size(F.array_intersect("shingles", "others"))
    is_near_duplicate = 2 * overlap > F.greatest(F.size("shingles"), F.size("others"))
    edges_df = materialize(
        pairs_df.filter(is_near_duplicate).select("src", "dst"), "near"
    )
    clusters_df = materialize(
        shingles_df.select(F.col("src").alias("node"))
        .join(connected_components(edges_df), "node", "left")
        .select(
            F.col("node").alias("digest"),
            F.coalesce("component", "node").alias("family"),
        ),
        "families",
    )
    drop_materialized(shingles_df)
    drop_materialized(edges_df)
    return clusters_df
