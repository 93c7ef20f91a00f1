"""Find code words: unlisted words that are used in the same contexts as forbidden ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatsieve.functions.text import letter_tokens
from chatsieve.operators.dictionary import Dictionary
from chatsieve.operators.graphs import add_reverse_edges
from chatsieve.operators.joins import skewed_join
from chatsieve.sources.workspace import materialize


def word_substitutes(
    messages: DataFrame,
    word_log: DataFrame,
    top: int = 100,
    min_contexts: int = 6,
    window_size: int = 2,
) -> DataFrame:
    """Return the ``top`` unmasked tokens whose contexts are most similar to those of masked tokens.

    Each token is represented by a vector of positive pointwise mutual information (PPMI) with the
    tokens up to ``window_size`` positions away. ``affinity`` is the cosine similarity between that
    vector and the pooled vector of all masked tokens, which needs one join instead of an all-pairs
    comparison. Only the top candidates are then matched to their most similar masked token.
    """
    counts = materialize(_context_counts(messages, window_size), "contexts")
    vocabulary = counts.groupBy("token").agg(
        F.sum("together").alias("total"), F.count("*").alias("contexts")
    )
    vocabulary = materialize(
        Dictionary.current(word_log).flag(vocabulary, "token"), "vocabulary"
    )
    vectors = materialize(_unit_vectors(counts, vocabulary), "vectors")
    masked = vectors.filter("is_masked")
    unmasked = vectors.filter(~F.col("is_masked"))

    pooled = masked.groupBy("context").agg(F.sum("weight").alias("pooled"))
    pooled_norm = pooled.agg(F.sqrt(F.sum(F.col("pooled") ** 2))).scalar()
    dot_product = F.sum(F.col("weight") * F.col("pooled"))
    sort_order = [F.desc("affinity"), F.asc("token")]
    top_candidates = materialize(
        unmasked.filter(F.col("contexts") >= min_contexts)
        .transform(skewed_join, pooled, "context")
        .groupBy("token", "contexts")
        .agg(dot_product.alias("affinity"))
        .withColumn("affinity", F.round(F.col("affinity") / pooled_norm, 9))
        .orderBy(*sort_order)
        .limit(top)
        .withColumn("place", F.row_number().over(Window.orderBy(*sort_order))),
        "substitutes",
    )

    masked_weights = masked.select("context", "token", "weight").toDF(
        "context", "other", "theirs"
    )
    nearest = (
        unmasked.join(top_candidates, "token", "left_semi")
        .join(masked_weights, "context")
        .groupBy("token", "other")
        .agg(F.round(F.sum(F.col("weight") * F.col("theirs")), 9).alias("similarity"))
        .groupBy("token")
        .agg(
            F.max_by("other", F.struct("similarity", "other")).alias("resembles"),
            F.max("similarity").alias("similarity"),
        )
    )
    return top_candidates.join(nearest, "token").select(
        "place", "token", "contexts", "affinity", "resembles", "similarity"
    )


def _context_counts(messages: DataFrame, window_size: int) -> DataFrame:
    """Count token co-occurrences within ``window_size`` positions, over deduplicated texts."""
    offset_cols = [f"at{offset}" for offset in range(window_size + 1)]
    shifted = (
        F.slice("tokens", start, F.size("tokens")).alias(name)
        for start, name in enumerate(offset_cols, 1)
    )
    forward_pairs = (
        messages.select("text")
        .distinct()
        .select(letter_tokens("text").alias("tokens"))
        .select(F.inline(F.arrays_zip(*shifted)))
        .select(
            F.col(offset_cols[0]).alias("src"),
            F.explode(F.array(*offset_cols[1:])).alias("dst"),
        )
        .dropna()
    )
    pairs = add_reverse_edges(forward_pairs).toDF("token", "context")
    return pairs.groupBy("token", "context").agg(F.count("*").alias("together"))


def _unit_vectors(counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each token's L2-normalized PPMI vector as ``token, context, weight`` rows."""
    total_count = vocabulary.agg(F.sum("total")).first()[0] or 1
    contexts = vocabulary.select(
        F.col("token").alias("context"), F.col("total").alias("spread")
    )
    expected = F.col("total") / total_count * F.col("spread")
    ppmi = (
        skewed_join(counts, contexts, "context")
        .transform(skewed_join, vocabulary, "token")
        .withColumn("weight", F.log(F.col("together") / expected))
        .filter(F.col("weight") > 0)
    )
    norms = ppmi.groupBy("token").agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("length")
    )
    weight = (F.col("weight") / F.col("length")).alias("weight")
    return skewed_join(ppmi, norms, "token").select(
        "token", "is_masked", "contexts", "context", weight
    )
