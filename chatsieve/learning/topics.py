"""Topic modelling of blocked messages, to show why users block senders."""

from __future__ import annotations

from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsieve.functions.keys import digest
from chatsieve.functions.text import letter_tokens
from chatsieve.operators.blocking import lookup_blocks_as_of
from chatsieve.operators.joins import skewed_join
from chatsieve.operators.ordered import top_n_per_key
from chatsieve.sources.workspace import materialize

SEED = 7
ITERATIONS = 20
# Minimum ratio of a term's relative frequency in blocked messages to that in all messages.
MIN_LIFT = 1.5
NO_TOPIC = -1


def blocked_message_topics(
    messages: DataFrame,
    block_log: DataFrame,
    topics: int = 6,
    terms_shown: int = 8,
    num_features: int = 1 << 17,
) -> DataFrame:
    """Return one row per topic with its top terms and counts of the blocked messages it dominates.

    Latent Dirichlet allocation (LDA) is fitted on all distinct texts, without sampling. Its terms
    are the tokens overrepresented in blocked messages, which removes stop words in any language.
    All terms are hashed into ``num_features`` buckets. Messages with none of these terms are
    counted under topic -1, so the output covers every blocked message.
    """
    blocked = materialize(
        lookup_blocks_as_of(messages, block_log)
        .filter(F.col("block_reason").isNotNull())
        .select("sender", letter_tokens("text").alias("tokens"))
        .withColumn("text_id", digest(F.concat_ws(" ", "tokens"))),
        "blocked",
    )
    texts = _distinct_texts(blocked, _select_distinctive_tokens(blocked, messages))

    text_topics = texts.withColumn("topic", F.lit(NO_TOPIC))
    if not texts.isEmpty():
        vectorized = _with_features(texts, num_features)
        scored = _fit_lda(vectorized, topics).transform(vectorized)
        probs = vector_to_array(F.col("topicDistribution"))
        topic = (
            (F.array_position(probs, F.array_max(probs)) - 1).cast("int").alias("topic")
        )
        text_topics = materialize(scored.select("text_id", "terms", topic), "themes")

    return (
        skewed_join(blocked, text_topics.drop("terms"), "text_id", how="left")
        .fillna(NO_TOPIC, "topic")
        .groupBy("topic")
        .agg(
            F.count("*").alias("messages"), F.count_distinct("sender").alias("senders")
        )
        .join(_top_terms_by_topic(text_topics, terms_shown), "topic", "left")
        .select("topic", "top_terms", "messages", "senders")
        .withColumn("share", F.try_divide("messages", F.lit(blocked.count())))
    )


def _select_distinctive_tokens(blocked: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each ``token`` seen at least twice in blocked messages with lift >= ``MIN_LIFT``."""
    occurrences = blocked.select(F.explode("tokens"), F.lit(True)).union(
        messages.select(F.explode(letter_tokens("text")), F.lit(False))
    )
    is_blocked = F.col("is_blocked")
    observed = F.col("seen")
    counts = materialize(
        occurrences.toDF("token", "is_blocked")
        .groupBy("token")
        .agg(
            F.count_if(is_blocked).alias("seen"),
            F.count_if(~is_blocked).alias("overall"),
        ),
        "tokens",
    )
    blocked_share = counts.agg(F.try_divide(F.sum(observed), F.sum("overall"))).first()[
        0
    ]
    expected = F.col("overall") * blocked_share
    return counts.filter((observed >= 2) & (observed >= MIN_LIFT * expected)).select(
        "token"
    )


def _distinct_texts(blocked: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return the ``terms`` of each ``text_id``.

    Texts are deduplicated so that a spam campaign does not become a topic of its own.
    """
    tokens = blocked.dropDuplicates(["text_id"]).select(
        "text_id", F.explode("tokens").alias("token")
    )
    terms = F.collect_list("token").alias("terms")
    return materialize(
        skewed_join(tokens, vocabulary, "token").groupBy("text_id").agg(terms), "texts"
    )


def _with_features(texts: DataFrame, num_features: int) -> DataFrame:
    """Add hashed term-count vectors, omitting unused buckets as their priors would dominate."""
    buckets = F.transform(
        "terms", lambda term: F.pmod(F.hash(term), F.lit(num_features)).cast("string")
    )
    used_buckets = sorted(
        bucket for (bucket,) in texts.select(F.explode(buckets)).distinct().collect()
    )
    vectorizer = CountVectorizerModel.from_vocabulary(used_buckets, "slots", "features")
    return vectorizer.transform(texts.withColumn("slots", buckets))


def _fit_lda(texts: DataFrame, topics: int) -> LDAModel:
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_texts = texts.repartition(num_partitions, "text_id").sortWithinPartitions(
        "text_id"
    )
    lda = LDA(
        k=topics, seed=SEED, maxIter=ITERATIONS, subsamplingRate=1.0, learningOffset=1.0
    )
    return lda.fit(sorted_texts)


def _top_terms_by_topic(text_topics: DataFrame, terms_shown: int) -> DataFrame:
    """Return the most frequent terms in the texts of each ``topic`` as ``top_terms``."""
    occurrences = text_topics.select("topic", F.explode("terms").alias("term"))
    counts = occurrences.groupBy("topic", "term").count()
    top_terms = top_n_per_key(
        counts, ["topic"], [F.desc("count"), F.col("term")], terms_shown
    )
    sorted_terms = F.sort_array(F.collect_list(F.struct("place", "term")))["term"]
    return top_terms.groupBy("topic").agg(
        F.array_join(sorted_terms, " ").alias("top_terms")
    )
