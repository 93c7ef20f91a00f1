"""Predict which receivers are likely to block which senders."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.functions.clock import micros_between, timestamp_ntz_lit
from chatsieve.learning import classifier
from chatsieve.operators.blocking import with_block_key
from chatsieve.operators.dictionary import Dictionary
from chatsieve.operators.joins import skewed_join
from chatsieve.sources.files import Location
from chatsieve.sources.workspace import materialize

HORIZON = timedelta(days=7)
# Half-life of the exponential time decay applied to the "recent" features.
HALF_LIFE = timedelta(days=2)


def predict(
    messages: DataFrame,
    block_log: DataFrame,
    word_log: DataFrame,
    cutoff: date,
    model_dir: Location,
) -> DataFrame:
    """Predict the block ``risk`` of each pair with messages but no blocks before ``cutoff``.

    The model is trained on a snapshot taken one horizon earlier, so no data from ``cutoff`` onward
    leaks into it. Later blocks are used only for evaluation.
    """
    flagged = Dictionary.as_of(word_log).flag(messages)

    def build_examples(as_of: date) -> DataFrame:
        return _with_label(_build_features(flagged, block_log, as_of), block_log, as_of)

    assembler = VectorAssembler(
        inputCols=list(_feature_columns()), outputCol="features"
    )
    regression = LogisticRegression(regParam=0.003, maxIter=40)
    classifier.fit_and_save(
        build_examples(cutoff - HORIZON), [assembler], regression, model_dir
    )

    scored = classifier.score_with_saved_model(
        build_examples(cutoff), model_dir, "risk"
    )
    scored = materialize(scored.select("receiver", "sender", "risk", "label"), "risks")
    classifier.evaluate_auc(scored, "risk", "label").report(model_dir)
    return scored.drop("label")


def _feature_columns() -> dict[str, Column]:
    return {
        "log_sent": F.log1p("sent"),
        "log_masked": F.log1p("masked"),
        "log_recent_sent": F.log1p("recent_sent"),
        "log_recent_masked": F.log1p("recent_masked"),
        "log_replies": F.log1p(F.coalesce("replies", F.lit(0))),
        "log_sender_receivers": F.log1p("sender_receivers"),
        "sender_masked_share": F.col("sender_masked") / (F.col("sender_sent") + 5),
        "sender_blocked_share": F.col("sender_blocks")
        / (F.col("sender_receivers") + 5),
        "receiver_blocking_share": F.col("receiver_blocks")
        / (F.col("receiver_senders") + 5),
    }


def _build_features(flagged: DataFrame, block_log: DataFrame, as_of: date) -> DataFrame:
    """Build point-in-time features from data before ``as_of`` for pairs with no prior block."""
    is_past = F.col("ts") < timestamp_ntz_lit(as_of)
    age = micros_between(F.col("ts"), timestamp_ntz_lit(as_of)) / (
        HALF_LIFE / timedelta(microseconds=1)
    )
    # Decimal sums are order-independent, which keeps reruns deterministic.
    decay_weight = F.pow(0.5, age).cast("decimal(7, 6)")
    pair_stats = (
        flagged.filter(is_past)
        .dropna(subset=["sender", "receiver"])
        .groupBy("receiver", "sender")
        .agg(
            F.count("*").alias("sent"),
            F.count_if("is_masked").alias("masked"),
            F.sum(decay_weight).alias("recent_sent"),
            F.sum(decay_weight * F.col("is_masked").cast("int")).alias("recent_masked"),
        )
    )
    pairs = materialize(
        _mark_blocked(pair_stats, block_log.filter(is_past), "was_blocked"), "pairs"
    )

    sender_stats = pairs.groupBy("sender").agg(
        F.count("*").alias("sender_receivers"),
        F.sum("sent").alias("sender_sent"),
        F.sum("masked").alias("sender_masked"),
        F.count_if("was_blocked").alias("sender_blocks"),
    )
    receiver_stats = pairs.groupBy("receiver").agg(
        F.count("*").alias("receiver_senders"),
        F.count_if("was_blocked").alias("receiver_blocks"),
    )
    replies = pairs.select("sender", "receiver", "sent").toDF(
        "receiver", "sender", "replies"
    )
    return (
        pairs.filter(~F.col("was_blocked"))
        .join(replies, ["receiver", "sender"], "left")
        .transform(skewed_join, sender_stats, "sender")
        .transform(skewed_join, receiver_stats, "receiver")
        .select(
            "receiver",
            "sender",
            *(c.alias(name) for name, c in _feature_columns().items()),
        )
    )


def _with_label(pairs: DataFrame, block_log: DataFrame, as_of: date) -> DataFrame:
    in_horizon = (F.col("ts") >= timestamp_ntz_lit(as_of)) & (
        F.col("ts") < timestamp_ntz_lit(as_of + HORIZON)
    )
    return _mark_blocked(pairs, block_log.filter(in_horizon), "label")


def _mark_blocked(pairs: DataFrame, updates: DataFrame, output_col: str) -> DataFrame:
    """Add a boolean ``output_col`` that is true if any row in ``updates`` blocks the pair."""
    keys = updates.filter(F.col("reason").isNotNull()).select(
        "block_key", F.lit(True).alias(output_col)
    )
    marked = with_block_key(pairs).join(keys.distinct(), "block_key", "left")
    return marked.fillna(False, output_col).drop("block_key")
