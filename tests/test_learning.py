"""Tests for the ML jobs, using held-out data or injected patterns. All texts built here are synthetic."""

from __future__ import annotations

import itertools
import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from chatsieve import Tables, schemas
from chatsieve.functions.clock import timestamp_ntz_lit
from chatsieve.learning import abuse, block_risk, classifier, queries
from chatsieve.learning.segments import segment_senders
from chatsieve.learning.substitutes import word_substitutes
from chatsieve.learning.topics import blocked_message_topics
from chatsieve.sources.folder_log import FolderLog
from chatsieve.streaming.runner import StreamRunner
from tests.helpers import frame, create_sequenced_df, rows, run_sql

CUTOFF_DATE = date(2025, 3, 24)
SCORECARD_SCHEMA = (
    "sender STRING, sent BIGINT, receivers BIGINT, blocked BIGINT, masked BIGINT"
)


def compute_auc(scores, labels):
    ranks = pd.Series(scores).rank().to_numpy()
    labels = np.array(labels)
    positives = labels.sum()
    return (
        (ranks[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def test_auc_gives_half_credit_for_ties(spark):
    data = [
        (0.1, False),
        (0.4, False),
        (0.4, True),
        (0.4, True),
        (0.4005, False),
        (0.9, True),
    ]
    scored_df = frame(spark, data, "score DOUBLE, label BOOLEAN")
    metrics = classifier.evaluate_auc(scored_df, "score", "label")
    assert metrics == classifier.EvaluationMetrics(
        pytest.approx(compute_auc(*zip(*data))), 3, 3
    )


@pytest.mark.parametrize(
    ("tables", "required"), [("medium_tables", 0.72), ("large_tables", 0.84)]
)
def test_abuse_model_meets_auc_threshold_on_holdout_set(
    spark, request, home, tables, required
):
    dataset = Tables(spark, request.getfixturevalue(tables))
    abuse.train(dataset.chat_messages, dataset.message_reviews, CUTOFF_DATE, home)
    scored_rows = rows(abuse.score(dataset.chat_messages, home), "seq", "text", "score")
    scores = {seq: score for seq, _, score in scored_rows}
    assert len(scores) == dataset.chat_messages.count()
    assert all(0 <= score <= 1 for score in scores.values())
    text_score_pairs = {(text or "", score) for _, text, score in scored_rows}
    assert len(text_score_pairs) == len(dict(text_score_pairs))

    statement = (
        "SELECT seq, abusive FROM chat_messages JOIN ${message_labels} USING (seq) "
    )
    holdout_labels = dict(
        run_sql(f"{statement} WHERE ts >= '{CUTOFF_DATE}'", dataset.folder).fetchall()
    )
    auc = compute_auc(
        [scores[seq] for seq in holdout_labels], list(holdout_labels.values())
    )
    assert auc >= required
    assert (home / "quality.json").read_json()["auc"] == pytest.approx(auc)


def test_holdout_labels_do_not_leak_into_abuse_scores(spark, home, small_tables):
    dataset = Tables(spark, small_tables)
    messages_df = dataset.chat_messages
    reviews_df = dataset.message_reviews
    holdout_seqs = [
        row.seq
        for row in messages_df.where(
            F.col("ts") >= timestamp_ntz_lit(CUTOFF_DATE)
        ).collect()
    ]
    flipped_df = reviews_df.withColumn(
        "abusive", F.col("abusive") != F.col("message_seq").isin(holdout_seqs)
    )
    abuse.train(messages_df, reviews_df, CUTOFF_DATE, home / "true")
    abuse.train(messages_df, flipped_df, CUTOFF_DATE, home / "flipped")
    expected = rows(abuse.score(messages_df, home / "true"))
    assert rows(abuse.score(messages_df, home / "flipped")) == expected


def test_model_trained_without_labels_gives_neutral_scores_on_stream(spark, home):
    log = FolderLog(home / "messages", schemas.MESSAGE)
    log.append(
        create_sequenced_df(
            spark, [("b", "a", "hello"), (None, None, None)], schemas.MESSAGE
        )
    )
    metrics = abuse.train(
        log.read(), frame(spark, [], schemas.VERDICT), CUTOFF_DATE, home
    )
    assert metrics == classifier.EvaluationMetrics(None, 0, 0)
    scored_df = abuse.score(log.stream(), home)
    StreamRunner(home / "run").append_files(
        scored_df, home / "scores"
    ).awaitTermination()
    assert rows(spark.read.parquet((home / "scores").path), "score") == [(0.5,), (0.5,)]


def test_models_handle_all_edge_case_rows(spark, odd_tables):
    def count_rows(statement):
        return len(run_sql(statement, odd_tables).fetchall())

    scores_df = queries.abuse_classifier(spark, odd_tables)
    assert scores_df.where(F.col("score").between(0, 1)).count() == count_rows(
        "FROM chat_messages"
    )
    risks_df = queries.block_risk_model(spark, odd_tables)
    assert risks_df.where(F.col("risk").between(0, 1)).count() == count_rows(
        "${blocks_after_the_cut}"
    )
    segments_df = queries.sender_segments(spark, odd_tables)
    assert segments_df.where(F.col("distance") >= 0).count() == count_rows(
        "${sender_scorecard}"
    )
    topic_message_count = (
        queries.blocked_message_topics(spark, odd_tables)
        .agg(F.sum("messages"))
        .first()[0]
    )
    assert topic_message_count == count_rows(
        "FROM chat_messages m WHERE ${blocked_then}"
    )
    suggested_tokens = {
        row.token for row in queries.word_substitutes(spark, odd_tables).collect()
    }
    unmasked_tokens = run_sql(
        "SELECT token FROM ${masked_tokens} WHERE token = masked_token", odd_tables
    )
    assert suggested_tokens and suggested_tokens <= {
        token for (token,) in unmasked_tokens.fetchall()
    }


def test_block_risk_model_meets_auc_threshold_on_following_week(spark, large_tables):
    risks = {
        row[:2]: row[2] for row in rows(queries.block_risk_model(spark, large_tables))
    }
    outcomes = run_sql("${blocks_after_the_cut}", large_tables).fetchall()
    assert sorted(risks) == sorted(row[:2] for row in outcomes)
    assert all(0 <= risk <= 1 for risk in risks.values())
    assert (
        compute_auc([risks[row[:2]] for row in outcomes], [row[2] for row in outcomes])
        >= 0.7
    )


def test_future_data_does_not_leak_into_block_risks(spark, home, medium_tables):
    dataset = Tables(spark, medium_tables)
    full_dfs = [dataset.chat_messages, dataset.block_log, dataset.word_log]
    pre_cutoff_dfs = [
        df.where(F.col("ts") < timestamp_ntz_lit(CUTOFF_DATE)) for df in full_dfs
    ]
    full_predictions_df = block_risk.predict(*full_dfs, CUTOFF_DATE, home / "whole")
    assert rows(full_predictions_df) == rows(
        block_risk.predict(*pre_cutoff_dfs, CUTOFF_DATE, home / "past")
    )
    assert (home / "whole" / "model").exists()


def test_segments_are_compact_and_deterministic(spark, medium_tables):
    result = rows(queries.sender_segments(spark, medium_tables))
    scorecards = sorted(run_sql("${sender_scorecard}", medium_tables).fetchall())
    assert [row[0] for row in result] == [row[0] for row in scorecards]

    sent, receivers, blocked, masked = np.array([row[1:5] for row in scorecards]).T
    features = np.column_stack(
        [np.log1p(sent), np.log1p(receivers), blocked / sent, masked / sent]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row[1] for row in result])
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(features)), segments]
    assert [row[2] for row in result] == pytest.approx(assigned_distances, abs=1e-9)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.98
    assert (assigned_distances**2).sum() <= 0.5 * (features**2).sum()

    rerun_result = rows(queries.sender_segments(spark, medium_tables))
    assert [row[:2] for row in rerun_result] == [row[:2] for row in result]


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_few_distinct_feature_vectors_each_get_a_segment(spark, home, distinct):
    scorecards = [(f"s{n}", 1 + n % distinct, 1, 0, 0) for n in range(20)]
    result = segment_senders(frame(spark, scorecards, SCORECARD_SCHEMA), home).collect()
    assert len({row.segment for row in result}) == distinct
    assert [row.distance for row in result] == pytest.approx([0] * 20, abs=1e-9)
    assert len((home / "segments.json").read_json()["means"]) == distinct


def test_injected_substitute_word_ranks_first(spark):
    rng = random.Random(2)
    neutral_words = [
        "tea",
        "cake",
        "rain",
        "walk",
        "book",
        "song",
        "park",
        "soup",
        "bike",
        "moon",
    ]
    rude_words = ["you", "utter", "total", "shut", "up", "go", "away", "silly"]
    texts = [
        None,
        "",
        *(" ".join(rng.choices(neutral_words + rude_words, k=8)) for _ in range(600)),
    ]
    for word in ["grub", "blorp"] * 60:
        texts.append(
            " ".join(
                [*rng.choices(rude_words, k=2), word, *rng.choices(rude_words, k=2)]
            )
        )
    messages_df = create_sequenced_df(
        spark, (("b", "a", text) for text in texts), schemas.MESSAGE
    )
    result_df = word_substitutes(
        messages_df,
        create_sequenced_df(spark, [("grub", "yes")], schemas.WORD_LOG),
        top=3,
    )
    assert rows(result_df, "place", "token", "resembles")[0] == (1, "blorp", "grub")
    assert "grub" not in {row.token for row in result_df.collect()}


def test_topic_model_separates_injected_topics(spark):
    rng = random.Random(4)
    topic_terms = [
        {"coin", "profit", "wallet", "invest", "bonus" * 10},
        {"fool", "loser", "ugly", "dumb", "rat"},
    ]
    messages = [("pest", "me", None)]
    for terms in topic_terms * 100:
        messages.append(
            ("pest", "me", "the " + " ".join(rng.choices(sorted(terms), k=8)))
        )
        messages.extend([("friend", "me", "the weather is fine")] * 2)
    blocks_df = create_sequenced_df(spark, [("me:pest", "spam")], schemas.BLOCK_LOG)
    result = blocked_message_topics(
        create_sequenced_df(spark, messages, schemas.MESSAGE),
        blocks_df,
        topics=2,
        terms_shown=5,
    ).collect()
    counts_by_terms = {
        frozenset((row.top_terms or "").split()): row.messages for row in result
    }
    assert counts_by_terms == {
        frozenset(topic_terms[0]): 100,
        frozenset(topic_terms[1]): 100,
        frozenset(): 1,
    }
    assert sum(row.share for row in result) == pytest.approx(1)


def test_topic_vocabulary_includes_all_distinctive_tokens(spark):
    tokens = ["".join(letters) for letters in itertools.product("abcdefghi", repeat=4)]
    messages = [("pest", "me", f"{token} {token}") for token in tokens]
    messages += [("friend", "me", "fine " * 20_000)]
    blocks_df = create_sequenced_df(spark, [("me:pest", "spam")], schemas.BLOCK_LOG)
    topics_df = blocked_message_topics(
        create_sequenced_df(spark, messages, schemas.MESSAGE), blocks_df, topics=2
    )
    assert sum(row.messages for row in topics_df.collect() if row.topic >= 0) == len(
        tokens
    )
