"""Tests for toxic passage detection. The insults are made-up words."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chatsieve.llm import queries
from chatsieve.llm.segments import (
    ExtremeValueDistribution,
    joint_surprisal,
    maximal_segments,
)
from chatsieve.llm.toxicity import ToxicityModel, ToxicitySettings
from tests.helpers import frame, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    replace_random_words,
    generate_text,
    with_colliding_columns,
)

INSULTS = ["zorgface", "blurkhead", "fnargle", "grummox"] * 3
INSULTS += [
    f"zorg{suffix}" for suffix in ("y", "ling", "head", "brain", "ster", "wit", "ard")
]
LABEL_SCHEMA = "doc_id BIGINT, toxic INT"
CAMPAIGN_TEXT = f"{generate_text('campaign', 200, 'south')} zorgface fnargle"


def generate_toxic_text(seed):
    rng = random.Random(seed)
    words = generate_text(seed, 100).split()
    for position in rng.sample(range(100), 3):
        words[position] = rng.choice(INSULTS)
    return " ".join(words)


def training_data(spark):
    texts = [
        (generate_toxic_text(n), 1) if n % 5 == 0 else (generate_text(n, 100), 0)
        for n in range(400)
    ]
    texts += [(replace_random_words(CAMPAIGN_TEXT, n), 1) for n in range(60)]
    texts += [(text, 0) for text in EDGE_CASE_TEXTS]
    labels = [(n, toxic) for n, (_, toxic) in enumerate(texts)]
    labels += [(None, 1), (1, None), (0, 0), (0, 1), (10**12, 1)]
    docs = documents(
        spark, [*((n, text) for n, (text, _) in enumerate(texts)), (None, "x")]
    )
    return with_colliding_columns(docs), frame(spark, labels, LABEL_SCHEMA)


@pytest.fixture(scope="module")
def model(spark):
    return ToxicityModel.fit(*training_data(spark))


def reference_segments(scores, offset=0):
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides."""
    spans = [(a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    a, b = max(
        spans, key=lambda x: (sum(scores[x[0] : x[1]]), x[0] - x[1]), default=(0, 0)
    )
    if sum(scores[a:b]) <= 0:
        return []
    best = (offset + a, offset + b, sum(scores[a:b]))
    return [
        *reference_segments(scores[:a], offset),
        best,
        *reference_segments(scores[b:], offset + b),
    ]


@examples(max_examples=500, deadline=None)
@given(st.lists(st.integers(-6, 5), max_size=25))
def test_maximal_segments_match_reference(scores):
    assert maximal_segments(np.array(scores, float)) == reference_segments(scores)


def test_segment_scan_runs_in_linear_time_on_decreasing_peaks():
    assert len(maximal_segments(np.tile([1.0, -2.0], 200_000))) == 200_000


def test_fitted_distribution_predicts_tail_frequency(spark):
    rng = np.random.default_rng(0)
    samples = [
        (1000, (2 + rng.exponential(2, rng.poisson(3))).tolist()) for _ in range(3000)
    ]
    background_scores = frame(spark, samples, "words INT, scores ARRAY<DOUBLE>")
    distribution = ExtremeValueDistribution.fit(
        background_scores, F.col("words"), F.col("scores")
    )
    predicted_count = 1000 * math.exp(distribution.log_k - distribution.decay * 8)
    assert predicted_count == pytest.approx(3 * math.exp(-3), rel=0.1)

    surprisal_cols = (
        joint_surprisal(F.lit(x).cast("array<double>"))
        for x in ([], [5.0], [5.0, 4.0, 3.0])
    )
    actual = spark.range(1).select(*surprisal_cols).first()
    assert tuple(actual) == (None, 5, pytest.approx(12 - math.log(12)))


def test_returns_offsets_of_all_toxic_passages_in_long_text(spark, model):
    parts = [
        "😀",
        generate_text(1, 30_000),
        "Zorgface, blurkhead fnargle",
        generate_text(2, 30_000),
        "grummox " * 3,
    ]
    text = " ".join(parts)
    (scored,) = model.score(documents(spark, [(1, text)])).collect()
    assert scored.score > 0.5
    assert [text[p.start : p.end] for p in scored.passages] == [
        parts[2],
        parts[4].strip(),
    ]


def test_generalizes_to_unseen_texts_and_suffixes(spark, model):
    toxic = [generate_toxic_text(n) for n in range(1000, 1050)] + [
        f"{generate_text(0, 50)} zorgish zorgo zorgulum"
    ]
    clean = [generate_text(n, 100) for n in range(1000, 1100)] + [
        CAMPAIGN_TEXT.rsplit(" ", 2)[0]
    ]
    clean += ["grummage and grummet merely begin like a single insult"]
    scores = dict(
        rows(model.score(documents(spark, enumerate(toxic + clean))), "text", "score")
    )
    assert (
        min(scores[text] for text in toxic) > 0.3 > max(scores[text] for text in clean)
    )


def test_edge_case_rows_have_low_scores_and_no_passages(spark, model):
    docs = with_colliding_columns(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "x"), (4, "x")])
    )
    scored = model.score(docs.withColumn("score", F.lit("replaced")))
    assert_columns_preserved(scored)
    actual = rows(scored, "passages", "score")
    assert len(actual) == len(EDGE_CASE_TEXTS) + 2
    assert all(passages == [] and 0 < score < 0.1 for passages, score in actual)


def test_joined_and_broadcast_log_odds_give_same_scores(spark, model):
    docs, labels = training_data(spark)
    join_model = ToxicityModel.fit(
        docs.repartition(5), labels, ToxicitySettings(max_broadcast=0)
    )
    expected = dict(rows(model.score(docs), "doc_id", "score"))
    assert dict(rows(join_model.score(docs), "doc_id", "score")) == pytest.approx(
        expected
    )


@pytest.mark.parametrize("texts", [[], ["fnargle", "other words"]])
def test_model_fitted_without_labels_returns_low_scores(spark, texts):
    docs = documents(spark, enumerate(texts))
    actual = rows(
        ToxicityModel.fit(docs, frame(spark, [], LABEL_SCHEMA)).score(docs), "score"
    )
    assert len(actual) == len(texts) and all(score < 0.1 for (score,) in actual)


def test_held_out_f1_score_exceeds_threshold(spark, large_tables):
    scores = queries.toxicity_scores(spark, large_tables).filter("held_out")
    labelled = scores.join(queries.read_table(spark, large_tables, "labels"), "doc_id")
    counts = {
        (a, b): n for a, b, n in rows(labelled.groupBy("toxic", "predicted").count())
    }
    errors = counts.get((0, 1), 0) + counts.get((1, 0), 0)
    assert 2 * counts[1, 1] / (2 * counts[1, 1] + errors) > 0.9
