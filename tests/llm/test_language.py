"""Tests for language identification, using synthetic languages."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from chatsieve.llm import queries
from chatsieve.llm.byte_network import Architecture, ByteNetwork
from chatsieve.llm.language import LanguageIdentifier
from tests.helpers import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    assert_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
)

FAST_ARCHITECTURE = Architecture(steps=100)


def training_documents(spark):
    languages = ["north"] * 8 + ["south", "east"]
    data = [
        (n, generate_text(n, 60, languages[n % 10]), languages[n % 10])
        for n in range(300)
    ]
    data += [(1000 + n, text, "north") for n, text in enumerate(EDGE_CASE_TEXTS)]
    data += [
        data[0],
        (None, generate_text(0, 9), "north"),
        (2000, "words", None),
        (2001, "12", "digits"),
    ]
    return with_colliding_columns(documents(spark, data))


@pytest.fixture(scope="module")
def model(spark):
    return LanguageIdentifier.fit(training_documents(spark), 60, FAST_ARCHITECTURE)


def test_gradients_match_finite_differences():
    architecture = Architecture(window=9, embedding=3, filters=2)
    rng = np.random.default_rng(1)
    network = ByteNetwork(architecture, 3)
    labels = np.array([0, 2, 1, 2])
    for name, weights in network.weights.items():
        network.weights[name] = rng.normal(size=weights.shape) * (weights != 0)
    windows = np.array([rng.permutation(16)[: architecture.span] for _ in labels])

    def compute_loss():
        pooled = network._convolve(network._patches(windows)).max(axis=0)
        return -np.log(network._classify(pooled)[1][np.arange(4), labels]).mean()

    for name, gradient in network.gradients(windows, labels).items():
        step = 1e-7 * rng.normal(size=gradient.shape) * (gradient != 0)
        loss_before = compute_loss()
        network.weights[name] += step
        assert gradient.any()
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_classifies_unseen_texts_after_training_on_small_balanced_sample(spark, model):
    assert model.languages == ("east", "north", "south")
    data = [
        (n, generate_text(-n, 12, language), language)
        for n in range(1, 40)
        for language in SYLLABLES
    ]
    predictions = rows(
        model.predict(documents(spark, data)), "lang", "lang_pred", "score"
    )
    assert all(
        language == predicted and 0.5 < score <= 1
        for language, predicted, score in predictions
    )


def test_prediction_aggregates_over_entire_long_text(spark, model):
    text = f"{generate_text(1, 30_000, 'south')} {generate_text(2, 120_000)} {generate_text(3, 30_000, 'south')}"
    (prediction,) = model.predict(documents(spark, [(1, text)])).collect()
    assert prediction.lang_pred == "north" and 0.55 < prediction.score < 0.7


def test_texts_without_letters_are_undetermined_and_rejected(spark, model):
    docs = with_colliding_columns(
        documents(
            spark, [*enumerate([*EDGE_CASE_TEXTS, "12 😀"]), (None, "x"), (4, "x")]
        )
    )
    assert_columns_preserved(model.predict(docs))
    undetermined = rows(
        model.predict(docs).filter(F.col("lang_pred") == "und"), "text", "score"
    )
    assert dict(undetermined) == dict.fromkeys([None, "", " \t\r\n", "?!", "12 😀"], 0)
    assert rows(model.keep_recognised(docs, 0), "doc_id") == [
        (None,),
        (4,),
        (4,),
        (5,),
        (6,),
    ]


def test_training_is_independent_of_partitioning(spark, model):
    retrained = LanguageIdentifier.fit(
        training_documents(spark).repartition(7), 60, FAST_ARCHITECTURE
    )
    assert np.array_equal(
        retrained.network.weights["output"], model.network.weights["output"]
    )


@pytest.mark.parametrize("texts", [[], ["words", "12"]])
def test_predicts_undetermined_without_training_labels(spark, texts):
    docs = documents(spark, enumerate(texts))
    untrained = LanguageIdentifier.fit(docs)
    assert rows(untrained.predict(docs), "lang_pred", "score") == [("und", 0)] * len(
        texts
    )
    assert rows(untrained.keep_recognised(docs), "text") == [
        (text,) for text in texts[:1]
    ]


def test_accuracy_on_held_out_stored_documents(spark, medium_tables):
    predictions = queries.document_languages(spark, medium_tables).filter("held_out")
    joined = predictions.join(
        queries.read_table(spark, medium_tables, "documents"), "doc_id"
    )
    assert (
        joined.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
        > 0.97
    )
