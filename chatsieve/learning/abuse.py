"""Classifier trained on moderator verdicts to detect abuse that the dictionary misses."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsieve.functions.clock import timestamp_ntz_lit
from chatsieve.learning import classifier
from chatsieve.learning.classifier import EvaluationMetrics
from chatsieve.operators.verdicts import with_labels
from chatsieve.sources.files import Location

# Character trigrams are robust to misspellings and work for any language. The SQL statement is
# saved with the model to prevent training-serving skew.
TRIGRAMS_SQL = """
    SELECT *, regexp_extract_all(concat_ws('', ' ', lower(text), ' '), '(?s)(?=(.{3}))') AS terms
    FROM __THIS__
"""
NUM_HASHED_FEATURES = 1 << 15


def train(
    messages: DataFrame, reviews: DataFrame, cutoff_date: date, model_dir: Location
) -> EvaluationMetrics:
    """Train on labelled messages sent before ``cutoff_date`` and evaluate on the rest."""
    labelled_df = with_labels(messages, reviews).select(
        "ts", "text", F.col("abusive").alias("label")
    )
    is_train = F.col("ts") < timestamp_ntz_lit(cutoff_date)
    feature_stages = [
        SQLTransformer(statement=TRIGRAMS_SQL),
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=NUM_HASHED_FEATURES,
            binary=True,
        ),
    ]
    estimator = LogisticRegression(regParam=0.01, standardization=False, maxIter=40)
    classifier.fit_and_save(
        labelled_df.filter(is_train), feature_stages, estimator, model_dir
    )
    metrics = classifier.evaluate_auc(
        score(labelled_df.filter(~is_train), model_dir), "score", "label"
    )
    metrics.report(model_dir)
    return metrics


def score(messages: DataFrame, model_dir: Location) -> DataFrame:
    """Add a ``score`` column from 0 to 1 based only on the text. Supports streaming DataFrames."""
    return classifier.score_with_saved_model(messages, model_dir, "score")
