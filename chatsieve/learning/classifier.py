"""Logistic regression training, scoring and evaluation shared by the supervised jobs."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsieve.operators.ordered import SlicedOrder, with_preceding
from chatsieve.sources.files import Location
from chatsieve.sources.workspace import drop_materialized, materialize

# The optimizer merges partial sums in nondeterministic order. Scores are rounded to a precision
# much coarser than the resulting floating-point noise.
SCORE_DECIMALS = 6

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class EvaluationMetrics:
    """Holdout ROC AUC and class counts. ``auc`` is ``None`` unless both classes are present."""

    auc: float | None
    positives: int
    negatives: int

    def report(self, model_dir: Location) -> None:
        logger.info("held-out quality of %s: %s", model_dir.path, self)
        (model_dir / "quality.json").write_json(asdict(self))


def fit_and_save(
    examples: DataFrame,
    feature_stages: list[Transformer],
    regression: LogisticRegression,
    model_dir: Location,
) -> None:
    """Fit a model on examples with a boolean ``label`` and save it with its feature stages.

    One dummy example per class is added as a weak prior, so that a model can be trained even
    when a class has no examples yet.
    """
    spark = examples.sparkSession
    dummy_examples = spark.range(2, numPartitions=1).select(
        (F.col("id") == 1).alias("label")
    )
    padded = examples.unionByName(dummy_examples, allowMissingColumns=True).fillna(0)
    train_df = padded.withColumn("label", F.col("label").cast("double"))
    vectors = PipelineModel(feature_stages).transform(train_df.hint("rebalance"))
    prepared = materialize(vectors.select("features", "label"), "examples")
    PipelineModel([*feature_stages, regression.fit(prepared)]).save(
        (model_dir / "model").path
    )
    drop_materialized(prepared)


def score_with_saved_model(
    df: DataFrame, model_dir: Location, output_col: str
) -> DataFrame:
    """Add the saved model's positive-class probability as ``output_col``."""
    scored = PipelineModel.load((model_dir / "model").path).transform(df)
    probability = F.round(vector_to_array(F.col("probability"))[1], SCORE_DECIMALS)
    return scored.select(*df.columns, probability.alias(output_col))


def evaluate_auc(
    scored: DataFrame, score_col: str, label_col: str
) -> EvaluationMetrics:
    """Compute the exact ROC AUC from the Mann-Whitney U statistic, counting ties as half."""
    positives = F.col("positives")
    negatives = F.col("negatives")
    score_counts = scored.groupBy(score_col).agg(
        F.count_if(label_col).alias("positives"),
        F.count_if(~F.col(label_col)).alias("negatives"),
    )
    ascending = SlicedOrder((score_col,), F.floor(F.col(score_col) * 1000))
    ranked = with_preceding(
        score_counts, "below", F.sum, negatives, [], ascending
    ).fillna(0, "below")
    u_expr = F.sum(positives * (F.col("below") + negatives / 2))
    u_statistic, num_pos, num_neg = ranked.agg(
        u_expr, F.sum(positives), F.sum(negatives)
    ).first()
    auc = u_statistic / num_pos / num_neg if num_pos and num_neg else None
    return EvaluationMetrics(auc, num_pos or 0, num_neg or 0)
