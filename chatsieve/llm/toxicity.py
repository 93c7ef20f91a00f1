"""Toxicity scoring based on the most toxic passages of a text.

Averaging over a text lets a long clean section dilute a short toxic one. Instead, each word is
scored by its log-odds of appearing in toxic text, a single scan finds all maximal-scoring
segments, and these are tested against the null distribution for clean texts of the same length.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.llm.batches import make_text_udf
from chatsieve.llm.hashing import RangeHashes
from chatsieve.llm.rows import balanced_sample, unique_column_name
from chatsieve.llm.segments import (
    ExtremeValueDistribution,
    joint_surprisal,
    maximal_segments,
)
from chatsieve.llm.terms import (
    MAX_BROADCAST_TERMS,
    TermTable,
    WeightLookup,
    TokenizedTexts,
    term_counts,
)
from chatsieve.sources.workspace import drop_materialized, materialize

SHINGLE_WORDS = 5
# Cap term counts per example: words are bursty, so further repeats add no evidence.
MAX_TERM_COUNT_PER_TEXT = 3
# One of these folds is held out for calibration.
CALIBRATION_FOLDS = 3
# Prior intercept and slope of the logistic calibration that maps evidence to log-odds.
CALIBRATION_PRIOR = (-4.0, 2.0)
PRIOR_PRECISION = 0.1

_SCAN_TYPE = "STRUCT<words: BIGINT, segments: ARRAY<STRUCT<start: BIGINT, end: BIGINT, score: DOUBLE>>>"
_ARROW_SEGMENT_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
)
_ARROW_SCAN_TYPE = pa.struct(
    {"words": pa.int64(), "segments": pa.list_(_ARROW_SEGMENT_TYPE)}
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Training and scoring parameters.

    ``max_examples``: maximum number of labelled documents to train on, sampled by hash. Their
    ids are broadcast.
    ``prior_count``: Dirichlet prior pseudocount per term, summed over both classes.
    ``min_evidence``: minimum log-likelihood ratio required to keep a term.
    ``min_log_odds``: weaker terms are dropped as topic or language bias in the toxic examples.
    ``gap_cost``: penalty per unweighted word, which limits the gap between a passage's terms.
    ``max_expected``: significance cutoff (E-value) on the passages expected by chance per text.
    """

    max_examples: int = 1_000_000
    prior_count: float = 1.0
    min_evidence: float = 10.0
    min_log_odds: float = 1.5
    gap_cost: float = 0.1
    max_expected: float = 0.05
    max_broadcast: int = MAX_BROADCAST_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """Word and stem log-odds, the null distribution of scores, and calibration coefficients."""

    log_odds: TermTable
    chance: ExtremeValueDistribution
    link: tuple[float, float]
    settings: ToxicitySettings

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> ToxicityModel:
        """Train on the documents that have a ``doc_id, toxic`` (0 or 1) row in ``labels``.

        Null ids and labels are ignored, and conflicting labels resolve to toxic. Exact and near
        duplicates count once. Without examples of both classes every text gets the same score.
        """
        examples = materialize(
            _select_training_examples(docs, labels, settings.max_examples), "examples"
        )
        is_holdout = F.pmod("family", F.lit(CALIBRATION_FOLDS)) == 0
        counts = materialize(_class_counts(examples, is_holdout), "counts")

        # Calibrate on the holdout set, since scores on the training texts would be overconfident.
        train_log_odds = _log_odds(counts, "trial_toxic", "trial_clean", settings)
        holdout = _scan_segments(
            examples.filter(is_holdout), "scan", train_log_odds, settings.gap_cost
        )
        holdout = materialize(holdout.select("toxic", "scan"), "trial")
        null_dist = ExtremeValueDistribution.fit(
            holdout.filter(~F.col("toxic")),
            F.col("scan.words"),
            F.col("scan.segments.score"),
        )
        calibration = _fit_calibration(
            holdout, _evidence(F.col("scan"), null_dist, settings.max_expected)
        )

        log_odds = _log_odds(counts, "toxic", "clean", settings)
        for table in (examples, counts, train_log_odds.rows, holdout):
            drop_materialized(table)
        return cls(log_odds, null_dist, calibration, settings)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the text is toxic, and its significant ``passages``.

        A passage has a ``start`` and ``end`` in code points and a ``score`` in log-odds. Rows are
        scored independently on their full text; null or empty gets the lowest score and no passages.
        """
        scan_col = unique_column_name(docs, "scan")
        scan, (intercept, slope) = F.col(scan_col), self.link
        logit = intercept + slope * _evidence(
            scan, self.chance, self.settings.max_expected
        )
        output_columns = {
            "score": 1 / (1 + F.exp(-logit)),
            "passages": _filter_significant_segments(
                scan, self.chance, self.settings.max_expected
            ),
        }
        scanned = _scan_segments(docs, scan_col, self.log_odds, self.settings.gap_cost)
        return scanned.withColumns(output_columns).drop(scan_col)


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Return ``text``, ``toxic`` and ``family`` for a sample deduplicated by MinHash and label."""
    resolved_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
    )
    sampled_labels = balanced_sample(resolved_labels, F.xxhash64("doc_id"), limit)
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .withColumn("family", make_text_udf(_compute_minhash, "BIGINT")("text"))
        .groupBy("family", "toxic")
        .agg(F.max("text").alias("text"))
    )


def _compute_minhash(texts: list[str]) -> pa.Array:
    """Compute a single MinHash value per text, which near duplicates are likely to share."""
    tokens = TokenizedTexts(texts)
    starts = np.arange(tokens.offsets[-1])
    text_ends = np.repeat(tokens.offsets[1:], np.diff(tokens.offsets))
    shingles = RangeHashes(tokens.terms().view(np.uint64)).of(
        starts, np.minimum(starts + SHINGLE_WORDS, text_ends)
    )
    minhashes = [
        shingles[a:b].min() if a < b else 0
        for a, b in pairwise(tokens.offsets.tolist())
    ]
    return pa.array(minhashes, pa.int64())


def _class_counts(examples: DataFrame, is_holdout: Column) -> DataFrame:
    """Count each term in toxic and clean examples, both with and without the holdout set."""
    group = 2 * is_holdout.cast("int") + F.col("toxic").cast("int")
    groups = {
        "clean": (0, 2),
        "toxic": (1, 3),
        "trial_clean": (0,),
        "trial_toxic": (1,),
    }
    sums = (
        F.sum(
            F.when(F.col("group").isin(*group_ids), F.col("uses")).otherwise(0)
        ).alias(name)
        for name, group_ids in groups.items()
    )
    counts = term_counts(
        examples, TokenizedTexts.terms_and_stems, group, MAX_TERM_COUNT_PER_TEXT
    )
    return counts.groupBy("term").agg(*sums)


def _log_odds(
    counts: DataFrame, toxic_col: str, clean_col: str, settings: ToxicitySettings
) -> TermTable:
    """Return the posterior log-odds of terms that are significantly more frequent in toxic texts.

    Each class's prior mass is proportional to its size, so an unseen term has zero log-odds.
    """
    totals = [
        (total or 0) + 1
        for total in counts.agg(F.sum(toxic_col), F.sum(clean_col)).first()
    ]
    shares = {toxic_col: totals[0] / sum(totals), clean_col: totals[1] / sum(totals)}
    term_total = F.col(toxic_col) + F.col(clean_col)

    def log_rate(name: str) -> Column:
        return F.log(F.col(name) / shares[name] + settings.prior_count)

    def llr_component(name: str) -> Column:
        return F.col(name) * F.log(
            F.greatest(name, F.lit(1)) / (term_total * shares[name])
        )

    weighted = counts.withColumn("weight", log_rate(toxic_col) - log_rate(clean_col))
    llr = F.when(
        F.col("weight") > settings.min_log_odds,
        llr_component(toxic_col) + llr_component(clean_col),
    )
    return TermTable(
        weighted.filter(llr >= settings.min_evidence), settings.max_broadcast
    )


def _scan_segments(
    docs: DataFrame, output_col: str, log_odds: TermTable, gap_cost: float
) -> DataFrame:
    """Add ``output_col``, a struct of the number of ``words`` and all maximal-scoring ``segments``."""

    def scan_batch(tokens: TokenizedTexts, lookup_weights: WeightLookup) -> pa.Array:
        scores = _word_scores(tokens, lookup_weights)
        scores[scores == 0] = -gap_cost
        scans = []
        for text_idx, (start, stop) in enumerate(pairwise(tokens.offsets.tolist())):
            segments = maximal_segments(scores[start:stop])
            scans.append(
                (
                    stop - start,
                    [(*tokens.span(text_idx, a, b), score) for a, b, score in segments],
                )
            )
        return pa.array(scans, _ARROW_SCAN_TYPE)

    return log_odds.annotate(docs, "text", output_col, scan_batch, _SCAN_TYPE)


def _word_scores(tokens: TokenizedTexts, lookup_weights: WeightLookup) -> np.ndarray:
    """Return the maximum log-odds over each word and its stems.

    A stem takes the lower log-odds of its two halves, so a single toxic word cannot inflate the
    score of every word with the same prefix.
    """
    features = tokens.terms_and_stems()
    rows, columns = np.nonzero(features)
    weights = lookup_weights(features[rows, columns])
    rows, columns, weights = (
        values[weights > 0] for values in (rows, columns, weights)
    )
    paired_weights = np.where(
        columns > 0, lookup_weights(features[rows, columns] ^ 1), np.inf
    )
    scores = np.zeros(len(features))
    np.maximum.at(scores, rows, np.minimum(weights, paired_weights))
    return scores


def _filter_significant_segments(
    scan: Column, null_dist: ExtremeValueDistribution, max_expected: float
) -> Column:
    return F.filter(
        scan["segments"],
        lambda segment: null_dist.surprise(segment["score"], scan["words"])
        > -math.log(max_expected),
    )


def _evidence(
    scan: Column, null_dist: ExtremeValueDistribution, max_expected: float
) -> Column:
    """Return ``ln(1 - ln p)``, where p is the passages' p-value under the null distribution."""
    surprisals = F.transform(
        _filter_significant_segments(scan, null_dist, max_expected),
        lambda segment: null_dist.surprise(segment["score"], scan["words"]),
    )
    max_surprisal = null_dist.surprise(
        F.array_max(scan["segments"]["score"]), scan["words"]
    )
    gumbel_tail = -F.expm1(-F.exp(-max_surprisal))
    return F.log1p(
        F.greatest(joint_surprisal(surprisals), -F.log(gumbel_tail), F.lit(0.0))
    )


def _fit_calibration(holdout: DataFrame, evidence: Column) -> tuple[float, float]:
    """Fit a logistic regression of ``toxic`` on binned evidence, shrunk toward ``CALIBRATION_PRIOR``."""
    bins = (
        holdout.groupBy(F.round(evidence, 2))
        .agg(F.count_if("toxic"), F.count("*"))
        .collect()
    )
    values, toxic, totals = np.array(sorted(bins), float).reshape(-1, 3).T
    features = np.column_stack([np.ones_like(values), values])
    coefs = np.array(CALIBRATION_PRIOR)
    # Use a bound on the Hessian instead of the exact one: converges slower, but never overshoots.
    inv_hessian = np.linalg.inv(
        features.T * totals @ features / 4 + PRIOR_PRECISION * np.eye(2)
    )
    for _ in range(5000):
        predicted = totals / (1 + np.exp(-features @ coefs))
        coefs += inv_hessian @ (
            features.T @ (toxic - predicted)
            - PRIOR_PRECISION * (coefs - CALIBRATION_PRIOR)
        )
    return float(coefs[0]), max(float(coefs[1]), 0.0)
