"""Find the maximal-scoring segments of a sequence and estimate their statistical significance."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class _Candidate(NamedTuple):
    start: int
    stop: int
    total_before: float
    total_after: float
    # Index of the nearest preceding candidate with a lower ``total_before``, or -1.
    lower: int


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return (start, stop, score) of all maximal segments in linear time (Ruzzo and Tompa 1999).

    These are the highest-scoring segment and, recursively, the highest-scoring ones to its left
    and right, as long as the score is positive. No segment has a zero-scoring prefix or suffix.
    """
    positive_idx = np.flatnonzero(scores > 0)
    if not len(positive_idx):
        return []
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    candidates: list[_Candidate] = []
    steps = zip(
        positive_idx.tolist(),
        prefix_sums[positive_idx].tolist(),
        prefix_sums[positive_idx + 1].tolist(),
    )
    for position, total_before, total_after in steps:
        start, lower_idx = position, len(candidates) - 1
        while True:
            while lower_idx >= 0 and candidates[lower_idx].total_before >= total_before:
                lower_idx = candidates[lower_idx].lower
            if lower_idx < 0 or candidates[lower_idx].total_after >= total_after:
                break
            merged = candidates[lower_idx]
            del candidates[lower_idx:]
            start = merged.start
            total_before = merged.total_before
            lower_idx = merged.lower
        candidates.append(
            _Candidate(start, position + 1, total_before, total_after, lower_idx)
        )
    return [(c.start, c.stop, c.total_after - c.total_before) for c in candidates]


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """Null model that expects ``K n exp(-decay * s)`` segments scoring >= ``s`` in ``n`` words.

    The maximum score of a text then follows a Gumbel distribution (Karlin and Altschul 1990).
    """

    log_k: float
    decay: float

    @classmethod
    def fit(
        cls, background_df: DataFrame, word_count: Column, scores: Column
    ) -> ExtremeValueDistribution:
        """Fit to the rate, mean and variance of segment ``scores`` in texts without a signal.

        One pseudo-observation with mean and variance 1 keeps the fit defined if there are no
        segments. Decay is capped at 1, the value for true log-odds: a steeper fit only reflects
        many weak segments and would overstate the significance of a strong one.
        """

        def sum_powers(power: int) -> Column:
            return F.sum(F.aggregate(scores, F.lit(0.0), lambda acc, s: acc + s**power))

        observed = background_df.agg(
            F.sum(word_count), sum_powers(0), sum_powers(1), sum_powers(2)
        ).first()
        total_words, num_segments, score_sum, sum_of_squares = (
            (value or 0) + prior for value, prior in zip(observed, (1, 1, 1, 2))
        )
        mean = score_sum / num_segments
        decay = 1 / math.sqrt(max(sum_of_squares / num_segments - mean**2, 1))
        return cls(math.log(num_segments / total_words) + decay * mean - 1, decay)

    def surprise(self, score: Column, word_count: Column) -> Column:
        """Return the surprisal (negative log E-value) of ``score`` for a text of this length."""
        return self.decay * score - self.log_k - F.log(word_count)


def joint_surprisal(surprisals: Column) -> Column:
    """Combine the surprisals of several segments using the Karlin-Altschul sum statistic.

    For ``r`` positive surprisals that sum to ``t``, the probability is approximately
    ``exp(-t) t^(r-1) / (r! (r-1)!)``. Returns null for an empty array.
    """
    count = F.size(surprisals)
    total = F.aggregate(surprisals, F.lit(0.0), lambda acc, value: acc + value)
    log_factorial = F.aggregate(
        F.sequence(F.lit(1), count), F.lit(0.0), lambda acc, k: acc + F.log(k)
    )
    return F.when(
        count > 0, total - (count - 1) * F.log(total) + 2 * log_factorial - F.log(count)
    )
