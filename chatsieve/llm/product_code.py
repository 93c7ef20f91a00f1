"""Spherical-cap filters whose directions form a random product code (Becker et al. 2016).

A unit vector passes a filter if it is close enough to the filter's direction, so two vectors at a
small angle are likely to collide in the same filter. A direction consists of one random codeword
per block of coordinates, so a vector's filters can be list-decoded block by block without an
exhaustive search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

MAX_CODEWORDS = 1024
MIN_CODEWORDS = 16
MIN_BLOCK_WIDTH = 8
# The code is sized so that each filter holds about this many uniformly distributed vectors.
VECTORS_PER_FILTER = 64
_TYPICAL_FILTERS = 16
_TRIAL_PAIRS = 4096
_VECTOR_BATCH_SIZE = 64


@dataclass(frozen=True)
class ProductCode:
    """A code of ``words ** blocks`` filters; a vector passes those scoring at least ``height``.

    ``height`` is an inner product threshold, in standard deviations. It is lowered for any vector
    that would pass fewer than ``min_filters`` filters until it passes that many, so that the
    vector can still collide with its neighbours.
    """

    blocks: int
    words: int
    min_filters: int
    height: float
    seed: int

    @classmethod
    def design(
        cls,
        num_vectors: int,
        dimension: int,
        cosine: float,
        recall: float,
        seed: int = 0,
    ) -> ProductCode:
        """Size a code for ``num_vectors`` so pairs at ``cosine`` collide with probability ``recall``.

        The code is randomly rotated, so the collision probability depends only on the angle and
        is estimated from synthetic pairs. Closer pairs are more likely to collide.
        """
        num_filters = max(num_vectors * _TYPICAL_FILTERS / VECTORS_PER_FILTER, 1)
        num_blocks = max(2, math.ceil(math.log(num_filters, MAX_CODEWORDS)))
        code = cls(
            num_blocks,
            max(MIN_CODEWORDS, math.ceil(num_filters ** (1 / num_blocks))),
            4,
            math.inf,
            seed,
        )
        left, right = _sample_pairs_at_cosine(cosine, code.padded(dimension), seed)
        while True:
            code = replace(
                code, height=float(np.median(Decoder(code, dimension).floors(left)))
            )
            decoder = Decoder(code, dimension)
            row_filter_keys = (
                rows * code.size + ids
                for rows, ids in map(decoder.decode, (left, right))
            )
            colliding_pairs = len(
                np.unique(np.intersect1d(*row_filter_keys) // code.size)
            )
            if (
                colliding_pairs >= recall * _TRIAL_PAIRS
                or code.min_filters == code.size
            ):
                return code
            code = replace(
                code, min_filters=min(math.ceil(1.25 * code.min_filters), code.size)
            )

    @property
    def size(self) -> int:
        return self.words**self.blocks

    def padded(self, dimension: int) -> int:
        """Return the dimension after zero-padding vectors to split into equal-sized blocks."""
        return self.blocks * max(MIN_BLOCK_WIDTH, math.ceil(dimension / self.blocks))


class Decoder:
    """List decoder for a given dimension; regenerates codewords from the seed wherever needed."""

    def __init__(self, code: ProductCode, dimension: int) -> None:
        self._code = code
        rng = np.random.default_rng(code.seed)
        padded_dim = code.padded(dimension)
        rotation = np.linalg.qr(rng.normal(size=(padded_dim, padded_dim)))[0]
        codewords = _l2_normalize(
            rng.normal(size=(code.blocks, code.words, padded_dim // code.blocks))
        )
        rotated = codewords @ rotation.reshape(code.blocks, -1, padded_dim)
        self._words = rotated.swapaxes(1, 2) * math.sqrt(padded_dim / code.blocks)

    def floors(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the threshold at which each unit vector passes ``min_filters`` filters."""
        return np.concatenate(
            [self._floors(scores) for _, scores in self._scores(unit_vectors)]
        )

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and the ids of the filters they pass, sorted by row, then filter."""
        matches = []
        for batch_start, scores in self._scores(unit_vectors):
            max_scores = scores.max(axis=2)
            rows = np.arange(scores.shape[1])
            filter_ids = np.zeros(len(rows), np.int64)
            # How far a direction may score below the best one, with a tolerance for rounding.
            slack = (
                max_scores.sum(axis=0)
                - np.minimum(self._floors(scores), self._code.height)
                + 1e-9
            )
            for score_gaps in max_scores[:, :, None] - scores:
                prefix, codeword = np.nonzero(score_gaps[rows] <= slack[:, None])
                rows = rows[prefix]
                filter_ids = filter_ids[prefix] * self._code.words + codeword
                slack = slack[prefix] - score_gaps[rows, codeword]
            matches.append((batch_start + rows, filter_ids))
        rows, filter_ids = map(np.concatenate, zip(*matches))
        return rows, filter_ids

    def _scores(self, unit_vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each batch's start index and inner products, shaped (block, vector, codeword)."""
        for start in range(0, len(unit_vectors), _VECTOR_BATCH_SIZE):
            yield start, unit_vectors[start : start + _VECTOR_BATCH_SIZE] @ self._words[
                :, : unit_vectors.shape[1]
            ]

    def _floors(self, scores: np.ndarray) -> np.ndarray:
        k = self._code.min_filters
        top_sums = np.zeros((scores.shape[1], 1))
        for block_scores in np.sort(scores, axis=2)[:, :, -k:]:
            candidate_sums = (top_sums[:, :, None] + block_scores[:, None, :]).reshape(
                len(top_sums), -1
            )
            top_sums = np.sort(candidate_sums, axis=1)[:, -k:]
        return top_sums[:, 0]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _sample_pairs_at_cosine(
    cosine: float, dimension: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    left, other = _l2_normalize(
        np.random.default_rng([seed, 1]).normal(size=(2, _TRIAL_PAIRS, dimension))
    )
    orthogonal = _l2_normalize(other - (other * left).sum(axis=1, keepdims=True) * left)
    return left, cosine * left + math.sqrt(1 - cosine**2) * orthogonal
