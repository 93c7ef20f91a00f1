"""Prefilter the candidate pairs in a bucket with compact sketches before shuffling full vectors.

A random hyperplane separates two vectors with probability angle / pi (Charikar 2002). The Hamming
distance between their sketches is therefore binomial, and pairs far in its upper tail are pruned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa

from chatsieve.llm.batches import list_element_indices, split_ranges_by_weight
from chatsieve.llm.buckets import connected_component_labels
from chatsieve.llm.hashing import splitmix64_finalize

# Probability that the prefilter rejects a pair exactly at the similarity threshold.
FALSE_NEGATIVE_RATE = 1e-6
BITS_PER_DIMENSION = 2
MIN_BITS = 128
MAX_BITS = 512
_PAIR_BATCH_SIZE = 1 << 17


@dataclass(frozen=True)
class SignSketch:
    """Sketch of ``bits`` projection signs; near duplicates differ in at most ``max_differing``."""

    bits: int
    max_differing: int
    seed: int

    @classmethod
    def design(cls, dimension: int, min_cosine: float, seed: int = 0) -> SignSketch:
        """Size a sketch in whole 64-bit words to meet ``FALSE_NEGATIVE_RATE`` at ``min_cosine``."""
        bits = min(
            max(64 * math.ceil(BITS_PER_DIMENSION * dimension / 64), MIN_BITS), MAX_BITS
        )
        p_flip = math.acos(min_cosine) / math.pi
        pmf = (
            math.comb(bits, k) * p_flip**k * (1 - p_flip) ** (bits - k)
            for k in range(bits + 1)
        )
        return cls(
            bits, sum(cdf < 1 - FALSE_NEGATIVE_RATE for cdf in accumulate(pmf)), seed
        )

    def of(self, vectors: np.ndarray) -> pa.Array:
        """Return the bit-packed sign sketch of each row."""
        planes = np.random.default_rng([self.seed, 2]).normal(
            size=(vectors.shape[1], self.bits)
        )
        return pa.array(
            map(bytes, np.packbits(vectors @ planes > 0, axis=1)), pa.binary()
        )

    def circles(
        self, batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Split complete buckets of ``node, sketch`` into connected components of close sketches.

        The component id, ``circle``, is a hash of its members, so the same set of nodes gets the
        same id in every bucket. Isolated nodes are omitted.
        """
        nodes = batch["node"].to_numpy()
        labels = np.arange(len(batch))
        for left, right in self._close_pairs(batch["sketch"], offsets):
            labels = connected_component_labels(
                len(labels), labels[left], labels[right]
            )[labels]
        component_hashes = np.zeros(len(labels), np.uint64)
        np.add.at(
            component_hashes, labels, splitmix64_finalize((nodes + 1).astype(np.uint64))
        )
        is_connected = np.bincount(labels)[labels] > 1
        component_ids = component_hashes.view(np.int64)[labels[is_connected]]
        yield pa.record_batch({"node": nodes[is_connected], "circle": component_ids})

    def _close_pairs(
        self, sketches: pa.Array, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        packed = np.frombuffer(b"".join(sketches.to_pylist()), np.uint64)
        columns = packed.reshape(len(sketches), -1).T.copy()
        pair_counts = (
            np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(sketches)) - 1
        )
        for start, stop in split_ranges_by_weight(pair_counts, _PAIR_BATCH_SIZE):
            row_idx, pair_idx = list_element_indices(pair_counts[start:stop])
            left = start + row_idx
            right = start + row_idx + pair_idx + 1
            hamming_distances = np.zeros(len(left), np.uint16)
            for words in columns:
                hamming_distances += np.bitwise_count(words[left] ^ words[right])
            is_close = hamming_distances <= self.max_differing
            yield left[is_close], right[is_close]
