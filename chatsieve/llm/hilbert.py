"""Hilbert curve ordering of vectors projected onto their principal components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_BITS = 62


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of coordinates below ``2 ** bits`` (Skilling 2004)."""
    axes = coords.T.astype(np.int64)
    levels = [1 << bit for bit in range(bits - 1, 0, -1)]
    for level in levels:
        for axis in axes:
            is_bit_set = (axis & level) != 0
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & (level - 1))
            axes[0] ^= np.where(is_bit_set, level - 1, swap_mask)
            axis ^= swap_mask
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    flip_mask = np.zeros(len(coords), np.int64)
    for level in levels:
        flip_mask ^= np.where(axes[-1] & level, level - 1, 0)
    axes ^= flip_mask

    keys = np.zeros(len(coords), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | axis >> bit & 1
    return keys


def fit_curve(
    vectors_df: DataFrame, width: int, num_components: int
) -> Callable[[Column | str], Column]:
    """Return a UDF that maps a vector of ``width`` signed bytes to its Hilbert key.

    The curve covers the first ``num_components`` principal components of ``vectors_df``, each
    rescaled so that the rows are roughly uniformly distributed along it.
    """
    moments = _moment_matrix(vectors_df, width)
    moments = moments / max(moments[-1, -1], 1)
    mean = moments[-1, :-1]
    variances, eigenvectors = np.linalg.eigh(moments[:-1, :-1] - np.outer(mean, mean))
    projection = (eigenvectors / np.sqrt(np.maximum(variances, 1e-9)))[:, ::-1][
        :, :num_components
    ]
    bits = min(KEY_BITS // num_components, 31)

    @F.arrow_udf("BIGINT")
    def hilbert_key(packed: pa.Array) -> pa.Array:
        # Logistic approximation of the standard normal CDF.
        cdf_values = (
            1 + np.tanh(0.85 * (_unpack(packed, width) - mean) @ projection)
        ) / 2
        return pa.array(
            hilbert_keys(np.minimum(cdf_values * 2**bits, 2**bits - 1), bits)
        )

    return hilbert_key


def _moment_matrix(vectors_df: DataFrame, width: int) -> np.ndarray:
    """Sum the outer products of all vectors, each with a 1 appended.

    The sums are integers, so the result does not depend on the aggregation order.
    """

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            augmented = np.column_stack([_unpack(batch[0], width), np.ones(len(batch))])
            sums = (augmented.T @ augmented).astype(np.int64).ravel()
            yield pa.record_batch({"cell": np.arange(len(sums)), "sum": sums})

    moments = np.zeros((width + 1, width + 1))
    partial_sums_df = vectors_df.mapInArrow(
        sum_outer_products, "cell BIGINT, sum BIGINT"
    )
    for cell, total in partial_sums_df.groupBy("cell").sum("sum").collect():
        moments.flat[cell] = total
    return moments


def _unpack(packed: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), np.int8).reshape(-1, width)
