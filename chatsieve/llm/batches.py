"""Helpers for processing Arrow batches in chunks to bound memory usage."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 17


def split_ranges_by_weight(
    weights: np.ndarray, limit: int
) -> Iterator[tuple[int, int]]:
    """Split rows into ``(start, stop)`` ranges, always returning at least one.

    The total weight of a range is at most ``limit`` plus the weight of its first row.
    """
    boundaries = (
        np.flatnonzero(np.diff(np.cumsum(weights, dtype=np.int64) // limit)) + 1
    )
    return pairwise([0, *boundaries.tolist(), len(weights)])


def slice_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``target_bytes`` without splitting any text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    return (
        texts[start:stop]
        for start, stop in split_ranges_by_weight(lengths, target_bytes)
    )


def text_chunks(texts: pa.Array) -> Iterator[list[str]]:
    """Yield chunks of decoded texts in order. Nulls become empty and invalid UTF-8 is replaced."""
    for chunk in slice_by_bytes(texts.cast(pa.binary()), CHUNK_BYTES):
        yield [(text or b"").decode(errors="replace") for text in chunk.to_pylist()]


def make_text_udf(
    chunk_fn: Callable[[list[str]], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF from a function that maps a chunk of texts to one value per text."""

    @F.arrow_udf(return_type)
    def process_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([chunk_fn(chunk) for chunk in text_chunks(texts)])

    return process_chunks


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_element_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each flattened element's parent list index and its position within that list."""
    parent_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - lengths_to_offsets(lengths)[parent_indices],
    )
