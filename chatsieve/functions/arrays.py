"""Array expressions that run in near-linear time on very large arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCAN_CHUNK_SIZE = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the inclusive running sum or maximum of an array of non-negative integers.

    Appending copies the array, so values are scanned in chunks, each seeded with the aggregate of
    the preceding chunks.
    """

    def scan(items: Column, initial: Column) -> Column:
        return F.aggregate(
            items,
            F.array(initial),
            lambda acc, x: F.array_append(acc, combine(F.element_at(acc, -1), x)),
        )

    def split_into_chunks(items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(items) + 1, F.lit(_SCAN_CHUNK_SIZE))
        return F.transform(
            starts, lambda start: F.slice(items, start, _SCAN_CHUNK_SIZE)
        )

    def scan_chunks(chunks: Column) -> Column:
        totals = F.transform(
            chunks, lambda chunk: F.aggregate(chunk, F.lit(0), combine)
        )
        seeds = F.slice(scan(totals, F.lit(0)), 1, F.size(chunks))
        return F.zip_with(
            chunks,
            seeds,
            lambda chunk, seed: F.slice(scan(chunk, seed), 2, _SCAN_CHUNK_SIZE),
        )

    return F.flatten(let(let(values, split_into_chunks), scan_chunks))
