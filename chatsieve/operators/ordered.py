"""Ordered window operations that stay parallel when keys are skewed."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatsieve.functions.clock import time_bucket
from chatsieve.sources.workspace import drop_materialized, materialize

SLICES_PER_TASK = 4
TIME_SLICE = timedelta(minutes=10)


@dataclass(frozen=True)
class SlicedOrder:
    """A sort order and an expression that splits it into contiguous slices of manageable size."""

    columns: tuple[str, ...]
    slice: Column
    descending: bool = False

    @classmethod
    def by_seq(cls, df: DataFrame, *tie_breakers: str) -> SlicedOrder:
        """Order by ``seq``, sliced at quantiles of ``df`` so gaps and clusters cause no skew."""
        num_slices = SLICES_PER_TASK * int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        percentiles = _array_literal(
            [index / num_slices for index in range(1, num_slices)], "DOUBLE"
        )
        (boundaries,) = df.agg(
            F.percentile_approx("seq", percentiles, 10 * num_slices)
        ).first()
        return cls(
            ("seq", *tie_breakers),
            _count_below(sorted(set(boundaries or [])), F.col("seq")),
        )

    @classmethod
    def by_time(cls, column: str, *tie_breakers: str) -> SlicedOrder:
        """Order by a timestamp column, in ten-minute slices."""
        return cls((column, *tie_breakers), time_bucket(F.col(column), TIME_SLICE))

    def reversed(self) -> SlicedOrder:
        return replace(self, descending=not self.descending)


def partition_by_range(
    df: DataFrame, keys: Sequence[str], sort_columns: Sequence[str]
) -> tuple[DataFrame, SlicedOrder]:
    """Materialize ``df`` and return it with a sort order sliced to fit the data distribution.

    The slices are range partitions. Their bounds are sampled, so the partition ID is stored with
    each row as ``_range`` to keep task retries deterministic. ``df`` is computed once.
    """
    unsorted = materialize(df, "unsorted")
    partitioned = unsorted.repartitionByRange(*keys, *sort_columns).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    drop_materialized(unsorted)
    return partitioned, SlicedOrder(tuple(sort_columns), F.col("_range"))


def with_preceding(
    df: DataFrame,
    output_column: str,
    agg_func: Callable[[str], Column],
    value: Column,
    keys: Sequence[str],
    order: SlicedOrder,
    *,
    only: Column | bool = True,
    keep_ranges: bool = False,
) -> DataFrame:
    """Add the ``F.min``, ``F.max`` or ``F.sum`` of ``value`` over each key's preceding rows.

    Equivalent to a window over all preceding rows, so it is null for a key's first row. A plain
    window would sort each key in one task. Here each slice is sorted independently and starts with
    a seed row holding the aggregate of all earlier slices.

    ``only`` is a predicate on the keys that restricts slicing to those that need it. With
    ``keep_ranges`` the output is also sorted across partitions, ready to be written in order.
    """
    direction = F.desc if order.descending else F.asc
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    is_sliced = F.lit(only)
    sliced = df.withColumns(
        {
            "_slice": F.when(is_sliced, order.slice),
            "_value": value,
            "_is_seed": F.lit(False),
        }
    )

    preceding_slices = preceding_window.partitionBy(*keys).orderBy(direction("_slice"))
    seeds = (
        sliced.filter(is_sliced)
        .groupBy(*keys, "_slice")
        .agg(agg_func("_value").alias("_total"))
        .select(
            *keys, "_slice", agg_func("_total").over(preceding_slices).alias("_value")
        )
        .filter(F.col("_value").isNotNull())
        .withColumn("_is_seed", F.lit(True))
    )

    seeded = sliced.unionByName(seeds, allowMissingColumns=True)
    if keep_ranges:
        seeded = seeded.repartitionByRange(*keys, direction("_slice"))
    preceding_rows = preceding_window.partitionBy(*keys, "_slice").orderBy(
        F.desc("_is_seed"), *map(direction, order.columns)
    )
    return (
        seeded.withColumn(output_column, agg_func("_value").over(preceding_rows))
        .filter(~F.col("_is_seed"))
        .drop("_slice", "_value", "_is_seed")
    )


def with_row_index(
    df: DataFrame,
    output_column: str,
    keys: Sequence[str],
    order: SlicedOrder,
    *,
    keep_ranges: bool = False,
) -> DataFrame:
    """Add a consecutive, zero-based row index within each key."""
    one = F.lit(1).cast("bigint")
    indexed = with_preceding(
        df, output_column, F.sum, one, keys, order, keep_ranges=keep_ranges
    )
    return indexed.withColumn(output_column, F.coalesce(output_column, F.lit(0)))


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    limit: int,
    output_column: str = "place",
) -> DataFrame:
    """Keep each key's first ``limit`` rows and number them from 1.

    Spark also applies a rank filter of this form before the shuffle, so a hot key shuffles at
    most ``limit`` rows per input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(output_column, row_number).filter(
        F.col(output_column) <= limit
    )


def _array_literal(values: list, element_type: str) -> Column:
    """Build a single array literal; ``F.lit`` would create one expression per element."""
    return F.from_json(F.lit(json.dumps(values)), f"ARRAY<{element_type}>")


def _count_below(boundaries: list[int], value: Column) -> Column:
    """Count the sorted ``boundaries`` that are less than ``value``, using binary search."""
    boundary_array = _array_literal(boundaries, "BIGINT")
    steps = _array_literal(
        [1 << bit for bit in reversed(range(len(boundaries).bit_length()))], "INT"
    )

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(boundary_array, count + step - 1) < value, count + step
        ).otherwise(count)

    return F.aggregate(steps, F.lit(0), advance)
