"""Helpers for sampling rows and joining results computed on narrow tables back to the full rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

IDENTITY_COLUMNS = ("id_hash", "content_hash")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def left_join_as_struct(
    df: DataFrame, lookup: DataFrame, join_keys: Mapping[str, Column], name: str
) -> DataFrame:
    """Left join ``lookup`` on ``join_keys``, adding the matching row (or null) as struct ``name``.

    The join is null-safe. It gets its own shuffle, so Spark can split a skewed key.
    """
    left_keys = list(join_keys.values())
    right_keys = [F.col(name)[key] for key in join_keys]
    conditions = [F.xxhash64(*left_keys) == F.xxhash64(*right_keys)]
    conditions += [left.eqNullSafe(right) for left, right in zip(left_keys, right_keys)]
    return df.join(lookup.select(F.struct("*").alias(name)), conditions, "left")


def balanced_sample(
    df: DataFrame, sample_hash: Column, limit: int, group: Column | int = 0
) -> DataFrame:
    """Sample up to ``limit`` rows by lowest ``sample_hash``, roughly balanced across ``group``.

    A row's rank in its group is estimated from its hash, so no group has to be sorted in one task.
    """
    group_sizes = df.groupBy(F.xxhash64(F.lit(group)).alias("group")).count()
    size_col = unique_column_name(df, "size")
    rank = (sample_hash / 2.0**64 + 0.5) * F.col(size_col)["count"]
    ranked = left_join_as_struct(
        df, group_sizes, {"group": F.xxhash64(F.lit(group))}, size_col
    ).filter(rank <= limit)
    return ranked.orderBy(rank, *df.columns).limit(limit).drop(size_col)


def identity_columns(*content_cols: str) -> list[Column]:
    """Build the ``IDENTITY_COLUMNS``, which identify documents even if ids are null or reused."""
    return [
        F.xxhash64("doc_id").alias(IDENTITY_COLUMNS[0]),
        F.xxhash64(*content_cols).alias(IDENTITY_COLUMNS[1]),
    ]


def repeat_documents(
    docs: DataFrame, copy_counts: DataFrame, *content_cols: str
) -> DataFrame:
    """Repeat each document ``copies`` times, as given by its single row in ``copy_counts``.

    Documents without a matching row are dropped. Rows are first deduplicated on
    ``identity_columns(*content_cols)``, keeping an arbitrary row per document.
    """
    deduplicated = docs.select(
        *identity_columns(*content_cols), F.struct("*").alias("row")
    ).dropDuplicates(IDENTITY_COLUMNS)
    joined = deduplicated.join(
        copy_counts.select(*IDENTITY_COLUMNS, "copies"), list(IDENTITY_COLUMNS)
    )
    return joined.select(F.inline(F.array_repeat("row", F.col("copies").cast("int"))))
