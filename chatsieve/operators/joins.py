"""An equi-join for inputs with skewed join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skewed_join(
    rows: DataFrame, table: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` so that adaptive query execution (AQE) can always split skewed partitions.

    AQE spreads a hot join key over many tasks, but only if both sides come directly from a shuffle
    and nothing downstream relies on that partitioning. A table that was just aggregated by the
    same keys is not shuffled again, so the hot key silently stays in one task. Adding the keys'
    hash to the join condition forces a dedicated shuffle. A small table is still broadcast.
    """
    key_hash = F.xxhash64(*keys)
    joined = rows.withColumn("_hash", key_hash).join(
        table.withColumn("_hash", key_hash), ["_hash", *keys], how
    )
    right_columns = (
        name for name in joined.columns if name not in ("_hash", *rows.columns)
    )
    return joined.select(*rows.columns, *right_columns)
