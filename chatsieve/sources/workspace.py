"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from chatsieve.sources.files import Location, ScratchFolder

_SCRATCH_TABLES: WeakKeyDictionary[DataFrame, ScratchFolder] = WeakKeyDictionary()


def create_scratch_folder(spark: SparkSession, label: str) -> ScratchFolder:
    """A new folder under ``spark.checkpoint.dir``, removed when the application ends.

    Only a session that runs on a single machine may leave that setting out.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = f"file://{tempfile.gettempdir()}"
    return ScratchFolder(Location(spark, root), f"chatsieve-{label}")


def materialize(frame: DataFrame, label: str = "rows") -> DataFrame:
    """Write ``frame`` to a scratch table and return a DataFrame that reads it back.

    This truncates the lineage and gives the optimizer accurate size statistics for deciding
    whether to broadcast the result.
    """
    spark = frame.sparkSession
    scratch_dir = create_scratch_folder(spark, label)
    frame.write.mode("append").parquet(scratch_dir.path)
    materialized_df = spark.read.schema(frame.schema).parquet(scratch_dir.path)
    _SCRATCH_TABLES[materialized_df] = scratch_dir
    return materialized_df


def drop_materialized(df: DataFrame) -> None:
    """Delete a scratch table returned by ``materialize``. It must not be read afterwards."""
    _SCRATCH_TABLES.pop(df).remove()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` within the context. Lineage is kept, so lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
