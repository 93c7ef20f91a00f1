"""Read a raw broker log that may contain aborted or open transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsieve.operators.joins import skewed_join
from chatsieve.operators.ordered import SlicedOrder, with_preceding
from chatsieve.sources.workspace import materialize


def get_committed_records(broker_records: DataFrame) -> DataFrame:
    """Return the records visible under ``read_committed``, without ``producer_id`` and ``marker``.

    A transactional record is committed or aborted by its producer's next marker in the same
    partition. To preserve ordering, a partition is readable only up to its first open transaction
    (the last stable offset). Only offsets are sorted; the payloads are just anti-joined against
    the uncommitted offsets.
    """
    is_data_record = F.col("marker").isNull()
    producer_keys = ["partition_id", "producer_id"]
    transactional = broker_records.dropna(subset="producer_id").select(
        *producer_keys, "seq", "marker"
    )
    marker = F.when(~is_data_record, F.struct("seq", "marker"))
    seq_order = SlicedOrder.by_seq(transactional)
    with_next_marker = with_preceding(
        transactional, "next", F.min, marker, producer_keys, seq_order.reversed()
    )
    uncommitted = materialize(
        with_next_marker.filter(
            is_data_record & ~F.col("next.marker").eqNullSafe("commit")
        ).select("partition_id", "seq", F.col("next").isNull().alias("is_open")),
        "uncommitted",
    )
    last_stable_offsets = (
        uncommitted.filter("is_open")
        .groupBy("partition_id")
        .agg(F.min("seq").alias("end"))
    )
    committed = broker_records.filter(is_data_record).join(
        uncommitted, ["seq", "partition_id"], "left_anti"
    )
    return (
        skewed_join(
            committed,
            materialize(last_stable_offsets, "ends"),
            "partition_id",
            how="left",
        )
        .filter(F.col("end").isNull() | (F.col("seq") < F.col("end")))
        .drop("producer_id", "marker", "end")
    )
