"""Reconcile an output log with the output expected from its input and the rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsieve.operators.codec import decode_messages
from chatsieve.operators.moderation import Rules


def reconcile(records: DataFrame, rules: Rules, output_records: DataFrame) -> DataFrame:
    """Return the messages whose count in the output differs from the ``expected`` count.

    A broker assigns new offsets to output records, so the two sides are compared by timestamp and
    content. An incorrectly masked message appears twice: once as missing and once as unexpected.
    """
    expected = rules.moderate(decode_messages(records)).withColumn(
        "is_expected", F.lit(True)
    )
    actual = decode_messages(output_records).withColumn("is_expected", F.lit(False))
    return (
        expected.unionByName(actual)
        .groupBy("ts", "sender", "receiver", "text")
        .agg(
            F.count_if("is_expected").alias("expected"),
            F.count_if(~F.col("is_expected")).alias("found"),
        )
        .filter(F.col("expected") != F.col("found"))
    )
