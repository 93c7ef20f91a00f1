"""Join, grouping and partition keys for messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def block_key(
    receiver: Column | str = "receiver", sender: Column | str = "sender"
) -> Column:
    """Build the ``receiver:sender`` key under which a block is stored.

    A null name is written as ``null`` and colons in names are not escaped, so keys of different
    pairs can collide. Compare full keys rather than splitting them.
    """
    placeholder = F.lit("null")
    return F.concat(
        F.coalesce(receiver, placeholder), F.lit(":"), F.coalesce(sender, placeholder)
    )


def is_valid_block_key(key: Column) -> Column:
    """Return whether a block key is two non-empty names separated by exactly one colon."""
    return key.rlike(r"\A[^:]+:[^:]+\z")


def digest(text: Column | str) -> Column:
    """Return a 32-byte SHA-256 digest to shuffle or store in state instead of the full text."""
    return F.unhex(F.sha2(text, 256))


def log_partition(key: Column, seq: Column, num_partitions: int) -> Column:
    """Assign a log partition by key hash. Null keys are distributed evenly by hashing ``seq``."""
    return F.pmod(
        F.when(key.isNull(), F.hash(seq)).otherwise(F.hash(key)), F.lit(num_partitions)
    )
