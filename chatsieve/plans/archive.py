"""An archive of delivered messages that can be reprocessed when the rules change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsieve import schemas
from chatsieve.operators.moderation import Rules
from chatsieve.sources.files import Location
from chatsieve.sources.keyed_table import KeyedTable
from chatsieve.sources.workspace import materialize


def archive_table(location: Location) -> KeyedTable:
    """Return the table of delivered messages, keyed by ``seq``."""
    return KeyedTable(location, schemas.MESSAGE, ["seq"])


def initialize_archive(
    archive: KeyedTable, messages: DataFrame, block_log: DataFrame, word_log: DataFrame
) -> None:
    """Create the archive if it does not exist, moderating each message as of its send time."""
    if not archive.exists():
        archive.merge(Rules.as_of(block_log, word_log).moderate(messages))


def remoderate(archive: KeyedTable, messages: DataFrame, rules: Rules) -> DataFrame:
    """Apply ``rules`` to the original ``messages`` and sync the archive with the result.

    Only changed rows are written, in one atomic commit, so an interrupted merge has no effect and
    is safe to retry. Returns the changes as ``seq, change, old_text, new_text``.
    """
    archived = archive.read().select(
        "seq", F.col("text").alias("old_text"), F.lit(True).alias("was_in")
    )
    moderated = rules.moderate(messages).withColumn("is_in", F.lit(True))
    change_type = (
        F.when(F.col("was_in").isNull(), "insert")
        .when(F.col("is_in").isNull(), "delete")
        .when(~F.col("text").eqNullSafe(F.col("old_text")), "update")
    )
    diff = archived.join(moderated, "seq", "full").withColumn("change", change_type)
    changes = materialize(diff.filter(F.col("change").isNotNull()), "changes")
    if not changes.isEmpty():
        archive.merge(changes, delete_where=F.col("change") == "delete")
    return changes.select("seq", "change", "old_text", F.col("text").alias("new_text"))
