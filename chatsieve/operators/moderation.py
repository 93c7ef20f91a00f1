"""Core moderation logic: drop messages from blocked senders and mask the rest."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.functions.payloads import EMPTY, INVALID, OK
from chatsieve.functions.text import mask_sequentially, would_mask
from chatsieve.operators import blocking
from chatsieve.operators.dictionary import Dictionary

BLOCKED = "blocked"
MASKED = "masked"
CLEAN = "clean"
OUTCOMES = (INVALID, EMPTY, BLOCKED, MASKED, CLEAN)


@dataclass(frozen=True)
class Rules:
    """Blocks and forbidden words, ready to be applied to messages.

    Messages need the columns ``sender``, ``receiver`` and ``text``, plus ``ts`` for ``as_of``
    rules. Other columns pass through.
    """

    lookup_blocks: Callable[[DataFrame], DataFrame]
    drop_blocked: Callable[[DataFrame], DataFrame]
    dictionary: Dictionary

    @classmethod
    def from_tables(cls, blocks: DataFrame, dictionary: Dictionary) -> Rules:
        """Build rules from a table of ``block_key`` and ``reason`` and a prepared dictionary."""
        return cls(
            partial(blocking.lookup_blocks, blocks=blocks),
            partial(blocking.drop_blocked, blocks=blocks),
            dictionary,
        )

    @classmethod
    def current(cls, block_log: DataFrame, word_log: DataFrame) -> Rules:
        """Build rules from the latest state of both changelogs."""
        return cls.from_tables(
            blocking.get_current_blocks(block_log), Dictionary.current(word_log)
        )

    @classmethod
    def as_of(cls, block_log: DataFrame, word_log: DataFrame) -> Rules:
        """Build point-in-time rules that evaluate each message as of its own ``ts``."""
        return cls(
            partial(blocking.lookup_blocks_as_of, block_log=block_log),
            partial(blocking.drop_blocked_as_of, block_log=block_log),
            Dictionary.as_of(word_log),
        )

    def moderate(self, messages: DataFrame) -> DataFrame:
        """Drop blocked messages and mask forbidden words in the rest."""
        return self.dictionary.mask(self.drop_blocked(messages))

    def assess(self, messages: DataFrame) -> DataFrame:
        """Add mutually exclusive ``is_blocked`` and ``is_masked`` flags; the text is unchanged."""
        is_blocked = F.col("block_reason").isNotNull()
        return (
            self.lookup_blocks(self.dictionary.flag(messages))
            .withColumns(
                {
                    "is_blocked": is_blocked,
                    "is_masked": F.col("is_masked") & ~is_blocked,
                }
            )
            .drop("block_reason")
        )

    def judge(self, classified: DataFrame) -> DataFrame:
        """Mask the text and add an ``outcome`` for every row returned by ``classify_records``.

        The outcome is the first match in ``OUTCOMES``. ``original_text`` is the unmasked text.
        Masking runs before the join, so a job that only counts outcomes shuffles no text.
        """
        text = F.col("text")
        candidate_words = F.col("shortlist")
        masked = self.dictionary.shortlist(classified).withColumns(
            {
                "original_text": text,
                "text": mask_sequentially(text, candidate_words),
                "changed": would_mask(candidate_words),
            }
        )
        outcome = (
            F.when(F.col("status") != OK, F.col("status"))
            .when(F.col("block_reason").isNotNull(), BLOCKED)
            .when(F.col("changed"), MASKED)
            .otherwise(CLEAN)
        )
        moderated = self.lookup_blocks(masked).withColumn("outcome", outcome)
        return moderated.drop("status", "block_reason", "shortlist", "changed")


def is_delivered() -> Column:
    """Return a predicate matching records whose ``outcome`` allows delivery."""
    return F.col("outcome").isin(MASKED, CLEAN)


def outcome_counts() -> list[Column]:
    """Return one count aggregate per outcome, aliased to the outcome name."""
    return [
        F.count_if(F.col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES
    ]
