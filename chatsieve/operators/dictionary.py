"""Text masking with a dictionary of forbidden words.

Words are masked sequentially in UTF-8 byte order. Checking every word against every text would
cost words x text length, so each text is first prefiltered to a list of candidate words, usually
empty, and only those are applied. Masking only introduces asterisks, so a word without one can
match later only if it is in the original text. Prefiltering therefore does not change the result.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.functions.keys import digest
from chatsieve.functions.text import (
    MASK_CHAR,
    ascii_lower,
    contains_word,
    mask_sequentially,
    measure_masking_steps,
    build_mask,
    would_mask,
)
from chatsieve.functions.word_search import candidate_array_type, build_word_search
from chatsieve.operators import changelog
from chatsieve.operators.history import ChangelogHistory
from chatsieve.operators.joins import skewed_join
from chatsieve.operators.ordered import SlicedOrder, with_row_index
from chatsieve.operators.spans import TimeBuckets
from chatsieve.sources.workspace import drop_materialized, materialize

# The only flag value that forbids a word; "YES" and "yes " do not.
ACTIVE_FLAG = "yes"

# A dictionary is broadcast only if it is within both limits; otherwise it falls back to a join.
MAX_BROADCAST_ENTRIES = 200_000
MAX_SHIPPED_BYTES = 2 * 1024 * 1024
TYPICAL_WORD_BYTES = 100
# Maximum number of a word's characters used for the join key when the dictionary is joined.
ANCHOR_LENGTH = 12


def is_active() -> Column:
    """Return whether the ``flag`` column marks its word as forbidden; never null."""
    return F.col("flag").eqNullSafe(ACTIVE_FLAG)


def get_latest_word_flags(word_log: DataFrame) -> DataFrame:
    """Return each word's flag after applying the full log: ``word, flag, seq, ts``."""
    return changelog.get_current_state(word_log, "word", "flag")


def get_active_words(word_log: DataFrame) -> DataFrame:
    """Return the ``word`` values that are forbidden after applying the full log."""
    return get_latest_word_flags(word_log).filter(is_active()).select("word")


def get_current_words(word_log: DataFrame) -> DataFrame:
    """Return the word table with ``active`` and a 1-based ``mask_order`` for active words."""
    words = get_latest_word_flags(word_log).select(
        "word", "flag", "seq", is_active().alias("active")
    )
    byte_order = SlicedOrder(("word",), F.substring("word", 1, 3))
    mask_order = F.when(F.col("active"), F.col("mask_order") + 1).cast("int")
    return with_row_index(words, "mask_order", ["active"], byte_order).withColumn(
        "mask_order", mask_order
    )


def build_word_history(word_log: DataFrame) -> ChangelogHistory:
    """Build the version history of the word table."""
    return ChangelogHistory(word_log, "word", "flag")


class Dictionary:
    """Words to match in a text column, prepared once and reusable across DataFrames.

    ``entries`` has a ``word`` column and may have additional small columns, which are passed
    through. If ``at`` names a timestamp column of the input, an entry applies only from its
    ``valid_from`` (inclusive) to its ``valid_until`` (exclusive). An empty word matches nothing.

    A dictionary within the size limits is broadcast, which avoids shuffling the texts. A larger
    one is materialized and joined to the texts, with the same results.
    """

    def __init__(
        self,
        entries: DataFrame,
        at: str | None = None,
        max_shipped: int = MAX_BROADCAST_ENTRIES,
    ) -> None:
        self._at = at
        self._own_columns = entries.columns
        word = F.col("word")
        # Put the word column first so that entry structs sort in masking order.
        self._entries = entries.filter(word != "").select(
            word,
            ascii_lower(word).alias("needle"),
            build_mask(word).alias("stars"),
            *entries.drop("word").columns,
        )
        self._search = _build_broadcast_search(
            self._entries, at is not None, max_shipped
        )
        if not self.is_shipped:
            self._entries = materialize(self._entries, "dictionary")

    @classmethod
    def current(
        cls, word_log: DataFrame, max_shipped: int = MAX_BROADCAST_ENTRIES
    ) -> Dictionary:
        """Build a dictionary of the words that are forbidden after applying the full log."""
        return cls(get_active_words(word_log), None, max_shipped)

    @classmethod
    def as_of(
        cls,
        word_log: DataFrame,
        at: str = "ts",
        max_shipped: int = MAX_BROADCAST_ENTRIES,
    ) -> Dictionary:
        """Build a point-in-time dictionary of the words forbidden as of each text's ``at`` value."""
        active_versions = build_word_history(word_log).versions().filter(is_active())
        return cls(active_versions.drop("flag"), at, max_shipped)

    @property
    def is_shipped(self) -> bool:
        return self._search is not None

    def release(self) -> None:
        """Drop the materialized table of a joined dictionary that will not be used again."""
        if not self.is_shipped:
            drop_materialized(self._entries)

    def mask(
        self, frame: DataFrame, column: str = "text", into: str | None = None
    ) -> DataFrame:
        """Mask ``column`` in place, or write the result to ``into``. Nulls are preserved."""
        masked = mask_sequentially(F.col(column), F.col("shortlist"))
        return (
            self.shortlist(frame, column)
            .withColumn(into or column, masked)
            .drop("shortlist")
        )

    def flag(
        self, frame: DataFrame, column: str = "text", into: str = "is_masked"
    ) -> DataFrame:
        """Add a flag for whether masking would change ``column``, without masking it."""
        would_change = would_mask(F.col("shortlist"))
        return (
            self.shortlist(frame, column)
            .withColumn(into, would_change)
            .drop("shortlist")
        )

    def occurrences(self, frame: DataFrame, column: str = "text") -> DataFrame:
        """Return one row per entry found in the unmasked text, with the entry's columns added."""
        matched_entry = F.explode(F.filter("shortlist", lambda entry: entry["occurs"]))
        return (
            self.shortlist(frame, column)
            .withColumn("_entry", matched_entry)
            .select(*frame.columns, *(f"_entry.{name}" for name in self._own_columns))
        )

    def turns(
        self,
        frame: DataFrame,
        metric_fn: Callable[[Column, Column], Column],
        data_type: str,
        column: str = "text",
    ) -> DataFrame:
        """Return one row per candidate, with ``word, occurs, value`` from ``measure_masking_steps``."""
        step_metrics = measure_masking_steps(
            F.col(column), F.col("shortlist"), metric_fn, data_type
        )
        return self.shortlist(frame, column).select(
            *frame.columns, F.inline(step_metrics)
        )

    def shortlist(self, frame: DataFrame, column: str = "text") -> DataFrame:
        """Add ``shortlist``: all entries that could match when applied, in masking order."""
        if self._search is None:
            return self._join_shortlist(frame, column)
        search_args = [column] if self._at is None else [column, self._at]
        return frame.withColumn("shortlist", self._search(*search_args))

    def _join_shortlist(self, frame: DataFrame, column: str) -> DataFrame:
        """Build ``shortlist`` using joins; duplicate texts are searched only once."""
        entries = self._entries
        keyed = frame.withColumn("_text", digest(column))
        texts = keyed.select("_text", ascii_lower(column).alias("folded")).distinct()
        pairs = _find_candidate_words(
            texts, entries.select("word", "needle").distinct()
        )
        if self._at is None:
            join_keys = ["_text"]
            candidates = skewed_join(pairs, entries, "word")
        else:
            join_keys = ["_text", self._at]
            pairs_with_ts = skewed_join(
                keyed.select(*join_keys).distinct(), pairs, "_text"
            )
            candidates = TimeBuckets(entries, "word", "valid_from").join(
                pairs_with_ts, entries, "word", self._at
            )
        sorted_entries = F.sort_array(F.collect_list(F.struct(*entries.columns)))
        shortlists = candidates.groupBy(*join_keys).agg(
            sorted_entries.alias("shortlist")
        )

        def add_match_flags(entry: Column) -> Column:
            occurs = contains_word(F.col(column), entry["word"])
            return entry.withField("occurs", occurs).withField(
                "is_verbatim", F.lit(False)
            )

        shortlist = F.transform(F.coalesce("shortlist", F.array()), add_match_flags)
        return skewed_join(keyed, shortlists, *join_keys, how="left").select(
            *frame.columns, shortlist.alias("shortlist")
        )


def _build_broadcast_search(
    entries: DataFrame, is_point_in_time: bool, max_entries: int
) -> Callable[..., Column] | None:
    """Collect the entries and build a search function, or return ``None`` if they are too large."""
    word_bytes = F.octet_length("word")
    entry = F.struct(*entries.columns)
    # Null out unusually long words to bound the first collect without measuring the table first.
    bounded = entries.select(F.when(word_bytes <= TYPICAL_WORD_BYTES, entry)).limit(
        max_entries + 1
    )
    collected = bounded.toArrow()[0].combine_chunks()
    if len(collected) > max_entries:
        return None
    if collected.null_count:
        if entries.agg(F.sum(word_bytes)).first()[0] > MAX_SHIPPED_BYTES:
            return None
        collected = entries.select(entry).toArrow()[0].combine_chunks()
    if len(collected) == 0:
        return lambda *_: F.array().cast(candidate_array_type(entries.schema))
    if pc.sum(pc.binary_length(collected.field("word"))).as_py() > MAX_SHIPPED_BYTES:
        return None
    return build_word_search(collected, entries.schema, is_point_in_time)


def _find_candidate_words(texts: DataFrame, words: DataFrame) -> DataFrame:
    """Return the ``_text, word`` pairs where the text contains the word's anchor.

    The anchor is a prefix of the word's longest asterisk-free part, which any match must contain.
    Texts are joined on the hashes of their character n-grams, for every distinct anchor length.
    """
    parts = F.split("needle", rf"\{MASK_CHAR}")
    by_length = F.transform(
        parts, lambda part: F.struct(F.length(part), part.alias("piece"))
    )
    anchor = F.left(F.array_max(by_length)["piece"], F.lit(ANCHOR_LENGTH))
    anchor_lengths = words.agg(F.collect_set(F.length(anchor))).first()[0]

    ngrams = F.regexp_extract_all(
        "folded", F.format_string("(?s)(?=(.{%d}))", "length"), 1
    )
    hashes = F.array_distinct(F.transform(ngrams, lambda ngram: F.xxhash64(ngram)))
    text_ngrams = texts.withColumn("length", F.explode(F.lit(anchor_lengths))).select(
        "_text", F.explode(hashes).alias("anchor")
    )
    word_anchors = words.select("word", F.xxhash64(anchor).alias("anchor"))
    return text_ngrams.join(word_anchors, "anchor").select("_text", "word").distinct()
