"""Text masking and tokenization.

Forbidden words are matched as literal substrings, including inside longer words, left to right
without overlap. Matching is case-insensitive for ASCII letters only and Unicode is not normalized.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

MASK_CHAR = "*"


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing each malformed sequence with U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def utf16_length(text: Column) -> Column:
    """Return the length in UTF-16 code units; most emoji count as two."""
    return F.shiftright(F.octet_length(F.encode(text, "UTF-16BE")), 1)


def count_substring(text: Column, part: Column) -> Column:
    """Count exact, non-overlapping occurrences of a non-empty ``part``, left to right."""
    removed_bytes = F.octet_length(text) - F.octet_length(F.replace(text, part))
    return F.call_function("div", removed_bytes, F.octet_length(part))


def letter_tokens(text: Column | str) -> Column:
    """Split text into maximal runs of Unicode letters, lowercasing ASCII. Never returns null."""
    return F.regexp_extract_all(
        ascii_lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}+"), 0
    )


def word_pattern(word: Column) -> Column:
    """Build a regex matching ``word`` literally; Java's ``(?i)`` ignores case for ASCII only."""
    escaped = F.replace(word, F.lit(r"\E"), F.lit(r"\E\\E\Q"))
    return F.concat(F.lit(r"(?i)\Q"), escaped, F.lit(r"\E"))


def contains_word(text: Column, word: Column) -> Column:
    """Return whether ``word`` occurs in ``text``."""
    return F.regexp_like(text, word_pattern(word))


def build_mask(word: Column) -> Column:
    """Build the mask for a word: one asterisk per UTF-16 code unit."""
    return F.repeat(F.lit(MASK_CHAR), utf16_length(word))


def mask_word(text: Column, word: Column) -> Column:
    """Replace every match of ``word`` with asterisks."""
    return F.regexp_replace(text, word_pattern(word), build_mask(word))


def mask_sequentially(text: Column, candidates: Column) -> Column:
    """Mask a dictionary's candidate words in order, applying each to the previous result.

    Order matters: masking ``her`` before ``the`` turns ``there`` into ``t***e``, whereas a single
    regex matching both words would give ``***re``.
    """

    def apply_mask(masked: Column, entry: Column) -> Column:
        verbatim = F.replace(masked, entry["needle"], entry["stars"])
        case_insensitive = F.regexp_replace(
            masked, word_pattern(entry["needle"]), entry["stars"]
        )
        return F.when(entry["is_verbatim"], verbatim).otherwise(case_insensitive)

    return F.aggregate(candidates, text, apply_mask)


def would_mask(candidates: Column) -> Column:
    """Return whether ``mask_sequentially`` would change the text.

    The first word that occurs in a text always changes it, unless that word is all asterisks.
    """
    return F.exists(
        candidates, lambda entry: entry["occurs"] & (entry["word"] != entry["stars"])
    )


def measure_masking_steps(
    text: Column,
    candidates: Column,
    metric_fn: Callable[[Column, Column], Column],
    data_type: str,
) -> Column:
    """Evaluate ``metric_fn(current_text, needle)`` before each step of ``mask_sequentially``.

    Both arguments of ``metric_fn`` have their ASCII letters lowercased, so it can compare them
    exactly. Returns an array of ``(word, occurs, value)`` with values of ``data_type``, or null
    if there are no candidates.
    """

    def measure_and_mask(acc: Column, entry: Column) -> Column:
        current_text = acc["text"]
        needle = entry["needle"]
        step = F.struct(
            entry["word"], entry["occurs"], metric_fn(current_text, needle)
        ).cast(step_type)
        return F.struct(
            F.replace(current_text, needle, entry["stars"]).alias("text"),
            F.array_append(acc["turns"], step).alias("turns"),
        )

    step_type = f"struct<word: string, occurs: boolean, value: {data_type}>"
    empty_steps = F.array().cast(f"array<{step_type}>")
    initial = F.struct(ascii_lower(text).alias("text"), empty_steps.alias("turns"))
    steps = F.aggregate(candidates, initial, measure_and_mask, lambda acc: acc["turns"])
    return F.when(F.size(candidates) > 0, steps)
