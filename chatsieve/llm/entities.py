"""PII detection with regular expressions and checksums, using only native Spark expressions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatsieve.functions.arrays import let, prefix_scan

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]++"


@dataclass(frozen=True)
class Detector:
    """Detects one sensitive entity type as leftmost, non-overlapping matches of a Java ``pattern``.

    A match that fails ``is_valid`` is dropped without retrying a shorter match. Matches with the
    same ``canonical`` form are the same entity. ``clue`` is a cheaper prefilter regex that must
    match every text in which ``pattern`` matches.
    """

    kind: str
    pattern: str
    clue: str = ""
    is_valid: Callable[[Column], Column] = F.isnotnull
    canonical: Callable[[Column], Column] = F.lower

    def find(self, text: Column) -> Column:
        """Return the valid matches in ``find_matches`` format, or an empty array for null text."""
        valid_matches = F.filter(
            find_matches(text, self.pattern),
            lambda match: self.is_valid(match["value"]),
        )
        return F.when(text.rlike(self.clue), valid_matches).otherwise(F.array())


def find_matches(text: Column, pattern: str) -> Column:
    """Return each match's ``value`` with its ``start`` and ``end`` offsets in code points."""

    def compute_spans(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]
        deltas = F.transform(
            values, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return F.transform(
            prefix_scan(deltas, lambda acc, delta: acc + delta),
            lambda end, index: F.struct(
                values[index].alias("value"),
                (end - F.length(values[index])).alias("start"),
                end.alias("end"),
            ),
        )

    values = F.regexp_extract_all(text, F.lit(pattern), 0).alias("values")
    return let(F.struct(values, F.split(text, pattern).alias("gaps")), compute_spans)


def extract_lowercase_words(text: Column) -> Column:
    """Tokenize the text into lowercase runs of letters, combining marks and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: (octet.try_cast("int") <= 255).eqNullSafe(True)
    )


def _is_card_number(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def add_digit(acc: Column, position: Column) -> Column:
            weighted = F.substring(digits, -position, 1).cast("int") * (
                2 - position % 2
            )
            return acc + F.when(weighted > 9, weighted - 9).otherwise(weighted)

        checksum = F.aggregate(
            F.sequence(F.lit(1), F.length(digits)), F.lit(0), add_digit
        )
        return F.when(F.length(digits).between(12, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(value), passes_luhn)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# The possessive quantifiers and lookbehinds do not change what matches. On very long runs of
# letters or digits, they prevent stack overflows and retrying the match at every character.
_EMAIL_LOCAL_CHAR = r"[A-Za-z0-9._%+-]"
PII_DETECTORS = (
    Detector(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
    ),
    Detector("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"\.[0-9]", _is_ip_address),
    Detector(
        "card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9]", _is_card_number, _extract_digits
    ),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        r"\+[0-9]",
        _is_phone_number,
        _extract_digits,
    ),
)
