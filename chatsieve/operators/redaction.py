"""Masking outside the message pipeline: ad hoc redactions and long documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.functions.text import (
    MASK_CHAR,
    count_substring,
    contains_word,
    mask_word,
)
from chatsieve.operators.dictionary import Dictionary


def redact_per_word(
    df: DataFrame, words: Sequence[str], column: str = "text"
) -> DataFrame:
    """Return one row per text and matching ``word``, with only that word masked.

    Intended for a small number of literals, as each becomes a constant pattern in generated code.
    """
    text = F.col(column)

    def redact_word(word: Column) -> Column:
        masked = F.struct(word.alias("word"), mask_word(text, word).alias("text"))
        return F.when(contains_word(text, word), masked)

    redactions = F.array(*(redact_word(F.lit(word)) for word in dict.fromkeys(words)))
    return (
        df.withColumn("_redaction", F.explode(redactions))
        .filter(F.col("_redaction.word") != "")
        .withColumns(
            {"word": F.col("_redaction.word"), column: F.col("_redaction.text")}
        )
        .drop("_redaction")
    )


def mask_and_count(
    df: DataFrame, dictionary: Dictionary, column: str = "text"
) -> DataFrame:
    """Mask ``column`` and add ``masked_units``, the number of asterisks added by masking."""
    original, masked = F.col(column), F.col("_masked")
    masked_units = count_substring(masked, F.lit(MASK_CHAR)) - count_substring(
        original, F.lit(MASK_CHAR)
    )
    return (
        dictionary.mask(df, column, into="_masked")
        .withColumns(
            {
                column: masked,
                "masked_units": F.when(masked != original, masked_units).otherwise(0),
            }
        )
        .drop("_masked")
    )
