"""Distinguish short boilerplate lines from lines that repeat across documents by chance.

Under a unigram model with independent words, the expected count of a k-word line is the number of
k-word lines in the corpus times the product of its words' relative frequencies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsieve.llm.batches import slice_by_bytes, text_chunks, make_text_udf
from chatsieve.llm.terms import TokenizedTexts
from chatsieve.operators.joins import skewed_join
from chatsieve.sources.workspace import drop_materialized, materialize

# Words are not fully independent, so in a large corpus a small lift does not imply boilerplate.
MIN_LIFT = 4
MAX_P_VALUE = 1e-4

_COUNT_CHUNK_BYTES = 1 << 23


def filter_significant_repeats(lines_df: DataFrame, docs_df: DataFrame) -> DataFrame:
    """Materialize the rows whose ``line`` has significantly more ``repeats`` than expected.

    The count must be at least ``MIN_LIFT`` times that expected from ``docs_df``, with a Poisson
    tail probability of at most ``MAX_P_VALUE``. A line with no words is treated as a single word
    that occurs nowhere else.
    """
    counts_df = materialize(_count_words_and_line_lengths(docs_df), "tally")
    word_counts_df = counts_df.filter("is_word").select(
        F.col("key").alias("term"), "uses"
    )
    length_counts_df = counts_df.filter("NOT is_word").select(
        F.col("key").alias("length"), F.col("uses").alias("peers")
    )
    total_words = F.lit(word_counts_df.agg(F.sum("uses")).first()[0] or 1)

    repeats = F.col("repeats")
    term = F.explode_outer(make_text_udf(_extract_terms, "ARRAY<BIGINT>")("line"))
    term_prob = F.coalesce("uses", repeats + 1) / total_words
    expected = F.coalesce("peers", repeats + 1) * F.col("share")
    # Chernoff bound on the Poisson tail.
    log_p_value = repeats - expected - repeats * F.log(repeats / expected)
    boilerplate_df = materialize(
        skewed_join(
            lines_df.withColumn("term", term), word_counts_df, "term", how="left"
        )
        .groupBy(*lines_df.columns)
        .agg(F.count("term").alias("length"), F.product(term_prob).alias("share"))
        .join(F.broadcast(length_counts_df), "length", "left")
        .filter(
            (repeats >= MIN_LIFT * expected) & (log_p_value <= math.log(MAX_P_VALUE))
        )
        .select(*lines_df.columns),
        "boilerplate",
    )
    drop_materialized(counts_df)
    return boilerplate_df


def _extract_terms(lines: list[str]) -> pa.Array:
    tokens = TokenizedTexts(lines)
    return pa.ListArray.from_arrays(tokens.offsets, tokens.terms())


def _count_words_and_line_lengths(docs_df: DataFrame) -> DataFrame:
    """Count the ``uses`` of each ``key``: a word hash if ``is_word``, else a line's word count."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            part
            for batch in batches
            for part in slice_by_bytes(batch["text"], _COUNT_CHUNK_BYTES)
        ):
            terms, line_lengths = [], []
            for chunk in text_chunks(texts):
                tokens = TokenizedTexts("\n".join(chunk).split("\n"))
                terms.append(tokens.terms())
                line_lengths.append(np.diff(np.unique(tokens.offsets)))
            for is_word, key_arrays in ((True, terms), (False, line_lengths)):
                keys, counts = np.unique(np.concatenate(key_arrays), return_counts=True)
                is_word_flags = pa.repeat(is_word, len(keys))
                yield pa.record_batch(
                    {"is_word": is_word_flags, "key": keys, "uses": counts}
                )

    partial_counts_df = docs_df.select("text").mapInArrow(
        count_batches, "is_word BOOLEAN, key BIGINT, uses BIGINT"
    )
    return partial_counts_df.groupBy("is_word", "key").agg(F.sum("uses").alias("uses"))
