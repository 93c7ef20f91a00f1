"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the table directory.
All stages except the last return documents with the same columns as their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.llm.language import LanguageIdentifier
from chatsieve.llm.line_dedup import remove_repeated_blocks
from chatsieve.llm.presets import training_mixture, training_packer
from chatsieve.llm.queries import piece_checksums, read_table
from chatsieve.llm.rows import unique_column_name
from chatsieve.llm.simhash import SimHashDedup
from chatsieve.sources.workspace import drop_materialized, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop texts in unknown languages."""
    return LanguageIdentifier.fit(docs).keep_recognised(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in earlier documents, and drop any document this leaves empty."""
    removed_count_col = unique_column_name(docs, "lines_removed")
    is_edited = F.col(removed_count_col) > 0
    return (
        remove_repeated_blocks(docs, count_as=removed_count_col)
        .filter(~is_edited | (F.col("text") != ""))
        .withColumn(
            "n_chars", F.when(is_edited, F.length("text")).otherwise(F.col("n_chars"))
        )
        .drop(removed_count_col)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of SimHash near-duplicates."""
    return SimHashDedup().keep_one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share; repeated documents keep their id."""
    return training_mixture().apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents, including repeats, into chunks packed into full training sequences."""
    return piece_checksums(training_packer().pieces(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_index, (name, stage) in enumerate(STAGES):
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir), name)
        if stage_index:
            drop_materialized(previous_docs)
    return docs
