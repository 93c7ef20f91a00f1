"""Run the corpus operators on stored tables. Each query takes a session and a data directory."""

from __future__ import annotations

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.llm.batches import lengths_to_offsets
from chatsieve.llm.embedding_dedup import EmbeddingDedup
from chatsieve.llm.entities import PII_DETECTORS
from chatsieve.llm.language import LanguageIdentifier
from chatsieve.llm.line_dedup import remove_repeated_blocks
from chatsieve.llm.presets import training_mixture, training_packer
from chatsieve.llm.sanitising import TERM_KIND, Sanitiser
from chatsieve.llm.simhash import SimHashDedup
from chatsieve.llm.toxicity import ToxicityModel
from chatsieve.llm.warc import WarcArchive
from chatsieve.sources.workspace import create_scratch_folder

TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the Parquet file or directory ``<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages, with 25% of labels ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(4) == 2
    model = ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        _format_structs(F.col("passages"), "start", "end").alias("passages"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the blocks of lines that appear in an earlier document."""
    docs = read_table(spark, data_dir, "documents")
    return remove_repeated_blocks(docs).select("doc_id", "text", "lines_removed")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII and sensitive term spans, formatted as ``kind:start:end``.

    The counts and ``base_sha256`` cover only the pattern matches, which do not depend on the rest
    of the corpus and so can be compared between runs.
    """

    def count_spans(kind: str) -> Column:
        spans = F.filter("spans", lambda span: span["kind"] == kind)
        return F.size(spans).cast("bigint").alias(f"n_{kind}")

    entities = F.filter("spans", lambda span: span["kind"] != TERM_KIND)
    sanitised = Sanitiser().sanitise(read_table(spark, data_dir, "documents"))
    return sanitised.select(
        "doc_id",
        *(count_spans(detector.kind) for detector in PII_DETECTORS),
        F.sha2(_format_structs(entities, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_structs(F.col("spans"), "kind", "start", "end").alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with 20% of documents ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and its near-duplicate group."""
    groups = SimHashDedup().groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return piece_checksums(
        training_packer().pieces(read_table(spark, data_dir, "documents"))
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's group and its count of near-duplicates with the same label."""
    return EmbeddingDedup().groups(read_table(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    plan = training_mixture().plan(read_table(spark, data_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a scratch WARC archive, then read it back and list its contents."""
    archive = WarcArchive(create_scratch_folder(spark, "archive"))
    return archive.write(read_table(spark, data_dir, "pages")).inventory()


def piece_checksums(pieces: DataFrame) -> DataFrame:
    """Replace each piece's ids with their CRC-32, computed over little-endian 32-bit values."""

    @F.arrow_udf("BIGINT")
    def checksum(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().to_numpy().astype("<i4", copy=False)
        spans = pairwise(lengths_to_offsets(id_lists.value_lengths()).tolist())
        return pa.array(
            [zlib.crc32(ids[start:stop]) for start, stop in spans], pa.int64()
        )

    ids_crc32 = checksum("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        ids_crc32,
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
    )


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _format_structs(structs: Column, *fields: str) -> Column:
    """Format structs as a string, with colons between fields and commas between structs."""
    items = F.transform(
        structs, lambda item: F.concat_ws(":", *(item[name] for name in fields))
    )
    return F.array_join(items, ",")
