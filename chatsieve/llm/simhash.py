"""Detect near-duplicate documents by the Hamming distance of their SimHashes (Charikar 2002)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.llm.batches import make_text_udf
from chatsieve.llm.covering import SHARD_SIZE, hamming_edges
from chatsieve.llm.rows import IDENTITY_COLUMNS, identity_columns, repeat_documents
from chatsieve.operators.graphs import connected_components
from chatsieve.operators.joins import skewed_join
from chatsieve.sources.workspace import materialize

SEED = 42
# At distance 4, a fingerprint is replicated to 32 anchors with three blocks and to 188 with two,
# but two blocks give a thousand times as many distinct anchors. At or above this many
# fingerprints, the saved comparisons outweigh the extra replication.
LARGE_CORPUS_THRESHOLD = 100_000_000


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a 64-bit fingerprint of the bits set in over half of the text's shingle hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words`` words
    joined by spaces, or all words if there are fewer, and is hashed with XXH64. Duplicate shingles
    count each time. Returns zero for a null text or one with no words.
    """

    def compute_fingerprints(texts: list[str]) -> pa.Array:
        packed = b"".join(_fingerprint(text, shingle_words) for text in texts)
        return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))

    return make_text_udf(compute_fingerprints, "BIGINT")(text)


@dataclass(frozen=True)
class SimHashDedup:
    """Groups documents by connected components of fingerprints within ``max_distance`` bits.

    Fingerprints are deduplicated first, so exact duplicates add no further cost.
    """

    shingle_words: int = 4
    max_distance: int = 4
    shard_size: int = SHARD_SIZE

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's min id).

        Null texts and texts with no words have fingerprint zero and are matched like any other.
        Duplicate rows are preserved. ``component_id`` is null only if all ids in the group are.
        """
        fingerprints, labels = self._labelled(docs)
        min_ids = labels.groupBy("group").agg(F.min("least_id").alias("component_id"))
        component_ids = skewed_join(labels, min_ids, "group").select(
            "fingerprint", "component_id"
        )
        return skewed_join(
            fingerprints.select("doc_id", "fingerprint"), component_ids, "fingerprint"
        )

    def keep_one_per_group(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to one unchanged row per group, keeping the smallest id (nulls last)."""
        fingerprints, labels = self._labelled(docs)
        sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", *IDENTITY_COLUMNS)
        representatives = (
            skewed_join(fingerprints, labels, "fingerprint")
            .groupBy("group")
            .agg(F.min(sort_key).alias("first"))
            .select(
                *(f"first.{name}" for name in IDENTITY_COLUMNS),
                F.lit(1).alias("copies"),
            )
        )
        return repeat_documents(docs, representatives, "text")

    def _labelled(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return per-row fingerprints, and distinct fingerprints with ``group`` and ``least_id``."""
        fingerprint = simhash("text", self.shingle_words).alias("fingerprint")
        fingerprints = materialize(
            docs.select("doc_id", *identity_columns("text"), fingerprint), "prints"
        )
        distinct_df = materialize(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")),
            "distinct",
        )
        num_blocks = 3 if distinct_df.count() < LARGE_CORPUS_THRESHOLD else 2
        nodes = distinct_df.select(F.col("fingerprint").alias("node"))
        edges = hamming_edges(nodes, self.max_distance, num_blocks, self.shard_size)
        components = connected_components(edges).withColumnRenamed(
            "node", "fingerprint"
        )
        labels = skewed_join(distinct_df, components, "fingerprint", how="left")
        group = F.coalesce("component", "fingerprint").alias("group")
        return fingerprints, labels.select("fingerprint", "least_id", group)


def _fingerprint(text: str, shingle_words: int) -> bytes:
    words = text.encode().lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = b"".join(
        [xxhash.xxh64_digest(b" ".join(shingle), SEED) for shingle in shingles]
    )
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
    return np.packbits(2 * bits.sum(axis=0, dtype=np.uint32) > len(bits)).tobytes()
