"""Pack documents into training sequences, keeping similar documents adjacent.

Each document's tokens are hashed into a short vector, whose principal components determine its
position on a Hilbert curve. Documents are concatenated in that order and split at sequence
boundaries, so only the final sequence needs padding. The ordering is computed on narrow rows;
tokens are materialized once and shuffled once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.llm.batches import lengths_to_offsets, slice_by_bytes
from chatsieve.llm.hashing import splitmix64_finalize
from chatsieve.llm.hilbert import fit_curve
from chatsieve.llm.rows import IDENTITY_COLUMNS, identity_columns
from chatsieve.llm.tokens import Vocabulary, build_encoder
from chatsieve.operators.ordered import (
    SlicedOrder,
    partition_by_range,
    with_row_index,
    with_preceding,
)
from chatsieve.sources.workspace import materialize

VECTOR_WIDTH = 64
# Tokenization speeds up as a task caches words, so small input splits are coalesced to this size.
BYTES_PER_TASK = 128 << 20

_BATCH_BYTES = 6 << 20
_HASH_BUCKETS = 16 * VECTOR_WIDTH


@dataclass(frozen=True)
class SequencePacker:
    """Packs sequences of ``sequence_length`` ids, in Hilbert order over ``dimensions`` axes."""

    vocabulary: Vocabulary
    sequence_length: int = 4096
    dimensions: int = 4

    def pieces(self, docs: DataFrame) -> DataFrame:
        """Split documents at sequence boundaries and return one row per piece.

        ``doc_id``, ``copy`` and ``doc_tokens`` describe the document, including its end token.
        ``start``, ``length`` and ``ids`` describe the piece, and ``sequence_id`` and ``offset``
        give its output position. Both are zero-based and leave no gaps.

        A null or empty text yields only the end token. Rows with the same id and text are numbered
        by ``copy``, and each copy number is ordered along the curve separately, so that copies of
        a document are not adjacent. Ties on the curve are broken by a hash of id and text.
        """
        id_type = self.vocabulary.id_type()
        encoded = materialize(self._encoded(docs, id_type), "tokens")
        positioned = encoded.select("row", "doc_id", "doc_tokens", "ids").join(
            self._positions(encoded), "row"
        )

        seq_len = self.sequence_length
        doc_start = F.col("position")
        doc_stop = doc_start + F.col("doc_tokens")
        sequence_ids = F.sequence(
            _int_div(doc_start, seq_len), _int_div(doc_stop - 1, seq_len)
        )
        global_start = F.greatest(doc_start, F.col("sequence_id") * seq_len)
        start = global_start - doc_start
        length = F.least(doc_stop, (F.col("sequence_id") + 1) * seq_len) - global_start
        first_byte = start * id_type.itemsize + 1
        num_bytes = length * id_type.itemsize
        packed = F.substring("ids", first_byte.cast("int"), num_bytes.cast("int"))
        return positioned.withColumn("sequence_id", F.explode(sequence_ids)).select(
            "doc_id",
            "copy",
            "doc_tokens",
            start.alias("start"),
            length.alias("length"),
            _unpack_token_ids(packed, id_type).alias("ids"),
            "sequence_id",
            (global_start % seq_len).alias("offset"),
        )

    def sequences(self, pieces: DataFrame, pad_id: int = 0) -> DataFrame:
        """Concatenate ``pieces`` into rows of ``sequence_id``, ``ids`` and piece start ``offsets``.

        A sequence is padded to ``sequence_length`` unless its length is already a power of two.
        """
        parts = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
        num_tokens = F.col("used")
        pad_length = F.when(F.bit_count(num_tokens) == 1, 0).otherwise(
            self.sequence_length - num_tokens
        )
        ids = F.concat(
            F.flatten("parts.ids"),
            F.array_repeat(F.lit(pad_id), pad_length.cast("int")),
        )
        return (
            pieces.groupBy("sequence_id")
            .agg(parts, F.sum("length").alias("used"))
            .select(
                "sequence_id", ids.alias("ids"), F.col("parts.offset").alias("offsets")
            )
        )

    def _encoded(self, docs: DataFrame, id_type: np.dtype) -> DataFrame:
        """Tokenize each row, giving it a unique row id, packed ``ids`` and a hashed ``vector``."""
        definition = docs.sparkSession.sparkContext.broadcast(
            self.vocabulary.definition
        )
        by_word = self.vocabulary.by_word
        end_token = np.array([self.vocabulary.end_id], id_type).tobytes()

        @F.arrow_udf("STRUCT<ids: BINARY, vector: BINARY>")
        def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = build_encoder(definition.value, by_word)
            for texts in chain.from_iterable(
                slice_by_bytes(batch, _BATCH_BYTES) for batch in batches
            ):
                token_ids = encode(texts)
                rows = [
                    (
                        ids.astype(id_type).tobytes() + end_token,
                        _hash_token_features(ids),
                    )
                    for ids in token_ids
                ]
                # Arrow would otherwise retain the word tables' memory for the worker's lifetime.
                pa.default_memory_pool().release_unused()
                yield pa.array(
                    rows, pa.struct({"ids": pa.binary(), "vector": pa.binary()})
                )

        tokens = tokenize("text").alias("tokens")
        tokenized = _coalesce_partitions(docs).select(
            "doc_id", *identity_columns("text"), tokens
        )
        return tokenized.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            *IDENTITY_COLUMNS,
            "tokens.*",
            _int_div(F.octet_length("tokens.ids"), id_type.itemsize).alias(
                "doc_tokens"
            ),
        )

    def _positions(self, encoded: DataFrame) -> DataFrame:
        """Return the ``copy`` number and global ``position`` of the first token of each ``row``."""
        hilbert_key = fit_curve(encoded.select("vector"), VECTOR_WIDTH, self.dimensions)
        keyed = encoded.select(
            "row", *IDENTITY_COLUMNS, "doc_tokens", hilbert_key("vector").alias("key")
        )
        # Row ids are consecutive within a task, so their upper bits define slices of bounded size.
        row_order = SlicedOrder(("row",), F.shiftright("row", 20))
        numbered = with_row_index(keyed, "copy", IDENTITY_COLUMNS, row_order)
        partitioned, order = partition_by_range(
            numbered, [], ["copy", "key", *IDENTITY_COLUMNS]
        )
        running_totals = with_preceding(
            partitioned, "position", F.sum, F.col("doc_tokens"), [], order
        )
        return running_totals.select(
            "row", "copy", F.coalesce("position", F.lit(0)).alias("position")
        )


def _coalesce_partitions(docs: DataFrame) -> DataFrame:
    """Reduce the partition count without a shuffle, but not below one partition per core."""
    size_bytes = int(docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    num_partitions = max(
        docs.sparkSession.sparkContext.defaultParallelism, size_bytes // BYTES_PER_TASK
    )
    return docs.coalesce(min(num_partitions, 2**31 - 1))


def _hash_token_features(ids: np.ndarray) -> bytes:
    """Apply signed feature hashing to sqrt-scaled token counts; return an int8 unit vector."""
    buckets = splitmix64_finalize(ids.astype(np.uint64)).view(np.int64) & (
        _HASH_BUCKETS - 1
    )
    sqrt_counts = np.sqrt(np.bincount(buckets, minlength=_HASH_BUCKETS))
    positive, negative = sqrt_counts.reshape(2, -1, VECTOR_WIDTH).sum(axis=1)
    vector = positive - negative
    return (
        np.rint(127 * vector / max(np.sqrt(vector @ vector), 1e-9))
        .astype(np.int8)
        .tobytes()
    )


def _int_div(value: Column, divisor: int) -> Column:
    return F.call_function("div", value, F.lit(divisor))


def _unpack_token_ids(packed: Column, id_type: np.dtype) -> Column:
    @F.arrow_udf("ARRAY<INT>")
    def unpack(pieces: pa.Array) -> pa.Array:
        values = pieces.to_pylist()
        offsets = lengths_to_offsets(
            [len(value) // id_type.itemsize for value in values]
        )
        ids = np.frombuffer(b"".join(values), id_type).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, ids)

    return unpack(packed)
