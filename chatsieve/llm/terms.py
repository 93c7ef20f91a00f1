"""Hashed term features: tokenization, corpus-level counts and weight lookups."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.llm.batches import lengths_to_offsets, text_chunks, make_text_udf
from chatsieve.llm.hashing import RangeHashes
from chatsieve.llm.rows import left_join_as_struct, unique_column_name
from chatsieve.operators.joins import skewed_join
from chatsieve.sources.workspace import materialize

STEM_LENGTHS = range(3, 10)
# Each broadcast term takes 16 bytes.
MAX_BROADCAST_TERMS = 2_000_000


class TokenizedTexts:
    """A batch of texts tokenized into lowercased words: runs of letters, marks and digits.

    Arrays are flattened across the batch; the words of text ``i`` lie between ``offsets[i]`` and
    ``offsets[i + 1]``.
    """

    def __init__(self, texts: list[str]) -> None:
        code_points = np.frombuffer(
            ("\n".join(texts) + "\n").encode("utf-32-le"), np.uint32
        )
        alphabet = np.flatnonzero(np.bincount(code_points))
        case_fold_table = np.zeros(alphabet[-1] + 1, np.uint64)
        case_fold_table[alphabet] = [
            _fold_case(chr(code_point)) for code_point in alphabet.tolist()
        ]
        case_folded = case_fold_table.take(code_points)
        boundaries = np.flatnonzero(np.diff(case_folded != 0, prepend=False))
        self._starts = boundaries[::2]
        self._stops = boundaries[1::2]
        self._text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        self._hashes = RangeHashes(case_folded)
        self.offsets = np.searchsorted(self._starts, self._text_starts)

    def terms(self) -> np.ndarray:
        """Return the hash of each word."""
        return self._hashes.of(self._starts, self._stops)

    def terms_and_stems(self) -> np.ndarray:
        """Return a row per word: its hash, then the hash of each stem (proper prefix), or zero.

        The lowest bit of a stem's hash comes from the word's hash, which partitions the words
        sharing a prefix into two buckets.
        """
        features = np.zeros((len(self._starts), 1 + len(STEM_LENGTHS)), np.int64)
        features[:, 0] = terms = self.terms()
        for column, length in enumerate(STEM_LENGTHS, 1):
            longer_idx = np.flatnonzero(self._stops - self._starts > length)
            stems = self._hashes.of(
                self._starts[longer_idx], self._starts[longer_idx] + length
            )
            features[longer_idx, column] = stems & ~1 | terms[longer_idx] & 1
        return features

    def span(self, text_idx: int, start: int, stop: int) -> tuple[int, int]:
        """Convert a word range in one text to a code point range with an exclusive end."""
        first_word = self.offsets[text_idx]
        text_start = self._text_starts[text_idx]
        return int(self._starts[first_word + start] - text_start), int(
            self._stops[first_word + stop - 1] - text_start
        )

    def distinct(
        self, hashes: np.ndarray, max_repeats: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort each text's hashes (one row per word), keeping at most ``max_repeats`` of each.

        Returns the flattened hashes and the per-text offsets into them.
        """
        offsets = self.offsets * int(np.prod(hashes.shape[1:]))
        sorted_hashes = hashes.flatten()
        for start, stop in pairwise(offsets.tolist()):
            sorted_hashes[start:stop].sort()
        keep_mask = np.ones(len(sorted_hashes) + max_repeats, bool)
        keep_mask[max_repeats:-max_repeats] = (
            sorted_hashes[max_repeats:] != sorted_hashes[:-max_repeats]
        )
        keep_mask[offsets[:, None] + np.arange(max_repeats)] = True
        keep_idx = np.flatnonzero(keep_mask[:-max_repeats])
        return sorted_hashes[keep_idx], np.searchsorted(keep_idx, offsets)


FeatureExtractor = Callable[[TokenizedTexts], np.ndarray]
WeightLookup = Callable[[np.ndarray], np.ndarray]


def term_counts(
    docs: DataFrame,
    extractor: FeatureExtractor = TokenizedTexts.terms,
    group: Column | int = 0,
    max_repeats: int = 1,
) -> DataFrame:
    """Return partial counts (``uses``) of each ``term``, capped at ``max_repeats`` per text.

    The caller does the final aggregation; a frequent term shuffles only one row per task. Counts
    are computed separately per ``group``, which must be a low-cardinality integer.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group_id in batch["group"].unique():
                chunks = text_chunks(
                    batch["text"].filter(pc.equal(batch["group"], group_id))
                )
                chunk_hashes = (
                    words.distinct(extractor(words), max_repeats)[0]
                    for words in map(TokenizedTexts, chunks)
                )
                nonzero_hashes = np.concatenate(
                    [hashes[hashes != 0] for hashes in chunk_hashes]
                )
                terms, counts = np.unique(nonzero_hashes, return_counts=True)
                group_ids = pa.repeat(group_id, len(terms))
                yield pa.record_batch(
                    {"group": group_ids, "term": terms, "uses": counts}
                )

    texts = docs.select("text", F.lit(group).cast("int").alias("group"))
    return texts.mapInArrow(count_terms, "group INT, term BIGINT, uses BIGINT")


class TermTable:
    """Lookup table from ``term`` to ``weight`` for UDFs that process whole texts.

    Tables of up to ``max_broadcast`` terms are broadcast. A larger table is joined instead, so each
    text receives only the entries for its own words and stems. Both give the same results.
    """

    def __init__(
        self, weights: DataFrame, max_broadcast: int = MAX_BROADCAST_TERMS
    ) -> None:
        self.rows = materialize(
            weights.select("term", F.col("weight").cast("double")), "terms"
        )
        self._shipped = None
        if self.rows.count() <= max_broadcast:
            columns = [column.to_numpy() for column in self.rows.toArrow().columns]
            self._shipped = weights.sparkSession.sparkContext.broadcast(columns)

    def annotate(
        self,
        df: DataFrame,
        text_col: str,
        output_col: str,
        compute: Callable[[TokenizedTexts, WeightLookup], pa.Array],
        result_type: str,
    ) -> DataFrame:
        """Add ``output_col`` with ``compute``'s result per text. Unknown terms have weight zero."""
        if self._shipped is None:
            return self._annotate_by_join(
                df, text_col, output_col, compute, result_type
            )
        broadcast_table = self._shipped

        @F.arrow_udf(result_type)
        def compute_from_broadcast(texts: pa.Array) -> pa.Array:
            return _map_tokenized_chunks(
                texts, _build_weight_lookup(*broadcast_table.value), compute
            )

        return df.withColumn(output_col, compute_from_broadcast(text_col))

    def _annotate_by_join(
        self,
        df: DataFrame,
        text_col: str,
        output_col: str,
        compute: Callable[[TokenizedTexts, WeightLookup], pa.Array],
        result_type: str,
    ) -> DataFrame:
        @F.arrow_udf(result_type)
        def compute_from_entries(texts: pa.Array, entries: pa.Array) -> pa.Array:
            terms, weights = (field.to_numpy() for field in entries.flatten().flatten())
            terms, first_idx = np.unique(terms, return_index=True)
            return _map_tokenized_chunks(
                texts, _build_weight_lookup(terms, weights[first_idx]), compute
            )

        digest = F.xxhash64(text_col)
        lookup_col = unique_column_name(df, f"{output_col}_entries")
        term = F.explode(
            make_text_udf(_extract_all_features, "ARRAY<BIGINT>")(text_col)
        )
        entries = (
            skewed_join(
                df.select(digest.alias("digest"), term.alias("term")), self.rows, "term"
            )
            .groupBy("digest")
            .agg(F.collect_set(F.struct("term", "weight")).alias("entries"))
        )
        joined = left_join_as_struct(df, entries, {"digest": digest}, lookup_col)
        return joined.withColumn(
            output_col, compute_from_entries(text_col, F.col(lookup_col)["entries"])
        ).drop(lookup_col)


def _fold_case(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
    )


def _extract_all_features(texts: list[str]) -> pa.Array:
    words = TokenizedTexts(texts)
    hashes, offsets = words.distinct(words.terms_and_stems())
    return pa.ListArray.from_arrays(offsets, hashes)


def _build_weight_lookup(terms: np.ndarray, weights: np.ndarray) -> WeightLookup:
    index = pd.Index(terms)
    padded_weights = np.append(weights, 0.0)
    return lambda hashes: padded_weights[index.get_indexer(hashes.ravel())].reshape(
        hashes.shape
    )


def _map_tokenized_chunks(
    texts: pa.Array,
    weight_lookup: WeightLookup,
    compute: Callable[[TokenizedTexts, WeightLookup], pa.Array],
) -> pa.Array:
    return pa.concat_arrays(
        [compute(TokenizedTexts(chunk), weight_lookup) for chunk in text_chunks(texts)]
    )
