"""Language identification with a byte-level convolutional network."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.llm.batches import (
    lengths_to_offsets,
    list_element_indices,
    make_text_udf,
)
from chatsieve.llm.byte_network import PADDING, Architecture, ByteNetwork
from chatsieve.llm.rows import balanced_sample

UNDETERMINED = "und"
WINDOWS_PER_EXAMPLE = 4

_PREDICTION_TYPE = "STRUCT<lang_pred: STRING, score: DOUBLE>"
_ARROW_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier whose network has one output class per entry in ``languages``."""

    languages: tuple[str, ...]
    network: ByteNetwork | None
    shape: Architecture

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        max_examples: int = 10_000,
        shape: Architecture = Architecture(),
    ) -> LanguageIdentifier:
        """Train on the ``text`` and ``lang`` of at most ``max_examples`` documents.

        Documents are sampled by hash, balanced across languages, and only a few windows of each
        are collected to the driver. Rows with a null ``lang`` or no letters are ignored, and
        duplicate rows count once.
        """
        examples = _sample_training_windows(docs_df, max_examples, shape)
        languages = tuple(sorted({language for language, _ in examples}))
        if not languages:
            return cls(languages, None, shape)
        windows = np.frombuffer(b"".join(sample for _, sample in examples), np.uint8)
        labels = np.repeat(
            [languages.index(lang) for lang, _ in examples], WINDOWS_PER_EXAMPLE
        )
        network = ByteNetwork(shape, len(languages)).fit(
            windows.reshape(-1, shape.span), labels
        )
        return cls(languages, network, shape)

    def predict(self, docs_df: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its probability ``score``, using only the ``text`` column.

        Probabilities are averaged over all windows of the text, weighted by letter count, and ties
        are broken alphabetically. Null texts and texts with no letters get ``und`` with score 0, as
        do all texts if no language was learned.
        """
        prediction = self._prediction()
        return docs_df.withColumns(
            {name: prediction[name] for name in ("lang_pred", "score")}
        )

    def keep_recognised(self, docs_df: DataFrame, min_score: float = 0.4) -> DataFrame:
        """Filter to rows whose language score is above ``min_score``, leaving them unchanged.

        If no language was learned, only texts with no letters are dropped.
        """
        if self.network is None:
            return docs_df.filter(_has_letter())
        return docs_df.filter(self._prediction()["score"] > min_score)

    def _prediction(self) -> Column:
        if self.network is None:
            return F.struct(F.lit(UNDETERMINED), F.lit(0.0)).cast(_PREDICTION_TYPE)
        predict = partial(_predict, self.network, self.languages, self.shape)
        return make_text_udf(predict, _PREDICTION_TYPE)("text")


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _sample_training_windows(
    docs_df: DataFrame, limit: int, shape: Architecture
) -> list[tuple[str, bytes]]:
    """Collect sorted (language, evenly spaced windows) pairs for up to ``limit`` documents."""

    def sample_windows(texts: list[str]) -> pa.Array:
        windows, window_counts = _split_into_windows(texts, shape)
        window_idx = (
            np.arange(WINDOWS_PER_EXAMPLE)
            * window_counts[:, None]
            // WINDOWS_PER_EXAMPLE
        )
        samples = windows[lengths_to_offsets(window_counts)[:-1, None] + window_idx]
        return pa.array([sample.tobytes() for sample in samples], pa.binary())

    labelled_df = docs_df.select(
        "lang", "text", F.xxhash64("doc_id").alias("draw")
    ).dropna(subset="lang")
    keys_df = labelled_df.select("lang", "draw").distinct()
    sampled_keys_df = balanced_sample(keys_df, F.col("draw"), limit, F.col("lang"))
    samples_df = (
        labelled_df.join(F.broadcast(sampled_keys_df), ["lang", "draw"])
        .filter(_has_letter())
        .withColumn("sample", make_text_udf(sample_windows, "BINARY")("text"))
        .groupBy("lang", "draw")
        .agg(F.min("sample").alias("sample"))
    )
    return sorted((row.lang, bytes(row.sample)) for row in samples_df.collect())


def _split_into_windows(
    texts: list[str], shape: Architecture
) -> tuple[np.ndarray, np.ndarray]:
    """Return consecutive byte windows covering the lowercased texts, and the count per text."""
    encoded = [b" " + text.lower().encode() for text in texts]
    window_counts = np.array(
        [-(-len(data) // shape.window) for data in encoded], np.int64
    )
    padding = bytes([PADDING]) * shape.span
    buffer = np.frombuffer(padding.join([*encoded, padding]), np.uint8)
    text_idx, window_idx = list_element_indices(window_counts)
    starts = (
        lengths_to_offsets([len(data) + shape.span for data in encoded])[text_idx]
        + window_idx * shape.window
    )
    return sliding_window_view(buffer, shape.span)[starts], window_counts


def _predict(
    network: ByteNetwork,
    languages: tuple[str, ...],
    shape: Architecture,
    texts: list[str],
) -> pa.Array:
    windows, window_counts = _split_into_windows(texts, shape)
    trimmed = windows[:, : shape.window]
    is_letter = ((trimmed >= ord("a")) & (trimmed <= ord("z"))) | (
        (trimmed >= 0x80) & (trimmed != PADDING)
    )
    weighted_probs = network.probabilities(windows) * is_letter.sum(
        axis=1, keepdims=True
    )
    predictions = [
        (
            (languages[scores.argmax()], scores.max() / scores.sum())
            if any(map(str.isalpha, text))
            else (UNDETERMINED, 0.0)
        )
        for text, scores in zip(
            texts,
            np.add.reduceat(weighted_probs, lengths_to_offsets(window_counts)[:-1]),
        )
    ]
    return pa.array(predictions, _ARROW_PREDICTION_TYPE)
