"""Mix sources to target weights using weighted sampling without replacement.

Each source is repeated for as many full epochs as fit in its budget. For the remainder, each
document draws an exponential key divided by its quality, and the smallest keys are selected until
the budget is exhausted (Efraimidis and Spirakis 2006). Sizes and budgets are word counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.llm.batches import make_text_udf
from chatsieve.llm.rows import (
    IDENTITY_COLUMNS,
    left_join_as_struct,
    identity_columns,
    repeat_documents,
)
from chatsieve.operators.ordered import (
    partition_by_range,
    with_row_index,
    with_preceding,
)
from chatsieve.sources.workspace import materialize

MIN_QUALITY = 1e-6

_CONTENT_COLUMNS = ("source", "text")
_NON_LETTER_BYTES = bytes(byte for byte in range(128) if not chr(byte).isalpha())


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Return an expression that assigns ``weights`` round-robin to sources ordered by name."""
    return F.lit([float(weight) for weight in weights])[
        (F.col("rank") % len(weights)).cast("int")
    ]


@dataclass(frozen=True)
class Mixture:
    """Defines how much of each ``source`` is sampled into a training mix.

    ``weight``: an expression over a source's name (``source``), ``source_size`` and ``rank`` by
    name (zero-based, nulls last). A null or negative weight excludes the source.
    ``scale``: the size of the mix as a multiple of the corpus size.
    ``max_epochs``: caps each target at this multiple of its source size; the excess is
    redistributed to the other sources.
    ``quality``: an expression for a document's sampling weight in the partial epoch. Defaults to
    the squared fraction of letters in its words. Null or tiny values count as ``MIN_QUALITY``.
    """

    weight: Column
    scale: float = 1.0
    max_epochs: int = 2
    quality: Column | None = None
    seed: int = 0

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return the sampling plan, with one row per input row.

        The columns are ``doc_id``, ``source``, ``size``, ``source_size``, the source's ``target``,
        and the number of ``copies`` and words ``taken``. Documents are never split, so each source
        is within half a document of its target. Sampling depends only on the rows and the seed.

        A null source is treated as a separate source, and a null text has size 0. Duplicate rows
        are counted individually.
        """
        sampled_words = (F.col("copies") * F.col("size")).alias("taken")
        columns = ("doc_id", "source", "size", "source_size", "target", "copies")
        return self._draw(docs).select(*columns, sampled_words)

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mix: each row, unchanged, repeated as many times as ``plan`` specifies."""
        copy_counts = (
            self._draw(docs)
            .groupBy(*IDENTITY_COLUMNS)
            .agg(F.sum("copies").alias("copies"))
        )
        return repeat_documents(docs, copy_counts, *_CONTENT_COLUMNS)

    def _draw(self, docs: DataFrame) -> DataFrame:
        keyed, order = partition_by_range(
            self._keyed(docs), ["source"], ["key", *IDENTITY_COLUMNS]
        )
        running_totals = with_preceding(
            keyed, "before", F.sum, F.col("size"), ["source"], order
        )
        joined = left_join_as_struct(
            running_totals, self._targets(keyed), {"source": F.col("source")}, "budget"
        )
        source_size = F.col("budget.source_size")
        target = F.col("budget.target")
        epochs = F.floor(target / F.greatest(source_size, F.lit(1)))
        midpoint = F.coalesce("before", F.lit(0)) + F.col("size") / 2
        copies = epochs + (midpoint < target - epochs * source_size).cast("bigint")
        return joined.withColumns(
            {"source_size": source_size, "target": target, "copies": copies}
        )

    def _keyed(self, docs: DataFrame) -> DataFrame:
        stats = make_text_udf(
            _compute_text_stats, "STRUCT<size: BIGINT, letters: DOUBLE>"
        )("text")
        quality = F.pow(stats["letters"], 2) if self.quality is None else self.quality
        scored = docs.select(
            "doc_id",
            "source",
            *identity_columns(*_CONTENT_COLUMNS),
            stats["size"].alias("size"),
            F.nanvl(quality.cast("double"), F.lit(0.0)).alias("quality"),
        )
        random_bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(self.seed), *IDENTITY_COLUMNS), 12
        )
        sampling_key = -F.log((random_bits + 0.5) / 2**52) / F.greatest(
            "quality", F.lit(MIN_QUALITY)
        )
        return scored.withColumn("key", sampling_key).drop("quality")

    def _targets(self, docs: DataFrame) -> DataFrame:
        """Compute ``source_size`` and ``target`` per ``source``, for any number of sources."""
        sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
        sizes = sizes.withColumn("is_unnamed", F.col("source").isNull())
        sizes, name_order = partition_by_range(sizes, [], ["is_unnamed", "source"])
        weight = F.greatest(self.weight.cast("double"), F.lit(0.0)).alias("weight")
        ranked = with_row_index(sizes, "rank", [], name_order)
        sources = materialize(ranked.select("source", "source_size", weight), "sources")

        cap = F.col("source_size") * float(self.max_epochs)
        words_per_weight = 0.0
        while (
            updated := self._reshared(sources, cap, words_per_weight)
        ) > words_per_weight:
            words_per_weight = updated
        return sources.withColumn(
            "target", F.least(cap, F.col("weight") * words_per_weight)
        )

    def _reshared(
        self, sources: DataFrame, cap: Column, words_per_weight: float
    ) -> float:
        """Recompute the words per unit of weight after capping the sources that exceed ``cap``."""
        is_capped = F.col("weight") * words_per_weight > cap
        capped_words = F.sum(F.when(is_capped, cap).otherwise(0.0))
        uncapped_weight = F.sum(F.when(~is_capped, F.col("weight")))
        budget = F.sum("source_size") * float(self.scale)
        return (
            sources.agg(F.try_divide(budget - capped_words, uncapped_weight)).first()[0]
            or 0.0
        )


def _compute_text_stats(texts: list[str]) -> pa.Array:
    """Return each text's word count (split on ASCII whitespace) and letter ratio of word bytes."""
    stats = []
    for text in texts:
        words = text.encode().split()
        word_bytes = b"".join(words)
        letter_count = len(word_bytes.translate(None, _NON_LETTER_BYTES))
        stats.append((len(words), letter_count / max(len(word_bytes), 1)))
    return pa.array(stats, pa.struct({"size": pa.int64(), "letters": pa.float64()}))
