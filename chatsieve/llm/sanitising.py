"""Redact PII and the correlated terms that could reveal it (based on Sanchez and Batet 2016).

Masking an address is of little use if a nickname that always co-occurs with it remains. The
disclosure risk of a term t for an entity e is PMI(e; t) / IC(e): 0 if the two are independent,
and 1 if t occurs only together with e. Both quantities are estimated from the corpus itself.
Everything here is a DataFrame expression, so no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.functions.arrays import let, prefix_scan
from chatsieve.llm.entities import (
    PII_DETECTORS,
    WORD_PATTERN,
    Detector,
    extract_lowercase_words,
    find_matches,
)
from chatsieve.llm.families import cluster_near_duplicates
from chatsieve.llm.rows import left_join_as_struct, unique_column_name
from chatsieve.operators.joins import skewed_join
from chatsieve.sources.workspace import drop_materialized, materialize

TERM_KIND = "term"

_ENTITY_KEY = ("kind", "entity")


@dataclass(frozen=True)
class Sanitiser:
    """Redacts detected entities and the terms with a high disclosure risk for them.

    A term co-occurs with an entity if both appear in the same document, at any distance.

    ``min_support``: minimum number of texts in which they must co-occur. A text and all its
    exact and near duplicates count once.
    ``generalise_at``: disclosure risk at or above which a term is replaced by an entity kind label.
    ``remove_at``: disclosure risk at or above which a term is deleted.
    ``max_broadcast``: maximum number of term hashes to broadcast; larger sets use a shuffle join.
    """

    detectors: Sequence[Detector] = PII_DETECTORS
    min_support: float = 3
    generalise_at: float = 0.9
    remove_at: float = 0.99
    max_broadcast: int = 1_000_000

    def sanitise(self, docs: DataFrame) -> DataFrame:
        """Add columns with the ``spans`` to redact and the ``sanitised`` text.

        A span has a ``kind``, a ``start`` and ``end`` in code points, and a ``replacement``. Spans
        are sorted by start and then by detector order, with revealing terms last as kind ``term``.
        Spans of different kinds may overlap, but a term contained in an entity is omitted.

        Only ``text`` is read. Every row is preserved and counts as a document, including
        duplicates. A null text has no spans and stays null.
        """
        lookup_col = unique_column_name(docs, "revealing")
        replacements_df = self._terms_by_text(docs, self.revealing_terms(docs))
        return (
            left_join_as_struct(
                docs, replacements_df, {"digest": F.xxhash64("text")}, lookup_col
            )
            .withColumn(
                "spans", self._spans(F.col("text"), F.col(lookup_col)["replacements"])
            )
            .withColumn("sanitised", _replace_spans(F.col("text"), F.col("spans")))
            .drop(lookup_col)
        )

    def revealing_terms(self, docs: DataFrame) -> DataFrame:
        """Return each ``term`` to redact, its maximum ``disclosure`` and that entity's ``kind``."""
        mentions = materialize(self._mentions(docs), "mentions")
        recurring = materialize(self._supported(mentions, "digest"), "recurring")
        texts = materialize(_words_by_text(docs, recurring), "texts")
        clusters = cluster_near_duplicates(texts)
        supported = materialize(
            self._supported(skewed_join(recurring, clusters, "digest"), "family"),
            "supported",
        )
        doc_frequencies = (
            docs.select(
                F.explode(
                    F.array_distinct(extract_lowercase_words(F.col("text")))
                ).alias("term")
            )
            .groupBy("term")
            .agg(F.count("*").alias("with_term"))
        )
        information_content = F.log(F.lit(docs.count()) / F.col("with_entity"))
        pmi = information_content + F.log(F.col("with_both") / F.col("with_term"))
        disclosure = F.try_divide(pmi, information_content).alias("disclosure")
        terms = materialize(
            skewed_join(self._co_occurrences(supported, texts), doc_frequencies, "term")
            .select("term", "kind", disclosure)
            .filter(F.col("disclosure") >= self.generalise_at)
            .groupBy("term")
            .agg(F.max(F.struct("disclosure", "kind")).alias("worst"))
            .select("term", "worst.*"),
            "revealing",
        )
        for table in (mentions, recurring, texts, clusters, supported):
            drop_materialized(table)
        return terms

    def _mentions(self, docs: DataFrame) -> DataFrame:
        """Count the ``rows`` for each text ``digest`` and entity detected in that text."""
        text = F.col("text")

        def extract_mentions(detector: Detector) -> Column:
            return F.transform(
                detector.find(text),
                lambda match: F.struct(
                    F.lit(detector.kind).alias("kind"),
                    detector.canonical(match["value"]).alias("entity"),
                ),
            )

        prefilter = text.rlike(
            "|".join(f"(?:{detector.clue})" for detector in self.detectors)
        )
        mentions = F.array_distinct(F.concat(*map(extract_mentions, self.detectors)))
        return (
            docs.filter(prefilter)
            .select(text, F.xxhash64(text).alias("digest"))
            .select("digest", F.inline(mentions))
            .groupBy("digest", *_ENTITY_KEY)
            .agg(F.count("*").alias("rows"))
        )

    def _supported(self, mentions: DataFrame, support_col: str) -> DataFrame:
        """Keep mentions of entities with at least ``min_support`` distinct ``support_col`` values."""
        counts = mentions.groupBy(*_ENTITY_KEY).agg(
            F.count_distinct(support_col).alias("support")
        )
        entities = counts.filter(F.col("support") >= self.min_support).select(
            *_ENTITY_KEY
        )
        return skewed_join(mentions, entities, *_ENTITY_KEY)

    def _co_occurrences(self, mentions: DataFrame, texts: DataFrame) -> DataFrame:
        """Return entity-term pairs meeting ``min_support``, with entity and joint document counts."""
        pair_key = (*_ENTITY_KEY, "with_entity", "term")
        entity_counts = mentions.groupBy(*_ENTITY_KEY).agg(
            F.sum("rows").alias("with_entity")
        )
        terms = texts.select("digest", F.array_distinct("words").alias("terms"))
        return (
            skewed_join(
                skewed_join(mentions, entity_counts, *_ENTITY_KEY), terms, "digest"
            )
            .withColumn("term", F.explode("terms"))
            .groupBy(*pair_key, "family")
            .agg(F.sum("rows").alias("rows"))
            .groupBy(*pair_key)
            .agg(F.sum("rows").alias("with_both"), F.count("*").alias("support"))
            .filter(F.col("support") >= self.min_support)
        )

    def _terms_by_text(self, docs: DataFrame, terms: DataFrame) -> DataFrame:
        """Build a map from revealing term hash to replacement for each text ``digest``."""
        kind_label = F.format_string("[%s-related]", "kind")
        replacement = F.when(F.col("disclosure") >= self.remove_at, "").otherwise(
            kind_label
        )
        lookup_df = terms.select(
            F.xxhash64("term").alias("hash"), replacement.alias("replacement")
        )
        num_terms = terms.count()
        if num_terms <= self.max_broadcast:
            # The exact limit lets Spark skip the scan when the lookup table is empty.
            lookup_df = F.broadcast(lookup_df.limit(num_terms))
        words = F.explode(
            F.array_distinct(extract_lowercase_words(F.col("text")))
        ).alias("word")
        return materialize(
            docs.select(F.xxhash64("text").alias("digest"), "text")
            .select("digest", words)
            .select("digest", F.xxhash64("word").alias("hash"))
            .join(lookup_df, "hash")
            .groupBy("digest", "hash")
            .agg(F.min("replacement").alias("replacement"))
            .groupBy("digest")
            .agg(F.collect_list(F.struct("hash", "replacement")).alias("entries"))
            .select("digest", F.map_from_entries("entries").alias("replacements")),
            "held",
        )

    def _spans(self, text: Column, replacements: Column) -> Column:
        def build_entity_spans(rank: int, detector: Detector) -> Column:
            label = F.lit(f"[{detector.kind}]")
            return F.transform(
                detector.find(text),
                lambda match: _span(match, rank, detector.kind, label),
            )

        def build_word_span(word: Column) -> Column:
            replacement = F.try_element_at(
                replacements, F.xxhash64(F.lower(word["value"]))
            )
            return _span(word, len(self.detectors), TERM_KIND, replacement)

        word_spans = F.transform(find_matches(text, WORD_PATTERN), build_word_span)
        revealing_spans = F.filter(
            word_spans, lambda span: span["replacement"].isNotNull()
        )
        spans = F.concat(
            *(
                build_entity_spans(rank, detector)
                for rank, detector in enumerate(self.detectors)
            ),
            F.when(replacements.isNotNull(), revealing_spans).otherwise(F.array()),
        )
        redactions = F.filter(
            let(F.sort_array(spans), _with_previous_max_end),
            lambda span: (span["kind"] != TERM_KIND) | (span["end"] > span["reach"]),
        )
        fields = ("kind", "start", "end", "replacement")
        return F.transform(
            redactions, lambda span: F.struct(*(span[x].alias(x) for x in fields))
        )


def _words_by_text(docs: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return the ``digest`` and ``words`` of each distinct text referenced by ``mentions``."""
    return (
        docs.select(F.xxhash64("text").alias("digest"), "text")
        .join(mentions.select("digest").distinct(), "digest", "semi")
        .dropDuplicates(["digest"])
        .select("digest", extract_lowercase_words(F.col("text")).alias("words"))
    )


def _span(match: Column, rank: int, kind: str, replacement: Column) -> Column:
    return F.struct(
        match["start"].alias("start"),
        F.lit(rank).alias("rank"),
        match["end"].alias("end"),
        F.lit(kind).alias("kind"),
        replacement.alias("replacement"),
    )


def _with_previous_max_end(spans: Column) -> Column:
    """Add a ``reach`` field to sorted spans: the maximum end offset of all preceding spans."""
    running_max = prefix_scan(spans["end"], lambda a, b: F.greatest(a, b))
    previous_max = F.slice(F.array_prepend(running_max, 0), 1, F.size(spans))
    return F.zip_with(
        spans, previous_max, lambda span, max_end: span.withField("reach", max_end)
    )


def _replace_spans(text: Column, spans: Column) -> Column:
    """Apply each span's replacement to the text, skipping spans contained in an earlier one."""

    # Slice a character array for random access; substring would scan from the start each time.
    def apply_replacements(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            length = F.greatest(end - start, F.lit(0))
            return F.array_join(F.slice(characters, start + 1, length), "")

        def render_span(span: Column) -> Column:
            replaced = F.concat(
                slice_text(span["reach"], span["start"]), span["replacement"]
            )
            return F.when(span["end"] > span["reach"], replaced)

        suffix = slice_text(F.array_max(spans["end"]), F.size(characters))
        return F.concat(
            F.array_join(F.transform(_with_previous_max_end(spans), render_span), ""),
            suffix,
        )

    return F.when(
        F.size(spans) > 0, let(F.split(text, ""), apply_replacements)
    ).otherwise(text)
