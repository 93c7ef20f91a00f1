"""Tests for the corpus pipeline on synthetic documents with injected data quality issues."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from chatsieve.sources.workspace import materialize
from tests.helpers import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    with_colliding_columns,
)

LANGUAGES = list(SYLLABLES)
PASSAGE = generate_text("passage", 60)
CLEAN_DOCS = [
    (n, generate_text(n, 80, LANGUAGES[n % 3]), LANGUAGES[n % 3], f"s{n % 4}")
    for n in range(90)
]
LONG_TEXT = generate_text("long", 20_000)
INJECTED_DOCS = [
    (100, f"{generate_text(100, 40)}\n{PASSAGE}", "north", "s0"),
    (101, f"{PASSAGE}\n{generate_text(101, 40)}", None, None),
    (102, CLEAN_DOCS[0][1], "north", "s1"),
    (103, LONG_TEXT, "north", "s2"),
    (104, f"{LONG_TEXT} again", "north", "s3"),
    *((200 + n, text, "north", "s0") for n, text in enumerate(EDGE_CASE_TEXTS[:4])),
    (None, generate_text("no id", 40), "north", "s0"),
    CLEAN_DOCS[5],
]


def test_each_stage_processes_previous_stage_output(spark):
    docs = with_colliding_columns(
        documents(spark, CLEAN_DOCS + INJECTED_DOCS)
    ).selectExpr("*", "7 AS lines_removed")
    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], "unused"), name))
    _, language_filtered, line_deduped, text_deduped, mixed, packed = results
    assert all(result.dtypes == docs.dtypes for result in results[:-1])

    def count_ids(df):
        return Counter(doc_id for (doc_id,) in rows(df, "doc_id"))

    assert count_ids(docs) - count_ids(language_filtered) == Counter(range(200, 204))
    assert count_ids(language_filtered) - count_ids(line_deduped) == Counter([102])
    shortened = rows(
        line_deduped.filter("doc_id = 101"), "text", "n_chars", "lines_removed"
    )
    assert shortened == [(generate_text(101, 40), len(generate_text(101, 40)), 7)]
    assert count_ids(line_deduped) - count_ids(text_deduped) == Counter([5, 104])
    assert (
        set(count_ids(mixed)) <= set(count_ids(text_deduped))
        and max(count_ids(mixed).values()) == 2
    )
    assert count_ids(packed.filter("start = 0")) == count_ids(mixed)


@pytest.mark.parametrize("data", [[], CLEAN_DOCS], ids=["empty", "clean"])
def test_run_packs_stored_documents(spark, home, data):
    documents(spark, data).write.parquet((home / "documents.parquet").path)
    pieces = corpus_pipeline.run(spark, home.path)
    sequence_lengths = rows(pieces.groupBy("sequence_id").sum("length"))
    assert bool(sequence_lengths) == bool(data)
    assert sequence_lengths[:-1] == [
        (sequence_id, 4096) for sequence_id in range(len(sequence_lengths) - 1)
    ]
