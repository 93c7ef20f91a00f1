"""Tests for patience diff and the removal of line blocks repeated from earlier documents."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import pairwise

import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st

from chatsieve.llm import queries
from chatsieve.llm.line_dedup import remove_repeated_blocks
from chatsieve.llm.patience import align, common_blocks
from tests.helpers import sort_rows, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
)

A, B, C, D = (generate_text(seed, 10) for seed in "ABCD")


def reference_boilerplate(texts):
    """Return the lines that occur in far more documents than a unigram model predicts."""
    lines_by_doc = [
        [line.strip() for line in text.split("\n") if line.strip()] for text in texts
    ]
    doc_freq = Counter(line for lines in lines_by_doc for line in set(lines))
    words = {
        line: regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()) for line in doc_freq
    }
    word_counts = Counter(
        word for lines in lines_by_doc for line in lines for word in words[line]
    )
    length_counts = Counter(
        len(words[line]) for lines in lines_by_doc for line in lines
    )
    boilerplate = set()
    total_words = word_counts.total()
    for line, count in doc_freq.items():
        probs = [word_counts[word] / total_words for word in words[line]]
        repeats = count - 1
        mean = (
            length_counts[len(probs)] * math.prod(probs)
            if probs
            else count**2 / total_words
        )
        if repeats and repeats >= 4 * mean:
            if math.exp(-mean) * (math.e * mean / repeats) ** repeats <= 1e-4:
                boilerplate.add((line,))
    return boilerplate


def reference_dedup(texts, min_chars=20):
    """Remove boilerplate and blocks of at least ``min_chars`` characters seen in earlier texts."""
    seen = set()
    results = []
    boilerplate = reference_boilerplate(texts)
    for text in texts:
        lines = text.split("\n")
        spans = [
            (a, b) for a in range(len(lines)) for b in range(a + 1, a + min_chars + 1)
        ]
        blocks = {(a, b): tuple(line.strip() for line in lines[a:b]) for a, b in spans}
        blocks = {
            span: block
            for span, block in blocks.items()
            if sum(map(len, block)) >= min_chars or block in boilerplate
        }
        removed = {
            index
            for span, block in blocks.items()
            if block in seen
            for index in range(*span)
        }
        results.append(
            "\n".join(line for index, line in enumerate(lines) if index not in removed)
        )
        seen.update(blocks.values())
    return results


def run_line_dedup(spark, texts, **options):
    result = remove_repeated_blocks(documents(spark, enumerate(texts)), **options)
    return [text for _, text in rows(result, "doc_id", "text")]


@given(st.lists(st.integers(0, 6)), st.lists(st.integers(0, 6)))
def test_align_matches_equal_lines_in_order(old, new):
    matches = align(old, new)
    assert all(old[a] == new[b] for a, b in matches)
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(matches))
    assert len(align(old, old)) == len(old)


@given(st.permutations(range(9)))
def test_align_finds_longest_common_subsequence_of_unique_lines(new):
    lengths = []
    for line in new:
        lengths.append(
            1 + max((n for n, other in zip(lengths, new) if other < line), default=0)
        )
    assert len(align(range(9), new)) == max(lengths)


def test_unique_anchor_lines_take_priority_over_frequent_lines():
    assert common_blocks([0, 0, 0, 1, 0, 2], [1, 0, 2, 0, 0, 0]) == [range(0, 3)]


@pytest.mark.parametrize("max_frequency", [1, 5, 1000])
def test_dedup_of_rare_and_frequent_passages_matches_reference(spark, max_frequency):
    rng = random.Random(0)
    passages = [
        [f"{n}.{k} {generate_text((n, k), k * n % 7)}" for k in range(n % 6 + 1)]
        for n in range(60)
    ]
    texts = []
    for doc_id in range(150):
        parts = [
            *rng.sample(passages, 3),
            [generate_text(doc_id, 9)],
            passages[5] * (doc_id % 3 == 0),
        ]
        texts.append("\n".join(line for part in rng.sample(parts, 5) for line in part))
    assert run_line_dedup(spark, texts, max_frequency=max_frequency) == reference_dedup(
        texts
    )


def test_dedup_matches_hand_computed_results(spark):
    verse = "so\nshort\nare all\nof these\nlines"
    cases = [
        (f"{A}\nYes.\n{B}\n{C}", f"{A}\nYes.\n{B}\n{C}"),
        (f"{C}\nmoved\n{A}\nYes.", "moved"),
        ("Yes.\nis too short alone", "Yes.\nis too short alone"),
        (f"  {B}\r\n\n{C}\t", ""),
        (f"{D}\n{D}", f"{D}\n{D}"),
        (f"before\n{D}\nbetween\n{D}\nafter", "before\nbetween\nafter"),
        (verse, verse),
        (f"title\n\n{verse}\nend", "title\n\nend"),
    ]
    texts, expected = zip(*cases)
    assert run_line_dedup(spark, texts) == list(expected)


def test_removes_short_boilerplate_but_keeps_line_equally_frequent_by_chance(spark):
    # Synthetic pages where "th" is one of the most frequent words in the body text.
    short_lines = ["Read more", "Menu", "* * *", "Th."]
    bodies = [
        (f"{generate_text(n, 30)} {'th ' * 9}end", generate_text(-n - 1, 30))
        for n in range(80)
    ]
    texts = [
        f"{head}\n {short_lines[n % 4]}\n{tail}"
        for n, (head, tail) in enumerate(bodies)
    ]
    expected = [
        text if n < 4 or n % 4 == 3 else "\n".join(bodies[n])
        for n, text in enumerate(texts)
    ]
    assert run_line_dedup(spark, texts) == expected


def test_handles_edge_case_rows_and_very_long_text(spark):
    lines = [f"line number {number} of a long text" for number in range(60_000)]
    unchanged = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, A),
        (10, A),
        (10, A),
        (10, B),
        (20, "\n".join(lines)),
    ]
    changed = [
        (11, f"{A}\n{C}"),
        (11, f"{A}\n{C}"),
        (21, "\n".join([*reversed(lines), "new"])),
    ]
    result = remove_repeated_blocks(
        with_colliding_columns(documents(spark, unchanged + changed))
    )
    assert_columns_preserved(result)
    expected = [
        *((*row, 0) for row in unchanged),
        (11, C, 1),
        (11, C, 1),
        (21, "new", 60_000),
    ]
    assert rows(result, "doc_id", "text", "lines_removed") == sort_rows(expected)


def test_detects_blocks_of_short_lines_across_chunk_boundaries(spark):
    lines = [f"{number:04d}" for number in range(1000)]
    texts = [
        "\n".join(lines),
        *("\n".join(["new", *lines[start : start + 5]]) for start in range(240, 280)),
    ]
    assert run_line_dedup(spark, texts) == [texts[0], *["new"] * 40]


def test_empty_input(spark):
    assert run_line_dedup(spark, []) == []


def test_stored_documents_match_reference(spark, medium_tables):
    stored = rows(
        queries.read_table(spark, medium_tables, "documents"), "doc_id", "text"
    )
    actual = rows(queries.deduplicated_lines(spark, medium_tables), "doc_id", "text")
    assert [text for _, text in actual] == reference_dedup([text for _, text in stored])
