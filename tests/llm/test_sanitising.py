"""Tests for redacting PII and the terms that reveal it. All addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import re

import pytest

from chatsieve.llm import queries
from chatsieve.llm.entities import Detector
from chatsieve.llm.sanitising import Sanitiser
from tests.helpers import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    replace_random_words,
    generate_text,
    with_colliding_columns,
)

CARD_NUMBER = "4111 1111-1111 1111"


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    luhn_digits = (
        sum(divmod(d * (1 + n % 2), 10))
        for n, d in enumerate(reversed(extract_digits(value)))
    )
    return 12 <= len(extract_digits(value)) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_spans_match_reference_on_random_texts(spark):
    fragments = [*"+@.-_ ()a7😀é\n", CARD_NUMBER, "x@y.z", "10.0.0.1", "256", "000255"]
    fragments += ["+49 30 1234567", "9" * 12]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(3000)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "1.2.3.4 " * 300,
    ]
    docs = with_colliding_columns(
        documents(spark, [*enumerate(texts), (None, "x@y.z"), (0, texts[0])])
    )
    result = Sanitiser(generalise_at=2).sanitise(docs)
    assert_columns_preserved(result)
    actual = result.select("text", "spans", "sanitised").collect()
    assert len(actual) == len(texts) + 2
    for text, spans, sanitised in actual:
        assert [tuple(span[:3]) for span in spans] == reference_spans(text)
        assert (sanitised == text) == (not spans)


def test_long_repetitive_texts_do_not_overflow_or_hang(spark):
    size = 300_000
    texts = ["a" * size + "@", "1" * size + ".1", "1 " * size, "a@b" + ".c" * size]
    texts += [
        "é x@y.z " * 30_000,
        f"😀 call +1 555 0100 222, pay {CARD_NUMBER} or ask 1.2.3.4@y.z!",
    ]
    result = Sanitiser().sanitise(documents(spark, enumerate(texts)))
    assert [text for _, text in rows(result, "doc_id", "sanitised")] == [
        *texts[:3],
        "[email]",
        "é [email] " * 30_000,
        "😀 call [phone], pay [card] or ask [email]!",
    ]


@pytest.mark.parametrize("max_broadcast", [0, 1000])
def test_revealing_terms_are_generalised_or_removed_in_all_documents(
    spark, max_broadcast
):
    texts = [
        f"{generate_text(n, 60)} the Falconer of quillmoor ann@example.org"
        for n in range(8)
    ]
    texts += [f"the {generate_text(n, 60)} of ann example org" for n in range(8, 199)]
    texts += ["😀 The FALCONER left."]
    docs = documents(spark, enumerate(texts))
    sanitiser = Sanitiser(max_broadcast=max_broadcast)
    assert rows(sanitiser.revealing_terms(docs)) == [
        ("falconer", pytest.approx(math.log(200 / 9) / math.log(200 / 8)), "email"),
        ("quillmoor", pytest.approx(1), "email"),
    ]
    actual = sanitiser.sanitise(docs).orderBy("doc_id").collect()
    assert (
        actual[0].sanitised == f"{generate_text(0, 60)} the [email-related] of  [email]"
    )
    assert [row.sanitised for row in actual[8:199]] == texts[8:199]
    assert [tuple(span) for span in actual[199].spans] == [
        ("term", 6, 14, "[email-related]")
    ]


def test_exact_and_near_duplicates_do_not_produce_revealing_terms(spark):
    original = (
        f"{generate_text(0, 100)} lantern bob@example.org {generate_text(1, 100)}"
    )
    texts = [original] * 50 + [replace_random_words(original, n, 2) for n in range(150)]
    texts += [generate_text(n, 50) for n in range(2, 400)]
    assert rows(Sanitiser().revealing_terms(documents(spark, enumerate(texts)))) == []


def test_large_near_duplicate_group_counts_once_alongside_unrelated_texts(spark):
    unrelated = [f"{generate_text(n, 100)} quillmoor ann@example.org" for n in range(3)]
    low_support = [
        f"{generate_text(n, 100)} lantern bob@example.org" for n in range(3, 5)
    ]
    texts = (
        unrelated
        + low_support
        + [f"{generate_text(n, 300)} ann bob example org" for n in range(5, 300)]
    )
    texts += [
        f"{replace_random_words(generate_text(0, 100), n, 2)} quillmoor ann@example.org"
        for n in range(100)
    ]
    texts += [
        f"{replace_random_words(generate_text(3, 100), n, 2)} lantern bob@example.org"
        for n in range(100)
    ]
    result = Sanitiser().revealing_terms(documents(spark, enumerate(texts)))
    assert rows(result) == [("quillmoor", pytest.approx(1), "email")]


def test_detects_revealing_terms_regardless_of_distance_from_entity(spark):
    texts = [f"Quillmoor {generate_text(n, 100)} ann@example.org" for n in range(4)]
    texts += [
        f"{generate_text(n, 100)} lantern 42 pays {CARD_NUMBER}" for n in range(4, 8)
    ]
    texts += [
        f"{generate_text(n, 300)} ann example org 42 pays 4111 or 1111"
        for n in range(8, 200)
    ]
    assert rows(Sanitiser().revealing_terms(documents(spark, enumerate(texts)))) == [
        ("lantern", pytest.approx(1), "card"),
        ("quillmoor", pytest.approx(1), "email"),
    ]


def test_supports_custom_detector_patterns(spark):
    texts = [f"{generate_text(n, 40)} greyscale needs moonwort" for n in range(4)] + [
        "needs"
    ] * 50
    sanitiser = Sanitiser([Detector("illness", "(?i)greyscale")])
    first_row = (
        sanitiser.sanitise(documents(spark, enumerate(texts))).orderBy("doc_id").first()
    )
    # Only texts mentioning the illness have generated words, so any in three of them reveals it too.
    doc_freq = {
        word: sum(word in text.split() for text in texts) for word in texts[0].split()
    }
    expected_prefix = " ".join(
        word if doc_freq[word] < 3 else "" for word in generate_text(0, 40).split()
    )
    assert first_row.sanitised == f"{expected_prefix} [illness] needs "


def test_empty_input(spark):
    assert Sanitiser().sanitise(documents(spark, [])).count() == 0


def test_stored_documents_match_reference_without_python_udfs(spark, medium_tables):
    texts = dict(
        rows(queries.read_table(spark, medium_tables, "documents"), "doc_id", "text")
    )
    result = queries.personal_data(spark, medium_tables)
    actual = rows(result)
    assert len(actual) == len(texts) and any(row[-1] for row in actual)
    for doc_id, *counts, digest, _ in actual:
        spans = reference_spans(texts[doc_id])
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert digest == hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert counts == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        ]
    assert not re.search("Python|Pandas|Arrow", result._jdf.queryExecution().toString())
