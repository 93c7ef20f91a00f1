"""Tests for I-Match fingerprints and the underlying word tokenization and hashing."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations
from statistics import mean

import pytest
import regex
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chatsieve.llm.fingerprints import IMatch, LexiconSubsets
from chatsieve.llm.terms import TokenizedTexts
from tests.helpers import frame, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    replace_random_words,
    generate_text,
    with_colliding_columns,
)

IDF_RANGE = (math.log(3), math.log(40))
TEXTS = [generate_text(seed, 300) for seed in range(60)]


def reference_lexicon(texts):
    doc_freq = Counter(word for text in texts for word in set(text.split()))
    return {
        word
        for word, n in doc_freq.items()
        if IDF_RANGE[0] <= math.log(len(texts) / n) <= IDF_RANGE[1]
    }


@examples(deadline=None)
@given(st.lists(st.text("aAbé1 \n.😀́Ж", max_size=12), max_size=5))
def test_tokenization_and_hashing_match_regex_reference(texts):
    tokenized = TokenizedTexts(texts)
    matches_by_text = [
        list(regex.finditer(r"[\p{L}\p{M}\p{N}]+", text)) for text in texts
    ]
    for index, matches in enumerate(matches_by_text):
        spans = [
            tokenized.span(index, position, position + 1)
            for position in range(len(matches))
        ]
        assert spans == [match.span() for match in matches]
    words = [match[0].lower() for matches in matches_by_text for match in matches]
    hashes = tokenized.terms().tolist()
    assert len(hashes) == len(words)
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))

    distinct, offsets = tokenized.distinct(tokenized.terms())
    for index in range(len(texts)):
        text_hashes = hashes[tokenized.offsets[index] : tokenized.offsets[index + 1]]
        assert distinct[offsets[index] : offsets[index + 1]].tolist() == sorted(
            set(text_hashes)
        )


def test_first_signatures_match_iff_lexicon_words_match(spark):
    model = IMatch.fit(documents(spark, enumerate(TEXTS)), IDF_RANGE)
    lexicon = reference_lexicon(TEXTS)
    assert model.lexicon.rows.count() == len(lexicon)
    variants = [replace_random_words(TEXTS[0], seed) for seed in range(40)]
    variants += [
        TEXTS[0],
        " ".join(reversed(TEXTS[0].split())),
        f"{TEXTS[0]} unheard {TEXTS[0]}",
    ]
    fingerprints = rows(
        model.fingerprint(documents(spark, enumerate(variants))), "text", "fingerprint"
    )
    outcomes = {
        (
            set(a.split()) & lexicon == set(b.split()) & lexicon,
            x.split(":")[0] == y.split(":")[0],
        )
        for (a, x), (b, y) in combinations(fingerprints, 2)
    }
    assert outcomes == {(True, True), (False, False)}


def test_similarity_approximates_jaccard_of_lexicon_words(spark):
    model = IMatch.fit(documents(spark, enumerate(TEXTS)), IDF_RANGE)
    lexicon = reference_lexicon(TEXTS)
    pairs = [
        (n, text, replace_random_words(text, text, n))
        for n in (0, 10, 150, 300)
        for text in TEXTS
    ]
    pairs_df = frame(spark, pairs, "changes INT, a STRING, b STRING")
    pairs_df = model.fingerprint(model.fingerprint(pairs_df, "a", "x"), "b", "y")
    similarities = dict(
        rows(
            pairs_df.groupBy("changes").agg(
                F.avg(model.likeness(F.col("x"), F.col("y")))
            )
        )
    )

    def jaccard(a, b):
        a = set(a.split()) & lexicon
        b = set(b.split()) & lexicon
        return len(a & b) / len(a | b)

    assert similarities[0] == 1
    for num_changes in (10, 150, 300):
        assert (
            abs(
                similarities[num_changes]
                - mean(jaccard(a, b) for n, a, b in pairs if n == num_changes)
            )
            < 0.08
        )


@pytest.mark.parametrize("size", [20_000, 1_000_000])
def test_similarity_stays_accurate_for_very_long_texts(spark, size):
    words = [f"w{index}" for index in range(2 * size)]
    base_text = " ".join(words[:size])
    disjoint_text = " ".join(words[size:])
    model = IMatch.fit(documents(spark, enumerate([base_text, disjoint_text])), (0, 1))
    texts = [base_text, " ".join(words[: size * 85 // 100]), disjoint_text, words[-1]]
    fingerprints = model.fingerprint(documents(spark, enumerate(texts)))
    (_, base_fingerprint), *others = rows(fingerprints, "doc_id", "fingerprint")
    others_df = frame(spark, others, "doc_id BIGINT, fingerprint STRING")
    similarities = dict(
        rows(
            others_df.select(
                "doc_id", model.likeness(F.lit(base_fingerprint), F.col("fingerprint"))
            )
        )
    )
    assert similarities == {1: pytest.approx(0.85, abs=0.15), 2: 0, 3: 0}


def test_broadcast_and_joined_lexicons_agree_on_edge_case_rows(spark):
    long_text = generate_text("long", 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *TEXTS[:9],
        "one two",
        "three four",
        long_text,
        f"{long_text} {TEXTS[0]}",
    ]
    docs = with_colliding_columns(
        documents(spark, [*enumerate(texts), (None, "x"), (4, "x")])
    )
    joined = IMatch.fit(docs, IDF_RANGE, max_broadcast=0).fingerprint(docs)
    broadcast_rows = rows(
        IMatch.fit(docs, IDF_RANGE).fingerprint(docs), "text", "fingerprint"
    )
    assert broadcast_rows == rows(joined, "text", "fingerprint")
    assert_columns_preserved(joined)

    fingerprints = dict(broadcast_rows)
    assert len(broadcast_rows) == len(texts) + 2 and len(set(broadcast_rows)) == len(
        texts
    )
    assert (
        fingerprints[None]
        == fingerprints[""]
        == fingerprints["?!"]
        == ":" * LexiconSubsets().count
    )
    assert fingerprints["one two"] != fingerprints["three four"]
    assert fingerprints[long_text] != fingerprints[texts[-1]]


def test_empty_input(spark):
    empty_df = documents(spark, [])
    assert IMatch.fit(empty_df).fingerprint(empty_df).count() == 0
