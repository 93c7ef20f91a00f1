"""Tests for dictionary-based masking. All texts are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from chatsieve import Dictionary, Tables, schemas
from chatsieve.functions.word_search import _build_matcher
from chatsieve.operators.dictionary import get_current_words
from chatsieve.operators.redaction import mask_and_count, redact_per_word
from tests import model
from tests.helpers import frame, create_sequenced_df, rows, settings

CASES = [
    (["red"], "bored hundred", "bo*** hund***"),
    (["aa"], "aaa", "**a"),
    (["a.b"], "a.b axb", "*** axb"),
    (["$1"], "cost $1", "cost **"),
    (["x\\Ey"], "x\\Ey z", "**** z"),
    (["dark red"], "a dark red car", "a ******** car"),
    (["black"], "BLACK Night", "***** Night"),
    (["für"], "FÜR Für für", "FÜR *** ***"),
    (["красный"], "КРАСНЫЙ красный", "КРАСНЫЙ *******"),
    (["k"], "\N{KELVIN SIGN} K", "\N{KELVIN SIGN} *"),
    (["😀"], "hi 😀", "hi **"),
    (["the", "her"], "there", "t***e"),
    (["blackout", "black"], "blackout", "*****out"),
    (["ab", "BC"], "abc", "a**"),
    (["\uffffa", "😀\uffff"], "😀\uffffa", "😀**"),
    (["a", "b*c"], "bac", "***"),
    (["b*c"], "bac b*c", "bac ***"),
    (["a", "blo*t", "blo*ted"], "BLOAT bloxt", "***** bloxt"),
    (["blo*t"], "bloat blo*t", "bloat *****"),
    (["red", "**d hat"], "red hat", "*** hat"),
    (["hat", "red ***"], "red hat, red cap", "*******, red cap"),
    (["a"], None, None),
    ([], "abc", "abc"),
    ([""], "abc", "abc"),
]


def make_dictionary(spark, words, **options):
    return Dictionary(frame(spark, zip(words), "word STRING"), **options)


def make_texts(spark, values):
    return frame(spark, enumerate(values), "id INT, text STRING")


@pytest.mark.parametrize(("words", "text", "expected"), CASES)
def test_masking_rules(spark, words, text, expected):
    assert model.mask(text, words) == expected
    assert rows(make_dictionary(spark, words).mask(make_texts(spark, [text]))) == [
        (0, expected)
    ]


@pytest.mark.parametrize("max_shipped", [1000, 0], ids=["shipped", "joined"])
@pytest.mark.parametrize("seed", range(3))
def test_masking_matches_reference_model_for_random_dictionaries(
    spark, seed, max_shipped
):
    rng = random.Random(seed)

    def make_random_string(max_length):
        return "".join(rng.choices("aAbBcé*😀\\E\n", k=rng.randint(0, max_length)))

    words = {make_random_string(3) + make_random_string(2) for _ in range(25)}
    texts = [None, *(make_random_string(14) for _ in range(400))]
    dictionary = make_dictionary(spark, words, max_shipped=max_shipped)
    assert dictionary.is_shipped == bool(max_shipped)
    expected = [(i, model.mask(text, words)) for i, text in enumerate(texts)]
    assert rows(dictionary.mask(make_texts(spark, texts))) == expected
    expected_flags = [(i, masked != texts[i]) for i, masked in expected]
    assert (
        rows(dictionary.flag(make_texts(spark, texts)), "id", "is_masked")
        == expected_flags
    )


@pytest.mark.parametrize("max_shipped", [1000, 0], ids=["shipped", "joined"])
def test_masking_uses_words_active_as_of_message_timestamp(
    spark, odd_tables, max_shipped
):
    tables = Tables(spark, odd_tables)
    log_rows = tables.word_log.collect()
    expected = [
        (seq, model.mask(text, model.active_words_as_of(log_rows, ts)))
        for seq, ts, text in rows(tables.chat_messages, "seq", "ts", "text")
    ]
    dictionary = Dictionary.as_of(tables.word_log, max_shipped=max_shipped)
    assert rows(dictionary.mask(tables.chat_messages), "seq", "text") == expected


def test_words_with_asterisks_use_substring_prefilter_before_regex(monkeypatch):
    searched_texts = []
    original_match_regex = pc.match_substring_regex

    def spy_match_regex(values, pattern):
        searched_texts.extend(values.to_pylist())
        return original_match_regex(values, pattern)

    monkeypatch.setattr(pc, "match_substring_regex", spy_match_regex)
    matcher = _build_matcher(["a", *(f"w{i:04}*z" for i in range(1, 2000))])
    row_indices, word_indices, _, _ = matcher(
        pa.array(["banana", "w0007az", "w0008bz", "a w0009"])
    )
    assert list(zip(row_indices, word_indices)) == [(0, 0), (1, 0), (1, 7), (3, 0)]
    assert searched_texts == ["w0007az", "a w0009"]


def test_word_does_not_match_across_row_boundaries(spark):
    texts_df = make_texts(spark, ["xa", None, "", "bx", "ab"] * 5).coalesce(1)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        matches = rows(
            make_dictionary(spark, ["ab"]).occurrences(texts_df), "text", "word"
        )
    assert matches == [("ab", "ab")] * 5


@pytest.mark.parametrize(("max_bytes", "is_shipped"), [(4001, True), (4000, False)])
def test_masks_very_long_word_with_broadcast_or_joined_dictionary(
    spark, monkeypatch, max_bytes, is_shipped
):
    monkeypatch.setattr("chatsieve.operators.dictionary.MAX_SHIPPED_BYTES", max_bytes)
    word = "ab" * 2000
    dictionary = make_dictionary(spark, [word, "x"])
    assert dictionary.is_shipped == is_shipped
    masked_df = dictionary.mask(make_texts(spark, [f"x {word} y", word[:-1]]))
    assert rows(masked_df) == [(0, f"* {'*' * len(word)} y"), (1, word[:-1])]


def test_masks_word_at_end_of_very_long_text(spark):
    filler = "lorem * " * 100_000
    masked_df = mask_and_count(
        make_texts(spark, [filler + "red", None]), make_dictionary(spark, ["red"])
    )
    assert rows(masked_df) == [(0, filler + "***", 3), (1, None, 0)]


def test_word_is_active_only_if_latest_flag_is_exactly_yes(spark):
    updates = [
        ("a", "yes"),
        ("a", "no"),
        ("b", "YES"),
        ("c", "yes"),
        ("c", None),
        (None, "yes"),
    ]
    updates += [("e", "no"), ("e", "yes"), ("E", "yes")]
    words_df = get_current_words(create_sequenced_df(spark, updates, schemas.WORD_LOG))
    assert rows(words_df, "word", "active", "mask_order") == [
        ("E", True, 1),
        ("a", False, None),
        ("b", False, None),
        ("e", True, 2),
    ]


def test_redaction_applies_each_literal_to_original_text(spark):
    redacted_df = redact_per_word(
        make_texts(spark, ["uzuzu ZU", "none", None]), ["uzu", "zu", "zu", ""]
    )
    assert rows(redacted_df, "word", "text") == [
        ("uzu", "***zu ZU"),
        ("zu", "u**** **"),
    ]


def test_masking_custom_column_leaves_other_columns_unchanged(spark):
    df = make_texts(spark, ["red"]).withColumn("title", F.lit("Red alert"))
    assert rows(make_dictionary(spark, ["red"]).mask(df, "title")) == [
        (0, "red", "*** alert")
    ]
