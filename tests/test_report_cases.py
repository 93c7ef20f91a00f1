"""Check reports against hand-computed results. All accounts and messages are synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from chatsieve.catalog import QUERIES
from tests.helpers import at, rows
from tests.odd_tables import SCHEMAS, write_tables


@pytest.fixture
def report(spark, tmp_path):
    """Return a query runner that adds ``seq`` to the given rows; omitted tables are empty."""

    def run_query(name, **tables):
        sequenced_tables = {
            table: [(seq, *row) for seq, row in enumerate(data)]
            for table, data in tables.items()
        }
        folder = write_tables(
            tmp_path, {**dict.fromkeys(SCHEMAS, []), **sequenced_tables}
        )
        return rows(QUERIES[name](spark, folder))

    return run_query


def make_forbidden_word_rows(*words):
    return [(at(days=-30), word, "yes") for word in words]


def make_message_rows(*texts, ts=at()):
    return [(ts, "b", "a", text) for text in texts]


def test_daily_active_blocks(report):
    block_log = [
        (at(), "a:b", "spam"),
        (at(hours=1), "a:b", "another reason"),
        (at(days=1, microseconds=-1), "a:c", ""),
        (at(days=2), "a:b", None),
        (at(days=2), "never:blocked", None),
        (at(days=3), None, "spam"),
    ]
    assert report("daily_blocks_in_force", block_log=block_log) == [
        (date(2025, 3, 3), 2, 0, 2),
        (date(2025, 3, 4), 0, 0, 2),
        (date(2025, 3, 5), 0, 1, 1),
        (date(2025, 3, 6), 0, 0, 1),
    ]


def test_mutual_blocks(report):
    keys = [
        "b:a",
        "null:c",
        "c:null",
        "d:e",
        "e:d",
        "f:f",
        "g:H",
        "h:g",
        "x:y:z",
        "y:z:x",
    ]
    block_log = [
        *((at(), key, "") for key in keys),
        (at(hours=1), "a:b", "no"),
        (at(), "e:d", None),
    ]
    assert report("mutual_blocks", block_log=block_log) == [
        ("a", "b", at(hours=1), at(), "b"),
        ("c", "null", at(), at(), None),
    ]


def test_block_key_collisions(report):
    pairs = [("c", "a:b"), ("b:c", "a"), ("b:c", "a"), (None, "x"), ("null", "x")]
    pairs += [("p", "q")] * 2
    messages = [(at(), *pair, "hi") for pair in pairs]
    block_log = [
        (at(), "a:b:c", "spam"),
        (at(), "x:null", "spam"),
        (at(), "x:null", None),
    ]
    actual = report("block_key_collisions", chat_messages=messages, block_log=block_log)
    assert actual == [("a:b:c", 2, 3, True), ("x:null", 2, 2, False)]


def test_block_request_impact(report):
    requests = [("b", None), ("b", ""), ("c", None), ("d", "again"), (None, None)]
    assert report(
        "block_request_impact",
        block_requests=[(at(), "a", *request) for request in requests],
        block_log=[(at(), "a:c", "spam"), (at(), "a:d", "spam")],
        chat_messages=make_message_rows("late", ts=at(days=1))
        + make_message_rows("early"),
    ) == [
        ("a:b", "block", 2, at(days=1)),
        ("a:c", "unblock", 0, None),
        ("a:d", "none", 0, None),
        ("a:null", "none", 0, None),
    ]


def test_block_race_messages(report):
    offsets_us = (-5_000_001, -5_000_000, 0, 4_999_999, 5_000_000)
    messages = [(at(microseconds=offset), "b", "a", "hi") for offset in offsets_us]
    assert report(
        "block_race_messages", chat_messages=messages, block_log=[(at(), "a:b", "")]
    ) == [
        (1, "a:b", False, False, True),
        (2, "a:b", False, True, True),
        (3, "a:b", False, True, True),
    ]


def test_validate_rule_logs(report):
    block_log = [(at(), None, None), (at(), "a:b", "x"), (at(seconds=-1), "a:b", "x")]
    block_log += [(at(), "a:", None)]
    word_log = [
        (at(), "", "no"),
        (at(), "red", "YES"),
        (at(), "red", None),
        (at(), "red", None),
    ]
    assert report("validate_rule_logs", block_log=block_log, word_log=word_log) == [
        ("block_log", 0, "null_key"),
        ("block_log", 2, "no_change"),
        ("block_log", 2, "time_reversed"),
        ("block_log", 3, "bad_key"),
        ("block_log", 3, "no_change"),
        ("word_log", 0, "bad_key"),
        ("word_log", 1, "odd_flag"),
        ("word_log", 3, "no_change"),
    ]


def test_word_ban_effect(report):
    messages = make_message_rows(
        "red", ts=at(days=-7, microseconds=-1)
    ) + make_message_rows("boRED", None, ts=at(days=-7))
    messages += make_message_rows("red red", "sky", "", "x") + make_message_rows(
        "red", ts=at(days=7)
    )
    word_log = [
        (at(), "red", "yes"),
        (at(), "sky", "yes"),
        *make_forbidden_word_rows("too early"),
    ]
    assert report("word_ban_effect", chat_messages=messages, word_log=word_log) == [
        ("red", at(), 2, 4, 1, 1, 0.5),
        ("sky", at(), 2, 4, 0, 1, None),
    ]


def test_daily_top_words(report):
    messages = make_message_rows("there", "the the", "her") + make_message_rows(
        "the", "her", ts=at(days=1)
    )
    messages += [*make_message_rows("the", ts=at(days=3)), (at(), "pest", "a", "the")]
    tables = {
        "word_log": make_forbidden_word_rows("the", "her"),
        "block_log": [(at(), "a:pest", "spam")],
    }
    assert report("daily_top_words", chat_messages=messages, **tables) == [
        (date(2025, 3, 3), 1, "her", 2, 0),
        (date(2025, 3, 3), 2, "the", 1, 0),
        (date(2025, 3, 4), 1, "her", 1, 2),
        (date(2025, 3, 4), 2, "the", 1, 1),
        (date(2025, 3, 6), 1, "the", 1, 0),
    ]


def test_dictionary_vs_reviews(report):
    messages = make_message_rows(
        "red", "red", "ok", "ok", "ok", "red"
    ) + make_message_rows(None, ts=at(days=7))
    labels = [
        (0, False),
        (0, True),
        (0, None),
        (1, False),
        (2, True),
        (3, True),
        (4, True),
    ]
    reviews = [(at(), *label) for label in [*labels, (5, None), (6, False), (99, True)]]
    assert report(
        "dictionary_vs_reviews",
        chat_messages=messages,
        word_log=make_forbidden_word_rows("red"),
        message_reviews=reviews,
    ) == [
        (date(2025, 3, 3), 1, 1, 3, 0, 0.5, 0.25),
        (date(2025, 3, 10), 0, 0, 0, 1, None, None),
    ]


def test_overmasked_tokens(report):
    messages = make_message_rows(
        "Bored, bored red", "BORED redred red2go", "Éred", None
    )
    assert report(
        "overmasked_tokens",
        chat_messages=messages,
        word_log=make_forbidden_word_rows("red"),
    ) == [
        ("bored", "bo***", 3, 2),
        ("Éred", "É***", 1, 1),
    ]


def test_suggest_forbidden_words(report):
    messages = make_message_rows(
        *["Zorg zorg the bored rare"] * 4, "zorg bored", None, "the", "the"
    )
    reviews = [(at(), seq, seq < 6) for seq in range(8)]
    assert report(
        "suggest_forbidden_words",
        chat_messages=messages,
        word_log=make_forbidden_word_rows("red"),
        message_reviews=reviews,
    ) == [("the", 2, 4, 2, pytest.approx(5 / 6)), ("zorg", 1, 5, 0, pytest.approx(3))]


def test_suggest_blocks(report):
    senders = [*"eeeddccbbf", "a", "a", None, None, *["pest"] * 5]
    messages = [(at(seconds=n), sender, "a", "red") for n, sender in enumerate(senders)]
    messages += [(at(), "b", "z", "red"), (at(days=1), "c", "a", "harmless")]
    tables = {
        "word_log": make_forbidden_word_rows("red"),
        "block_log": [(at(days=9), "a:pest", "spam")],
    }
    assert report("suggest_blocks", chat_messages=messages, **tables) == [
        ("a", 1, "e", 3, at(seconds=2), 0),
        ("a", 2, "b", 2, at(seconds=8), 1),
        ("a", 3, "c", 2, at(seconds=6), 0),
    ]


def test_inbox_latest(report):
    messages = [(at(hours=1), None, "a", "red"), *make_message_rows(*[None] * 21)]
    messages += [(at(days=1), "pest", "a", "hi"), (at(), "b", None, "hi")]
    tables = {
        "word_log": make_forbidden_word_rows("red"),
        "block_log": [(at(), "a:pest", "spam")],
    }
    assert report("inbox_latest", chat_messages=messages, **tables) == [
        ("a", 1, 0, at(hours=1), None, "***", 22),
        *(("a", rank, 23 - rank, at(), "b", None, 22) for rank in range(2, 21)),
    ]


def test_copy_paste_campaigns(report):
    text = "buy " + "x" * 36
    messages = [(at(hours=n), "bot", f"r{n}", text) for n in range(9)]
    messages += [
        (at(), None, "r9", f" BUY\t\r\n{text[4:]} "),
        (at(), "bot", None, text),
    ]
    messages += [(at(), "bot", f"r{n}", text[:39]) for n in range(10)]
    messages += [(at(), "bot", f"r{n % 9}", f"{text}!") for n in range(10)]
    block_log = [
        (at(hours=2), "r1:bot", "too late"),
        (at(hours=2), "r2:bot", "just in time"),
    ]
    actual = report("copy_paste_campaigns", chat_messages=messages, block_log=block_log)
    assert actual == [(text, 11, 1, 10, 1, at(), at(hours=8))]


def test_chat_communities(report):
    pairs = ["ab", "ba", "bc", "cb", "ac", "ca", "xy", "yx", "ax", "xa", "qa", "qq"]
    messages = [(at(), *pair, "red" if pair[0] == "x" else None) for pair in pairs]
    tables = {
        "word_log": make_forbidden_word_rows("red"),
        "block_log": [(at(), "a:x", "spam")],
    }
    assert report("chat_communities", chat_messages=messages, **tables) == [
        *((account, "a", 3, 0) for account in "abc"),
        *((account, "x", 2, pytest.approx(2 / 3)) for account in "xy"),
    ]
