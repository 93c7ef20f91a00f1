"""Report tests on small inputs with many boundary cases. All messages are synthetic."""

from __future__ import annotations

import itertools
import random

from chatsieve import schemas
from chatsieve.reports import blocks, logs, queries, spelling, words
from tests.helpers import assert_matches_sql, at, frame, create_sequenced_df, rows
from tests.odd_tables import write_tables


def make_messages(spark, *texts):
    return create_sequenced_df(
        spark, (("b", "a", text) for text in texts), schemas.MESSAGE
    )


def make_word_log(spark, *forbidden_words):
    return create_sequenced_df(
        spark, ((word, "yes") for word in forbidden_words), schemas.WORD_LOG
    )


def test_block_evasion_matches_pairwise_comparison(spark, tmp_path):
    rng = random.Random(6)
    senders = [f"s{i}" for i in range(8)]
    receivers = ["r0", "r1"]

    def random_timestamp():
        return at(
            minutes=20 * rng.randrange(40), microseconds=rng.choice([0, 0, 1, 2, -1])
        )

    messages = [
        (
            seq,
            random_timestamp(),
            rng.choice(senders),
            rng.choice(receivers),
            "x" * rng.randint(19, 21),
        )
        for seq in range(1500)
    ]
    block_log = [
        (
            seq,
            random_timestamp(),
            f"{rng.choice(receivers)}:{rng.choice(senders)}",
            rng.choice(["x", None]),
        )
        for seq in range(40)
    ]
    folder = write_tables(tmp_path, {"chat_messages": messages, "block_log": block_log})
    assert (
        assert_matches_sql(
            queries.block_evasion(spark, folder), "${block_evasion}", folder
        )
        > 30
    )


def test_messages_before_block_includes_messages_preceding_earlier_blocks(spark):
    messages = [
        (seq, at(hours=hour), "b", "a", None)
        for seq, hour in enumerate([0, 1, 1, 2, 5, 9])
    ]
    reasons = {2: "spam", 3: None, 6: "spam", 7: None, 8: "spam"}
    block_log = [
        (hour, at(hours=hour), "a:b", reason) for hour, reason in reasons.items()
    ]
    result_df = blocks.messages_before_block(
        frame(spark, messages, schemas.MESSAGE),
        frame(spark, block_log, schemas.BLOCK_LOG),
    )
    ranked_rows = rows(result_df, "blocked_from", "recency", "seq")
    actual = [(blocked_from.hour, seq) for blocked_from, _, seq in ranked_rows]
    assert actual == [
        (2, 2),
        (2, 1),
        (2, 0),
        (6, 4),
        (6, 3),
        (6, 2),
        (8, 4),
        (8, 3),
        (8, 2),
    ]


def test_record_is_late_only_if_delay_exceeds_one_hour(spark):
    timestamps = [at(hours=1), at(), at(microseconds=-1999)]
    raw_rows = [
        (seq << 30, 0, "messages", ts, None, None) for seq, ts in enumerate(timestamps)
    ]
    health = logs.partition_health(frame(spark, raw_rows, schemas.RECORD))
    assert rows(health) == [(0, 3, 0, 0, 1, 3_600_001)]


def test_finds_all_spellings_at_edit_distance_one(spark, tmp_path):
    spellings = (
        map("".join, itertools.product("abж", repeat=length)) for length in range(3, 8)
    )
    messages = [(0, at(), None, "a", " ".join(itertools.chain(*spellings)))]
    forbidden_words = ["aabжa", "Bжжaba", "abжb", "ab bb"]
    word_log = [(seq, at(), word, "yes") for seq, word in enumerate(forbidden_words)]
    folder = write_tables(tmp_path, {"chat_messages": messages, "word_log": word_log})
    result_df = queries.near_miss_spellings(spark, folder)
    assert assert_matches_sql(result_df, "${near_miss_spellings}", folder) > 30


def test_mask_spans_use_utf16_units_and_may_overlap_earlier_masks(spark):
    spans = words.mask_spans(
        make_messages(spark, "😀 bAc a", None), make_word_log(spark, "a", "b*c", "😀")
    )
    assert rows(spans, "word", "start_unit", "units") == [
        ("a", 4, 1),
        ("a", 7, 1),
        ("b*c", 3, 3),
        ("😀", 0, 2),
    ]


def test_hit_counts_include_unmatched_and_shadowed_words(spark):
    counts = words.word_hit_counts(
        make_messages(spark, "Blackout, black", None),
        make_word_log(spark, "black", "blackout", "gray", ""),
    )
    assert rows(counts) == [
        ("", 0, 0, 0),
        ("black", 1, 1, 2),
        ("blackout", 1, 0, 0),
        ("gray", 0, 0, 0),
    ]


def test_redundant_word_edit_has_no_impact(spark):
    edits = create_sequenced_df(
        spark, [("RED", "yes"), ("sky", None), ("bored", "yes")], schemas.WORD_LOG
    )
    impact = words.word_proposal_impact(
        edits,
        make_word_log(spark, "red", "sky"),
        make_messages(spark, "red sky", "bored"),
    )
    assert rows(impact, "word", "messages") == [("RED", 0), ("bored", 1), ("sky", 1)]


def test_mask_evasions_detects_obfuscation_and_ignores_masked_words(spark):
    messages = make_messages(
        spark,
        "0-a-5-1-s",
        "oa\N{ZERO WIDTH SPACE}sis",
        "ЖАБКА жаб ка",
        "Oasis",
        "oa*sis",
    )
    evasions = spelling.mask_evasions(
        messages, make_word_log(spark, "oasis", "жабка", "Жабка")
    )
    assert rows(evasions) == [
        (0, "oasis", 1),
        (1, "oasis", 1),
        (2, "Жабка", 2),
        (2, "жабка", 2),
    ]
