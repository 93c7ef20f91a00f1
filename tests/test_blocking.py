"""Tests for current and point-in-time block lookups. All messages are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from chatsieve import Rules, schemas
from chatsieve.operators import blocking
from chatsieve.operators.ordered import SlicedOrder, with_row_index, with_preceding
from chatsieve.operators.spans import TimeBuckets
from tests import model
from tests.helpers import at, frame, create_sequenced_df, rows

CASES = [
    ([("a:b", "blocked")], "a", "b", False),
    ([("a:b", "blocked")], "b", "a", True),
    ([("a:b", "blocked")], "A", "b", True),
    ([("a:b", "blocked"), ("a:b", "no")], "a", "b", False),
    ([("a:b", "")], "a", "b", False),
    ([("a:b", "blocked"), ("a:b", None)], "a", "b", True),
    ([("null:b", "blocked")], None, "b", False),
    ([("a:b", "blocked"), (None, "blocked")], "a", None, True),
    ([("a:b:c", "blocked")], "a:b", "c", False),
    ([("a:b:c", "blocked")], "a", "b:c", False),
]


@pytest.mark.parametrize(("updates", "receiver", "sender", "is_delivered"), CASES)
def test_blocking_rules(spark, updates, receiver, sender, is_delivered):
    blocks = blocking.get_current_blocks(
        create_sequenced_df(spark, updates, schemas.BLOCK_LOG)
    )
    messages = create_sequenced_df(spark, [(sender, receiver, "hi")], schemas.MESSAGE)
    assert blocking.drop_blocked(messages, blocks).count() == is_delivered


def test_blocked_messages_are_dropped_and_the_rest_masked(spark):
    blocks = [
        ("user1:user2", "blocked"),
        ("user1:user3", "blocked"),
        ("user2:user4", "blocked"),
    ]
    words = [("black", "yes"), ("red", "yes"), ("gray", "yes"), ("blue", "no")]
    messages = [
        ("user4", "user1", "blue"),
        ("user2", "user1", "yellow"),
        ("user3", "user1", "red"),
        ("user5", "user1", "black night"),
    ]
    rules = Rules.current(
        create_sequenced_df(spark, blocks, schemas.BLOCK_LOG),
        create_sequenced_df(spark, words, schemas.WORD_LOG),
    )
    delivered = rules.moderate(create_sequenced_df(spark, messages, schemas.MESSAGE))
    assert rows(delivered, "sender", "text") == [
        ("user4", "blue"),
        ("user5", "***** night"),
    ]


def test_late_arriving_update_overrides_history_from_its_event_time(spark):
    log = [
        (1, at(hours=1), "a:b", "first"),
        (2, at(hours=5), "a:b", "never in force"),
        (3, at(hours=3), "a:b", None),
        (4, at(hours=7), "a:b", "second"),
        (5, at(hours=8), "a:b", None),
        (6, at(hours=8), "a:b", "at once again"),
    ]
    history = blocking.build_block_history(frame(spark, log + log, schemas.BLOCK_LOG))
    intervals = history.periods(blocking.is_block())
    assert rows(intervals, "reason", "valid_from", "valid_until") == [
        ("first", at(hours=1), at(hours=3)),
        ("second", at(hours=7), None),
    ]


@pytest.mark.parametrize("outlier_days", [0, -20_000])
def test_as_of_lookup_matches_reference_for_frequently_updated_key(spark, outlier_days):
    rng = random.Random(3)
    log = [
        (
            seq << 15,
            at(minutes=seq + rng.randint(-3, 3)),
            "a:b",
            rng.choice(["spam", "", None]),
        )
        for seq in range(600)
    ]
    log.append((-1, at(days=outlier_days), "a:b", "old"))
    messages = [
        (seq, at(seconds=30 * seq - 900), "b", "a", "hi") for seq in range(1300)
    ]
    actual = blocking.lookup_blocks_as_of(
        frame(spark, messages, schemas.MESSAGE), frame(spark, log, schemas.BLOCK_LOG)
    )
    expected = [
        (seq, model.table_as_of(log, ts).get("a:b")) for seq, ts, *_ in messages
    ]
    assert rows(actual, "seq", "block_reason") == expected


def test_range_join_handles_unbounded_intervals(spark):
    boundaries = [None, *(at(hours=hour) for hour in range(400)), None]
    intervals = frame(
        spark,
        (
            ("k", number, *bounds)
            for number, bounds in enumerate(zip(boundaries, boundaries[1:]))
        ),
        "key STRING, number INT, valid_from TIMESTAMP_NTZ, valid_until TIMESTAMP_NTZ",
    )
    timestamps = [
        at(days=-999),
        at(),
        at(hours=20, microseconds=-1),
        at(hours=20),
        at(days=999),
    ]
    points = frame(
        spark, (("k", ts) for ts in timestamps), "key STRING, ts TIMESTAMP_NTZ"
    )
    joined = TimeBuckets(intervals, "key", "valid_from").join(points, intervals, "key")
    assert rows(joined, "number") == [(0,), (1,), (20,), (21,), (400,)]


@pytest.mark.parametrize("aggregate", [F.min, F.max, F.sum])
@pytest.mark.parametrize("descending", [False, True])
def test_sliced_running_aggregates_match_window_function(spark, aggregate, descending):
    df = spark.range(-300, 300).select(
        (F.col("id") * 99_991).alias("seq"),
        F.nullif(F.pmod(F.hash("id"), F.lit(3)), F.lit(0)).alias("key"),
        F.nullif(F.hash("id", "id") % 5, F.lit(0)).alias("value"),
    )
    order = SlicedOrder.by_seq(df).reversed() if descending else SlicedOrder.by_seq(df)
    window = Window.partitionBy("key").orderBy(
        F.desc("seq") if descending else F.asc("seq")
    )
    expected_col = aggregate("value").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    actual = with_preceding(df, "before", aggregate, F.col("value"), ["key"], order)
    assert rows(actual) == rows(df.withColumn("before", expected_col))


def test_row_index_is_contiguous_across_slices(spark):
    df = spark.range(500).select((F.col("id") * 77_777).alias("seq"), "id")
    indexed = with_row_index(
        df, "position", [], SlicedOrder.by_seq(df), keep_ranges=True
    )
    assert [(row.id, row.position) for row in indexed.collect()] == [
        (n, n) for n in range(500)
    ]
