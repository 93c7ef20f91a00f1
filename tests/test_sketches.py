"""Check that sketch estimates match exact SQL results within their documented error bounds."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from chatsieve.reports import block_screen, queries, sketches
from tests.helpers import sort_rows, rows, run_sql


@pytest.fixture(params=["odd_tables", "large_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_estimates_within_tolerance(actual, statement, folder):
    """Assert that the first two columns match exactly and the rest are within 5% or +/-2."""
    exact = sort_rows(run_sql(statement, folder).fetchall())
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    for estimated_row, exact_row in zip(actual, exact):
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_daily_reach(spark, folder):
    assert_estimates_within_tolerance(
        rows(queries.approx_daily_reach(spark, folder)), "${daily_reach}", folder
    )


def test_word_spread(spark, folder):
    assert_estimates_within_tolerance(
        rows(queries.approx_word_spread(spark, folder)), "${word_spread}", folder
    )


def test_block_durations(spark, folder):
    exact = sorted(run_sql("${block_durations}", folder).fetchall())
    estimated = rows(queries.approx_block_durations(spark, folder))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for row, (*_, durations) in zip(estimated, exact):
        for estimate, quantile in zip(row[3:], sketches.QUANTILES.values()):
            assert (estimate is None) == (not durations)
            if durations:
                assert np.less(durations, estimate).mean() <= quantile + 0.005
                assert np.less_equal(durations, estimate).mean() >= quantile - 0.005


def test_finds_heavy_hitter_when_senders_far_outnumber_counters(spark):
    row_id = F.col("id")
    key = F.when(row_id % 500 == 0, "heavy").when(row_id % 1001 == 1, "light")
    raw_df = spark.range(100_000, numPartitions=7).select(
        key.otherwise(row_id.cast("string")).cast("binary").alias("record_key")
    )
    assert rows(sketches.heavy_senders(raw_df)) == [("heavy", 200, 100_000)]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, folder):
    statement = """
        SELECT block_key, count(*), bool_or(block_reason IS NOT NULL)
        FROM ${lookup_blocks} GROUP BY ALL
    """
    exact = sort_rows(run_sql(statement, folder).fetchall())
    estimated = rows(queries.approx_block_screen(spark, folder))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    outcomes = [
        (estimated_row[2], exact_row[2])
        for estimated_row, exact_row in zip(estimated, exact)
    ]
    assert (False, True) not in outcomes
    num_unblocked = sum(not is_blocked for _, is_blocked in outcomes)
    assert outcomes.count((True, False)) <= max(5, 0.01 * num_unblocked)


@pytest.mark.parametrize("keys", [0, 1, 80, 30_000])
def test_stored_bloom_filter_is_compact_and_contains_all_keys(spark, home, keys):
    pairs = spark.range(keys).select(
        F.col("id").cast("string").alias("receiver"), F.lit("pest").alias("sender")
    )
    blocks = pairs.select(F.concat_ws(":", "receiver", "sender").alias("block_key"))
    path = (home / "screen").path
    block_screen.build_bloom_filter(blocks).write.parquet(path)
    assert sum(file.stat().st_size for file in Path(path).iterdir()) <= 4 * keys + 1024
    result_df = block_screen.probe_bloom_filter(pairs, spark.read.parquet(path))
    assert result_df.filter("maybe_blocked").count() == keys
