"""Force the code paths for large or skewed data on small inputs, and check physical plans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from chatsieve import Rules, Tables, classify_records, decode_messages, sql
from chatsieve.catalog import QUERIES
from chatsieve.functions.clock import timestamp_ntz_lit
from chatsieve.operators import dictionary, graphs, history, spans
from chatsieve.sources.folder_log import FolderLog
from chatsieve.streaming import live_rules
from chatsieve.streaming.runner import StreamRunner
from tests.helpers import START_TIME, assert_matches_sql, settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


def assert_matches_sql_without_broadcast(spark, name, folder):
    with settings(spark, NO_BROADCAST_CONF):
        assert_matches_sql(
            QUERIES[name](spark, folder), sql.load_statement(name), folder
        )


@pytest.mark.parametrize(
    "name",
    [
        "drop_blocked_as_of",
        "block_periods",
        "blocked_attempts",
        "messages_before_block",
        "word_periods",
    ],
)
def test_hot_keys_are_split_into_buckets(spark, odd_tables, monkeypatch, name):
    monkeypatch.setattr(spans, "CROWDED", 3)
    monkeypatch.setattr(spans, "CHANGES_PER_CELL", 1)
    monkeypatch.setattr(spans, "MAX_CUTS", 20)
    monkeypatch.setattr(history, "HOT_KEY_ROWS", 5)
    assert_matches_sql_without_broadcast(spark, name, odd_tables)


@pytest.mark.parametrize(
    "name",
    [
        "moderate_stream",
        "word_hit_counts",
        "mask_spans",
        "word_proposal_impact",
        "word_ban_effect",
        "mask_evasions",
    ],
)
def test_oversized_dictionary_falls_back_to_join(spark, odd_tables, monkeypatch, name):
    monkeypatch.setattr(dictionary, "MAX_SHIPPED_BYTES", 0)
    assert_matches_sql_without_broadcast(spark, name, odd_tables)


@pytest.mark.parametrize("name", ["account_reputation", "chat_communities"])
def test_high_degree_vertices_are_sharded(spark, odd_tables, monkeypatch, name):
    monkeypatch.setattr(graphs, "EDGES_PER_SHARD", 4)
    assert_matches_sql_without_broadcast(spark, name, odd_tables)


def test_large_block_log_is_filtered_to_batch_keys(spark, odd_tables, monkeypatch):
    monkeypatch.setattr(live_rules, "LARGE_LOG_BYTES", 0)
    assert_matches_sql_without_broadcast(spark, "moderate_stream", odd_tables)


@pytest.mark.parametrize(
    "name", ["chat_communities", "moderate_stream", "stream_rule_tables"]
)
def test_cache_eviction_before_each_write_does_not_change_results(
    spark, odd_tables, monkeypatch, name
):
    """Simulate executor loss by evicting all cached blocks before each write."""
    original_write = DataFrameWriter.parquet
    jsc = spark.sparkContext._jsc
    evicted_rdd_ids = []

    def evict_cache_and_write(writer, *args, **kwargs):
        for rdd_id in list(jsc.getPersistentRDDs()):
            jsc.env().blockManager().master().removeRdd(rdd_id, True)
            evicted_rdd_ids.append(rdd_id)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", evict_cache_and_write)
    assert_matches_sql_without_broadcast(spark, name, odd_tables)
    assert evicted_rdd_ids


def test_range_join_is_not_quadratic_on_skewed_timestamps(spark):
    """Joining on the key or on equal-width buckets alone would take ten billion comparisons."""
    num_rows = 100_000
    row_id = F.col("id")
    offset_ms = F.when(row_id == 0, -(10**12)).otherwise(row_id)
    ts = timestamp_ntz_lit(START_TIME) + F.expr("INTERVAL 1 MILLISECOND") * offset_ms
    events_df = spark.range(num_rows).select(
        row_id, F.lit("k").alias("key"), ts.alias("ts")
    )
    intervals_df = events_df.select(
        "key",
        row_id.alias("span"),
        F.col("ts").alias("valid_from"),
        (F.col("ts") + F.expr("INTERVAL 1 MILLISECOND")).alias("valid_until"),
    )
    joined_df = spans.TimeBuckets(events_df, "key").join(events_df, intervals_df, "key")
    assert joined_df.agg(F.count("*"), F.count_if(row_id == F.col("span"))).first() == (
        num_rows,
        num_rows,
    )


@pytest.mark.parametrize("rules_from", [Rules.current, Rules.as_of])
def test_hot_pair_triggers_skew_join_when_blocks_are_too_large_to_broadcast(
    spark, odd_tables, rules_from
):
    tables = Tables(spark, odd_tables)
    small_partition_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    id_hash = F.sha1(F.col("id").cast("string"))
    messages = spark.range(30_000, numPartitions=8).select(
        timestamp_ntz_lit(START_TIME).alias("ts"),
        F.when(F.col("id") % 3 == 0, "b").otherwise(id_hash).alias("sender"),
        F.lit("a").alias("receiver"),
        id_hash.alias("text"),
    )
    with settings(spark, {**NO_BROADCAST_CONF, **small_partition_conf}):
        delivered_df = rules_from(tables.block_log, tables.word_log).moderate(messages)
        delivered_df.collect()
        assert "skew=true" in get_query_plan(delivered_df)


def test_micro_batches_use_adaptive_query_execution(spark, home):
    log = FolderLog(home / "log", "id BIGINT")
    plans = []
    log.append(spark.range(3))
    query = StreamRunner(home / "run").each_batch(
        log.stream(), lambda batch: plans.append(get_query_plan(batch.rows.distinct()))
    )
    query.awaitTermination()
    assert "AdaptiveSparkPlan" in plans[0]


def test_moderation_does_not_shuffle_messages_when_block_table_is_small(
    spark, medium_tables
):
    tables = Tables(spark, medium_tables)
    rules = Rules.current(tables.block_log, tables.word_log)
    for df in (
        rules.moderate(decode_messages(tables.message_records)),
        rules.judge(classify_records(tables.message_records)),
    ):
        assert re.findall(r"hashpartitioning\((\w+)", get_query_plan(df)) == [
            "block_key"
        ]
        assert get_plan_operators(df).count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "name",
    [
        "daily_outcomes",
        "daily_top_words",
        "inbox_latest",
        "mask_documents",
        "mask_spans",
        "mask_words_as_of",
        "sender_scorecard",
        "word_ban_effect",
        "word_hit_counts",
        "word_proposal_impact",
    ],
)
def test_plan_has_one_arrow_udf_pass_and_only_equi_joins(spark, small_tables, name):
    operators = get_plan_operators(QUERIES[name](spark, small_tables))
    assert operators.count("ArrowEvalPython") == 1
    assert not {"BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        operators
    )


@pytest.mark.parametrize(
    "name", ["daily_outcomes", "sender_scorecard", "dictionary_vs_reviews"]
)
def test_count_only_reports_do_not_shuffle_text(spark, small_tables, name):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_query_plan(QUERIES[name](spark, small_tables))
    exchanges = re.findall(r"^\(\d+\) Exchange\nInput .*", plan, re.MULTILINE)
    assert exchanges and not [
        line for line in exchanges if re.search("text#|record_value#", line)
    ]


@pytest.mark.parametrize(
    "name", ["lookup_blocks", "blocked_attempts", "block_key_collisions"]
)
def test_unused_text_column_is_pruned(spark, small_tables, name):
    assert "text:string" not in get_query_plan(QUERIES[name](spark, small_tables))


def test_inbox_limit_is_applied_before_shuffle(spark, small_tables):
    assert "20, Partial" in get_query_plan(QUERIES["inbox_latest"](spark, small_tables))
