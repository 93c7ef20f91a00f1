"""Tests that the auxiliary streaming jobs give the same results regardless of arrival order.

All messages are synthetic.
"""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from chatsieve import Tables, schemas, sql
from chatsieve.session import SPARK_CONFIG
from chatsieve.sources.folder_log import FolderLog
from chatsieve.sources.keyed_table import KeyedTable
from chatsieve.sources.replay import TableReplay
from chatsieve.streaming import floods, offenders, queries, sessions
from chatsieve.streaming.block_triggers import block_triggers
from chatsieve.streaming.live_rules import LiveWords
from chatsieve.streaming.resends import drop_resends
from chatsieve.streaming.runner import StreamRunner
from tests.helpers import assert_matches_sql, at, frame, rows, settings

TABLE_STREAMS = [
    "stream_conversation_sessions",
    "stream_flood_alerts",
    "stream_hourly_outcomes",
    "stream_repeat_offenders",
    "stream_rule_tables",
]
STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
HDFS_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
)


@pytest.fixture
def shuffled_arrival(monkeypatch):
    """Replay rows out of sequence and event-time order, in three batches assigned by hash."""

    def create_shuffled_replay(df, steps):
        return TableReplay(
            df, F.pmod(F.hash("seq", F.monotonically_increasing_id()), F.lit(3))
        )

    monkeypatch.setattr(TableReplay, "in_arrival_order", create_shuffled_replay)


@pytest.fixture
def no_state_settings(spark):
    """Unset the state store config to simulate a session not created by ``build_session``."""
    state_store_config = {
        name: value for name, value in SPARK_CONFIG.items() if ".stateStore." in name
    }
    with settings(spark, state_store_config):
        for name in state_store_config:
            spark.conf.unset(name)
        yield


def get_state_store_backends(query):
    """Wait for the query to finish and return its state backends: "disk" (RocksDB) or "heap"."""
    query.awaitTermination()
    operators = query.lastProgress.stateOperators
    return {
        "disk" if "rocksdbSstFileSize" in operator.customMetrics else "heap"
        for operator in operators
    }


def append_messages(spark, log, *messages):
    log.append(frame(spark, messages, schemas.MESSAGE))


def add_forbidden_word(spark, home, word):
    log = FolderLog(home / "words", schemas.WORD_LOG)
    log.append(frame(spark, [(0, at(), word, "yes")], schemas.WORD_LOG))
    return LiveWords(log)


@pytest.mark.parametrize(
    "name", [*TABLE_STREAMS, "ingest_messages", "stream_block_triggers"]
)
def test_results_are_independent_of_arrival_order(
    spark, odd_tables, shuffled_arrival, name
):
    assert_matches_sql(
        getattr(queries, name)(spark, odd_tables), sql.load_statement(name), odd_tables
    )


@pytest.mark.parametrize("name", TABLE_STREAMS)
def test_crash_after_merge_does_not_double_count(spark, odd_tables, monkeypatch, name):
    original_merge = KeyedTable.merge
    original_start = StreamRunner.start
    crashed_tokens = []

    def merge_then_crash_once(table, changes, delete_where=None, token=None, note=None):
        original_merge(table, changes, delete_where, token, note)
        if token and not crashed_tokens:
            crashed_tokens.append(token)
            raise RuntimeError("power cut")

    def start_and_recover(runner, writer):
        if not crashed_tokens:
            with pytest.raises(Exception, match="power cut"):
                original_start(runner, writer).awaitTermination()
        return original_start(runner, writer)

    monkeypatch.setattr(KeyedTable, "merge", merge_then_crash_once)
    monkeypatch.setattr(StreamRunner, "start", start_and_recover)
    assert_matches_sql(
        getattr(queries, name)(spark, odd_tables), sql.load_statement(name), odd_tables
    )
    assert crashed_tokens


def test_deduplicates_resent_messages(spark, odd_tables, shuffled_arrival):
    deduplicated_df = queries.stream_drop_resends(spark, odd_tables)
    statement = "SELECT DISTINCT ts, sender, receiver, text FROM chat_messages"
    assert_matches_sql(deduplicated_df.drop("seq"), statement, odd_tables)
    assert set(rows(deduplicated_df)) <= set(
        rows(Tables(spark, odd_tables).chat_messages, *deduplicated_df.columns)
    )


def test_late_message_merges_two_sessions(spark, home):
    log = FolderLog(home / "in", schemas.MESSAGE)
    table = sessions.session_table(home / "sessions")
    words = add_forbidden_word(spark, home, "red")

    def run_stream():
        runner = StreamRunner(home / "run")
        sessions.start_sessions(log.stream(), words, table, runner).awaitTermination()
        return rows(table.read(), "started", "ended", "messages", "sent_by_a", "masked")

    append_messages(
        spark, log, (0, at(), "b", "a", "red"), (1, at(minutes=60), "a", "b", None)
    )
    assert len(run_stream()) == 2
    append_messages(spark, log, (2, at(minutes=30), "b", "a", "hi"))
    assert run_stream() == [(at(), at(minutes=60), 3, 1, 1)]


def test_late_strike_updates_flag_and_strike_state_stays_bounded(spark, home):
    log = FolderLog(home / "in", schemas.MESSAGE)
    table = offenders.strike_table(home / "strikes")
    words = add_forbidden_word(spark, home, "red")

    def run_stream():
        runner = StreamRunner(home / "run")
        offenders.start_repeat_offenders(
            log.stream(), words, table, runner
        ).awaitTermination()
        return rows(offenders.get_flagged_senders(table))

    burst = ((seq, at(days=5, seconds=seq), "b", "a", "red") for seq in range(10, 1010))
    append_messages(
        spark, log, (0, at(), "b", "a", "red"), (1, at(days=1), "b", "a", "red"), *burst
    )
    assert run_stream() == [("b", 12, at(days=5, seconds=12), 1002)]
    assert rows(table.read().select(F.size("earliest"))) == [(5,)]
    append_messages(spark, log, (2000, at(hours=1), "b", "a", "red"))
    assert run_stream() == [("b", 1, at(days=1), 1003)]
    add_forbidden_word(spark, home, "sky")
    append_messages(spark, log, (2001, at(days=9), "b", "a", "sky"))
    assert run_stream() == [("b", 1, at(days=1), 1004)]


def test_tenth_distinct_receiver_triggers_flood_alert(spark, home):
    log = FolderLog(home / "in", schemas.MESSAGE)
    alerts = floods.alert_table(home / "alerts")

    def run_stream():
        floods.start_flood_alerts(
            log.stream(), alerts, StreamRunner(home / "run")
        ).awaitTermination()
        return rows(alerts.read())

    receivers = [None, *(f"r{i % 9}" for i in range(12))]
    append_messages(
        spark,
        log,
        *((seq, at(), "b", receiver, "hi") for seq, receiver in enumerate(receivers)),
    )
    append_messages(spark, log, (20, at(minutes=10), "b", "just too late", "hi"))
    assert run_stream() == []
    append_messages(spark, log, (21, at(minutes=10, microseconds=-1), "b", "r9", "hi"))
    assert run_stream() == [("b", at(), 10, 14)]


@pytest.mark.parametrize("job", ["resends", "floods", "triggers"])
def test_watermark_evicts_expired_state(spark, home, job):
    log = FolderLog(home / "in", schemas.MESSAGE)
    runner = StreamRunner(home / "run")
    block_log = FolderLog(home / "blocks", schemas.BLOCK_LOG)
    watermark_delay = timedelta(hours=1)
    query_factories = {
        "resends": lambda: runner.append_files(
            drop_resends(log.stream(), watermark_delay), home / "out"
        ),
        "floods": lambda: floods.start_flood_alerts(
            log.stream(),
            floods.alert_table(home / "out"),
            runner,
            lateness=watermark_delay,
        ),
        "triggers": lambda: runner.append_files(
            block_triggers(log.stream(), block_log.stream(), lateness=watermark_delay),
            home / "out",
        ),
    }

    def run_and_count_state_rows(day, count):
        append_messages(
            spark,
            log,
            *((day * 100 + n, at(days=day), "b", f"r{n}", "hi") for n in range(count)),
        )
        block = (day, at(days=day, minutes=1), "r0:b", "spam")
        block_log.append(frame(spark, [block], schemas.BLOCK_LOG))
        query = query_factories[job]()
        query.awaitTermination()
        return sum(
            operator.numRowsTotal for operator in query.lastProgress.stateOperators
        )

    assert run_and_count_state_rows(day=0, count=50) >= 50
    assert run_and_count_state_rows(day=1, count=1) < 20


@pytest.mark.parametrize("job", ["resends", "floods", "triggers"])
def test_state_store_defaults_to_rocksdb_in_unconfigured_session(
    spark, home, no_state_settings, job
):
    log = FolderLog(home / "in", schemas.MESSAGE)
    runner = StreamRunner(home / "run")
    block_log = FolderLog(home / "blocks", schemas.BLOCK_LOG).create()
    output_dir = home / "out"
    query_factories = {
        "resends": lambda: runner.append_files(drop_resends(log.stream()), output_dir),
        "floods": lambda: floods.start_flood_alerts(
            log.stream(), floods.alert_table(output_dir), runner
        ),
        "triggers": lambda: runner.append_files(
            block_triggers(log.stream(), block_log.stream()), output_dir
        ),
    }
    append_messages(spark, log, (0, at(), "b", "a", "hi"))
    original_config = spark.conf.getAll
    assert get_state_store_backends(query_factories[job]()) == {"disk"}
    assert spark.conf.getAll == original_config


def test_configured_state_store_is_used_and_restored_from_checkpoint(
    spark, home, no_state_settings
):
    log = FolderLog(home / "in", schemas.MESSAGE)
    alerts = floods.alert_table(home / "alerts")

    def run_stream():
        return get_state_store_backends(
            floods.start_flood_alerts(log.stream(), alerts, StreamRunner(home / "run"))
        )

    append_messages(
        spark, log, *((seq, at(), "b", f"r{seq}", "hi") for seq in range(9))
    )
    spark.conf.set(STATE_STORE_PROVIDER_KEY, HDFS_STATE_STORE_PROVIDER)
    assert run_stream() == {"heap"}
    assert spark.conf.get(STATE_STORE_PROVIDER_KEY, None) == HDFS_STATE_STORE_PROVIDER
    spark.conf.unset(STATE_STORE_PROVIDER_KEY)
    append_messages(spark, log, (9, at(), "b", "r0", "hi"), (10, at(), "b", "r9", "hi"))
    assert run_stream() == {"heap"}
    assert rows(alerts.read()) == [("b", at(minutes=-5), 10, 11), ("b", at(), 10, 11)]
