"""Run the streaming jobs by replaying a directory of stored tables.

Each function feeds historical data to its job in several steps and returns the job's final output.
Unless noted otherwise, the job is restarted from its checkpoint for every step.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatsieve.functions.clock import week_start
from chatsieve.operators.codec import decode_messages, decode_valid_records
from chatsieve.sources.day_table import DatePartitionedTable
from chatsieve.sources.logs import ServiceLogs
from chatsieve.sources.replay import TableReplay
from chatsieve.sources.tables import Tables
from chatsieve.sources.workspace import create_scratch_folder
from chatsieve.streaming import (
    application,
    floods,
    ingest,
    offenders,
    outcomes,
    sessions,
)
from chatsieve.streaming.block_triggers import block_triggers
from chatsieve.streaming.live_rules import LiveRules, LiveWords
from chatsieve.streaming.resends import drop_resends
from chatsieve.streaming.rule_tables import RuleTables
from chatsieve.streaming.runner import StreamRunner, running
from chatsieve.streaming.service import start_service

REPLAY_STEPS = 2
POLL_INTERVAL = "50 milliseconds"


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw message log from its earliest record and decode it into typed messages."""
    return _replay_into_files(decode_messages, Tables(spark, data_dir).message_records)


def moderate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the moderation service without restarts as records arrive, and return its output."""
    tables = Tables(spark, data_dir)
    logs = ServiceLogs.in_scratch_space(spark)
    records = TableReplay.in_arrival_order(tables.message_records, REPLAY_STEPS + 1)
    run = StreamRunner(create_scratch_folder(spark, "checkpoint"), POLL_INTERVAL)
    rules = LiveRules(tables.live_block_log, tables.live_word_log)
    query = start_service(
        records.log.stream(), rules, logs.output, logs.quarantine, run
    )
    with running(query):
        for _ in records:
            query.processAllAvailable()
    return decode_valid_records(logs.output.read()).drop("ts")


def moderate_stream_live_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each week's rules, then its records, without restarts; return the service output."""
    tables = Tables(spark, data_dir)
    logs = ServiceLogs.in_scratch_space(spark)
    week = week_start(F.col("ts"))
    records = TableReplay(tables.message_records, week)
    blocks = TableReplay(tables.block_log, week)
    words = TableReplay(tables.word_log, week)
    run = StreamRunner(create_scratch_folder(spark, "checkpoint"), POLL_INTERVAL)
    rules = LiveRules(blocks.log, words.log)
    query = start_service(
        records.log.stream(), rules, logs.output, logs.quarantine, run
    )
    with running(query):
        for step in records.steps:
            for replay in (blocks, words, records):
                replay.release_through(step)
            query.processAllAvailable()
    return decode_valid_records(logs.output.read()).select(
        "partition_id", "seq", week.alias("week_start"), "sender", "receiver", "text"
    )


def publish_and_moderate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the service: create the logs, publish pending rules and messages, and moderate."""
    tables = Tables(spark, data_dir)
    logs = application.publish_and_moderate(
        create_scratch_folder(spark, "logs"),
        tables.block_requests,
        tables.word_proposals,
        tables.chat_messages,
    )
    return decode_valid_records(logs.output.read()).select(
        "seq", "sender", "receiver", "text"
    )


def ingest_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw stream into a typed, date-partitioned table and summarize its contents."""
    records = TableReplay.in_arrival_order(
        Tables(spark, data_dir).message_records, REPLAY_STEPS
    )
    table = DatePartitionedTable(create_scratch_folder(spark, "messages"))
    logs = ServiceLogs.in_scratch_space(spark)
    run = StreamRunner(create_scratch_folder(spark, "checkpoint"))
    for _ in records:
        ingest.start_ingest(
            records.log.stream(), table, logs.quarantine, run
        ).awaitTermination()
    return ingest.summarize_ingested(table.read())


def stream_rule_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the block and word tables after applying the stream of raw rule records."""
    tables = Tables(spark, data_dir)
    rules = RuleTables.at(create_scratch_folder(spark, "rules"))
    rules.load(tables.block_log, tables.word_log)
    _replay(rules.follow, tables.rule_records)
    return rules.entries()


def stream_hourly_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly counts of moderation outcomes maintained for a live dashboard."""
    tables = Tables(spark, data_dir)
    counts = outcomes.outcome_table(create_scratch_folder(spark, "hours"))
    rules = LiveRules(tables.live_block_log, tables.live_word_log)
    _replay(
        lambda records, run: outcomes.start_hourly_outcomes(
            records, rules, counts, run
        ),
        tables.message_records,
    )
    return counts.read()


def stream_flood_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for senders who messaged ten or more receivers within ten minutes."""
    alerts = floods.alert_table(create_scratch_folder(spark, "alerts"))
    _replay(
        lambda messages, run: floods.start_flood_alerts(messages, alerts, run),
        Tables(spark, data_dir).chat_messages,
    )
    return alerts.read()


def stream_repeat_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return senders flagged on their third masked message within 24 hours."""
    tables = Tables(spark, data_dir)
    words = LiveWords(tables.live_word_log)
    strikes = offenders.strike_table(create_scratch_folder(spark, "strikes"))
    _replay(
        lambda messages, run: offenders.start_repeat_offenders(
            messages, words, strikes, run
        ),
        tables.chat_messages,
    )
    return offenders.get_flagged_senders(strikes)


def stream_conversation_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversation sessions per account pair, each with its masked message count."""
    tables = Tables(spark, data_dir)
    words = LiveWords(tables.live_word_log)
    table = sessions.session_table(create_scratch_folder(spark, "sessions"))
    _replay(
        lambda messages, run: sessions.start_sessions(messages, words, table, run),
        tables.chat_messages,
    )
    return table.read()


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages with duplicates from producer retries removed."""
    deduplicated = _replay_into_files(
        drop_resends, Tables(spark, data_dir).chat_messages
    )
    return deduplicated.select("ts", "sender", "receiver", "text", "seq")


def stream_block_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages whose sender was blocked within the next ten minutes."""
    tables = Tables(spark, data_dir)
    return _replay_into_files(block_triggers, tables.chat_messages, tables.block_log)


def _replay(start: Callable[..., StreamingQuery], *inputs: DataFrame) -> None:
    """For each replay step, call ``start(*streams, run=...)`` and wait for the query to finish."""
    replays = [TableReplay.in_arrival_order(df, REPLAY_STEPS) for df in inputs]
    run = StreamRunner(create_scratch_folder(inputs[0].sparkSession, "checkpoint"))
    for _ in zip_longest(*replays):
        start(*(replay.log.stream() for replay in replays), run=run).awaitTermination()


def _replay_into_files(
    transform: Callable[..., DataFrame], *inputs: DataFrame
) -> DataFrame:
    """Replay the inputs through ``transform`` into an append-mode file sink and read it back."""
    spark = inputs[0].sparkSession
    output_dir = create_scratch_folder(spark, "output")

    def start_query(*streams: DataFrame, run: StreamRunner) -> StreamingQuery:
        return run.append_files(transform(*streams), output_dir)

    _replay(start_query, *inputs)
    return spark.read.schema(transform(*inputs).schema).parquet(output_dir.path)
