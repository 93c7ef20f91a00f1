"""Command-line interface: ``python -m chatsieve <command> --help``.

Each command is a function whose parameters after ``spark`` become its CLI options. Locations are
paths or URIs on any file system that Spark supports.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import signal
import sys
import threading
import uuid
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chatsieve import schemas
from chatsieve.catalog import QUERIES
from chatsieve.learning import abuse, block_risk
from chatsieve.learning.segments import segment_senders
from chatsieve.operators.blocking import get_current_blocks
from chatsieve.operators.changelog import normalize_changelog
from chatsieve.operators.moderation import Rules
from chatsieve.plans import archive, block_store, delivery, publishing
from chatsieve.plans.backfill import backfill
from chatsieve.plans.ordered_log import OrderedLog
from chatsieve.plans.quarantine import replay_quarantine
from chatsieve.plans.reconcile import reconcile
from chatsieve.reports import sketches
from chatsieve.reports.block_screen import build_bloom_filter
from chatsieve.reports.senders import sender_scorecard
from chatsieve.session import build_session
from chatsieve.sources.day_table import DatePartitionedTable
from chatsieve.sources.files import Location
from chatsieve.sources.folder_log import FolderLog
from chatsieve.sources.kafka import open_topic
from chatsieve.sources.logs import ServiceLogs
from chatsieve.streaming import application, floods, offenders, outcomes, sessions
from chatsieve.streaming.block_triggers import block_triggers
from chatsieve.streaming.ingest import start_ingest
from chatsieve.streaming.live_rules import LiveRules, LiveWords
from chatsieve.streaming.resends import drop_resends
from chatsieve.streaming.rule_tables import RuleTables
from chatsieve.streaming.runner import StreamRunner, running
from chatsieve.streaming.service import start_service

_KEY_VALUE_OPTION = {
    "action": "append",
    "metavar": "KEY=VALUE",
    "type": lambda pair: pair.partition("=")[::2],
}

PATH_ARGUMENTS = {
    "records": "raw message records",
    "messages": "typed messages",
    "blocks": "the block log, as typed rows or raw records",
    "words": "the word log, as typed rows or raw records",
    "updates": "raw rule records",
    "block_requests": "blocks and unblocks to publish",
    "word_edits": "dictionary edits to publish",
    "reviews": "moderators' verdicts",
    "output": "the output log or folder",
    "table": "the stored table",
    "quarantine": "the log of invalid records",
    "audit": "also keep each message, unmasked, as received and as delivered",
    "report": "a new folder for the result; without it the first rows are printed",
    "model": "the folder of the model",
    "home": "the folder that holds the four logs",
    "tables": "the folder that holds <table>.parquet",
    "checkpoint": "where the stream saves its progress",
}
OPTION_ARGUMENTS = {
    "every": {
        "help": "keep running at this interval, such as '5 seconds'; else catch up and end"
    },
    "token": {
        "help": "a name for this run; a second run under it writes nothing twice"
    },
    "first_day": {"type": date.fromisoformat, "help": "the first day to rebuild"},
    "last_day": {"type": date.fromisoformat, "help": "the last day to rebuild"},
    "before": {
        "type": date.fromisoformat,
        "help": "train on earlier days and test on the rest",
    },
    "late_hours": {
        "type": float,
        "help": "bound the state by dropping rows later than this",
    },
    "max_batch_bytes": {
        "type": int,
        "help": "about how much input one micro-batch may take",
    },
    "servers": {
        "help": "the brokers, as host:port,..., or the path of a folder of topics"
    },
    "option": {**_KEY_VALUE_OPTION, "help": "an option of the Kafka connector"},
    "messages_topic": {"help": "default: %(default)s"},
    "blocks_topic": {"help": "default: %(default)s"},
    "words_topic": {"help": "default: %(default)s"},
    "output_topic": {"help": "default: %(default)s"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}

_HANDLED_ERRORS = (
    delivery.InvalidRecordError,
    publishing.StalePositionError,
    OSError,
    AnalysisException,
    StreamingQueryException,
)
_COMMANDS: dict[str, Callable[..., None]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(_build_parser().parse_args(argv))
    name = options.pop("command")
    spark_conf = dict(options.pop("conf"))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("chatsieve").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"chatsieve {name}", None, spark_conf
    )
    for option in options.keys() & PATH_ARGUMENTS.keys():
        if options[option] is not None:
            options[option] = Location(spark, options[option])
    try:
        _COMMANDS[name](spark, **options)
    except _HANDLED_ERRORS as error:
        print(f"{name} failed: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="chatsieve", description="Chat moderation on Spark."
    )
    parser.add_argument(
        "--conf", **_KEY_VALUE_OPTION, default=[], help="override a Spark setting"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, func in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=func.__doc__, description=func.__doc__
        )
        for param in list(inspect.signature(func).parameters.values())[1:]:
            required = param.default is param.empty
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                required=required,
                default=None if required else param.default,
                **OPTION_ARGUMENTS.get(param.name)
                or {"help": PATH_ARGUMENTS[param.name], "metavar": "PATH"},
            )
    return parser


def _register_command(
    name: str,
) -> Callable[[Callable[..., None]], Callable[..., None]]:
    return lambda func: _COMMANDS.setdefault(name, func)


@_register_command("moderate")
def _moderate(
    spark, records, blocks, words, output, quarantine, audit=None, token=None
) -> None:
    """Moderate raw records using the current rules and quarantine invalid records."""
    job_args = (
        _read(records),
        _load_current_rules(blocks, words),
        FolderLog(output),
        _open_quarantine_log(quarantine),
    )
    if audit is None:
        delivery.moderate_records(*job_args, token)
    else:
        delivery.moderate_with_audit(
            *job_args, FolderLog(audit, delivery.AUDIT_SCHEMA), token
        )


@_register_command("moderate-strict")
def _moderate_strict(
    spark, records, blocks, words, output, token=None, report=None
) -> None:
    """Moderate each partition up to its first invalid record, and fail if there is one.

    A report covering all partitions is always written, by default under _reports in the output.
    """
    job_args = (
        _read(records),
        _load_current_rules(blocks, words),
        FolderLog(output),
        token,
    )
    report = report or output / "_reports" / uuid.uuid4().hex
    _show_or_write(delivery.moderate_until_invalid(*job_args), report)
    print(f"the report is in {report.path}")
    delivery.fail_if_halted(spark.read.parquet(report.path))


@_register_command("serve")
def _serve(
    spark,
    records,
    blocks,
    words,
    output,
    checkpoint,
    quarantine=None,
    every=None,
    max_batch_bytes=None,
) -> None:
    """Run the service on folder logs. Fails on an invalid record unless a quarantine is set."""
    stream = FolderLog(records).stream(max_batch_bytes)
    rules = _load_live_rules(blocks, words)
    runner = StreamRunner(checkpoint, every)
    _await_streams(
        start_service(
            stream, rules, FolderLog(output), _open_quarantine_log(quarantine), runner
        )
    )


@_register_command("serve-ordered")
def _serve_ordered(
    spark, records, blocks, words, output, checkpoint, quarantine=None, every=None
) -> None:
    """Run the service, writing to a partitioned log that preserves per-sender ordering."""
    stream = FolderLog(records).stream_whole_entries()
    rules = _load_live_rules(blocks, words)
    runner = StreamRunner(checkpoint, every)
    _await_streams(
        start_service(
            stream, rules, OrderedLog(output), _open_quarantine_log(quarantine), runner
        )
    )


@_register_command("serve-topics")
def _serve_topics(
    spark,
    servers,
    checkpoint,
    quarantine=None,
    every="5 seconds",
    option=None,
    messages_topic=schemas.MESSAGES_TOPIC,
    blocks_topic=schemas.BLOCKS_TOPIC,
    words_topic=schemas.WORDS_TOPIC,
    output_topic=schemas.OUTPUT_TOPIC,
) -> None:
    """Run the service, reading from and writing to Kafka topics."""
    topic_names = (messages_topic, blocks_topic, words_topic, output_topic)
    topics = (
        open_topic(spark, servers, name, dict(option or [])) for name in topic_names
    )
    runner = StreamRunner(checkpoint, every)
    _await_streams(
        *application.start_topic_service(
            *topics, _open_quarantine_log(quarantine), runner
        )
    )


@_register_command("publish")
def _publish(
    spark, home, block_requests=None, word_edits=None, messages=None, token=None
) -> None:
    """Append rule updates and messages to their logs, creating any missing logs."""
    pending = _read_pending(block_requests, word_edits, messages)
    publishing.publish_to_logs(pending, ServiceLogs.create(home), token)


@_register_command("publish-topics")
def _publish_topics(
    spark,
    servers,
    block_requests=None,
    word_edits=None,
    messages=None,
    token=None,
    report=None,
    option=None,
    messages_topic=schemas.MESSAGES_TOPIC,
    blocks_topic=schemas.BLOCKS_TOPIC,
    words_topic=schemas.WORDS_TOPIC,
) -> None:
    """Publish rule updates and messages to topics, creating missing ones, and list the receipts."""
    pending = _read_pending(block_requests, word_edits, messages)
    topic_names = publishing.TopicNames(blocks_topic, words_topic, messages_topic)
    result = publishing.publish_to_topics(
        spark, pending, servers, topic_names, dict(option or []), token
    )
    _show_or_write(result.receipts, report)
    if unsent_count := result.unsent.count():
        _show_or_write(result.unsent, report and report / "_unsent")
        raise OSError(
            f"{unsent_count} records were too large for their topic and were not sent"
        )


@_register_command("publish-and-moderate")
def _publish_and_moderate(
    spark, home, block_requests, word_edits, messages, token=None
) -> None:
    """Set up the logs, publish rules and messages, and moderate the published messages."""
    application.publish_and_moderate(
        home,
        _read(block_requests, schemas.BLOCK_REQUEST),
        _read(word_edits, schemas.WORD_LOG),
        _read(messages, schemas.MESSAGE),
        token,
    )


@_register_command("write-ordered")
def _write_ordered(spark, messages, blocks, words, output, token=None) -> None:
    """Moderate typed messages and write a partitioned log that preserves per-sender ordering."""
    OrderedLog(output).deliver(
        _read(messages, schemas.MESSAGE), _load_current_rules(blocks, words), token
    )


@_register_command("backfill")
def _backfill(
    spark,
    records,
    blocks,
    words,
    table,
    quarantine,
    first_day=date.min,
    last_day=date.max,
) -> None:
    """Backfill delivered messages for a date range (default: all) using point-in-time rules."""
    inputs = (_read(records), _read_block_log(blocks), _read_word_log(words))
    backfill(
        *inputs,
        DatePartitionedTable(table),
        _open_quarantine_log(quarantine),
        first_day,
        last_day,
    )


@_register_command("remoderate")
def _remoderate(spark, messages, blocks, words, table, report=None) -> None:
    """Reprocess the archive of delivered messages using the current rules."""
    archive_table = archive.archive_table(table)
    originals_df = _read(messages, schemas.MESSAGE)
    archive.initialize_archive(
        archive_table, originals_df, _read_block_log(blocks), _read_word_log(words)
    )
    _show_or_write(
        archive.remoderate(
            archive_table, originals_df, _load_current_rules(blocks, words)
        ),
        report,
    )


@_register_command("replay-quarantine")
def _replay_quarantine(spark, quarantine, blocks, words, output) -> None:
    """Replay quarantined records that were rejected only for an extra JSON member."""
    replay_quarantine(
        _open_quarantine_log(quarantine).existing(),
        _load_current_rules(blocks, words),
        FolderLog(output),
    )


@_register_command("reconcile")
def _reconcile(spark, records, blocks, words, output, report=None) -> None:
    """Report missing, duplicate or incorrectly masked messages in an output log."""
    _show_or_write(
        reconcile(_read(records), _load_current_rules(blocks, words), _read(output)),
        report,
    )


@_register_command("merge-blocks")
def _merge_blocks(spark, blocks, updates, table) -> None:
    """Merge new raw block records into the block table, which is initialized from the block log."""
    block_table = block_store.block_table(table)
    block_store.initialize_block_table(block_table, _read_block_log(blocks))
    block_store.merge_block_updates(block_table, _read(updates))


@_register_command("compact-blocks")
def _compact_blocks(spark, blocks, output) -> None:
    """Compact the block log to one row per key and write it to a new directory."""
    block_store.compact_log(_read_block_log(blocks)).write.parquet(output.path)


@_register_command("ingest")
def _ingest(spark, records, table, quarantine, checkpoint, every=None) -> None:
    """Ingest the raw message stream into a typed, date-partitioned table."""
    stream = FolderLog(records).stream()
    runner = StreamRunner(checkpoint, every)
    _await_streams(
        start_ingest(
            stream,
            DatePartitionedTable(table),
            _open_quarantine_log(quarantine),
            runner,
        )
    )


@_register_command("follow-rules")
def _sync_rules(spark, blocks, words, updates, table, checkpoint, every=None) -> None:
    """Sync the block and word tables from a stream of raw rule records."""
    tables = RuleTables.at(table)
    tables.load(_read_block_log(blocks), _read_word_log(words))
    _await_streams(
        tables.follow(FolderLog(updates).stream(), StreamRunner(checkpoint, every))
    )


@_register_command("watch-outcomes")
def _watch_outcomes(
    spark, records, blocks, words, table, checkpoint, every=None
) -> None:
    """Maintain hourly counts of moderation outcomes."""
    stream = FolderLog(records).stream()
    outcome_table = outcomes.outcome_table(table)
    rules = _load_live_rules(blocks, words)
    runner = StreamRunner(checkpoint, every)
    _await_streams(outcomes.start_hourly_outcomes(stream, rules, outcome_table, runner))


@_register_command("watch-floods")
def _watch_floods(
    spark, messages, table, checkpoint, every=None, late_hours=None
) -> None:
    """Maintain a table of alerts for senders who message many receivers within minutes."""
    alert_table = floods.alert_table(table)
    runner = StreamRunner(checkpoint, every)
    _await_streams(
        floods.start_flood_alerts(
            _read_message_stream(messages),
            alert_table,
            runner,
            lateness=_hours_to_timedelta(late_hours),
        )
    )


@_register_command("watch-offenders")
def _watch_offenders(spark, messages, words, table, checkpoint, every=None) -> None:
    """Maintain a table of senders with three masked messages within 24 hours."""
    dictionary = LiveWords(FolderLog(words, schemas.ANY_WORD_LOG))
    runner = StreamRunner(checkpoint, every)
    strike_table = offenders.strike_table(table)
    _await_streams(
        offenders.start_repeat_offenders(
            _read_message_stream(messages), dictionary, strike_table, runner
        )
    )


@_register_command("watch-sessions")
def _watch_sessions(spark, messages, words, table, checkpoint, every=None) -> None:
    """Maintain a table of conversation sessions between pairs of accounts."""
    dictionary = LiveWords(FolderLog(words, schemas.ANY_WORD_LOG))
    runner = StreamRunner(checkpoint, every)
    session_table = sessions.session_table(table)
    _await_streams(
        sessions.start_sessions(
            _read_message_stream(messages), dictionary, session_table, runner
        )
    )


@_register_command("watch-block-triggers")
def _watch_block_triggers(
    spark, messages, blocks, output, checkpoint, every=None, late_hours=None
) -> None:
    """Append messages that were followed by a block within ten minutes to the output."""
    updates = FolderLog(blocks, schemas.ANY_BLOCK_LOG).stream()
    block_log = normalize_changelog(updates, "block_key", "reason")
    matched_df = block_triggers(
        _read_message_stream(messages),
        block_log,
        lateness=_hours_to_timedelta(late_hours),
    )
    _await_streams(StreamRunner(checkpoint, every).append_files(matched_df, output))


@_register_command("drop-resends")
def _deduplicate_messages(
    spark, messages, output, checkpoint, every=None, late_hours=None
) -> None:
    """Deduplicate resent messages and append the result to the output."""
    deduplicated_df = drop_resends(
        _read_message_stream(messages), _hours_to_timedelta(late_hours)
    )
    _await_streams(
        StreamRunner(checkpoint, every).append_files(deduplicated_df, output)
    )


@_register_command("train-abuse")
def _train_abuse(spark, messages, reviews, before, model) -> None:
    """Train the abuse classifier, save it to a new directory and report holdout metrics."""
    abuse.train(
        _read(messages, schemas.MESSAGE), _read(reviews, schemas.VERDICT), before, model
    )


@_register_command("score-abuse")
def _score_abuse(spark, messages, model, report=None) -> None:
    """Score messages with a saved abuse classifier."""
    _show_or_write(
        abuse.score(_read(messages, schemas.MESSAGE), model).select("seq", "score"),
        report,
    )


@_register_command("predict-blocks")
def _predict_blocks(spark, messages, blocks, words, before, model, report=None) -> None:
    """Train and save the block risk model, and score account pairs that have been in contact."""
    inputs = (
        _read(messages, schemas.MESSAGE),
        _read_block_log(blocks),
        _read_word_log(words),
    )
    _show_or_write(block_risk.predict(*inputs, before, model), report)


@_register_command("segment-senders")
def _segment_senders(spark, messages, blocks, words, model, report=None) -> None:
    """Cluster senders and save the centroids and feature scaling parameters."""
    inputs = (
        _read(messages, schemas.MESSAGE),
        _read_block_log(blocks),
        _read_word_log(words),
    )
    _show_or_write(segment_senders(sender_scorecard(*inputs), model), report)


@_register_command("sketch-senders")
def _sketch_senders(spark, messages, blocks, table, token=None, report=None) -> None:
    """Add new messages to the stored daily sketches and estimate reach for all days."""
    sketch_log = FolderLog(table, sketches.DAILY_SKETCH_SCHEMA)
    new_sketches_df = sketches.daily_sender_sketches(
        _read(messages, schemas.MESSAGE), _read_block_log(blocks)
    )
    sketch_log.append(new_sketches_df, token)
    _show_or_write(sketches.daily_reach(sketch_log.read()), report)


@_register_command("build-screen")
def _build_bloom_filter(spark, blocks, output) -> None:
    """Write a Bloom filter of the current blocks to a new directory."""
    build_bloom_filter(get_current_blocks(_read_block_log(blocks))).write.parquet(
        output.path
    )


@_register_command("query")
def _run_query(spark, name, tables, report=None) -> None:
    """Run a named report or job against a directory of tables."""
    _show_or_write(QUERIES[name](spark, tables.path), report)


def _read(location: Location, schema: str = schemas.RECORD) -> DataFrame:
    return FolderLog(location, schema).existing().read()


def _read_pending(*locations: Location | None) -> publishing.PendingInputs:
    input_schemas = (schemas.BLOCK_REQUEST, schemas.WORD_LOG, schemas.MESSAGE)
    return publishing.PendingInputs(
        *(
            location and _read(location, schema)
            for location, schema in zip(locations, input_schemas)
        )
    )


def _read_message_stream(messages: Location) -> DataFrame:
    return FolderLog(messages, schemas.MESSAGE).stream()


def _read_block_log(location: Location) -> DataFrame:
    return normalize_changelog(
        _read(location, schemas.ANY_BLOCK_LOG), "block_key", "reason"
    )


def _read_word_log(location: Location) -> DataFrame:
    return normalize_changelog(_read(location, schemas.ANY_WORD_LOG), "word", "flag")


def _load_current_rules(blocks: Location, words: Location) -> Rules:
    return Rules.current(_read_block_log(blocks), _read_word_log(words))


def _load_live_rules(blocks: Location, words: Location) -> LiveRules:
    return LiveRules(
        FolderLog(blocks, schemas.ANY_BLOCK_LOG), FolderLog(words, schemas.ANY_WORD_LOG)
    )


def _open_quarantine_log(location: Location | None) -> FolderLog | None:
    return location and FolderLog(location, schemas.QUARANTINED_RECORD)


def _hours_to_timedelta(hours: float | None) -> timedelta | None:
    return None if hours is None else timedelta(hours=hours)


def _show_or_write(df: DataFrame, report: Location | None) -> None:
    if report is None:
        df.show(truncate=60)
    else:
        df.write.parquet(report.path)


def _await_streams(*queries: StreamingQuery) -> None:
    """Wait until all queries terminate or one fails; SIGINT and SIGTERM stop them gracefully."""
    stop_event = threading.Event()
    signals = (signal.SIGINT, signal.SIGTERM)
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set()) for signum in signals
    }
    try:
        with running(*queries):
            while not stop_event.is_set() and not all(
                [query.awaitTermination(1) for query in queries]
            ):
                continue
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
