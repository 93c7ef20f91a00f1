"""Tests for the CLI commands, run in-process against the smallest stored tables."""

from __future__ import annotations

from pathlib import Path

import pytest

from chatsieve import decode_messages
from chatsieve.cli import main
from tests.helpers import assert_matches_sql

INPUTS = {
    "records": "message_records",
    "messages": "chat_messages",
    "blocks": "block_log",
    "words": "word_log",
    "updates": "rule_records",
    "block-requests": "block_requests",
    "word-edits": "word_proposals",
    "reviews": "message_reviews",
}


@pytest.fixture
def run(spark, small_tables, tmp_path):
    """Stage input tables and return a CLI runner that maps bare options to ``tmp_path/<name>``."""
    for option, table in INPUTS.items():
        (tmp_path / option).mkdir()
        source_path = Path(small_tables, f"{table}.parquet")
        (tmp_path / option / "part.parquet").write_bytes(source_path.read_bytes())

    def run_command(line):
        command, *options = line.split()
        resolved_options = (
            name if "=" in name else f"{name}={tmp_path / name}" for name in options
        )
        return main([command, *(f"--{option}" for option in resolved_options)])

    return run_command


@pytest.mark.parametrize(
    "line",
    [
        "moderate records blocks words output quarantine",
        "moderate records blocks words output quarantine audit",
        "serve records blocks words output quarantine checkpoint",
    ],
)
def test_commands_write_the_moderated_log(spark, run, small_tables, tmp_path, line):
    assert run(line) == 0
    actual = decode_messages(spark.read.parquet(str(tmp_path / "output"))).drop("ts")
    assert_matches_sql(actual, "${moderate}", small_tables)
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() > 0


@pytest.mark.parametrize(
    ("lines", "result"),
    [
        (
            ["backfill records blocks words table quarantine first-day=2025-03-10"],
            "table",
        ),
        (["write-ordered messages blocks words output"], "output"),
        (["serve-ordered records blocks words output quarantine checkpoint"], "output"),
        (["publish-topics servers block-requests word-edits report"], "report"),
        (["remoderate messages blocks words table report"], "report"),
        (["merge-blocks blocks updates table"], "table"),
        (["compact-blocks blocks output"], "output"),
        (["ingest records table quarantine checkpoint"], "table"),
        (["follow-rules blocks words updates table checkpoint"], "table/blocked-users"),
        (["watch-outcomes records blocks words table checkpoint"], "table"),
        (["watch-floods messages table checkpoint late-hours=1000"], "table"),
        (["watch-offenders messages words table checkpoint"], "table"),
        (["watch-sessions messages words table checkpoint"], "table"),
        (["watch-block-triggers messages blocks output checkpoint"], "output"),
        (
            ["predict-blocks messages blocks words model report before=2025-03-24"],
            "report",
        ),
        (["segment-senders messages blocks words model report"], "report"),
        (["sketch-senders messages blocks table report"], "report"),
        (["build-screen blocks output"], "output"),
        (["drop-resends messages output checkpoint"], "output"),
        (
            ["publish-and-moderate home block-requests word-edits messages"],
            "home/filtered-messages",
        ),
        (
            [
                "train-abuse messages reviews model before=2025-03-24",
                "score-abuse messages model report",
            ],
            "report",
        ),
        (
            [
                "moderate records blocks words output quarantine",
                "replay-quarantine quarantine blocks words output",
                "reconcile records blocks words output report",
            ],
            "report",
        ),
    ],
    ids=lambda value: value[-1].split()[0] if isinstance(value, list) else "",
)
def test_commands_write_non_empty_output(spark, run, tmp_path, lines, result):
    assert [run(line) for line in lines] == [0] * len(lines)
    assert spark.read.parquet(str(tmp_path / result)).count() > 0


def test_batch_moderation_reads_published_raw_rule_logs(
    spark, run, small_tables, tmp_path
):
    assert run("publish home block-requests word-edits messages") == 0
    home = tmp_path / "home"
    log_options = f"records={home}/messages blocks={home}/blocked-users words={home}/forbidden-words"
    assert run(f"moderate {log_options} output quarantine") == 0
    actual = decode_messages(spark.read.parquet(str(tmp_path / "output")))
    assert_matches_sql(
        actual.drop("partition_id", "ts"), "${publish_and_moderate}", small_tables
    )


def test_strict_moderation_identifies_invalid_record_and_writes_report(
    spark, run, tmp_path, capsys
):
    assert run("moderate-strict records blocks words output") == 1
    stderr = capsys.readouterr().err
    (report_path,) = tmp_path.glob("output/_reports/*")
    report = spark.read.parquet(str(report_path))
    assert " at seq " in stderr
    assert f"halted {report.dropna().count()} of {report.count()} partitions" in stderr


def test_missing_rule_log_fails_before_writing_output(run, tmp_path, capsys):
    assert (
        run(f"moderate records blocks={tmp_path}/nowhere words output quarantine") == 1
    )
    assert "no log at" in capsys.readouterr().err
    assert not (tmp_path / "output").exists()


def test_startup_fails_when_log_cannot_be_created(run, tmp_path):
    (tmp_path / "home").write_text("in the way")
    assert run("publish-and-moderate home block-requests word-edits messages") == 1


def test_query_command_prints_results(run, small_tables, capsys):
    assert run(f"query name=partition_health tables={small_tables}") == 0
    assert "max_lateness_ms" in capsys.readouterr().out
