"""Recovery from failed renames and out-of-order input files. All messages are synthetic."""

from __future__ import annotations

import os
import time
from datetime import date
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chatsieve import Rules, decode_messages, schemas
from chatsieve.plans import delivery, publishing
from chatsieve.plans.ordered_log import OrderedLog
from chatsieve.sources.day_table import DatePartitionedTable
from chatsieve.sources.files import Location
from chatsieve.sources.folder_log import FolderLog
from chatsieve.sources.logs import ServiceLogs
from chatsieve.streaming.live_rules import LiveRules
from chatsieve.streaming.runner import StreamRunner
from chatsieve.streaming.service import start_service
from tests.helpers import at, frame, create_sequenced_df, encode_payload, records, rows

VALID_RECORD = ("b", encode_payload("red sky", "a"))
SAMPLE_RECORDS = [
    VALID_RECORD,
    ("pest", VALID_RECORD[1]),
    ("b", None),
    (None, b'{"text":"\xff' * 20),
    VALID_RECORD,
]


@pytest.fixture(scope="module")
def rules(spark):
    blocks = (
        create_sequenced_df(spark, [("a:pest", "spam")], schemas.BLOCK_LOG)
        .coalesce(1)
        .cache()
    )
    return Rules.current(
        blocks, create_sequenced_df(spark, [("red", "yes")], schemas.WORD_LOG)
    )


def simulate_rename_failures(monkeypatch, base_dir, job):
    """Fail each rename in ``job(folder)`` in turn and yield the folder of each failed run."""
    original_move = Location.move
    for fail_at in count():
        rename_counter, folder = count(), base_dir / f"attempt{fail_at}"

        def move_or_fail(source, target):
            if next(rename_counter) == fail_at:
                raise OSError("power cut")
            original_move(source, target)

        with monkeypatch.context() as patch:
            patch.setattr(Location, "move", move_or_fail)
            try:
                job(folder)
            except OSError as error:
                assert "power cut" in str(error)
            else:
                assert fail_at > 0
                return
        yield folder


def make_daily_messages(spark, days, text):
    data = [
        (0, day, at(days=day), "b", "a", text, date(2025, 3, 3 + day)) for day in days
    ]
    return frame(spark, data, schemas.DAILY_MESSAGE).coalesce(1).cache()


def delivered(logs):
    return rows(decode_messages(logs.output.read()), "seq", "text")


@pytest.mark.parametrize("kind", ["plain", "audited", "strict"])
def test_rerun_completes_failed_batch_moderation(spark, home, rules, monkeypatch, kind):
    raw_df = records(spark, SAMPLE_RECORDS).coalesce(1).cache()

    def run_job(folder):
        logs = ServiceLogs.create(folder)
        audit_log = FolderLog(folder / "audit", delivery.AUDIT_SCHEMA)
        if kind == "plain":
            delivery.moderate_records(
                raw_df, rules, logs.output, logs.quarantine, "run"
            )
        elif kind == "strict":
            delivery.moderate_until_invalid(raw_df, rules, logs.output, "run")
        else:
            sinks = (logs.output, logs.quarantine, audit_log)
            counts = delivery.moderate_with_audit(raw_df, rules, *sinks, "run")
            assert counts == {"received": 4, "delivered": 2}
        return logs

    for folder in simulate_rename_failures(monkeypatch, home, run_job):
        logs = run_job(folder)
        assert (
            delivered(logs)
            == [(0, "*** sky"), (4, "*** sky")][: 1 if kind == "strict" else 2]
        )
        if kind != "strict":
            assert rows(logs.quarantine.read().drop("problem")) == rows(
                raw_df.filter("seq = 3")
            )


def test_interrupted_ordered_append_recovers_exactly_once_in_order(
    spark, home, monkeypatch
):
    raw_df = (
        records(spark, ((f"sender{n % 9}", b"{}") for n in range(40)))
        .coalesce(1)
        .cache()
    )

    def run_job(folder):
        OrderedLog(folder, partitions=2).append(raw_df, "run")
        return rows(OrderedLog(folder).records())

    expected = run_job(home / "clean")
    assert len(expected) == 40
    for folder in simulate_rename_failures(monkeypatch, home, run_job):
        assert set(rows(OrderedLog(folder).records())) <= set(expected)
        assert run_job(folder) == expected


def test_ordered_log_reads_partition_from_offset(spark, home):
    log = OrderedLog(home, partitions=1)
    assert rows(log.records_from(0, 0)) == []
    for start_seq in (100, 200):
        log.append(records(spark, [VALID_RECORD] * 3, start_seq))
    assert rows(log.records_from(0, 2), "message_seq") == [
        (102,),
        (200,),
        (201,),
        (202,),
    ]
    assert rows(log.records_from(0, 4), "seq") == [(4,), (5,)]
    assert len(log.records_from(0, 3).inputFiles()) == 1


def test_interrupted_overwrite_leaves_at_most_one_partition_missing(
    spark, home, monkeypatch
):
    old_df = make_daily_messages(spark, [0, 1, 2], "old")
    new_df = make_daily_messages(spark, [0, 1, 2, 3], "new")

    def run_job(folder):
        if not folder.exists():
            old_df.write.partitionBy("sent_on").parquet(folder.path)
        DatePartitionedTable(folder).replace_days(new_df)

    for folder in simulate_rename_failures(monkeypatch, home, run_job):
        assert len(folder.children()) >= 2
        run_job(folder)
        assert rows(DatePartitionedTable(folder).read()) == rows(new_df)


def test_interrupted_partitioned_append_is_idempotent(spark, home, monkeypatch):
    new_df = make_daily_messages(spark, [0, 1], "new")
    for folder in simulate_rename_failures(
        monkeypatch,
        home,
        lambda location: DatePartitionedTable(location).append(new_df, "run"),
    ):
        DatePartitionedTable(folder).append(new_df, "run")
        assert rows(DatePartitionedTable(folder).read()) == rows(new_df)


def test_publish_rejects_stale_position_but_allows_retry(spark, home):
    log = ServiceLogs.create(home).blocks

    def publish(start_seq, token=None):
        requests = create_sequenced_df(
            spark, [("a", "b", "spam")], schemas.BLOCK_REQUEST, start_seq
        )
        publishing.publish_blocks(requests.coalesce(1), log, token)

    publish(50, "monday")
    publish(50, "monday")
    with pytest.raises(
        publishing.StalePositionError, match="seq 50 does not continue .* seq 50"
    ):
        publish(50)
    log.append(records(spark, [("a:b", None)], first=70))
    with pytest.raises(publishing.StalePositionError, match="has reached seq 70"):
        publish(60)
    publish(71)
    assert rows(log.read(), "seq") == [(50,), (70,), (71,)]


def test_file_with_year_old_mtime_is_delivered_once(spark, home):
    logs = ServiceLogs.create(home)
    one_year_ago = time.time() - 365 * 24 * 3600
    for seq in range(3):
        logs.messages.append(records(spark, [VALID_RECORD], seq).coalesce(1))
        if seq == 1:
            for file in Path(logs.messages.location.path).glob("entry=*1-*/*.parquet"):
                os.utime(file, (one_year_ago, one_year_ago))
        live_rules = LiveRules(logs.blocks, logs.words)
        runner = StreamRunner(home / "checkpoint")
        start_service(
            logs.messages.stream(), live_rules, logs.output, None, runner
        ).awaitTermination()
    assert [seq for seq, _ in delivered(logs)] == [0, 1, 2]


def test_word_edit_in_existing_partition_applies_to_next_batch_but_not_to_retry(
    spark, home
):
    logs = ServiceLogs.create(home)
    partition_dir = Path(home.path, "words", "day=2025-03-03")
    partition_dir.mkdir(parents=True)

    def write_word_edit(seq, word, flag):
        row = {"seq": [seq], "ts": [at()], "word": [word], "flag": [flag]}
        pq.write_table(pa.table(row), partition_dir / f"{seq}.parquet")

    class FailingSink:
        def append(self, df, token=None):
            raise OSError("disk full")

    def run_service(output):
        live_rules = LiveRules(logs.blocks, FolderLog(home / "words", schemas.WORD_LOG))
        runner = StreamRunner(home / "checkpoint")
        start_service(
            logs.messages.stream(), live_rules, output, logs.quarantine, runner
        ).awaitTermination()

    write_word_edit(5, "red", "yes")
    logs.messages.append(records(spark, [VALID_RECORD]))
    with pytest.raises(Exception, match="disk full"):
        run_service(FailingSink())
    write_word_edit(6, "sky", "yes")
    write_word_edit(4, "red", "no")
    logs.messages.append(records(spark, [VALID_RECORD], first=1))
    for _ in range(2):
        run_service(logs.output)
    assert delivered(logs) == [(0, "*** sky"), (1, "*** ***")]
