"""Tests for folder logs, keyed tables, scratch storage and Kafka record conversion."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chatsieve import schemas
from chatsieve.sources import keyed_table, workspace
from chatsieve.sources.folder_log import FolderLog
from chatsieve.sources.kafka import KafkaTopic, from_kafka_rows, to_kafka_rows
from chatsieve.sources.keyed_table import KeyedTable
from chatsieve.sources.logs import ServiceLogs
from tests.helpers import frame, records, rows

KEY_VALUE_SCHEMA = "key STRING, value INT"


def test_append_with_token_is_idempotent(spark, home):
    log = FolderLog(home / "log", KEY_VALUE_SCHEMA)
    assert rows(log.read()) == []
    assert log.append(frame(spark, [("a", 1)], KEY_VALUE_SCHEMA), "first")
    assert not log.append(frame(spark, [("a", 2)], KEY_VALUE_SCHEMA), "first")
    assert log.append(frame(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    assert rows(log.read()) == [("a", 1), ("a", 1)]
    assert rows(spark.read.parquet(log.location.path), "key", "value") == rows(
        log.read()
    )


def test_read_includes_files_from_external_producers(spark, home):
    log = FolderLog(home / "log", "id BIGINT")
    log.append(spark.range(1))
    initial_entries = log.entries()
    pq.write_table(pa.table({"id": [7]}), (log.location / "dropped.parquet").path)
    log.append(spark.range(1, 2))
    assert rows(log.read()) == [(0,), (1,), (7,)]
    assert rows(log.read(initial_entries)) == [(0,)]


def test_failed_append_leaves_no_visible_rows(spark, home):
    log = FolderLog(home / "log", "id BIGINT")
    failing_df = spark.range(100, numPartitions=4).filter(
        F.assert_true(F.col("id") < 99).isNull()
    )
    with pytest.raises(Exception, match="is not true"):
        log.append(failing_df, "attempt")
    assert rows(log.read()) == []
    assert log.append(spark.range(2), "attempt")
    assert rows(log.read()) == [(0,), (1,)]


def test_append_rejects_path_traversal_in_token(spark, home):
    with pytest.raises(ValueError, match="token"):
        FolderLog(home / "log", "id BIGINT").append(spark.range(1), "../elsewhere")


def test_create_preserves_existing_logs_and_raises_on_failure(spark, home):
    ServiceLogs.create(home).messages.append(records(spark, [("a", b"{}")]))
    assert ServiceLogs.create(home).messages.read().count() == 1
    Path(home.path, "a-file").write_text("in the way")
    with pytest.raises(OSError, match="cannot create"):
        ServiceLogs.create(home / "a-file")


@pytest.mark.parametrize("snapshot_at", [0, 1000], ids=["snapshots", "folded changes"])
def test_keyed_table_upserts_and_deletes_across_snapshots(
    spark, home, monkeypatch, snapshot_at
):
    monkeypatch.setattr(keyed_table, "SNAPSHOT_AT", snapshot_at)
    table = KeyedTable(home / "table", KEY_VALUE_SCHEMA, ["key"], max_changes=2)
    batches = [
        {"a": 1, "b": 1, "x": None},
        {"a": None, "c": 2},
        {"b": 3},
        {"a": 4},
        {"c": None},
    ]
    expected = {}
    for batch_id, changes in enumerate(batches):
        table.merge(
            frame(spark, changes.items(), KEY_VALUE_SCHEMA),
            F.col("value").isNull(),
            f"step{batch_id}",
        )
        expected.update(changes)
        assert dict(rows(table.read())) == {
            k: v for k, v in expected.items() if v is not None
        }

    table.merge(frame(spark, [("b", 99)], KEY_VALUE_SCHEMA), token="step0")
    assert rows(table.read(matching=frame(spark, [("b",), ("c",)], "key STRING"))) == [
        ("b", 3)
    ]


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    table = workspace.materialize(spark.range(3))
    files = [Path(uri.removeprefix("file://")) for uri in table.inputFiles()]
    assert files and all(
        file.is_relative_to(checkpoint_dir.removeprefix("file:")) for file in files
    )
    workspace.drop_materialized(table)
    assert not any(file.exists() for file in files)


def test_drop_materialized_rejects_non_scratch_tables(spark, home):
    spark.range(1).write.parquet((home / "kept").path)
    with pytest.raises(KeyError):
        workspace.drop_materialized(spark.read.parquet((home / "kept").path))
    assert (home / "kept").exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(sparkContext=spark_context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.create_scratch_folder(cluster_session, "anything")


def test_kafka_options_use_read_committed_and_earliest_offsets(spark):
    topic = KafkaTopic(
        spark, "broker.example:9092", "messages", {"maxOffsetsPerTrigger": "9"}
    )
    assert topic.read_options() == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "messages",
        "kafka.isolation.level": "read_committed",
        "startingOffsets": "earliest",
        "includeHeaders": "true",
        "minPartitions": str(spark.sparkContext.defaultParallelism),
        "maxOffsetsPerTrigger": "9",
    }


def test_kafka_rows_convert_to_records_with_utc_timestamps(spark):
    kafka_df = spark.sql(
        "SELECT X'61' AS key, X'7B7D' AS value, 'messages' AS topic, 3 AS partition, 7L AS offset, "
        "TIMESTAMP '2025-03-09 02:30:00.000001Z' AS timestamp, 0 AS timestampType, "
        "array(named_struct('key', 'trace', 'value', X'00')) AS headers"
    )
    records_df = from_kafka_rows(kafka_df)
    assert records_df.dtypes == frame(spark, [], schemas.RECORD).dtypes
    assert rows(records_df) == [
        (7, 3, "messages", datetime(2025, 3, 9, 2, 30, 0, 1), b"a", b"{}")
    ]


def test_each_key_is_produced_by_one_task_in_order(spark):
    raw_df = records(
        spark, ((f"key{n % 5}", b"%03d" % n) for n in range(200))
    ).repartition(7)
    produced_rows = (
        to_kafka_rows(raw_df).withColumn("task", F.spark_partition_id()).collect()
    )
    for key_index in range(5):
        key_rows = [row for row in produced_rows if row.key == b"key%d" % key_index]
        assert len({row.task for row in key_rows}) == 1
        assert [int(row.value) for row in key_rows] == list(range(key_index, 200, 5))
        assert key_rows[0].headers[0].value == b"0-%d" % key_index
