"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from chatsieve import schemas, sql

START_TIME = datetime(2025, 3, 3)

_SQL_TYPES = {
    "bigint": "BIGINT",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "double": "DOUBLE",
    "int": "INTEGER",
    "string": "VARCHAR",
    "timestamp_ntz": "TIMESTAMP",
}


def at(**offset: float) -> datetime:
    return START_TIME + timedelta(**offset)


def frame(spark: SparkSession, data: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(list(data), schema)


def create_sequenced_df(
    spark: SparkSession, data: Iterable[Sequence], schema: str, first: int = 0
) -> DataFrame:
    """Create a DataFrame with increasing ``seq`` and ``ts`` values prepended to each row."""
    sequenced_rows = (
        (seq, at(seconds=seq), *row) for seq, row in enumerate(data, first)
    )
    return frame(spark, sequenced_rows, schema)


def encode_payload(
    text: str | None, receiver: str | None, **extra_fields: object
) -> bytes:
    return json.dumps({"text": text, "receiver": receiver, **extra_fields}).encode()


def records(
    spark: SparkSession,
    pairs: Iterable[tuple[str | None, bytes | None]],
    first: int = 0,
    partition: int = 0,
    topic: str = schemas.MESSAGES_TOPIC,
) -> DataFrame:
    """Create raw records for one partition from key-value pairs."""
    raw_records = (
        (
            seq,
            partition,
            topic,
            at(seconds=seq),
            None if key is None else key.encode(),
            value,
        )
        for seq, (key, value) in enumerate(pairs, first)
    )
    return frame(spark, raw_records, schemas.RECORD)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    collected = (df.select(*columns) if columns else df).collect()
    return sort_rows(map(tuple, collected))


def sort_rows(data: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]

    return sorted(data, key=sort_key)


def run_sql(statement: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run SQL in DuckDB over the tables in ``data_dir``, expanding ``${name}`` placeholders."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection.sql(sql.expand_placeholders(statement))


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> int:
    """Assert that column names, types and rows match the SQL result, and return the row count."""
    actual = rows(df)
    assert_rows_match_sql(df.dtypes, actual, statement, data_dir)
    return len(actual)


def assert_rows_match_sql(
    dtypes: list[tuple[str, str]], actual: list[tuple], statement: str, data_dir: str
) -> None:
    relation = run_sql(statement, data_dir)
    assert [(name, _SQL_TYPES[dtype]) for name, dtype in dtypes] == [
        (name, str(dtype)) for name, dtype in zip(relation.columns, relation.types)
    ]
    expected = sort_rows(relation.fetchall())
    if len(actual) != len(expected) or not all(map(_rows_equal, actual, expected)):
        extra = Counter(actual) - Counter(expected)
        missing = Counter(expected) - Counter(actual)
        raise AssertionError(
            f"unexpected: {list(extra)[:5]}\nmissing: {list(missing)[:5]}"
        )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and count the input records (file rows or cached batches) all tasks read."""
    sc = spark.sparkContext._jsc.sc()
    first_stage_id = sc.dagScheduler().nextStageId()
    action()
    sc.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, sc.dagScheduler().nextStageId())
    tracked_ids = (
        stage_id
        for stage_id in stage_ids
        if sc.statusTracker().getStageInfo(stage_id).isDefined()
    )
    return sum(
        sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in tracked_ids
    )


def _rows_equal(left: tuple, right: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9)
            if isinstance(a, float) and b is not None
            else a == b
        )
        for a, b in zip(left, right)
    )
