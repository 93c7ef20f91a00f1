"""Generate small test tables dominated by edge cases.

All names, chat texts and malformed payloads are synthetic. Few accounts, a small alphabet and
coarse timestamps make ties, overlaps and exact boundary values common.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from chatsieve import schemas
from tests import model

NAMES = [None, "", "null", "a", "A", "a ", "b", "c", "a:b", "b:c", "é", "\uffff", "😀"]
NAMES += [f"user{number}" for number in range(14)]
WORDS = [
    None,
    "",
    "ab",
    "AB",
    "ba",
    "abab",
    "bca",
    "b*c",
    "**",
    "c*",
    "a.c",
    "$1",
    "x\\Ey",
    "\\",
]
WORDS += ["für", "FÜR", "😀", "b b", "cabbac", "Bacca", "жабка", "oasis", "a\nb", "x"]
TEXT_FRAGMENTS = [word for word in WORDS if word]
TEXT_FRAGMENTS += [
    *"abcABC *.\t",
    "  ",
    "Für",
    "ЖАБКА",
    "жабкка",
    "0a-5\u200b1s",
    "oasys",
    "oasi",
    "cc",
]
TEXT_FRAGMENTS += ["uzuzu", "DRüX", "DRÜX", "vexaq", "🦂"]
CAMPAIGN_TEXTS = [
    f"A long text that is sent  again and again, number {n}" for n in range(3)
]
FLAGS = ["yes"] * 6 + ["no", "YES", "yes ", "", None]
REASONS = ["spam", "rude", "no", "", None, None, None]
EDGE_CASE_PAYLOADS = [
    None,
    b"",
    b"null",
    b" null\n",
    b"  ",
    b"{}",
    b'{"text":"ab"',
    b"[1]",
    b'{"text":"\xff"}',
]
EDGE_CASE_PAYLOADS += [
    b'{"text":-58,"receiver":true} x',
    b'{"text":"ab","receiver":"a","more":{"a":1}}',
]

SCHEMAS = {
    "message_records": schemas.RECORD,
    "broker_records": schemas.BROKER_RECORD,
    "rule_records": schemas.RECORD,
    "chat_messages": schemas.MESSAGE,
    "block_log": schemas.BLOCK_LOG,
    "word_log": schemas.WORD_LOG,
    "block_requests": schemas.BLOCK_REQUEST,
    "word_proposals": schemas.WORD_LOG,
    "message_reviews": schemas.VERDICT,
    "documents": schemas.DOCUMENT,
}

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "BINARY": pa.binary(),
    "BOOLEAN": pa.bool_(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    return write_tables(output_dir, _EdgeCaseGenerator(seed).tables())


def write_empty_tables(output_dir: Path) -> str:
    return write_tables(output_dir, dict.fromkeys(SCHEMAS, []))


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, data in tables.items():
        fields = [column.split() for column in SCHEMAS[name].split(", ")]
        schema = pa.schema(
            [(column, _ARROW_TYPES[sql_type]) for column, sql_type in fields]
        )
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in data], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _utf8(text: str | None) -> bytes | None:
    return None if text is None else text.encode()


class _EdgeCaseGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[str, list[tuple]]:
        messages = self.messages(1500)
        documents = [None, "abc " * 30_000, *(row[-1] for row in messages[:40])]
        return {
            "chat_messages": messages,
            "message_records": self.message_records(),
            "rule_records": self.rule_records(),
            "block_log": self.log(700, lambda: (self.block_key(), self.pick(REASONS))),
            "word_log": self.log(110, self.word_edit),
            "word_proposals": self.log(45, self.word_edit),
            "block_requests": self.log(
                80, lambda: (*reversed(self.pair()), self.pick(REASONS))
            ),
            "message_reviews": self.log(
                900, lambda: (self.pick(messages)[0], self.pick([True, False, None]))
            ),
            "documents": list(enumerate(documents)),
            "broker_records": self.broker_records(),
        }

    def broker_records(self) -> list[tuple]:
        data = []
        for seq in self.positions(600):
            producer = self.pick([None, 1, 1, 1, 2, 3])
            marker = producer and self.pick(
                [None, None, None, "commit", "commit", "abort"]
            )
            value = None if marker else self.pick(EDGE_CASE_PAYLOADS)
            metadata = (seq, self.pick([0, 1, 2]), schemas.MESSAGES_TOPIC, self.time())
            data.append((*metadata, None, value, producer, marker))
        return data

    def time(self) -> datetime:
        """Return a random timestamp, possibly in the 02:00-03:00 DST gap on 2025-03-09."""
        return datetime(
            2025, 3, self.pick([2, 3, 9, 9, 9, 10, 16, 17, 23, 24, 25])
        ) + timedelta(
            hours=self.pick([0, 2, 2, 2, 3, 23]),
            minutes=self.pick([0, 0, 0, 5, 10, 30]),
            seconds=self.pick([0, 0, 0, 0, 5, -5]),
            microseconds=self.pick([0, 0, 0, 0, 1, -1]),
        )

    def positions(self, count: int) -> list[int]:
        return sorted(self.random.sample(range(2**33, 2**33 + 2**24), count))

    def pair(self) -> tuple[str | None, str | None]:
        """Return a random ``(sender, receiver)``, skewed so one pair gets a third of the rows."""
        sample = self.random.random()
        if sample < 0.33:
            return "b", "a"
        return "user0" if sample < 0.5 else self.pick(NAMES), self.pick(NAMES)

    def text(self) -> str | None:
        sample = self.random.random()
        if sample < 0.04:
            return None
        if sample < 0.2:
            return self.pick([str, str, str.upper, " {}\n".format])(
                self.pick(CAMPAIGN_TEXTS)
            )
        return self.pick(["", " "]).join(
            self.random.choices(TEXT_FRAGMENTS, k=self.random.randrange(6))
        )

    def block_key(self) -> str | None:
        if self.random.random() < 0.05:
            return self.pick([None, "", "a", ":", "a::b"])
        return model.block_key(*reversed(self.pair()))

    def word_edit(self) -> tuple[str | None, str | None]:
        return self.pick(WORDS), self.pick(FLAGS)

    def log(self, count: int, generate_values) -> list[tuple]:
        """Generate shuffled log rows with duplicates and timestamps independent of ``seq``."""
        data = [(seq, self.time(), *generate_values()) for seq in self.positions(count)]
        data += self.random.choices(data, k=count // 10)
        self.random.shuffle(data)
        return data

    def messages(self, count: int) -> list[tuple]:
        data = [(self.time(), *self.pair(), self.text()) for _ in range(count)]
        data += self.random.choices(data, k=count // 10)
        self.random.shuffle(data)
        return [
            (seq, *message) for seq, message in zip(self.positions(len(data)), data)
        ]

    def message_records(self) -> list[tuple]:
        records = []
        for seq, ts, sender, receiver, text in self.messages(600):
            partition = self.random.randrange(3)
            payload = {"text": text, "receiver": receiver}
            value = json.dumps(payload, ensure_ascii=self.pick([True, False])).encode()
            if partition and self.random.random() < 0.12:
                value = self.pick(EDGE_CASE_PAYLOADS)
            key = b"b\xff\xe2\x82" if self.random.random() < 0.02 else _utf8(sender)
            records.append((seq, partition, schemas.MESSAGES_TOPIC, ts, key, value))
        return [
            *records,
            (records[0][0], 3, schemas.MESSAGES_TOPIC, self.time(), None, b"{"),
        ]

    def rule_records(self) -> list[tuple]:
        records = []
        for topic in (schemas.BLOCKS_TOPIC, schemas.WORDS_TOPIC, "other"):
            for partition in range(2):
                for seq in range(40):
                    key, value = self.block_key(), self.pick(REASONS)
                    if topic == schemas.WORDS_TOPIC:
                        key, value = self.word_edit()
                    value = b"sp\xe4m" if seq == 7 else _utf8(value)
                    records.append(
                        (seq, partition, topic, self.time(), _utf8(key), value)
                    )
        return records
