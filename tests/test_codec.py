"""Tests for payload validation, decoding and encoding. The malformed payloads are synthetic."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from chatsieve import (
    Tables,
    classify_records,
    decode_messages,
    encode_messages,
    schemas,
)
from chatsieve.functions.payloads import is_recoverable
from chatsieve.operators import queries
from chatsieve.operators.codec import drop_empty_records, validate_records
from tests import model
from tests.helpers import (
    assert_matches_sql,
    at,
    frame,
    create_sequenced_df,
    records,
    rows,
)

EMPTY_PAYLOADS = [None, b"", b"null", b" null\n", b"null {"]
VALID_PAYLOADS = {
    b'{"text":"a"}': ("a", None),
    b"{}": (None, None),
    b'{"text":12,"receiver":true}': ("12", "true"),
    b'{"text":"a"} junk': ("a", None),
    b'{"text":"a","text":null,"receiver":"b","receiver":"c"}': (None, "c"),
    b' {\n"te\\u0078t" :\t"\\ud83d\\ude00\\/\\n" }': ("😀/\n", None),
    b'{"text":"{\\"a\\":1}","receiver":"[]"}': ('{"a":1}', "[]"),
    b'{"text":' + b"7" * 1500 + b"}": ("7" * 1500, None),
}
INVALID_PAYLOADS = {
    b'{"text":"a","receiver":"b","x":null}': "unknown member",
    b'{"Text":"a"}': "unknown member",
    b'{"text":{"a":1}}': "object or array as a value",
    b'{"text":["a"],"text":"b"}': "object or array as a value",
    b'{"text":"a"': "malformed JSON",
    b"{'text':'a'}": "malformed JSON",
    b'{text:"a"}': "malformed JSON",
    b'{"text":"a",}': "malformed JSON",
    b'{"text":"a\nb"}': "malformed JSON",
    b'{"text":01}': "malformed JSON",
    b'{"text":NaN}': "malformed JSON",
    b'[{"text":"a"}]': "not a JSON object",
    b'"x"': "not a JSON object",
    b"   ": "only white space",
    b'{"text":"a"} \xff': "malformed UTF-8",
}


def make_records_from_values(spark, values):
    return records(spark, (("s", value) for value in values))


def generate_fuzzed_payloads(count):
    """Yield plausible payloads, many with one byte inserted, deleted or replaced."""
    rng = random.Random(5)
    names = [
        '"text"',
        '"text"',
        '"receiver"',
        '"receiver"',
        '"t\\u0065xt"',
        '"extra"',
        '"_text"',
    ]
    values = ['"a b"', '"é\\n"', '"{x"', '"\\""', "7", "-1", "true", "null"]
    values += ['["x"]', '{"a":1,"a":2}']
    for _ in range(count):
        members = (
            f"{rng.choice(names)}:{rng.choice(values)}"
            for _ in range(rng.randint(0, 4))
        )
        payload = bytearray(f"{{{rng.choice([',', ' , ']).join(members)}}}".encode())
        if rng.random() < 0.6:
            offset = rng.randrange(len(payload) + 1)
            noise = rng.choice(
                [b"", *(bytes([byte]) for byte in b"\"'\\,:{}[] \n\x00x/\xff")]
            )
            payload[offset : offset + rng.randint(0, 1)] = noise
        yield bytes(payload)


def test_empty_records(spark):
    assert rows(
        validate_records(make_records_from_values(spark, EMPTY_PAYLOADS)), "status"
    ) == [("empty",)] * len(EMPTY_PAYLOADS)
    non_empty = drop_empty_records(
        make_records_from_values(spark, [*EMPTY_PAYLOADS, b'{"text":null}', b"{"])
    )
    assert rows(non_empty, "record_value") == [(b"{",), (b'{"text":null}',)]


def test_messages_are_decoded(spark):
    decoded = decode_messages(
        make_records_from_values(
            spark, [*VALID_PAYLOADS, *EMPTY_PAYLOADS, *INVALID_PAYLOADS]
        )
    )
    expected = [(seq, *message) for seq, message in enumerate(VALID_PAYLOADS.values())]
    assert rows(decoded, "seq", "text", "receiver") == expected


def test_invalid_records_report_validation_error(spark):
    validated = validate_records(make_records_from_values(spark, INVALID_PAYLOADS))
    expected = [
        (seq, "invalid", error) for seq, error in enumerate(INVALID_PAYLOADS.values())
    ]
    assert rows(validated, "seq", "status", "problem") == expected


def test_fuzzed_payload_classification_matches_reference(spark):
    values = list(generate_fuzzed_payloads(20_000))
    classified = classify_records(make_records_from_values(spark, values))
    expected = [(seq, *model.decode(value)) for seq, value in enumerate(values)]
    assert rows(classified, "seq", "status", "text", "receiver") == expected


def test_fuzzed_payload_recoverability_matches_reference(spark):
    values = list(generate_fuzzed_payloads(20_000))
    recoverable = make_records_from_values(spark, values).filter(
        is_recoverable(F.col("record_value"))
    )
    expected = {value for value in values if model.recover_payload(value)}
    assert len(expected) > 100
    assert {value for (value,) in rows(recoverable, "record_value")} == expected


def test_decodes_long_payload_with_many_escapes(spark):
    text = '"\\\n' * 100_000
    decoded = decode_messages(
        make_records_from_values(spark, [json.dumps({"text": text}).encode()])
    )
    assert rows(decoded, "text") == [(text,)]


def test_decodes_multi_megabyte_text_without_truncation(spark):
    value = F.concat(
        F.lit('{"text":"'), F.repeat(F.lit("a"), F.col("length")), F.lit('"}')
    )
    raw_records = make_records_from_values(spark, [b""]).withColumn(
        "length", F.lit(21_000_000) + F.col("partition_id")
    )
    decoded = decode_messages(
        raw_records.withColumn("record_value", value.cast("binary"))
    )
    assert rows(decoded.select(F.length("text"))) == [(21_000_000,)]


def test_decodes_record_key_as_sender(spark):
    keys = [None, b"", b"a\xff", b"\xe2\x82b"]
    raw_records = frame(
        spark, ((0, 0, "t", at(), key, b"{}") for key in keys), schemas.RECORD
    )
    assert rows(decode_messages(raw_records), "sender") == [
        (None,),
        ("",),
        ("a\ufffd",),
        ("\ufffdb",),
    ]


def test_encoding_is_compact_and_writes_nulls(spark):
    messages = create_sequenced_df(
        spark, [(None, "b", None), ("é", None, '"/\\\t\x1f😀')], schemas.MESSAGE
    )
    assert rows(encode_messages(messages), "record_key", "record_value") == [
        (None, b'{"text":null,"receiver":"b"}'),
        ("é".encode(), '{"text":"\\"/\\\\\\t\\u001F😀","receiver":null}'.encode()),
    ]


def test_encode_decode_round_trip(spark, odd_tables):
    unicode_chars = "".join(map(chr, range(0x300))) + "\u2028\ufeff\uffff"
    messages = Tables(spark, odd_tables).chat_messages.unionByName(
        create_sequenced_df(spark, [(unicode_chars,) * 3], schemas.MESSAGE)
    )
    decoded = decode_messages(
        encode_messages(messages).withColumn("partition_id", F.lit(0))
    )
    assert rows(decoded, *messages.columns) == rows(messages)


def test_problem_column_is_set_iff_stored_record_is_invalid(spark, medium_tables):
    validated = queries.validate_messages(spark, medium_tables)
    assert_matches_sql(
        validated.withColumn("problem", F.col("problem").isNotNull()),
        "SELECT partition_id, seq, status, status = 'invalid' AS problem "
        "FROM ${classified_records}",
        medium_tables,
    )
