"""Convert between raw keyed records and typed messages. All transformations support streaming."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve import schemas
from chatsieve.functions import payloads
from chatsieve.functions.payloads import EMPTY, INVALID, OK
from chatsieve.functions.text import decode_utf8


def validate_records(records: DataFrame) -> DataFrame:
    """Add ``status`` (``ok``, ``empty`` or ``invalid``) and, if invalid, the ``problem``."""
    value = F.col("record_value")
    rejection_reason = F.when(
        F.col("status") == INVALID, payloads.payload_rejection_reason(value)
    )
    return records.withColumn("status", payloads.payload_status(value)).withColumn(
        "problem", rejection_reason
    )


def get_invalid_records(records: DataFrame) -> DataFrame:
    """Return the invalid records to quarantine, with their original bytes and ``problem``."""
    return validate_records(records).filter(F.col("status") == INVALID).drop("status")


def drop_empty_records(records: DataFrame) -> DataFrame:
    """Drop records with an empty payload. Messages with null text are kept."""
    return records.filter(payloads.payload_status(F.col("record_value")) != EMPTY)


def classify_records(records: DataFrame) -> DataFrame:
    """Add ``status``, ``sender``, ``receiver`` and ``text``; the last two are null unless ``ok``."""
    value = F.col("record_value")
    classified = records.withColumn("status", payloads.payload_status(value))
    return with_message_fields(classified, F.col("status") == OK)


def decode_messages(records: DataFrame) -> DataFrame:
    """Decode raw records into typed messages, dropping empty and invalid ones."""
    return decode_valid_records(
        records.filter(payloads.payload_status(F.col("record_value")) == OK)
    )


def decode_valid_records(records: DataFrame) -> DataFrame:
    """Like ``decode_messages`` without validation, for records written by ``encode_messages``."""
    return with_message_fields(records).select(
        "partition_id", "seq", "ts", "sender", "receiver", "text"
    )


def with_message_fields(
    records: DataFrame, is_valid: Column | bool = True
) -> DataFrame:
    """Add ``sender`` from the key and, where ``is_valid``, the payload's ``receiver`` and ``text``."""
    payload = F.when(F.lit(is_valid), payloads.parse_payload(F.col("record_value")))
    return records.withColumn("_payload", payload).select(
        *records.columns,
        decode_utf8(F.col("record_key")).alias("sender"),
        "_payload.receiver",
        "_payload.text",
    )


def encode_messages(
    messages: DataFrame, topic: str = schemas.OUTPUT_TOPIC
) -> DataFrame:
    """Replace ``sender``, ``receiver`` and ``text`` with serialized record columns for ``topic``."""
    value = payloads.serialize_payload(F.col("text"), F.col("receiver"))
    return encode_records(messages, topic, F.col("sender"), value).drop(
        "sender", "receiver", "text"
    )


def encode_records(df: DataFrame, topic: str, key: Column, value: Column) -> DataFrame:
    """Set ``topic``, ``record_key`` and ``record_value``, encoding text as UTF-8 and keeping nulls."""
    return df.withColumns(
        {
            "topic": F.lit(topic),
            "record_key": key.cast("binary"),
            "record_value": value.cast("binary"),
        }
    )


def value_size_bytes() -> Column:
    """Return the size of ``record_value`` in bytes, or 0 if it is null."""
    return F.coalesce(F.octet_length("record_value"), F.lit(0))


def decode_as_text(records: DataFrame) -> DataFrame:
    """Decode record keys and values as UTF-8 text for display."""
    return records.withColumns(
        {name: decode_utf8(F.col(name)) for name in ("record_key", "record_value")}
    )


def pack_invalid_records(df: DataFrame, is_invalid: Column) -> DataFrame:
    """Pack the key, topic and value of invalid records into ``sender``, ``receiver`` and ``text``.

    This lets them be written together with typed messages without adding columns to the files.
    """
    key = F.base64("record_key")
    value = F.base64("record_value")
    packed = {"sender": key, "receiver": F.col("topic"), "text": value}
    return df.withColumns(
        {
            name: F.when(is_invalid, raw).otherwise(F.col(name))
            for name, raw in packed.items()
        }
    )


def unpack_invalid_records(df: DataFrame) -> DataFrame:
    """Reverse ``pack_invalid_records``, returning the records as ``get_invalid_records`` would."""
    key = F.unbase64("sender")
    value = F.unbase64("text")
    raw_columns = {"topic": F.col("receiver"), "record_key": key, "record_value": value}
    return get_invalid_records(df.withColumns(raw_columns))
