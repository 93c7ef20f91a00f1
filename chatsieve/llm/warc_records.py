"""Serialize web pages to WARC 1.1 records and parse them back, using Spark expressions."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.llm.rows import left_join_as_struct
from chatsieve.sources.workspace import materialize

RESPONSE = "response"
REVISIT = "revisit"
NO_URL = "about:blank"
# The standard WARC profile for a revisit with the same payload as the record it refers to.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_LINE_END = "\r\n"
_BLANK_LINE = "\r\n\r\n"


def to_records(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int
) -> DataFrame:
    """Serialize ``page_id, url, html`` rows to ``record_id``, ``page_id`` and ``record`` bytes."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    df = pages.select(
        "page_id",
        _escape_target_uri(F.col("url")).alias("url"),
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
    )
    originals = materialize(
        df.filter(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "url")).alias("page"), F.count("*").alias("pages")
        )
        .filter(F.col("pages") > 1)
        .select("digest", "page.*")
        .select("digest", "page_id", _record_id().alias("record_id")),
        "originals",
    )
    df = left_join_as_struct(df, originals, {"digest": F.col("digest")}, "original")

    original_page_id = F.col("original.page_id")
    is_revisit = original_page_id.isNotNull() & ~original_page_id.eqNullSafe(
        F.col("page_id")
    )
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": F.octet_length("payload"),
        },
    )
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    warc_header = _build_header(
        "WARC/1.1",
        {
            "WARC-Type": F.when(is_revisit, REVISIT).otherwise(RESPONSE),
            "WARC-Record-ID": _wrap_in_angle_brackets(F.col("record_id")),
            "WARC-Date": f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
            "WARC-Target-URI": F.col("url"),
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
            "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
            "WARC-Refers-To": F.when(
                is_revisit, _wrap_in_angle_brackets(F.col("original.record_id"))
            ),
            "Page-ID": F.col("page_id"),
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": F.octet_length(http_header) + F.octet_length(body),
        },
    )
    record = F.concat(
        warc_header, http_header, body, F.lit(_BLANK_LINE.encode())
    ).alias("record")
    return df.withColumn("record_id", _record_id()).select(
        "record_id", "page_id", record
    )


def parse_record(content: bytes, start: int) -> tuple[str, bytes, int]:
    """Parse the record at ``start``; return its WARC header, HTTP payload and the next offset."""
    separator = _BLANK_LINE.encode()
    block_start = content.index(separator, start) + len(separator)
    header = content[start:block_start].decode(errors="replace")
    end = block_start + int(
        header.partition(f"{_LINE_END}Content-Length: ")[2].partition(_LINE_END)[0]
    )
    payload_start = content.index(separator, block_start, end) + len(separator)
    return header, content[payload_start:end], end + len(separator)


def parse_record_fields(records: DataFrame) -> DataFrame:
    """Extract the WARC fields from records already split into ``header`` and ``payload``."""

    def extract_field(name: str, pattern: str = r"([^\r]*)") -> Column:
        return F.nullif(
            F.regexp_extract("header", rf"\r\n{name}: {pattern}\r\n", 1), F.lit("")
        )

    return records.select(
        extract_field("WARC-Record-ID", "<([^>]*)>").alias("record_id"),
        extract_field("WARC-Type").alias("record_type"),
        extract_field("Page-ID").cast("bigint").alias("page_id"),
        extract_field("WARC-Target-URI").alias("url"),
        extract_field("WARC-Refers-To", "<([^>]*)>").alias("refers_to"),
        "payload",
    )


def _escape_target_uri(url: Column) -> Column:
    """Percent-encode whitespace in the URL, since a line break would end its header field."""
    for character in " \t\r\n":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return F.coalesce(F.nullif(url, F.lit("")), F.lit(NO_URL))


def _record_id() -> Column:
    """Build a name-based UUID from the page id, URL and payload digest, stable across retries."""
    hex_digest = F.md5(F.concat_ws(" ", "digest", "url", "page_id"))
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(hex_digest, uuid_pattern, "urn:uuid:$1-$2-3$3-8$4-$5")


def _wrap_in_angle_brackets(uri: Column) -> Column:
    return F.concat(F.lit("<"), uri, F.lit(">"))


def _build_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Serialize a header to bytes, including the terminating blank line; null fields are omitted."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value)) for name, value in fields.items()
    )
    return F.concat_ws(_LINE_END, F.lit(first_line), *lines, F.lit(_LINE_END)).cast(
        "binary"
    )
