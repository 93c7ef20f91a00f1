"""Tests for the WARC on-disk format, full scans and lookups by ID. All pages are synthetic."""

from __future__ import annotations

import hashlib
import io
import struct
from datetime import datetime, timezone
from pathlib import Path

import pytest
import zstandard

from chatsieve.llm import queries
from chatsieve.llm.seekable import SeekableReader, SeekableWriter
from chatsieve.llm.warc import BundleLayout, WarcArchive
from chatsieve.sources.files import Location
from tests.helpers import assert_matches_sql, frame, sort_rows, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_colliding_columns

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"
CAPTURE_TIME = datetime(2025, 3, 3, 12, tzinfo=timezone.utc)
SMALL_LAYOUT = BundleLayout(frame_bytes=4000, bundle_bytes=8000)
AT_LIMIT, BELOW_LIMIT = "é" * 500, "x" * 999
FAKE_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n"
PAGES = [
    *((n, f"https://example.org/{n}", generate_text(n, 100)) for n in range(100)),
    *((100 + n, "https://example.org/copy", AT_LIMIT) for n in range(50)),
    *(
        (200 + n, None, text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, BELOW_LIMIT, BELOW_LIMIT])
    ),
    (149, "https://example.org/copy", AT_LIMIT),
    (None, "", AT_LIMIT),
    (300, "https://example.org/a b\r\nWARC-Type: revisit", FAKE_WARC_HEADER),
    (301, "https://example.org/long", generate_text(0, 300_000)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    location = Location(spark, str(tmp_path_factory.mktemp("warc") / "an archive"))
    pages = with_colliding_columns(frame(spark, PAGES, PAGE_SCHEMA).repartition(3))
    return WarcArchive(location).write(pages, CAPTURE_TIME, layout=SMALL_LAYOUT)


def test_inventory_lists_every_page_with_payload_size_and_digest(archive):
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", 149)
            if html == AT_LIMIT and page_id != 149
            else ("response", None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref)
        )
    assert rows(archive.inventory()) == sort_rows(expected)


def test_fetches_records_by_page_id_or_record_id(spark, archive):
    fetched = archive.fetch(
        frame(spark, [(7,), (100,), (200,), (300,), (999,)], "page_id BIGINT")
    )
    escaped_url = "https://example.org/a%20b%0D%0AWARC-Type:%20revisit"
    assert rows(fetched, "page_id", "record_type", "url", "payload") == [
        (7, "response", "https://example.org/7", generate_text(7, 100).encode()),
        (100, "revisit", "https://example.org/copy", b""),
        (200, "response", "about:blank", b""),
        (300, "response", escaped_url, FAKE_WARC_HEADER.encode()),
    ]
    originals = archive.fetch(fetched.selectExpr("refers_to AS record_id"))
    assert rows(originals, "page_id", "payload") == [(149, AT_LIMIT.encode())] * 2


def test_bundles_are_valid_zstandard_and_seek_table_matches_index(archive):
    index = archive.index().collect()
    bundles = list(Path(archive.location.path).glob("bundles/*"))
    assert len(bundles) > 3 and {row.bundle for row in index} == {
        path.name for path in bundles
    }
    assert any(row.frame > 0 and row.offset > 0 for row in index)
    for path in bundles:
        compressed = path.read_bytes()
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(compressed, read_across_frames=True)
            .read()
        )
        num_frames, flags, magic = struct.unpack("<IBI", compressed[-9:])
        assert (flags, magic) == (0x80, 0x8F92EAB1)
        sizes = [
            size
            for _, size, _ in struct.iter_unpack(
                "<III", compressed[-9 - 12 * num_frames : -9]
            )
        ]
        bundle_entries = [row for row in index if row.bundle == path.name]
        assert (
            sum(sizes) == len(decompressed) == sum(row.length for row in bundle_entries)
        )
        for row in bundle_entries:
            record = decompressed[sum(sizes[: row.frame]) + row.offset :][: row.length]
            header, _, block = record.partition(b"\r\n\r\n")
            version, *lines = header.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            assert (version, fields["WARC-Date"]) == (
                "WARC/1.1",
                "2025-03-03T12:00:00Z",
            )
            assert fields["WARC-Record-ID"] == f"<{row.record_id}>"
            assert block[int(fields["Content-Length"]) :] == b"\r\n\r\n"


def test_corruption_raises_and_intact_frames_remain_readable():
    stream = io.BytesIO()
    writer = SeekableWriter(stream, 3)
    assert [
        writer.add_frame(content) for content in (b"first frame", b"second frame")
    ] == [0, 1]
    writer.finish()
    # Deliberately corrupt the first frame.
    reader = SeekableReader(io.BytesIO(stream.getvalue().replace(b"first", b"worst")))
    assert reader.frame(1) == b"second frame"
    with pytest.raises(ValueError, match="frame 0 is damaged"):
        reader.frame(0)
    for truncated in (stream.getvalue()[:-1], b""):
        with pytest.raises(ValueError, match="seek table"):
            SeekableReader(io.BytesIO(truncated))


def test_ignores_orphaned_bundle_from_failed_write(spark, home):
    orphaned_bundle = Path(home.path, "bundles", "abandoned.warc.zst")
    orphaned_bundle.parent.mkdir()
    orphaned_bundle.write_bytes(b"half a bundle")
    pages = frame(spark, PAGES[:3], PAGE_SCHEMA)
    archive = WarcArchive(home).write(pages)
    assert rows(archive.records(), "page_id") == [(0,), (1,), (2,)]
    with pytest.raises(Exception, match="already exists"):
        archive.write(pages)


def test_empty_input_writes_empty_archive(spark, home):
    assert (
        WarcArchive(home).write(frame(spark, [], PAGE_SCHEMA)).inventory().count() == 0
    )


def test_archived_pages_match_reference_sql(spark, medium_tables):
    actual = queries.archived_pages(spark, medium_tables)
    assert assert_matches_sql(actual, "${archived_pages}", medium_tables) > 0
