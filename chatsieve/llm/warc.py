"""Web archives stored as seekable Zstandard bundles, with an index for random access to records.

Compressing records individually wastes space, and compressing a whole file prevents seeking, so
records are grouped into frames of bounded size. The index maps a record id to its frame and its
offset within that frame, and the bundle's seek table maps the frame to a byte range.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsieve.llm.batches import lengths_to_offsets
from chatsieve.llm.seekable import SeekableReader, SeekableWriter
from chatsieve.llm.warc_records import (
    RESPONSE,
    parse_record_fields,
    parse_record,
    to_records,
)
from chatsieve.operators.joins import skewed_join
from chatsieve.sources.files import Location
from chatsieve.sources.workspace import materialize

INDEX_SCHEMA = "record_id STRING, page_id BIGINT, frame BIGINT, offset BIGINT, length BIGINT, bundle STRING"
_SPLIT_RECORD_SCHEMA = "header STRING, payload BINARY"

Record = tuple[str, int | None, bytes]


@dataclass(frozen=True)
class BundleLayout:
    """Rollover sizes: ``frame_bytes`` uncompressed per frame, ``bundle_bytes`` on disk per bundle."""

    frame_bytes: int = 1 << 20
    bundle_bytes: int = 64 << 20
    level: int = 3


@dataclass(frozen=True)
class WarcArchive:
    """A directory containing ``bundles/*.warc.zst`` and their Parquet ``index``.

    Tasks open the bundles through ``pyarrow.fs``, so the directory must be accessible to it from
    every executor: a shared mount, HDFS, S3 or GCS.
    """

    location: Location

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 1000,
        layout: BundleLayout = BundleLayout(),
    ) -> WarcArchive:
        """Write a record for each ``page_id, url, html`` row; the archive must not exist yet.

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id
        is a response and the others are revisits, which refer to it and store no payload. Null ids
        sort first. Null html is stored as empty, a missing url as ``about:blank``, and duplicate
        rows produce identical records. Records are dated ``captured_at``, which defaults to now.

        A bundle is renamed to its content hash only once it is complete, and readers rely on the
        index, which Spark commits last. Failed or retried tasks are therefore safe.
        """
        records = to_records(
            pages, captured_at or datetime.now(timezone.utc), min_revisit_bytes
        )
        self._bundles.make_folder()
        write = partial(_write_bundles, self._bundles.uri, layout)
        index = records.sortWithinPartitions("page_id", "record_id").mapInArrow(
            write, INDEX_SCHEMA
        )
        index.write.parquet((self.location / "index").path)
        return self

    def index(self) -> DataFrame:
        """Return each record's ``bundle``, ``frame``, ``offset`` within the frame and ``length``."""
        return self.location.spark.read.schema(INDEX_SCHEMA).parquet(
            (self.location / "index").path
        )

    def records(self) -> DataFrame:
        """Read all records using the seek tables of the committed bundles.

        The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``refers_to`` (the
        record a revisit references) and ``payload`` (empty for a revisit).
        """
        bundle_names = materialize(self.index().select("bundle").distinct(), "bundles")
        read = partial(_read_bundles, self._bundles.uri)
        partitioned_names = bundle_names.repartitionByRange(
            max(bundle_names.count(), 1), "bundle"
        )
        return parse_record_fields(
            partitioned_names.mapInArrow(read, _SPLIT_RECORD_SCHEMA)
        )

    def fetch(self, lookup_keys: DataFrame) -> DataFrame:
        """Like ``records``, but only for the given ``record_id`` or ``page_id`` values.

        Only frames that contain a matching record are read. Unknown ids are ignored.
        """
        locations = (
            self.index()
            .join(lookup_keys, lookup_keys.columns, "left_semi")
            .select("bundle", "frame", "offset")
            .repartition("bundle")
            .sortWithinPartitions("bundle", "frame")
        )
        read = partial(_read_records_at_offsets, self._bundles.uri)
        return parse_record_fields(locations.mapInArrow(read, _SPLIT_RECORD_SCHEMA))

    def inventory(self) -> DataFrame:
        """Scan the whole archive and return each record's payload size and digest.

        ``payload_bytes`` and the SHA-1 ``payload_digest`` are computed from the stored bytes. A
        revisit reports those of its response, whose ``page_id`` is returned as ``refers_to``.
        """
        payload_stats = materialize(
            self.records().select(
                "page_id",
                "record_type",
                F.coalesce("refers_to", "record_id").alias("holder"),
                F.octet_length("payload").cast("bigint").alias("payload_bytes"),
                F.sha1("payload").alias("payload_digest"),
            ),
            "records",
        )
        is_response = F.col("record_type") == RESPONSE
        responses = payload_stats.filter(is_response).drop("record_type").distinct()
        resolved = skewed_join(
            payload_stats.select("page_id", "record_type", "holder"),
            responses.withColumnRenamed("page_id", "holder_page"),
            "holder",
            how="left",
        )
        refers_to = F.when(~is_response, F.col("holder_page")).alias("refers_to")
        columns = ("page_id", "payload_bytes", "payload_digest", "record_type")
        return resolved.select(*columns, refers_to)

    @property
    def _bundles(self) -> Location:
        return self.location / "bundles"


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _group_into_frames(
    records: Iterator[Record], frame_bytes: int
) -> Iterator[list[Record]]:
    frame, size = [], 0
    for record in records:
        frame.append(record)
        size += len(record[-1])
        if size >= frame_bytes:
            yield frame
            frame, size = [], 0
    if frame:
        yield frame


def _write_bundles(
    uri: str, layout: BundleLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one partition's records to bundles and yield their index entries."""
    fs, directory = _resolve_filesystem(uri)
    frames = _group_into_frames(_rows(batches), layout.frame_bytes)
    for first_frame in frames:
        temp_path, digest, entries = (
            f"{directory}/_{uuid.uuid4().hex}.draft",
            hashlib.sha1(),
            [],
        )
        with fs.open_output_stream(temp_path, compression=None) as stream:
            writer = SeekableWriter(stream, layout.level)
            for frame in chain([first_frame], frames):
                content = b"".join(record for _, _, record in frame)
                entries.append(_index_entries(frame, writer.add_frame(content)))
                digest.update(b"%d:%b" % (len(content), content))
                if writer.size >= layout.bundle_bytes:
                    break
            writer.finish()
        name = f"{digest.hexdigest()}.warc.zst"
        fs.move(temp_path, f"{directory}/{name}")
        yield from (
            batch.append_column("bundle", pa.repeat(name, len(batch)))
            for batch in entries
        )


def _index_entries(frame: list[Record], frame_idx: int) -> pa.RecordBatch:
    record_ids, page_ids, records = zip(*frame)
    lengths = [len(record) for record in records]
    return pa.record_batch(
        {
            "record_id": pa.array(record_ids),
            "page_id": pa.array(page_ids, pa.int64()),
            "frame": pa.repeat(frame_idx, len(frame)),
            "offset": lengths_to_offsets(lengths)[:-1],
            "length": lengths,
        }
    )


def _read_bundles(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, directory = _resolve_filesystem(uri)
    for (name,) in _rows(batches):
        with fs.open_input_file(f"{directory}/{name}") as stream:
            reader = SeekableReader(stream)
            for content in map(reader.frame, range(reader.frames)):
                records = [parse_record(content, 0)]
                while (start := records[-1][-1]) < len(content):
                    records.append(parse_record(content, start))
                yield _record_batch(records)


def _read_records_at_offsets(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, directory = _resolve_filesystem(uri)
    for name, bundle_rows in groupby(_rows(batches), itemgetter(0)):
        with fs.open_input_file(f"{directory}/{name}") as stream:
            reader = SeekableReader(stream)
            for frame_idx, frame_rows in groupby(bundle_rows, itemgetter(1)):
                content = reader.frame(frame_idx)
                yield _record_batch(
                    [parse_record(content, offset) for _, _, offset in frame_rows]
                )


def _record_batch(records: list[tuple[str, bytes, int]]) -> pa.RecordBatch:
    headers, payloads, _ = zip(*records)
    return pa.record_batch({"header": pa.array(headers), "payload": pa.array(payloads)})
