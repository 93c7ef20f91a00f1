"""An append-only log stored as Parquet files, readable as a table or as a stream."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chatsieve import schemas
from chatsieve.sources.commits import (
    DIVERTED,
    TOKEN_PATTERN,
    DivertHandler,
    validate_token,
    draft,
)
from chatsieve.sources.files import Location

# By default, limit a micro-batch to about one input split per core.
BYTES_PER_CORE = 128 * 1024 * 1024
# By default, Spark skips files over a week older than the newest, which could drop restored files.
UNLIMITED_FILE_AGE = "365000d"

_METADATA_FILE = "_note.json"
_APPEND_PATTERN = re.compile(rf"/entry=(?P<number>\d+)-(?P<token>{TOKEN_PATTERN})$")


class FolderLog:
    """A folder of immutable log entries.

    ``append`` atomically adds a subfolder ``entry=<number>-<token>``. Each Parquet file that an
    external writer puts anywhere in the folder is also an entry, so any Parquet file or folder can
    be read as a log, and any Parquet reader can read a log. Concurrent appends are not supported.
    """

    def __init__(self, location: Location, schema: str = schemas.RECORD) -> None:
        self.spark = location.spark
        self.location = location
        self.schema = StructType.fromDDL(schema)

    def create(self) -> FolderLog:
        """Create the log if it does not exist; raise ``OSError`` on failure."""
        self.location.make_folder()
        return self

    def existing(self) -> FolderLog:
        """Raise ``FileNotFoundError`` for a missing log, which would otherwise read as empty."""
        if not self.location.exists():
            raise FileNotFoundError(f"no log at {self.location.path}")
        return self

    def entries(self) -> list[str]:
        """Return all entry paths: externally written files first, then appends in commit order."""
        paths = self._top_level()
        external_paths = [path for path in paths if not _APPEND_PATTERN.search(path)]
        if external_paths:
            reader = self.spark.read.schema(self.schema).option(
                "recursiveFileLookup", True
            )
            external_paths = sorted(
                map(unquote, reader.parquet(*external_paths).inputFiles())
            )
        return [
            *external_paths,
            *(entry.string for entry in _parse_append_paths(paths)),
        ]

    def read(self, entries: Sequence[str] | None = None) -> DataFrame:
        """Read the given entries, or all current entries by default."""
        if entries is None:
            entries = self._top_level()
            # Read an externally written folder from its root to honor its partitions and metadata.
            if entries and not _parse_append_paths(entries):
                entries = [self.location.path]
            elif len(_parse_append_paths(entries)) < len(entries):
                entries = self.entries()
        if not entries:
            columns = (
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return self.spark.range(1).select(*columns).limit(0)
        return (
            self.spark.read.schema(self.schema)
            .parquet(*entries)
            .select(*self.schema.names)
        )

    def stream(self, max_bytes_per_batch: int | None = None) -> DataFrame:
        """Stream the log from its earliest entry, splitting a backlog across micro-batches."""
        limit = (
            max_bytes_per_batch
            or BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        return self._stream(maxBytesPerTrigger=limit)

    def stream_whole_entries(self) -> DataFrame:
        """Like ``stream``, but with no size limit, so an append never spans micro-batches."""
        return self._stream()

    def tokens(self) -> dict[str, str]:
        """Map each append's token to its entry path, oldest first."""
        return {
            entry["token"]: entry.string
            for entry in _parse_append_paths(self._top_level())
        }

    def holds(self, token: str) -> bool:
        """Return whether an append was committed with ``token``."""
        return token in self.tokens()

    def append(
        self,
        df: DataFrame,
        token: str | None = None,
        note: Any | Callable[[DataFrame], Any] = None,
        divert: DivertHandler | None = None,
    ) -> bool:
        """Append ``df`` as one entry and return whether the entry was written.

        ``token`` is an idempotency key: a second append with the same token is a no-op, so retries
        are safe. ``note`` is commit metadata, either a small JSON value or a function that computes
        one from the staged rows and can abort the commit by raising. For ``divert``, see
        ``commits.draft``.
        """
        token = uuid.uuid4().hex if token is None else validate_token(token)
        paths = self._top_level()
        if any(entry["token"] == token for entry in _parse_append_paths(paths)):
            return False
        columns = [*self.schema.names, DIVERTED] if divert else self.schema.names
        with draft(df.select(*columns), self.location, divert) as staging_dir:
            if callable(note):
                note = note(self.read([staging_dir.path]))
            if note is not None:
                (staging_dir / _METADATA_FILE).write_json(note)
            staging_dir.move(
                self.location / f"entry={_next_entry_number(paths):010d}-{token}"
            )
        return True

    def next_number(self) -> int:
        """Return the next entry number, which keeps increasing even if old entries are removed."""
        return _next_entry_number(self._top_level())

    def note_of(self, entry: str) -> Any:
        """Return an entry's commit metadata, or ``None``."""
        file = Location(self.spark, entry) / _METADATA_FILE
        return (
            file.read_json()
            if _APPEND_PATTERN.search(entry) and file.exists()
            else None
        )

    def last_note(self) -> Any:
        """Return the commit metadata of the latest entry that has any, or ``None``."""
        notes = map(self.note_of, reversed(self._top_level()))
        return next((note for note in notes if note is not None), None)

    def _top_level(self) -> list[str]:
        return [child.path for child in self.location.children()]

    def _stream(self, **options: int) -> DataFrame:
        reader = self.spark.readStream.options(maxFileAge=UNLIMITED_FILE_AGE, **options)
        return reader.schema(self.schema).parquet(
            self.location.path, recursiveFileLookup=True
        )


def _parse_append_paths(paths: Sequence[str]) -> list[re.Match]:
    return [match for path in paths if (match := _APPEND_PATTERN.search(path))]


def _next_entry_number(paths: Sequence[str]) -> int:
    return (
        max((int(entry["number"]) for entry in _parse_append_paths(paths)), default=-1)
        + 1
    )
