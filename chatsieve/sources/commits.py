"""Staged writes, published through crash-recoverable renames."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from chatsieve.sources.files import Location, ScratchFolder

TOKEN_PATTERN = r"[A-Za-z0-9_.-]+"
DIVERTED = "diverted"

DivertHandler = Callable[[DataFrame], object]


def validate_token(token: str) -> str:
    """Raise ``ValueError`` for a token that cannot be part of a file name."""
    if not re.fullmatch(TOKEN_PATTERN, token):
        raise ValueError(
            f"a token may hold only letters, digits, '_', '.' and '-': {token!r}"
        )
    return token


@contextmanager
def draft(
    rows: DataFrame,
    home: Location,
    divert: DivertHandler | None = None,
    partition_by: Sequence[str] = (),
) -> Iterator[Location]:
    """Stage ``rows`` in a hidden folder under ``home`` and yield it for the caller to commit.

    With ``divert``, the rows must have a boolean ``DIVERTED`` column. Flagged rows are split off
    in the same write and passed to the handler before yielding, so committing the remaining rows
    implies that the flagged ones were handled. Staged files the caller does not move are deleted.
    """
    scratch_dir = ScratchFolder(home / "_pending", "draft")
    staging_dir = scratch_dir / "rows"
    partition_cols = [DIVERTED, *partition_by] if divert else list(partition_by)
    rows.write.parquet(staging_dir.path, partitionBy=partition_cols or None)
    if divert:
        diverted_dir = staging_dir / f"{DIVERTED}=true"
        staging_dir = staging_dir / f"{DIVERTED}=false"
        if diverted_dir.exists():
            divert(
                home.spark.read.schema(rows.drop(DIVERTED).schema).parquet(
                    diverted_dir.path
                )
            )
        staging_dir.make_folder()
    yield staging_dir
    scratch_dir.remove()


class CommitJournal:
    """A write-ahead log of renames within one folder, used to recover interrupted commits."""

    def __init__(self, home: Location) -> None:
        self._home = home
        self._open = home / "_journal" / "open"
        self._done = home / "_journal" / "done"

    def holds(self, token: str) -> bool:
        """Complete any pending commits, then return whether ``token`` has been committed."""
        self.finish()
        return (self._done / f"run-{validate_token(token)}.json").exists()

    def keep(self, staging_dir: Location) -> str:
        """Move staged files to a path that outlives the application; return that relative path."""
        pending_path = f"_pending/{uuid.uuid4().hex}"
        staging_dir.move(self._home / pending_path)
        return pending_path

    def commit(self, token: str, renames: Sequence[tuple[str, str]]) -> None:
        """Log the renames, then apply them in order. All paths are relative to ``home``."""
        (self._open / f"run-{validate_token(token)}.json").write_json(renames)
        self.finish()

    def finish(self) -> None:
        """Apply any logged renames that are still pending."""
        for manifest in self._open.children():
            for source, target in manifest.read_json():
                if (self._home / source).exists() and not (
                    self._home / target
                ).exists():
                    (self._home / source).move(self._home / target)
            manifest.move(self._done / manifest.name)
