"""The logs of one deployment, stored under a common root folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from chatsieve import schemas
from chatsieve.sources.files import Location
from chatsieve.sources.folder_log import FolderLog
from chatsieve.sources.workspace import create_scratch_folder


@dataclass(frozen=True)
class ServiceLogs:
    """Raw record logs for input messages, delivered messages, blocks, words and the quarantine."""

    messages: FolderLog
    output: FolderLog
    blocks: FolderLog
    words: FolderLog
    quarantine: FolderLog

    @classmethod
    def create(cls, root: Location) -> ServiceLogs:
        """Create any missing logs, leaving existing ones intact; raise ``OSError`` on failure."""
        return cls(
            messages=FolderLog(root / schemas.MESSAGES_TOPIC).create(),
            output=FolderLog(root / schemas.OUTPUT_TOPIC).create(),
            blocks=FolderLog(root / schemas.BLOCKS_TOPIC).create(),
            words=FolderLog(root / schemas.WORDS_TOPIC).create(),
            quarantine=FolderLog(
                root / "quarantine", schemas.QUARANTINED_RECORD
            ).create(),
        )

    @classmethod
    def in_scratch_space(cls, spark: SparkSession) -> ServiceLogs:
        """Create empty temporary logs that are deleted when the application exits."""
        return cls.create(create_scratch_folder(spark, "logs"))
