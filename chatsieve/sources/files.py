"""Basic file operations for any file system that Spark supports.

Nothing is ever overwritten, and only a ``ScratchFolder`` can be deleted. Like Spark's streaming
checkpoints, ``move`` relies on a file system with atomic renames.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from typing import Any

from py4j.java_gateway import JavaClass, JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Location:
    """A path or URI; ``location / name`` returns a child path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]

    @property
    def uri(self) -> str:
        """The fully qualified URI, for libraries unaware of Spark's default file system."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def children(self) -> list[Location]:
        """List children by name, skipping hidden entries as Spark does. A file lists itself."""
        if not self.exists():
            return []
        file_system, path = self._resolve()
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            file_system.listStatus(path)
        )
        # Concatenate in the JVM: one Py4J call per path is slow for a long log.
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\n")
        entries = (Location(self.spark, line) for line in sorted(listing.splitlines()))
        return [child for child in entries if not child.name.startswith(("_", "."))]

    def make_folder(self) -> None:
        """Create the folder if it does not exist; raise ``OSError`` on failure."""
        file_system, path = self._resolve()
        try:
            created = file_system.mkdirs(path)
        except Py4JJavaError as error:
            raise OSError(
                f"cannot create {self.path}: {error.java_exception}"
            ) from None
        if not created:
            raise OSError(f"cannot create {self.path}")

    def move(self, target: Location) -> None:
        """Rename to ``target``, which must not exist yet."""
        if target.exists():
            raise FileExistsError(target.path)
        file_system, path = self._resolve()
        _, target_path = target._resolve()
        file_system.mkdirs(target_path.getParent())
        if not file_system.rename(path, target_path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def read_json(self) -> Any:
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, value: Any) -> None:
        """Atomically write a small JSON value to a new file."""
        parent = Location(self.spark, self.path.removesuffix(self.name) or ".")
        temp_file = parent / f"_{uuid.uuid4().hex}.draft"
        file_system, path = temp_file._resolve()
        stream = file_system.create(path, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        temp_file.move(self)

    def remember(self, compute_value: Callable[[], Any]) -> Any:
        """Return the stored JSON value, computing and saving it on first use."""
        if self.exists():
            return self.read_json()
        value = compute_value()
        self.write_json(value)
        return value

    def _resolve(self) -> tuple[JavaObject, JavaObject]:
        path = self._java("org.apache.hadoop.fs.Path")(self.path)
        return (
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()),
            path,
        )

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self.spark.sparkContext._jvm, class_name)


class ScratchFolder(Location):
    """A uniquely named temporary folder that is deleted when the application exits."""

    def __init__(self, parent: Location, prefix: str) -> None:
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder()
        file_system, path = self._resolve()
        file_system.deleteOnExit(path)

    def remove(self) -> None:
        """Delete the folder now instead of on exit."""
        file_system, path = self._resolve()
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)
