"""Path utilities for listings and small metadata files on any file system that Spark can access."""

from __future__ import annotations

import copy
import re
import threading
import uuid

from pyspark.sql import SparkSession

# Rename can overwrite its target on a local file system, so serialize check-and-rename across threads.
_RENAME_LOCK = threading.Lock()

# Above this many paths, fetching each from the JVM is slower than letting Spark expand the glob again.
_MAX_EXPLICIT_PATHS = 100


def as_pattern(path: str | HadoopPath) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", str(path))


class HadoopPath:
    """A fully qualified path, accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        jvm_path = self._hadoop_path(str(path))
        self._files = jvm_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._text = self._files.makeQualified(jvm_path).toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> HadoopPath:
        child = copy.copy(self)
        child._text = f"{self._text}/{name}"
        return child

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._location())

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths under this directory that match a Hadoop glob pattern."""
        return sorted(match.getPath().toString() for match in self._matches(pattern))

    def reader_paths(self, pattern: str) -> list[str]:
        """Return input paths for a Spark reader: the escaped matches, or the glob itself if there are too many."""
        matches = self._matches(pattern)
        if len(matches) > _MAX_EXPLICIT_PATHS:
            return [f"{as_pattern(self)}/{pattern}"]
        return [as_pattern(match.getPath().toString()) for match in matches]

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self._files.mkdirs(self._location())

    def read_bytes(self) -> bytes:
        """Read the contents of a small file."""
        stream = self._files.open(self._location())
        try:
            return bytes(self._jvm.org.apache.commons.io.IOUtils.toByteArray(stream))
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        return self.read_bytes().decode()

    def write_new(self, text: str) -> bool:
        """Create this file atomically by renaming a temporary file. Return False if it already exists."""
        target = self._location()
        temp_path = self._hadoop_path(target.getParent(), f".{uuid.uuid4().hex}.tmp")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        with _RENAME_LOCK:
            created = not self._files.exists(target) and self._files.rename(
                temp_path, target
            )
        if not created:
            self._files.delete(temp_path, False)
            if not self._files.exists(target):
                raise OSError(f"Cannot create {self}")
        return created

    def new_folder(self, prefix: str) -> ManagedFolder:
        """Return a uniquely named subdirectory without creating it."""
        return ManagedFolder(self / f"{prefix}-{uuid.uuid4().hex}")

    def _matches(self, pattern: str):
        return (
            self._files.globStatus(self._hadoop_path(f"{as_pattern(self)}/{pattern}"))
            or []
        )

    def _location(self):
        return self._hadoop_path(self._text)


class ManagedFolder:
    """A uniquely named directory owned by this run. The library never deletes any other directory."""

    def __init__(self, path: HadoopPath):
        self.path = path

    def remove(self) -> None:
        """Delete the directory recursively."""
        self.path._files.delete(self.path._location(), True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits. It must already exist."""
        self.path._files.deleteOnExit(self.path._location())
