"""File operations missing from the DataFrame API, for any file system that Spark supports."""

from __future__ import annotations

import logging
import os
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._files.isFile(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        """Names of the entries of a folder, in order; none if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._path(folder))
        )

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a new file; an existing one is never overwritten."""
        stream = self._files.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the scheme, so it resolves the same way on every node."""
        return self._files.makeQualified(self._path(path)).toString()

    def rename(self, path: str, new_path: str) -> None:
        if not self._files.rename(self._path(path), self._path(new_path)):
            raise OSError(f"cannot rename {path} to {new_path}")

    def create_if_absent(self, path: str, text: str) -> bool:
        """Atomically create a file unless it already exists, and return whether it was created.

        With concurrent writers, exactly one succeeds on HDFS and on local or mounted disks.
        """
        temp_path = f"{path}.draft-{uuid.uuid4().hex}"
        self.write_bytes(temp_path, text.encode())
        temp_file = self._path(temp_path)
        target = self._path(path)
        created = self._claim(temp_file, target)
        self._files.delete(temp_file, False)
        if not created and not self._files.exists(target):
            raise OSError(f"cannot create {path}")
        return created

    def _claim(self, temp_file: JavaObject, target: JavaObject) -> bool:
        if self._files.getUri().getScheme() == "file":
            # A local rename would overwrite an existing target, whereas a hard link fails.
            try:
                os.link(temp_file.toUri().getPath(), target.toUri().getPath())
                return True
            except FileExistsError:
                return False
            except OSError as error:
                logger.debug(
                    "falling back on a rename, as this disk has no hard links: %s",
                    error,
                )
        return not self._files.exists(target) and self._files.rename(temp_file, target)

    def remove(self, path: str) -> None:
        """Remove a scratch folder that this run created."""
        self._files.delete(self._path(path), True)
        self._files.cancelDeleteOnExit(self._path(path))

    def remove_at_exit(self, path: str) -> None:
        """Register a scratch folder that this run created for deletion when the application exits."""
        self._files.deleteOnExit(self._path(path))
