"""File system operations that Spark's DataFrame API does not provide."""

from __future__ import annotations

import errno
import os
import posixpath
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_HARD_LINK_UNSUPPORTED_ERRNOS = (errno.EPERM, errno.ENOSYS, errno.EOPNOTSUPP)


class FileSystem:
    """A wrapper around the Hadoop file system for ``root``, using the session's configuration."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self, path: str) -> str:
        """Return the fully qualified URI; ``/d``, ``/d/`` and ``file:///d`` are equivalent."""
        return self._files.makeQualified(self._path(path)).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._files.isFile(self._path(path))

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._path(pattern))
        ]

    def holds_data(self, path: str) -> bool:
        """Return whether ``path`` is a file or a folder with entries that Spark does not ignore."""
        return self.is_file(path) or bool(
            self._files.globStatus(self._path(f"{path}/[^_.]*"))
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files in a folder."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def touch(self, path: str) -> None:
        """Create an empty file, overwriting any existing one."""
        self._files.create(self._path(path), True).close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a text file atomically, so readers never see a partial write.

        If writers race for a path, all but one get a ``FileExistsError``. This relies on hard links
        or a rename that never overwrites, so it is not guaranteed on object stores such as S3.
        """
        temp_path = self._path(posixpath.dirname(path), f".{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            if not self._link(temp_path, posixpath.basename(path)):
                self._rename(temp_path, path)
        finally:
            self._files.delete(temp_path, False)

    def _link(self, source: JavaObject, name: str) -> bool:
        """Try to hard-link a local file as ``name``; a rename would overwrite an existing file."""
        source_uri = self._files.resolvePath(source).toUri()
        if source_uri.getScheme() != "file":
            return False
        try:
            os.link(
                path := source_uri.getPath(),
                posixpath.join(posixpath.dirname(path), name),
            )
        except OSError as error:
            if error.errno not in _HARD_LINK_UNSUPPORTED_ERRNOS:
                raise
            return False
        return True

    def _rename(self, source: JavaObject, path: str) -> None:
        if self.exists(path) or not self._files.rename(source, self._path(path)):
            raise (
                FileExistsError(path)
                if self.exists(path)
                else OSError(f"cannot publish {path}")
            )


class TemporaryFolder(FileSystem):
    """A randomly named folder under ``parent`` that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent)
        self._folder = self._path(parent, f"wanderscore-{uuid4().hex}")
        self._files.mkdirs(self._folder)
        self._files.deleteOnExit(self._folder)
        self.path = self._folder.toString()

    def keep(self, subfolder: str, path: str) -> None:
        """Move a subfolder to a new, permanent ``path``, creating it empty if it is missing."""
        self._files.mkdirs(source := self._path(self._folder, subfolder))
        self._rename(source, path)

    def remove(self) -> None:
        self._files.delete(self._folder, True)
        self._files.cancelDeleteOnExit(self._folder)
