"""Directory listing and small-file I/O on any Hadoop-compatible file system (HDFS, S3, local disk)."""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta, timezone
from functools import cached_property
from typing import Any, NamedTuple
from urllib.parse import quote, unquote, urlsplit

from pyspark.sql import SparkSession


class ListedFile(NamedTuple):
    """File metadata. ``path`` is the ``uri`` without its scheme and host. Neither is percent-encoded."""

    uri: str
    path: str
    name: str
    modified_at: datetime
    size: int


def _to_listed_file(status: Any) -> ListedFile:
    path = status.getPath()
    modified_at = datetime.fromtimestamp(0, timezone.utc) + timedelta(
        milliseconds=status.getModificationTime()
    )
    return ListedFile(
        path.toString(),
        path.toUri().getPath(),
        path.getName(),
        modified_at,
        status.getLen(),
    )


def mount_file(file: ListedFile, alias: str) -> tuple[ListedFile, dict[str, str]]:
    """Return the file under a plain ``alias``, with the Spark reader options needed to resolve it.

    The alias is a Hadoop ViewFs link defined only in those options. Nothing is written to storage.
    """
    mount_table = uuid.uuid4().hex
    path = f"/{mount_table}/{alias}"
    options = {
        f"fs.viewfs.mounttable.{mount_table}.link.{path}": file.uri.removesuffix(
            file.path
        )
        + quote(file.path),
        # Disable caching, or Hadoop would retain a FileSystem instance for every link and its target.
        "fs.viewfs.impl.disable.cache": "true",
        "fs.viewfs.enable.inner.cache": "false",
    }
    return (
        file._replace(uri=f"viewfs://{mount_table}{path}", path=path, name=alias),
        options,
    )


class Folder:
    """A directory on a Hadoop file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path_type = self._hadoop.Path
        self._path = self._path_type(path)
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path.getFileSystem(self._settings)

    @cached_property
    def uri(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def contains(self, file_uri: str) -> bool:
        """Return whether a URI from ``DataFrame.inputFiles`` is at or under this path."""
        dir_parts = urlsplit(self.uri)
        file_parts = urlsplit(file_uri)
        is_same_fs = (dir_parts.scheme, dir_parts.netloc) == (
            file_parts.scheme,
            file_parts.netloc,
        )
        return is_same_fs and f"{unquote(file_parts.path)}/".startswith(
            f"{dir_parts.path.rstrip('/')}/"
        )

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        entries = self._files.globStatus(self._path_type(self._path, pattern)) or []
        return sorted(entry.getPath().getName() for entry in entries)

    def files(self) -> list[ListedFile]:
        """List all files recursively, including hidden and empty files."""
        listed_files, pending_dirs = [], [self._path]
        while pending_dirs:
            for status in self._files.listStatus(pending_dirs.pop()):
                if status.isDirectory():
                    pending_dirs.append(status.getPath())
                else:
                    listed_files.append(_to_listed_file(status))
        return sorted(listed_files)

    def size(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def has(self, name: str) -> bool:
        return self._files.exists(self._path_type(self._path, name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path_type(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path_type(self._path, f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            temp_path, self._path_type(self._path, name)
        ):
            raise FileExistsError(f"{self.uri}/{name}")
