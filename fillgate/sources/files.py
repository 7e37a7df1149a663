"""Small-file I/O and directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import time
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Hidden sibling directories of a table, for in-progress writes and archived versions.
STAGING, REPLACED = "_staging", "_replaced"


class HadoopFiles:
    """Wrapper around the session's Hadoop file systems. For markers and reports, not table data."""

    def __init__(self, spark: SparkSession) -> None:
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def uri(self, path: str) -> str:
        """Return the fully qualified, escaped URI of a path, as Spark reports it in file scans."""
        fs, hadoop_path = self._resolve(path)
        qualified = fs.makeQualified(hadoop_path).toString()
        return self._path_class(qualified).toUri().toString()

    def names(self, directory: str) -> list[str]:
        """List a directory's non-hidden entries in sorted order; empty if it does not exist."""
        fs, hadoop_path = self._resolve(directory)
        entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self, directory: str) -> None:
        """Create a directory and any missing parents."""
        fs, hadoop_path = self._resolve(directory)
        fs.mkdirs(hadoop_path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. `target` must not already exist."""
        fs, hadoop_path = self._resolve(source)
        if self.exists(target) or not fs.rename(hadoop_path, self._path_class(target)):
            raise OSError(f"Could not move {source} to {target}.")

    def replace(self, source: str, target: str) -> None:
        """Rename `source`, archiving any existing `target` in the sibling `REPLACED` directory."""
        if self.exists(target):
            self.move(target, self._free_path_beside(target, REPLACED))
        self.move(source, target)

    @contextmanager
    def replacing(self, path: str) -> Iterator[str]:
        """Yield a staging path that replaces `path` on success, or `path` itself if it is new."""
        if not self.exists(path):
            yield path
            return
        staging_path = self._free_path_beside(path, STAGING)
        yield staging_path
        self.replace(staging_path, path)

    @contextmanager
    def adding_to(self, directory: str) -> Iterator[str]:
        """Yield a staging path merged into `directory` on success, or `directory` if it is new.

        Existing entries with the same names are archived under `REPLACED`; others are untouched.
        """
        if not self.exists(directory):
            yield directory
            return
        timestamp = time.time_ns()
        staging_path = f"{directory}/{STAGING}/{timestamp}"
        archive_path = f"{directory}/{REPLACED}/{timestamp}"
        yield staging_path
        for name in self.names(staging_path):
            if self.exists(f"{directory}/{name}"):
                self.make_folder(archive_path)
                self.move(f"{directory}/{name}", f"{archive_path}/{name}")
            self.move(f"{staging_path}/{name}", f"{directory}/{name}")

    def read_text(self, path: str) -> str:
        """Read the contents of a UTF-8 file."""
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def starts_with(self, uri: str, magic: bytes) -> bool:
        """Return whether the file at `uri` (escaped, as Spark reports it) starts with `magic`."""
        fs, hadoop_path = self._resolve(unquote(uri))
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readNBytes(len(magic))) == magic
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create or overwrite a UTF-8 file."""
        fs, hadoop_path = self._resolve(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_marker(self, path: str) -> dict[str, Any] | None:
        """Read a JSON marker file, returning None if it is missing or partially written."""
        if not self.exists(path):
            return None
        try:
            return json.loads(self.read_text(path))
        except json.JSONDecodeError:
            return None

    def write_marker(self, path: str, content: dict[str, Any]) -> None:
        """Write a JSON completion marker."""
        self.write_text(path, json.dumps(content))

    def _free_path_beside(self, path: str, hidden_dir: str) -> str:
        fs, hadoop_path = self._resolve(path)
        hadoop_path = fs.makeQualified(hadoop_path)
        directory = self._path_class(hadoop_path.getParent(), hidden_dir).toString()
        self.make_folder(directory)
        return f"{directory}/{hadoop_path.getName()}-{time.time_ns()}"

    def _resolve(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path
