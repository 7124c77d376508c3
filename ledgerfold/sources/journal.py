"""A commit log of numbered JSON entries, on any file system that Spark can write to.

Entries are added atomically, so adding one commits the data files that were written
beforehand.
"""

import json
import os
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first, so the caller's changes are based on a stale version."""


class Journal:
    """An append-only commit log in ``folder``, with entries numbered from 0."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        self._path, self._files = _file_system(spark, folder)
        self._last_seen = -1

    def last_number(self) -> int:
        """Return the latest entry number, or -1 if the journal is empty.

        Entry numbers are contiguous, so an exponential search avoids listing the directory.
        """
        last, step = self._last_seen, 1
        while step:
            if self._files.exists(self._entry_path(last + step)):
                last, step = last + step, step * 2
            else:
                step //= 2
        self._last_seen = last
        return last

    def entry(self, number: int) -> dict[str, Any]:
        """Read the entry with the given number. Raises LookupError if it does not exist."""
        path = self._entry_path(number)
        if not self._files.exists(path):
            raise LookupError(f"{self._folder} has no entry {number}")
        stream = self._files.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def add(self, number: int, entry: dict[str, Any]) -> None:
        """Commit ``entry`` as ``number``. Raises ConcurrentWriteError if that number is taken."""
        temp_path = self._path(self._folder, f"_{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(entry).encode())
        finally:
            stream.close()
        is_committed = self._claim(temp_path, self._entry_path(number))
        self._files.delete(temp_path, False)
        if not is_committed:
            raise ConcurrentWriteError(f"{self._folder} already has an entry {number}")

    def _claim(self, src, dst) -> bool:
        """Atomically rename or hard-link ``src`` to ``dst``. Returns False if ``dst`` exists."""
        if self._files.getUri().getScheme() != "file":
            return self._files.rename(src, dst)
        # A local rename would overwrite a concurrent writer's entry, whereas a hard link fails.
        try:
            os.link(
                *(
                    self._files.makeQualified(path).toUri().getPath()
                    for path in (src, dst)
                )
            )
        except FileExistsError:
            return False
        return True

    def _entry_path(self, number: int):
        return self._path(self._folder, f"{number:010d}.json")


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as an absolute path that includes its file system scheme."""
    hadoop_path, fs = _file_system(spark, location)
    return fs.makeQualified(hadoop_path(location)).toString()


def as_pattern(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark readers treat paths as globs."""
    return re.sub(r"[*?{}\[\]\\]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    hadoop_path, fs = _file_system(spark, pattern)
    return [
        status.getPath().toString()
        for status in fs.globStatus(hadoop_path(pattern)) or ()
    ]


def rename_folder(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a directory. Raises FileExistsError if ``destination`` already exists."""
    hadoop_path, fs = _file_system(spark, destination)
    if fs.exists(hadoop_path(destination)):
        raise FileExistsError(f"{destination} exists already")
    if not fs.rename(hadoop_path(source), hadoop_path(destination)):
        raise OSError(f"{source} could not be renamed to {destination}")


def _file_system(spark: SparkSession, location: str):
    """Return the Hadoop ``Path`` class and the ``FileSystem`` for ``location``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    return hadoop_path, hadoop_path(location).getFileSystem(
        spark._jsc.hadoopConfiguration()
    )
