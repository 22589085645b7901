"""Atomic, versioned replacement of a directory's contents.

Spark's overwrite mode clears a directory before writing, so a failed job leaves no readable data.
Here each write goes to a new subdirectory and only becomes current once a small numbered JSON
manifest references it. Files are never modified or deleted, so concurrent readers are unaffected.
"""

import json
import re
import uuid
from typing import Any, NamedTuple

from pyspark.sql import SparkSession


class Version(NamedTuple):
    """A committed version. Version 0 has empty contents and means nothing has been committed yet."""

    number: int
    contents: dict[str, Any]


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. No part of this write is visible, so it is safe to retry."""


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path (scheme and absolute path), which resolves the same in any session."""
    hadoop_path, fs = get_file_system(spark, path)
    return fs.makeQualified(hadoop_path(path)).toString()


class VersionedFolder:
    """A directory with versioned contents, on any file system that Spark supports."""

    def __init__(self, spark: SparkSession, root: str):
        self._hadoop_path, self._files = get_file_system(spark, root)
        self.root = qualify_path(spark, root)

    def path(self, subfolder: str) -> str:
        """Return the full path of a data subdirectory."""
        return f"{self.root}/data/{subfolder}"

    @staticmethod
    def new_subfolder() -> str:
        """Generate a unique subdirectory name for a new version's data."""
        return uuid.uuid4().hex

    def subfolders(self) -> list[str]:
        """List the names of all data subdirectories, including those that no version references."""
        statuses = self._files.globStatus(self._hadoop_path(self.path("*"))) or []
        return sorted(status.getPath().getName() for status in statuses)

    def current(self) -> Version:
        """Return the latest committed version."""
        # Glob results are sorted by name. Older manifests may have expired.
        manifests = self._files.globStatus(
            self._hadoop_path(f"{_escape_glob(self.root)}/versions/[0-9]*.json")
        )
        if not manifests:
            return Version(0, {})
        latest = manifests[len(manifests) - 1].getPath()
        stream = self._files.open(latest)
        try:
            return Version(
                int(latest.getName().removesuffix(".json")),
                json.loads(bytes(stream.readAllBytes())),
            )
        finally:
            stream.close()

    def publish(self, contents: dict[str, Any], after: Version) -> None:
        """Commit ``contents`` as the next version, provided that ``after`` is still the latest."""
        temp_path = self._hadoop_path(f"{self.root}/versions/_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(json.dumps(contents), "utf-8"))
        finally:
            stream.close()
        next_version = after.number + 1
        manifest_path = self._hadoop_path(
            f"{self.root}/versions/{next_version:010d}.json"
        )
        if self.current().number >= next_version or not self._files.rename(
            temp_path, manifest_path
        ):
            raise ConcurrentWriteError(
                f"Version {next_version} of {self.root} was published by another writer."
            )


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[][{}*?]", r"\\\g<0>", path)


def get_file_system(spark: SparkSession, path: str):
    """Return the Hadoop ``Path`` class and the ``FileSystem`` for ``path``, since PySpark has no file API."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return hadoop_path, hadoop_path(path).getFileSystem(
        spark.sparkContext._jsc.hadoopConfiguration()
    )
