"""Fault injection that crashes a job after its data is written but before it is committed."""

from contextlib import contextmanager
from unittest.mock import patch

from chalkbook.sources.versions import VersionedFolder


class Stopped(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopping_before_commit(table_name: str, version: int = 1):
    """Raise ``Stopped`` when a job is about to publish the given version of the table, or a later one."""
    original_publish = VersionedFolder.publish

    def publish_or_fail(folder, contents, after):
        if folder.root.endswith(f"/{table_name}") and after.number + 1 >= version:
            raise Stopped
        original_publish(folder, contents, after)

    with patch.object(VersionedFolder, "publish", publish_or_fail):
        yield
