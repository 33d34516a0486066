"""Versioned outputs that are replaced atomically on any file system, without renames or deletes.

Each version is written to its own subfolder, then committed by a small marker file once the write completes.
Until then, or if the write fails, readers see the previous version. Commits alternate between two marker files, so
a crash while writing one leaves the other intact. Each output supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass

from pyspark.sql import SparkSession

from touchline.sources.storage import read_marker, write_marker


@dataclass(frozen=True)
class VersionedFolder:
    """A folder that holds the versions of one output."""

    spark: SparkSession
    root: str

    def current(self) -> dict:
        """Return the latest commit record, including its `version`, or an empty dict before the first commit."""
        records = []
        for slot in (0, 1):
            # Skip missing or truncated markers, which do not represent a completed commit.
            with suppress(json.JSONDecodeError):
                records.append(json.loads(read_marker(self.spark, self._marker(slot))))
        return max(records, key=lambda record: record["version"], default={})

    def new_subfolder(self) -> str:
        """Return a unique subfolder path, named after the next version."""
        return f"{self.root}/v{self._next_version()}-{uuid.uuid4().hex[:12]}"

    def commit(self, record: dict) -> dict:
        """Commit `record` as the current version and return it with its version number."""
        record = record | {"version": self._next_version()}
        write_marker(
            self.spark, self._marker(record["version"] % 2), json.dumps(record)
        )
        return record

    def _next_version(self) -> int:
        return self.current().get("version", 0) + 1

    def _marker(self, slot: int) -> str:
        return f"{self.root}/_current_{slot}.json"


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a new output path and commit it as the folder's current version if the block succeeds."""
    versions = VersionedFolder(spark, folder)
    subfolder = versions.new_subfolder()
    yield subfolder
    versions.commit({"subfolder": subfolder.rpartition("/")[2]})


def resolve_current_path(spark: SparkSession, folder: str) -> str:
    """Return the path of a folder's current version, or the input path for an unversioned file or folder."""
    subfolder = VersionedFolder(spark, folder).current().get("subfolder")
    return f"{folder}/{subfolder}" if subfolder else folder
