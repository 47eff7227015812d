"""Versioned outputs that are replaced without overwriting existing data.

Each write goes to a new ``v<number>-<token>`` subdirectory and becomes visible only once its commit
marker is written. A job that fails midway therefore leaves the previous version intact, and a retry
never encounters the partially written files.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from layover.filesystem import StorageDirectory

VERSION_GLOB = f"v{'[0-9]' * 10}-*"
COMPLETE, SETTINGS = "_COMPLETE", "_SETTINGS"


class StaleStateError(Exception):
    """Raised when saved state was created from a different input or different parameters."""


class VersionStore:
    """Manages the numbered versions under a path. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self._root = StorageDirectory(spark, path)
        self._written_here: dict[int, str] = {}

    def in_use(self) -> bool:
        """Return whether any version exists, committed or not."""
        return self._root.holds(VERSION_GLOB)

    def complete(self) -> dict[int, str]:
        """Return the paths of committed versions, keyed by version number in ascending order."""
        dir_names = [
            marker.split("/")[0]
            for marker in self._root.find(f"{VERSION_GLOB}/{COMPLETE}")
        ]
        return {
            int(dir_name[1:].split("-")[0]): f"{self._root.path}/{dir_name}"
            for dir_name in dir_names
        }

    def has(self, version: int) -> bool:
        return self._root.holds(f"v{version:010d}-*/{COMPLETE}")

    def latest(self) -> str:
        """Return the path of the latest committed version."""
        committed = self.complete()
        if not committed:
            raise FileNotFoundError(f"{self._root.path} holds no complete version")
        return committed[max(committed)]

    @contextmanager
    def writing(self, version: int | None = None) -> Iterator[str]:
        """Yield the path for a new version and commit it if the block succeeds."""
        if version is None:
            version = max(self.complete(), default=-1) + 1
        dir_name = f"v{version:010d}-{uuid.uuid4().hex[:12]}"
        yield f"{self._root.path}/{dir_name}"
        self._root.write_text(f"{dir_name}/{COMPLETE}", "")
        self._written_here[version] = dir_name

    def claim(self, **settings: object) -> None:
        """Save the job settings, or raise ``StaleStateError`` if committed versions used different ones."""
        requested = json.dumps(settings, sort_keys=True)
        if not self.complete():
            self._root.write_text(SETTINGS, requested, exists_ok=True)
            return
        saved = (
            self._root.read_text(SETTINGS)
            if self._root.holds(SETTINGS)
            else "something else"
        )
        if saved != requested:
            raise StaleStateError(
                f"{self._root.path} was made from {saved}, not from {requested}"
            )

    def release_except(self, paths: Collection[str]) -> None:
        """Delete versions written by this instance, except ``paths``. Other runs' versions are kept."""
        for version, dir_name in list(self._written_here.items()):
            if f"{self._root.path}/{dir_name}" not in paths:
                self._root.discard(self._written_here.pop(version))

    def release_before(self, min_version: int) -> None:
        """Delete versions written by this instance that are older than ``min_version``."""
        for expired_version in [
            version for version in self._written_here if version < min_version
        ]:
            self._root.discard(self._written_here.pop(expired_version))
