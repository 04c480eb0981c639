"""Versioned output: each write creates a new folder instead of overwriting in place.

Spark's overwrite mode deletes first, so a failed job leaves no data and active readers lose their
files. Here each write goes to its own ``load=<n>`` folder and is committed with a small JSON manifest.
Readers use the latest manifest, which makes writes atomic.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from stallbook.sources.files import HadoopFileSystem

_MANIFEST_FILE = "_receipt.json"
_VERSION_DIGITS = 9


class ConcurrentWriteError(RuntimeError):
    """Raised when a write would overwrite another that was committed while it was running."""


class PendingVersion(NamedTuple):
    """An uncommitted version. ``follows`` is the committed version it is based on."""

    number: int
    folder: str
    follows: int | None


class VersionStore:
    """Manages the version folders under ``location``. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self._files = HadoopFileSystem(spark)

    @staticmethod
    def label(version: int) -> str:
        """Zero-pad a version number so that folder names sort in version order."""
        return f"{version:0{_VERSION_DIGITS}d}"

    def folder(self, version: int) -> str:
        return f"{self.location}/load={self.label(version)}"

    def numbers(self) -> Iterator[int]:
        """Return all version numbers, committed or not, in descending order."""
        folders = self._files.matching(
            f"{self.location}/load={'[0-9]' * _VERSION_DIGITS}"
        )
        return (int(folder.rpartition("=")[2]) for folder in folders)

    def newest(self) -> int | None:
        """Return the latest committed version number, if any."""
        return next(filter(self._is_published, self.numbers()), None)

    def receipt(self) -> dict | None:
        """Return the manifest of the latest committed version, if any."""
        latest_version = self.newest()
        return (
            None
            if latest_version is None
            else json.loads(self._files.read_text(self._receipt_path(latest_version)))
        )

    @contextmanager
    def draft(self) -> Iterator[PendingVersion]:
        """Create and yield the next version. Its folder is deleted on exit unless it was committed."""
        version = next(self.numbers(), 0) + 1
        with self._files.new_folder(
            self.folder(version), keep_if=lambda: self._is_published(version)
        ):
            yield PendingVersion(version, self.folder(version), follows=self.newest())

    def publish(self, pending: PendingVersion, manifest: dict | None) -> None:
        """Commit a pending version, making it visible to readers."""
        if self.newest() != pending.follows:
            raise ConcurrentWriteError(
                f"another job wrote {self.location} meanwhile; run this one again"
            )
        self._files.write_text(self._receipt_path(pending.number), json.dumps(manifest))

    def free(self, version: int) -> bool:
        """Delete a superseded version if this run wrote it, and return whether it was deleted."""
        return self._files.remove_own_output(self.folder(version))

    def size(self, versions: Iterable[int]) -> int:
        """Return the total size of the given versions in bytes."""
        return sum(self._files.size(self.folder(version)) for version in versions)

    def _is_published(self, version: int) -> bool:
        return self._files.exists(self._receipt_path(version))

    def _receipt_path(self, version: int) -> str:
        return f"{self.folder(version)}/{_MANIFEST_FILE}"
