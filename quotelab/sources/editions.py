"""Versioned job outputs, replaced without deleting any data.

Each run writes a new ``edition-<number>`` directory under the output path and commits it with a marker file as
its last step. The committed version with the highest number is the current output. A failed run therefore leaves
the previous version in place, concurrent readers are unaffected, and a mistyped path cannot destroy data.

A pointer file records the latest version so that it can be found in constant time. This is only an optimization:
if the pointer is missing or does not refer to a committed version, the directories are listed instead.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import SparkSession

from quotelab.sources.filesystem import Folder

COMMIT_MARKER_FILE = "_COMPLETE"
LATEST_POINTER_FILE = "_NEWEST"


class VersionedOutput:
    """The versions of a job's output under one path. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path.rstrip("/")

    def folder(self, version: int) -> str:
        """Return the directory of a version."""
        return f"{self._path}/edition-{version:06d}"

    def numbers(self) -> list[int]:
        """Return all version numbers, committed or not, newest first."""
        matches = (
            re.fullmatch(r"edition-(\d+)", name)
            for name in Folder(self._spark, self._path).names()
        )
        return sorted((int(match[1]) for match in matches if match), reverse=True)

    def next_number(self) -> int:
        """Return the first unused version number after the current one."""
        candidates = count((self.current_number() or 0) + 1)
        return next(
            version
            for version in candidates
            if not Folder(self._spark, self.folder(version)).exists()
        )

    def current_number(self) -> int | None:
        """Return the latest committed version number, or None if there is none."""
        pointer = re.fullmatch(
            rb"(\d+)\n",
            Folder(self._spark, self._path).read_opening(LATEST_POINTER_FILE, 32)
            or b"",
        )
        if pointer and self._is_complete(int(pointer[1])):
            return int(pointer[1])
        return next(filter(self._is_complete, self.numbers()), None)

    def current(self) -> str | None:
        """Return the directory of the latest committed version, or None if there is none."""
        version = self.current_number()
        return None if version is None else self.folder(version)

    def note(self, version: int) -> str:
        """Return the note stored in a version's commit marker."""
        return Folder(self._spark, self.folder(version)).read_text(COMMIT_MARKER_FILE)

    def publish(self, version: int, note: str = "") -> None:
        """Commit a version. The pointer is updated first so that it never lags behind a committed version."""
        Folder(self._spark, self._path).write_text(LATEST_POINTER_FILE, f"{version}\n")
        Folder(self._spark, self.folder(version)).publish_text(COMMIT_MARKER_FILE, note)

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a new version directory to write to, and commit it if the block exits without an error."""
        version = self.next_number()
        yield self.folder(version)
        self.publish(version)

    def _is_complete(self, version: int) -> bool:
        return Folder(self._spark, self.folder(version)).has(COMMIT_MARKER_FILE)
