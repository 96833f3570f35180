"""Versioned storage that does not rely on atomic renames, so it works on any object store."""

from __future__ import annotations

import json
import time
import uuid
from collections import deque
from collections.abc import Callable, Iterable
from datetime import timedelta

from pyspark.sql import SparkSession

from viewguard.storage.folders import Folder

# Writes a version's files under the given path and optionally returns metadata to store with them.
Writer = Callable[[str], dict | None]

_METADATA_FILE = "_notes.json"


class VersionStore:
    """A store of numbered versions that supports a single writer and concurrent readers.

    Each write attempt gets a new folder under ``data``. An empty commit marker of the same name is
    created last under ``published``, and readers list only the markers. Incomplete writes are
    therefore invisible and do not block later attempts, and published versions are immutable.

    A retired version stays readable for ``retention``, or indefinitely if that is None. It is then
    deleted if this instance wrote it; those from earlier runs are left to storage lifecycle rules.
    """

    def __init__(
        self, spark: SparkSession, path: str, retention: timedelta | None = None
    ) -> None:
        self.path = path
        self._data = Folder(spark, f"{path}/data")
        self._markers = Folder(spark, f"{path}/published")
        self._retention = retention
        self._retired: deque[tuple[float, str]] = deque()
        self._names: dict[int, str] = {}

    def numbers(self) -> list[int]:
        """Return the published version numbers in ascending order."""
        self._names = {
            int(name[1:].partition("-")[0]): name for name in self._markers.names()
        }
        return sorted(self._names)

    def latest(self, before: int | None = None) -> int | None:
        """Return the latest published version (earlier than ``before``, if given), or None."""
        return max(
            (v for v in self.numbers() if before is None or v < before), default=None
        )

    def following(self) -> int:
        """Return the next version number, or 0 if none has been published."""
        return max(self.numbers(), default=-1) + 1

    def location(self, version: int) -> str:
        """Return the path of a published version's data folder."""
        return self._data.child(self._name(version))

    def notes(self, version: int) -> dict:
        """Return the metadata stored with a published version, or an empty dict."""
        name = f"{self._name(version)}/{_METADATA_FILE}"
        return json.loads(self._data.read_text(name)) if self._data.exists(name) else {}

    def stage(self, version: int, write_fn: Writer) -> Callable[[], None]:
        """Write an uncommitted version and return a callback that publishes it."""
        name = f"v{version:012d}-{uuid.uuid4().hex}"
        if metadata := write_fn(self._data.claim(name)):
            self._data.write_text(f"{name}/{_METADATA_FILE}", json.dumps(metadata))
        return lambda: self._commit(version, name)

    def publish(self, version: int, write_fn: Writer) -> None:
        """Write and commit a version, making it visible to readers."""
        self.stage(version, write_fn)()

    def retire(self, versions: Iterable[int]) -> None:
        """Mark ``versions`` as superseded and delete retired versions past their retention."""
        if self._retention is None:
            return
        now = time.monotonic()
        self._retired.extend((now, self._name(version)) for version in versions)
        while (
            self._retired
            and now - self._retired[0][0] >= self._retention.total_seconds()
        ):
            _, name = self._retired.popleft()
            self._markers.discard_own(name)
            self._data.discard_own(name)

    def discard_own_part(self, version: int, subpath: str) -> None:
        """Immediately delete a subfolder of a version, if this instance wrote that version."""
        self._data.discard_own(self._name(version), subpath)

    def _commit(self, version: int, name: str) -> None:
        if version < self.following():
            raise FileExistsError(
                f"another writer has reached version {version}: {self.path}"
            )
        self._markers.claim(name)
        self._markers.write_text(name, "")
        self._names[version] = name

    def _name(self, version: int) -> str:
        if version not in self._names and version not in self.numbers():
            raise FileNotFoundError(f"version {version} is not in {self.path}")
        return self._names[version]
