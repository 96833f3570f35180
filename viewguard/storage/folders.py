"""Directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

# Spark's readers skip names that start with an underscore.
_STAGING_DIR = "_staging"
_MOVING = "_moving"


class Folder:
    """A folder that supports a single writer and concurrent readers.

    Entries are never overwritten, and an instance can delete only the entries it wrote.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._own: set[str] = set()

    def child(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        """Return whether an entry (by default, the folder itself) exists. I/O errors propagate."""
        return self._fs.exists(self._locate(name))

    def create(self) -> None:
        """Create the folder if it is missing."""
        self._fs.mkdirs(self._locate(""))

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries; empty if the folder is missing."""
        if not self.exists():
            return []
        # Fetch the listing from the JVM as one string to avoid several Py4J calls per entry.
        jvm = self.spark._jvm
        statuses = self._fs.listStatus(self._locate(""))
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        listing = jvm.scala.runtime.ScalaRunTime.genericWrapArray(paths).mkString("\0")
        basenames = (path.rpartition("/")[2] for path in listing.split("\0"))
        return sorted(
            name for name in basenames if name and not name.startswith(("_", "."))
        )

    def claim(self, name: str) -> str:
        """Take ownership of a new entry, allowing later deletion, and return the path to write."""
        if self.exists(name):
            raise FileExistsError(f"another writer has created {self.child(name)}")
        self._own.add(name)
        return self.child(name)

    def publish(self, name: str, write_fn: Callable[[str], bool | None]) -> bool:
        """Call ``write_fn`` with a staging path and commit its output as the entry ``name``.

        Nothing is added if the entry already exists, which makes retries idempotent, or if
        ``write_fn`` returns False. Return whether this call wrote the entry.

        The commit renames the hidden staging path. Object stores rename a folder file by file, so
        a marker tracks the move in progress, and a retry that finds one moves the remaining files.
        """
        marker_dir = f"{_MOVING}/{name}"
        if self.exists(marker_dir):
            for attempt_id in Folder(self.spark, self.child(marker_dir)).names():
                self._move_rest(f"{_STAGING_DIR}/{attempt_id}", name)
        if self.exists(name):
            return False
        attempt_id = uuid.uuid4().hex
        staging_name = f"{_STAGING_DIR}/{attempt_id}"
        with ExitStack() as rollback:
            rollback.callback(self.discard_own, staging_name)
            if write_fn(self.claim(staging_name)) is False:
                return False
            rollback.pop_all()
        if not self.exists(marker_dir):
            self.claim(marker_dir)
        self.write_text(f"{marker_dir}/{attempt_id}", "")
        self.take_in(self.child(staging_name), name)
        self.discard_own(marker_dir)
        self._own.remove(staging_name)
        self._own.add(name)
        return True

    @contextmanager
    def temporary(self, subfolder: str) -> Iterator[str]:
        """Yield a unique temporary path under ``subfolder`` and delete it on exit."""
        name = f"{subfolder}/{uuid.uuid4().hex}"
        try:
            yield self.child(name)
        finally:
            self._fs.delete(self._locate(name), True)

    def take_in(self, source: str, name: str) -> None:
        """Move a fully written file or folder on the same file system here with a single rename."""
        if self.exists(name):
            raise FileExistsError(f"another writer has created {self.child(name)}")
        if not self._fs.rename(self._hadoop_path(source), self._locate(name)):
            raise OSError(f"cannot rename {source} to {self.child(name)}")

    def discard_own(self, name: str, subpath: str = "") -> None:
        """Delete an entry, or a ``subpath`` within it, only if this instance wrote the entry."""
        if name in self._own:
            self._fs.delete(self._locate(f"{name}/{subpath}"), True)
            if not subpath:
                self._own.remove(name)

    def write_text(self, name: str, text: str) -> None:
        """Write a small new text file."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small new binary file."""
        stream = self._fs.create(self._locate(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _move_rest(self, source: str, target: str) -> None:
        if not self.exists(source):
            return
        if not self.exists(target):
            self.take_in(self.child(source), target)
        elif self._fs.getFileStatus(self._locate(source)).isDirectory():
            for name in Folder(self.spark, self.child(source)).names():
                self._move_rest(f"{source}/{name}", f"{target}/{name}")

    def _locate(self, name: str):
        return self._hadoop_path(self.child(name))
