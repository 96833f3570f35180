"""Table storage with snapshot, upsert and append-only write semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import timedelta
from functools import partial, reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit
from pyspark.sql.types import StructType

from viewguard.operators.partitions import create_partitioned_writer
from viewguard.operators.upsert import upsert
from viewguard.storage.folders import Folder
from viewguard.storage.scratch import counted
from viewguard.storage.versions import VersionStore

# How long a superseded version stays readable. Must exceed the runtime of any job reading it.
RETENTION = timedelta(days=7)

# Streams read whole files, so the log's file size determines the task size in a micro-batch.
ROWS_PER_LOG_FILE = 200_000


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(inline(lit(None).cast(f"ARRAY<STRUCT<{schema}>>")))
        .limit(0)
    )


def column_names(schema: str) -> list[str]:
    """Return the column names of a DDL schema."""
    return StructType.fromDDL(schema).names


class SnapshotTable:
    """A Parquet table that stores a full snapshot for each of its numbered ``versions``.

    A new version may be computed from the current one. Superseded versions stay readable for at
    least ``retention``, or indefinitely if it is None.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        retention: timedelta | None = RETENTION,
    ) -> None:
        self.spark = spark
        self.versions = VersionStore(spark, path, retention)
        self.schema = schema
        self._struct = StructType.fromDDL(schema)
        self._partition_by = list(partition_by)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version (earlier than ``before``, if given); empty if there is none."""
        version = self.versions.latest(before)
        if version is None:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            self.versions.location(version)
        )

    def replace(
        self, df: DataFrame, version: int | None = None, metadata: dict | None = None
    ) -> bool:
        """Replace the table's contents with ``df``; return whether a new version was published.

        For idempotent writes, pass a sequence number (a day, a micro-batch ID) as ``version``.
        The write is skipped if the table is already at or past that version.
        """
        current_version = self.versions.latest()
        if version is None:
            version = 0 if current_version is None else current_version + 1
        elif current_version is not None and version <= current_version:
            return False

        def write_snapshot(path: str) -> dict | None:
            create_partitioned_writer(df.to(self._struct), *self._partition_by).parquet(
                path
            )
            return metadata

        self.versions.publish(version, write_snapshot)
        self.versions.retire([] if current_version is None else [current_version])
        return True


class KeyedTable:
    """A versioned, merge-on-read Parquet table with one row per key and incremental upserts.

    A version is a list of layers in which newer rows override older ones. Once a layer is no larger
    than all newer layers combined, the next write compacts it with them. This keeps both the layer
    count and the write amplification logarithmic in the table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        retention: timedelta | None = RETENTION,
    ) -> None:
        self.spark = spark
        self.versions = VersionStore(spark, path, retention)
        self.schema = schema
        self._struct = StructType.fromDDL(schema)
        self._overlay = partial(upsert, key=key)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version (earlier than ``before``, if given); empty if there is none."""
        version = self.versions.latest(before)
        return (
            create_empty_df(self.spark, self.schema)
            if version is None
            else self.read_at(version)
        )

    def read_at(self, version: int) -> DataFrame:
        """Read the table as of a retained version."""
        layers = self.versions.notes(version)["layers"]
        return reduce(self._overlay, (self._layer(layer_id) for layer_id, _ in layers))

    def upsert(
        self, changes: DataFrame, version: int | None = None, **metadata: object
    ) -> None:
        """Upsert ``changes`` (keys must be unique); no-op if the table has reached ``version``."""
        current_version = self.versions.latest()
        if (
            current_version is not None
            and version is not None
            and version <= current_version
        ):
            return
        layers = (
            []
            if current_version is None
            else self.versions.notes(current_version)["layers"]
        )
        sizes = [size for _, size in layers]
        compactable_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        compaction_start = next(compactable_indices, len(layers))
        ids_to_compact = [layer_id for layer_id, _ in layers[compaction_start:]]
        df = reduce(
            self._overlay, [*map(self._layer, ids_to_compact), changes.to(self._struct)]
        )
        self._stage(df, layers[:compaction_start], version, metadata)()
        self.versions.retire(ids_to_compact)

    def stage_replacement(self, df: DataFrame) -> Callable[[], None]:
        """Stage ``df`` as a full replacement and return a callback that publishes it."""
        return self._stage(df, [], None, {})

    def _stage(
        self, df: DataFrame, base_layers: list, version: int | None, metadata: dict
    ) -> Callable[[], None]:
        new_version = self.versions.following() if version is None else version

        def write_layer(path: str) -> dict:
            observed_df, observation = counted(df.to(self._struct))
            observed_df.write.parquet(path)
            return {
                **metadata,
                "layers": [*base_layers, (new_version, observation.get["rows"])],
            }

        return self.versions.stage(new_version, write_layer)

    def _layer(self, layer_id: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            self.versions.location(layer_id)
        )


class AppendLog:
    """An append-only table whose writes are idempotent per load ID.

    Each load is a subfolder of plain files, so any reader with recursive file lookup can read the
    log. Empty loads leave no files. Files are capped at ``rows_per_file`` rows, so a stream reads
    a large load in more micro-batches rather than larger ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        file_format: str = "parquet",
        rows_per_file: int = ROWS_PER_LOG_FILE,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self._struct = StructType.fromDDL(schema)
        self._format = file_format
        self._rows_per_file = rows_per_file

    def append(self, load_id: int | str, df: DataFrame) -> int:
        """Append ``df`` under ``load_id`` and return the number of rows this call added."""
        observed_df, observation = counted(df.to(self._struct))

        def write(path: str) -> bool:
            observed_df.write.save(
                path, self._format, maxRecordsPerFile=self._rows_per_file
            )
            return observation.get["rows"] > 0

        return (
            observation.get["rows"]
            if self.folder.publish(self._entry(load_id), write)
            else 0
        )

    def has(self, load_id: int | str) -> bool:
        """Return whether any rows are stored under ``load_id``."""
        return self.folder.exists(self._entry(load_id))

    def read(self, load_id: int | str | None = None) -> DataFrame:
        """Read the whole log, or a single load if ``load_id`` is given."""
        entry = "" if load_id is None else self._entry(load_id)
        if not self.folder.exists(entry):
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.format(self._format).load(self.folder.child(entry))

    def read_stream(self) -> DataFrame:
        """Stream existing and future loads, up to four files per core in each micro-batch."""
        self.folder.create()
        reader = self.spark.readStream.schema(self.schema).options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=4 * self.spark.sparkContext.defaultParallelism,
        )
        return reader.format(self._format).load(self.folder.path)

    @staticmethod
    def _entry(load_id: int | str) -> str:
        return (
            f"load-{load_id:012d}"
            if isinstance(load_id, int)
            else f"load-{quote(load_id, safe='')}"
        )


class BucketedLog:
    """An append-only Parquet table, partitioned for reading a few buckets at a time.

    Each row has an integer ``bucket``, such as its hour. An index maps buckets to the loads that
    contain them, so reads skip the rest of the table. Writes are idempotent per load ID.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._schema = schema
        self._loads = Folder(spark, f"{path}/loads")
        self._index = Folder(spark, f"{path}/index")

    def append(self, load_id: int, df: DataFrame) -> list[int]:
        """Append ``df`` under ``load_id`` and return the buckets in that load."""
        typed_df = df.to(StructType.fromDDL(f"{self._schema}, bucket BIGINT"))
        writer = create_partitioned_writer(
            typed_df.hint("rebalance", "bucket"), "bucket"
        )
        self._loads.publish(str(load_id), writer.parquet)
        partition_dirs = Folder(self._spark, self._loads.child(str(load_id))).names()
        buckets = [int(name.removeprefix("bucket=")) for name in partition_dirs]
        for entry in (f"{bucket}/{load_id}" for bucket in buckets):
            if not self._index.exists(entry):
                self._index.write_text(entry, "")
        return buckets

    def read(self, buckets: Iterable[int]) -> DataFrame:
        """Read the rows in the given buckets."""
        paths = [
            self._loads.child(f"{load_id}/bucket={bucket}")
            for bucket in set(buckets)
            for load_id in Folder(self._spark, self._index.child(str(bucket))).names()
        ]
        if not paths:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )
