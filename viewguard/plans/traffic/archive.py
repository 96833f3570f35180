"""Long-term view storage: raw file compaction and an hourly archive that supports purging."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)

from viewguard.functions.clock import HOUR, floor_to, to_utc_date
from viewguard.operators.partitions import (
    fits_broadcast,
    repartition_for_write,
    create_partitioned_writer,
)
from viewguard.plans.blocklist.filters import flag_blocklisted, exclude_blocklisted
from viewguard.schemas import ARRIVED_VIEW_SCHEMA, VIEW_SCHEMA, VIEW_FIELDS
from viewguard.sources.text_files import get_original_path
from viewguard.sources.views import read_view_files
from viewguard.storage.folders import Folder
from viewguard.storage.scratch import materialize, temporary_scratch
from viewguard.storage.tables import SnapshotTable, column_names, create_empty_df
from viewguard.storage.versions import VersionStore


class ViewCompactor:
    """Compacts small JSON Lines files into a typed ``table`` with a few files per event date.

    Lines that are not JSON objects are written to ``quarantine``. Each run overwrites both tables.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.table = SnapshotTable(
            spark, f"{path}/views", f"{VIEW_SCHEMA}, view_day DATE", ["view_day"]
        )
        self.quarantine = SnapshotTable(
            spark, f"{path}/quarantine", "file_path STRING, line STRING"
        )

    def compact(self, raw_dir: str) -> None:
        """Parse the raw files once, then write the quarantine and compacted tables."""
        views = read_view_files(self._spark, raw_dir)
        quarantine_cols = {
            name: when(~col("readable"), col(name)) for name in ("file_path", "line")
        }
        with temporary_scratch(self._spark):
            parsed = materialize(views.withColumns(quarantine_cols), "parsed-views")
            valid_views = parsed.filter("readable").select(
                *VIEW_FIELDS, to_utc_date("ts").alias("view_day")
            )
            malformed_lines = parsed.filter("NOT readable").select(
                get_original_path("file_path").alias("file_path"), "line"
            )
            self.quarantine.replace(malformed_lines)
            self.table.replace(repartition_for_write(valid_views, "view_day"))


class HourlyArchive:
    """Views partitioned by UTC arrival hour, with atomic overwrite of any set of partitions.

    Each version stores only the partitions it wrote, plus an index mapping every hour in the
    archive to its current version. Hours are identified by their start time in epoch seconds.
    """

    _SCHEMA = f"{ARRIVED_VIEW_SCHEMA}, hour BIGINT"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._versions = VersionStore(spark, path)

    def read(self, hours: Collection[int] | None = None) -> DataFrame:
        """Read the views for ``hours`` (all by default), including the ``hour`` column."""
        paths = [
            f"{self._versions.location(version)}/hour={hour}"
            for hour, version in self._index().items()
            if hours is None or hour in hours
        ]
        if not paths:
            return create_empty_df(self._spark, self._SCHEMA)
        return _with_hour(self._spark.read.schema(ARRIVED_VIEW_SCHEMA).parquet(*paths))

    def replace_hours(
        self,
        views: DataFrame,
        hours_to_clear: Collection[int] = (),
        regroup: bool = True,
    ) -> None:
        """Overwrite the partitions present in ``views`` and drop any others in ``hours_to_clear``.

        Disable ``regroup`` to avoid a shuffle if each input partition spans only a few hours.
        """
        previous_index = self._index()
        new_version = self._versions.following()

        def write_version(path: str) -> dict:
            df = _with_hour(views.select(column_names(ARRIVED_VIEW_SCHEMA)))
            create_partitioned_writer(
                repartition_for_write(df, "hour") if regroup else df, "hour"
            ).parquet(path)
            index = {
                hour: version
                for hour, version in previous_index.items()
                if hour not in hours_to_clear
            }
            index |= dict.fromkeys(self._hours_in(path), new_version)
            return {"hours": sorted(index.items())}

        self._versions.publish(new_version, write_version)
        for hour, version in previous_index.items() - self._index().items():
            self._versions.discard_own_part(version, f"hour={hour}")

    def superseded(self) -> list[str]:
        """List the superseded partition directories from earlier runs that are still on disk.

        They are no longer read but may contain purged views. Deleting them is left to their owner.
        """
        index = self._index()
        return [
            f"{self._versions.location(version)}/hour={hour}"
            for version in self._versions.numbers()
            for hour in self._hours_in(self._versions.location(version))
            if index.get(hour) != version
        ]

    def _index(self) -> dict[int, int]:
        """Map each non-empty hour to the version that stores its partition."""
        latest_version = self._versions.latest()
        return (
            {}
            if latest_version is None
            else dict(self._versions.notes(latest_version)["hours"])
        )

    def _hours_in(self, path: str) -> list[int]:
        return [
            int(name.removeprefix("hour="))
            for name in Folder(self._spark, path).names()
        ]


def purge_blocklisted(archive: HourlyArchive, blocklist: DataFrame) -> DataFrame:
    """Delete archived views from blocklisted IPs and return purge statistics per hour.

    A two-column scan finds the affected partitions, and only those are rewritten. The commit is
    atomic, so an interrupted purge leaves no partial changes and is safe to retry.
    """
    hourly_counts = materialize(
        flag_blocklisted(archive.read().select("hour", "user_ip"), blocklist)
        .groupBy("hour")
        .agg(
            count("*").alias("views_before"), count_if("listed").alias("views_removed")
        ),
        "purge-census",
    )
    affected_hours = {
        hour
        for (hour,) in hourly_counts.filter("views_removed > 0")
        .select("hour")
        .collect()
    }
    if affected_hours:
        retained_views = exclude_blocklisted(archive.read(affected_hours), blocklist)
        archive.replace_hours(
            retained_views, affected_hours, regroup=not fits_broadcast(blocklist)
        )
    return hourly_counts.join(
        archive.read().groupBy("hour").count(), "hour", "left"
    ).select(
        timestamp_seconds("hour").alias("hour_start"),
        "views_before",
        "views_removed",
        coalesce("count", lit(0)).alias("views_after"),
        (col("views_removed") > 0).alias("rewritten"),
    )


def _with_hour(views: DataFrame) -> DataFrame:
    return views.withColumn("hour", floor_to(unix_seconds("arrived_at"), HOUR))
