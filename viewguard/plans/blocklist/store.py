"""Blocklist storage with one entry per IP. A put is an upsert that replaces the whole entry."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from viewguard.functions.clock import is_on_utc_date, to_utc_date
from viewguard.functions.predicates import present
from viewguard.operators.upsert import get_latest_per_key
from viewguard.storage.scratch import new_scratch_path
from viewguard.storage.tables import RETENTION, KeyedTable, create_empty_df

# A callable that returns the entries stored at call time, such as ``Blocklist.read``.
BlocklistReader = Callable[[], DataFrame]

_VERSIONED_SCHEMA = "version_no INT, put_day DATE, suspicious_ip STRING, name STRING, is_current BOOLEAN"


class Blocklist:
    """A versioned blocklist table with atomic updates. Entries never expire.

    Each update creates a numbered version. Superseded versions are kept for ``retention``, or
    indefinitely if it is None.
    """

    SCHEMA = "suspicious_ip STRING, name STRING, last_put_id BIGINT"

    def __init__(
        self, spark: SparkSession, path: str, retention: timedelta | None = RETENTION
    ) -> None:
        self._table = KeyedTable(spark, path, self.SCHEMA, "suspicious_ip", retention)

    @classmethod
    def working_copy(cls, entries: DataFrame) -> Blocklist:
        """Create a blocklist in scratch storage, initialised with ``entries``."""
        blocklist = cls(
            entries.sparkSession, new_scratch_path(entries.sparkSession, "blocklist")
        )
        blocklist.put(entries)
        return blocklist

    def exists(self) -> bool:
        """Return whether any version, even an empty one, has been committed at the path."""
        return self._table.versions.latest() is not None

    def read(self, version: int | None = None) -> DataFrame:
        """Read the current entries (empty before the first put) or a retained ``version``."""
        return self._table.read() if version is None else self._table.read_at(version)

    def read_all_versions(self) -> DataFrame:
        """Read all retained versions, with ``version_no``, ``put_day`` and ``is_current`` columns."""
        put_days = self._put_days()
        snapshots = (
            self.read(version).select(
                lit(version),
                lit(day),
                "suspicious_ip",
                "name",
                lit(version == max(put_days)),
            )
            for version, day in put_days.items()
        )
        return reduce(
            DataFrame.union,
            snapshots,
            create_empty_df(self._table.spark, _VERSIONED_SCHEMA),
        )

    def put(self, entries: DataFrame) -> None:
        """Upsert ``entries``, which must be unique by ``suspicious_ip``. Null IPs are ignored."""
        self._table.upsert(entries.filter(present("suspicious_ip")))

    def apply_puts(self, puts: DataFrame) -> None:
        """Upsert the latest put for each IP, ordered by ``put_at`` and then ``put_id``."""
        self._table.upsert(_get_latest_puts(puts))

    def publish_days(self, initial_entries: DataFrame, puts: DataFrame) -> list[date]:
        """Publish one version per UTC day of ``puts`` and return the newly published days.

        If the blocklist does not exist, it is first initialised with ``initial_entries``. Days on
        or before the last published day are skipped, so pass only complete days.
        """
        if not self.exists():
            self.put(initial_entries)
        last_published = max(filter(None, self._put_days().values()), default=None)
        day_rows = (
            puts.filter(present("suspicious_ip"))
            .select(to_utc_date("put_at"))
            .distinct()
            .collect()
        )
        new_days = sorted(
            day for (day,) in day_rows if last_published is None or day > last_published
        )
        for day in new_days:
            daily_puts = puts.filter(is_on_utc_date("put_at", day))
            self._table.upsert(_get_latest_puts(daily_puts), put_day=day.isoformat())
        return new_days

    def stage_replacement(self, entries: DataFrame) -> Callable[[], None]:
        """Stage a full overwrite that takes effect only when the returned commit function is called."""
        return self._table.stage_replacement(entries.filter(present("suspicious_ip")))

    def _put_days(self) -> dict[int, date | None]:
        versions = self._table.versions
        iso_dates = {
            version: versions.notes(version).get("put_day")
            for version in versions.numbers()
        }
        return {
            version: day and date.fromisoformat(day)
            for version, day in iso_dates.items()
        }


def _get_latest_puts(puts: DataFrame) -> DataFrame:
    valid_puts = puts.filter(present("suspicious_ip"))
    latest_puts = get_latest_per_key(
        valid_puts, ["suspicious_ip"], ["put_at", "put_id"]
    )
    return latest_puts.select(
        "suspicious_ip", "name", col("put_id").alias("last_put_id")
    )
