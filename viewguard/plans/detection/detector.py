"""Stateful detection jobs: batch detection on raw files and incremental daily detection."""

from __future__ import annotations

import logging
import posixpath
from dataclasses import dataclass
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, timestamp_seconds, when

from viewguard.functions.clock import is_on_utc_date, to_utc_date
from viewguard.plans.blocklist.store import Blocklist
from viewguard.plans.detection.rate_rule import (
    MAX_RATE,
    activity_aggregates,
    activity_merge_aggregates,
    too_fast,
)
from viewguard.sources.views import read_view_files
from viewguard.storage.scratch import (
    materialize,
    materialize_with_count,
    temporary_scratch,
)
from viewguard.storage.tables import SnapshotTable

log = logging.getLogger(__name__)

_VERSIONS_PER_DAY = 100_000


@dataclass(frozen=True)
class DetectionRun:
    """Metrics for one detection run. ``views_read`` includes malformed lines but not blank lines."""

    views_read: int
    addresses_flagged: int


def detect_and_block(
    spark: SparkSession,
    root: str,
    path: str,
    blocklist: Blocklist,
    max_rate: float = MAX_RATE,
) -> DetectionRun:
    """Blocklist the IPs that violate the rate rule in the files under ``root/path``.

    The files are scanned once. A put replaces the whole entry, so any existing name is cleared.
    """
    views = read_view_files(spark, posixpath.join(root, path.lstrip("/")))
    observation = Observation()
    flagged_ips, flagged_count = materialize_with_count(
        views.groupBy("user_ip")
        .agg(*activity_aggregates())
        .observe(observation, coalesce(F.sum("views"), lit(0)).alias("views"))
        .filter(col("user_ip").isNotNull() & too_fast(max_rate))
        .select(col("user_ip").alias("suspicious_ip")),
        "flagged-addresses",
    )
    if flagged_count or not blocklist.exists():
        blocklist.put(flagged_ips)
    run = DetectionRun(observation.get["views"], flagged_count)
    log.info(
        "read %d views and flagged %d addresses", run.views_read, run.addresses_flagged
    )
    return run


class DailyDetector:
    """Apply the rate rule to all history by merging each UTC arrival day into stored totals.

    Each day is merged atomically. The last loaded day may be incomplete: if its view count has
    increased since it was loaded, it is merged again into the previous day's totals. The input must
    therefore contain all views for every day it covers.
    """

    SCHEMA = """
        user_ip STRING, views BIGINT, number_of_events BIGINT,
        first_second BIGINT, last_second BIGINT, blocked_on DATE
    """

    def __init__(
        self, spark: SparkSession, path: str, max_rate: float = MAX_RATE
    ) -> None:
        self._spark = spark
        self._totals = SnapshotTable(spark, path, self.SCHEMA, retention=None)
        self._max_rate = max_rate

    def last_day(self) -> date | None:
        """Return the last loaded day, or None if nothing has been loaded."""
        version = self._totals.versions.latest()
        return (
            None if version is None else date.fromordinal(version // _VERSIONS_PER_DAY)
        )

    def load_day(self, views: DataFrame, day: date) -> bool:
        """Merge the views that arrived on ``day``.

        Returns False if there are no new views or a later day has already been loaded.
        """
        return bool(self.catch_up(views.filter(is_on_utc_date("arrived_at", day))))

    def catch_up(self, views: DataFrame) -> list[date]:
        """Load the days that are new or have additional views, in date order, and return them.

        The views are scanned once, regardless of how many days they cover.
        """
        last_day = self.last_day()
        versions = self._totals.versions
        loaded_counts = {}
        if last_day is not None:
            views = views.filter(
                col("arrived_at") >= datetime.combine(last_day, time.min, UTC)
            )
            loaded_counts[last_day] = versions.notes(versions.latest())["views"]
        daily_totals = views.groupBy(
            to_utc_date("arrived_at").alias("day"), "user_ip"
        ).agg(*activity_aggregates())
        with temporary_scratch(self._spark):
            # Sort by day so that each merge can skip the row groups of other days.
            daily_totals = materialize(
                daily_totals.dropna(subset="day").sortWithinPartitions("day"), "daily"
            )
            view_counts = dict(daily_totals.groupBy("day").sum("views").collect())
            days_to_load = sorted(
                day
                for day, count in view_counts.items()
                if count > loaded_counts.get(day, 0)
            )
            for day in days_to_load:
                self._merge(
                    daily_totals.filter(col("day") == day).drop("day"),
                    day,
                    view_counts[day],
                )
                log.info("merged the %d views of %s", view_counts[day], day)
        return days_to_load

    def verdicts(self) -> DataFrame:
        """Return each IP's totals, current rate rule result and date of first violation."""
        return self._totals.read().select(
            "user_ip",
            "number_of_events",
            timestamp_seconds("first_second").alias("first_ts"),
            timestamp_seconds("last_second").alias("last_ts"),
            too_fast(self._max_rate).alias("suspicious_now"),
            "blocked_on",
        )

    def _merge(self, daily_totals: DataFrame, day: date, view_count: int) -> None:
        first_version = day.toordinal() * _VERSIONS_PER_DAY
        violation_date = when(too_fast(self._max_rate), lit(day))
        merged = (
            self._totals.read(before=first_version)
            .unionByName(
                daily_totals.dropna(subset="user_ip"), allowMissingColumns=True
            )
            .groupBy("user_ip")
            .agg(*activity_merge_aggregates(), F.min("blocked_on").alias("blocked_on"))
            .withColumn("blocked_on", coalesce("blocked_on", violation_date))
        )
        version = max(first_version, self._totals.versions.following())
        self._totals.replace(merged, version, {"views": view_count})
