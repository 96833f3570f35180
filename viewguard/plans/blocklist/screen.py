"""A Bloom filter of the blocklist that rules out most IPs without an exact lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from viewguard.functions.predicates import present
from viewguard.operators.bloom import (
    FILTER_SCHEMA,
    build_bloom_filter,
    probe_bloom_filter,
)
from viewguard.storage.tables import SnapshotTable


class BlocklistScreen:
    """A persisted Bloom filter of blocklisted IPs, using less than two bytes per entry."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = SnapshotTable(spark, path, FILTER_SCHEMA)

    def rebuild(self, blocklist: DataFrame) -> None:
        """Build a Bloom filter from ``blocklist`` and replace the stored one."""
        self.table.replace(build_bloom_filter(blocklist, "suspicious_ip"))

    def screen(self, views: DataFrame) -> DataFrame:
        """Return each IP's view count and a ``maybe_blocked`` flag with no false negatives."""
        if self.table.versions.latest() is None:
            raise FileNotFoundError(
                f"no summary has been stored at {self.table.versions.path}"
            )
        grouped_by_ip = views.filter(present("user_ip")).groupBy("user_ip")
        views_per_ip = grouped_by_ip.agg(count("*").alias("views"))
        return probe_bloom_filter(
            views_per_ip, "user_ip", self.table.read(), "maybe_blocked"
        )
