"""Reports updated incrementally from a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from viewguard.functions.clock import to_utc_date
from viewguard.functions.predicates import present
from viewguard.plans.blocklist.filters import exclude_blocklisted
from viewguard.plans.blocklist.store import BlocklistReader
from viewguard.storage.tables import SnapshotTable
from viewguard.streaming.job import StreamJob


class DeviceTotalsReporter(StreamJob):
    """Maintains view counts per event date and device type in ``report``, excluding blocklisted IPs.

    Late views are never dropped; they update the total for their event date. The report is
    versioned by the last merged micro-batch ID, so reprocessing a micro-batch is idempotent.
    """

    def __init__(
        self, spark: SparkSession, path: str, blocklist: BlocklistReader
    ) -> None:
        super().__init__(spark, path)
        self._blocklist = blocklist
        self.report = SnapshotTable(
            spark,
            f"{path}/report",
            "view_day DATE, device_type STRING, views BIGINT, last_arrived_at TIMESTAMP",
        )

    def plan(self, stream: DataFrame) -> DataFrame:
        return stream.filter(present("user_ip")).select(
            "user_ip",
            to_utc_date("ts").alias("view_day"),
            "device_type",
            lit(1).alias("views"),
            col("arrived_at").alias("last_arrived_at"),
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        merged = (
            exclude_blocklisted(batch, self._blocklist())
            .drop("user_ip")
            .unionByName(self.report.read())
            .groupBy("view_day", "device_type")
            .agg(
                F.sum("views").alias("views"),
                F.max("last_arrived_at").alias("last_arrived_at"),
            )
        )
        self.report.replace(merged, version=batch_id)
