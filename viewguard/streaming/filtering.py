"""Streaming jobs that filter out views from blocklisted IP addresses."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, replace, unix_micros, when

from viewguard.functions.clock import MIN_TICK
from viewguard.functions.predicates import present
from viewguard.operators.joins import HotKeys, lookup_join
from viewguard.plans.blocklist.filters import exclude_blocklisted
from viewguard.plans.blocklist.store import Blocklist, BlocklistReader
from viewguard.plans.detection.detector import detect_and_block
from viewguard.plans.detection.rate_rule import MAX_RATE
from viewguard.plans.traffic.publishing import RECORD_SCHEMA
from viewguard.plans.traffic.reports import build_device_report
from viewguard.schemas import ARRIVED_VIEW_SCHEMA
from viewguard.sources.envelopes import decode_view_records
from viewguard.sources.views import parse_views
from viewguard.storage.scratch import cached
from viewguard.streaming.job import StreamJob

log = logging.getLogger(__name__)

REJECTED_RECORD_SCHEMA = "batch_id BIGINT, record_no INT, status STRING, data STRING"


class EnvelopeFilter(StreamJob):
    """Decodes view envelopes and forwards views from non-blocklisted IPs as JSON lines.

    Payloads are written to ``lines`` with only line breaks removed, which preserves unknown fields.
    ``forwarded`` maps each line to its source record. Records that are malformed or have no IP go
    to ``quarantine``. The blocklist is reloaded for every micro-batch.
    """

    def __init__(
        self, spark: SparkSession, path: str, blocklist: BlocklistReader
    ) -> None:
        super().__init__(spark, path)
        self._blocklist = blocklist
        self.lines = self._output("lines", "line STRING", "text")
        self.forwarded = self._output(
            "forwarded", "batch_id BIGINT, record_no INT, user_ip STRING, line STRING"
        )
        self.quarantine = self._output("quarantine", REJECTED_RECORD_SCHEMA)

    def process(self, df: DataFrame, batch_id: int) -> None:
        is_valid = col("status") == "ok"
        decoded = decode_view_records(df).select(
            "batch_id",
            "record_no",
            "status",
            "user_ip",
            when(is_valid, _strip_line_breaks("payload")).alias("line"),
            when(~is_valid, col("data")).alias("data"),
        )
        with cached(decoded) as records:
            allowed = exclude_blocklisted(records.filter(is_valid), self._blocklist())
            written, rejected = self._append(
                batch_id,
                {self.forwarded: allowed, self.quarantine: records.filter(~is_valid)},
            )
        # Copy the stored rows so both outputs match even if the blocklist changes before a retry.
        self.lines.append(batch_id, self.forwarded.read(batch_id))
        log.info(
            "batch %d: forwarded %d records and rejected %d",
            batch_id,
            written,
            rejected,
        )


class RecordFilter(StreamJob):
    """Like :class:`EnvelopeFilter`, for the feed of keyed records that ``publish_views`` writes.

    Filters on the IP in the payload, not on the partition key.
    """

    def __init__(
        self, spark: SparkSession, path: str, blocklist: BlocklistReader
    ) -> None:
        super().__init__(spark, path)
        self._blocklist = blocklist
        self.lines = self._output("lines", "line STRING", "text")
        self.quarantine = self._output("quarantine", RECORD_SCHEMA)

    def process(self, df: DataFrame, batch_id: int) -> None:
        parsed = parse_views(df, "data").select(*df.columns, "user_ip")
        with cached(parsed, eager=False) as records:
            # Parse the records and quarantine the invalid ones in a single pass.
            self._append(
                batch_id, {self.quarantine: records.filter(~present("user_ip"))}
            )
            allowed = exclude_blocklisted(
                records.filter(present("user_ip")), self._blocklist()
            )
            self._append(
                batch_id,
                {self.lines: allowed.select(_strip_line_breaks("data").alias("line"))},
            )


def run_abuse_pipeline(
    raw_root: str,
    raw_path: str,
    envelopes: DataFrame,
    blocklist: Blocklist,
    path: str,
    max_rate: float = MAX_RATE,
) -> DataFrame:
    """Detect abuse in raw files, update the blocklist, filter the stream and report on the output.

    Every stage is idempotent, so an interrupted pipeline can simply be rerun.
    """
    spark = envelopes.sparkSession
    detect_and_block(spark, raw_root, raw_path, blocklist, max_rate)
    job = EnvelopeFilter(spark, path, blocklist.read)
    job.catch_up(envelopes)
    job.lines.folder.create()
    return build_device_report(spark, job.lines.folder.path)


class LiveBlocklistFilter(StreamJob):
    """Forwards the views whose IP was not yet blocked when they arrived.

    An IP in ``blocklist`` is always blocked; any other IP is blocked from its earliest ``put_at``
    in ``puts``. Both are reloaded for every micro-batch. Each view is checked as of its arrival
    time, so the result does not depend on processing time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        blocklist: BlocklistReader,
        puts: Callable[[], DataFrame],
    ) -> None:
        super().__init__(spark, path)
        self._blocklist = blocklist
        self._puts = puts
        self.forwarded = self._output("forwarded", ARRIVED_VIEW_SCHEMA)
        self.quarantine = self._output("quarantine", ARRIVED_VIEW_SCHEMA)

    def process(self, df: DataFrame, batch_id: int) -> None:
        blocked_ips = (
            self._puts()
            .select("suspicious_ip", unix_micros("put_at").alias("tick"))
            .union(self._blocklist().select("suspicious_ip", lit(MIN_TICK)))
            .toDF("user_ip", "tick")
            .join(df.select("user_ip").distinct(), "user_ip", "left_semi")
            .groupBy("user_ip")
            .agg(F.min("tick").alias("blocked_from"))
        )
        allowed = filter_views_before_block(df.filter(present("user_ip")), blocked_ips)
        rejected = df.filter(~present("user_ip"))
        self._append(batch_id, {self.forwarded: allowed, self.quarantine: rejected})


def filter_views_before_block(
    views: DataFrame, blocked_ips: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Drop views that arrived at or after their IP's ``blocked_from`` (epoch microseconds).

    Pass ``hot_keys``, if known, to avoid an extra scan of ``views`` to detect skewed IPs.
    """
    blocked_from = col("blocked_from")
    return (
        lookup_join(views, blocked_ips, hot_keys or "user_ip", "left", measure=True)
        .filter(blocked_from.isNull() | (unix_micros("arrived_at") < blocked_from))
        .select(views.columns)
    )


def _strip_line_breaks(col_name: str) -> Column:
    return replace(replace(col_name, lit("\r")), lit("\n"))
