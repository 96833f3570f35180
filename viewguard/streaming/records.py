"""Deduplicate at-least-once deliveries so that each record is emitted exactly once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    lit,
    min_by,
    pmod,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from viewguard.sources.envelopes import explode_view_records
from viewguard.streaming.filtering import REJECTED_RECORD_SCHEMA
from viewguard.streaming.job import StreamJob

DEDUPE_SALT_BUCKETS = 4096

ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def dedupe_records(records: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``key_columns``, keeping the first record; requires update output mode.

    Records without a sequence number cannot be identified, so they all pass through. Unlike
    ``dropDuplicates``, this aggregation combines duplicates before the shuffle and keeps the
    earliest by ``batch_id`` and ``record_no``. Its state never expires, because a record may be
    redelivered at any time; use ``ROCKSDB_STATE_SETTINGS``.
    """
    position = struct("batch_id", "record_no")
    value_struct = struct(
        *(name for name in records.columns if name not in key_columns)
    )
    return (
        # In a streaming query this is the micro-batch timestamp, which is stable across retries.
        records.withColumn("_seen", current_timestamp())
        .groupBy(
            *key_columns,
            when(col("sequence_number").isNull(), position).alias("_alone"),
        )
        .agg(
            min_by(value_struct, position).alias("_first"),
            (F.min("_seen") == F.max("_seen")).alias("_new"),
        )
        .filter("_new")
        .select(*key_columns, "_first.*")
    )


class RecordDeduplicator(StreamJob):
    """Deduplicates view envelope records and appends them to ``records`` without decoding them.

    Duplicates share the same sequence number, partition key and data. Records without a sequence
    number go to ``quarantine``. The state store holds sequence numbers and digests, never payloads.
    """

    uses_state_store = True
    query_settings = ROCKSDB_STATE_SETTINGS

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.records = self._output(
            "records", "sequence_number STRING, partition_key STRING, data STRING"
        )
        self.quarantine = self._output("quarantine", REJECTED_RECORD_SCHEMA)

    def plan(self, stream: DataFrame) -> DataFrame:
        digest = unhex(sha2(to_json(array("partition_key", "data")), 256))
        position = struct("batch_id", "record_no")
        records = (
            explode_view_records(stream)
            .drop("arrived_at")
            .withColumns(
                {
                    "digest": digest,
                    "alone": when(col("sequence_number").isNull(), position),
                    "lane": pmod(F.hash(position), lit(DEDUPE_SALT_BUCKETS)),
                }
            )
        )
        key_columns = ["sequence_number", "digest", "alone"]
        # Deduplicate within each salt bucket first, so that a hot key is spread across tasks.
        return records.dropDuplicates([*key_columns, "lane"]).dropDuplicates(
            key_columns
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        missing_sequence = col("sequence_number").isNull()
        rejected = batch.filter(missing_sequence).withColumn(
            "status", lit("no_sequence_number")
        )
        self._append(
            batch_id,
            {self.records: batch.filter(~missing_sequence), self.quarantine: rejected},
        )
