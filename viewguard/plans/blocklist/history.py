"""Blocklist history as a type 2 slowly changing dimension (SCD), for auditing past states."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_micros, unix_micros, when

from viewguard.functions.clock import MIN_TICK
from viewguard.functions.predicates import present
from viewguard.operators.timelines import BLOCK_SIZE_MICROS, with_running_aggregates
from viewguard.operators.upsert import get_latest_per_key
from viewguard.storage.scratch import materialize, temporary_scratch
from viewguard.storage.tables import SnapshotTable

HISTORY_SCHEMA = "suspicious_ip STRING, version_no INT, name STRING, valid_from TIMESTAMP, valid_to TIMESTAMP"


def build_entry_versions(blocklist: DataFrame, puts: DataFrame) -> DataFrame:
    """Return one row per entry version, valid from the put that created it until the next version.

    Each entry in ``blocklist`` is the first version for its IP and has a null ``valid_from``. A put
    creates a version if the IP is new or the name changes. Timestamp ties are resolved by keeping
    the highest ``put_id``.
    """
    keys = ["suspicious_ip"]
    deduplicated_puts = get_latest_per_key(
        puts.filter(present(*keys)), [*keys, "put_at"], ["put_id"]
    ).select(*keys, unix_micros("put_at").alias("tick"), "name")
    timeline = deduplicated_puts.union(blocklist.select(*keys, lit(MIN_TICK), "name"))

    previous_agg = {"previous": (F.max, struct("tick", "name"))}
    changes = (
        with_running_aggregates(
            timeline, keys, previous_agg, BLOCK_SIZE_MICROS, include_current=False
        )
        .filter(
            col("previous").isNull() | ~col("name").eqNullSafe(col("previous.name"))
        )
        .drop("previous")
    )
    changes = materialize(changes, "blocklist-changes")
    numbered = with_running_aggregates(
        changes, keys, {"version_no": (F.sum, lit(1))}, BLOCK_SIZE_MICROS
    )
    versions = numbered.select(
        *keys,
        col("version_no").cast("int"),
        "name",
        when(col("tick") > MIN_TICK, timestamp_micros("tick")).alias("valid_from"),
    )
    end_times = versions.select(
        *keys,
        (col("version_no") - 1).alias("version_no"),
        col("valid_from").alias("valid_to"),
    )
    return versions.join(end_times, [*keys, "version_no"], "left")


def write_history(blocklist: DataFrame, puts: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with :func:`build_entry_versions` output and read it back."""
    table = SnapshotTable(blocklist.sparkSession, path, HISTORY_SCHEMA)
    with temporary_scratch(blocklist.sparkSession):
        table.replace(build_entry_versions(blocklist, puts))
    return table.read()
