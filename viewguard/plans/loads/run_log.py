"""The run log: an append-only table with three non-nullable columns, created on demand."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    length,
    lit,
    pmod,
    sha2,
    struct,
    substring,
    to_json,
    xxhash64,
)

from viewguard.concurrency import run_concurrently
from viewguard.schemas import RUN_ENTRY_SCHEMA
from viewguard.sources.database import Database
from viewguard.storage.folders import Folder
from viewguard.storage.tables import AppendLog

log = logging.getLogger(__name__)

# Range and length limits for entry IDs.
CUSTOM_ID_RANGE = 123_456_789
STAMPED_USER_ID_LENGTH = 10
MAX_USER_ID_LENGTH = 50

RUN_LOG_SCHEMA = (
    "custom_id BIGINT NOT NULL, logged_at TIMESTAMP_NTZ NOT NULL, "
    f"user_id VARCHAR({MAX_USER_ID_LENGTH}) NOT NULL"
)


def is_valid_entry() -> Column:
    """Return a predicate for rows that satisfy the schema constraints. It is never null."""
    return (
        col("custom_id").isNotNull()
        & col("logged_at").isNotNull()
        & col("user_id").isNotNull()
        & (length("user_id") <= MAX_USER_ID_LENGTH)
    )


def with_ids_and_timestamp(
    requests: DataFrame,
    load_time: datetime,
    key: Sequence[str] = ("file_path", "line_no"),
) -> DataFrame:
    """Generate entry IDs for each request and set ``logged_at`` to the local ``load_time``.

    The IDs are deterministic hashes of the request key, so a retried task produces the same values.
    """
    digest = sha2(to_json(struct(*key)), 256)
    return requests.select(
        *key,
        pmod(xxhash64(*key), lit(CUSTOM_ID_RANGE)).alias("custom_id"),
        lit(load_time.isoformat()).cast("timestamp_ntz").alias("logged_at"),
        substring(digest, 1, STAMPED_USER_ID_LENGTH).alias("user_id"),
    )


@dataclass(frozen=True)
class LoadReport:
    """Stored row counts for one load and for the whole table."""

    load_rows: int
    table_rows: int


class RunLog:
    """A run log stored at a path. Rows that violate its schema are quarantined in ``refused``."""

    _DEFINITION_FILE = "definition/columns.ddl"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._entries = AppendLog(spark, f"{path}/entries", RUN_ENTRY_SCHEMA)
        self.refused = AppendLog(
            spark, f"{path}/refused", f"{RUN_ENTRY_SCHEMA}, file_path STRING"
        )

    def exists(self) -> bool:
        """Return whether the table exists. Raise ``ValueError`` on a schema mismatch."""
        if not self._folder.exists(self._DEFINITION_FILE):
            return False
        stored_schema = self._folder.read_text(self._DEFINITION_FILE)
        if stored_schema != RUN_LOG_SCHEMA:
            raise ValueError(
                f"{self._folder.path} is not a run log; its columns are {stored_schema}"
            )
        return True

    def create_if_missing(self) -> bool:
        """Create an empty table if none exists, and return whether it was created."""
        dir_name, file_name = self._DEFINITION_FILE.split("/")
        return not self.exists() and self._folder.publish(
            dir_name,
            lambda path: Folder(self._spark, path).write_text(
                file_name, RUN_LOG_SCHEMA
            ),
        )

    def load(self, name: str, entries: DataFrame) -> LoadReport:
        """Create the table if needed, append valid entries and count rows. Idempotent per name."""
        self.create_if_missing()
        if "file_path" not in entries.columns:
            entries = entries.withColumn("file_path", lit(None).cast("string"))
        rows_added, _ = run_concurrently(
            self._spark,
            partial(self._entries.append, name, entries.filter(is_valid_entry())),
            partial(self.refused.append, name, entries.filter(~is_valid_entry())),
        )
        report = LoadReport(
            rows_added or self._entries.read(name).count(), self.read().count()
        )
        log.info(
            "load %s added %d rows; the run log has %d",
            name,
            rows_added,
            report.table_rows,
        )
        return report

    def read(self) -> DataFrame:
        """Return all entries."""
        return self._entries.read()


def append_to_database(entries: DataFrame, database: Database, table: str) -> int:
    """Append the valid entries to a run log in a relational database, and return its row count.

    The table is created if it is missing. Unlike with :class:`RunLog`, retries are not idempotent.
    """
    # The defaults never apply to a valid entry. They make Spark declare the columns NOT NULL.
    valid_entries = entries.filter(is_valid_entry()).selectExpr(
        "coalesce(custom_id, 0) AS custom_id",
        "coalesce(logged_at, TIMESTAMP_NTZ '1970-01-01') AS logged_at",
        "coalesce(user_id, '') AS user_id",
    )
    database.append(valid_entries, table, f"user_id VARCHAR({MAX_USER_ID_LENGTH})")
    return database.count_rows(entries.sparkSession, table)
