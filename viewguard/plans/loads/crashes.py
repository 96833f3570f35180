"""Road-crash CSV jobs: UTF-8 conversion, header-based loading, yearly counts and type inference.

The jobs take the records that :mod:`viewguard.sources.csv_files` reads from files or an archive.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_sort,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    lit,
    map_from_arrays,
    map_from_entries,
    posexplode,
    size,
    struct,
    when,
)

from viewguard.concurrency import run_concurrently
from viewguard.functions.fields import digits_as_int
from viewguard.functions.predicates import present
from viewguard.sources.csv_files import read_utf8, parse_fields
from viewguard.sources.text_files import write_files
from viewguard.storage.scratch import materialize
from viewguard.storage.tables import SnapshotTable
from viewguard.storage.versions import VersionStore

log = logging.getLogger(__name__)

YEAR_COLUMN = "Year"
# Columns of the standard schema, in file order.
COLUMNS = (
    "report",
    "crash_year",
    "crash_month",
    "crash_hour",
    "kind",
    "injured",
    "place",
    "damage",
    "notes",
)
MISSING_VALUE_MARKER = "NA"
INTEGER_PATTERN = "-?[0-9]{1,18}"
DECIMAL_PATTERN = rf"{INTEGER_PATTERN}\.[0-9]+"


class CrashFiles:
    """UTF-8 copies of crash files, each with its own header. Each run overwrites the stored data.

    Records with an unclosed quote or too many fields are written to ``quarantine`` instead.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._copies = VersionStore(spark, f"{path}/utf8")
        key_ddl = "file_path STRING, position BIGINT"
        self.table = SnapshotTable(
            spark, f"{path}/table", f"{key_ddl}, fields MAP<STRING, STRING>"
        )
        self.quarantine = SnapshotTable(
            spark, f"{path}/quarantine", f"{key_ddl}, text STRING"
        )
        self.refused = SnapshotTable(
            spark, f"{path}/refused", "file_path STRING, reason STRING"
        )

    def convert(self, records: DataFrame) -> DataFrame:
        """Convert files with the standard schema to UTF-8 and return the valid records."""
        parsed = materialize(parse_fields(records, lit(len(COLUMNS))), "crashes")
        run_concurrently(self._spark, *self._copying(parsed))
        return parsed.filter(present("fields"))

    def load_by_header(self, records: DataFrame) -> DataFrame:
        """Convert files with any schema to UTF-8 and return the valid records.

        The records are also written to ``table``, with their fields keyed by header name. A file
        is skipped and reported in ``refused`` if its header is missing or unreadable, lacks
        ``Year``, or has an empty or duplicate column name.
        """
        parsed = materialize(
            parse_fields(records).withColumn("reason", _header_rejection_reason()),
            "crashes",
        )
        loadable = parsed.filter(~present("reason"))
        valid_records = loadable.filter(present("fields"))
        mapped_records = valid_records.withColumn(
            "fields", map_from_arrays("names", "fields")
        )
        rejected_files = (
            parsed.filter(present("reason")).select("file_path", "reason").distinct()
        )
        run_concurrently(
            self._spark,
            *self._copying(loadable),
            partial(self.table.replace, mapped_records),
            partial(self.refused.replace, rejected_files),
        )
        return valid_records

    def location(self) -> str:
        """Return the directory containing the latest version of the UTF-8 files."""
        version = self._copies.latest()
        if version is None:
            raise FileNotFoundError(
                f"nothing has been converted into {self._copies.path}"
            )
        return self._copies.location(version)

    def read(self) -> DataFrame:
        """Read the converted standard-schema files as string columns, with empty fields as null."""
        return read_utf8(self._spark, self.location(), COLUMNS)

    def _copying(self, parsed: DataFrame) -> list[Callable[[], object]]:
        valid_records = parsed.filter(present("fields")).select(
            "file_path", "position", "text", "header"
        )
        return [
            partial(
                self._copies.publish,
                self._copies.following(),
                partial(write_files, valid_records),
            ),
            partial(
                self.quarantine.replace,
                parsed.filter(present("text") & ~present("fields")),
            ),
        ]


def to_standard_schema(records: DataFrame) -> DataFrame:
    """Return the valid records with ``file_path``, ``position`` and the nine standard columns."""
    valid_records = parse_fields(records, lit(len(COLUMNS))).filter(present("fields"))
    field_columns = (
        col("fields")[index].alias(name) for index, name in enumerate(COLUMNS)
    )
    return valid_records.select("file_path", "position", *field_columns)


def preview_records(records: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return the first records ordered by ``file_path`` and ``position``, dropping both columns."""
    return (
        records.orderBy("file_path", "position")
        .limit(num_rows)
        .drop("file_path", "position")
    )


def with_year(table: DataFrame) -> DataFrame:
    """Add the raw ``Year`` field to ``CrashFiles.table`` rows as ``crash_year``."""
    return table.withColumn("crash_year", col("fields")[YEAR_COLUMN])


def count_values_by_year(table: DataFrame) -> DataFrame:
    """Count, per year and column, the records that have the column and its non-missing values."""
    return (
        with_year(table)
        .withColumn("crash_year", digits_as_int("crash_year"))
        .filter(present("crash_year"))
        .select("crash_year", explode("fields").alias("column_name", "value"))
        .groupBy("crash_year", "column_name")
        .agg(
            count("*").alias("records"),
            count_if(~_is_missing(col("value"))).alias("filled_values"),
        )
    )


def count_records_by_year(records: DataFrame) -> DataFrame:
    """Count records per year, excluding those whose year is not a plain integer."""
    years = records.select(digits_as_int("crash_year").alias("crash_year"))
    by_year = years.filter(present("crash_year")).groupBy("crash_year")
    return by_year.agg(count("*").alias("crashes"))


def to_year_map(counts: DataFrame) -> DataFrame:
    """Aggregate yearly counts into a single ``crashes_by_year`` map in ascending year order."""
    entries = array_sort(collect_list(struct("crash_year", "crashes")))
    return counts.agg(map_from_entries(entries).alias("crashes_by_year"))


def convert_and_count(
    files: CrashFiles, records: DataFrame, by_header: bool = True
) -> tuple[DataFrame, dict[int, int]]:
    """Convert the files, log a preview, and count the stored records per year.

    The year comes from the ``Year`` column if ``by_header`` is set, otherwise from its standard
    position. Counts are returned as a DataFrame and as a dict that a scheduler can pass downstream.
    """
    valid_records = (
        files.load_by_header(records) if by_header else files.convert(records)
    )
    for record in preview_records(valid_records).collect():
        log.info("crash record: %s", record.text)
    stored = with_year(files.table.read()) if by_header else files.read()
    counts = materialize(count_records_by_year(stored), "crash-counts").orderBy(
        "crash_year"
    )
    by_year = dict(sorted(to_year_map(counts).first()[0].items()))
    log.info("crashes by year: %s", by_year)
    return counts, by_year


def profile_columns(records: DataFrame) -> DataFrame:
    """Count each column's missing, integer, decimal and text values, and infer its type."""
    value = col("value")
    value_type = (
        when(_is_missing(value), "missing")
        .when(value.rlike(rf"\A{INTEGER_PATTERN}\z"), "whole")
        .when(value.rlike(rf"\A{DECIMAL_PATTERN}\z"), "decimal")
        .otherwise("text")
    )
    type_counts = [
        count_if(col("kind") == name).alias(f"{name}_values")
        for name in ("missing", "whole", "decimal", "text")
    ]
    inferred_type = (
        when(col("text_values") > 0, "string")
        .when(col("decimal_values") > 0, "double")
        .when(col("whole_values") > 0, "bigint")
        .otherwise("string")
    )
    return (
        records.select(posexplode(array(*COLUMNS)).alias("index", "value"))
        .select((col("index") + 1).alias("column_no"), value_type.alias("kind"))
        .groupBy("column_no")
        .agg(*type_counts)
        .withColumn("inferred_type", inferred_type)
    )


def with_inferred_types(records: DataFrame) -> DataFrame:
    """Cast each column to the type inferred from all its values. Missing values become null."""
    types = dict(
        profile_columns(records).select("column_no", "inferred_type").collect()
    )
    return records.select(
        *(
            when(
                ~_is_missing(col(name)), col(name).cast(types.get(column_no, "string"))
            ).alias(name)
            for column_no, name in enumerate(COLUMNS, start=1)
        )
    )


def _header_rejection_reason() -> Column:
    """Return the reason a file's header ``names`` fail validation, or null if they are valid."""
    names = col("names")
    return (
        when(col("header").isNull(), "missing header")
        .when(names.isNull(), "unreadable header")
        .when(exists(names, lambda name: name.isNull()), "empty name")
        .when(size(array_distinct(names)) < size(names), "repeated name")
        .when(~array_contains(names, YEAR_COLUMN), f"no {YEAR_COLUMN}")
    )


def _is_missing(value: Column) -> Column:
    return value.isNull() | (value == MISSING_VALUE_MARKER)
