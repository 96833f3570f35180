"""Test data builders and result comparison helpers."""

import base64
import json
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewguard.schemas import TABLE_SCHEMAS

START = datetime(2025, 3, 8, tzinfo=UTC)


def at(seconds):
    """Return the timestamp ``seconds`` after ``START``, or None if ``seconds`` is None."""
    return None if seconds is None else START + timedelta(seconds=seconds)


def view(arrival, ip="10.0.0.1", item="7", delay=0, device="NULL", kind="other"):
    """Build an ``item_views`` row arriving ``delay`` seconds late; ``delay=None`` gives a null ts."""
    return (
        device,
        kind,
        item,
        None if delay is None else at(arrival - delay),
        ip,
        at(arrival),
    )


def view_json(second, ip="10.0.0.1", item="7", kind="other", **extra):
    """Build a view event as a JSON line."""
    ts = f"{at(second):%Y-%m-%dT%H:%M:%SZ}"
    fields = {
        "device_id": "NULL",
        "device_type": kind,
        "item_id": item,
        "ts": ts,
        "user_ip": ip,
    }
    return json.dumps(fields | extra)


def encode_base64(payload):
    """Encode text or bytes as a base64 string."""
    return base64.b64encode(
        payload.encode() if isinstance(payload, str) else payload
    ).decode()


def view_record(data, sequence="1", arrival=0, key="k"):
    """Build an element of a view envelope's ``records`` array."""
    epoch_seconds = None if arrival is None else START.timestamp() + arrival
    return (("1.0", key, sequence, data, epoch_seconds), "views")


def count_record(payload, record_id="r", retry=0):
    """Build an element of a count envelope's ``records`` array."""
    return (record_id, (retry,), encode_base64(payload))


def make_arrow_table(rows, ddl):
    """Create an Arrow table from tuples and a DDL schema."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def frame(spark, rows, ddl):
    """Create a DataFrame from tuples and a DDL schema."""
    return spark.createDataFrame(make_arrow_table(rows, ddl), StructType.fromDDL(ddl))


def make_df_with_read_counter(spark, rows, ddl):
    """Return a DataFrame of ``rows`` and a function reporting how many times it was scanned."""
    rows_read = spark.sparkContext.accumulator(0)

    def count_read(row):
        rows_read.add(1)
        return row

    rdd = spark.sparkContext.parallelize(rows, 2).map(count_read)
    return spark.createDataFrame(rdd, ddl), lambda: rows_read.value / len(rows)


def write_tables(folder, **tables):
    """Write the standard tables as Parquet, empty by default, and return their directory."""
    for name, ddl in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), ddl), folder / f"{name}.parquet"
        )
    return str(folder)


def write_file(path, content):
    """Write text or bytes, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)


def as_arrow(result):
    """Convert a DataFrame to an Arrow table; return Arrow tables unchanged."""
    return result if isinstance(result, pa.Table) else result.toArrow()


def collect_rows(result):
    """Collect a DataFrame or Arrow table as tuples in row order, with timestamps in UTC."""
    return list(zip(*(column.to_pylist() for column in as_arrow(result).columns)))


def row_multiset(result):
    """Return a Counter of the result's rows for order-independent comparison."""
    return Counter(collect_rows(result))


def run_sql(data_dir, sql):
    """Run a DuckDB query over the standard tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(result, data_dir, sql):
    """Assert columns, types and rows match the SQL result, in any row order, with float tolerance."""
    actual, expected = as_arrow(result), run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    exact_cols = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    if not all(actual[name].equals(expected[name]) for name in exact_cols):
        actual_values = row_multiset(actual.select(exact_cols))
        expected_values = row_multiset(expected.select(exact_cols))
        pytest.fail(
            f"extra: {list(actual_values - expected_values)[:5]}\nmissing: {list(expected_values - actual_values)[:5]}"
        )
    for name in set(actual.column_names) - set(exact_cols):
        assert actual[name].is_null().equals(expected[name].is_null())
        actual_values, expected_values = (
            table[name].drop_null().to_pylist() for table in (actual, expected)
        )
        assert actual_values == pytest.approx(expected_values, rel=1e-9)


@contextmanager
def session_setting(spark, key, value):
    """Override a Spark session config value for the duration of a ``with`` block."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


class FileStreamFeed:
    """A streaming file source that tests feed one Parquet file at a time."""

    def __init__(self, spark, folder, ddl):
        folder.mkdir()
        self._folder = folder
        self._ddl = ddl
        self._numbers = count()
        self.stream = spark.readStream.schema(ddl).parquet(str(folder))

    def send(self, rows):
        """Atomically add ``rows`` to the source directory as a single Parquet file."""
        staging_path = self._folder / "_incoming"
        pq.write_table(make_arrow_table(rows, self._ddl), staging_path)
        staging_path.rename(self._folder / f"{next(self._numbers)}.parquet")
