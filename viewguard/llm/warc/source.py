"""The ``warc`` Spark data source, for any filesystem that PyArrow supports.

    read_warc(spark, path, where="record_type = 'response' AND content_length < 1000000")

Columns map to headers by name: ``target_uri`` to ``WARC-Target-URI``, ``ip_address`` to
``WARC-IP-Address``, and so on. A custom schema can therefore select any header as a string or an
integer, and predicates on these columns are evaluated before a record's block is read. Five
columns are special: ``headers`` (all headers), ``file``, ``http_head``, ``payload`` (the raw bytes
as transferred) and ``body`` (the dechunked, decompressed payload, or null if decoding fails).
Blocks are decoded only if the schema includes at least one of the last three.

Read options: ``partition_bytes``, ``split_bytes`` (larger compressed files are split across tasks)
and ``on_damage`` (``fail``, or ``skip`` the rest of a corrupt file; ``skip`` disables splitting).
Write options: ``file_bytes`` and ``compression_level`` (0 writes uncompressed files).
"""

from __future__ import annotations

import io
import itertools
import logging
import operator
import os
import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from viewguard.llm.tasks import ship_package
from viewguard.llm.warc import records
from viewguard.llm.warc.codings import decode_body
from viewguard.llm.warc.splits import SplitStream
from viewguard.operators.partitions import get_file_partition_bytes

SCHEMA = """
    record_type STRING, record_id STRING, target_uri STRING, date STRING, content_type STRING,
    content_length BIGINT, payload_digest STRING, refers_to STRING, headers MAP<STRING, STRING>,
    http_head STRING, payload BINARY, file STRING
"""
PARTITION_BYTES = 128 * 2**20
FILE_BYTES = 2**30
SPLIT_BYTES = 2 * FILE_BYTES

_BLOCK_COLUMNS = {"http_head", "payload", "body"}
_SPECIAL_COLUMNS = _BLOCK_COLUMNS | {"file", "headers"}
_BATCH_BYTES = 4 * 2**20
_PENDING_PREFIX = "_pending-"

_COMPARISONS: dict[type, Callable[[object, object], bool]] = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.In: lambda value, in_list: value in in_list
    or (None if None in in_list else False),
    ds.StringContains: operator.contains,
    ds.StringEndsWith: str.endswith,
    ds.StringStartsWith: str.startswith,
}

_log = logging.getLogger(__name__)


def register(spark: SparkSession) -> None:
    """Register the ``warc`` data source with a session and enable filter pushdown."""
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    schema: str = SCHEMA,
    **options,
) -> DataFrame:
    """Read the records matching ``where``, pushing header predicates down to the reader.

    Spark 4.1 reuses one reader per load, so a filter pushed down for one query would leak into
    other queries on the same DataFrame. Pushdown is therefore enabled only through this function,
    and the final projection acts as a pushdown barrier so that Spark evaluates later filters.
    """
    register(spark)
    options.setdefault("partition_bytes", get_file_partition_bytes(spark))
    filtered = spark.read.load(
        path, "warc", schema, push_filters=True, **options
    ).where(where)
    return filtered.select(inline(array(struct("*"))))


@lru_cache
def header_name(column: str) -> str:
    """Return the WARC header name for a column."""
    if column == "record_type":
        return "WARC-Type"
    words = [
        w.upper() if w in ("id", "ip", "uri") else w.title() for w in column.split("_")
    ]
    return "-".join(words if words[0] == "Content" else ["WARC", *words])


class WarcSource(ds.DataSource):
    """Reads a WARC file or directory tree, and appends WARC files to a directory."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "archives are never overwritten; write with the mode 'append'"
            )
        return WarcWriter(self.options)


class _FileSplit(NamedTuple):
    """A byte range of a file. Each record belongs to the split in which it starts."""

    path: str
    start: int
    size: int


class WarcReader(ds.DataSourceReader):
    """Plans input partitions and decodes only the records that pass the pushed-down filters."""

    def __init__(self, schema: StructType, options: Mapping[str, str]) -> None:
        self._schema = schema
        self._path = options["path"]
        self._partition_bytes = int(options.get("partition_bytes", PARTITION_BYTES))
        self._split_bytes = int(options.get("split_bytes", SPLIT_BYTES))
        self._skips_damage = options.get("on_damage", "fail") == "skip"
        self._takes_filters = options.get("push_filters") == "true"
        self._filters: list[ds.Filter] = []
        self._header_columns = {
            field.name: (
                header_name(field.name).lower(),
                isinstance(field.dataType, IntegralType),
            )
            for field in schema
            if field.name not in _SPECIAL_COLUMNS
        }

    def pushFilters(self, filters: list[ds.Filter]) -> list[ds.Filter]:
        """Push down supported filters on header columns and return the rest to Spark."""
        residual_filters = []
        for condition in filters:
            base_filter = (
                condition.child if isinstance(condition, ds.Not) else condition
            )
            is_supported = type(base_filter) in (*_COMPARISONS, ds.IsNull, ds.IsNotNull)
            can_push = is_supported and base_filter.attribute[0] in self._header_columns
            (
                self._filters if can_push and self._takes_filters else residual_filters
            ).append(condition)
        return residual_filters

    def partitions(self) -> list[ds.InputPartition]:
        """Bin-pack file splits into partitions, largest first; oversized splits get their own."""
        filesystem, root = _locate(self._path)
        files = [filesystem.get_file_info(root)]
        if not files[0].is_file:
            files = [
                entry
                for entry in filesystem.get_file_info(
                    fs.FileSelector(root, recursive=True)
                )
                if entry.is_file
                and entry.path.endswith((".warc", ".warc.gz"))
                and not re.search(r"/[_.]", entry.path.removeprefix(root))
            ]
        splits = [split for entry in files for split in self._pieces(entry)]
        groups: list[list[_FileSplit]] = [[]]
        group_bytes = 0
        for split in sorted(splits, key=lambda split: (-split.size, split)):
            if groups[-1] and group_bytes + split.size > self._partition_bytes:
                groups.append([])
                group_bytes = 0
            groups[-1].append(split)
            group_bytes += split.size
        return [ds.InputPartition(group) for group in groups]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        filesystem = _locate(self._path)[0]
        schema = to_arrow_schema(self._schema)
        rows, batch_bytes = [], 0
        for split in partition.value:
            for row in self._read_piece(filesystem, split):
                rows.append(row)
                batch_bytes += sum(len(row.get(name) or "") for name in _BLOCK_COLUMNS)
                batch_bytes += sum(map(len, row["headers"].values()))
                if batch_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _pieces(self, file: fs.FileInfo) -> list[_FileSplit]:
        if (
            file.size <= self._split_bytes
            or file.extension != "gz"
            or self._skips_damage
        ):
            return [_FileSplit(file.path, 0, file.size)]
        starts = range(0, file.size, self._partition_bytes)
        return [
            _FileSplit(file.path, start, min(starts.step, file.size - start))
            for start in starts
        ]

    def _read_piece(
        self, filesystem: fs.FileSystem, split: _FileSplit
    ) -> Iterator[dict]:
        path, start, size = split
        needs_block = not _BLOCK_COLUMNS.isdisjoint(self._schema.names)
        try:
            with filesystem.open_input_file(path) as file:
                stream = io.BufferedReader(
                    SplitStream(file, start, start + size), 2**20
                )
                for headers, fetch_block in records.read_records(stream):
                    row = self._header_values(headers)
                    if not all(
                        _evaluate_filter(condition, row) for condition in self._filters
                    ):
                        continue
                    if needs_block:
                        row |= self._block_values(headers, fetch_block())
                    yield row | {"headers": headers, "file": path}
        except records.CORRUPTION_ERRORS as error:
            if not self._skips_damage:
                raise records.DamagedArchive(f"{path}: {error}") from error
            _log.warning("skipping the rest of %s: %s", path, error)

    def _block_values(self, headers: records.Headers, block: bytes) -> dict:
        is_http = headers.get("content-type", "").startswith("application/http")
        http_head, payload = records.split_http(block) if is_http else (None, block)
        body = decode_body(http_head, payload) if "body" in self._schema.names else None
        return {"http_head": http_head, "payload": payload, "body": body}

    def _header_values(self, headers: records.Headers) -> dict:
        row = {}
        for column, (name, is_integer) in self._header_columns.items():
            row[column] = value = headers.get(name)
            if is_integer and value is not None:
                row[column] = (
                    int(value) if re.fullmatch(r"-?[0-9]{1,19}", value) else None
                )
        return row


@dataclass
class _WarcCommitMessage(ds.WriterCommitMessage):
    names: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    """Writes one record per row, omitting null headers and generating the id or date if missing.

    Tasks write to hidden staging files. On commit, only files from the task attempts that Spark
    accepted are renamed to their final paths, so executor loss and retries create no duplicates.
    """

    def __init__(self, options: Mapping[str, str]) -> None:
        self._path = options["path"]
        self._file_bytes = int(options.get("file_bytes", FILE_BYTES))
        self._level = int(options.get("compression_level", 1))
        self._date = f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, output_dir = _locate(self._path)
        filesystem.create_dir(output_dir)
        chunks = (
            batch.slice(i, 256) for batch in iterator for i in range(0, len(batch), 256)
        )
        encoded_records = (
            self._encode(row) for chunk in chunks for row in chunk.to_pylist()
        )
        filenames = []
        for first_record in encoded_records:
            filenames.append(
                f"part-{uuid.uuid4().hex}.warc{'.gz' if self._level else ''}"
            )
            staging_path = f"{output_dir}/{_PENDING_PREFIX}{filenames[-1]}"
            with filesystem.open_output_stream(
                staging_path, compression=None, buffer_size=2**20
            ) as file:
                bytes_written = file.write(self._describe_file(filenames[-1]))
                for record in itertools.chain([first_record], encoded_records):
                    bytes_written += file.write(record)
                    if bytes_written >= self._file_bytes:
                        break
        return _WarcCommitMessage(filenames)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        filesystem, output_dir = _locate(self._path)

        def commit_file(name: str) -> None:
            filesystem.move(
                f"{output_dir}/{_PENDING_PREFIX}{name}", f"{output_dir}/{name}"
            )

        with ThreadPoolExecutor(32) as pool:
            list(
                pool.map(
                    commit_file,
                    (name for message in messages for name in message.names),
                )
            )

    def _describe_file(self, filename: str) -> bytes:
        return self._encode(
            {
                "record_type": "warcinfo",
                "filename": filename,
                "content_type": "application/warc-fields",
                "payload": b"software: viewguard\r\nformat: WARC File Format 1.1\r\n",
            }
        )

    def _encode(self, row: dict) -> bytes:
        input_fields = {
            _header_to_column_name(name): value
            for name, value in row.get("headers") or ()
        }
        input_fields |= {name: row[name] for name in row if row[name] is not None}
        fields = {"record_type": "resource", "date": self._date} | input_fields
        if "record_id" not in fields:
            fields["record_id"] = f"<urn:uuid:{uuid.uuid4()}>"
        headers = {
            header_name(key): fields[key]
            for key in fields
            if key not in _SPECIAL_COLUMNS
        }
        block = records.join_http(row.get("http_head"), row.get("payload"))
        record = records.encode_record(headers, block)
        return records.compress_record(record, self._level) if self._level else record


def _header_to_column_name(header: str) -> str:
    name = header.lower().removeprefix("warc-").replace("-", "_")
    return "record_type" if name == "type" else name


def _evaluate_filter(condition: ds.Filter, row: dict) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where None means unknown."""
    if isinstance(condition, ds.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if isinstance(condition, (ds.IsNull, ds.IsNotNull)):
        return (value is None) == isinstance(condition, ds.IsNull)
    return (
        None if value is None else _COMPARISONS[type(condition)](value, condition.value)
    )


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    has_scheme = re.match(r"\w+:/", path)
    uri = re.sub(r"^s3[an]:", "s3:", path) if has_scheme else os.path.abspath(path)
    filesystem, fs_path = fs.FileSystem.from_uri(uri)
    return filesystem, fs_path.rstrip("/")
