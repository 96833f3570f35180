"""Test lossless WARC round trips. The third-party and corrupt archives are synthetic."""

import gzip
import io
import random
import zlib
from collections import Counter
from functools import partial

import pyarrow as pa
import pytest
from pyspark.sql import datasource as ds
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from tests.llm.support import (
    PAGE_SCHEMA,
    get_executed_plan,
    prose,
    run_corpus_sql,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import row_multiset, frame, collect_rows, write_file
from viewguard.llm import queries, sql
from viewguard.llm.warc import records, source
from viewguard.llm.warc.codings import decode_body
from viewguard.llm.warc.pages import read_pages, write_pages

THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: request\r\nContent-Length: 3\r\n\r\nGET\r\n\r\n",
    b"WARC/1.0\r\nwarc-type:response\r\nWARC-Target-URI: http://a.org/\r\nX-Note: one\r\n two\r\n"
    b"Content-Type: application/http\r\nContent-Length: 31\r\n\r\n"
    b"HTTP/1.0 200 OK\r\n\r\nWARC/1.0\r\n\r\n\r\n\r\n",
]


def make_reader(path, schema=source.SCHEMA, **options):
    options |= {"path": str(path), "push_filters": "true"}
    return source.WarcReader(StructType.fromDDL(schema), options)


def read_all(reader):
    batches = (
        batch for partition in reader.partitions() for batch in reader.read(partition)
    )
    return [row for batch in batches for row in batch.to_pylist()]


def test_pages_round_trip_with_payload_deduplication(spark, tmp_path):
    shared_html = "é" * 50
    nested_warc = "\r\n\r\n" + THIRD_PARTY_RECORDS[1].decode()
    pages = [
        (5, "a", shared_html),
        (3, "b", shared_html),
        (3, "b", shared_html),
        (None, "c", shared_html),
    ]
    pages += [
        (6, None, None),
        (7, "", ""),
        (8, "ü", nested_warc),
        (9, "d", prose("long", 8000)),
    ]
    write_pages(
        add_conflicting_columns(frame(spark, pages, PAGE_SCHEMA), "digest", "payload"),
        str(tmp_path),
    )
    assert row_multiset(read_pages(spark, str(tmp_path))) == Counter(
        (
            page_id,
            url,
            *(("revisit", 3) if url in ("a", "c") else ("response", None)),
            payload,
        )
        for page_id, url, html in pages
        for payload in [(html or "").encode()]
    )
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    )
    assert archive_bytes.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
    assert archive_bytes.count(shared_html.encode()) == 2


def test_archived_pages_match_sql(spark, tmp_path):
    payloads = 3 * ["x" * 99, "x" * 100, None, prose(1)]
    pages = [(-n, "a\r\nb", html) for n, html in enumerate(payloads)]
    data_dir = write_corpus(tmp_path, pages=pages)
    expected = run_corpus_sql(data_dir, sql.ARCHIVED_PAGES)
    assert row_multiset(queries.archived_pages(spark, data_dir)) == row_multiset(
        expected
    )


def test_reads_third_party_files_in_each_compression_mode_with_filter_pushdown(
    spark, tmp_path
):
    write_file(tmp_path / "plain.warc", b"".join(THIRD_PARTY_RECORDS))
    write_file(
        tmp_path / "a/whole.warc.gz", gzip.compress(b"".join(THIRD_PARTY_RECORDS))
    )
    write_file(
        tmp_path / "a/members.warc.gz",
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS)),
    )
    write_file(tmp_path / "empty.warc", b"")
    responses_df = source.read_warc(spark, str(tmp_path), "record_type = 'response'")
    result_df = responses_df.select(
        "http_head", "payload", responses_df["headers"]["x-note"]
    )
    assert collect_rows(result_df) == 3 * [
        ("HTTP/1.0 200 OK", b"WARC/1.0\r\n\r\n", "one two")
    ]
    assert "Filter " not in get_executed_plan(result_df)


def test_loaded_dataframe_is_reusable_with_different_filters(spark, tmp_path):
    write_file(tmp_path / "a.warc", THIRD_PARTY_RECORDS[0] + 2 * THIRD_PARTY_RECORDS[1])
    pushdown_df = source.read_warc(spark, str(tmp_path), "content_length > 0")
    for df in (pushdown_df, spark.read.load(str(tmp_path), "warc")):
        union_df = df.filter("record_type = 'request'").union(
            df.filter("record_type = 'response'")
        )
        assert union_df.count() == 3


@pytest.mark.parametrize(
    ("condition", "expected"),
    [
        (ds.IsNull(("target_uri",)), ["request"]),
        (ds.Not(ds.StringStartsWith(("target_uri",), "ftp:")), ["response"]),
        (ds.LessThan(("content_length",), 10), ["request"]),
        (ds.In(("record_type",), ("request", None)), ["request"]),
        (ds.Not(ds.In(("record_type",), ("request", None))), []),
    ],
)
def test_header_filters_follow_sql_semantics(spark, tmp_path, condition, expected):
    write_file(tmp_path / "a.warc", b"".join(THIRD_PARTY_RECORDS))
    reader = make_reader(tmp_path / "a.warc")
    payload_filter = ds.IsNull(("payload",))
    assert reader.pushFilters([condition, payload_filter]) == [payload_filter]
    assert [row["record_type"] for row in read_all(reader)] == expected


def test_filtered_or_pruned_payloads_are_not_decompressed(spark, tmp_path):
    large_record = records.encode_record(
        {"WARC-Type": "resource"}, prose("bulk", 2000).encode()
    )
    corrupt_record = bytearray(records.compress_record(large_record, 1))
    corrupt_record[-2000:-1000] = bytes(1000)
    write_file(
        tmp_path / "a.warc.gz",
        corrupt_record + records.compress_record(THIRD_PARTY_RECORDS[0], 1),
    )

    filtered_reader = make_reader(tmp_path)
    filtered_reader.pushFilters([ds.EqualTo(("record_type",), "request")])
    assert [row["payload"] for row in read_all(filtered_reader)] == [b"GET"]
    assert len(read_all(make_reader(tmp_path, "record_type STRING"))) == 2
    with pytest.raises(records.DamagedArchive, match="a.warc.gz"):
        read_all(make_reader(tmp_path))


@pytest.mark.parametrize(
    "pack", [bytes, gzip.compress, partial(records.compress_record, level=1)]
)
def test_truncated_file_fails_unless_on_damage_is_skip(spark, tmp_path, pack):
    write_file(tmp_path / "a.warc", b"".join(map(pack, THIRD_PARTY_RECORDS))[:-20])
    with pytest.raises(records.DamagedArchive):
        read_all(make_reader(tmp_path, "record_type STRING"))
    assert [
        row["payload"] for row in read_all(make_reader(tmp_path, on_damage="skip"))
    ] == [b"GET"]


def test_files_roll_over_and_only_committed_attempts_are_read(spark, tmp_path):
    writer = source.WarcWriter(
        {"path": str(tmp_path), "file_bytes": 3000, "compression_level": 0}
    )
    batch = pa.record_batch({"payload": 8 * [b"x" * 1500]})
    writer.write(iter([batch]))
    writer.commit([writer.write(iter([batch]))])
    reader = make_reader(tmp_path, partition_bytes=8000)
    assert [len(partition.value) for partition in reader.partitions()] == [2, 2]
    assert Counter(row["record_type"] for row in read_all(reader)) == {
        "warcinfo": 4,
        "resource": 8,
    }


def test_header_values_are_escaped_to_prevent_injection():
    record = records.encode_record({"WARC-Target-URI": "a\r\nWARC-Type: revisit"}, b"")
    [(headers, _)] = records.read_records(io.BytesIO(record))
    assert headers == {
        "warc-target-uri": "a%0D%0AWARC-Type: revisit",
        "content-length": "0",
    }


def encode_numbered_records(blocks):
    return [
        records.encode_record({"WARC-Page-ID": n}, block)
        for n, block in enumerate(blocks)
    ]


def test_large_files_are_split_across_partitions_and_records_are_read_once(
    spark, tmp_path
):
    # Random bytes are incompressible, so the fake gzip headers appear verbatim in the files.
    rng = random.Random(1)
    sizes = rng.choices([0, 30, 900, 12_000], k=60)
    blocks = [
        rng.randbytes(size) + b"\x1f\x8b\x08\x00" + rng.randbytes(size)
        for size in sizes
    ]
    raw_records = encode_numbered_records(blocks)
    layouts = {
        "members.warc.gz": b"".join(map(gzip.compress, raw_records)),
        "sized.warc.gz": b"".join(
            records.compress_record(record, 1) for record in raw_records
        ),
        "whole.warc.gz": gzip.compress(b"".join(raw_records)),
        "plain.warc": b"".join(raw_records),
    }
    for name, content in layouts.items():
        (tmp_path / name).write_bytes(content)
    options = {
        "schema": "page_id LONG, payload BINARY",
        "split_bytes": 1,
        "partition_bytes": 20000,
    }
    result_df = source.read_warc(spark, str(tmp_path), **options)
    rows = result_df.select("page_id", "payload", spark_partition_id()).collect()
    assert sorted((n, bytes(block)) for n, block, _ in rows) == sorted(
        [*enumerate(blocks)] * 4
    )
    assert len({partition_id for *_, partition_id in rows}) > 20


def test_split_inside_nested_archive_fails_instead_of_reading_inner_records(
    spark, tmp_path
):
    inner_archive = b"".join(
        map(gzip.compress, encode_numbered_records([b"inner"] * 50))
    )
    (tmp_path / "nested.warc.gz").write_bytes(
        gzip.compress(*encode_numbered_records([inner_archive]), 0)
    )
    assert source.read_warc(spark, str(tmp_path)).count() == 1
    with pytest.raises(Exception, match="DamagedArchive"):
        source.read_warc(
            spark, str(tmp_path), split_bytes=1, partition_bytes=2000
        ).count()


def test_http_bodies_are_decoded_or_null_on_failure(spark, tmp_path):
    def encode_chunked(content):
        chunks = [content[:11], content[11:], b""]
        return b"".join(b"%X;note\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)

    page = prose("page").encode()
    gzipped = gzip.compress(page)
    cases = [
        ("X-Original-Content-Encoding: gzip", page, page),
        ("transfer-encoding: Chunked", encode_chunked(page), page),
        (
            "Transfer-Encoding: chunked\r\nContent-Encoding: identity, gzip",
            encode_chunked(gzipped),
            page,
        ),
        ("Content-Encoding: deflate", zlib.compress(page), page),
        ("Content-Encoding: deflate", zlib.compress(page, wbits=-15), page),
        ("Content-Encoding: gzip", b"", b""),
        ("Content-Encoding: gzip", gzipped[:-20], None),
        ("Content-Encoding: unheard-of", page, None),
        ("Transfer-Encoding: chunked", encode_chunked(page)[:60], None),
    ]
    archive = b"".join(
        records.encode_record(
            {"Content-Type": "application/http"},
            records.join_http(f"HTTP/1.1 200 OK\r\n{headers}", payload),
        )
        for headers, payload, _ in cases
    )
    (tmp_path / "coded.warc").write_bytes(archive)
    result_df = source.read_warc(
        spark, str(tmp_path), schema="payload BINARY, body BINARY"
    )
    assert collect_rows(result_df) == [(payload, body) for _, payload, body in cases]
    assert decode_body("Content-Encoding: gzip", gzipped, len(page)) == page
    assert decode_body("Content-Encoding: gzip", gzipped, len(page) - 1) is None
