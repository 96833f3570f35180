"""Tests for reading files, payloads and databases. All malformed input is synthetic."""

import csv
import io
import json
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.awkward import EDGE_CASE_VIEW_PAYLOADS
from tests.support import (
    at,
    row_multiset,
    count_record,
    encode_base64,
    frame,
    collect_rows,
    session_setting,
    view_json,
    write_file,
)
from viewguard.functions.clock import from_epoch_seconds, parse_iso_timestamp
from viewguard.functions.fields import digits_as_int
from viewguard.schemas import COUNT_ENVELOPE_SCHEMA, FILE_LINE_SCHEMA, TABLE_SCHEMAS
from viewguard.sources import csv_files
from viewguard.sources.envelopes import (
    decode_count_records,
    decode_view_records,
    parse_count_events,
    parse_view_events,
)
from viewguard.sources.text_files import (
    get_original_path,
    read_lines,
    read_numbered_lines,
    restore_files,
)
from viewguard.sources.views import parse_views, read_view_files


def evaluate(spark, expression, values, data_type="STRING"):
    df = frame(spark, zip(values), f"value {data_type}")
    return dict(collect_rows(df.select("value", expression)))


def test_digits_as_int_accepts_only_ascii_digits_in_int_range(spark):
    expected = {"7": 7, "0" * 40 + "7": 7, "0": 0, "2147483647": 2**31 - 1}
    expected |= dict.fromkeys(
        ["", "2147483648", "-7", "+7", " 7", "7\n", "7.0", "７", "7L", None]
    )
    assert evaluate(spark, digits_as_int("value"), expected) == expected


def test_parse_iso_timestamp_requires_valid_datetime_with_offset(spark):
    expected = {
        "2025-03-08T00:00:01Z": at(1),
        "2025-03-08T02:00:01.25+02:00": at(1.25),
        "2025-03-07T18:30:01-0530": at(1),
        "2025-03-08T00:05Z": at(300),
        "2025-03-08T01:05+01:00": at(300),
    }
    expected |= dict.fromkeys(
        ["2025", "2025-03-08T00:00:01", "2025-02-30T00:00:00Z", "now", ""]
    )
    assert evaluate(spark, parse_iso_timestamp(col("value")), expected) == expected


def test_from_epoch_seconds_returns_null_when_out_of_range(spark):
    expected = {
        at(0).timestamp() + 0.9996: at(1),
        1e300: None,
        float("-inf"): None,
        None: None,
    }
    assert (
        evaluate(spark, from_epoch_seconds(col("value")), expected, "DOUBLE")
        == expected
    )


def test_parse_views_marks_malformed_json_unreadable(spark):
    lines = [
        '{"user_ip": "a",}',
        '{"n": NaN}',
        '{"n": 01}',
        '{"user_ip": "a"}]}',
        '{"a": "\\q"}',
    ]
    lines += [text for text in EDGE_CASE_VIEW_PAYLOADS if "}]," in text or "}}" in text]
    assert (
        not parse_views(frame(spark, zip(lines), "line STRING"))
        .filter("readable")
        .count()
    )


def test_invalid_count_preserves_item_id_and_malformed_json_yields_nulls(spark):
    counts = ['{"a":1,"a":2}', "9" * 1200, '"5"', "5.0", '5}],"x":[{"y":1']
    records = [
        count_record(f'{{"item_id":7,"items_count":{count}}}') for count in counts
    ]
    decoded_df = decode_count_records(
        frame(spark, [("i", "a", records)], COUNT_ENVELOPE_SCHEMA)
    )
    assert row_multiset(decoded_df.select("item_id", "items_count")) == {
        (7, None): 4,
        (None, None): 1,
    }


def test_count_decoding_tries_integer_schema_before_string_fallback(spark, capsys):
    envelopes_df = frame(
        spark, [("i", "a", [count_record("{}")])], COUNT_ENVELOPE_SCHEMA
    )
    decode_count_records(envelopes_df).explain()
    plan_prefix, first_parse, *_ = capsys.readouterr().out.split("from_json(")
    assert "coalesce(" in plan_prefix
    assert set(re.findall(r"StructField\(item\w+,(\w+)", first_parse)) == {
        "IntegerType"
    }


def test_count_decoding_handles_null_duplicate_and_invalid_fields(spark):
    expected = {
        ' {"items_count":-2147483648,"item_id":-0,"other":[1.5]} ': (0, -(2**31)),
        '{"item_id":7,"items_count":2147483648}': (7, None),
        '{"item_id":7,"items_count":null}': (7, None),
        '{"item_id":7,"items_count":2e0}': (7, None),
        '{"item_id":7,"corrupt":"x"}': (7, None),
        '{"item_id":"","items_count":2}': (None, 2),
        '{"item_id":[7],"items_count":2}': (None, 2),
        '{"item_id":true,"items_count":2}': (None, 2),
        '{"item_id":1,"items_count":2,"item_id":7}': (7, 2),
        '{"item_id":1,"items_count":2,"item_id":null}': (None, 2),
        '{"item_id":1,"items_count":2,"item_id":"x"}': (None, 2),
        '{"item_id":"x","items_count":2,"item_id":7}': (7, 2),
        '{"item_id":7,"items_count":2} junk': (None, None),
        '[{"item_id":7,"items_count":2}]': (None, None),
    }
    expected |= dict.fromkeys(["", "null", "7", "{}", "[]"], (None, None))
    records = [*map(count_record, expected), ("r", (0,), None), ("r", (0,), "%"), None]
    decoded_df = decode_count_records(
        frame(spark, [("i", "a", records)], COUNT_ENVELOPE_SCHEMA)
    )
    actual = collect_rows(
        decoded_df.orderBy("record_no").select("item_id", "items_count")
    )
    assert actual == [*expected.values(), *[(None, None)] * 3]


def test_parse_views_uses_last_value_of_duplicate_key(spark):
    lines = [('{"user_ip": "a", "item_id": 1, "user_ip": "b", "item_id": null}',)]
    views_df = parse_views(frame(spark, lines, "line STRING"))
    assert collect_rows(views_df.select("user_ip", "item_id")) == [("b", None)]


def test_handler_events_decode_like_archived_envelopes(spark):
    kinesis = {
        "partitionKey": "p",
        "sequenceNumber": "9" * 56,
        "data": encode_base64(view_json(0, "a")),
        "approximateArrivalTimestamp": at(1.5).timestamp(),
    }
    events = [json.dumps({"Records": [{"kinesis": kinesis}]}), "{}"]
    views_df = decode_view_records(
        parse_view_events(frame(spark, zip(events), "value STRING"))
    )
    actual_df = views_df.select(
        "partition_key", "sequence_number", "arrived_at", "user_ip"
    )
    assert collect_rows(actual_df) == [("p", "9" * 56, at(1.5), "a")]

    record = {
        "recordId": "r",
        "lambdaDeliveryRecordMetadata": {"retryHint": 1},
        "data": encode_base64('{"item_id":7,"items_count":2}'),
    }
    events = [json.dumps({"invocationId": "i", "records": [record]}), "{}"]
    counts_df = decode_count_records(
        parse_count_events(frame(spark, zip(events), "value STRING"))
    )
    assert collect_rows(counts_df.drop("data")) == [("i", 1, "r", 1, 7, 2)]


def test_view_files_are_read_recursively(spark, tmp_path):
    write_file(
        tmp_path / "top.json", view_json(0, "a") + "\r\n\r\n  \n" + view_json(0, "a")
    )
    write_file(
        tmp_path / "2025/03/retry/no-extension",
        view_json(1, "b") + '\n{"user_ip": "c\n',
    )
    views_df = read_view_files(spark, str(tmp_path)).select(
        "readable", "user_ip", "device_id", "ts"
    )
    assert row_multiset(views_df) == {
        (True, "a", "NULL", at(0)): 2,
        (True, "b", "NULL", at(1)): 1,
        (False, None, None, None): 1,
    }


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    for name in ("a", "b"):
        write_file(tmp_path / name, "".join(f"{n}\n" for n in range(1, 2001)))
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "1000"):
        numbered_lines = row_multiset(
            read_numbered_lines(spark, str(tmp_path)).select("line_no", "line")
        )
    assert numbered_lines == {(n, str(n)): 2 for n in range(1, 2001)}


def test_restore_files_preserves_names_and_writes_header_per_part(spark):
    names = ["a/b c+d%41=é@1.csv", "_hidden", "*"]
    archived_rows = [(name, n, f"line {n}") for name in names for n in range(1, 8)]
    records_df = (
        frame(spark, archived_rows, FILE_LINE_SCHEMA)
        .filter("line_no > 1")
        .select("*", lit("line 1"))
    )
    restored_dir = restore_files(records_df, records_per_part=3)
    expected = {(name, line): 3 if n == 1 else 1 for name, n, line in archived_rows}
    assert (
        row_multiset(
            read_lines(spark, restored_dir).select(
                get_original_path("file_path"), "line"
            )
        )
        == expected
    )


def test_restore_files_preserves_line_numbers_across_parts_and_gaps(spark):
    archived_rows = [
        ("a.csv", n, f"line {n}") for n in (2, 3, 10, 50_000, 50_001, 50_008, 150_001)
    ]
    lines_df = read_numbered_lines(
        spark, restore_files(frame(spark, archived_rows, FILE_LINE_SCHEMA))
    )
    assert sorted(collect_rows(lines_df.filter("line != ''"))) == archived_rows


def test_csv_round_trip_preserves_fields(spark, tmp_path):
    rng = random.Random(7)
    fragments = [
        "a",
        "NA",
        " ",
        "\t",
        ",",
        '"',
        "\\",
        "\n",
        "\r\n",
        "\r",
        "€",
        "é",
        "#",
        "x" * 300,
    ]
    records = [
        [
            "".join(rng.choices(fragments, k=rng.randrange(4)))
            for _ in range(field_count)
        ]
        for field_count in rng.choices([2, 3, 3, 4, 6], k=20_000)
    ]

    def encode_record(record):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(record)
        return buffer.getvalue().removesuffix("\r\n").encode("cp1252")

    encoded_records = [encode_record(record) for record in records]
    write_file(tmp_path / "in/big.csv", b"\n".join([b"A,B,C", *encoded_records, b""]))
    columns = ["a", "b", "c"]
    expected = Counter(
        tuple(field or None for field in [*record, ""][:3])
        for record in records
        if len(record) < 4
    )

    archived_rows = [
        ("big.csv", n, record)
        for n, record in enumerate([b"A,B,C", *encoded_records], 1)
    ]
    decoded_df = csv_files.decode_archived_records(
        frame(spark, archived_rows, TABLE_SCHEMAS["crash_csv_records"])
    )
    for records_df in (decoded_df, csv_files.read_records(spark, f"{tmp_path}/in")):
        valid_df = csv_files.parse_fields(records_df).filter("fields IS NOT NULL")
        assert (
            Counter(tuple(row[0]) for row in collect_rows(valid_df.select("fields")))
            == expected
        )
    restored_dir = restore_files(valid_df.select(records_df.columns))
    assert row_multiset(csv_files.read_utf8(spark, restored_dir, columns)) == expected


def test_csv_reader_supports_crlf_line_endings(spark, tmp_path):
    write_file(tmp_path / "a.csv", b'A,B\r\n1,"x"\r\n\r\n2,\x81\r\n6"\r\n3,4,5')
    parsed_df = csv_files.parse_fields(csv_files.read_records(spark, str(tmp_path)))
    assert collect_rows(
        parsed_df.filter("text IS NOT NULL").select("header", "text", "fields")
    ) == [
        ("A,B", '1,"x"', ["1", "x"]),
        ("A,B", "2,�", ["2", "�"]),
        ("A,B", '"6""",', ['6"', None]),
        ("A,B", "3,4,5", None),
    ]
