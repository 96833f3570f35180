"""Tests for loading the run log, the description table and the crash files."""

import logging
import re
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest

from tests.support import row_multiset, frame, collect_rows, write_file, write_tables
from viewguard.plans.loads import queries
from viewguard.plans.loads.crashes import (
    CrashFiles,
    convert_and_count,
    count_values_by_year,
)
from viewguard.plans.loads.run_log import (
    CUSTOM_ID_RANGE,
    LoadReport,
    RunLog,
    with_ids_and_timestamp,
)
from viewguard.schemas import RUN_ENTRY_SCHEMA
from viewguard.sources.csv_files import read_records
from viewguard.sources.tables import load_table

NOON = datetime(2025, 3, 11, 12)


def test_run_log_creation_and_loads_are_idempotent(spark, tmp_path):
    entries = [
        (1, NOON, "x" * 50),
        (2, NOON, "x" * 51),
        (None, NOON, "a"),
        (3, None, "a"),
    ]
    entries_df = frame(spark, entries, RUN_ENTRY_SCHEMA)
    run_log = RunLog(spark, str(tmp_path))
    assert not run_log.exists()
    assert run_log.load("first", entries_df) == LoadReport(1, 1)
    assert not run_log.create_if_missing()
    assert run_log.load("second", entries_df) == LoadReport(1, 2)
    assert RunLog(spark, str(tmp_path)).load("second", entries_df) == LoadReport(1, 2)
    assert row_multiset(run_log.read()) == {entries[0]: 2}
    assert run_log.refused.read().count() == 6


def test_run_log_creation_rejects_existing_table_with_different_schema(spark, tmp_path):
    write_file(tmp_path / "definition/columns.ddl", "name STRING")
    with pytest.raises(ValueError, match="not a run log"):
        RunLog(spark, str(tmp_path)).create_if_missing()


def test_generated_ids_are_deterministic_and_uniformly_distributed(spark):
    requests_df = spark.range(16_000).selectExpr(
        "string(id % 7) AS file_path", "id AS line_no"
    )
    entries = row_multiset(with_ids_and_timestamp(requests_df, NOON))
    assert entries == row_multiset(
        with_ids_and_timestamp(requests_df.repartition(3), NOON)
    )
    _, _, custom_ids, timestamps, user_ids = zip(*entries)
    assert set(timestamps) == {NOON}
    assert all(re.fullmatch("[0-9a-f]{10}", user_id) for user_id in user_ids)
    for bucket_counts in (
        Counter(custom_id * 16 // CUSTOM_ID_RANGE for custom_id in custom_ids),
        Counter(int(user_id[0], 16) for user_id in user_ids),
    ):
        assert bucket_counts.keys() == set(range(16))
        assert all(850 < count < 1150 for count in bucket_counts.values())


def test_run_log_preserves_history_and_appends_one_entry_per_request(
    spark, awkward_dir
):
    run_log_df = queries.run_log_stamp_and_append(spark, awkward_dir, NOON)
    history_df = load_table(spark, awkward_dir, "run_log").filter(
        "length(user_id) <= 50"
    )
    new_entries = row_multiset(run_log_df.drop("table_rows")) - row_multiset(history_df)
    assert {logged_at for _, logged_at, _ in new_entries} == {NOON}
    assert len(new_entries) == load_table(spark, awkward_dir, "run_requests").count()
    row_count = len(new_entries) + history_df.count()
    assert row_multiset(run_log_df.select("table_rows")) == {(row_count,): row_count}


def test_crash_files_are_converted_previewed_and_counted(spark, tmp_path, caplog):
    header = b"Report,Year,Month,Hour,Kind,Injured,Place,Damage,Notes"
    records = [b"0,2004,,,\x80", b"1,NA", b"2,2003,,,,,,,,extra"] + [b"3,2003"] * 11
    write_file(tmp_path / "in/a.csv", b"\n".join([header, *records, b""]))
    crash_files = CrashFiles(spark, f"{tmp_path}/out")
    with caplog.at_level(logging.INFO, "viewguard"):
        counts_df, counts_by_year = convert_and_count(
            crash_files, read_records(spark, f"{tmp_path}/in")
        )

    assert (
        collect_rows(counts_df)
        == list(counts_by_year.items())
        == [(2003, 11), (2004, 1)]
    )
    assert re.findall(r"crash record: (\d)", caplog.text) == list("0133333333")
    assert crash_files.quarantine.read().first().text == records[2].decode()
    [part_file] = Path(crash_files.location()).rglob("part-*")
    assert part_file.read_bytes().splitlines()[:2] == [
        header,
        "0,2004,,,€,,,,".encode(),
    ]


def test_each_crash_file_is_parsed_with_its_own_header(spark, tmp_path):
    write_file(tmp_path / "in/a.csv", "Id,Month,Year\n1,7,2004\n2,NA,2004\n")
    write_file(tmp_path / "in/b.csv", "Year,Id\n2004\n2005,3\n")
    write_file(tmp_path / "in/c.csv", "Id,year\n4,2004\n")
    crash_files = CrashFiles(spark, f"{tmp_path}/out")
    assert convert_and_count(crash_files, read_records(spark, f"{tmp_path}/in"))[1] == {
        2004: 3,
        2005: 1,
    }
    assert sorted(
        collect_rows(
            count_values_by_year(crash_files.table.read()).filter("crash_year = 2004")
        )
    ) == [
        (2004, "Id", 3, 2),
        (2004, "Month", 2, 1),
        (2004, "Year", 3, 3),
    ]
    assert collect_rows(crash_files.refused.read().select("reason")) == [("no Year",)]
    assert {
        part_file.read_text()
        for part_file in Path(crash_files.location()).rglob("part-*")
    } == {
        "Id,Month,Year\n1,7,2004\n2,NA,2004\n",
        'Year,Id\n"2004",\n2005,3\n',
    }


def test_unclosed_quote_does_not_drop_adjacent_records_in_either_query(spark, tmp_path):
    records = [b"Report,Year", b'1,"2003', b"2,2004", b'3,"2005"']
    archived_records = [
        ("a.csv", line_no, record) for line_no, record in enumerate(records, 1)
    ]
    data_dir = write_tables(tmp_path, crash_csv_records=archived_records)
    assert collect_rows(queries.crash_counts_by_year(spark, data_dir)) == [
        (2004, 1),
        (2005, 1),
    ]
    assert collect_rows(queries.crash_year_map(spark, data_dir)) == [
        ('{"2004":1,"2005":1}',)
    ]


def test_crash_column_types_are_inferred_from_all_values(spark, awkward_dir):
    typed_df = queries.crash_records_typed(spark, awkward_dir)
    subset_df = typed_df.filter("report IN ('1', '2')").select(
        "report", "injured", "damage"
    )
    assert [data_type for _, data_type in subset_df.dtypes] == [
        "string",
        "bigint",
        "double",
    ]
    assert row_multiset(subset_df) == {("1", 0, 12.5): 2, ("2", None, -3.0): 2}
