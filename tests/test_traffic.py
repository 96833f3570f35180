"""Tests for archiving, purging, publishing and profiling views."""

import pytest

from tests.support import (
    at,
    row_multiset,
    frame,
    collect_rows,
    view,
    view_json,
    write_file,
)
from viewguard.plans.traffic.archive import (
    HourlyArchive,
    ViewCompactor,
    purge_blocklisted,
)
from viewguard.plans.traffic.publishing import publish_views
from viewguard.plans.traffic.quality import profile_json_fields
from viewguard.plans.traffic.reports import register_view_files
from viewguard.schemas import ARRIVED_VIEW_SCHEMA, FILE_LINE_SCHEMA, TABLE_SCHEMAS
from viewguard.storage.folders import Folder

ALLOWED_VIEWS = [view(0, "good"), view(0, "good"), view(3600, None)]
BLOCKED_VIEWS = [view(3601, "bad"), view(7200, "bad")]


@pytest.fixture
def archive(spark, tmp_path):
    hourly_archive = HourlyArchive(spark, str(tmp_path))
    hourly_archive.replace_hours(
        frame(spark, ALLOWED_VIEWS + BLOCKED_VIEWS, ARRIVED_VIEW_SCHEMA)
    )
    return hourly_archive


@pytest.fixture
def blocklist(spark):
    return frame(spark, [("bad", None)], TABLE_SCHEMAS["ip_blocklist"])


def test_purge_rewrites_only_affected_partitions(spark, tmp_path, archive, blocklist):
    clean_partition_glob = f"hour={int(at(0).timestamp())}/*.parquet"
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob(clean_partition_glob)
    }
    assert sorted(collect_rows(purge_blocklisted(archive, blocklist))) == [
        (at(0), 2, 0, 2, False),
        (at(3600), 2, 1, 1, True),
        (at(7200), 1, 1, 0, True),
    ]
    assert original_mtimes == {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob(clean_partition_glob)
    }
    on_disk_df = spark.read.option("recursiveFileLookup", True).parquet(str(tmp_path))
    assert (
        row_multiset(on_disk_df)
        == row_multiset(archive.read().drop("hour"))
        == row_multiset(frame(spark, ALLOWED_VIEWS, ARRIVED_VIEW_SCHEMA))
    )
    assert purge_blocklisted(archive, blocklist).filter("rewritten").count() == 0


def test_interrupted_purge_preserves_data_and_completes_on_retry(
    spark, tmp_path, archive, blocklist
):
    def interrupt(*_):
        raise KeyboardInterrupt

    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "write_text", interrupt)
        purge_blocklisted(archive, blocklist)
    reopened = HourlyArchive(spark, str(tmp_path))
    assert reopened.read().count() == len(ALLOWED_VIEWS + BLOCKED_VIEWS)

    purge_blocklisted(reopened, blocklist)
    assert row_multiset(reopened.read().drop("hour")) == row_multiset(
        frame(spark, ALLOWED_VIEWS, ARRIVED_VIEW_SCHEMA)
    )
    assert len(reopened.superseded()) == 2


def test_compaction_partitions_by_event_date_and_quarantines_malformed_lines(
    spark, tmp_path
):
    lines = [view_json(0), view_json(86_400), '{"ts": "soon"}', "", "<html>"]
    write_file(tmp_path / "raw/2025/03/08/views", "\n".join(lines))
    compactor = ViewCompactor(spark, f"{tmp_path}/out")
    for _ in range(2):
        compactor.compact(f"{tmp_path}/raw")
        assert compactor.table.read().count() == 3
    assert sorted(
        path.split("/")[-2] for path in compactor.table.read().inputFiles()
    ) == [
        "view_day=2025-03-08",
        "view_day=2025-03-09",
        "view_day=__HIVE_DEFAULT_PARTITION__",
    ]
    [(file_path, line)] = collect_rows(compactor.quarantine.read())
    assert file_path.endswith("raw/2025/03/08/views") and line == "<html>"


def test_stream_reads_each_published_view_exactly_once(spark, tmp_path):
    views_df = frame(
        spark,
        [view(1.9, ""), (None, None, None, None, "a", at(0))],
        ARRIVED_VIEW_SCHEMA,
    )
    publish_views(views_df, f"{tmp_path}/feed", "march")
    feed = publish_views(views_df, f"{tmp_path}/feed", "march")
    writer = feed.read_stream().writeStream.trigger(availableNow=True)
    writer.start(
        f"{tmp_path}/copy", checkpointLocation=f"{tmp_path}/state"
    ).awaitTermination()
    assert dict(collect_rows(spark.read.parquet(f"{tmp_path}/copy"))) == {
        "none": '{"device_id":"NULL","device_type":"other","item_id":"7",'
        '"ts":"2025-03-08T00:00:01Z","user_ip":""}',
        "a": '{"device_id":null,"device_type":null,"item_id":null,"ts":null,"user_ip":"a"}',
    }
    assert feed.read().count() == 2


def test_registered_view_files_are_queryable_with_sql(spark, tmp_path):
    write_file(tmp_path / "a/b", view_json(5, "a", extra=1))
    register_view_files(spark, str(tmp_path))
    assert collect_rows(spark.sql("SELECT * FROM views_view")) == [
        ("NULL", "other", "7", at(5), "a")
    ]


def test_profile_json_fields_uses_last_value_of_duplicate_key(spark):
    line = '{"a": 1, "b": "true", "a": null, "c": 1e999, "b": "{", "d": {"a": "x"}}'
    profile_df = profile_json_fields(frame(spark, [("f", 1, line)], FILE_LINE_SCHEMA))
    assert sorted(
        collect_rows(profile_df.select("field_name", "json_type", "line_count"))
    ) == [
        ("a", "null", 1),
        ("b", "string", 1),
        ("c", "number", 1),
        ("d", "object", 1),
    ]
