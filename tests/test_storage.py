"""Tests for table consistency under failures, retries and concurrent reads."""

from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit, raise_error, when

from tests.support import row_multiset, collect_rows, write_file
from viewguard.storage.folders import Folder
from viewguard.storage.scratch import materialize, new_scratch_path, temporary_scratch
from viewguard.storage.tables import AppendLog, BucketedLog, KeyedTable, SnapshotTable


def make_failing_df(spark):
    return spark.range(8, numPartitions=8).select(
        when(col("id") == 7, raise_error("task lost")).otherwise(col("id")).alias("id")
    )


def test_snapshot_reader_is_isolated_from_later_writes(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id BIGINT")
    assert table.read().count() == 0
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.select((col("id") + 10).alias("id")))
    assert row_multiset(snapshot_df) == {(0,): 1, (1,): 1}
    assert row_multiset(table.read()) == {(10,): 1, (11,): 1}


def test_snapshot_replace_skips_duplicate_and_stale_versions(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id BIGINT")
    assert table.replace(spark.range(1), version=5)
    assert not table.replace(spark.range(2), version=5)
    assert not table.replace(spark.range(3), version=4)
    assert (table.versions.latest(), table.read().count()) == (5, 1)


def test_failed_writes_commit_no_rows(spark, tmp_path):
    table = SnapshotTable(spark, f"{tmp_path}/table", "id BIGINT")
    log = AppendLog(spark, f"{tmp_path}/log", "id BIGINT")
    table.replace(spark.range(1))
    with pytest.raises(Exception, match="task lost"):
        table.replace(make_failing_df(spark))
    with pytest.raises(Exception, match="task lost"):
        log.append(0, make_failing_df(spark))
    assert (table.read().count(), log.read().count()) == (1, 0)
    assert log.append(0, spark.range(3)) == 3


def test_log_append_is_idempotent_per_load_id(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path), "id BIGINT")
    load_ids = [0, 0, "a/../b c", "a/../b c", "_x"]
    assert [log.append(load_id, spark.range(2)) for load_id in load_ids] == [
        2,
        0,
        2,
        0,
        2,
    ]
    assert (log.read().count(), log.read("a/../b c").count(), log.read(9).count()) == (
        6,
        2,
        0,
    )


def test_retry_completes_partially_moved_load(spark, tmp_path):
    def move_one_file_then_fail(folder, source, name):
        first_file = min(Path(source).glob("part-*"))
        Path(folder.child(name)).mkdir()
        first_file.rename(Path(folder.child(name)) / first_file.name)
        raise OSError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "take_in", move_one_file_then_fail)
        AppendLog(spark, str(tmp_path), "id BIGINT").append(
            0, spark.range(9, numPartitions=3)
        )
    log = AppendLog(spark, str(tmp_path), "id BIGINT")
    for _ in range(2):
        log.append(0, spark.range(9, numPartitions=2))
        assert sorted(collect_rows(log.read())) == list(zip(range(9)))


def test_log_enforces_declared_schema(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path), "id BIGINT")
    log.append(0, spark.range(1).selectExpr("'unused' AS note", "int(id) AS id"))
    assert spark.read.parquet(*log.read().inputFiles()).dtypes == [("id", "bigint")]
    with pytest.raises(AnalysisException):
        log.append(1, spark.range(1).selectExpr("'text' AS id"))


@pytest.mark.parametrize(
    ("retention", "kept"),
    [(timedelta(0), [0, 3]), (timedelta(hours=1), [0, 1, 2, 3]), (None, [0, 1, 2, 3])],
)
def test_writer_removes_only_its_own_expired_versions(spark, tmp_path, retention, kept):
    SnapshotTable(spark, str(tmp_path), "id BIGINT").replace(spark.range(1))
    table = SnapshotTable(spark, str(tmp_path), "id BIGINT", retention=retention)
    for _ in range(3):
        table.replace(table.read())
    assert table.versions.numbers() == kept
    assert len(list((tmp_path / "data").glob("v*"))) == len(kept)


def test_version_is_visible_only_after_commit_marker_is_written(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(Folder, "take_in")
    writer, reader = (
        KeyedTable(spark, str(tmp_path), "id BIGINT", "id") for _ in range(2)
    )
    writer.upsert(spark.range(3))
    conflicting_commit, commit = (
        writer.stage_replacement(spark.range(size)) for size in (0, 5)
    )
    assert reader.read().count() == 3
    commit()
    assert (reader.read().count(), reader.read_at(0).count()) == (5, 3)
    with pytest.raises(FileExistsError):
        conflicting_commit()


def test_keyed_table_compacts_small_layers_without_rewriting_base(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "id BIGINT, turn INT", "id", retention=timedelta(0)
    )
    expected = {}
    for version, (start, end) in enumerate(
        [(0, 1000), (0, 4), (2, 6), (998, 1002), (0, 0), (3, 5)]
    ):
        table.upsert(
            spark.range(start, end).withColumn("turn", lit(version)), version=version
        )
        expected |= dict.fromkeys(range(start, end), version)
    table.upsert(spark.range(9).withColumn("turn", lit(-1)), version=5)
    assert sorted(collect_rows(table.read())) == sorted(expected.items())
    assert table.versions.numbers() == [0, 3, 5]


def test_bucketed_log_scans_only_requested_buckets(spark, tmp_path):
    log = BucketedLog(spark, str(tmp_path), "id BIGINT")
    df = spark.range(30).withColumn("bucket", col("id") % 3 - 1)
    assert sorted(log.append(0, df)) == sorted(log.append(0, df.limit(1))) == [-1, 0, 1]
    assert log.append(1, df.filter("bucket = 1")) == [1]
    assert (log.read([1, 7]).count(), len(log.read([1, 7]).inputFiles())) == (20, 2)
    assert log.read([]).count() == 0


def test_empty_load_leaves_no_file(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path), "id BIGINT")
    assert log.append(0, spark.range(9).filter("id > 9")) == 0
    assert not [path for path in tmp_path.rglob("*") if path.is_file()]


def test_folder_removes_only_what_it_published(spark, tmp_path):
    write_file(tmp_path / "theirs/data", "keep")
    folder = Folder(spark, str(tmp_path))
    folder.publish("ours", lambda path: write_file(Path(path) / "data", "new"))
    assert not folder.publish(
        "theirs", lambda path: write_file(Path(path) / "data", "new")
    )
    for name in ("theirs", "ours", ""):
        folder.discard_own(name)
    assert folder.names() == ["theirs"]
    assert folder.read_text("theirs/data") == "keep"


def test_temporary_scratch_removes_only_paths_created_in_scope(spark):
    outer_df = materialize(spark.range(3), "lasting")
    with temporary_scratch(spark):
        temp_folder = Folder(spark, new_scratch_path(spark, "passing"))
        temp_folder.write_text("note", "text")
    assert not temp_folder.exists()
    assert materialize(outer_df, "later").count() == 3


def mock_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_paths_use_shared_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs://cluster/shared/"})
    assert new_scratch_path(session, "a").startswith(
        "hdfs://cluster/shared/viewguard/a-"
    )
    assert new_scratch_path(session, "a") != new_scratch_path(session, "a")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_cluster_session({}), "a")
