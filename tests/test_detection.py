"""Test the rate rule, the detection jobs that persist its results, and the blocklist store."""

from datetime import date

from tests.support import (
    at,
    row_multiset,
    frame,
    collect_rows,
    view,
    view_json,
    write_file,
)
from viewguard.plans.blocklist.history import build_entry_versions
from viewguard.plans.blocklist.store import Blocklist
from viewguard.plans.detection.detector import (
    DailyDetector,
    DetectionRun,
    detect_and_block,
)
from viewguard.plans.detection.rate_rule import compute_address_activity
from viewguard.schemas import ARRIVED_VIEW_SCHEMA, TABLE_SCHEMAS
from viewguard.sources.tables import load_tables


def test_rate_rule_boundary_conditions(spark):
    views = [view(second, "fast") for second in (0, 1, 2)]
    views += [view(second, None) for second in (0, 1, 2)]
    views += [view(second, "exactly one") for second in (0, 2)]
    views += [view(0.5, "one second")] * 50
    views += [view(0, "no item"), view(1, "no item"), view(2, "no item", item=None)]
    views += [
        view(0.9, "floored"),
        view(1.1, "floored"),
        view(0, "untimed", delay=None),
    ]
    assert set(
        collect_rows(compute_address_activity(frame(spark, views, ARRIVED_VIEW_SCHEMA)))
    ) == {
        ("fast", 3, 2, 1.5, True),
        (None, 3, 2, 1.5, False),
        ("exactly one", 2, 2, 1.0, False),
        ("one second", 50, 0, None, False),
        ("no item", 2, 2, 1.0, False),
        ("floored", 2, 1, 2.0, True),
        ("untimed", 1, None, None, False),
    }


def test_detection_from_files_upserts_entries_idempotently(spark, tmp_path):
    for hour in (0, 1):
        lines = [view_json(hour, ip) for ip in ("listed", "new", "new", None)]
        write_file(tmp_path / f"raw/2025/{hour}/views", "\n".join([*lines, "", "oops"]))
    write_file(
        tmp_path / "raw/2024/views",
        "\n".join(view_json(n, "elsewhere") for n in (0, 1)),
    )
    blocklist = Blocklist(spark, f"{tmp_path}/blocklist")
    blocklist.put(
        frame(
            spark, [("listed", "note"), ("old", "note")], TABLE_SCHEMAS["ip_blocklist"]
        )
    )

    assert detect_and_block(
        spark, f"{tmp_path}/raw", "2025", blocklist, 4
    ) == DetectionRun(10, 0)
    for _ in range(2):
        assert detect_and_block(
            spark, f"{tmp_path}/raw", "/2025", blocklist
        ) == DetectionRun(10, 2)
        assert sorted(collect_rows(blocklist.read().drop("last_put_id"))) == [
            ("listed", None),
            ("new", None),
            ("old", "note"),
        ]


def test_daily_detection_resumes_without_reloading_days(spark, tmp_path):
    first_day = [view(second, "burst") for second in (0, 1, 2)] + [
        view(86_399, "midnight")
    ]
    second_day = [view(86_400, "midnight"), view(90_000, "burst")]
    views_df = frame(spark, first_day + second_day, ARRIVED_VIEW_SCHEMA)
    assert DailyDetector(spark, str(tmp_path)).load_day(views_df, date(2025, 3, 8))

    resumed = DailyDetector(spark, str(tmp_path))
    assert resumed.catch_up(frame(spark, second_day, ARRIVED_VIEW_SCHEMA)) == [
        date(2025, 3, 9)
    ]
    assert not resumed.load_day(views_df, date(2025, 3, 9))
    assert resumed.catch_up(views_df) == []
    assert sorted(collect_rows(resumed.verdicts())) == [
        ("burst", 4, at(0), at(90_000), False, date(2025, 3, 8)),
        ("midnight", 2, at(86_399), at(86_400), True, date(2025, 3, 9)),
    ]


def test_incremental_runs_within_a_day_match_single_run(spark, tmp_path):
    early_views = [view(-5, "steady")] + [
        view(second, "calms down") for second in (0, 1, 2)
    ]
    later_views = [view(500, "calms down"), view(2, "steady")]
    later_views += [view(9000 + n / 10, "late burst") for n in range(100)]
    for rows in (early_views, early_views + later_views):
        DailyDetector(spark, str(tmp_path)).catch_up(
            frame(spark, rows, ARRIVED_VIEW_SCHEMA)
        )
    assert sorted(collect_rows(DailyDetector(spark, str(tmp_path)).verdicts())) == [
        ("calms down", 4, at(0), at(500), False, None),
        ("late burst", 100, at(9000), at(9009), True, date(2025, 3, 8)),
        ("steady", 2, at(-5), at(2), False, None),
    ]


def test_multi_day_backfill_reads_each_view_once(spark, tmp_path):
    rows = [view(86_400 * day, ip) for day in range(4) for ip in ("a", None)]
    rows_read = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    detector = DailyDetector(spark, str(tmp_path))
    views_df = frame(spark, rows, ARRIVED_VIEW_SCHEMA).mapInArrow(
        count_reads, ARRIVED_VIEW_SCHEMA
    )
    assert len(detector.catch_up(views_df)) == 4
    assert rows_read.value == len(rows)
    assert collect_rows(detector.verdicts()) == [
        ("a", 4, at(0), at(3 * 86_400), False, None)
    ]


def test_daily_versions_resume_after_uncommitted_write(spark, tmp_path):
    entries_df = frame(spark, [("a", "old")], TABLE_SCHEMAS["ip_blocklist"])
    rows = [(2, at(0), "a", None), (1, at(0), "a", "lost"), (3, at(86_400), "b", "new")]
    puts_df = frame(
        spark,
        [*rows, (4, at(200_000), None, "no address")],
        TABLE_SCHEMAS["blocklist_puts"],
    )
    interrupted = Blocklist(spark, str(tmp_path))
    assert interrupted.publish_days(entries_df, puts_df.filter("put_id < 3")) == [
        date(2025, 3, 8)
    ]
    interrupted.stage_replacement(entries_df.limit(0))

    resumed = Blocklist(spark, str(tmp_path))
    assert resumed.publish_days(entries_df, puts_df) == [date(2025, 3, 9)]
    assert resumed.publish_days(entries_df, puts_df) == []
    assert set(collect_rows(resumed.read_all_versions())) == {
        (0, None, "a", "old", False),
        (1, date(2025, 3, 8), "a", None, False),
        (2, date(2025, 3, 9), "a", None, True),
        (2, date(2025, 3, 9), "b", "new", True),
    }


def test_puts_are_idempotent_and_match_version_history(spark, awkward_dir):
    entries_df, puts_df = load_tables(
        spark, awkward_dir, "ip_blocklist", "blocklist_puts"
    )
    blocklist = Blocklist.working_copy(entries_df)
    blocklist.apply_puts(puts_df)
    first_result = row_multiset(blocklist.read())
    blocklist.apply_puts(puts_df)
    assert row_multiset(blocklist.read()) == first_result

    current_df = build_entry_versions(entries_df, puts_df).filter("valid_to IS NULL")
    assert row_multiset(current_df.select(entries_df.columns)) == row_multiset(
        blocklist.read().select(entries_df.columns)
    )
