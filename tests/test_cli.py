"""Test the CLI end to end on the local filesystem."""

import json

import pytest

from tests.support import (
    row_multiset,
    encode_base64,
    frame,
    collect_rows,
    view,
    view_json,
    write_file,
)
from viewguard.catalog import QUERIES
from viewguard.cli import main
from viewguard.plans.blocklist.store import Blocklist
from viewguard.schemas import ARRIVED_VIEW_SCHEMA
from viewguard.streaming.alerting import SurgeAlerter


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args], spark)
        return capsys.readouterr().out.splitlines()

    return run_cli


def test_list_describes_every_job(run):
    assert [line.partition(": ")[0] for line in run("list")] == list(QUERIES)


def test_run_writes_output(spark, run, sample_dir, tmp_path):
    run("run", "suspicious_ips", sample_dir, "--output", tmp_path / "out")
    assert spark.read.parquet(f"{tmp_path}/out").count() > 0


def test_detect_filter_and_report_end_to_end(run, tmp_path):
    write_file(
        tmp_path / "raw/day/views", "\n".join(view_json(n, "fast") for n in (0, 1))
    )
    records = [
        {"kinesis": {"data": encode_base64(view_json(5, ip))}}
        for ip in ("fast", "slow")
    ]
    write_file(
        tmp_path / "stream/1.json", json.dumps({"batch_id": 1, "records": records})
    )

    [summary] = run("detect", tmp_path / "raw", "day", tmp_path / "list")
    assert json.loads(summary) == {"views_read": 2, "addresses_flagged": 1}
    run("filter-views", tmp_path / "stream", tmp_path / "job", tmp_path / "list")
    assert run("report-devices", tmp_path / "job/lines") == [
        '{"device_type":"other","views":1}'
    ]


def test_missing_blocklist_exits_with_error(run, tmp_path):
    with pytest.raises(SystemExit, match="no blocklist"):
        run("filter-views", tmp_path, tmp_path / "job", tmp_path / "mistyped")


def test_alerts_from_handler_events(spark, run, tmp_path):
    records = [
        {"data": encode_base64(f'{{"item_id":7,"items_count":{count}}}')}
        for count in (1, 2)
    ]
    write_file(
        tmp_path / "events/1", json.dumps({"invocationId": "i", "records": records})
    )
    run("alert", tmp_path / "events", tmp_path / "job", "--handler-events")
    outbox_df = SurgeAlerter(spark, f"{tmp_path}/job").outbox.read()
    assert collect_rows(outbox_df) == [
        ("i", 2, 7, 2, "Rate Alarm", "7 has too many views")
    ]


def test_alert_consumes_finished_count_stream(spark, run, tmp_path):
    frame(spark, [view(0), view(1), view(2)], ARRIVED_VIEW_SCHEMA).write.json(
        f"{tmp_path}/views"
    )
    run(
        "count-views",
        tmp_path / "views",
        tmp_path / "counter",
        "--envelopes",
        "--finish",
    )
    run(
        "alert", tmp_path / "counter/envelopes", tmp_path / "job", "--format", "parquet"
    )
    outbox_df = SurgeAlerter(spark, f"{tmp_path}/job").outbox.read()
    assert row_multiset(outbox_df.select("items_count")) == {(2,): 1, (3,): 1}


def test_filter_records_consumes_published_views(spark, run, tmp_path):
    frame(spark, [view(0, "a"), view(0, "b")], ARRIVED_VIEW_SCHEMA).write.parquet(
        f"{tmp_path}/views"
    )
    Blocklist(spark, f"{tmp_path}/list").put(
        frame(spark, [("a",)], "suspicious_ip STRING")
    )
    run("publish", tmp_path / "views", tmp_path / "feed", "first")
    run("filter-records", tmp_path / "feed", tmp_path / "job", tmp_path / "list")
    assert run("report-devices", tmp_path / "job/lines") == [
        '{"device_type":"other","views":1}'
    ]
