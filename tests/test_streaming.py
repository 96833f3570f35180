"""Tests that streaming results are unaffected by batch boundaries, restarts and replays."""

import random
from collections import Counter
from contextlib import contextmanager
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    get_json_object,
    input_file_name,
    lit,
    sequence,
    size,
)

from tests.awkward import make_edge_case_tables
from tests.support import (
    FileStreamFeed,
    assert_matches_sql,
    at,
    row_multiset,
    encode_base64,
    frame,
    make_df_with_read_counter,
    collect_rows,
    session_setting,
    view,
    view_json,
    view_record,
    write_file,
)
from viewguard.functions.clock import MAX_EPOCH_SECONDS
from viewguard.plans.blocklist.store import Blocklist
from viewguard.plans.detection.rate_rule import activity_span_seconds
from viewguard.plans.loads.run_log import RunLog
from viewguard.plans.traffic.publishing import (
    RECORD_SCHEMA,
    to_keyed_records,
    publish_views,
)
from viewguard.schemas import ARRIVED_VIEW_SCHEMA, TABLE_SCHEMAS, VIEW_ENVELOPE_SCHEMA
from viewguard.sources.envelopes import decode_count_records
from viewguard.sources.tables import load_table
from viewguard.storage.folders import Folder
from viewguard.storage.tables import AppendLog
from viewguard.storage.versions import VersionStore
from viewguard.streaming import sql
from viewguard.streaming.addresses import BurstReporter, StreamingRateDetector
from viewguard.streaming.alerting import CooldownAlerter, SurgeAlerter, ViewAlerter
from viewguard.streaming.chains import count_then_alert, publish_then_filter
from viewguard.streaming.counting import (
    ArrivalCounter,
    CountPublisher,
    EventTimeCounter,
    TrendingItemRanker,
    TumblingCounter,
)
from viewguard.streaming.delivery import AlertSender
from viewguard.streaming.filtering import (
    EnvelopeFilter,
    LiveBlocklistFilter,
    RecordFilter,
)
from viewguard.streaming.loading import ArrivalLoader, read_request_stream
from viewguard.streaming.records import RecordDeduplicator
from viewguard.streaming.reporting import DeviceTotalsReporter

# Job class -> (input table, output attribute, SQL query for the expected result).
JOBS = {
    ArrivalCounter: ("item_views", "counts", sql.STREAM_ITEM_VIEW_COUNTS),
    EventTimeCounter: ("item_views", "counts", sql.STREAM_ITEM_TRAILING_COUNT),
    TumblingCounter: ("item_views", "counts", sql.STREAM_ITEM_TUMBLING_COUNTS),
    TrendingItemRanker: ("item_views", "rankings", sql.STREAM_TRENDING_ITEMS),
    CooldownAlerter: ("item_views", "waits", sql.STREAM_ALERT_COOLDOWN),
    BurstReporter: ("item_views", "bursts", sql.STREAM_IP_BURSTS),
    StreamingRateDetector: ("item_views", "report", sql.STREAM_DETECT_AND_BLOCK),
    LiveBlocklistFilter: ("item_views", "forwarded", sql.STREAM_LIVE_BLOCKLIST_FILTER),
    DeviceTotalsReporter: ("item_views", "report", sql.STREAM_DEVICE_TYPE_TOTALS),
    EnvelopeFilter: ("view_batches", "forwarded", sql.STREAM_FILTER_BLOCKED_VIEWS),
    RecordDeduplicator: ("view_batches", "records", sql.STREAM_DEDUPE_RECORDS),
    ViewAlerter: ("view_batches", "alerts", sql.STREAM_VIEWS_TO_ALERTS),
    SurgeAlerter: ("count_batches", "outbox", sql.STREAM_SURGE_ALERTS),
}
ORDER_SENSITIVE_JOBS = list(JOBS)[:7]


@pytest.fixture
def open_job(spark, awkward_dir, tmp_path):
    """Return a factory that creates new job instances on the same path to simulate restarts."""
    table_loader = partial(partial, load_table, spark, awkward_dir)
    job_args = {
        TrendingItemRanker: [table_loader("ip_blocklist")],
        DeviceTotalsReporter: [table_loader("ip_blocklist")],
        EnvelopeFilter: [table_loader("ip_blocklist")],
        ViewAlerter: [table_loader("ip_blocklist")],
        LiveBlocklistFilter: [
            table_loader("ip_blocklist"),
            table_loader("blocklist_puts"),
        ],
        StreamingRateDetector: [Blocklist(spark, f"{tmp_path}/blocklist")],
    }
    return lambda job_cls, **options: job_cls(
        spark, f"{tmp_path}/job", *job_args.get(job_cls, []), **options
    )


@pytest.fixture
def views_feed(spark, tmp_path):
    return FileStreamFeed(spark, tmp_path / "feed", ARRIVED_VIEW_SCHEMA)


def assert_final_result(job, data_dir):
    _, output_attr, expected_sql = JOBS[type(job)]
    result = getattr(job, output_attr)
    assert_matches_sql(
        result() if callable(result) else result.read(), data_dir, expected_sql
    )


@contextmanager
def crashing_after_a_write(error):
    """Inject a failure right after a load or version is committed and expect ``error``."""

    def with_crash(write):
        def write_then_crash(*args):
            write(*args)
            raise OSError("power cut")

        return write_then_crash

    with pytest.MonkeyPatch.context() as patch, pytest.raises(error, match="power cut"):
        patch.setattr(Folder, "take_in", with_crash(Folder.take_in))
        patch.setattr(VersionStore, "publish", with_crash(VersionStore.publish))
        yield


@pytest.mark.parametrize("kind", JOBS)
def test_job_recovers_from_crash_with_ties_split_across_batches(
    spark, awkward_dir, tmp_path, open_job, kind
):
    table_name = JOBS[kind][0]
    rows = make_edge_case_tables()[table_name]
    split_index = len(rows) * 3 // 4
    if table_name == "item_views":
        rows = sorted(rows, key=lambda row: row[-1])
        split_index = [row[-1] for row in rows].index(at(120)) + 3
        assert rows[split_index - 1][-1] == rows[split_index][-1]
    elif table_name == "view_batches":
        rows, split_index = sorted(rows, key=lambda row: row[0]), 5
    feed = FileStreamFeed(spark, tmp_path / "feed", TABLE_SCHEMAS[table_name])

    feed.send(rows[:split_index])
    with crashing_after_a_write(StreamingQueryException):
        open_job(kind).catch_up(feed.stream)
    open_job(kind).catch_up(feed.stream)
    feed.send(rows[split_index:])
    open_job(kind).catch_up(feed.stream)
    for _ in range(2):
        open_job(kind).finish()
    assert_final_result(open_job(kind), awkward_dir)


@pytest.mark.parametrize("kind", ORDER_SENSITIVE_JOBS)
def test_out_of_order_input_within_allowed_lateness_gives_same_result(
    awkward_dir, views_feed, open_job, kind
):
    rng = random.Random(8)
    batches = [[], [], [], []]
    for row in make_edge_case_tables()["item_views"]:
        delivery_seconds = (row[-1] - at(0)).total_seconds() + rng.uniform(0, 45)
        batches[sum(delivery_seconds > cutoff for cutoff in (70, 110, 150))].append(row)
    job = open_job(kind, max_disorder_seconds=45)
    for batch in batches:
        views_feed.send(batch)
        job.catch_up(views_feed.stream)
    job.finish()
    assert_final_result(job, awkward_dir)


def test_committed_batch_is_not_reapplied(spark, open_job):
    first_df = frame(spark, [view(0), view(1)], ARRIVED_VIEW_SCHEMA)
    second_df = frame(spark, [view(2, item=None)], ARRIVED_VIEW_SCHEMA)
    for batch_id, batch_df in [(0, first_df), (0, first_df), (1, second_df)]:
        open_job(ArrivalCounter).process(batch_df, batch_id)
    assert sorted(collect_rows(open_job(ArrivalCounter).counts.read())) == [
        (7, at(0), 1),
        (7, at(1), 2),
    ]
    with pytest.raises(RuntimeError, match="older than the job's memory"):
        open_job(ArrivalCounter).process(first_df, 0)


def test_counter_sorts_output_evicts_state_and_quarantines_out_of_order_rows(
    spark, views_feed, open_job
):
    job = open_job(ArrivalCounter)
    views_feed.send(
        [view(second) for second in (0, 0, 60, 61, 122)] + [view(60, item="1")]
    )
    job.catch_up(views_feed.stream)
    files = sorted(job.counts.read().inputFiles())
    assert [
        row for file in files for row in collect_rows(spark.read.parquet(file))
    ] == [
        (7, at(0), 2),
        (7, at(0), 2),
        (7, at(60), 3),
        (1, at(60), 1),
        (7, at(61), 2),
    ]
    views_feed.send([view(121), view(500)])
    job.catch_up(views_feed.stream)
    assert collect_rows(job.out_of_order.read()) == [("7", at(121))]
    assert job.recall()[1]["instants"].count() == 1
    assert len(Folder(spark, f"{job.path}/memory/data").names()) == 1


def test_future_event_time_does_not_mark_other_views_late(views_feed, open_job):
    job = open_job(EventTimeCounter)
    for batch in (
        [view(0, delay=-9000)],
        [view(10, delay=5), view(11, delay=6), view(99)],
    ):
        views_feed.send(batch)
        job.catch_up(views_feed.stream)
    assert collect_rows(job.counts.read()) == [(7, at(5), 1)]
    assert collect_rows(job.late.read()) == [view(11, delay=6)]
    assert job.recall()[1]["seconds"].count() == 2


def test_cooldown_alerter_alerts_immediately_and_reports_after_cooldown(
    views_feed, open_job
):
    job = open_job(CooldownAlerter)
    views_feed.send([view(second) for second in (0, 1, 2)])
    job.catch_up(views_feed.stream)
    assert collect_rows(job.outbox.read()) == [
        (7, at(1), 2, "Rate Alarm", "7 has too many views")
    ]
    assert job.waits.read().count() == 0

    views_feed.send([view(second) for second in (299, 300, 301, 302)])
    open_job(CooldownAlerter).catch_up(views_feed.stream)
    assert sorted(collect_rows(job.outbox.read().select("sent_at"))) == [
        (at(1),),
        (at(301),),
    ]
    assert collect_rows(job.waits.read()) == [(7, at(1), 2, 2)]


def test_burst_is_emitted_on_close_and_evicted_from_state(views_feed, open_job):
    job = open_job(BurstReporter, min_views=3)
    views_feed.send([view(0), view(10, item="8"), view(20), view(30, None)])
    job.catch_up(views_feed.stream)
    assert job.bursts.read().count() == 0
    views_feed.send([view(30), view(40.001, None)])
    job.catch_up(views_feed.stream)
    assert collect_rows(job.bursts.read()) == [("10.0.0.1", at(0), at(30), 4, 2)]
    assert job.recall()[1]["open"].count() == 0


def test_rate_detector_blocks_ips_mid_stream(spark, tmp_path, views_feed, open_job):
    job = open_job(StreamingRateDetector)
    views_feed.send(
        [view(0, "a"), view(1, "a"), view(2, "a"), view(2, "b"), view(9, "b")]
    )
    job.catch_up(views_feed.stream)
    assert collect_rows(Blocklist(spark, f"{tmp_path}/blocklist").read()) == [
        ("a", None, None)
    ]
    assert sorted(collect_rows(job.forwarded.read())) == [
        view(0, "a"),
        view(1, "a"),
        view(2, "b"),
    ]


def test_small_batch_writes_totals_only_for_updated_ips(spark, tmp_path, open_job):
    job = open_job(StreamingRateDetector)
    large_batch_df = frame(spark, [view(0)], ARRIVED_VIEW_SCHEMA).withColumn(
        "user_ip", explode(sequence(lit(1), lit(100_000)).cast("array<string>"))
    )
    job.process(
        large_batch_df.union(frame(spark, [view(1, None)], ARRIVED_VIEW_SCHEMA)), 0
    )
    existing_files = set(tmp_path.rglob("*.parquet"))
    small_batch = [view(9, str(number)) for number in range(1, 11)] + [view(10, None)]
    job.process(frame(spark, small_batch, ARRIVED_VIEW_SCHEMA), 1)
    new_files = set((tmp_path / "job/totals").rglob("*.parquet")) - existing_files
    assert spark.read.parquet(*map(str, new_files)).count() == 10
    assert row_multiset(job.totals.read().select("views")) == {(1,): 99_990, (2,): 10}


@pytest.mark.parametrize("broadcast_threshold", ["10m", "-1"])
def test_rate_detector_aggregates_batch_once(spark, open_job, broadcast_threshold):
    job = open_job(StreamingRateDetector)
    job.process(frame(spark, [view(0, "a"), view(1, "a")], ARRIVED_VIEW_SCHEMA), 0)
    batch_df, get_scan_count = make_df_with_read_counter(
        spark, [view(2, "a"), view(3, None), view(4, "b")], ARRIVED_VIEW_SCHEMA
    )
    with session_setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_threshold
    ):
        job.process(batch_df, 1)
    assert collect_rows(job.report()) == [("a", at(1), 2, 1, 1)]
    # One scan each for the time range, totals, suspect views, forwarded views and pending views.
    assert get_scan_count() <= 5


def test_rate_detector_aggregates_across_time_buckets_with_nulls_and_duplicates(
    spark, open_job
):
    job = open_job(StreamingRateDetector)
    allowed_views = [
        view(599, "a", item=None),
        *[view(600, "a")] * 2,
        *[view(600, None)] * 3,
    ]
    allowed_views += [
        view(601, None),
        view(601, "", delay=None),
        view(1900, "", delay=None),
    ]
    for batch_id, rows in enumerate([[], [*allowed_views, view(1300, "a")]]):
        job.process(frame(spark, rows, ARRIVED_VIEW_SCHEMA), batch_id)
    job.finish()
    assert collect_rows(job.report()) == [("a", at(600), 2, 1, 1)]
    assert row_multiset(job.forwarded.read()) == Counter(allowed_views)
    totals_df = job.totals.read().select(
        "user_ip", "views", "number_of_events", activity_span_seconds()
    )
    assert row_multiset(totals_df) == {("a", 4, 3, 701): 1, ("", 2, 2, None): 1}


def test_running_filter_applies_blocklist_updates_and_writes_no_empty_files(
    spark, tmp_path
):
    blocklist = Blocklist(spark, f"{tmp_path}/blocklist")
    feed = FileStreamFeed(spark, tmp_path / "feed", VIEW_ENVELOPE_SCHEMA)
    job = EnvelopeFilter(spark, f"{tmp_path}/job", blocklist.read)
    line = view_json(0, "a", campaign={"id": 1})
    # Synthetic bad payloads: invalid base64, invalid JSON, missing IP.
    invalid_payloads = ["%", encode_base64("?"), encode_base64("{}")]
    records = [
        view_record(data) for data in (encode_base64(line + "\r\n"), *invalid_payloads)
    ]

    feed.send([(1, records)])
    query = job.start(feed.stream)
    try:
        query.processAllAvailable()
        blocklist.put(frame(spark, [("a",)], "suspicious_ip STRING"))
        feed.send([(2, records)])
        while not job.quarantine.has(1):
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    file_contents = [
        path.read_text() for path in (tmp_path / "job/lines").rglob("part-*")
    ]
    assert "".join(file_contents) == line + "\n"
    assert len(job.lines.folder.names()) == 1
    assert row_multiset(job.quarantine.read().select("status")) == {
        ("unreadable",): 4,
        ("no_ip",): 2,
    }


def test_blocklist_put_applies_from_its_timestamp_without_restart(
    spark, tmp_path, views_feed
):
    puts = AppendLog(spark, f"{tmp_path}/puts", TABLE_SCHEMAS["blocklist_puts"])
    job = LiveBlocklistFilter(
        spark,
        f"{tmp_path}/job",
        Blocklist(spark, f"{tmp_path}/blocklist").read,
        puts.read,
    )
    views_feed.send([view(0, "a")])
    query = job.start(views_feed.stream)
    try:
        query.processAllAvailable()
        puts.append(
            0, frame(spark, [(1, at(2), "a", None)], TABLE_SCHEMAS["blocklist_puts"])
        )
        views_feed.send([view(1, "a"), view(2, "a"), view(3, None)])
        while not job.quarantine.has(1):
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(collect_rows(job.forwarded.read())) == [view(0, "a"), view(1, "a")]


def test_view_alerter_deduplicates_redeliveries_after_restart(spark, tmp_path):
    feed = FileStreamFeed(spark, tmp_path / "feed", VIEW_ENVELOPE_SCHEMA)
    data = encode_base64(view_json(0))
    first_batch = [
        view_record(data, "1", 0),
        view_record("%", "2", 1),
        view_record(data, None, 2),
    ]
    second_batch = [
        view_record(data, "1", 30),
        view_record(data, "3", 60),
        view_record(data, "4", 999),
    ]
    for batch_id, records in enumerate([first_batch, second_batch]):
        feed.send([(batch_id, records)])
        job = ViewAlerter(
            spark, f"{tmp_path}/job", Blocklist(spark, f"{tmp_path}/blocklist").read
        )
        job.catch_up(feed.stream)
    assert collect_rows(job.outbox.read()) == [
        ("3", 7, at(60), 2, "Rate Alarm", "7 has too many views")
    ]
    assert sorted(
        collect_rows(job.quarantine.read().select("record_no", "status"))
    ) == [
        (2, "unreadable"),
        (3, "no_sequence_number"),
    ]


def test_view_alerter_counts_late_records_even_after_max_arrival_time(spark, tmp_path):
    feed = FileStreamFeed(spark, tmp_path / "feed", VIEW_ENVELOPE_SCHEMA)
    job = ViewAlerter(
        spark, f"{tmp_path}/job", Blocklist(spark, f"{tmp_path}/blocklist").read
    )
    max_arrival_offset = MAX_EPOCH_SECONDS - at(0).timestamp()
    for batch_id, arrivals in enumerate(
        [(0, 10, 500, max_arrival_offset), (9, 440), (-1,)]
    ):
        feed.send(
            [
                (
                    batch_id,
                    [
                        view_record(encode_base64(view_json(0)), str(n), n)
                        for n in arrivals
                    ],
                )
            ]
        )
        job.catch_up(feed.stream)
    columns = ["sequence_number", "items_count"]
    sent_alerts = sorted(collect_rows(job.outbox.read().select(columns)))
    assert sent_alerts == [("0", 2), ("10", 2), ("500", 2), ("9", 2)]
    assert dict(collect_rows(job.alerts().select(columns))) == {
        "0": 2,
        "9": 3,
        "10": 4,
        "500": 2,
    }


def test_deduplicator_excludes_payloads_from_state_store(spark, tmp_path):
    feed = FileStreamFeed(spark, tmp_path / "feed", VIEW_ENVELOPE_SCHEMA)
    feed.send([(1, [view_record(data) for data in ("payload", "payload", "", None)])])
    job = RecordDeduplicator(spark, f"{tmp_path}/job")
    job.catch_up(feed.stream)
    assert row_multiset(job.records.read().select("data")) == {
        ("payload",): 1,
        ("",): 1,
        (None,): 1,
    }
    for operator_id in (0, 1):
        state_df = spark.read.load(
            f"{job.path}/checkpoint", "statestore", operatorId=operator_id
        )
        assert len(state_rows := state_df.collect()) >= 3 and "payload" not in repr(
            state_rows
        )


def test_filter_consumes_published_feed_exactly_once_after_crash(spark, tmp_path):
    views_df = frame(
        spark,
        [view(0.5, ip) for ip in ("a", "a", "bad", None, "")],
        ARRIVED_VIEW_SCHEMA,
    )
    read_blocklist = partial(
        frame, spark, [("bad", None), ("none", None)], TABLE_SCHEMAS["ip_blocklist"]
    )
    for error in (OSError, StreamingQueryException):
        with crashing_after_a_write(error):
            publish_then_filter(views_df, "views", read_blocklist, str(tmp_path))
    job = publish_then_filter(views_df, "views", read_blocklist, str(tmp_path))
    forwarded_df = job.lines.read().select(get_json_object("line", "$.user_ip"))
    assert row_multiset(forwarded_df) == {("a",): 2, ("",): 1}
    assert job.quarantine.read().count() == 1


def test_record_filter_scans_batch_once_without_extra_caching_job(spark, tmp_path):
    job = RecordFilter(
        spark, f"{tmp_path}/job", Blocklist(spark, f"{tmp_path}/blocklist").read
    )
    batch_df, get_scan_count = make_df_with_read_counter(
        spark, [("k", view_json(0, ip)) for ip in ("a", None)], RECORD_SCHEMA
    )
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", job.path)
    try:
        job.process(batch_df, 0)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert get_scan_count() == 1
    # One Spark job per output.
    assert len(context.statusTracker().getJobIdsForGroup(job.path)) == 2


@pytest.mark.parametrize("broadcast_threshold", ["10m", "-1"])
def test_record_filter_routes_null_empty_and_duplicate_records(
    spark, tmp_path, broadcast_threshold
):
    read_blocklist = partial(
        frame, spark, [("bad", None), (None, None)], TABLE_SCHEMAS["ip_blocklist"]
    )
    job = RecordFilter(spark, str(tmp_path), read_blocklist)
    lines = [view_json(0, ip) for ip in ("a", "a", "")]
    # Synthetic bad records: missing payload, invalid JSON, missing IP.
    invalid_records = [
        (None, None),
        ("a", ""),
        ("a", "?"),
        *[("none", view_json(0, None))] * 2,
    ]
    records = [(None, line + "\r\n") for line in lines] + [
        ("a", view_json(0, "bad")),
        *invalid_records,
    ]
    with session_setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_threshold
    ):
        for batch_id, rows in enumerate([[], records]):
            job.process(frame(spark, rows, RECORD_SCHEMA), batch_id)
    assert row_multiset(job.lines.read()) == Counter(zip(lines))
    assert row_multiset(job.quarantine.read()) == Counter(invalid_records)
    assert not job.lines.has(0) and not job.quarantine.has(0)


def test_publish_views_limits_rows_per_file_for_single_partition(spark, tmp_path):
    views_df = spark.range(450_000, numPartitions=1).crossJoin(
        frame(spark, [view(0)], ARRIVED_VIEW_SCHEMA)
    )
    file_counts_df = (
        publish_views(views_df, str(tmp_path), "views")
        .read()
        .groupBy(input_file_name())
        .count()
    )
    assert sorted(count for _, count in collect_rows(file_counts_df)) == [
        50_000,
        200_000,
        200_000,
    ]


def test_count_stream_files_are_limited_by_records_not_envelopes(spark, tmp_path):
    log = CountPublisher(spark, str(tmp_path)).envelopes
    envelope_df = frame(
        spark, [("call", "counter", [("r", (0,), "")] * 512)], log.schema
    )
    log.append(0, spark.range(500, numPartitions=1).crossJoin(envelope_df))
    file_counts_df = log.read().groupBy(input_file_name()).agg(F.sum(size("records")))
    record_counts = [count for _, count in collect_rows(file_counts_df)]
    assert sum(record_counts) == 500 * 512 and max(record_counts) <= 200_000


def test_count_publisher_aggregates_batch_once_and_unpersists(spark, open_job):
    job = open_job(CountPublisher)
    batch_df, get_scan_count = make_df_with_read_counter(
        spark, [("7", at(second)) for second in (0, 1, 61)], job.input_schema
    )
    get_persistent_rdds = spark.sparkContext._jsc.getPersistentRDDs
    initial_rdd_ids = set(get_persistent_rdds())
    job.process(batch_df, 0)
    # One scan for the time range and one for the counts.
    assert get_scan_count() == 2
    assert job.recall()[1]["instants"].count() == 2
    assert set(get_persistent_rdds()) <= initial_rdd_ids


def test_count_publisher_orders_ties_and_skips_non_numeric_item_ids(spark, open_job):
    job = open_job(CountPublisher)
    batches = [
        [],
        [(None, at(0)), ("", at(1))],
        [("7", at(2)), ("7", at(2)), ("x", at(2)), ("1", at(62)), ("007", at(62))],
        [("7", at(62)), (None, at(500))],
    ]
    for batch_id, rows in enumerate(batches):
        job.process(frame(spark, rows, job.input_schema), batch_id)
    job.finish()
    records_df = decode_count_records(job.envelopes.read()).orderBy("record_id")
    counts = collect_rows(records_df.select("item_id", "items_count"))
    assert counts == [(7, 2), (7, 2), (7, 4), (7, 4), (1, 1)]


def test_load_spanning_micro_batches_is_filtered_exactly_once_after_crash(
    spark, tmp_path
):
    items = [str(number) for number in range(5 * spark.sparkContext.defaultParallelism)]
    views = [view(0, ip, item) for item in items for ip in ("a", "bad", None)]
    feed = AppendLog(spark, f"{tmp_path}/feed", RECORD_SCHEMA, rows_per_file=3)
    feed.append(
        "views", to_keyed_records(frame(spark, views, ARRIVED_VIEW_SCHEMA).coalesce(1))
    )
    read_blocklist = partial(
        frame, spark, [("bad", None)], TABLE_SCHEMAS["ip_blocklist"]
    )
    job = RecordFilter(spark, f"{tmp_path}/filter", read_blocklist)
    with crashing_after_a_write(StreamingQueryException):
        job.catch_up(feed.read_stream())
    job.catch_up(feed.read_stream())
    assert len(job.lines.folder.names()) == 2
    for log, json_column in ((job.lines, "line"), (job.quarantine, "data")):
        item_ids_df = log.read().select(get_json_object(json_column, "$.item_id"))
        assert row_multiset(item_ids_df) == {(item,): 1 for item in items}


def test_alerter_consumes_counts_exactly_once_across_reruns(spark, tmp_path):
    views_df = frame(
        spark, [view(second) for second in (0, 60, 60, 200, 201)], ARRIVED_VIEW_SCHEMA
    )
    for _ in range(5):
        with crashing_after_a_write((OSError, StreamingQueryException)):
            count_then_alert(views_df, str(tmp_path))
    for _ in range(2):
        outbox_df = count_then_alert(views_df, str(tmp_path)).outbox.read()
        assert row_multiset(outbox_df.select("item_id", "items_count")) == {
            (7, 3): 2,
            (7, 2): 1,
        }


def test_sender_skips_failures_and_delivers_each_alert_once(spark, tmp_path):
    outbox = AppendLog(spark, f"{tmp_path}/outbox", "subject STRING, message STRING")
    outbox.append(
        0, frame(spark, [("Alarm", "refused"), ("Alarm", "fine")], outbox.schema)
    )
    inbox = tmp_path / "inbox"

    def send(subject, message):
        if message == "refused":
            raise ConnectionError("busy")
        with inbox.open("a") as file:
            file.write(f"{subject}: {message}")

    for _ in range(2):
        job = AlertSender(spark, f"{tmp_path}/job", send)
        job.catch_up(outbox.read_stream())
    assert inbox.read_text() == "Alarm: fine"
    receipts = dict(collect_rows(job.receipts.read().drop("subject")))
    assert receipts == {"refused": "ConnectionError('busy')", "fine": None}


def test_arriving_files_are_loaded_exactly_once(spark, tmp_path):
    entry = '{"custom_id": 1, "logged_at": "2025-03-09T02:30:00", "user_id": "a"}\n'
    run_log = RunLog(spark, f"{tmp_path}/log")
    job = ArrivalLoader(spark, f"{tmp_path}/job", run_log)
    write_file(tmp_path / "inbox/first", 2 * entry + '{"custom_id": 2}\n')
    stream = read_request_stream(spark, f"{tmp_path}/inbox")

    def crash(*_):
        raise OSError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(job.completions, "append", crash)
        job.catch_up(stream)
    job.catch_up(stream)
    write_file(tmp_path / "inbox/second", entry)
    job.catch_up(stream)
    job.catch_up(stream)

    assert sorted(row[2:] for row in collect_rows(job.completions.read())) == [
        (1, 0, 3),
        (2, 1, 2),
    ]
    assert (run_log.read().count(), run_log.refused.read().count()) == (3, 1)
    assert len(job.markers.names()) == 3
