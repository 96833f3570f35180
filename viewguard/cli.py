"""Command-line interface for running jobs from a shell or a scheduler."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from viewguard.catalog import QUERIES
from viewguard.plans.blocklist.store import Blocklist
from viewguard.plans.detection.detector import DailyDetector, detect_and_block
from viewguard.plans.detection.rate_rule import MAX_RATE
from viewguard.plans.items.alerts import ALERT_THRESHOLD
from viewguard.plans.loads.crashes import CrashFiles, convert_and_count
from viewguard.plans.loads.descriptions import DescriptionTable
from viewguard.plans.loads.run_log import RunLog
from viewguard.plans.traffic.archive import (
    HourlyArchive,
    ViewCompactor,
    purge_blocklisted,
)
from viewguard.plans.traffic.publishing import RECORD_SCHEMA, publish_views
from viewguard.plans.traffic.reports import build_device_report
from viewguard.schemas import (
    ARRIVED_VIEW_SCHEMA,
    COUNT_ENVELOPE_SCHEMA,
    VIEW_ENVELOPE_SCHEMA,
)
from viewguard.session import build_session
from viewguard.sources.csv_files import read_records
from viewguard.sources.envelopes import parse_count_events, parse_view_events
from viewguard.storage.tables import AppendLog
from viewguard.streaming import chains
from viewguard.streaming.alerting import SurgeAlerter, ViewAlerter
from viewguard.streaming.counting import ArrivalCounter, CountPublisher
from viewguard.streaming.filtering import (
    EnvelopeFilter,
    RecordFilter,
    run_abuse_pipeline,
)
from viewguard.streaming.job import StreamJob
from viewguard.streaming.loading import ArrivalLoader, read_request_stream

log = logging.getLogger(__name__)

Arguments = argparse.Namespace

_OPTIONS = {
    "name": {
        "choices": QUERIES,
        "metavar": "name",
        "help": "a name from the list command",
    },
    "data_dir": {"help": "folder that holds the standard tables"},
    "root": {"help": "root folder or bucket of the raw view files"},
    "path": {"help": "folder below the root, read with all its sub-folders"},
    "source": {"help": "folder to read, with all its sub-folders"},
    "target": {"help": "folder for the job's outputs and state"},
    "blocklist": {"help": "folder of the stored blocklist"},
    "run_log": {"help": "folder of the run log"},
    "publication": {"help": "name of this publication; repeating it adds nothing"},
    "--output": {
        "help": "new folder for the result as Parquet; without it, rows are shown"
    },
    "--max-rate": {
        "type": float,
        "default": MAX_RATE,
        "help": "views per second still allowed",
    },
    "--threshold": {
        "type": int,
        "default": ALERT_THRESHOLD,
        "help": "highest quiet count",
    },
    "--max-disorder": {
        "type": int,
        "default": 0,
        "help": "seconds that arrivals may run behind",
    },
    "--format": {"default": "json", "help": "format of the arriving files"},
    "--handler-events": {
        "action": "store_true",
        "help": "the files hold raw handler events",
    },
    "--envelopes": {
        "action": "store_true",
        "help": "write the Parquet envelopes that alert reads",
    },
    "--finish": {
        "action": "store_true",
        "help": "the feed has ended: count its last views too",
    },
    "--every": {
        "help": "keep running at this interval, e.g. '10 seconds'; else catch up and stop"
    },
}


def run(spark: SparkSession, args: Arguments) -> None:
    """Run a job by name on a directory of standard tables."""
    result_df = QUERIES[args.name](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


def detect(spark: SparkSession, args: Arguments) -> None:
    """Blocklist the IP addresses that exceed the rate limit in raw view files."""
    blocklist = Blocklist(spark, args.blocklist)
    result = detect_and_block(spark, args.root, args.path, blocklist, args.max_rate)
    print(json.dumps(asdict(result)))


def detect_daily(spark: SparkSession, args: Arguments) -> None:
    """Merge days with new views from a Parquet table into the stored per-IP totals."""
    views_df = _read_views(spark, args)
    processed_days = DailyDetector(spark, args.target, args.max_rate).catch_up(views_df)
    print(json.dumps([day.isoformat() for day in processed_days]))


def abuse_path(spark: SparkSession, args: Arguments) -> None:
    """Detect abuse in raw files, filter the view envelopes, and report on the allowed views."""
    envelopes_df = _read_view_envelopes(spark, args)
    blocklist = Blocklist(spark, args.blocklist)
    _print_report(
        run_abuse_pipeline(
            args.root, args.path, envelopes_df, blocklist, args.target, args.max_rate
        )
    )


def report_devices(spark: SparkSession, args: Arguments) -> None:
    """Count the views in JSON Lines files by device type."""
    _print_report(build_device_report(spark, args.source))


def compact(spark: SparkSession, args: Arguments) -> None:
    """Compact raw view files into a typed table partitioned by event date."""
    ViewCompactor(spark, args.target).compact(args.source)


def purge(spark: SparkSession, args: Arguments) -> None:
    """Purge blocklisted IPs' views from an hourly archive and list the superseded directories."""
    archive = HourlyArchive(spark, args.target)
    _print_report(purge_blocklisted(archive, _load_blocklist(spark, args).read()))
    if superseded_dirs := archive.superseded():
        log.warning(
            "purged views stay on disk until you erase %d old folders",
            len(superseded_dirs),
        )
        print(json.dumps({"replaced_folders": superseded_dirs}))


def load_descriptions(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the description table with the contents of TSV files."""
    DescriptionTable(spark, args.target).load_files(args.source)


def count_crashes(spark: SparkSession, args: Arguments) -> None:
    """Convert windows-1252 crash files to UTF-8 and count their records by the Year column."""
    crash_files = CrashFiles(spark, args.target)
    _, counts_by_year = convert_and_count(crash_files, read_records(spark, args.source))
    for file_path, reason in crash_files.refused.read().toLocalIterator():
        log.warning("refused %s: %s", file_path, reason)
    print(json.dumps(counts_by_year))


def publish(spark: SparkSession, args: Arguments) -> None:
    """Append a Parquet table of views to a feed of keyed records."""
    publish_views(_read_views(spark, args), args.target, args.publication)


def filter_records(spark: SparkSession, args: Arguments) -> None:
    """Filter a stream of keyed records against the blocklist and write JSON Lines files."""
    job = RecordFilter(spark, args.target, _load_blocklist(spark, args).read)
    _run_streaming_job(
        job, AppendLog(spark, args.source, RECORD_SCHEMA).read_stream(), args
    )


def publish_then_filter(spark: SparkSession, args: Arguments) -> None:
    """Publish a Parquet table of views, then filter the resulting feed against the blocklist."""
    read_blocklist = _load_blocklist(spark, args).read
    chains.publish_then_filter(
        _read_views(spark, args), args.publication, read_blocklist, args.target
    )


def filter_views(spark: SparkSession, args: Arguments) -> None:
    """Filter a stream of view envelopes against the blocklist and write JSON Lines files."""
    job = EnvelopeFilter(spark, args.target, _load_blocklist(spark, args).read)
    _run_streaming_job(job, _read_view_envelopes(spark, args), args)


def count_views(spark: SparkSession, args: Arguments) -> None:
    """Compute trailing-window counts per item from a stream of views."""
    counter_cls = CountPublisher if args.envelopes else ArrivalCounter
    job = counter_cls(spark, args.target, args.max_disorder)
    _run_streaming_job(job, _read_stream(spark, args, ARRIVED_VIEW_SCHEMA), args)
    if args.finish:
        job.finish()


def count_then_alert(spark: SparkSession, args: Arguments) -> None:
    """Aggregate a bounded view stream into a stored count stream, then alert on those counts."""
    chains.count_then_alert(
        _read_stream(spark, args, ARRIVED_VIEW_SCHEMA), args.target, args.threshold
    )


def alert_views(spark: SparkSession, args: Arguments) -> None:
    """Stream view envelopes, drop blocklisted IPs, and write trailing-count alerts to an outbox."""
    job = ViewAlerter(
        spark, args.target, _load_blocklist(spark, args).read, args.threshold
    )
    _run_streaming_job(job, _read_view_envelopes(spark, args), args)


def alert(spark: SparkSession, args: Arguments) -> None:
    """Read a stream of item-count envelopes and write alerts to an outbox."""
    job = SurgeAlerter(spark, args.target, args.threshold)
    _run_streaming_job(job, _read_count_envelopes(spark, args), args)


def load_requests(spark: SparkSession, args: Arguments) -> None:
    """Append entries from incoming files to the run log."""
    job = ArrivalLoader(spark, args.target, RunLog(spark, args.run_log))
    _run_streaming_job(job, read_request_stream(spark, args.source, args.format), args)


_STREAM_ARGS = ("source", "target", "--format")
_ENVELOPE_ARGS = (*_STREAM_ARGS, "--handler-events")
_COMMANDS: dict[Callable[[SparkSession, Arguments], None], Sequence[str]] = {
    run: ("name", "data_dir", "--output"),
    detect: ("root", "path", "blocklist", "--max-rate"),
    detect_daily: ("source", "target", "--max-rate"),
    abuse_path: ("root", "path", *_ENVELOPE_ARGS, "blocklist", "--max-rate"),
    report_devices: ("source",),
    compact: ("source", "target"),
    purge: ("target", "blocklist"),
    load_descriptions: ("source", "target"),
    count_crashes: ("source", "target"),
    filter_views: (*_ENVELOPE_ARGS, "blocklist", "--every"),
    publish: ("source", "target", "publication"),
    filter_records: ("source", "target", "blocklist", "--every"),
    publish_then_filter: ("source", "target", "blocklist", "publication"),
    count_views: (
        *_STREAM_ARGS,
        "--max-disorder",
        "--envelopes",
        "--finish",
        "--every",
    ),
    count_then_alert: (*_STREAM_ARGS, "--threshold"),
    alert_views: (*_ENVELOPE_ARGS, "blocklist", "--threshold", "--every"),
    alert: (*_ENVELOPE_ARGS, "--threshold", "--every"),
    load_requests: (*_STREAM_ARGS, "run_log", "--every"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the command, creating a SparkSession if none is given."""
    parser = argparse.ArgumentParser(prog="viewguard", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the jobs that run by name.").set_defaults(
        action=None
    )
    for action, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            action.__name__.replace("_", "-"),
            help=action.__doc__,
            description=action.__doc__,
        )
        subparser.set_defaults(action=action)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)

    if args.action is None:
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("viewguard").setLevel(logging.INFO)
    args.action(spark or build_session(), args)


def _load_blocklist(spark: SparkSession, args: Arguments) -> Blocklist:
    """Load the blocklist, or exit if it does not exist.

    A mistyped path must not be treated as an empty blocklist, which would allow all traffic.
    """
    blocklist = Blocklist(spark, args.blocklist)
    if not blocklist.exists():
        raise SystemExit(f"there is no blocklist at {args.blocklist}")
    return blocklist


def _read_views(spark: SparkSession, args: Arguments) -> DataFrame:
    return spark.read.schema(ARRIVED_VIEW_SCHEMA).parquet(args.source)


def _read_stream(spark: SparkSession, args: Arguments, schema: str) -> DataFrame:
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return reader.load(args.source, args.format)


def _read_text_stream(spark: SparkSession, args: Arguments) -> DataFrame:
    return spark.readStream.text(args.source, recursiveFileLookup=True)


def _read_view_envelopes(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.handler_events:
        return parse_view_events(_read_text_stream(spark, args))
    return _read_stream(spark, args, VIEW_ENVELOPE_SCHEMA)


def _read_count_envelopes(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.handler_events:
        return parse_count_events(_read_text_stream(spark, args))
    return _read_stream(spark, args, COUNT_ENVELOPE_SCHEMA)


def _run_streaming_job(job: StreamJob, stream_df: DataFrame, args: Arguments) -> None:
    if args.every:
        job.start(stream_df, processingTime=args.every).awaitTermination()
    else:
        job.catch_up(stream_df)


def _print_report(report_df: DataFrame) -> None:
    """Print a small report as JSON Lines."""
    for line in report_df.toJSON().toLocalIterator():
        print(line)
