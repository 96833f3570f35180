"""Two-job pipelines in which the downstream job consumes the upstream job's stored output.

Each job has its own directory and checkpoint under ``path``, so it can also stop, resume and run
independently. To resume an interrupted pipeline, call it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from viewguard.plans.blocklist.store import BlocklistReader
from viewguard.plans.items.alerts import ALERT_THRESHOLD
from viewguard.plans.traffic.publishing import publish_views
from viewguard.streaming.alerting import SurgeAlerter
from viewguard.streaming.counting import CountPublisher
from viewguard.streaming.filtering import RecordFilter
from viewguard.streaming.replay import replay_views


def publish_then_filter(
    views: DataFrame, publication: str, blocklist: BlocklistReader, path: str
) -> RecordFilter:
    """Publish stored views as keyed records, then filter all available records in that feed."""
    feed = publish_views(views, f"{path}/feed", publication)
    job = RecordFilter(views.sparkSession, f"{path}/filter", blocklist)
    job.catch_up(feed.read_stream())
    return job


def count_then_alert(
    views: DataFrame, path: str, threshold: int = ALERT_THRESHOLD
) -> SurgeAlerter:
    """Count all views in a batch DataFrame or bounded stream, then alert on the counts."""
    counter = CountPublisher(views.sparkSession, f"{path}/counter")
    if views.isStreaming:
        counter.catch_up(views)
        counter.finish()
    else:
        replay_views(views, counter)
    alerter = SurgeAlerter(views.sparkSession, f"{path}/alerter", threshold)
    alerter.catch_up(counter.envelopes.read_stream())
    return alerter
