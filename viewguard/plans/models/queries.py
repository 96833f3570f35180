"""Machine learning jobs that run on the standard tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewguard.plans.models import anomalies, bots, forecast, grouping
from viewguard.sources.tables import load_table, load_tables
from viewguard.storage.scratch import new_scratch_path


def bot_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a bot score per IP address, which also catches bots too slow for the rate rule."""
    views, labels = load_tables(spark, data_dir, "item_views", "ip_labels")
    return bots.classify_addresses(views, labels, new_scratch_path(spark, "bot-model"))


def ip_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group IP addresses into six behavioural clusters."""
    return grouping.cluster_addresses(load_table(spark, data_dir, "item_views"))


def ip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank IP addresses by anomaly score across timing, item and device features."""
    return anomalies.rank_anomalies(load_table(spark, data_dir, "item_views"))


def item_view_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's expected and actual hourly views for the latest day."""
    hourly_forecast = forecast.forecast_latest_day(
        load_table(spark, data_dir, "item_views")
    )
    forecast.evaluate_forecast(hourly_forecast)
    return hourly_forecast.drop("views_day_before")
