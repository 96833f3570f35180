"""Generate alerts from item view counts and calibrate alert thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    inline,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

from viewguard.functions.aggregates import sum_if
from viewguard.functions.clock import DAY, MICROS_PER_SECOND, floor_to
from viewguard.operators.joins import lookup_join
from viewguard.operators.ordering import repeat_rows
from viewguard.operators.quantiles import exact_percentiles
from viewguard.operators.timelines import with_trailing_sums
from viewguard.plans.blocklist.filters import flag_blocklisted
from viewguard.plans.items.counts import (
    TRAILING_WINDOW_MICROS,
    compute_arrival_counts,
    aggregate_views_by_tick,
)
from viewguard.storage.scratch import materialize
from viewguard.storage.tables import SnapshotTable

# The count above which a view triggers an alert, and the text that alert subscribers expect.
ALERT_THRESHOLD = 1
ALERT_SUBJECT = "Rate Alarm"
ALERT_SUFFIX = " has too many views"

BACKTESTED_THRESHOLDS = (0, 1, 2, 5, 10, 30, 100)
THRESHOLD_SCHEMA = "item_id INT, history_views BIGINT, threshold BIGINT, test_views BIGINT, test_alerts BIGINT"


def filter_above_threshold(
    counts: DataFrame, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Return the rows whose ``items_count`` is strictly above the threshold."""
    return counts.filter(col("items_count") > threshold)


def with_alert_text(counts: DataFrame) -> DataFrame:
    """Add the alert ``subject`` and ``message`` columns for each row's item."""
    message = concat(col("item_id").cast("string"), lit(ALERT_SUFFIX))
    return counts.withColumns({"subject": lit(ALERT_SUBJECT), "message": message})


def build_view_alerts(views: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Build the alerts that stored views would have raised live, one per view above threshold."""
    alerting_counts = filter_above_threshold(
        compute_arrival_counts(views), threshold
    ).select(
        "item_id", timestamp_micros("tick").alias("arrived_at"), "items_count", "views"
    )
    return with_alert_text(repeat_rows(alerting_counts, "views"))


def backtest_thresholds(
    views: DataFrame,
    blocklist: DataFrame,
    thresholds: Sequence[int] = BACKTESTED_THRESHOLDS,
) -> DataFrame:
    """Count alerts and alerted items per threshold, with and without blocklist filtering.

    The ``raw`` and ``filtered`` traffic is counted in a single pass over the views.
    """
    tick_counts = aggregate_views_by_tick(
        flag_blocklisted(views.select("item_id", "user_ip", "arrived_at"), blocklist),
        unix_micros("arrived_at"),
        count_if(~col("listed")).alias("filtered"),
    ).withColumnRenamed("views", "raw")
    sum_cols = {"raw_count": "raw", "filtered_count": "filtered"}
    counts = with_trailing_sums(
        tick_counts, ["item_id"], sum_cols, TRAILING_WINDOW_MICROS
    )

    scenarios = [
        struct(
            lit(traffic).alias("traffic"),
            lit(threshold).alias("threshold"),
            coalesce(sum_if(col(count_col) > threshold, traffic), lit(0)).alias(
                "alerts"
            ),
        )
        for count_col, traffic in sum_cols.items()
        for threshold in thresholds
    ]
    item_alerts = (
        counts.groupBy("item_id").agg(array(*scenarios).alias("cases")).select("cases")
    )
    # Add a row of zeros so that every scenario is reported even when the input is empty.
    zero_row = counts.limit(0).agg(array(*scenarios))
    return (
        item_alerts.union(zero_row)
        .select(inline("cases"))
        .groupBy("traffic", "threshold")
        .agg(
            F.sum("alerts").alias("alerts"),
            count_if(col("alerts") > 0).alias("alerted_items"),
        )
    )


def get_latest_day_start(views: DataFrame) -> int:
    """Return the start of the latest UTC arrival day in epoch seconds, or 0 for empty input."""
    return views.agg(floor_to(unix_seconds(F.max("arrived_at")), DAY)).first()[0] or 0


def calibrate_thresholds(
    views: DataFrame, path: str, percentile: int = 99
) -> DataFrame:
    """Write per-item thresholds and their backtest results to ``path``, and return the rows.

    The latest day is held out for the backtest. Each threshold is the exact percentile of the
    trailing counts of the item's earlier views. Items with no history get the default threshold.
    """
    is_test = col("tick") >= get_latest_day_start(views) * MICROS_PER_SECOND
    histogram = materialize(
        compute_arrival_counts(views)
        .groupBy("item_id", "items_count")
        .agg(
            sum_if(~is_test, "views").alias("history"),
            sum_if(is_test, "views").alias("test"),
        ),
        "count-histogram",
    )
    history = histogram.filter("history > 0")
    item_thresholds = exact_percentiles(
        history,
        ["item_id"],
        "items_count",
        "history",
        {"threshold": percentile},
        [2**16],
    )
    backtest_results = (
        lookup_join(histogram, item_thresholds, "item_id", "left")
        .fillna(ALERT_THRESHOLD, "threshold")
        .groupBy("item_id", "threshold")
        .agg(
            F.sum("history").alias("history_views"),
            F.sum("test").alias("test_views"),
            sum_if(col("items_count") > col("threshold"), "test").alias("test_alerts"),
        )
    )
    table = SnapshotTable(views.sparkSession, path, THRESHOLD_SCHEMA)
    table.replace(backtest_results)
    return table.read()
