"""Check model quality on holdout data and guard against data leakage."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from tests.support import assert_matches_sql, at, frame, collect_rows, view
from viewguard.plans.models import forecast, queries, sql
from viewguard.plans.models.bots import classify_addresses
from viewguard.plans.models.grouping import cluster_addresses
from viewguard.schemas import ARRIVED_VIEW_SCHEMA, TABLE_SCHEMAS
from viewguard.sources.tables import load_table, load_tables


def area_under_roc(rows):
    """Return ROC AUC for (score, label) rows: the probability that a bot outscores a human."""
    bot_scores, human_scores = (
        [score for score, is_bot in rows if is_bot == label] for label in (True, False)
    )
    return (np.sign(np.subtract.outer(bot_scores, human_scores)).mean() + 1) / 2


def test_classifier_meets_holdout_auc_without_label_leakage(
    spark, sample_dir, tmp_path
):
    views_df, labels_df = load_tables(spark, sample_dir, "item_views", "ip_labels")
    scores_df = queries.bot_classifier(spark, sample_dir)
    assert_matches_sql(scores_df.drop("bot_score"), sample_dir, sql.LABEL_USES)
    holdout_df = scores_df.join(labels_df.filter("holdout"), "user_ip").select(
        "bot_score", "is_bot"
    )
    assert area_under_roc(collect_rows(holdout_df)) >= 0.9

    flipped_labels_df = labels_df.withColumn("is_bot", col("is_bot") != col("holdout"))
    rescored_df = classify_addresses(views_df, flipped_labels_df, f"{tmp_path}/model")
    assert sorted(collect_rows(rescored_df)) == sorted(collect_rows(scores_df))
    assert (tmp_path / "model/metadata").is_dir()


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([("a", False, False)], 0.0)])
def test_classifier_scores_all_ips_with_insufficient_labels(
    spark, tmp_path, labels, score
):
    views_df = frame(
        spark, [view(0, "a"), view(0, "b", None, None, None)], ARRIVED_VIEW_SCHEMA
    )
    labels = frame(spark, labels, TABLE_SCHEMAS["ip_labels"])
    scores_df = classify_addresses(views_df, labels, f"{tmp_path}/model")
    assert dict(collect_rows(scores_df.select("user_ip", "bot_score"))) == {
        "a": score,
        "b": score,
    }


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_behaviour_clusters_have_low_within_cluster_variance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = queries.ip_behaviour_clusters(spark, data_dir)
    assert_matches_sql(result_df.drop("cluster_id"), data_dir, sql.ADDRESS_FIGURES)

    matrix = np.array(collect_rows(result_df.drop("user_ip")))
    log_features = np.log1p(matrix[:, :4])
    cluster_ids = matrix[:, 4]
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    centroids = np.array(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(6)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        squared_distances[np.arange(len(points)), cluster_ids].sum()
        <= 0.3 * (points**2).sum()
    )
    assert (squared_distances.argmin(axis=1) == cluster_ids).mean() >= 0.95


@pytest.mark.parametrize("extra_views", [0, 1])
def test_ips_with_identical_features_share_a_cluster(spark, extra_views):
    views = [view(0, ip) for ip in "abc"] + extra_views * [view(0, "c")]
    result_df = cluster_addresses(frame(spark, views, ARRIVED_VIEW_SCHEMA))
    cluster_by_ip = dict(collect_rows(result_df.select("user_ip", "cluster_id")))
    assert cluster_by_ip["a"] == cluster_by_ip["b"]
    assert (cluster_by_ip["a"] == cluster_by_ip["c"]) == (extra_views == 0)


def test_anomaly_scores_detect_bots_without_labels(spark, sample_dir):
    ranked_df = queries.ip_anomaly_scores(spark, sample_dir)
    ranks, scores = zip(
        *sorted(collect_rows(ranked_df.select("anomaly_rank", "anomaly_score")))
    )
    ip_count_df = load_table(spark, sample_dir, "item_views").agg(
        count_distinct("user_ip")
    )
    assert ranks == tuple(range(1, ip_count_df.first()[0] + 1))
    assert list(scores) == sorted(scores, reverse=True)
    holdout_df = ranked_df.join(
        load_table(spark, sample_dir, "ip_labels").filter("holdout"), "user_ip"
    )
    assert (
        area_under_roc(collect_rows(holdout_df.select("anomaly_score", "is_bot")))
        >= 0.85
    )


def test_forecast_outperforms_previous_day_baseline(spark, sample_dir):
    result_df = queries.item_view_forecast(spark, sample_dir)
    assert_matches_sql(
        result_df.drop("expected_views"), sample_dir, sql.LATEST_DAY_VIEWS
    )
    forecast_df = forecast.forecast_latest_day(
        load_table(spark, sample_dir, "item_views")
    )
    errors = forecast.evaluate_forecast(forecast_df)
    assert errors.model < errors.day_before
    _, _, actual, predicted = zip(*collect_rows(result_df))
    assert min(predicted) >= 0
    assert sum(predicted) == pytest.approx(sum(actual), rel=0.25)


def test_forecast_ignores_test_day_and_handles_partial_first_day(spark):
    history = [view(hour * 3600) for hour in range(12, 48) for _ in range(3)]
    for test_day_views in ([view(50 * 3600, item="8")], 40 * [view(60 * 3600)]):
        forecast_df = forecast.forecast_latest_day(
            frame(spark, history + test_day_views, ARRIVED_VIEW_SCHEMA)
        )
        assert sorted(collect_rows(forecast_df.drop("actual_views"))) == [
            (7, at(hour * 3600), pytest.approx(3), 3) for hour in range(48, 72)
        ]


def test_forecast_is_robust_to_spikes_and_tracks_new_steady_item(spark):
    views = [
        view(hour * 3600, item=item)
        for hour in range(49)
        for item in "78"
        for _ in range(5)
    ]
    views += 5000 * [view(9 * 3600, item="8")]
    views += [view(hour * 3600, item="9") for hour in range(24, 48) for _ in range(100)]
    forecast_df = forecast.forecast_latest_day(frame(spark, views, ARRIVED_VIEW_SCHEMA))
    ranges_df = forecast_df.groupBy("item_id").agg(
        F.min("expected_views"), F.max("expected_views")
    )
    (_, _, steady_max), (_, _, spike_max), (_, new_item_min, _) = sorted(
        collect_rows(ranges_df)
    )
    assert steady_max < 8 and spike_max < 15 and new_item_min > 50
