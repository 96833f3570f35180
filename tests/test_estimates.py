"""Compare sketch estimates with exact counts to verify their error bounds."""

import bisect
from collections import Counter, defaultdict

import pytest

from tests.support import collect_rows
from viewguard.plans.blocklist.queries import approx_blocklist_screen
from viewguard.plans.detection.queries import approx_heavy_ips, approx_ip_rate_quantiles
from viewguard.plans.items.queries import approx_item_reach
from viewguard.sources.tables import load_table


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write two days of views whose IP cardinality far exceeds the capacity of every sketch."""
    output_dir = tmp_path_factory.mktemp("crowded")
    spark.range(300_000).selectExpr(
        "'NULL' AS device_id",
        "'other' AS device_type",
        "string(floor(log2(1 + pmod(hash(id, 1), 100000)))) AS item_id",
        "timestamp_seconds(pmod(hash(id, 2), 5000)) AS ts",
        "string(floor(pow(200000, sqrt(pmod(hash(id), 1000000) / 1e6)))) AS user_ip",
        "timestamp_seconds(id % 2 * 86400) AS arrived_at",
    ).write.parquet(f"{output_dir}/item_views.parquet")
    blocklist_df = spark.range(0, 90_000, 9).selectExpr(
        "string(id) AS suspicious_ip", "'' AS name"
    )
    blocklist_df.write.parquet(f"{output_dir}/ip_blocklist.parquet")
    return str(output_dir)


@pytest.fixture(scope="module", params=["awkward_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def views(spark, data_dir):
    """Return (arrival date, IP, item ID, event time in whole epoch seconds) for each view."""
    views_df = load_table(spark, data_dir, "item_views")
    rows = collect_rows(
        views_df.selectExpr("arrived_at", "user_ip", "item_id", "unix_seconds(ts)")
    )
    return [(arrived_at.date(), *rest) for arrived_at, *rest in rows]


def test_approx_item_reach_is_within_error_bound(spark, data_dir, views):
    ips_by_item_day = defaultdict(list)
    for day, ip, item, _ in views:
        if item is not None:
            ips_by_item_day[item, day].append(ip)
            ips_by_item_day[item, None].append(ip)
    actual = collect_rows(approx_item_reach(spark, data_dir))
    assert len(actual) == len(ips_by_item_day)
    for item, day, view_count, reach in actual:
        exact_reach = len(set(ips_by_item_day[item, day]) - {None})
        assert view_count == len(ips_by_item_day[item, day])
        assert abs(reach - exact_reach) <= 0.05 * exact_reach


def test_approx_heavy_ips_finds_heavy_hitters_within_error_bound(
    spark, data_dir, views
):
    exact_counts = Counter((day, ip) for day, ip, _, _ in views if ip is not None)
    daily_totals = Counter(day for day, _ in exact_counts.elements())
    actual = {
        (day, ip): rest
        for day, ip, *rest in collect_rows(approx_heavy_ips(spark, data_dir))
    }
    heavy_hitters = {
        key
        for key, count in exact_counts.items()
        if count >= 0.002 * daily_totals[key[0]]
    }
    assert heavy_hitters and heavy_hitters <= actual.keys()
    for (day, ip), (estimate, day_views) in actual.items():
        assert day_views == daily_totals[day]
        assert (
            abs(estimate - exact_counts[day, ip])
            <= 0.001 * day_views
            <= exact_counts[day, ip]
        )


def test_approx_rate_quantiles_are_within_rank_error_bound(spark, data_dir, views):
    event_counts = Counter()
    event_times = defaultdict(list)
    rates = defaultdict(list)
    for day, ip, item, epoch_second in views:
        event_counts[day, ip] += item is not None
        if ip is not None and epoch_second is not None:
            event_times[day, ip].append(epoch_second)
    for (day, ip), times in event_times.items():
        if max(times) > min(times):
            bisect.insort(rates[day], event_counts[day, ip] / (max(times) - min(times)))

    actual = collect_rows(approx_ip_rate_quantiles(spark, data_dir))
    assert len(actual) == 4 * len(rates)
    for day, quantile, ip_count, rate in actual:
        assert ip_count == len(rates[day])
        min_rank = rates[day].index(rate) + 1
        max_rank = bisect.bisect_right(rates[day], rate)
        tolerance = 0.001 * ip_count + 1
        assert min_rank - tolerance <= quantile * ip_count <= max_rank + tolerance


def test_blocklist_screen_has_no_false_negatives_and_few_false_positives(
    spark, data_dir, views
):
    blocked_ips = {
        ip for ip, _ in collect_rows(load_table(spark, data_dir, "ip_blocklist"))
    }
    exact_counts = Counter(ip for _, ip, _, _ in views if ip is not None)
    actual = collect_rows(approx_blocklist_screen(spark, data_dir))
    assert sorted(row[:2] for row in actual) == sorted(exact_counts.items())
    flagged_ips = {ip for ip, _, maybe_blocked in actual if maybe_blocked}
    assert blocked_ips & exact_counts.keys() <= flagged_ips
    assert len(flagged_ips - blocked_ips) <= 0.02 * len(
        exact_counts.keys() - blocked_ips
    )
