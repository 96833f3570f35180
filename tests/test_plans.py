"""Check the physical plan properties that determine whether a job scales on a large cluster."""

import re

import pytest

from viewguard.catalog import QUERIES

# Jobs with a single lazy plan, mapped to the item_views columns they read and their shuffle count.
PLAN_BUDGETS = {
    "ip_activity": ({"item_id", "ts", "user_ip"}, 1),
    "suspicious_ips": ({"item_id", "ts", "user_ip"}, 1),
    "blocklist_lookup": ({"user_ip"}, 1),
    "subnet_abuse_rollup": ({"user_ip"}, 2),
    "approx_heavy_ips": ({"user_ip", "arrived_at"}, 2),
    "ip_peak_rates": ({"item_id", "ts", "user_ip"}, 3),
    "item_trailing_count": ({"item_id", "ts"}, 3),
    "item_surge_vs_baseline": ({"item_id", "arrived_at"}, 2),
    "surge_episodes": ({"item_id", "arrived_at"}, 4),
    "unblocked_views": (
        {"device_id", "device_type", "item_id", "ts", "user_ip", "arrived_at"},
        0,
    ),
}


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(name):
        QUERIES[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", PLAN_BUDGETS)
def test_plan_has_single_pruned_scan_and_expected_shuffle_count(plan_of, name):
    expected_columns, expected_shuffles = PLAN_BUDGETS[name]
    plan = plan_of(name)
    [read_schema] = re.findall(
        r"item_views\.parquet\]\n(?:Pushed.*\n)?ReadSchema: struct<(.*)>", plan
    )
    assert set(re.findall(r"(\w+):", read_schema)) == expected_columns
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == expected_shuffles
    )
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_null_filters_are_pushed_down(plan_of):
    [pushed_filters] = re.findall(r"PushedFilters: \[(.*)\]", plan_of("ip_peak_rates"))
    assert set(pushed_filters.split(", ")) == {
        "IsNotNull(user_ip)",
        "IsNotNull(item_id)",
        "IsNotNull(ts)",
    }


def test_approx_heavy_ips_shuffles_only_sketches(plan_of):
    shuffle_inputs = re.findall(
        r"Exchange\nInput \[\d+\]: (.*)", plan_of("approx_heavy_ips")
    )
    assert shuffle_inputs and all(
        "buf#" in columns and "user_ip" not in columns for columns in shuffle_inputs
    )


def test_top_items_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of("top_items_described"))


@pytest.mark.parametrize(
    "name", ["unblocked_views", "blocklist_hit_report", "top_items_described"]
)
def test_no_broadcast_is_forced(plan_of, no_broadcast, name):
    assert "Broadcast" not in plan_of(name)
