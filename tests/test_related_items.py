"""Compare also-viewed lists with brute force and check their scratch storage usage."""

import random
from collections import defaultdict
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.support import frame, collect_rows, session_setting, view
from viewguard.plans.items import related
from viewguard.schemas import ARRIVED_VIEW_SCHEMA, TABLE_SCHEMAS
from viewguard.storage.scratch import new_scratch_path, temporary_scratch


def run_also_viewed(spark, edges):
    views = [view(0, item=item, device=device) for item, device in edges]
    blocklist_df = frame(spark, [], TABLE_SCHEMAS["ip_blocklist"])
    return sorted(
        collect_rows(
            related.find_related_items(
                frame(spark, views, ARRIVED_VIEW_SCHEMA), blocklist_df
            )
        )
    )


def brute_force_also_viewed(edges):
    devices_by_item = defaultdict(set)
    for item, device in edges:
        devices_by_item[item].add(device)
    rows = []
    for item, devices in devices_by_item.items():
        candidates = [
            (
                other_item,
                len(devices & other_devices),
                len(devices & other_devices) / len(devices | other_devices),
            )
            for other_item, other_devices in devices_by_item.items()
            if other_item != item and len(devices & other_devices) >= 2
        ]
        candidates.sort(key=lambda row: (-row[2], -row[1], row[0]))
        rows += [(item, rank, *row) for rank, row in enumerate(candidates[:10], 1)]
    return sorted(rows)


@pytest.mark.parametrize(("items_per_lane", "broadcast"), [(6, "-1"), (30, "10m")])
def test_matches_brute_force_for_low_and_high_degree_devices(
    spark, monkeypatch, items_per_lane, broadcast
):
    monkeypatch.setattr(related, "ITEMS_PER_LANE", items_per_lane)
    rng = random.Random(8)
    catalog = [*map(str, range(60)), "", "é", "１", "\U0001f600"]
    item_counts = [1, 2, 3, 6, 7] * 12 + [30, 31, 40, 40]
    edges = [
        (item, f"device {device_index}")
        for device_index, item_count in enumerate(item_counts)
        for item in rng.sample(catalog, item_count)
    ]
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", broadcast):
        assert run_also_viewed(spark, edges * 2) == brute_force_also_viewed(edges)


def test_pairs_sharing_a_single_device_are_not_materialized(spark):
    grid = [(row, column) for row in range(50) for column in range(50)]
    edges = [
        (f"{r}/{c}", device) for r, c in grid for device in (f"row {r}", f"column {c}")
    ]
    edges += [("twin", "row 0"), ("twin", "column 0")]
    with temporary_scratch(spark):
        actual = run_also_viewed(spark, edges)
        scratch_dir = Path(urlparse(new_scratch_path(spark, "unused")).path).parent
        scratch_row_count = sum(
            pq.read_metadata(file).num_rows for file in scratch_dir.rglob("*.parquet")
        )
    assert actual == [("0/0", 1, "twin", 2, 1.0), ("twin", 1, "0/0", 2, 1.0)]
    assert len(edges) <= scratch_row_count <= 4 * len(edges)
