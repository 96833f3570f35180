"""Hand-computed expected results for small inputs that cover each rule's boundary conditions.

The malformed lines and payloads are synthetic test data.
"""

from collections import Counter

import pytest

from tests.support import (
    at,
    row_multiset,
    encode_base64,
    view,
    view_json,
    view_record,
    write_tables,
)
from viewguard.catalog import QUERIES

SECONDS_PER_DAY = 86_400
BLOCKLIST_ROWS = [("bad", None), ("worse", None)]


def lines(file_path, *texts):
    return [(file_path, line_number, text) for line_number, text in enumerate(texts, 1)]


def envelopes(*payloads):
    return [(1, [view_record(encode_base64(payload)) for payload in payloads])]


EXAMPLES = {
    "detect_then_stream_and_report": (
        {
            "ip_blocklist": BLOCKLIST_ROWS,
            "view_lines": lines(
                "f",
                *(
                    view_json(*args)
                    for args in [(0, "fast"), (1, "fast"), (0, "a"), (2, "a")]
                ),
            ),
            "view_batches": envelopes(
                *(view_json(5, ip) for ip in ("fast", "bad", None, "a", "a")),
                view_json(5, "b", kind=None),
            ),
        },
        [("other", 2), (None, 1)],
    ),
    "blocked_device_evasion": (
        {
            "ip_blocklist": BLOCKLIST_ROWS,
            "item_views": [
                *(view(10, ip, device="d") for ip in ("worse", "bad", "same instant")),
                *(view(second, "new", device="d") for second in (5, 20, 20, 30)),
                view(20, "worse", device="d"),
                view(0, "bad"),
                view(1, "placeholder device"),
            ],
        },
        [("d", "new", 3, at(20), "bad", at(10))],
    ),
    "views_before_block": (
        {
            "ip_blocklist": BLOCKLIST_ROWS,
            "blocklist_puts": [
                (index, at(second), ip, None)
                for index, (second, ip) in enumerate(
                    [(50, "a"), (10, "a"), (10, "bad"), (3, "b")]
                )
            ],
            "item_views": [view(second, "a") for second in (0.5, 9.999, 10, 60)],
        },
        [("a", at(10), 2, 2, 9), ("b", at(3), 0, 0, None)],
    ),
    "surge_attribution": (
        {
            "ip_blocklist": BLOCKLIST_ROWS,
            "item_views": [
                view(0, "bad"),
                view(30, None),
                view(60, "a"),
                view(0, item="8"),
            ]
            + 3 * [view(500, "later tie")],
        },
        [(7, at(60), 3, 2, 1, "a", 1)],
    ),
    # Six 1-view minutes give mean 0.1 and stddev 0.3. Six 5-view minutes give a threshold of 5.
    "item_surge_vs_baseline": (
        {
            "item_views": [
                view(60 * minute) for minute in (0, 1, 2, 3, 4, 5, 60, 60, 60, 60, 60)
            ]
            + 4 * [view(0, item="8")]
            + 5 * [view(60 * minute, item="9") for minute in range(7)]
        },
        [(7, at(3600), 5, 0.1, 0.3)]
        + [(9, at(60 * n), 5, n / 12, (n * (60 - n)) ** 0.5 / 12) for n in range(6)],
    ),
    "item_alert_thresholds": (
        {
            "item_views": [
                view(SECONDS_PER_DAY + second) for second in (-20, -10, 0, 45)
            ]
            + 2 * [view(SECONDS_PER_DAY, item="8")]
        },
        [(7, 2, 2, 2, 2), (8, 0, 1, 2, 2)],
    ),
    "hourly_ip_detection": (
        {
            "ip_blocklist": BLOCKLIST_ROWS,
            "item_views": [view(second, "a") for second in (0, 1, 7200, 7201)]
            + [
                view(0, "bad"),
                view(1, "bad"),
                view(3599, "split"),
                view(3600, "split"),
            ],
        },
        [
            (at(0), "a", 2, 1, True),
            (at(7200), "a", 2, 1, False),
            (at(0), "bad", 2, 1, False),
        ],
    ),
    "rate_threshold_sweep": (
        {
            "item_views": [view(0, "bot"), view(2, "bot"), view(1, "bot", item=None)]
            + [view(0, "person"), view(32, "person")],
            "ip_labels": [
                ("bot", True, True),
                ("person", False, False),
                ("silent", True, False),
            ],
        },
        [(0.015625, 2, 5, 1, 1, 1)]
        + [(threshold, 1, 3, 1, 0, 1) for threshold in (0.0625, 0.25, 0.5)]
        + [(threshold, 0, 0, 0, 0, 2) for threshold in (1.0, 2.0, 4.0)],
    ),
    "ip_timing_profile": (
        {
            "item_views": [view(second, "a") for second in (0, 0.9, 4, 8, 8)]
            + [view(0, "once")]
        },
        [("a", 4, 2.0, 2.0, 0, 0, 0.5)],
    ),
    "view_file_quality": (
        {
            "view_lines": lines("b", view_json(0), " ", " ", "[]", "{}")
            + lines("a", view_json(0), view_json(0, item="-7"))
        },
        [("a", 2, 0, 0, 0, 1, 0, 1, 0), ("b", 5, 2, 1, 1, 1, 1, 1, 1)],
    ),
    "reconcile_stream_and_files": (
        {
            "view_lines": lines(
                "f",
                '{"item_id": 7, "ts": "2025-03-08T01:00:00+01:00"}',
                '{"user_ip": "a"}',
                "{}",
            ),
            "view_batches": envelopes(
                '{"ts":"2025-03-08T00:00:00Z","item_id":"7","x":1}',
                "{}",
                '{"ts":"?"}',
                "junk",
            ),
        },
        [(None, None, None, None, "a", 0, 1), (None, None, None, None, None, 2, 1)],
    ),
    "clock_evading_ips": (
        {
            "ip_blocklist": BLOCKLIST_ROWS,
            "item_views": [
                view(0, "bad", delay=99),
                view(1, "bad"),
                view(0, "a"),
                view(1, "a"),
            ]
            + [view(second, "stopped", delay=second) for second in (0, 1)]
            + [view(second, "slow enough", delay=second) for second in (0, 2)],
        },
        [("bad", 2, 100, 1, True), ("stopped", 2, 0, 1, False)],
    ),
    "partition_key_load": (
        {
            "view_batches": [
                (1, [view_record("ab", "1", 0), view_record("c", "2", 0.9)]),
                (2, [view_record("ab", "1", 5), view_record("defg", "3", 1)]),
            ]
        },
        [("k", 3, 7, 1, 2, 4)],
    ),
    "also_viewed_items": (
        {
            "ip_blocklist": BLOCKLIST_ROWS,
            "item_views": [
                view(0, ip, item, device=device)
                for ip, device, items in [
                    ("a", "scraper", "wxyz"),
                    ("a", "1", "xyy"),
                    ("a", "2", "x"),
                    ("a", "NULL", "xz"),
                    ("bad", "3", "xz"),
                ]
                for item in items
            ],
        },
        [("x", 1, "y", 2, 2 / 3), ("y", 1, "x", 2, 2 / 3)],
    ),
}


def rounded_multiset(rows):
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    )


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(spark, tmp_path, name):
    tables, expected = EXAMPLES[name]
    actual = row_multiset(QUERIES[name](spark, write_tables(tmp_path, **tables)))
    assert rounded_multiset(actual.elements()) == rounded_multiset(expected)
