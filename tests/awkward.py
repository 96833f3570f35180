"""Small versions of the standard tables, covering ties, boundary values and malformed input.

All data is synthetic, including the deliberately corrupted lines and payloads.
"""

import random
from datetime import datetime

from tests.support import at, count_record, encode_base64, view, view_json, view_record

SECONDS_PER_DAY = 86_400
IP_ADDRESSES = [f"10.{n % 2}.{n % 3}.{n}" for n in range(12)]
EDGE_CASE_IPS = [
    None,
    "",
    " 10.0.0.0",
    "10.0.0.01",
    "10.0.0.256",
    "10.0.0.0\n",
    "::1",
    "é",
    "😀",
]
EDGE_CASE_ITEM_IDS = [
    None,
    "",
    "007",
    "-7",
    "+7",
    " 7",
    "7\n",
    "7.0",
    "７",
    "2147483647",
    "2147483648",
    "0",
]
DEVICE_IDS = ["NULL", "NULL", None, "", "00000000", "null"]
DEVICE_TYPES = ["other", "mobile:ios", "MOBILE:IOS", " other", "", None, 'q"\\\t']

EDGE_CASE_VIEW_PAYLOADS = [
    "",
    " \t",
    "not json",
    "null",
    "7",
    "{}",
    "[]",
    '[{"user_ip": "10.9.9.9"}]',
    '{"user_ip": "10.9.9.9", "item_id": "7"',
    '{"user_ip": "10.9.9.9"} trailing',
    '{"user_ip": "10.9.9.9"}{"user_ip": "10.9.9.8"}',
    '{"user_ip": "10.9.9.9"},{"user_ip": "10.9.9.8"}',
    "{'user_ip': '10.9.9.9'}",
    '{"app": {"user_ip": "10.9.9.9", "a": 1, "a": 2}, "flags": [1, "x"], "ok": false}',
    '{"USER_IP": "10.9.9.9", "": null, "a.b": 1.5, "\\u00e9\\"": "\\\\", "corrupt": "x"}',
    '  {"user_ip": 12, "item_id": 7, "ts": 1741392000, "device_type": true}  ',
    '{"user_ip": "", "item_id": 7.5, "ts": "2025-03-08", "device_type": "other"}',
    '{"user_ip": "a", "ts": "2025-03-08T10:00:00", "device_type": "other"}',
    '{"user_ip": "a", "ts": "2025-02-30T10:00:00Z", "device_type": "other"}',
    '{"user_ip": "a",\r"ts": "2025-03-08T23:30:00.250-05:30", "item_id": "0007"}',
    '{"user_ip": "a", "ts": "2025-03-08T09:05Z"}',
    '{"user_ip":"a","device_type":"x"}],"x":[1',
    '{"user_ip":"a","device_type":"y"}],"closed":true} junk',
    '{"user_ip":"bad"}],"found":[{"user_ip":"ok"}',
    '{"user_ip":"a"},"b":{"user_ip":"b"}',
    '{"user_ip":"a"}}} junk',
    '{"user_ip":"bad"}},"found":{"b":{"user_ip":"ok"}',
    '{"user_ip":"a"},"b":null},"x":{"y":1',
    '{"user_ip": "a", "ts": "1969-12-31T23:59:59.5Z", "item_id": null}',
]

EDGE_CASE_COUNT_PAYLOADS = [
    '{"item_id": 7, "items_count": 1}',
    '{"item_id": 7, "items_count": 2, "region": "x"}',
    '{"item_id": -7, "items_count": 2147483647}',
    '{"item_id": "7", "items_count": 3}',
    '{"item_id": 7, "items_count": 3.0}',
    '{"item_id": 7, "items_count": 3e0}',
    '{"item_id": 7, "items_count": true}',
    '{"item_id": [7], "items_count": 4}',
    '{"item_id": 2147483648, "items_count": 5}',
    '{"item_id": null, "items_count": 6}',
    '{"item_id": 7, "items_count": 7',
    '{"item_id": 7, "items_count": 8} trailing',
    '[{"item_id": 7, "items_count": 9}]',
    '{"item_id":7,"items_count":5}],"x":[1',
    '{"items_count": {"a": 1, "a": 2}, "item_id": 7}',
    '{"items_count": ' + "9" * 1200 + ', "item_id": 7}',
    "",
    b"\xff\xfe",
]

CRASH_RECORDS = [
    b"Report,Year,Month,Hour,Kind,Injured,Place,Damage,Notes",
    b'1,2004,1,2,rear end,0,"Elm, Oak",12.50,"fee 5 \x80, said ""no"""',
    b'2,2003,1,2,\x81\x9d\xe9,NA, padded ,-3,"two\nlines"',
    b'3,0002003,1,2,a\\b,1,"back\\",4,"cr\r\nlf and\rcr"',
    b"",
    b'13,2004,"unclosed',
    b"4,NA",
    b"5,,,,,,,,",
    b"6,2005,,,,,,,,",
    b"7,2005,,,,,,,,,x",
    b'8,2005,"a,b,c,d,e,f,g,h,i"',
    b'9,"2006",1,2,"",1,27" wheel,4,',
    b"#10, 2006,1,2,k,1,p,4,n",
    b"11,2147483648,1,2,k,1,p,4,n",
    b",,,,,,,,",
    b"   ",
    b'12,9999,1,2,k,1,p,4,"long\nrecord",x,y',
]

EDGE_CASE_HEADERS = [
    b"Id,Month,Year",
    b'Year,year,"a,\x80"',
    b"a,Year,a",
    b"a,Year,",
    b"a, Year,c",
    b'a,Year,"c',
    b"",
]

DESCRIPTION_LINES = [
    "item_id\tdescription",
    "7\tKettle",
    "7\tKettle",
    '007\t27" screen',
    '"8\t"quoted',
    "",
    "\t",
    " \t ",
    "9\t",
    "\tno id",
    "no tab",
    "10\ttwo\ttabs",
    "item_id\tdescription",
    "11\tgröße 🌿\\",
]


def make_edge_case_views():
    """Generate dense random traffic around midnight, plus IPs at the detection rule thresholds."""
    rng = random.Random(1)
    views = []
    for _ in range(1500):
        arrival = rng.choice([0, SECONDS_PER_DAY - 900, 2 * SECONDS_PER_DAY + 3000])
        arrival += rng.choice([5, 10, 60]) * rng.randrange(60)
        views += rng.choice([1, 1, 1, 3]) * [
            view(
                arrival + rng.choice([0, 0, 0, 0.000001, 0.999]),
                rng.choice(
                    rng.choice(
                        [IP_ADDRESSES, IP_ADDRESSES, IP_ADDRESSES[:1], EDGE_CASE_IPS]
                    )
                ),
                rng.choice(
                    rng.choice(
                        [["7"], list("12345678"), list("123456"), EDGE_CASE_ITEM_IDS]
                    )
                ),
                rng.choice(
                    [0, 0, 1, 0.0005, 5, 5.000001, 5.001, -0.0005, -400, 1800, None]
                ),
                rng.choice([*DEVICE_IDS, f"d{rng.randrange(60)}"]),
                rng.choice(DEVICE_TYPES),
            )
        ]
    views += [view(second, "fast") for second in (0, 1, 2, 2, SECONDS_PER_DAY + 5)]
    views += [view(second, "exactly one") for second in (0, 2)]
    views += [view(SECONDS_PER_DAY + n / 100, "one second") for n in range(50)]
    views += [view(hour * 3600 + n / 2, "hourly") for hour in (1, 5) for n in range(9)]
    views += [
        view(100 + n / 2, "flagged", kind=DEVICE_TYPES[n % 3]) for n in range(130)
    ]
    views += [
        view(5, "before 1970", delay=1_741_392_005.5),
        view(6, "year ahead", delay=-3e7),
    ]
    views += [view(n / 2, "forged clock", delay=0 if n else 1e8) for n in range(9)]
    views += [view(7, "untimed", delay=None), (None, None, None, None, None, at(8))]
    views += [view(second, "pauses") for second in (0, 1800, 3601)]
    views += [view(10 * n, "burst", str(n % 4)) for n in range(20)]
    views += [view(10 * n + (n > 9) * 0.000001, "broken burst") for n in range(20)]
    views += [view(500 * (n // 3), "walker", str(65_530 + n)) for n in range(14)]
    views += [view(n, "short walker", str(100 + n + (n > 8))) for n in range(19)]
    for name, items in {
        "a": range(12),
        "b": range(12),
        "c": range(16),
        "d": range(17),
    }.items():
        views += [view(9000 + n, f"twin {name}", f"t{n}") for n in items]
    for n in range(5):
        views += [
            view(20 * n + offset, f"chain {n}", device=f"c{n + offset}")
            for offset in (0, 1)
        ]
    rng.shuffle(views)
    return views


def make_edge_case_tables():
    """Return edge-case rows for every standard table, keyed by table name."""
    rng = random.Random(2)
    payloads = [
        view_json(n // 2, ip) for ip in ("fast", IP_ADDRESSES[1]) for n in range(6)
    ]
    payloads += [
        view_json(30 * n, rng.choice(IP_ADDRESSES[2:]), kind=DEVICE_TYPES[n % 7])
        for n in range(40)
    ]
    payloads += EDGE_CASE_VIEW_PAYLOADS
    files = [
        "a.json",
        "2025/03/08/00/b.json",
        "2025/03/08/00/retry/c d+%",
        "2025/03/09/é",
    ]

    stream_payloads = [
        *payloads[3:],
        view_json(1).replace(",", ",\r\n"),
        b'{"a":"\xff"}',
    ]
    records = [
        view_record(
            encode_base64(text), str(n), rng.choice([0, 60, 60.0004, 60.0006, 120, 500])
        )
        for n, text in enumerate(stream_payloads)
    ]
    records += [
        None,
        (None, "views"),
        view_record(None, "n"),
        view_record("%%%", "p", key=None),
    ]
    records += [
        view_record(encode_base64(view_json(0)), *args)
        for args in [(None, 1), ("t", None)]
    ]
    records += [
        view_record(encode_base64(view_json(0, item="8")), str(n), 90)
        for n in range(10, 20)
    ]
    records += rng.sample(records, 30)
    rng.shuffle(records)

    counts = [
        count_record(
            payload, rng.choice([None, *"abcdefghij"]), rng.choice([None, 0, 1])
        )
        for payload in EDGE_CASE_COUNT_PAYLOADS * 2
    ]
    counts += [
        count_record(payload, f"own {n}")
        for n, payload in enumerate(EDGE_CASE_COUNT_PAYLOADS)
    ]
    counts += [None, ("z", None, None)]

    logged_at = datetime(2025, 3, 9, 2, 30)
    entries = [
        (1, logged_at, "a"),
        (1, logged_at, "a"),
        (2, logged_at, ""),
        (3, logged_at, "😀" * 50),
    ]
    oversized_entry = (4, logged_at, "x" * 51)
    requests = [
        *entries,
        oversized_entry,
        (None, logged_at, "a"),
        (5, None, "a"),
        (6, logged_at, None),
    ]

    descriptions = [
        ("7", "b"),
        ("7", "B"),
        ("7", None),
        ("1", None),
        ("2", ""),
        ("9", "x"),
    ]
    descriptions += [(None, "no id"), (" 3", " é " * 20_000)] + 2 * [
        ("007", '27" screen')
    ]

    return {
        "item_views": make_edge_case_views(),
        "view_lines": [
            (files[n % 4], n, text)
            for n, text in enumerate(payloads + payloads[5::4], 1)
        ],
        "view_batches": [(90, None), (91, [])]
        + [(n * 7 % 9, records[n::9]) for n in range(9)],
        "count_batches": [
            (invocation, "counter", batch)
            for invocation, batch in zip("xybB", [None, [], counts[::2], counts[1::2]])
        ],
        "ip_blocklist": [
            (IP_ADDRESSES[1], "note"),
            (IP_ADDRESSES[2], None),
            ("chain 0", ""),
            ("gone", "x"),
        ],
        "blocklist_puts": [
            (
                n * 37 % 101,
                at(rng.choice([0, 300, 600, SECONDS_PER_DAY, 3 * SECONDS_PER_DAY])),
                rng.choice([*IP_ADDRESSES[:8], None, " 10.0.0.0", "silent"]),
                rng.choice([None, "", "note"]),
            )
            for n in range(40)
        ],
        "ip_labels": [
            ("flagged", True, False),
            ("fast", True, True),
            ("no views", True, True),
        ]
        + [(ip, False, n % 2 == 0) for n, ip in enumerate(IP_ADDRESSES)],
        "item_descriptions": descriptions,
        "item_desc_lines": [
            ("d/1.csv", n, line) for n, line in enumerate(DESCRIPTION_LINES, 1)
        ]
        + [
            ("d/2.csv", n, line)
            for n, line in enumerate(["id\ttext", "7\tNew", "1\t"], 1)
        ],
        "crash_csv_records": [
            ("c/1.csv", n, raw) for n, raw in enumerate(CRASH_RECORDS, 1)
        ]
        + [("c-2.csv", n, raw) for n, raw in enumerate(CRASH_RECORDS[:3], 1)]
        + [
            (f"layout {layout_index}", n, raw)
            for layout_index, header in enumerate(EDGE_CASE_HEADERS)
            for n, raw in enumerate(
                [header, b"2001,7,2002", b"NA,2001", b"20,2,2002,4"], 1
            )
        ]
        + [("headless", 2, b"21,2001")],
        "run_log": [*entries, oversized_entry],
        "run_requests": [
            *(("z", n, at(50 * n), *entry) for n, entry in enumerate(requests, 1)),
            ("b", 1, at(60), *oversized_entry),
            ("a", 1, at(60), *entries[0]),
            ("c", 1, at(99), *entries[0]),
        ],
    }
