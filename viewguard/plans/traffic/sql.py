"""DuckDB reference queries used to test the traffic jobs."""

from viewguard.plans.blocklist.sql import IS_VALID_DEVICE
from viewguard.plans.detection.sql import IS_BLOCKLISTED
from viewguard.sources.sql import (
    FILE_VIEWS,
    STREAM_COUNTS,
    STREAM_VIEWS,
    as_int,
    interval_start,
    utc_day,
)

_FIELDS = "device_id, device_type, item_id, ts, user_ip"

RAW_FILE_VIEWS = f"WITH {FILE_VIEWS} SELECT {_FIELDS} FROM file_views WHERE NOT blank"

VIEWS_BY_DEVICE_TYPE = f"""
WITH {FILE_VIEWS}
SELECT device_type, count(*) AS views FROM file_views WHERE NOT blank GROUP BY device_type
"""

DEVICE_TRAFFIC_ROLLUP = f"""
SELECT ['day_device', 'day', 'device', 'total'][grouping(view_day, device_type) + 1] AS level,
       view_day, device_type, count(*) AS views, count(DISTINCT user_ip) AS addresses,
       count(DISTINCT device_id) FILTER ({IS_VALID_DEVICE}) AS devices,
       count(DISTINCT item_id) AS distinct_items
FROM (SELECT *, {utc_day("ts")} AS view_day FROM item_views)
GROUP BY CUBE (view_day, device_type)
HAVING count(*) > 0
"""

ARRIVAL_DELAY_REPORT = f"""
SELECT hour_start, count(*) AS views, count(*) - count(delay) AS untimed_views,
       count(*) FILTER (delay < 0) AS early_views, count(*) FILTER (delay > 5000) AS late_views,
       list(delay ORDER BY delay NULLS LAST)[(count(delay) + 1) // 2] AS median_ms,
       list(delay ORDER BY delay NULLS LAST)[(99 * count(delay) + 99) // 100] AS p99_ms,
       max(delay) AS max_ms
FROM (
    SELECT {interval_start("arrived_at", 3600)} AS hour_start,
           CAST(floor((epoch_us(arrived_at) - epoch_us(ts)) / 1000) AS BIGINT) AS delay
    FROM item_views
)
GROUP BY hour_start
"""

PARTITION_KEY_LOAD = f"""
WITH {STREAM_VIEWS},
records AS (
    SELECT partition_key, {interval_start("min(arrived_at)", 1)} AS second,
           coalesce(max(strlen(data)), 0) AS size, count(*) - 1 AS repeats
    FROM stream_views
    WHERE sequence_number IS NOT NULL AND arrived_at IS NOT NULL
    GROUP BY partition_key, sequence_number
)
SELECT partition_key, count(*) AS records, CAST(sum(size) AS BIGINT) AS bytes,
       CAST(sum(repeats) AS BIGINT) AS redeliveries, max(in_second) AS peak_records_per_second,
       CAST(max(size_of_second) AS BIGINT) AS peak_bytes_per_second
FROM (
    SELECT *, count(*) OVER w AS in_second, sum(size) OVER w AS size_of_second
    FROM records
    WINDOW w AS (PARTITION BY partition_key, second)
)
GROUP BY partition_key
"""

DECODE_VIEW_BATCHES = f"""
WITH {STREAM_VIEWS}
SELECT batch_id, record_no, partition_key, sequence_number, arrived_at,
       CASE WHEN doc IS NULL THEN 'unreadable'
            WHEN user_ip IS NULL THEN 'no_ip'
            ELSE 'ok' END AS status,
       {_FIELDS}
FROM stream_views
"""

DECODE_COUNT_BATCHES = f"""
WITH {STREAM_COUNTS}
SELECT record_id, item_id, items_count, count(*) OVER (PARTITION BY record_id) AS deliveries,
       max(retry_hint) OVER (PARTITION BY record_id) AS max_retry_hint
FROM stream_counts
WHERE record_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY record_id ORDER BY retry_hint NULLS LAST, invocation_id, record_no
) = 1
"""

DEDUPE_VIEWS = f"""
SELECT {_FIELDS}, min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at,
       count(*) AS copies
FROM item_views
GROUP BY ALL
"""

VIEW_FILE_QUALITY = f"""
WITH {FILE_VIEWS}
SELECT file_path, count(*) AS total_lines, count(*) FILTER (blank) AS blank_lines,
       count(*) FILTER (doc IS NULL AND NOT blank) AS malformed_lines,
       count(doc) FILTER (user_ip IS NULL) AS no_ip, count(doc) FILTER (item IS NULL) AS bad_item,
       count(doc) FILTER (ts IS NULL) AS bad_ts,
       count(user_ip) FILTER (item IS NOT NULL AND ts IS NOT NULL) AS good_lines,
       count(*) FILTER (occurrence > 1 AND NOT blank) AS repeated_lines
FROM (
    SELECT *, {as_int("item_id")} AS item,
           row_number() OVER (PARTITION BY line ORDER BY file_path, line_no) AS occurrence
    FROM file_views
)
GROUP BY file_path
"""

PROFILE_VIEW_FIELDS = f"""
WITH {FILE_VIEWS},
fields AS (
    SELECT file_path, field.key AS field_name,
           CASE WHEN field.type = 'VARCHAR' THEN 'string'
                WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(field.type) END AS json_type
    FROM file_views, json_each(doc) AS field
    QUALIFY row_number() OVER (
        PARTITION BY file_path, line_no, field.key ORDER BY field.id DESC
    ) = 1
)
SELECT field_name, json_type, count(*) AS line_count, count(DISTINCT file_path) AS file_count,
       min(file_path) AS first_file,
       field_name IN ('device_id', 'device_type', 'item_id', 'ts', 'user_ip') AS declared
FROM fields
GROUP BY field_name, json_type
"""

RECONCILE_STREAM_AND_FILES = f"""
WITH {FILE_VIEWS}, {STREAM_VIEWS}
SELECT {_FIELDS}, count(*) FILTER (streamed) AS stream_copies,
       count(*) FILTER (NOT streamed) AS file_copies
FROM (
    SELECT {_FIELDS}, true AS streamed FROM stream_views WHERE doc IS NOT NULL
    UNION ALL
    SELECT {_FIELDS}, false FROM file_views WHERE doc IS NOT NULL
)
GROUP BY {_FIELDS}
HAVING stream_copies <> file_copies
"""

PUBLISH_KEYED_VIEWS = f"""
SELECT coalesce(nullif(user_ip, ''), 'none') AS partition_key,
       CAST(to_json(struct_pack({_FIELDS})) AS VARCHAR) AS data, {_FIELDS}
FROM (SELECT * REPLACE (strftime(timezone('UTC', ts), '%Y-%m-%dT%H:%M:%SZ') AS ts) FROM item_views)
"""

COMPACT_VIEW_ARCHIVE = f"""
WITH {FILE_VIEWS}
SELECT {_FIELDS}, {utc_day("ts")} AS view_day FROM file_views WHERE doc IS NOT NULL
"""

PURGE_BLOCKED_VIEWS = f"""
SELECT {interval_start("arrived_at", 3600)} AS hour_start, count(*) AS views_before,
       count(*) FILTER (listed) AS views_removed, count(*) FILTER (NOT listed) AS views_after,
       bool_or(listed) AS rewritten
FROM (SELECT arrived_at, {IS_BLOCKLISTED} AS listed FROM item_views)
GROUP BY hour_start
"""
