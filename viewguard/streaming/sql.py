"""DuckDB reference queries that the tests use to verify the final output of the streaming jobs."""

from viewguard.plans.detection.sql import FLAGGED_IN_FILES, IS_BLOCKLISTED
from viewguard.plans.items.sql import (
    ALERT_TEXT,
    COUNTED_VIEWS,
    EVENT_TIME_COUNTS,
    TRAILING_COUNT,
)
from viewguard.plans.loads.sql import IS_VALID_ENTRY
from viewguard.sources.sql import (
    STREAM_COUNTS,
    STREAM_VIEWS,
    as_int,
    interval_start,
    utc_day,
    epoch_seconds,
)

STREAM_FILTER_BLOCKED_VIEWS = rf"""
WITH {STREAM_VIEWS}
SELECT batch_id, record_no, user_ip, regexp_replace(payload, '[\r\n]', '', 'g') AS line
FROM stream_views
WHERE user_ip IS NOT NULL AND NOT {IS_BLOCKLISTED}
"""

DETECT_THEN_STREAM_AND_REPORT = f"""
WITH {FLAGGED_IN_FILES}, {STREAM_VIEWS}
SELECT device_type, count(*) AS views
FROM stream_views ANTI JOIN flagged USING (user_ip)
WHERE user_ip IS NOT NULL AND NOT {IS_BLOCKLISTED}
GROUP BY device_type
"""

STREAM_LIVE_BLOCKLIST_FILTER = f"""
SELECT device_id, device_type, item_id, ts, user_ip, arrived_at
FROM item_views ANTI JOIN blocklist_puts ON suspicious_ip = user_ip AND put_at <= arrived_at
WHERE user_ip IS NOT NULL AND NOT {IS_BLOCKLISTED}
"""

STREAM_ITEM_VIEW_COUNTS = f"""
WITH {COUNTED_VIEWS}
SELECT item_id, arrived_at, items_count FROM counts
"""

STREAM_ITEM_TRAILING_COUNT = f"""
WITH {COUNTED_VIEWS} {EVENT_TIME_COUNTS}
WHERE epoch_us(arrived_at) - epoch_us(counted.ts) <= 5000000
"""

STREAM_ITEM_TUMBLING_COUNTS = f"""
WITH {COUNTED_VIEWS}
SELECT item_id, {interval_start("arrived_at", 10)} AS window_start, count(*) AS items_count
FROM counted
GROUP BY ALL
"""

STREAM_TRENDING_ITEMS = f"""
SELECT window_start,
       CAST(row_number() OVER (
           PARTITION BY window_start ORDER BY addresses DESC, views DESC, item_id
       ) AS INTEGER) AS place,
       item_id, addresses, views
FROM (
    SELECT window_start, item_id, count(DISTINCT user_ip) AS addresses, count(*) AS views
    FROM (
        SELECT *, {interval_start("arrived_at", 300)}
                  - to_minutes(unnest([0, 5, 10])) AS window_start
        FROM item_views
        WHERE item_id IS NOT NULL AND user_ip IS NOT NULL AND NOT {IS_BLOCKLISTED}
    )
    GROUP BY ALL
)
QUALIFY place <= 5
"""

STREAM_SURGE_ALERTS = f"""
WITH {STREAM_COUNTS}
SELECT invocation_id, record_no, item_id, items_count, {ALERT_TEXT}
FROM stream_counts
WHERE item_id IS NOT NULL AND items_count > 1
"""

STREAM_VIEWS_TO_ALERTS = f"""
WITH {STREAM_VIEWS},
firsts AS (
    SELECT sequence_number, {as_int("item_id")} AS item_id, arrived_at, user_ip
    FROM stream_views
    WHERE sequence_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sequence_number ORDER BY batch_id, record_no) = 1
)
SELECT sequence_number, item_id, arrived_at, {TRAILING_COUNT} AS items_count, {ALERT_TEXT}
FROM firsts
WHERE item_id IS NOT NULL AND arrived_at IS NOT NULL AND user_ip IS NOT NULL AND NOT {IS_BLOCKLISTED}
QUALIFY items_count > 1
"""

STREAM_ALERT_COOLDOWN = f"""
WITH RECURSIVE {COUNTED_VIEWS},
alerts AS MATERIALIZED (
    SELECT DISTINCT item_id, arrived_at, items_count,
           count(*) OVER (w RANGE BETWEEN CURRENT ROW AND 299999999 FOLLOWING) - 1 AS held_back,
           min(arrived_at) OVER (w RANGE BETWEEN 300000000 FOLLOWING AND UNBOUNDED FOLLOWING)
               AS next
    FROM counts
    WHERE items_count > 1
    WINDOW w AS (PARTITION BY item_id ORDER BY epoch_us(arrived_at))
),
sent(item_id, arrived_at) AS (
    SELECT item_id, min(arrived_at) FROM alerts GROUP BY item_id
    UNION ALL
    SELECT item_id, next FROM sent JOIN alerts USING (item_id, arrived_at)
)
SELECT item_id, arrived_at AS sent_at, items_count, held_back
FROM sent JOIN alerts USING (item_id, arrived_at)
"""

STREAM_DETECT_AND_BLOCK = f"""
SELECT user_ip, arrived_at AS blocked_at, number_of_events, ts_diff, dropped_views
FROM (
    SELECT user_ip, arrived_at, count(item_id) OVER w AS number_of_events,
           max({epoch_seconds("ts")}) OVER w - min({epoch_seconds("ts")}) OVER w AS ts_diff,
           count(*) OVER (PARTITION BY user_ip) - count(*) OVER w AS dropped_views
    FROM item_views
    WHERE user_ip IS NOT NULL
    WINDOW w AS (PARTITION BY user_ip ORDER BY arrived_at)
)
WHERE ts_diff > 0 AND number_of_events > ts_diff
QUALIFY row_number() OVER (PARTITION BY user_ip ORDER BY arrived_at) = 1
"""

STREAM_IP_BURSTS = """
WITH marked AS (
    SELECT *, epoch_us(arrived_at)
              - lag(epoch_us(arrived_at)) OVER (PARTITION BY user_ip ORDER BY arrived_at) AS gap
    FROM item_views
    WHERE user_ip IS NOT NULL
)
SELECT user_ip, min(arrived_at) AS started_at, max(arrived_at) AS ended_at, count(*) AS views,
       count(DISTINCT item_id) AS distinct_items
FROM (
    SELECT *, count(*) FILTER (gap > 10000000) OVER (PARTITION BY user_ip ORDER BY arrived_at) AS no
    FROM marked
)
GROUP BY user_ip, no
HAVING count(*) >= 20
"""

STREAM_DEVICE_TYPE_TOTALS = f"""
SELECT {utc_day("ts")} AS view_day, device_type, count(*) AS views,
       max(arrived_at) AS last_arrived_at
FROM item_views
WHERE user_ip IS NOT NULL AND NOT {IS_BLOCKLISTED}
GROUP BY ALL
"""

STREAM_DEDUPE_RECORDS = f"""
WITH {STREAM_VIEWS}
SELECT DISTINCT sequence_number, partition_key, data
FROM stream_views
WHERE sequence_number IS NOT NULL
"""

STREAM_LOAD_ON_ARRIVAL = f"""
SELECT *, CAST(
    (SELECT count(*) FROM run_log WHERE {IS_VALID_ENTRY})
    + sum(appended_rows) OVER (ORDER BY arrived_at, file_path)
AS BIGINT) AS table_rows
FROM (
    SELECT file_path, min(arrived_at) AS arrived_at,
           count(*) FILTER ({IS_VALID_ENTRY}) AS appended_rows,
           count(*) FILTER (NOT {IS_VALID_ENTRY}) AS rejected_rows
    FROM run_requests
    GROUP BY file_path
)
"""

PUBLISH_THEN_FILTER_VIEWS = f"""
SELECT CASE WHEN user_ip IS NULL THEN 'rejected' ELSE 'forwarded' END AS outcome,
       device_id, device_type, item_id, to_timestamp({epoch_seconds("ts")}) AS ts, user_ip
FROM item_views
WHERE user_ip IS NULL OR NOT {IS_BLOCKLISTED}
"""

STREAM_COUNT_THEN_ALERT = f"""
WITH {COUNTED_VIEWS}
SELECT item_id, CAST(items_count AS INTEGER) AS items_count, {ALERT_TEXT}
FROM counts
WHERE items_count > 1
"""
