"""DuckDB reference queries that tests use to verify the output of the detection jobs."""

from viewguard.sources.sql import (
    FILE_VIEWS,
    as_int,
    interval_start,
    utc_day,
    epoch_seconds,
)

_EPOCH_SECOND = epoch_seconds("ts")
SPAN_SECONDS = f"(max({_EPOCH_SECOND}) - min({_EPOCH_SECOND}))"
EXCEEDS_MAX_RATE = (
    f"coalesce({SPAN_SECONDS} > 0 AND count(item_id) > {SPAN_SECONDS}, false)"
)
IS_BLOCKLISTED = "coalesce(user_ip IN (SELECT suspicious_ip FROM ip_blocklist), false)"

FLAGGED_IN_FILES = f"""{FILE_VIEWS},
flagged AS (
    SELECT user_ip FROM file_views WHERE user_ip IS NOT NULL GROUP BY user_ip HAVING {EXCEEDS_MAX_RATE}
)"""

DETECT_AND_BLOCK_IPS = f"""
WITH {FLAGGED_IN_FILES}
SELECT suspicious_ip, name FROM ip_blocklist WHERE suspicious_ip NOT IN (FROM flagged)
UNION ALL
SELECT user_ip, NULL FROM flagged
"""

SUSPICIOUS_IPS = f"""
SELECT user_ip FROM item_views WHERE user_ip IS NOT NULL GROUP BY user_ip HAVING {EXCEEDS_MAX_RATE}
"""

IP_ACTIVITY = f"""
SELECT user_ip, count(item_id) AS number_of_events, {SPAN_SECONDS} AS ts_diff,
       count(item_id) / nullif({SPAN_SECONDS}, 0) AS events_per_second,
       user_ip IS NOT NULL AND {EXCEEDS_MAX_RATE} AS suspicious
FROM item_views
GROUP BY user_ip
"""

INCREMENTAL_IP_DETECTION = f"""
WITH views AS (SELECT *, {utc_day("arrived_at")} AS day FROM item_views WHERE user_ip IS NOT NULL),
failures AS (
    SELECT user_ip, loaded.day
    FROM views JOIN (SELECT DISTINCT day FROM views) loaded ON views.day <= loaded.day
    GROUP BY ALL
    HAVING {EXCEEDS_MAX_RATE}
)
SELECT user_ip, count(item_id) AS number_of_events,
       to_timestamp(min({_EPOCH_SECOND})) AS first_ts, to_timestamp(max({_EPOCH_SECOND})) AS last_ts,
       {EXCEEDS_MAX_RATE} AS suspicious_now,
       (SELECT min(day) FROM failures f WHERE f.user_ip = views.user_ip) AS blocked_on
FROM views
GROUP BY user_ip
"""

DETECT_FILTER_REPORT = f"""
SELECT device_type, count(*) AS all_views,
       count(*) FILTER (fate = 'listed') AS listed_views,
       count(*) FILTER (fate = 'flagged') AS flagged_views,
       count(*) FILTER (fate = 'kept') AS kept_views
FROM (
    SELECT device_type, CASE WHEN {IS_BLOCKLISTED} THEN 'listed'
                             WHEN user_ip IN ({SUSPICIOUS_IPS}) THEN 'flagged'
                             ELSE 'kept' END AS fate
    FROM item_views
)
GROUP BY device_type
"""

HOURLY_IP_DETECTION = f"""
SELECT *, hour_start = min(hour_start) OVER (PARTITION BY user_ip) AND NOT {IS_BLOCKLISTED} AS newly_blocked
FROM (
    SELECT {interval_start("arrived_at", 3600)} AS hour_start, user_ip,
           count(item_id) AS number_of_events, {SPAN_SECONDS} AS ts_diff
    FROM item_views
    WHERE user_ip IS NOT NULL
    GROUP BY 1, 2
    HAVING {EXCEEDS_MAX_RATE}
)
"""

CLOCK_EVADING_IPS = f"""
SELECT user_ip, count(item_id) AS number_of_events, {SPAN_SECONDS} AS ts_diff,
       {epoch_seconds("max(arrived_at)")} - {epoch_seconds("min(arrived_at)")} AS arrival_diff,
       {IS_BLOCKLISTED} AS listed
FROM item_views
WHERE user_ip IS NOT NULL
GROUP BY user_ip
HAVING arrival_diff > 0 AND number_of_events > arrival_diff AND NOT {EXCEEDS_MAX_RATE}
"""

RATE_THRESHOLD_SWEEP = f"""
WITH rates AS (
    SELECT user_ip, count(*) AS views, count(item_id) / nullif({SPAN_SECONDS}, 0) AS rate
    FROM item_views WHERE user_ip IS NOT NULL GROUP BY user_ip
),
addresses AS (
    SELECT views, coalesce(rate, 0) AS rate, is_bot FROM rates FULL JOIN ip_labels USING (user_ip)
)
SELECT threshold,
       count(*) FILTER (rate > threshold) AS flagged_ips,
       CAST(coalesce(sum(views) FILTER (rate > threshold), 0) AS BIGINT) AS flagged_views,
       count(*) FILTER (rate > threshold AND is_bot) AS caught_bots,
       count(*) FILTER (rate > threshold AND NOT is_bot) AS blocked_people,
       count(*) FILTER (rate <= threshold AND is_bot) AS missed_bots
FROM (SELECT unnest([0.015625, 0.0625, 0.25, 0.5, 1, 2, 4]::DOUBLE[]) AS threshold)
LEFT JOIN addresses ON true
GROUP BY threshold
"""

IP_PEAK_RATES = f"""
SELECT user_ip, views, recent AS peak_views, to_timestamp(second) AS peak_end,
       recent > 60 AS bursting
FROM (
    SELECT user_ip, {_EPOCH_SECOND} AS second, count(*) OVER (PARTITION BY user_ip) AS views,
           count(*) OVER (PARTITION BY user_ip ORDER BY {_EPOCH_SECOND} RANGE 59 PRECEDING) AS recent
    FROM item_views
    WHERE user_ip IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY user_ip ORDER BY recent DESC, second) = 1
"""

IP_TIMING_PROFILE = f"""
WITH gaps AS (
    SELECT user_ip, {_EPOCH_SECOND} - lag({_EPOCH_SECOND}) OVER (PARTITION BY user_ip ORDER BY ts) AS gap
    FROM item_views
    WHERE user_ip IS NOT NULL AND ts IS NOT NULL
    QUALIFY gap IS NOT NULL
)
SELECT user_ip, count(*) AS gaps, avg(gap) AS mean_gap, stddev_pop(gap) AS stddev_gap,
       list(gap ORDER BY gap)[(count(*) + 1) // 2] AS median_gap,
       first(gap ORDER BY times DESC, gap) AS common_gap, max(times) / count(*) AS common_gap_share
FROM (SELECT *, count(*) OVER (PARTITION BY user_ip, gap) AS times FROM gaps)
GROUP BY user_ip
"""

CATALOG_WALK_RUNS = f"""
WITH steps AS (
    SELECT DISTINCT user_ip, ts, {as_int("item_id")} AS item
    FROM item_views
    WHERE user_ip IS NOT NULL AND ts IS NOT NULL AND item IS NOT NULL
),
marked AS (
    SELECT *, item - 1 IS DISTINCT FROM lag(item) OVER w AS starts
    FROM steps
    WINDOW w AS (PARTITION BY user_ip ORDER BY ts, item)
)
SELECT user_ip, min(ts) AS start_ts, min(item) AS first_item, max(ts) AS end_ts,
       count(*) AS run_length
FROM (SELECT *, count_if(starts) OVER (PARTITION BY user_ip ORDER BY ts, item) AS run FROM marked)
GROUP BY user_ip, run
HAVING count(*) >= 10
"""

VISITOR_SESSIONS = f"""
WITH views AS (
    SELECT user_ip, coalesce(device_id, 'NULL') AS device_id, item_id, ts, {_EPOCH_SECOND} AS second
    FROM item_views
    WHERE user_ip IS NOT NULL AND ts IS NOT NULL
),
marked AS (
    SELECT *, second - lag(second) OVER (PARTITION BY user_ip, device_id ORDER BY second) AS gap
    FROM views
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER w AS no
    FROM marked
    WINDOW w AS (PARTITION BY user_ip, device_id ORDER BY second)
)
SELECT user_ip, device_id,
       to_timestamp(min(second)) AS start_ts, to_timestamp(max(second)) AS end_ts,
       count(*) AS views, count(DISTINCT item_id) AS distinct_items, {EXCEEDS_MAX_RATE} AS too_fast
FROM numbered
GROUP BY user_ip, device_id, no
"""
