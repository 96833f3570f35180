"""DuckDB reference queries that tests use to verify the output of the item jobs."""

from viewguard.plans.blocklist.sql import IS_VALID_DEVICE
from viewguard.plans.detection.sql import IS_BLOCKLISTED
from viewguard.sources.sql import as_int, interval_start, utc_day, epoch_seconds

TRAILING_COUNT = """
count(*) OVER (PARTITION BY item_id ORDER BY epoch_us(arrived_at) RANGE 60000000 PRECEDING)
"""
ALERT_TEXT = "'Rate Alarm' AS subject, item_id || ' has too many views' AS message"

COUNTED_VIEWS = f"""
counted AS (
    FROM (SELECT * REPLACE ({as_int("item_id")} AS item_id) FROM item_views)
    WHERE item_id IS NOT NULL
),
counts AS (SELECT *, {TRAILING_COUNT} AS items_count FROM counted)"""

EVENT_TIME_COUNTS = f"""
SELECT item_id, to_timestamp({epoch_seconds("ts")}) AS ts, count(*) OVER (
    PARTITION BY item_id ORDER BY {epoch_seconds("counted.ts")} RANGE 60 PRECEDING
) AS items_count
FROM counted"""

ITEM_TRAILING_COUNT = f"WITH {COUNTED_VIEWS} {EVENT_TIME_COUNTS} WHERE ts IS NOT NULL"

ITEM_COUNTS_ORDERED = f"""
WITH {COUNTED_VIEWS}
SELECT row_number() OVER (ORDER BY arrived_at, items_count DESC, item_id) AS row_no,
       item_id, arrived_at, items_count
FROM counts
"""

ALERT_MESSAGES = f"""
WITH {COUNTED_VIEWS}
SELECT item_id, arrived_at, items_count, {ALERT_TEXT} FROM counts WHERE items_count > 1
"""

ALERT_THRESHOLD_BACKTEST = f"""
WITH {COUNTED_VIEWS},
both_kinds AS (
    SELECT 'raw' AS kind, item_id, items_count FROM counts
    UNION ALL
    SELECT 'filtered', item_id, {TRAILING_COUNT} FROM counted WHERE NOT {IS_BLOCKLISTED}
)
SELECT traffic, threshold, count(item_id) AS alerts, count(DISTINCT item_id) AS alerted_items
FROM (
    SELECT traffic, unnest([0, 1, 2, 5, 10, 30, 100]) AS threshold
    FROM (VALUES ('raw'), ('filtered')) kinds(traffic)
)
LEFT JOIN both_kinds ON kind = traffic AND items_count > threshold
GROUP BY traffic, threshold
"""

ITEM_ALERT_THRESHOLDS = f"""
WITH {COUNTED_VIEWS},
split AS (
    SELECT *,
           {utc_day("arrived_at")} = (SELECT {utc_day("max(arrived_at)")} FROM item_views) AS test
    FROM counts
),
learned AS (
    SELECT item_id, list(items_count ORDER BY items_count)[(99 * count(*) + 99) // 100] AS learned
    FROM split WHERE NOT test GROUP BY item_id
)
SELECT item_id, count(*) FILTER (NOT test) AS history_views, coalesce(learned, 1) AS threshold,
       count(*) FILTER (test) AS test_views,
       count(*) FILTER (test AND items_count > coalesce(learned, 1)) AS test_alerts
FROM split LEFT JOIN learned l USING (item_id)
GROUP BY item_id, learned
"""

SURGE_EPISODES = f"""
WITH {COUNTED_VIEWS},
alerts AS (
    SELECT *, epoch_us(arrived_at)
              - lag(epoch_us(arrived_at)) OVER (PARTITION BY item_id ORDER BY arrived_at) AS gap
    FROM counts WHERE items_count > 1
)
SELECT item_id, min(arrived_at) AS started_at, max(arrived_at) AS ended_at, count(*) AS alerts,
       max(items_count) AS peak_count
FROM (
    SELECT *, count(*) FILTER (gap > 60000000) OVER (PARTITION BY item_id ORDER BY arrived_at) AS no
    FROM alerts
)
GROUP BY item_id, no
"""

SURGE_ATTRIBUTION = f"""
WITH {COUNTED_VIEWS},
peaks AS (
    SELECT item_id, arrived_at AS peak_at, items_count AS peak_count
    FROM counts WHERE items_count > 1
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY items_count DESC, arrived_at) = 1
),
senders AS (
    SELECT item_id, peak_at, peak_count, user_ip, count(*) AS views
    FROM peaks JOIN counted USING (item_id)
    WHERE epoch_us(peak_at) - epoch_us(arrived_at) BETWEEN 0 AND 60000000
    GROUP BY ALL
)
SELECT item_id, peak_at, peak_count, count(user_ip) AS addresses,
       CAST(coalesce(sum(views) FILTER ({IS_BLOCKLISTED}), 0) AS BIGINT) AS blocked_views,
       first(user_ip ORDER BY views DESC, user_ip) FILTER (user_ip IS NOT NULL) AS top_ip,
       coalesce(max(views) FILTER (user_ip IS NOT NULL), 0) AS top_ip_views
FROM senders
GROUP BY item_id, peak_at, peak_count
"""

ITEM_SURGE_VS_BASELINE = f"""
WITH {COUNTED_VIEWS},
minutes AS (
    SELECT item_id, {interval_start("arrived_at", 60)} AS minute_start, count(*) AS views
    FROM counted GROUP BY ALL
),
baselines AS (
    SELECT *, coalesce(sum(views) OVER w, 0) AS total,
           60 * coalesce(sum(views * views) OVER w, 0) - total * total AS spread
    FROM minutes
    WINDOW w AS (
        PARTITION BY item_id ORDER BY {epoch_seconds("minute_start")}
        RANGE BETWEEN 3600 PRECEDING AND 60 PRECEDING
    )
)
SELECT item_id, minute_start, views,
       total / 60 AS baseline_mean, sqrt(spread) / 60 AS baseline_stddev
FROM baselines
WHERE views >= 5 AND 60 * views > total AND (60 * views - total) * (60 * views - total) > 9 * spread
"""

TOP_ITEMS_DESCRIBED = f"""
SELECT hour_start,
       row_number() OVER (PARTITION BY hour_start ORDER BY views DESC, item_id)::INTEGER AS place,
       item_id, views, views / sum(views) OVER (PARTITION BY hour_start) AS share,
       (SELECT min(description) FROM item_descriptions d WHERE d.item_id = c.item_id) AS description
FROM (
    SELECT {interval_start("ts", 3600)} AS hour_start, item_id, count(*) AS views
    FROM item_views
    WHERE item_id IS NOT NULL AND ts IS NOT NULL AND NOT {IS_BLOCKLISTED}
    GROUP BY ALL
) c
QUALIFY place <= 10
"""

ITEM_RANK_DISTORTION = f"""
SELECT *, (all_views - clean_views) / all_views AS blocked_share,
       rank() OVER (ORDER BY all_views DESC) AS raw_rank,
       rank() OVER (ORDER BY clean_views DESC) AS clean_rank,
       clean_rank - raw_rank AS places_gained
FROM (
    SELECT item_id, count(*) AS all_views, count(*) FILTER (NOT {IS_BLOCKLISTED}) AS clean_views
    FROM item_views WHERE item_id IS NOT NULL GROUP BY item_id
)
"""

ALSO_VIEWED_ITEMS = f"""
WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS audience
    FROM (
        SELECT DISTINCT item_id, device_id
        FROM item_views
        WHERE item_id IS NOT NULL AND user_ip IS NOT NULL AND NOT {IS_BLOCKLISTED} AND {IS_VALID_DEVICE}
    )
),
pairs AS (
    SELECT a.item_id, b.item_id AS other_item_id, count(*) AS shared_devices,
           count(*) / (max(a.audience + b.audience) - count(*)) AS similarity
    FROM audiences a JOIN audiences b ON a.device_id = b.device_id AND a.item_id <> b.item_id
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT item_id,
       CAST(row_number() OVER (
           PARTITION BY item_id ORDER BY similarity DESC, shared_devices DESC, other_item_id
       ) AS INTEGER) AS place,
       other_item_id, shared_devices, similarity
FROM pairs
QUALIFY place <= 10
"""
