"""DuckDB reference queries that the tests use to verify the ML jobs' exactly computable columns."""

from viewguard.plans.items.sql import COUNTED_VIEWS
from viewguard.sources.sql import interval_start

LABEL_USES = """
SELECT user_ip, count(*) AS views,
       CASE holdout WHEN true THEN 'test' WHEN false THEN 'train' ELSE 'none' END AS label_use
FROM item_views LEFT JOIN ip_labels USING (user_ip)
WHERE user_ip IS NOT NULL
GROUP BY user_ip, holdout
"""

ADDRESS_FIGURES = f"""
SELECT user_ip, count(*) AS views, count(DISTINCT item_id) AS distinct_items,
       (epoch_us(max(arrived_at)) - epoch_us(min(arrived_at))) // 1000000 AS span_seconds,
       max(in_minute) AS peak_minute_views
FROM (
    SELECT *, count(*) OVER (PARTITION BY user_ip, {interval_start("arrived_at", 60)}) AS in_minute
    FROM item_views
    WHERE user_ip IS NOT NULL
)
GROUP BY user_ip
"""

LATEST_DAY_VIEWS = f"""
WITH {COUNTED_VIEWS},
latest AS (SELECT {interval_start("max(arrived_at)", 86400)} FROM item_views),
hours AS (
    SELECT item_id, (FROM latest) + to_hours(unnest(range(24))) AS hour_start
    FROM (SELECT DISTINCT item_id FROM counted WHERE arrived_at < (FROM latest))
)
SELECT h.item_id, hour_start, count(arrived_at) AS actual_views
FROM hours h
LEFT JOIN counted c ON c.item_id = h.item_id AND {interval_start("arrived_at", 3600)} = hour_start
GROUP BY ALL
"""
