"""DuckDB reference queries used to test the shared-device and shared-item jobs."""

from viewguard.plans.blocklist.sql import IS_VALID_DEVICE
from viewguard.plans.detection.sql import IS_BLOCKLISTED

_LINKS = f"""
links AS MATERIALIZED (
    SELECT DISTINCT user_ip, device_id, {IS_BLOCKLISTED} AS listed
    FROM item_views
    WHERE user_ip IS NOT NULL AND {IS_VALID_DEVICE}
)"""

IP_DEVICE_CLUSTERS = f"""
WITH RECURSIVE {_LINKS},
labels(user_ip, cluster_id) USING KEY (user_ip) AS (
    SELECT DISTINCT user_ip, user_ip FROM links
    UNION ALL
    SELECT user_ip, min(offered)
    FROM (
        SELECT device_id, min(cluster_id) AS offered
        FROM labels JOIN links USING (user_ip) GROUP BY device_id
    )
    JOIN links USING (device_id)
    JOIN recurring.labels known USING (user_ip)
    WHERE offered < known.cluster_id
    GROUP BY user_ip
)
SELECT user_ip, cluster_id, cluster_ips, cluster_devices, cluster_blocked_ips
FROM labels JOIN (
    SELECT cluster_id, count(DISTINCT user_ip) AS cluster_ips,
           count(DISTINCT device_id) AS cluster_devices,
           count(DISTINCT user_ip) FILTER (listed) AS cluster_blocked_ips
    FROM labels JOIN links USING (user_ip)
    GROUP BY cluster_id
) USING (cluster_id)
"""

BLOCKLIST_LINK_DISTANCE = f"""
WITH RECURSIVE {_LINKS},
reached(user_ip, hops, nearest_blocked_ip) USING KEY (user_ip) AS (
    SELECT DISTINCT user_ip, 0, user_ip FROM links WHERE listed
    UNION ALL
    SELECT user_ip, min(hops) + 1, min(source)
    FROM (
        SELECT device_id, min(hops) AS hops, min(nearest_blocked_ip) AS source
        FROM reached JOIN links USING (user_ip) GROUP BY device_id
    )
    JOIN links USING (device_id)
    ANTI JOIN recurring.reached USING (user_ip)
    GROUP BY user_ip
)
FROM reached
"""

IP_RISK_PROPAGATION = f"""
WITH RECURSIVE {_LINKS},
risks(step, user_ip, listed, risk) AS (
    SELECT DISTINCT 0, user_ip, listed, CAST(listed AS DOUBLE) FROM links
    UNION ALL
    SELECT step + 1, user_ip, listed, CASE WHEN listed THEN 1 ELSE 0.85 * avg(device_risk) END
    FROM (
        SELECT step, device_id, avg(risk) AS device_risk
        FROM risks JOIN links USING (user_ip) WHERE step < 10 GROUP BY ALL
    )
    JOIN links USING (device_id)
    GROUP BY step, user_ip, listed
)
SELECT user_ip, listed, risk FROM risks WHERE step = 10
"""

VIEW_INFLATION_CORE = """
WITH RECURSIVE peeled(user_ip, item_id, views, core_items, core_addresses, stable) AS (
    SELECT user_ip, item_id, count(*), 5::BIGINT, 4::BIGINT, false
    FROM item_views
    WHERE user_ip IS NOT NULL AND item_id IS NOT NULL
    GROUP BY user_ip, item_id
    HAVING count(*) >= 3
    UNION ALL
    SELECT *, bool_and(items >= 5 AND addresses >= 4) OVER ()
    FROM (
        SELECT user_ip, item_id, views, count(*) OVER (PARTITION BY user_ip) AS items,
               count(*) OVER (PARTITION BY item_id) AS addresses
        FROM peeled
        WHERE NOT stable AND core_items >= 5 AND core_addresses >= 4
    )
)
SELECT * EXCLUDE (stable) FROM peeled WHERE stable
"""

LOOKALIKE_IP_PAIRS = """
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY user_ip) AS size
    FROM (
        SELECT DISTINCT user_ip, item_id FROM item_views
        WHERE user_ip IS NOT NULL AND item_id IS NOT NULL
    )
    QUALIFY size >= 10
)
SELECT a.user_ip AS ip_a, b.user_ip AS ip_b, count(*) AS shared_items,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM members a JOIN members b ON a.item_id = b.item_id AND a.user_ip < b.user_ip
GROUP BY a.user_ip, b.user_ip, a.size, b.size
HAVING similarity >= 0.75
"""
