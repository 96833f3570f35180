"""DuckDB reference queries that produce the expected results for the blocklist job tests."""

from viewguard.plans.detection.sql import IS_BLOCKLISTED
from viewguard.sources.sql import utc_day

IS_VALID_DEVICE = "device_id NOT IN ('', 'NULL', '00000000')"

BLOCKLIST_APPLY_PUTS = """
SELECT suspicious_ip, name, put_id AS last_put_id
FROM (FROM ip_blocklist UNION ALL BY NAME FROM blocklist_puts)
WHERE suspicious_ip IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY suspicious_ip ORDER BY put_at DESC NULLS LAST, put_id DESC
) = 1
"""

BLOCKLIST_LOOKUP = """
SELECT DISTINCT user_ip, suspicious_ip IS NOT NULL AS found, name
FROM item_views LEFT JOIN ip_blocklist ON user_ip = suspicious_ip
WHERE user_ip IS NOT NULL
"""

UNBLOCKED_VIEWS = f"""
SELECT device_id, device_type, item_id, ts, user_ip, arrived_at FROM item_views WHERE NOT {IS_BLOCKLISTED}
"""

BLOCKLIST_HISTORY = """
WITH writes AS (
    FROM (FROM ip_blocklist UNION ALL BY NAME FROM blocklist_puts)
    WHERE suspicious_ip IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY suspicious_ip, put_at ORDER BY put_id DESC) = 1
),
changes AS (
    FROM writes
    WINDOW earlier AS (PARTITION BY suspicious_ip ORDER BY put_at NULLS FIRST)
    QUALIFY row_number() OVER earlier = 1 OR name IS DISTINCT FROM lag(name) OVER earlier
)
SELECT suspicious_ip, CAST(row_number() OVER w AS INTEGER) AS version_no, name,
       put_at AS valid_from, lead(put_at) OVER w AS valid_to
FROM changes
WINDOW w AS (PARTITION BY suspicious_ip ORDER BY put_at NULLS FIRST)
"""

BLOCKLIST_HIT_REPORT = f"""
SELECT suspicious_ip, name, count(user_ip) AS hits, count(DISTINCT item_id) AS distinct_items,
       count(DISTINCT {utc_day("arrived_at")}) AS active_days,
       min(arrived_at) AS first_hit_at, max(arrived_at) AS last_hit_at
FROM ip_blocklist LEFT JOIN item_views ON user_ip = suspicious_ip
GROUP BY suspicious_ip, name
"""

VIEWS_BEFORE_BLOCK = """
SELECT suspicious_ip, blocked_at,
       count(*) FILTER (arrived_at < blocked_at) AS passed_views,
       count(*) FILTER (arrived_at >= blocked_at) AS stopped_views,
       (epoch_us(blocked_at) - epoch_us(min(arrived_at) FILTER (arrived_at < blocked_at)))
           // 1000000 AS exposure_seconds
FROM (
    SELECT suspicious_ip, min(put_at) AS blocked_at
    FROM blocklist_puts ANTI JOIN ip_blocklist USING (suspicious_ip)
    WHERE suspicious_ip IS NOT NULL
    GROUP BY suspicious_ip
) LEFT JOIN item_views ON user_ip = suspicious_ip
GROUP BY suspicious_ip, blocked_at
"""

SUBNET_ABUSE_ROLLUP = rf"""
WITH views AS (
    SELECT user_ip, string_split(user_ip, '.') AS octets, {IS_BLOCKLISTED} AS listed,
           unnest([1, 2, 3]) AS kept
    FROM item_views
    WHERE regexp_full_match(user_ip, '(0|[1-9]\d?\d?)(\.(0|[1-9]\d?\d?)){{3}}')
      AND list_max(TRY_CAST(string_split(user_ip, '.') AS INTEGER[])) <= 255
)
SELECT kept * 8 AS prefix_length,
       array_to_string(octets[:kept], '.') || repeat('.0', 4 - kept) AS network,
       count(DISTINCT user_ip) AS addresses, count(*) AS views,
       count(DISTINCT user_ip) FILTER (listed) AS blocked_addresses,
       count(*) FILTER (listed) AS blocked_views
FROM views
GROUP BY 1, 2
"""

BLOCKED_DEVICE_EVASION = f"""
WITH views AS (
    SELECT device_id, user_ip, arrived_at, {IS_BLOCKLISTED} AS listed
    FROM item_views
    WHERE user_ip IS NOT NULL AND {IS_VALID_DEVICE}
),
evasions AS (
    SELECT device_id, user_ip, count(*) AS evading_views, min(arrived_at) AS first_evasion_at
    FROM (
        FROM views
        QUALIFY NOT listed
            AND arrived_at > min(arrived_at) FILTER (listed) OVER (PARTITION BY device_id)
    )
    GROUP BY device_id, user_ip
)
SELECT e.*, b.user_ip AS blocked_ip, b.arrived_at AS blocked_seen_at
FROM evasions e
ASOF JOIN (
    SELECT device_id, arrived_at, min(user_ip) AS user_ip FROM views WHERE listed GROUP BY ALL
) b ON b.device_id = e.device_id AND b.arrived_at < e.first_evasion_at
"""

BLOCKLIST_PUBLISH_VERSIONS = f"""
WITH writes AS (
    SELECT *, 0 AS version_no FROM ip_blocklist
    UNION ALL BY NAME
    SELECT *, {utc_day("put_at")} AS put_day,
           CAST(dense_rank() OVER (ORDER BY put_day) AS INTEGER) AS version_no
    FROM blocklist_puts
    WHERE suspicious_ip IS NOT NULL
),
versions AS (SELECT DISTINCT version_no, put_day FROM writes)
SELECT versions.version_no, versions.put_day, suspicious_ip, name,
       versions.version_no = (SELECT max(version_no) FROM versions) AS is_current
FROM versions JOIN writes ON writes.version_no <= versions.version_no
QUALIFY row_number() OVER (
    PARTITION BY versions.version_no, suspicious_ip ORDER BY put_at DESC NULLS LAST, put_id DESC
) = 1
"""
