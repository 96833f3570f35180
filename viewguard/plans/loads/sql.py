"""DuckDB reference queries that the tests use to verify the auxiliary load jobs."""

from viewguard.sources.sql import CRASH_RECORDS, as_int

IS_VALID_ENTRY = """
coalesce(custom_id IS NOT NULL AND logged_at IS NOT NULL AND length(user_id) <= 50, false)
"""

CRASH_COUNTS_BY_YEAR = f"""
WITH {CRASH_RECORDS}
SELECT {as_int("fields[2]")} AS crash_year, count(*) AS crashes
FROM crash_records
WHERE crash_year IS NOT NULL
GROUP BY crash_year
ORDER BY crash_year
"""

CRASH_YEAR_MAP = f"""
SELECT '{{'
       || coalesce(string_agg('"' || crash_year || '":' || crashes, ',' ORDER BY crash_year), '')
       || '}}' AS crashes_by_year
FROM ({CRASH_COUNTS_BY_YEAR})
"""

CRASH_CSV_TO_UTF8 = f"""
WITH {CRASH_RECORDS}
SELECT fields[1] AS report, fields[2] AS crash_year, fields[3] AS crash_month,
       fields[4] AS crash_hour, fields[5] AS kind, fields[6] AS injured, fields[7] AS place,
       fields[8] AS damage, fields[9] AS notes
FROM crash_records
"""

CRASH_LOAD_BY_HEADER = f"""
WITH {CRASH_RECORDS},
headers AS (
    SELECT file_path, fields AS header
    FROM crash_fields
    WHERE record_no = 1 AND list_contains(fields, 'Year') AND list_unique(fields) = len(fields)
),
cells AS (
    SELECT {as_int("fields[list_position(header, 'Year')]")} AS crash_year,
           unnest(header) AS column_name, unnest(fields) AS value
    FROM crash_fields JOIN headers USING (file_path)
    WHERE record_no <> 1 AND len(fields) <= len(header)
)
SELECT crash_year, column_name, count(*) AS records, count(nullif(value, 'NA')) AS filled_values
FROM cells
WHERE crash_year IS NOT NULL
GROUP BY ALL
"""

CRASH_PREVIEW = f"{CRASH_CSV_TO_UTF8} ORDER BY file_path, record_no LIMIT 10"

CRASH_COLUMN_TYPES = rf"""
WITH {CRASH_RECORDS},
tallies AS (
    SELECT CAST(column_no AS INTEGER) AS column_no,
           count(*) FILTER (value IS NULL OR value = 'NA') AS missing_values,
           count(*) FILTER (regexp_full_match(value, '-?\d{{1,18}}')) AS whole_values,
           count(*) FILTER (regexp_full_match(value, '-?\d{{1,18}}\.\d+')) AS decimal_values,
           count(*) - missing_values - whole_values - decimal_values AS text_values
    FROM (
        SELECT column_no, fields[column_no] AS value
        FROM (SELECT fields, unnest(range(1, 10)) AS column_no FROM crash_records)
    )
    GROUP BY column_no
)
SELECT *, CASE WHEN text_values > 0 OR whole_values + decimal_values = 0 THEN 'string'
               WHEN decimal_values > 0 THEN 'double' ELSE 'bigint' END AS inferred_type
FROM tallies
"""

_VALID_LINES = """
good_lines AS (
    SELECT file_path, line_no, parts[1] AS item_id, nullif(parts[2], '') AS description
    FROM (SELECT *, string_split(line, chr(9)) AS parts FROM item_desc_lines WHERE line_no > 1)
    WHERE len(parts) = 2 AND parts[1] <> ''
)"""

ITEM_DESCRIPTIONS_LOAD = (
    f"WITH {_VALID_LINES} SELECT item_id, description FROM good_lines"
)

ITEM_DESCRIPTIONS_MERGE = f"""
WITH {_VALID_LINES},
stored AS (
    SELECT item_id, min(description) AS description
    FROM item_descriptions WHERE item_id IS NOT NULL GROUP BY item_id
),
updates AS (
    FROM good_lines
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY file_path DESC, line_no DESC) = 1
)
SELECT item_id, description, 'unchanged' AS outcome FROM stored ANTI JOIN updates USING (item_id)
UNION ALL
SELECT u.item_id, u.description,
       CASE WHEN s.item_id IS NULL THEN 'inserted'
            WHEN s.description IS DISTINCT FROM u.description THEN 'updated'
            ELSE 'unchanged' END
FROM updates u LEFT JOIN stored s ON s.item_id = u.item_id
"""

ITEM_DESCRIPTIONS_FROM_DATABASE = """
SELECT item_id, description, count(*) OVER () AS table_rows FROM item_descriptions
"""
