"""How the raw inputs are read, as DuckDB common table expressions.

The ``sql`` modules of the jobs build on these to state their results a second time, in the plainest
form and on another engine. The tests compare the two. No job runs this SQL.
"""

from __future__ import annotations


def as_int(text: str) -> str:
    """SQL for the number in a text of only ASCII digits that fits INT."""
    return f"CASE WHEN regexp_full_match({text}, '[0-9]+') THEN TRY_CAST({text} AS INTEGER) END"


def epoch_seconds(instant: str) -> str:
    """SQL for an instant's epoch seconds, floored."""
    return f"CAST(floor(epoch_us({instant}) / 1e6) AS BIGINT)"


def utc_day(instant: str) -> str:
    """SQL for an instant's UTC date."""
    return f"CAST(timezone('UTC', {instant}) AS DATE)"


def interval_start(instant: str, seconds: int) -> str:
    """SQL for the start of the UTC interval of ``seconds`` that holds an instant."""
    return f"to_timestamp(floor({epoch_seconds(instant)} / {seconds}) * {seconds})"


def _json_object_or_null(text: str) -> str:
    checked = f"CASE WHEN json_valid({text}) THEN {text} END"
    return f"CASE WHEN json_type({checked}) = 'OBJECT' THEN {text} END"


_VIEW_FIELDS = r"""
    doc ->> 'device_id' AS device_id, doc ->> 'device_type' AS device_type,
    doc ->> 'item_id' AS item_id,
    CASE WHEN regexp_full_match(
        doc ->> 'ts',
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)'
    ) THEN TRY_CAST(
        regexp_replace(doc ->> 'ts', '(T..:..)([Z+-])', '\1:00\2') AS TIMESTAMPTZ
    ) END AS ts,
    doc ->> 'user_ip' AS user_ip
"""

FILE_VIEWS = rf"""
file_views AS (
    SELECT *, {_VIEW_FIELDS}
    FROM (
        SELECT *, regexp_full_match(line, '[ \t\n\v\f\r]*') AS blank, {_json_object_or_null("line")} AS doc
        FROM view_lines
    )
)"""

STREAM_VIEWS = f"""
stream_views AS (
    SELECT *, {_VIEW_FIELDS}
    FROM (
        SELECT batch_id, CAST(record_no AS INTEGER) AS record_no,
               r.kinesis.partition_key, r.kinesis.sequence_number, r.kinesis.data,
               TRY(make_timestamptz(
                   CAST(round(r.kinesis.approximate_arrival_timestamp * 1000) AS BIGINT) * 1000
               )) AS arrived_at,
               TRY(decode(from_base64(r.kinesis.data))) AS payload,
               {_json_object_or_null("payload")} AS doc
        FROM (
            SELECT batch_id, unnest(records) AS r, generate_subscripts(records, 1) AS record_no
            FROM view_batches
        )
    )
)"""

STREAM_COUNTS = f"""
stream_counts AS (
    SELECT *,
           CASE WHEN json_type(doc, 'item_id') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(doc ->> 'item_id' AS INTEGER) END AS item_id,
           CASE WHEN json_type(doc, 'items_count') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(doc ->> 'items_count' AS INTEGER) END AS items_count
    FROM (
        SELECT invocation_id, CAST(record_no AS INTEGER) AS record_no, r.record_id,
               r.delivery_metadata.retry_hint, TRY(decode(from_base64(r.data))) AS payload,
               {_json_object_or_null("payload")} AS doc
        FROM (
            SELECT invocation_id, unnest(records) AS r, generate_subscripts(records, 1) AS record_no
            FROM count_batches
        )
    )
)"""

_WINDOWS_1252_CHARS = bytes(range(0x80, 0xA0)).decode("cp1252", "replace")

CRASH_RECORDS = f"""
crash_texts AS (
    SELECT file_path, record_no, array_to_string([
        CASE WHEN code BETWEEN 128 AND 159 THEN '{_WINDOWS_1252_CHARS}'[code - 127]
             ELSE chr(code) END
        FOR code IN [CAST('0x' || h AS INTEGER) FOR h IN regexp_extract_all(hex(raw_bytes), '..')]
    ], '') AS text
    FROM crash_csv_records
    WHERE octet_length(raw_bytes) > 0
),
crash_fields AS (
    SELECT file_path, record_no, [
        nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
        FOR f IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
    FROM crash_texts
    WHERE regexp_full_match(text || ',', '(("([^"]|"")*")?([^",\\n][^,\\n]*)?,)*')
),
crash_records AS (FROM crash_fields WHERE record_no <> 1 AND len(fields) <= 9)"""
