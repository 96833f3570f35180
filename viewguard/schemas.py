"""DDL schemas for the view event and the standard input tables."""

VIEW_FIELDS = ("device_id", "device_type", "item_id", "ts", "user_ip")

VIEW_SCHEMA = (
    "device_id STRING, device_type STRING, item_id STRING, ts TIMESTAMP, user_ip STRING"
)
ARRIVED_VIEW_SCHEMA = f"{VIEW_SCHEMA}, arrived_at TIMESTAMP"
FILE_LINE_SCHEMA = "file_path STRING, line_no BIGINT, line STRING"
ITEM_DESCRIPTION_SCHEMA = "item_id STRING, description STRING"
RUN_ENTRY_SCHEMA = "custom_id BIGINT, logged_at TIMESTAMP_NTZ, user_id STRING"
RUN_REQUEST_SCHEMA = (
    f"file_path STRING, line_no BIGINT, arrived_at TIMESTAMP, {RUN_ENTRY_SCHEMA}"
)

VIEW_ENVELOPE_SCHEMA = """
    batch_id BIGINT,
    records ARRAY<STRUCT<
        kinesis: STRUCT<
            schema_version: STRING,
            partition_key: STRING,
            sequence_number: STRING,
            data: STRING,
            approximate_arrival_timestamp: DOUBLE>,
        event_source: STRING>>
"""

COUNT_ENVELOPE_SCHEMA = """
    invocation_id STRING,
    application_arn STRING,
    records ARRAY<STRUCT<
        record_id: STRING,
        delivery_metadata: STRUCT<retry_hint: INT>,
        data: STRING>>
"""

TABLE_SCHEMAS = {
    "item_views": ARRIVED_VIEW_SCHEMA,
    "view_lines": FILE_LINE_SCHEMA,
    "view_batches": VIEW_ENVELOPE_SCHEMA,
    "count_batches": COUNT_ENVELOPE_SCHEMA,
    "ip_blocklist": "suspicious_ip STRING, name STRING",
    "blocklist_puts": "put_id BIGINT, put_at TIMESTAMP, suspicious_ip STRING, name STRING",
    "ip_labels": "user_ip STRING, is_bot BOOLEAN, holdout BOOLEAN",
    "item_descriptions": ITEM_DESCRIPTION_SCHEMA,
    "item_desc_lines": FILE_LINE_SCHEMA,
    "crash_csv_records": "file_path STRING, record_no BIGINT, raw_bytes BINARY",
    "run_log": RUN_ENTRY_SCHEMA,
    "run_requests": RUN_REQUEST_SCHEMA,
}
