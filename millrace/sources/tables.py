"""The standard tables and their schemas.

``seq`` is the sequence number assigned to a record at ingestion. It is unique within a table, may
have gaps, and alone determines arrival order. ``received_at`` is the wall-clock ingestion time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "text_files": (
        "file_id bigint, folder string, file_name string, modified_at timestamp, body string"
    ),
    "line_feed": "seq bigint, received_at timestamp, line string",
    "event_lines": "seq bigint, received_at timestamp, sender_id bigint, line string",
    "timed_events": (
        "seq bigint, received_at timestamp, feed int, sender_id bigint, "
        "event_key string, ts_ms bigint, amount bigint"
    ),
    "readings": "seq bigint, key_id bigint, amount bigint",
    "sink_records": "seq bigint, record_key string, amount int",
    "counter_runs": "run_id bigint, lane_id bigint, emitted bigint",
    "saved_averages": "key_id bigint, held_count bigint, held_sum bigint",
    "printed_lines": "job_id bigint, line_no bigint, lane int, line string",
    "saved_buffers": "old_lane bigint, held array<struct<record_key: string, amount: int>>",
    "window_settings": (
        "setting_id bigint, policy_name string, window_ms bigint, delay_ms bigint, "
        "tick_ms bigint, markers array<string>"
    ),
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    # ts is stored without a time zone. Declaring it as timestamp makes Spark always read it as UTC.
    "events": (
        "event_id bigint, ts timestamp, user_id bigint, event_type string, "
        "value double, props string"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
