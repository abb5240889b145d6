"""Declared schemas of the input tables and readers for a folder of Parquet tables.

Reading with a declared schema skips footer inference, and selecting columns
early lets the Parquet scan read only those (``ReadSchema`` in the plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

USER_EVENTS = (
    "user_id BIGINT, event_type STRING, points_spent BIGINT, "
    "event_time TIMESTAMP, inserted_at TIMESTAMP"
)
USER_VERSIONS = (
    "id BIGINT, seq BIGINT, name STRING, email STRING, role STRING, "
    "updated_at TIMESTAMP_NTZ, changed_by STRING"
)
USER_INFO = "STRUCT<registration_date: TIMESTAMP_NTZ, plan: STRING, country: STRING>"
ACTIVITY_DOCS = (
    "_id BIGINT, user_id BIGINT, event_type STRING, event_time TIMESTAMP_NTZ, "
    f"user_info {USER_INFO}, device STRING, tags ARRAY<STRING>"
)
ARCHIVED_DOCS = ACTIVITY_DOCS + ", archived_at TIMESTAMP_NTZ, archive_note STRING"
LOGIN_OUTBOX = "username STRING, event_type STRING, event_time TIMESTAMP_NTZ, sent_to_kafka BOOLEAN"
LOGIN_MESSAGES = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)
OBJECT_PUTS = "seq BIGINT, path STRING, content BINARY, length BIGINT, last_modified TIMESTAMP_NTZ"

SCHEMAS = {
    "user_events": USER_EVENTS,
    "user_versions": USER_VERSIONS,
    "activity_docs": ACTIVITY_DOCS,
    "archived_docs": ARCHIVED_DOCS,
    "login_outbox": LOGIN_OUTBOX,
    "login_messages": LOGIN_MESSAGES,
    "object_puts": OBJECT_PUTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` of ``data_dir`` (``<data_dir>/<name>.parquet``), optionally only ``columns``."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df
