"""Raw feed tables: names, expected columns and readers.

Each feed is one Parquet dataset ``<data_dir>/<name>.parquet``. Reading is
lazy; column pruning and filter pushdown reach the Parquet scan because every
job selects and filters with built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns each raw feed must carry, in export order.
SESSION_COLUMNS = [
    "session_id", "session_date", "user_pseudo_id", "source", "medium", "channel", "campaign",
    "landing_page", "sessions", "users", "new_users", "pageviews", "bounce_rate",
    "avg_session_duration", "conversions", "revenue", "device_category", "operating_system",
    "browser", "country", "city", "ingested_at",
]
EVENT_COLUMNS = [
    "event_id", "event_timestamp", "session_id", "user_id", "event_type", "page_url",
    "scroll_depth", "session_duration", "device_type", "browser", "referrer_url", "element_id",
    "element_class", "element_text", "event_value", "event_params", "ingested_at",
]
ACCESS_LOG_COLUMNS = [
    "log_timestamp", "ip_address", "request_method", "url", "status_code", "response_size",
    "user_agent", "referrer", "response_time_ms",
]
CRAWL_COLUMNS = [
    "url", "scraped_at", "canonical_url", "title", "meta_description", "h1", "word_count",
    "page_type", "load_time_ms", "internal_links", "external_links", "images_count",
    "has_schema_org", "page_size_kb", "http_status",
]
LOAD_RUN_COLUMNS = [
    "run_id", "job_name", "mode", "status", "started_at", "finished_at", "duration_s",
    "rows_loaded", "error_message",
]
ALERT_COLUMNS = [
    "alert_id", "alert_type", "severity", "message", "recommended_action", "is_resolved",
    "created_at", "resolved_at",
]

EXPECTED_COLUMNS = {
    "web_sessions": SESSION_COLUMNS,
    "web_events": EVENT_COLUMNS,
    "access_log": ACCESS_LOG_COLUMNS,
    "page_crawls": CRAWL_COLUMNS,
    "load_runs": LOAD_RUN_COLUMNS,
    "alert_history": ALERT_COLUMNS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw feed table."""
    return spark.read.parquet(table_path(data_dir, name))
