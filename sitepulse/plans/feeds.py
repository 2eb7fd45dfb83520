"""Validated, cleaned frames of the four raw feeds.

Every report starts from one of these frames, so the row rules, repeat
handling and URL normalisation are defined once:

* sessions  -- distinct session-export rows that pass the session rules,
  strings trimmed, numbers null -> 0, ``bounce`` = bounce_rate > 0.5.
  ``sessions`` is a weight (pre-aggregated export rows carry 2-50).
* events    -- one row per event_id among beacons passing the event rules
  (repeated beacons are identical copies), with a normalised page ``path``.
* requests  -- access-log lines passing the log rules (repeats are real
  requests and are kept), with ``path`` = URL before '?', no trailing '/'.
* crawls    -- latest crawl per normalised URL.

Each frame also has a DuckDB SQL twin (``*_SQL``) that the tests use as an
independent statement of the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.functions.urls import has_scheme_host, normalise_url, request_path_sql, url_path_sql
from sitepulse.operators.ranking import latest_per_key
from sitepulse.operators.validation import Rule, passing, trim_strings
from sitepulse.session import cut_lineage
from sitepulse.sources.raw import read_table, table_path
from sitepulse.sources.store import stored

C = F.col

# ---------------------------------------------------------------- rule sets

def session_rules() -> list[Rule]:
    """Rules of the session export, in reporting order."""
    return [
        Rule("invalid_date", "session_date IS NULL"),
        Rule("invalid_sessions", "sessions IS NULL OR sessions < 1"),
        Rule("invalid_users", "users IS NULL OR users < 1"),
        Rule("invalid_bounce_rate", "bounce_rate IS NULL OR bounce_rate < 0 OR bounce_rate > 1"),
        Rule("empty_channel", "trim(channel) IS NULL OR trim(channel) = ''"),
    ]


EVENT_TYPES = ["pageview", "click", "scroll", "form_submit"]


def event_rules() -> list[Rule]:
    """Rules of the browser event beacons, in reporting order."""
    types = ", ".join(f"'{t}'" for t in EVENT_TYPES)
    return [
        Rule("invalid_timestamp", "event_timestamp IS NULL"),
        Rule("invalid_scroll_depth", "scroll_depth IS NOT NULL AND (scroll_depth < 0 OR scroll_depth > 1)"),
        Rule("invalid_event_type", f"trim(event_type) IS NULL OR trim(event_type) NOT IN ({types})"),
        Rule("empty_page_url", "trim(page_url) IS NULL OR trim(page_url) = ''"),
    ]


def request_rules() -> list[Rule]:
    """Rules of the access log, in reporting order."""
    return [
        Rule("invalid_timestamp", "log_timestamp IS NULL"),
        Rule("invalid_status", "status_code IS NULL OR status_code < 100 OR status_code > 599"),
        Rule("empty_url", "trim(url) IS NULL OR trim(url) = ''"),
        Rule("invalid_size", "response_size IS NULL OR response_size < 1"),
    ]


def crawl_rules() -> list[Rule]:
    """Rules of the crawler snapshots, in reporting order."""
    title = F.trim(C("title"))
    return [
        Rule("invalid_url", ~has_scheme_host(C("url"))),
        Rule("empty_title", title.isNull() | (title == "")),
        Rule("invalid_word_count", C("word_count").isNull() | (C("word_count") < 1)),
    ]


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Each row once, for tables that hold few copies.

    Rows are brought together before copies are dropped. Looking for copies in
    every input task first, as a plain ``distinct`` does, would hold nearly all
    rows in memory, or on disk, and find next to none.
    """
    keys = [f.name for f in rows.schema if f.dataType.typeName() not in ("float", "double")]  # those are compared in another form than stored
    return (rows.repartition(*keys) if keys else rows).distinct()


#: So many hashes of repeated rows are sent to every task at most.
MOST_REPEATED = 4_000_000


def drop_copies(rows: DataFrame, most_repeated: int = MOST_REPEATED) -> DataFrame:
    """Each row once, moving only the rows that may have copies.

    A first job counts the rows' hashes. Rows whose hash is alone have no copy
    and stay where they are, in their order; the few others are compared in full.
    A feed with more repeated hashes than ``most_repeated`` is brought together whole.
    """
    marked = rows.withColumn("_mark", F.xxhash64(*rows.columns))
    repeated = cut_lineage(marked.groupBy("_mark").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_mark"))
    if repeated.count() > most_repeated:
        return distinct_rows(rows)
    alone, others = (marked.join(F.broadcast(repeated), "_mark", how).drop("_mark") for how in ("left_anti", "left_semi"))
    return alone.unionByName(others.distinct())


# ---------------------------------------------------------------- sessions

SESSION_LOADED_COLUMNS = [
    "session_id", "session_date", "user_pseudo_id", "source", "medium", "channel_grouping",
    "campaign", "landing_page", "sessions", "new_users", "pageviews", "bounce",
    "session_duration_s", "conversions", "revenue", "device_category", "operating_system",
    "browser", "country", "city", "ingested_at",
]


def clean_sessions(raw: DataFrame) -> DataFrame:
    """Loaded sessions: distinct passing rows, trimmed, renamed, nulls -> 0."""
    rows = drop_copies(passing(raw, session_rules()))
    return rows.selectExpr(
        "trim(session_id) AS session_id", "session_date", "trim(user_pseudo_id) AS user_pseudo_id",
        "trim(source) AS source", "trim(medium) AS medium", "trim(channel) AS channel_grouping",
        "trim(campaign) AS campaign", "trim(landing_page) AS landing_page",
        "CAST(sessions AS INT) AS sessions", "CAST(coalesce(new_users, 0) AS INT) AS new_users",
        "CAST(coalesce(pageviews, 0) AS INT) AS pageviews", "bounce_rate > 0.5 AS bounce",
        "CAST(coalesce(avg_session_duration, 0) AS DOUBLE) AS session_duration_s",
        "CAST(coalesce(conversions, 0) AS INT) AS conversions",
        "CAST(coalesce(revenue, 0) AS DOUBLE) AS revenue",
        "trim(device_category) AS device_category", "trim(operating_system) AS operating_system",
        "trim(browser) AS browser", "trim(country) AS country", "trim(city) AS city", "ingested_at")


def sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned sessions of ``<data_dir>/web_sessions.parquet`` (the stored
    table for the current input files; see :mod:`sitepulse.sources.store`)."""
    return stored(spark, table_path(data_dir, "web_sessions"), "sessions",
                  lambda: clean_sessions(read_table(spark, data_dir, "web_sessions")))


# ---------------------------------------------------------------- events

# Event columns the behaviour reports read (the long element text, JSON
# parameters and the remaining attributes stay out of their plans).
ANALYSIS_EVENT_COLUMNS = ["event_id", "event_timestamp", "session_id", "user_id", "event_type",
                          "page_url", "scroll_depth", "device_type", "event_value"]


def clean_events(raw: DataFrame, columns: list[str] | None = ANALYSIS_EVENT_COLUMNS) -> DataFrame:
    """Passing beacons, one per event_id, trimmed, with normalised ``path``.

    Keeps the raw column names (event_timestamp, user_id, event_type,
    device_type, scroll_depth 0-1). Rows sharing an event_id are identical
    copies, so one row per event_id is each row of the kept columns once.
    ``columns`` = None keeps every column.
    """
    rows = passing(raw, event_rules())
    if columns is not None:
        rows = rows.select(*columns)
    rows = trim_strings(drop_copies(rows), exclude=("event_params",))
    return rows.withColumn("path", F.expr(url_path_sql("page_url")))


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned events of ``<data_dir>/web_events.parquet`` (stored table)."""
    return stored(spark, table_path(data_dir, "web_events"), "events",
                  lambda: clean_events(read_table(spark, data_dir, "web_events")))


# ---------------------------------------------------------------- requests

def clean_requests(raw: DataFrame) -> DataFrame:
    """Passing access-log lines (repeats kept), trimmed, with ``path``."""
    rows = trim_strings(passing(raw, request_rules()))
    return rows.withColumn("path", F.expr(request_path_sql("url")))


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned requests of ``<data_dir>/access_log.parquet`` (stored table)."""
    return stored(spark, table_path(data_dir, "access_log"), "requests",
                  lambda: clean_requests(read_table(spark, data_dir, "access_log")))


# ---------------------------------------------------------------- crawls

def latest_crawls(raw: DataFrame, only_ok: bool = False) -> DataFrame:
    """Latest crawl per normalised URL (latest scraped_at, nulls last, then
    larger load_time_ms, then larger word_count); ``url`` is normalised.

    URLs without scheme or host are dropped. ``only_ok`` keeps only crawls
    with HTTP status 200 before picking.
    """
    rows = raw.where(has_scheme_host(C("url")))
    if only_ok:
        rows = rows.where(C("http_status") == 200)
    rows = rows.withColumn("url", normalise_url(C("url")))
    return latest_per_key(rows, ["url"], [C("scraped_at"), C("load_time_ms"), C("word_count")])


def crawls(spark: SparkSession, data_dir: str, only_ok: bool = False) -> DataFrame:
    """Latest crawls of ``<data_dir>/page_crawls.parquet`` (stored table)."""
    return stored(spark, table_path(data_dir, "page_crawls"), "crawls_ok" if only_ok else "crawls",
                  lambda: latest_crawls(read_table(spark, data_dir, "page_crawls"), only_ok))


# ---------------------------------------------------------------- SQL twins

def sql_url_path(x: str) -> str:
    """DuckDB text of :func:`sitepulse.functions.urls.url_path`."""
    inner = (f"regexp_replace(regexp_replace(regexp_replace(trim({x}), "
             r"'^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*', ''), '[?#].*$', ''), '/+$', '')")
    return f"(CASE WHEN {x} IS NULL THEN NULL ELSE coalesce(nullif({inner}, ''), '/') END)"


def sql_request_path(x: str) -> str:
    """DuckDB text of :func:`sitepulse.functions.urls.request_path`."""
    inner = f"regexp_replace(split_part(trim({x}), '?', 1), '/+$', '')"
    return f"(CASE WHEN {x} IS NULL THEN NULL ELSE coalesce(nullif({inner}, ''), '/') END)"


def sql_normalise_url(x: str) -> str:
    """DuckDB text of :func:`sitepulse.functions.urls.normalise_url`."""
    pat = r"'^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]+)(.*)$'"
    return (f"(CASE WHEN regexp_matches(trim({x}), {pat}) THEN regexp_replace("
            f"lower(regexp_extract(trim({x}), {pat}, 1)) || regexp_extract(trim({x}), {pat}, 2),"
            f" '/+$', '') END)")


SESSIONS_SQL = """
sessions AS (
  SELECT trim(session_id) AS session_id, session_date, trim(user_pseudo_id) AS user_pseudo_id,
         trim(source) AS source, trim(medium) AS medium, trim(channel) AS channel_grouping,
         trim(campaign) AS campaign, trim(landing_page) AS landing_page, sessions,
         coalesce(new_users, 0) AS new_users, coalesce(pageviews, 0) AS pageviews,
         bounce_rate > 0.5 AS bounce, coalesce(avg_session_duration, 0)::DOUBLE AS session_duration_s,
         coalesce(conversions, 0) AS conversions, coalesce(revenue, 0)::DOUBLE AS revenue,
         trim(device_category) AS device_category, trim(operating_system) AS operating_system,
         trim(browser) AS browser, trim(country) AS country, trim(city) AS city, ingested_at
  FROM (SELECT DISTINCT * FROM web_sessions
        WHERE session_date IS NOT NULL AND sessions >= 1 AND users >= 1
          AND bounce_rate BETWEEN 0 AND 1 AND coalesce(trim(channel), '') <> ''))
"""

EVENTS_SQL = f"""
events AS (
  SELECT event_id, event_timestamp, trim(session_id) AS session_id, trim(user_id) AS user_id,
         trim(event_type) AS event_type, trim(page_url) AS page_url, scroll_depth,
         session_duration, trim(device_type) AS device_type, trim(browser) AS browser,
         event_value, ingested_at, {sql_url_path('page_url')} AS path
  FROM (SELECT * FROM web_events
        WHERE event_timestamp IS NOT NULL
          AND (scroll_depth IS NULL OR scroll_depth BETWEEN 0 AND 1)
          AND trim(event_type) IN ('pageview', 'click', 'scroll', 'form_submit')
          AND coalesce(trim(page_url), '') <> ''
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1))
"""

REQUESTS_SQL = f"""
requests AS (
  SELECT log_timestamp, trim(ip_address) AS ip_address, trim(request_method) AS request_method,
         trim(url) AS url, status_code, response_size, trim(user_agent) AS user_agent,
         trim(referrer) AS referrer, response_time_ms, {sql_request_path('url')} AS path
  FROM access_log
  WHERE log_timestamp IS NOT NULL AND status_code BETWEEN 100 AND 599
    AND coalesce(trim(url), '') <> '' AND response_size >= 1)
"""


def latest_crawls_sql(only_ok: bool = False) -> str:
    """DuckDB CTE ``crawls``: latest crawl per normalised URL."""
    ok = "AND http_status = 200" if only_ok else ""
    return f"""
crawls AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT {sql_normalise_url('url')} AS url, * EXCLUDE (url),
           row_number() OVER (PARTITION BY {sql_normalise_url('url')}
                              ORDER BY scraped_at DESC NULLS LAST, load_time_ms DESC NULLS LAST,
                                       word_count DESC NULLS LAST) AS rn
    FROM page_crawls WHERE {sql_normalise_url('url')} IS NOT NULL {ok})
  WHERE rn = 1)
"""
