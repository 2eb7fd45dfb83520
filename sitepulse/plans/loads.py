"""Loading the raw feeds into warehouse tables.

Each load checks the expected schema (missing column = error, extra = a
warning), evaluates the named row rules once, sends failing rows with their
error list to quarantine, records a per-rule summary, cleans and renames the
passing rows, and replaces (full) or extends (incremental) the target table.

Functions ending in ``_rows`` / the registered query functions are pure: they
return the rows a run writes. ``run_*`` functions perform the run against a
warehouse root (shared storage) and report how many rows they wrote.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.functions.calendar import utc_date
from sitepulse.functions.urls import normalise_url
from sitepulse.operators.ranking import latest_per_key
from sitepulse.operators.validation import Rule, check_schema, passing, quarantine, rule_summary, trim_strings
from sitepulse.plans import feeds
from sitepulse.session import cut_lineage, new_run_id
from sitepulse.sources import sinks
from sitepulse.sources.raw import (
    ACCESS_LOG_COLUMNS, CRAWL_COLUMNS, EVENT_COLUMNS, SESSION_COLUMNS, read_table,
)

C = F.col

# ------------------------------------------------------------------ cleaned outputs

EVENT_LOADED_COLUMNS = [
    "event_id", "event_time", "session_id", "user_pseudo_id", "event_name", "page_url",
    "scroll_depth_pct", "session_duration", "device_category", "browser", "referrer_url",
    "element_id", "element_class", "element_text", "event_value", "event_params", "ingested_at",
]


def sessions_rows(raw: DataFrame) -> DataFrame:
    """Rows a full session load writes."""
    check_schema(raw, SESSION_COLUMNS, "web_sessions")
    return feeds.clean_sessions(raw)


def events_rows(raw: DataFrame) -> DataFrame:
    """Rows a full event load writes: one per event_id, renamed."""
    check_schema(raw, EVENT_COLUMNS, "web_events")
    e = feeds.clean_events(raw, columns=None)
    return e.select(
        "event_id", C("event_timestamp").alias("event_time"), "session_id",
        C("user_id").alias("user_pseudo_id"), C("event_type").alias("event_name"), "page_url",
        F.round(C("scroll_depth") * 100, 0).cast("int").alias("scroll_depth_pct"),
        "session_duration", C("device_type").alias("device_category"), "browser", "referrer_url",
        "element_id", "element_class", "element_text", "event_value", "event_params", "ingested_at")


def access_log_rows(raw: DataFrame) -> DataFrame:
    """Rows a full access-log load writes (repeated lines kept)."""
    check_schema(raw, ACCESS_LOG_COLUMNS, "access_log")
    r = trim_strings(passing(raw, feeds.request_rules()))
    url = C("url")
    return r.select(
        C("log_timestamp").alias("log_time"), "ip_address", C("request_method").alias("method"),
        F.substring_index(url, "?", 1).alias("url"),
        F.when(url.contains("?"), F.regexp_extract(url, r"^[^?]*\?(.*)$", 1)).alias("query_string"),
        C("status_code").cast("int").alias("status_code"),
        C("response_size").cast("long").alias("response_bytes"), "referrer", "user_agent",
        C("response_time_ms").cast("int").alias("response_time_ms"))


def load_sessions_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full load of the session export (rows of the replaced sessions table)."""
    return sessions_rows(read_table(spark, data_dir, "web_sessions"))


def load_events_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full load of browser events (rows of the replaced events table)."""
    return events_rows(read_table(spark, data_dir, "web_events"))


def load_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full load of the access log (rows of the replaced log table)."""
    return access_log_rows(read_table(spark, data_dir, "access_log"))


# ------------------------------------------------------------------ incremental

def skip_loaded_dates(new_rows: DataFrame, new_date: Column, loaded_dates: DataFrame,
                      since: Column) -> DataFrame:
    """Rows dated on/after ``since`` whose date is not among ``loaded_dates``
    (a one-column frame ``d``). The date set is small (one row per day), and
    the anti join keeps every row of a new date."""
    cand = new_rows.withColumn("_d", new_date).where(C("_d") >= since)
    return cand.join(loaded_dates.select(C("d").alias("_d")).distinct(), on="_d",
                     how="left_anti").drop("_d")


@dataclass(frozen=True)
class IncrementalWindow:
    """Arguments of an incremental run: append dates >= since; rows loaded
    before ``cutoff`` are taken as already present."""

    since: dt.date
    cutoff: dt.datetime


def default_window(raw: DataFrame, data_date: Column, days_back: int = 7) -> IncrementalWindow:
    """Default run window: cutoff at midnight ``days_back`` days before the
    newest data date, since = ``days_back`` days before the cutoff.

    One scalar aggregate brought to the driver.
    """
    newest = raw.agg(F.max(data_date).alias("d")).first()["d"]
    cutoff_day = newest - dt.timedelta(days=days_back)
    cutoff = dt.datetime.combine(cutoff_day, dt.time(0), tzinfo=dt.timezone.utc)
    return IncrementalWindow(cutoff_day - dt.timedelta(days=days_back), cutoff)


def _ts(value: dt.datetime) -> Column:
    """Timestamp literal of an aware datetime."""
    return F.lit(value).cast("timestamp")


def load_sessions_incremental(spark: SparkSession, data_dir: str, since=None,
                              cutoff=None) -> DataFrame:
    """Sessions an incremental run appends: passing distinct rows dated
    >= since whose date is not in the table loaded from rows ingested before
    ``cutoff``."""
    raw = read_table(spark, data_dir, "web_sessions")
    w = _window(raw, C("session_date"), since, cutoff)
    loaded = sessions_rows(raw.where(C("ingested_at") < _ts(w.cutoff)))
    return skip_loaded_dates(sessions_rows(raw), C("session_date"),
                             loaded.select(C("session_date").alias("d")), F.lit(w.since))


def load_events_incremental(spark: SparkSession, data_dir: str, since=None,
                            cutoff=None) -> DataFrame:
    """Events an incremental run appends (by UTC event date)."""
    raw = read_table(spark, data_dir, "web_events")
    w = _window(raw, utc_date(C("event_timestamp")), since, cutoff)
    loaded = events_rows(raw.where(C("ingested_at") < _ts(w.cutoff)))
    return skip_loaded_dates(events_rows(raw), utc_date(C("event_time")),
                             loaded.select(utc_date(C("event_time")).alias("d")), F.lit(w.since))


def load_access_log_incremental(spark: SparkSession, data_dir: str, since=None,
                                cutoff=None) -> DataFrame:
    """Requests an incremental run appends (by UTC request date); the log has
    no arrival time, so lines before ``cutoff`` count as loaded."""
    raw = read_table(spark, data_dir, "access_log")
    w = _window(raw, utc_date(C("log_timestamp")), since, cutoff)
    loaded = access_log_rows(raw.where(C("log_timestamp") < _ts(w.cutoff)))
    return skip_loaded_dates(access_log_rows(raw), utc_date(C("log_time")),
                             loaded.select(utc_date(C("log_time")).alias("d")), F.lit(w.since))


def incremental_window(raw: DataFrame, data_date: Column, since=None, cutoff=None) -> IncrementalWindow:
    """The run window from the arguments, defaults filled from the data."""
    return _window(raw, data_date, since, cutoff)


def _window(raw: DataFrame, data_date: Column, since, cutoff) -> IncrementalWindow:
    default = default_window(raw, data_date) if since is None or cutoff is None else None
    s = since if since is not None else default.since
    c = cutoff if cutoff is not None else default.cutoff
    if isinstance(s, str):
        s = dt.date.fromisoformat(s)
    if isinstance(c, str):
        c = dt.datetime.fromisoformat(c)
    if c.tzinfo is None:
        c = c.replace(tzinfo=dt.timezone.utc)
    return IncrementalWindow(s, c)


# ------------------------------------------------------------------ crawls upsert

CRAWL_LOADED_COLUMNS = [
    "url", "scraped_at", "canonical_url", "title", "meta_description", "h1", "word_count",
    "page_type", "load_time_ms", "internal_links", "external_links", "images_count",
    "has_schema_org", "page_size_kb", "http_status",
]


def crawl_rows(raw: DataFrame, as_of: Column) -> DataFrame:
    """Passing crawl rows, normalised, before the per-URL merge."""
    r = passing(raw, feeds.crawl_rules())
    return r.select(
        normalise_url(C("url")).alias("url"), F.coalesce(C("scraped_at"), as_of).alias("scraped_at"),
        "canonical_url", F.trim(C("title")).alias("title"),
        F.trim(C("meta_description")).alias("meta_description"), F.trim(C("h1")).alias("h1"),
        "word_count", "page_type", "load_time_ms", "internal_links", "external_links",
        "images_count", "has_schema_org", "page_size_kb", "http_status")


def merge_latest_crawls(rows: DataFrame) -> DataFrame:
    """One row per URL: latest scraped_at, then larger load time, then larger
    word count. Associative and commutative, so split runs give one table."""
    return latest_per_key(rows, ["url"], [C("scraped_at"), C("load_time_ms"), C("word_count")]) \
        .select(*CRAWL_LOADED_COLUMNS)


def upsert_page_crawls(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Crawl table after upserting all snapshots by normalised URL.

    ``as_of`` (the time given to crawls without a timestamp) defaults to the
    newest crawl time in the input.
    """
    raw = read_table(spark, data_dir, "page_crawls")
    check_schema(raw, CRAWL_COLUMNS, "page_crawls")
    if as_of is None:
        stamp = raw.agg(F.max("scraped_at").alias("as_of"))
        rows = crawl_rows(raw.crossJoin(F.broadcast(stamp)), C("as_of"))
    else:
        rows = crawl_rows(raw, F.lit(as_of).cast("timestamp"))
    return merge_latest_crawls(rows)


# ------------------------------------------------------------------ validation summary

def feed_rule_sets() -> dict[str, tuple[str, list[Rule]]]:
    """source name -> (raw table, rules)."""
    return {
        "sessions": ("web_sessions", feeds.session_rules()),
        "events": ("web_events", feeds.event_rules()),
        "access_log": ("access_log", feeds.request_rules()),
        "crawls": ("page_crawls", feeds.crawl_rules()),
    }


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and rule: rows checked, passed and failed (repeats counted)."""
    out = None
    for source, (table, rules) in feed_rule_sets().items():
        part = rule_summary(read_table(spark, data_dir, table), rules, source)
        out = part if out is None else out.unionByName(part)
    return out


def _rules_sql(checks: list[tuple[str, str]], table: str, source: str) -> str:
    parts = [f"SELECT '{source}' AS source, 'all' AS rule, count(*) AS rows_checked, "
             f"count(*) FILTER (WHERE {' OR '.join(c for _, c in checks)}) AS rows_failed FROM {table}"]
    for name, cond in checks:
        parts.append(f"SELECT '{source}', '{name}', count(*), count(*) FILTER (WHERE {cond}) FROM {table}")
    return "\nUNION ALL ".join(parts)


_VALIDATION_PARTS = [
    _rules_sql([("invalid_date", "session_date IS NULL"),
                ("invalid_sessions", "sessions IS NULL OR sessions < 1"),
                ("invalid_users", "users IS NULL OR users < 1"),
                ("invalid_bounce_rate", "bounce_rate IS NULL OR bounce_rate < 0 OR bounce_rate > 1"),
                ("empty_channel", "coalesce(trim(channel), '') = ''")], "web_sessions", "sessions"),
    _rules_sql([("invalid_timestamp", "event_timestamp IS NULL"),
                ("invalid_scroll_depth", "scroll_depth IS NOT NULL AND (scroll_depth < 0 OR scroll_depth > 1)"),
                ("invalid_event_type", "coalesce(trim(event_type), '') NOT IN ('pageview', 'click', 'scroll', 'form_submit')"),
                ("empty_page_url", "coalesce(trim(page_url), '') = ''")], "web_events", "events"),
    _rules_sql([("invalid_timestamp", "log_timestamp IS NULL"),
                ("invalid_status", "status_code IS NULL OR status_code < 100 OR status_code > 599"),
                ("empty_url", "coalesce(trim(url), '') = ''"),
                ("invalid_size", "response_size IS NULL OR response_size < 1")], "access_log", "access_log"),
    _rules_sql([("invalid_url", f"{feeds.sql_normalise_url('url')} IS NULL"),
                ("empty_title", "coalesce(trim(title), '') = ''"),
                ("invalid_word_count", "word_count IS NULL OR word_count < 1")], "page_crawls", "crawls"),
]

VALIDATION_SUMMARY_SQL = "SELECT source, rule, rows_checked, rows_checked - rows_failed AS rows_passed, rows_failed FROM (\n" \
    + "\nUNION ALL ".join(_VALIDATION_PARTS) + ")"

LOAD_SESSIONS_FEED_SQL = f"WITH {feeds.SESSIONS_SQL} SELECT * FROM sessions"


# ------------------------------------------------------------------ runs with writes

@dataclass(frozen=True)
class LoadOutcome:
    """What a load run wrote."""

    table: str
    rows_written: int
    rows_quarantined: int


def write_quarantine_and_summary(raw: DataFrame, rules: list[Rule], source: str, root: str,
                                 run_id: str) -> int:
    """Append the failing rows (with their rule names) to the feed's
    quarantine table and the per-rule counts to the validation summary."""
    q = quarantine(raw, rules).withColumn("_run_id", F.lit(run_id))
    sinks.append_table(q, root, f"quarantine/{source}")
    summary = rule_summary(raw, rules, source).withColumn("run_time", F.current_timestamp()) \
        .withColumn("run_id", F.lit(run_id))
    sinks.append_table(summary, root, "validation_summary")
    return q.count()


def run_full_load(spark: SparkSession, data_dir: str, source: str, root: str) -> LoadOutcome:
    """Full load of one feed ('sessions', 'events' or 'access_log') into ``root``.

    The new table content is computed and checkpointed first, then written
    with partition overwrite; a failure before the commit keeps the old table.
    """
    table, rules = feed_rule_sets()[source]
    raw = read_table(spark, data_dir, table)
    run_id = new_run_id()
    if source == "sessions":
        rows, part = sessions_rows(raw), "session_date"
    elif source == "events":
        rows = events_rows(raw).withColumn("event_date", utc_date(C("event_time")))
        part = "event_date"
    else:
        rows = access_log_rows(raw).withColumn("log_date", utc_date(C("log_time")))
        part = "log_date"
    rows = cut_lineage(rows)
    quarantined = write_quarantine_and_summary(raw, rules, source, root, run_id)
    sinks.replace_table(rows, root, source, [part])
    return LoadOutcome(source, rows.count(), quarantined)


def run_crawl_upsert(spark: SparkSession, data_dir: str, root: str, as_of=None,
                     run_id: str | None = None) -> LoadOutcome:
    """Merge the crawl feed into the crawl table, last write wins per URL.

    ``rows_written`` is the number of URLs in this run's upserted input."""
    raw = read_table(spark, data_dir, "page_crawls")
    check_schema(raw, CRAWL_COLUMNS, "page_crawls")
    run_id = run_id or new_run_id()
    if as_of is None:
        stamp = raw.agg(F.max("scraped_at").alias("as_of"))
        new_rows = crawl_rows(raw.crossJoin(F.broadcast(stamp)), C("as_of"))
    else:
        new_rows = crawl_rows(raw, F.lit(as_of).cast("timestamp"))
    upserted = cut_lineage(merge_latest_crawls(new_rows))
    existing = sinks.read_existing(spark, root, "crawls")
    merged = upserted if existing is None else cut_lineage(merge_latest_crawls(
        existing.select(*CRAWL_LOADED_COLUMNS).unionByName(upserted)))
    quarantined = write_quarantine_and_summary(raw, feeds.crawl_rules(), "crawls", root, run_id)
    sinks.overwrite_table(merged, root, "crawls")
    return LoadOutcome("crawls", upserted.count(), quarantined)


LOAD_EVENTS_FEED_SQL = """
SELECT event_id, event_timestamp AS event_time, trim(session_id) AS session_id, trim(user_id) AS user_pseudo_id,
       trim(event_type) AS event_name, trim(page_url) AS page_url, round(scroll_depth * 100)::INT AS scroll_depth_pct,
       session_duration, trim(device_type) AS device_category, trim(browser) AS browser,
       trim(referrer_url) AS referrer_url, trim(element_id) AS element_id, trim(element_class) AS element_class,
       trim(element_text) AS element_text, event_value, trim(event_params) AS event_params, ingested_at
FROM (SELECT DISTINCT * FROM web_events
      WHERE event_timestamp IS NOT NULL AND (scroll_depth IS NULL OR scroll_depth BETWEEN 0 AND 1)
        AND trim(event_type) IN ('pageview', 'click', 'scroll', 'form_submit') AND coalesce(trim(page_url), '') <> '')
"""

LOAD_ACCESS_LOG_SQL = """
SELECT log_timestamp AS log_time, trim(ip_address) AS ip_address, trim(request_method) AS method,
       split_part(trim(url), '?', 1) AS url,
       CASE WHEN strpos(trim(url), '?') > 0 THEN substr(trim(url), strpos(trim(url), '?') + 1) END AS query_string,
       status_code, response_size AS response_bytes, trim(referrer) AS referrer, trim(user_agent) AS user_agent,
       response_time_ms
FROM access_log
WHERE log_timestamp IS NOT NULL AND status_code BETWEEN 100 AND 599 AND coalesce(trim(url), '') <> ''
  AND response_size >= 1
"""

UPSERT_PAGE_CRAWLS_SQL = f"""
WITH a AS (SELECT max(scraped_at) AS as_of FROM page_crawls),
r AS (SELECT {feeds.sql_normalise_url('url')} AS url, coalesce(scraped_at, a.as_of) AS scraped_at, canonical_url,
             trim(title) AS title, trim(meta_description) AS meta_description, trim(h1) AS h1, word_count, page_type,
             load_time_ms, internal_links, external_links, images_count, has_schema_org, page_size_kb, http_status
      FROM page_crawls, a
      WHERE {feeds.sql_normalise_url('url')} IS NOT NULL AND coalesce(trim(title), '') <> '' AND word_count >= 1)
SELECT * FROM r
QUALIFY row_number() OVER (PARTITION BY url ORDER BY scraped_at DESC NULLS LAST, load_time_ms DESC NULLS LAST,
                                                     word_count DESC NULLS LAST) = 1
"""



def _incremental_sql(load_sql: str, table: str, raw_date: str, ts_col: str, out_date: str) -> str:
    """DuckDB statement of an incremental run with the default window: cutoff
    at midnight (UTC) 7 days before the newest data date, since 7 days before
    the cutoff. ``load_sql`` is the full-load statement over ``table``."""
    before = load_sql.replace(
        f"FROM {table}", f"FROM (SELECT t.* FROM {table} t, w WHERE t.{ts_col} < "
                         f"(w.cutoff_day::TIMESTAMP AT TIME ZONE 'UTC')) AS {table}", 1)
    return f"""
WITH w AS (SELECT max({raw_date}) - 7 AS cutoff_day FROM {table}),
loaded AS (SELECT DISTINCT {out_date} AS d FROM ({before})),
fresh AS ({load_sql})
SELECT fresh.* FROM fresh, w
WHERE {out_date} >= w.cutoff_day - 7 AND {out_date} NOT IN (SELECT d FROM loaded)
"""


LOAD_SESSIONS_INCREMENTAL_SQL = _incremental_sql(
    f"WITH {feeds.SESSIONS_SQL} SELECT * FROM sessions", "web_sessions", "session_date", "ingested_at",
    "session_date")
LOAD_EVENTS_INCREMENTAL_SQL = _incremental_sql(
    LOAD_EVENTS_FEED_SQL, "web_events", "(event_timestamp AT TIME ZONE 'UTC')::DATE", "ingested_at",
    "(event_time AT TIME ZONE 'UTC')::DATE")
LOAD_ACCESS_LOG_INCREMENTAL_SQL = _incremental_sql(
    LOAD_ACCESS_LOG_SQL, "access_log", "(log_timestamp AT TIME ZONE 'UTC')::DATE", "log_timestamp",
    "(log_time AT TIME ZONE 'UTC')::DATE")
