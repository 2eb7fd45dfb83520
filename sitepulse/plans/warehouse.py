"""Star schema: date and page dimensions, session and event facts, the
materialised daily summary, and the daily load that runs every job in order.

Reports that are built straight from the feeds use a 64-bit hash of the page
path as its id, which needs no lookup. The stored tables of the daily load use
dense keys from a key table instead: they never change and can't collide, and a
fact whose page isn't in the dimension has none. Date keys are yyyymmdd
integers, null before the first date of the date dimension, which always reaches
to the end of the latest loaded year.
"""

from __future__ import annotations

import datetime as dt
import time
import traceback
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.functions.calendar import date_id, day_name, iso_dow, month_name, utc_date
from sitepulse.functions.metrics import count_when, pct
from sitepulse.functions.urls import path_section, url_path
from sitepulse.operators.keys import with_new_keys
from sitepulse.plans import feeds
from sitepulse.plans.loads import events_rows, sessions_rows
from sitepulse.session import cut_lineage, new_run_id, warehouse_root
from sitepulse.sources import sinks
from sitepulse.sources.raw import read_table

C = F.col

# First day of the date dimension.
DATE_DIMENSION_START = dt.date(2023, 1, 1)


def date_dimension_end() -> dt.date:
    return dt.date(dt.datetime.now(dt.UTC).year, 12, 31)


# ------------------------------------------------------------------ date dimension

def date_dimension(spark: SparkSession, start: dt.date = DATE_DIMENSION_START,
                   end: dt.date | None = None) -> DataFrame:
    """One row per calendar day of [start, end] with calendar attributes."""
    end = end or date_dimension_end()
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date"))
    d = C("date")
    return days.select(
        date_id(d).alias("date_id"), "date", F.year(d).alias("year"), F.quarter(d).alias("quarter"),
        F.month(d).alias("month"), month_name(d).alias("month_name"), F.weekofyear(d).alias("week"),
        iso_dow(d).alias("day_of_week"), day_name(d).alias("day_name"),
        (iso_dow(d) >= 6).alias("is_weekend"), (F.dayofmonth(d) == 1).alias("is_month_start"),
        (F.last_day(d) == d).alias("is_month_end"))


def dim_date_key(d: Column, start: dt.date = DATE_DIMENSION_START) -> Column:
    """yyyymmdd key when the date is inside the date dimension, else null."""
    return F.when(d >= F.lit(start), date_id(d))


def page_id(path: Column) -> Column:
    """Stable 64-bit page id of a normalised path."""
    return F.xxhash64(F.lit("page"), path)


# ------------------------------------------------------------------ page dimension

def page_dimension_of(requests_raw: DataFrame, sessions_raw: DataFrame, events_raw: DataFrame,
                      crawls_raw: DataFrame, as_of: Column) -> DataFrame:
    """Every path seen in logs, sessions and events, enriched with crawls."""
    paths = (requests_raw.where(C("url").isNotNull()).select(url_path(C("url")).alias("path"))
             .union(sessions_raw.where(C("landing_page").isNotNull())
                    .select(url_path(C("landing_page")).alias("path")))
             .union(events_raw.where(C("page_url").isNotNull())
                    .select(url_path(C("page_url")).alias("path")))).distinct()
    crawl = crawls_raw.where(C("url").isNotNull()).groupBy(url_path(C("url")).alias("path")).agg(
        F.max("title").alias("page_title"), F.max("word_count").alias("word_count"),
        F.min(utc_date(C("scraped_at"))).alias("_first"), F.max(utc_date(C("scraped_at"))).alias("_last"))
    landing = sessions_raw.where(C("landing_page").isNotNull()).select(
        url_path(C("landing_page")).alias("path")).distinct().withColumn("_landing", F.lit(True))
    j = paths.join(crawl, on="path", how="left").join(landing, on="path", how="left")
    return j.select(
        page_id(C("path")).alias("page_id"), C("path").alias("url"), C("path").alias("url_path"),
        "page_title", path_section(C("path")).alias("page_section"),
        F.coalesce(C("_landing"), F.lit(False)).alias("is_landing_page"),
        C("word_count").cast("int").alias("word_count"),
        F.coalesce(C("_first"), as_of).alias("first_seen"),
        F.coalesce(C("_last"), as_of).alias("last_seen"))


def merge_page_dimension(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Merge-upsert by url: title/word count take the new value unless null,
    last_seen the greater, is_landing_page the OR; first_seen and page_id stay."""
    o, n = existing.alias("o"), new.alias("n")
    j = o.join(n, on=C("o.url") == C("n.url"), how="full")
    return j.select(
        F.coalesce(C("o.page_id"), C("n.page_id")).alias("page_id"),
        F.coalesce(C("o.url"), C("n.url")).alias("url"),
        F.coalesce(C("o.url_path"), C("n.url_path")).alias("url_path"),
        F.coalesce(C("n.page_title"), C("o.page_title")).alias("page_title"),
        F.coalesce(C("o.page_section"), C("n.page_section")).alias("page_section"),
        (F.coalesce(C("o.is_landing_page"), F.lit(False))
         | F.coalesce(C("n.is_landing_page"), F.lit(False))).alias("is_landing_page"),
        F.coalesce(C("n.word_count"), C("o.word_count")).alias("word_count"),
        F.coalesce(C("o.first_seen"), C("n.first_seen")).alias("first_seen"),
        F.greatest(C("o.last_seen"), C("n.last_seen")).alias("last_seen"))


def build_page_dimension(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Page dimension over all paths seen; ``as_of`` dates pages that were
    never crawled (default: the newest crawl date)."""
    crawls_raw = read_table(spark, data_dir, "page_crawls")
    if as_of is None:
        ref_for_pages = crawls_raw.agg(F.max(utc_date(C("scraped_at"))).alias("_as_of"))
        as_of_col = F.lit(None).cast("date")
    else:
        as_of_col, ref_for_pages = F.lit(as_of).cast("date"), None
    dim = page_dimension_of(read_table(spark, data_dir, "access_log"),
                            read_table(spark, data_dir, "web_sessions"),
                            read_table(spark, data_dir, "web_events"), crawls_raw, as_of_col)
    if ref_for_pages is None:
        return dim
    filled = dim.crossJoin(F.broadcast(ref_for_pages))
    return filled.select("page_id", "url", "url_path", "page_title", "page_section",
                         "is_landing_page", "word_count",
                         F.coalesce(C("first_seen"), C("_as_of")).alias("first_seen"),
                         F.coalesce(C("last_seen"), C("_as_of")).alias("last_seen"))


# ------------------------------------------------------------------ facts

def _with_page(rows: DataFrame, path: Column, pages: DataFrame | None) -> DataFrame:
    """Add ``page_id``: the hash of the path or, given a page dimension, its key there."""
    if pages is None:
        return rows.withColumn("page_id", F.when(path.isNotNull(), page_id(path)))
    return rows.withColumn("url_path", path).join(pages.select("url_path", "page_id"), "url_path", "left").drop("url_path")


def session_facts_of(loaded: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    """Session fact rows from loaded sessions (one per loaded row)."""
    key = F.monotonically_increasing_id()  # fixed when the table is written; rows may repeat in every column
    return _with_page(loaded, url_path(C("landing_page")), pages).select(
        key.alias("session_key"), "session_id", "user_pseudo_id",
        dim_date_key(C("session_date")).alias("date_id"),
        "page_id",
        "channel_grouping", "source", "medium", "campaign", "country", "device_category",
        (C("new_users") > 0).alias("is_new_user"), "pageviews", "session_duration_s",
        C("bounce").alias("bounced"), "conversions", "revenue")


def build_session_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session fact table with date and landing-page keys."""
    return session_facts_of(sessions_rows(read_table(spark, data_dir, "web_sessions")))


def event_facts_of(loaded: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    """Event fact rows from loaded events (one per event)."""
    return _with_page(loaded, url_path(C("page_url")), pages).select(
        F.xxhash64(F.lit("event"), C("event_id")).alias("event_key"), "event_time",
        dim_date_key(utc_date(C("event_time"))).alias("date_id"), "session_id", "user_pseudo_id",
        "page_id", "event_name", "scroll_depth_pct",
        "event_value", "device_category")


def build_event_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event fact table with date and page keys."""
    return event_facts_of(events_rows(read_table(spark, data_dir, "web_events")))


def foreign_key_null_rates(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Share (percent) of fact rows with a null key, per key column."""
    aggs = [pct(count_when(C(k).isNull()), F.count(F.lit(1))).alias(k) for k in keys]
    one = facts.agg(*aggs)
    rows = [F.struct(F.lit(k).alias("key"), C(k).alias("null_pct")) for k in keys]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


# ------------------------------------------------------------------ daily summary

def daily_summary_of(s: DataFrame, e: DataFrame, r: DataFrame) -> DataFrame:
    """Daily KPI table over sessions, events and requests (one row per
    session date); each source is aggregated per day before the joins."""
    utc_day = "to_date(to_utc_timestamp({}, current_timezone()))"
    days = s.groupBy(C("session_date").alias("report_date")).agg(*[F.expr(x) for x in (
        "CAST(sum(sessions) AS BIGINT) AS total_sessions",
        "CAST(sum(new_users) AS BIGINT) AS total_new_users",
        "CAST(sum(pageviews) AS BIGINT) AS total_pageviews",
        "CAST(sum(conversions) AS BIGINT) AS total_conversions",
        "sum(revenue) AS total_revenue",
        "sum(CASE WHEN bounce THEN sessions ELSE 0 END) * 100.0D / sum(sessions) AS avg_bounce_rate_pct",
        "avg(session_duration_s) AS avg_session_duration_s")])
    ev = e.groupBy(F.expr(utc_day.format("event_timestamp")).alias("report_date")).agg(*[F.expr(x) for x in (
        "count(1) AS total_events", "count(DISTINCT session_id) AS active_sessions",
        "avg(CASE WHEN event_type = 'scroll' THEN scroll_depth * 100.0 END) AS avg_scroll_depth_pct")])
    rq = r.groupBy(F.expr(utc_day.format("log_timestamp")).alias("report_date")).agg(*[F.expr(x) for x in (
        "count(1) AS total_requests", "count_if(status_code >= 400) AS error_requests",
        "avg(response_time_ms) AS avg_response_ms")])
    j = days.join(ev, "report_date", "left").join(rq, "report_date", "left")
    return j.selectExpr(
        "report_date", "total_sessions", "total_new_users", "total_pageviews", "total_conversions",
        "total_revenue", "avg_bounce_rate_pct", "avg_session_duration_s",
        "coalesce(total_events, 0) AS total_events", "coalesce(active_sessions, 0) AS active_sessions",
        "coalesce(avg_scroll_depth_pct, 0.0) AS avg_scroll_depth_pct",
        "coalesce(total_requests, 0) AS total_requests", "coalesce(error_requests, 0) AS error_requests",
        "coalesce(CASE WHEN total_requests <> 0 THEN error_requests * 100.0D / total_requests END, 0.0)"
        " AS error_rate_pct",
        "coalesce(avg_response_ms, 0.0) AS avg_response_ms",
        "CASE WHEN total_sessions <> 0 THEN total_conversions * 100.0D / total_sessions END AS conversion_rate_pct",
        "CASE WHEN total_sessions <> 0 THEN total_revenue / total_sessions END AS revenue_per_session")


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The materialised daily KPI table (session, event and request aggregates)."""
    return daily_summary_of(feeds.sessions(spark, data_dir), feeds.events(spark, data_dir),
                            feeds.requests(spark, data_dir))


REFRESH_DAILY_SUMMARY_SQL = f"""
WITH {feeds.SESSIONS_SQL}, {feeds.EVENTS_SQL}, {feeds.REQUESTS_SQL},
d AS (SELECT session_date AS report_date, sum(sessions)::BIGINT AS total_sessions, sum(new_users)::BIGINT AS total_new_users,
             sum(pageviews)::BIGINT AS total_pageviews, sum(conversions)::BIGINT AS total_conversions,
             sum(revenue) AS total_revenue,
             100.0 * sum(CASE WHEN bounce THEN sessions ELSE 0 END) / sum(sessions) AS avg_bounce_rate_pct,
             avg(session_duration_s) AS avg_session_duration_s FROM sessions GROUP BY 1),
e AS (SELECT (event_timestamp AT TIME ZONE 'UTC')::DATE AS report_date, count(*) AS total_events,
             count(DISTINCT session_id) AS active_sessions,
             avg(CASE WHEN event_type = 'scroll' THEN scroll_depth * 100.0 END) AS sc FROM events GROUP BY 1),
r AS (SELECT (log_timestamp AT TIME ZONE 'UTC')::DATE AS report_date, count(*) AS total_requests,
             count(*) FILTER (WHERE status_code >= 400) AS error_requests, avg(response_time_ms) AS rt
      FROM requests GROUP BY 1)
SELECT d.*, coalesce(total_events, 0) AS total_events, coalesce(active_sessions, 0) AS active_sessions,
       coalesce(sc, 0) AS avg_scroll_depth_pct, coalesce(total_requests, 0) AS total_requests,
       coalesce(error_requests, 0) AS error_requests,
       coalesce(100.0 * error_requests / total_requests, 0) AS error_rate_pct, coalesce(rt, 0) AS avg_response_ms,
       100.0 * total_conversions / total_sessions AS conversion_rate_pct, total_revenue / total_sessions AS revenue_per_session
FROM d LEFT JOIN e USING (report_date) LEFT JOIN r USING (report_date)
"""


# ------------------------------------------------------------------ daily load

DAILY_STEPS = [
    "load_sessions", "load_access_log", "load_events", "upsert_page_crawls",
    "build_date_dimension", "build_page_dimension", "build_session_facts", "build_event_facts",
    "table_checks", "threshold_alerts", "refresh_daily_summary",
]
# Steps each step needs to have succeeded first.
STEP_DEPENDS = {
    "build_date_dimension": ["load_sessions", "load_events"],
    "build_page_dimension": ["upsert_page_crawls"],
    "build_session_facts": ["load_sessions", "build_date_dimension", "build_page_dimension"],
    "build_event_facts": ["load_events", "build_date_dimension", "build_page_dimension"],
    "refresh_daily_summary": ["load_sessions", "load_events", "load_access_log"],
}


@dataclass
class StepResult:
    step_order: int
    step: str
    status: str
    rows_written: int | None
    seconds: float = 0.0
    error: str | None = field(default=None)


def run_daily_load(spark: SparkSession, data_dir: str, mode: str = "full", since=None,
                   cutoff=None, dry_run: bool = False, root: str | None = None) -> DataFrame:
    """Run all loads, transforms, checks, alerts and the summary refresh in
    order; one status row per step (rows_written = rows of the step's output).

    Tables are written under ``root`` (default: the session's warehouse
    folder). Loads also write their quarantine rows and validation summary;
    full loads replace their tables (date partitions, dynamic overwrite),
    incremental loads append the dates not loaded yet; the crawl table and
    the page dimension are merged with what is already stored; facts and the
    daily summary are replaced; alerts and checks replace the rows of the
    same day. Each step's output is checkpointed before it is written, so a
    rerun after a stop gives the same tables. A failed step is recorded and
    the steps that need it are skipped.
    """
    from sitepulse.plans import alerts, loads, quality

    root = root or warehouse_root(spark)
    full = mode != "incremental"
    run_id = new_run_id()

    def load(source: str, rows: DataFrame, part: str, date_col: Column) -> int:
        table, rules = loads.feed_rule_sets()[source]
        raw = read_table(spark, data_dir, table)
        loads.write_quarantine_and_summary(raw, rules, source, root, run_id)
        rows = cut_lineage(rows.withColumn(part, date_col))
        if full:
            sinks.replace_table(rows, root, source, [part])
        else:
            sinks.append_table(rows, root, source, [part])
        return rows.count()

    def new_rows(source: str, all_rows: DataFrame, row_date: Column, part: str,
                 raw_date: Column) -> DataFrame:
        """Full run: every row. Incremental run: rows dated on/after ``since``
        whose date is not in the stored table yet (all of them when there is
        no table), so a rerun appends nothing."""
        if full:
            return all_rows
        table, _ = loads.feed_rule_sets()[source]
        start = loads.incremental_window(read_table(spark, data_dir, table), raw_date, since, cutoff).since
        existing = sinks.read_existing(spark, root, source)
        if existing is None:
            return all_rows.where(row_date >= F.lit(start))
        return loads.skip_loaded_dates(all_rows, row_date, existing.select(C(part).alias("d")), F.lit(start))

    def load_sessions() -> int:
        rows = new_rows("sessions", loads.load_sessions_feed(spark, data_dir), C("session_date"),
                        "session_date", C("session_date"))
        return load("sessions", rows, "session_date", C("session_date"))

    def load_access_log() -> int:
        rows = new_rows("access_log", loads.load_access_log(spark, data_dir), utc_date(C("log_time")),
                        "log_date", utc_date(C("log_timestamp")))
        return load("access_log", rows, "log_date", utc_date(C("log_time")))

    def load_events() -> int:
        rows = new_rows("events", loads.load_events_feed(spark, data_dir), utc_date(C("event_time")),
                        "event_date", utc_date(C("event_timestamp")))
        return load("events", rows, "event_date", utc_date(C("event_time")))

    def upsert_crawls() -> int:
        return loads.run_crawl_upsert(spark, data_dir, root, run_id=run_id).rows_written

    def stored(table: str) -> DataFrame:
        rows = sinks.read_existing(spark, root, table)
        if rows is None:
            raise LookupError(f"{table} has not been loaded yet")
        return rows

    def date_dim() -> int:
        last = stored("sessions").agg(F.max("session_date").alias("day")).union(stored("events").agg(F.max("event_date"))).agg(F.max("day")).first()[0]
        dim, existing = date_dimension(spark, end=(last or DATE_DIMENSION_START).replace(month=12, day=31)), sinks.read_existing(spark, root, "dim_dates")
        if existing is not None:
            dim = dim.join(existing.select("date_id"), "date_id", "left_anti")
        dim = cut_lineage(dim)
        if existing is None or dim.count():
            sinks.replace_table(dim if existing is None else existing.unionByName(dim), root, "dim_dates")
        return stored("dim_dates").count()

    def page_dim() -> int:
        new = cut_lineage(build_page_dimension(spark, data_dir))
        keys = cut_lineage(with_new_keys(new.select(C("url").alias("name")), sinks.read_existing(spark, root, "page_keys")))
        sinks.replace_table(keys, root, "page_keys")
        new = new.drop("page_id").join(keys.select(C("name").alias("url"), C("key").alias("page_id")), "url")
        existing = sinks.read_existing(spark, root, "dim_pages")
        merged = new if existing is None else merge_page_dimension(existing, new)
        sinks.replace_table(merged, root, "dim_pages")
        return new.count()

    def facts(build, source: str, table: str, keys: list[str]) -> int:
        sinks.replace_table(build(stored(source), stored("dim_pages")), root, table)
        rows = stored(table)
        checks = foreign_key_null_rates(rows, keys).withColumn("fact_table", F.lit(table)) \
            .withColumn("run_id", F.lit(run_id)).withColumn("run_time", F.current_timestamp())
        sinks.append_table(checks, root, "fk_checks")
        return rows.count()

    def dated(df: DataFrame, table: str, day: Column) -> int:
        rows = cut_lineage(df.withColumn("run_date", day).withColumn("run_time", F.current_timestamp())
                           .drop("_latest"))
        sinks.overwrite_table(rows, root, table, ["run_date"])
        return rows.count()

    def checks() -> int:
        return dated(quality.table_checks(spark, data_dir), "table_checks", F.current_date())

    def alert_rows() -> int:
        s = loads.load_sessions_feed(spark, data_dir)
        latest = s.agg(F.max("session_date").alias("_latest"))
        out = alerts.threshold_alerts(spark, data_dir).crossJoin(F.broadcast(latest))
        return dated(out, "alerts", C("_latest"))

    def summary() -> int:
        rows = cut_lineage(refresh_daily_summary(spark, data_dir))
        sinks.replace_table(rows.withColumn("summary_date", C("report_date")), root, "daily_summary", ["summary_date"])
        return rows.count()

    steps = {
        "load_sessions": load_sessions,
        "load_access_log": load_access_log,
        "load_events": load_events,
        "upsert_page_crawls": upsert_crawls,
        "build_date_dimension": date_dim,
        "build_page_dimension": page_dim,
        "build_session_facts": lambda: facts(session_facts_of, "sessions", "fct_sessions", ["date_id", "page_id"]),
        "build_event_facts": lambda: facts(event_facts_of, "events", "fct_events", ["date_id", "page_id"]),
        "table_checks": checks,
        "threshold_alerts": alert_rows,
        "refresh_daily_summary": summary,
    }
    results: list[StepResult] = []
    status: dict[str, str] = {}
    for i, name in enumerate(DAILY_STEPS, start=1):
        if dry_run or any(status.get(d) != "success" for d in STEP_DEPENDS.get(name, [])):
            status[name] = "skipped"
            results.append(StepResult(i, name, "skipped", None))
            continue
        t0 = time.perf_counter()
        try:
            n = steps[name]()
            status[name] = "success"
            results.append(StepResult(i, name, "success", n, time.perf_counter() - t0))
        except Exception as exc:
            status[name] = "failed"
            results.append(StepResult(i, name, "failed", None, time.perf_counter() - t0,
                                      "".join(traceback.format_exception_only(exc)).strip()))
    report = spark.createDataFrame(
        [(r.step_order, r.step, r.status, r.rows_written, r.seconds, r.error) for r in results],
        "step_order int, step string, status string, rows_written bigint, seconds double, error string")
    if not dry_run:
        sinks.append_table(report.withColumn("run_time", F.current_timestamp())
                           .withColumn("mode", F.lit(mode)).withColumn("run_id", F.lit(run_id)),
                           root, "run_history")
    return report.select("step_order", "step", "status", "rows_written")


def refresh_traffic_by_day_channel(spark: SparkSession, data_dir: str, root: str | None = None) -> int:
    """Replace the materialised daily traffic-by-channel table; dates no longer in the input go."""
    from sitepulse.plans.traffic import traffic_by_day_channel

    rows = cut_lineage(traffic_by_day_channel(spark, data_dir).withColumn("day", C("session_date")))
    sinks.replace_table(rows, root or warehouse_root(spark), "traffic_by_day_channel", ["day"])
    return rows.count()
