"""Saved report packs: goal completions, revenue, conversion, device, content,
session quality, retention, traffic summary and weekly report statements.

Almost every statement is one shape -- filter, group, aggregate, filter the
groups, derive rates (windows only over the aggregated rows), order, limit --
so each is a :class:`Rollup` spec run by :func:`run_rollup`: one hash
aggregation with map-side combining and cheap work on its small result.
Rates use the session weight (pre-aggregated export rows count with their
weight); "rows" counts say so.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.functions.urls import url_path_sql
from sitepulse.plans.feeds import (
    EVENTS_SQL, REQUESTS_SQL, SESSIONS_SQL, crawls, events, latest_crawls_sql, requests, sessions, sql_url_path,
)
from sitepulse.plans.traffic import STAGE_SUMS
from sitepulse.sources.raw import read_table

LANDING = url_path_sql("landing_page")
DOW = "((dayofweek(session_date) + 5) % 7 + 1)"
WEEK = "CAST(date_trunc('week', session_date) AS DATE)"
MONTH = "CAST(date_trunc('month', session_date) AS DATE)"
BOUNCE_PCT = "try_divide(sum(CASE WHEN bounce THEN sessions ELSE 0 END) * 100.0D, sum(sessions))"
HIGH = "session_duration_s > 180 AND NOT bounce"
LOW = "session_duration_s < 30 OR bounce"


@dataclass(frozen=True)
class Rollup:
    """One saved statement: source frame, filter, keys, measures, group
    filter, derived columns, post filter, order and limit (SQL texts)."""

    source: str
    keys: list[str]
    measures: list[str]
    derived: list[str] = field(default_factory=lambda: ["*"])
    where: str | None = None
    having: str | None = None
    post_where: str | None = None
    order: list[str] = field(default_factory=list)
    limit: int | None = None
    columns: list[str] | None = None


SOURCES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "sessions": sessions, "events": events, "requests": requests,
    "crawl_rows": lambda spark, data_dir: read_table(spark, data_dir, "page_crawls")}


def sort_key(text: str):
    """Column for an ORDER BY item such as ``"revenue DESC"`` (F.expr would
    read the direction as an alias)."""
    body, _, direction = text.rpartition(" ")
    if direction.upper() in ("ASC", "DESC") and body:
        col = F.expr(body)
        return col.desc_nulls_last() if direction.upper() == "DESC" else col.asc_nulls_first()
    return F.expr(text)


def run_rollup(df: DataFrame, r: Rollup) -> DataFrame:
    """Evaluate a rollup spec over ``df``."""
    if r.where:
        df = df.where(r.where)
    keys = [F.expr(k) for k in r.keys]
    g = (df.groupBy(*keys) if keys else df.groupBy()).agg(*[F.expr(m) for m in r.measures])
    if r.having:
        g = g.where(r.having)
    g = g.selectExpr(*r.derived)
    if r.post_where:
        g = g.where(r.post_where)
    if r.order:
        g = g.orderBy(*[sort_key(o) for o in r.order])
    if r.limit is not None:
        g = g.limit(r.limit)
    return g.select(*r.columns) if r.columns else g


def _sessions_measures(*extra: str) -> list[str]:
    return ["CAST(sum(sessions) AS BIGINT) AS total_sessions", *extra]


PACKS: dict[str, Rollup] = {
    # ---------------------------------------------------------------- goal completions
    "goal_completions_by_date": Rollup(
        "sessions", ["session_date"], _sessions_measures(
            "CAST(sum(conversions) AS BIGINT) AS goal_completions", "sum(revenue) AS revenue"),
        order=["session_date"]),
    "goal_completions_by_source_medium": Rollup(
        "sessions", ["source", "medium"], _sessions_measures(
            "CAST(sum(conversions) AS BIGINT) AS goal_completions", "sum(revenue) AS revenue"),
        derived=["source", "medium", "total_sessions", "goal_completions",
                 "goal_completions * 100.0D / total_sessions AS completion_rate_pct", "revenue"],
        order=["goal_completions DESC", "total_sessions DESC", "source", "medium"], limit=20),
    "goal_completions_by_channel": Rollup(
        "sessions", ["channel_grouping AS channel"], _sessions_measures(
            "CAST(sum(conversions) AS BIGINT) AS goal_completions", "sum(revenue) AS revenue"),
        derived=["channel", "total_sessions", "goal_completions",
                 "goal_completions * 100.0D / total_sessions AS completion_rate_pct", "revenue",
                 "try_divide(revenue, goal_completions) AS revenue_per_goal"],
        order=["goal_completions DESC", "channel"]),
    "goal_completion_rate_by_landing_page": Rollup(
        "sessions", [f"{LANDING} AS landing_path"], _sessions_measures(
            "CAST(sum(conversions) AS BIGINT) AS goal_completions"),
        where="landing_page IS NOT NULL", having="total_sessions >= 10",
        derived=["landing_path", "total_sessions", "goal_completions",
                 "goal_completions * 100.0D / total_sessions AS completion_rate_pct"],
        order=["completion_rate_pct DESC", "landing_path"], limit=20),
    "top_goal_pages": Rollup(
        "sessions", [f"{LANDING} AS landing_path"], _sessions_measures(
            "CAST(sum(conversions) AS BIGINT) AS goal_completions", "sum(revenue) AS revenue"),
        where="landing_page IS NOT NULL",
        derived=["landing_path", "goal_completions", "total_sessions",
                 "goal_completions * 100.0D / total_sessions AS completion_rate_pct", "revenue"],
        order=["goal_completions DESC", "landing_path"], limit=10),
    # ---------------------------------------------------------------- revenue
    "revenue_by_date": Rollup(
        "sessions", ["session_date"], ["sum(revenue) AS total_revenue",
                                       "CAST(sum(conversions) AS BIGINT) AS conversions"],
        derived=["session_date", "total_revenue", "conversions",
                 "try_divide(total_revenue, conversions) AS avg_order_value"],
        order=["session_date"]),
    "order_value_by_channel": Rollup(
        "sessions", ["channel_grouping AS channel"],
        ["count(1) AS converting_sessions",
         "try_divide(sum(revenue), sum(conversions)) AS avg_order_value",
         "min(revenue / conversions) AS min_order_value",
         "max(revenue / conversions) AS max_order_value"],
        where="conversions > 0", order=["avg_order_value DESC", "channel"]),
    "revenue_per_session_by_channel": Rollup(
        "sessions", ["channel_grouping AS channel"], _sessions_measures("sum(revenue) AS total_revenue"),
        derived=["channel", "total_sessions", "total_revenue",
                 "total_revenue / total_sessions AS revenue_per_session"],
        order=["revenue_per_session DESC", "channel"]),
    "top_revenue_landing_pages": Rollup(
        "sessions", [f"{LANDING} AS landing_path"], _sessions_measures(
            "CAST(sum(conversions) AS BIGINT) AS conversions", "sum(revenue) AS total_revenue"),
        where="landing_page IS NOT NULL",
        derived=["landing_path", "total_sessions", "conversions", "total_revenue",
                 "total_revenue / total_sessions AS revenue_per_session"],
        order=["total_revenue DESC", "landing_path"], limit=10),
    # ---------------------------------------------------------------- conversion and devices
    "conversion_rate_by_channel": Rollup(
        "sessions", ["channel_grouping AS channel"], _sessions_measures(
            "CAST(sum(conversions) AS BIGINT) AS total_conversions", "sum(revenue) AS total_revenue"),
        derived=["channel", "total_sessions", "total_conversions",
                 "total_conversions * 100.0D / total_sessions AS cvr_pct", "total_revenue"],
        order=["cvr_pct DESC", "channel"]),
    "conversion_rate_by_device": Rollup(
        "sessions", ["device_category"], _sessions_measures(
            "CAST(sum(conversions) AS BIGINT) AS total_conversions", "sum(revenue) AS total_revenue"),
        where="device_category IS NOT NULL",
        derived=["device_category", "total_sessions", "total_conversions",
                 "total_conversions * 100.0D / total_sessions AS cvr_pct", "total_revenue",
                 "total_revenue / total_sessions AS revenue_per_session"],
        order=["cvr_pct DESC", "device_category"]),
    "bounce_rate_by_device": Rollup(
        "sessions", ["device_category"], _sessions_measures(
            "CAST(sum(CASE WHEN bounce THEN sessions ELSE 0 END) AS BIGINT) AS bounces",
            "avg(session_duration_s) AS avg_duration_s"),
        where="device_category IS NOT NULL",
        derived=["device_category", "total_sessions", "bounces",
                 "bounces * 100.0D / total_sessions AS bounce_rate_pct", "avg_duration_s"],
        order=["bounce_rate_pct DESC", "device_category"]),
    "session_duration_by_device": Rollup(
        "sessions", ["device_category"], _sessions_measures(
            "avg(session_duration_s) AS avg_duration_s", "avg(pageviews) AS avg_pageviews",
            "percentile(session_duration_s, 0.5) AS median_duration_s"),
        where="device_category IS NOT NULL", order=["avg_duration_s DESC", "device_category"]),
    "revenue_share_by_device": Rollup(
        "sessions", ["device_category"], _sessions_measures(
            "sum(revenue) AS total_revenue", "CAST(sum(conversions) AS BIGINT) AS conversions"),
        where="device_category IS NOT NULL",
        derived=["device_category", "total_sessions", "total_revenue",
                 "total_revenue / total_sessions AS revenue_per_session",
                 "try_divide(total_revenue, conversions) AS avg_order_value",
                 "try_divide(total_revenue * 100.0D, sum(total_revenue) OVER ()) AS revenue_share_pct"],
        order=["total_revenue DESC", "device_category"]),
    # ---------------------------------------------------------------- content performance
    "top_landing_pages_by_sessions": Rollup(
        "sessions", [f"{LANDING} AS landing_path"], _sessions_measures(
            "CAST(sum(pageviews) AS BIGINT) AS total_pageviews",
            "avg(session_duration_s) AS avg_duration_s", f"{BOUNCE_PCT} AS bounce_rate_pct"),
        where="landing_page IS NOT NULL", order=["total_sessions DESC", "landing_path"], limit=10),
    "top_landing_pages_by_time": Rollup(
        "sessions", [f"{LANDING} AS landing_path"], _sessions_measures(
            "avg(session_duration_s) AS avg_time_on_page_s",
            "CAST(sum(pageviews) AS BIGINT) AS total_pageviews"),
        where="landing_page IS NOT NULL", having="total_sessions >= 5",
        order=["avg_time_on_page_s DESC", "landing_path"], limit=10),
    "top_landing_pages_by_conversion": Rollup(
        "sessions", [f"{LANDING} AS landing_path"], _sessions_measures(
            "CAST(sum(conversions) AS BIGINT) AS total_conversions", "sum(revenue) AS total_revenue"),
        where="landing_page IS NOT NULL", having="total_sessions >= 10",
        derived=["landing_path", "total_sessions", "total_conversions",
                 "total_conversions * 100.0D / total_sessions AS conversion_rate_pct", "total_revenue"],
        order=["conversion_rate_pct DESC", "landing_path"], limit=10),
    "top_pages_by_scroll_depth": Rollup(
        "events", ["path"], ["avg(scroll_depth * 100.0D) AS avg_scroll_depth_pct",
                             "count(DISTINCT session_id) AS sessions_with_scroll",
                             "count(1) AS scroll_events"],
        where="event_type = 'scroll' AND scroll_depth IS NOT NULL", having="sessions_with_scroll >= 3",
        order=["avg_scroll_depth_pct DESC", "path"], limit=10),
    "worst_bounce_landing_pages": Rollup(
        "sessions", [f"{LANDING} AS landing_path"], _sessions_measures(
            "CAST(sum(CASE WHEN bounce THEN sessions ELSE 0 END) AS BIGINT) AS total_bounces",
            "avg(session_duration_s) AS avg_duration_s"),
        where="landing_page IS NOT NULL", having="total_sessions >= 20",
        derived=["landing_path", "total_sessions", "total_bounces",
                 "total_bounces * 100.0D / total_sessions AS bounce_rate_pct", "avg_duration_s"],
        order=["bounce_rate_pct DESC", "landing_path"], limit=10),
    "landing_page_exit_rates": Rollup(
        "sessions", [f"{LANDING} AS landing_path"], _sessions_measures(
            "CAST(sum(CASE WHEN bounce THEN sessions ELSE 0 END) AS BIGINT) AS exits",
            "avg(session_duration_s) AS avg_duration_s",
            "CAST(sum(conversions) AS BIGINT) AS conversions"),
        where="landing_page IS NOT NULL", having="total_sessions >= 10",
        derived=["landing_path", "total_sessions", "exits",
                 "exits * 100.0D / total_sessions AS exit_rate_pct", "avg_duration_s", "conversions",
                 "CASE WHEN exits * 100.0D / total_sessions >= 80 THEN 'critical' "
                 "WHEN exits * 100.0D / total_sessions >= 60 THEN 'high' "
                 "WHEN exits * 100.0D / total_sessions >= 40 THEN 'medium' ELSE 'low' END AS exit_severity"],
        order=["exit_rate_pct DESC", "landing_path"], limit=10),
    # ---------------------------------------------------------------- session quality
    "high_quality_sessions_daily": Rollup(
        "sessions", ["session_date"], ["count(1) AS high_quality_sessions",
                                       "avg(session_duration_s) AS avg_duration_s",
                                       "avg(pageviews) AS avg_pageviews"],
        where=HIGH, order=["session_date"]),
    "low_quality_sessions_daily": Rollup(
        "sessions", ["session_date"], ["count(1) AS low_quality_sessions",
                                       "avg(session_duration_s) AS avg_duration_s",
                                       "avg(pageviews) AS avg_pageviews"],
        where=LOW, order=["session_date"]),
    "session_quality_weekly": Rollup(
        "sessions", [f"{WEEK} AS week_start"],
        ["count(1) AS total_sessions", f"count_if({HIGH}) AS high_quality",
         f"count_if({LOW}) AS low_quality"],
        derived=["week_start", "total_sessions", "high_quality", "low_quality",
                 "high_quality * 100.0D / total_sessions AS high_quality_pct",
                 "low_quality * 100.0D / total_sessions AS low_quality_pct"],
        order=["week_start"]),
    "session_quality_by_weekday": Rollup(
        "sessions", [f"{DOW} AS day_of_week", "date_format(session_date, 'EEEE') AS day_name"],
        ["count(1) AS total_sessions", f"count_if({HIGH}) AS high_quality",
         "avg(session_duration_s) AS avg_duration_s"],
        derived=["day_of_week", "day_name", "total_sessions", "high_quality",
                 "high_quality * 100.0D / total_sessions AS high_quality_pct", "avg_duration_s"],
        order=["day_of_week"]),
    # ---------------------------------------------------------------- retention and activity
    "daily_activity": Rollup(
        "sessions", ["session_date"], ["CAST(sum(sessions) AS BIGINT) AS daily_sessions",
                                       "CAST(sum(new_users) AS BIGINT) AS new_users"],
        derived=["session_date", "daily_sessions", "new_users",
                 "daily_sessions - new_users AS returning_users"],
        order=["session_date"]),
    "weekly_activity": Rollup(
        "sessions", [f"{WEEK} AS week_start"],
        ["CAST(sum(sessions) AS BIGINT) AS weekly_sessions",
         "CAST(sum(new_users) AS BIGINT) AS weekly_new_users",
         "count(DISTINCT session_date) AS active_days_in_week"],
        order=["week_start"]),
    "monthly_activity": Rollup(
        "sessions", [f"{MONTH} AS month_start"],
        ["CAST(sum(sessions) AS BIGINT) AS monthly_sessions",
         "CAST(sum(new_users) AS BIGINT) AS monthly_new_users",
         "count(DISTINCT session_date) AS active_days_in_month"],
        order=["month_start"]),
    "weekly_retention": Rollup(
        "sessions", [f"{WEEK} AS week_start"],
        ["CAST(sum(sessions) AS BIGINT) AS weekly_sessions",
         "CAST(sum(new_users) AS BIGINT) AS new_users"],
        derived=["week_start", "weekly_sessions", "new_users",
                 "weekly_sessions - new_users AS returning_users",
                 "try_divide((weekly_sessions - new_users) * 100.0D, "
                 "lag(weekly_sessions) OVER (ORDER BY week_start)) AS retention_rate_pct",
                 "lag(weekly_sessions) OVER (ORDER BY week_start) AS prev_week_sessions",
                 "try_divide((weekly_sessions - lag(weekly_sessions) OVER (ORDER BY week_start)) * 100.0D, "
                 "lag(weekly_sessions) OVER (ORDER BY week_start)) AS wow_growth_pct"],
        order=["week_start"]),
    "re_engagement_by_channel": Rollup(
        "sessions", ["channel_grouping AS channel"],
        _sessions_measures("CAST(sum(new_users) AS BIGINT) AS new_users"),
        derived=["channel", "total_sessions", "new_users",
                 "total_sessions - new_users AS returning_sessions",
                 "(total_sessions - new_users) * 100.0D / total_sessions AS re_engagement_rate_pct"],
        order=["re_engagement_rate_pct DESC", "channel"]),
    # ---------------------------------------------------------------- traffic summary, weekly report
    "monthly_traffic_comparison": Rollup(
        "sessions", [f"{MONTH} AS month_start"], _sessions_measures(
            "CAST(sum(pageviews) AS BIGINT) AS total_pageviews", f"{BOUNCE_PCT} AS bounce_rate_pct",
            "avg(session_duration_s) AS avg_session_duration"),
        derived=["*", "lag(total_sessions) OVER (ORDER BY month_start) AS prev_month_sessions",
                 "try_divide((total_sessions - lag(total_sessions) OVER (ORDER BY month_start)) * 100.0D, "
                 "lag(total_sessions) OVER (ORDER BY month_start)) AS sessions_change_pct"],
        order=["month_start"]),
    "top_channels_all_time": Rollup(
        "sessions", ["channel_grouping AS channel"], _sessions_measures(
            "CAST(sum(new_users) AS BIGINT) AS total_new_users",
            "CAST(sum(pageviews) AS BIGINT) AS total_pageviews",
            "avg(session_duration_s) AS avg_duration"),
        order=["total_sessions DESC", "channel"], limit=5),
    "last_30_days_sessions": Rollup(
        "sessions", ["session_date"], _sessions_measures(
            "CAST(sum(pageviews) AS BIGINT) AS total_pageviews"),
        derived=["*", "max(session_date) OVER () AS _latest"],
        post_where="session_date > date_sub(_latest, 30)", order=["session_date"],
        columns=["session_date", "total_sessions", "total_pageviews"]),
    "new_vs_returning_totals": Rollup(
        "sessions", [], _sessions_measures("CAST(sum(new_users) AS BIGINT) AS new_user_sessions"),
        derived=["total_sessions", "new_user_sessions",
                 "total_sessions - new_user_sessions AS returning_user_sessions",
                 "try_divide(new_user_sessions * 100.0D, total_sessions) AS new_pct",
                 "try_divide((total_sessions - new_user_sessions) * 100.0D, total_sessions) AS returning_pct"]),
    "weekly_sessions_summary": Rollup(
        "sessions", [f"{WEEK} AS week_start"], _sessions_measures(
            "CAST(sum(new_users) AS BIGINT) AS new_users",
            "CAST(sum(pageviews) AS BIGINT) AS total_pageviews",
            "avg(session_duration_s) AS avg_session_duration", f"{BOUNCE_PCT} AS bounce_rate_pct"),
        order=["week_start"]),
    "weekly_session_growth": Rollup(
        "sessions", [f"{WEEK} AS week_start"], _sessions_measures(),
        derived=["week_start", "total_sessions",
                 "lag(total_sessions) OVER (ORDER BY week_start) AS prev_week_sessions",
                 "try_divide((total_sessions - lag(total_sessions) OVER (ORDER BY week_start)) * 100.0D, "
                 "lag(total_sessions) OVER (ORDER BY week_start)) AS wow_growth_pct"],
        order=["week_start"]),
    "overall_error_rate": Rollup(
        "requests", [], ["count(1) AS total_requests", "count_if(status_code >= 400) AS total_errors"],
        derived=["total_requests", "total_errors",
                 "try_divide(total_errors * 100.0D, total_requests) AS overall_error_rate_pct"]),
}


PACKS.update({
    "device_channel_conversions": Rollup(
        "sessions", ["device_category", "channel_grouping AS channel"], _sessions_measures(
            "CAST(sum(conversions) AS BIGINT) AS conversions", "sum(revenue) AS revenue"),
        where="device_category IS NOT NULL",
        derived=["device_category", "channel", "total_sessions", "conversions",
                 "conversions * 100.0D / total_sessions AS cvr_pct", "revenue"],
        order=["device_category", "cvr_pct DESC", "channel"]),
    "funnel_by_device": Rollup(
        "sessions", ["device_category"], STAGE_SUMS, where="device_category IS NOT NULL",
        derived=["*", "try_divide(stage5 * 100.0D, stage1) AS completion_pct"],
        order=["device_category"]),
    "crawl_load_trend": Rollup(
        "crawl_rows", ["to_date(to_utc_timestamp(scraped_at, current_timezone())) AS crawl_date"],
        ["count(1) AS crawls", "avg(load_time_ms) AS avg_load_ms", "max(load_time_ms) AS max_load_ms",
         "count_if(load_time_ms > 2000) AS slow_crawls"],
        where="scraped_at IS NOT NULL AND http_status = 200 AND load_time_ms IS NOT NULL",
        order=["crawl_date"]),
    "organic_top_pages": Rollup(
        "sessions", [f"{LANDING} AS landing_path"], _sessions_measures(
            "CAST(sum(pageviews) AS BIGINT) AS total_pageviews", f"{BOUNCE_PCT} AS bounce_rate_pct",
            "avg(session_duration_s) AS avg_duration_s"),
        where="channel_grouping = 'Organic Search' AND landing_page IS NOT NULL",
        order=["total_sessions DESC", "landing_path"], limit=10),
    "requests_by_hour_share": Rollup(
        "requests", ["hour(to_utc_timestamp(log_timestamp, current_timezone())) AS hour_of_day"],
        ["count(1) AS requests", "avg(response_time_ms) AS avg_response_ms"],
        derived=["hour_of_day", "requests", "avg_response_ms",
                 "requests * 100.0D / sum(requests) OVER () AS share_pct"],
        order=["hour_of_day"]),
    "top_requested_pages": Rollup(
        "requests", ["path"], ["count(1) AS requests", "count(DISTINCT ip_address) AS unique_ips",
                               "avg(response_time_ms) AS avg_response_ms",
                               "count_if(status_code >= 400) * 100.0D / count(1) AS error_rate_pct"],
        order=["requests DESC", "path"], limit=20),
    "engagement_by_channel": Rollup(
        "sessions", ["channel_grouping AS channel"], _sessions_measures(
            "try_divide(CAST(sum(pageviews) AS DOUBLE), sum(sessions)) AS pages_per_session",
            "avg(session_duration_s) AS avg_duration_s", f"{BOUNCE_PCT} AS bounce_rate_pct"),
        order=["pages_per_session DESC", "channel"]),
    "scroll_depth_by_device": Rollup(
        "events", ["device_type"], ["count(1) AS scroll_events",
                                    "avg(scroll_depth * 100.0D) AS avg_scroll_depth_pct",
                                    "percentile(scroll_depth * 100.0D, 0.5) AS median_scroll_depth_pct"],
        where="event_type = 'scroll' AND scroll_depth IS NOT NULL", order=["device_type"]),
    "weekly_new_user_cohorts": Rollup(
        "sessions", [f"{WEEK} AS cohort_week"],
        ["CAST(sum(new_users) AS BIGINT) AS new_users", "CAST(sum(sessions) AS BIGINT) AS sessions"],
        derived=["cohort_week", "new_users", "sessions",
                 "sum(new_users) OVER (ORDER BY cohort_week) AS cumulative_new_users"],
        order=["cohort_week"]),
})


def best_worst_cohorts_of(retention: DataFrame, offset: int = 1, n: int = 3) -> DataFrame:
    """Cohorts ranked by retention ``offset`` weeks after their start; the
    ``n`` best are 'top_n', the ``n`` worst 'bottom_n' (one row per cohort,
    ranked over the few cohort rows)."""
    r = retention.where(F.col("weeks_since_cohort") == offset)
    return r.selectExpr(
        "cohort_week", "cohort_users", "retention_pct",
        "rank() OVER (ORDER BY retention_pct DESC, cohort_week) AS best_rank",
        "rank() OVER (ORDER BY retention_pct ASC, cohort_week) AS worst_rank").selectExpr(
        "*", f"CASE WHEN best_rank <= {n} THEN 'top_{n}' WHEN worst_rank <= {n} THEN 'bottom_{n}' "
             "ELSE 'middle' END AS label")


def best_worst_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly cohorts ranked by week-1 retention with best / worst labels."""
    from sitepulse.plans.users import user_cohort_retention
    return best_worst_cohorts_of(user_cohort_retention(spark, data_dir))


def segment_users_of(s: DataFrame) -> DataFrame:
    """Every identified user with first and last visit, active days, sessions,
    main channel (most session weight, ties by name) and lifecycle segment
    (the rules of the segment counts)."""
    per = s.where("user_pseudo_id IS NOT NULL").groupBy(
        F.col("user_pseudo_id").alias("user_pseudo_id")).agg(*[F.expr(x) for x in (
            "min(session_date) AS first_seen", "max(session_date) AS last_seen",
            "count(DISTINCT session_date) AS active_days", "CAST(sum(sessions) AS BIGINT) AS sessions")])
    main = s.where("user_pseudo_id IS NOT NULL").groupBy("user_pseudo_id", "channel_grouping").agg(
        F.expr("sum(sessions) AS w")).groupBy("user_pseudo_id").agg(
        F.expr("min_by(channel_grouping, struct(-w, channel_grouping)) AS main_channel"))
    today = s.agg(F.expr("max(session_date) AS today"))
    j = per.join(main, "user_pseudo_id").crossJoin(F.broadcast(today))
    return j.selectExpr(
        "user_pseudo_id", "first_seen", "last_seen", "active_days", "sessions", "main_channel",
        "CASE WHEN first_seen = today THEN 'new_user' WHEN last_seen >= date_sub(today, 1) THEN 'returning_user' "
        "WHEN active_days >= 5 THEN 'power_user' "
        "WHEN last_seen BETWEEN date_sub(today, 89) AND date_sub(today, 31) THEN 'at_risk' "
        "WHEN last_seen <= date_sub(today, 90) THEN 'lost_user' ELSE 'returning_user' END AS segment",
        "datediff(today, last_seen) AS days_since_last_visit")


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user lifecycle details (the lists behind the segment counts)."""
    return segment_users_of(sessions(spark, data_dir))


def load_time_vs_bounce_of(latest: DataFrame, s: DataFrame) -> DataFrame:
    """Landing pages' latest crawl load time against their bounce rate, by
    load-time band (pages and sessions are both reduced per path first)."""
    pages = latest.selectExpr(f"{url_path_sql('url')} AS landing_path", "load_time_ms")
    bounce = s.where("landing_page IS NOT NULL").groupBy(F.expr(f"{LANDING} AS landing_path")).agg(
        F.expr("sum(sessions) AS w"), F.expr("sum(CASE WHEN bounce THEN sessions ELSE 0 END) AS b"))
    j = pages.join(bounce, "landing_path")
    band = ("CASE WHEN load_time_ms IS NULL THEN 'unknown' WHEN load_time_ms <= 500 THEN 'up to 500 ms' "
            "WHEN load_time_ms <= 1000 THEN 'up to 1 s' WHEN load_time_ms <= 2000 THEN 'up to 2 s' "
            "ELSE 'over 2 s' END")
    return j.groupBy(F.expr(f"{band} AS load_band")).agg(*[F.expr(x) for x in (
        "count(1) AS pages", "avg(load_time_ms) AS avg_load_ms", "CAST(sum(w) AS BIGINT) AS sessions",
        "sum(b) * 100.0D / sum(w) AS bounce_rate_pct")])


def load_time_vs_bounce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounce rate of landing pages by the load time of their latest crawl."""
    return load_time_vs_bounce_of(crawls(spark, data_dir), sessions(spark, data_dir))


PACKS.update({
    "session_duration_bands": Rollup(
        "sessions", ["CASE WHEN session_duration_s < 30 THEN '0-30s' WHEN session_duration_s < 120 THEN '30s-2m' "
                     "WHEN session_duration_s < 300 THEN '2m-5m' WHEN session_duration_s < 600 THEN '5m-10m' "
                     "ELSE '10m+' END AS band"],
        _sessions_measures("avg(session_duration_s) AS avg_duration_s"),
        derived=["band", "total_sessions", "avg_duration_s",
                 "total_sessions * 100.0D / sum(total_sessions) OVER () AS share_pct"],
        order=["avg_duration_s"]),
    "landing_topic_segments": Rollup(
        "sessions", [f"coalesce(nullif(split_part(regexp_replace({LANDING}, '^/+', ''), '/', 1), ''), 'home') "
                     "AS topic"],
        _sessions_measures("CAST(sum(conversions) AS BIGINT) AS conversions",
                           "sum(revenue) AS revenue", f"{BOUNCE_PCT} AS bounce_rate_pct"),
        where="landing_page IS NOT NULL",
        derived=["topic", "total_sessions", "conversions", "revenue", "bounce_rate_pct",
                 "conversions * 100.0D / total_sessions AS cvr_pct"],
        order=["total_sessions DESC", "topic"]),
    "channel_activity_span": Rollup(
        "sessions", ["channel_grouping AS channel"],
        ["min(session_date) AS first_date", "max(session_date) AS last_date",
         "CAST(sum(sessions) AS BIGINT) AS total_sessions", "CAST(sum(conversions) AS BIGINT) AS conversions"],
        derived=["channel", "first_date", "last_date", "datediff(last_date, first_date) AS span_days",
                 "total_sessions", "conversions"],
        order=["channel"]),
    "channel_week_conversions": Rollup(
        "sessions", [f"{WEEK} AS week_start", "channel_grouping AS channel"],
        _sessions_measures("CAST(sum(conversions) AS BIGINT) AS conversions"),
        derived=["week_start", "channel", "total_sessions", "conversions",
                 "conversions * 100.0D / total_sessions AS cvr_pct"],
        order=["week_start", "channel"]),
    "open_alerts_by_type": Rollup(
        "alerts", ["alert_type", "lower(trim(severity)) AS severity"],
        ["count(1) AS open_alerts", "min(created_at) AS oldest_open", "max(created_at) AS newest_open"],
        where="NOT is_resolved", order=["open_alerts DESC", "alert_type", "severity"]),
})

SOURCES["alerts"] = lambda spark, data_dir: read_table(spark, data_dir, "alert_history")
SOURCES["crawls"] = lambda spark, data_dir: crawls(spark, data_dir)

PACKS.update({
    "page_type_breakdown": Rollup(
        "crawls", ["page_type"], ["count(1) AS pages", "avg(word_count) AS avg_word_count",
                                  "avg(load_time_ms) AS avg_load_ms", "avg(internal_links) AS avg_internal_links",
                                  "count_if(coalesce(trim(meta_description), '') = '') AS missing_meta"],
        order=["pages DESC", "page_type"]),
    "latest_alerts": Rollup(
        "alerts", ["alert_id", "alert_type", "lower(trim(severity)) AS severity", "message", "is_resolved",
                   "created_at"], ["count(1) AS n"],
        derived=["alert_id", "alert_type", "severity", "message", "is_resolved", "created_at"],
        order=["created_at DESC", "alert_id DESC"], limit=20),
})

LOAD_BANDS = ["up to 500 ms", "up to 1 s", "up to 2 s", "over 2 s", "unknown"]


def load_time_bands_of(latest: DataFrame) -> DataFrame:
    """Latest crawls per load-time band, every band listed (0 when empty), in
    band order: the band labels are a five-row frame joined to the counts."""
    band = ("CASE WHEN load_time_ms IS NULL THEN 'unknown' WHEN load_time_ms <= 500 THEN 'up to 500 ms' "
            "WHEN load_time_ms <= 1000 THEN 'up to 1 s' WHEN load_time_ms <= 2000 THEN 'up to 2 s' "
            "ELSE 'over 2 s' END")
    counts = latest.groupBy(F.expr(f"{band} AS band")).agg(F.expr("count(1) AS pages"))
    labels = latest.sparkSession.createDataFrame(list(enumerate(LOAD_BANDS)), "band_order int, band string")
    return F.broadcast(labels).join(counts, "band", "left").selectExpr(
        "band_order", "band", "coalesce(pages, 0) AS pages",
        "coalesce(pages, 0) * 100.0D / sum(coalesce(pages, 0)) OVER () AS share_pct").orderBy("band_order")


def load_time_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest crawls per load-time band with their share of pages."""
    return load_time_bands_of(crawls(spark, data_dir))


def seo_score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean continuous content score of successful crawls per crawl day."""
    from sitepulse.plans.seo import content_score_of
    rows = read_table(spark, data_dir, "page_crawls").where("http_status = 200 AND scraped_at IS NOT NULL")
    scored = content_score_of(rows, keep=("url", "scraped_at"))
    return scored.groupBy(F.expr("to_date(to_utc_timestamp(scraped_at, current_timezone())) AS crawl_date")).agg(
        F.expr("count(1) AS crawls"), F.expr("avg(content_score) AS avg_content_score"),
        F.expr("min(content_score) AS min_content_score"), F.expr("max(content_score) AS max_content_score")
    ).orderBy("crawl_date")


def content_quartile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages in the top and bottom quarter by organic sessions compared on
    word count, load time and links (quartile cut points are exact
    percentiles over the per-page frame)."""
    from sitepulse.plans.seo import with_organic
    pages = with_organic(crawls(spark, data_dir).select(
        "url", "word_count", "load_time_ms", "internal_links"), sessions(spark, data_dir))
    cuts = pages.agg(F.expr("percentile(organic_sessions, 0.25) AS q1"),
                     F.expr("percentile(organic_sessions, 0.75) AS q3"))
    tagged = pages.crossJoin(F.broadcast(cuts)).selectExpr(
        "*", "CASE WHEN organic_sessions >= q3 THEN 'top_25pct' WHEN organic_sessions <= q1 THEN 'bottom_25pct' "
             "END AS quartile").where("quartile IS NOT NULL")
    return tagged.groupBy("quartile").agg(*[F.expr(x) for x in (
        "count(1) AS pages", "avg(organic_sessions) AS avg_organic_sessions", "avg(word_count) AS avg_word_count",
        "avg(load_time_ms) AS avg_load_ms", "avg(internal_links) AS avg_internal_links")]).orderBy("quartile")


def content_roi(spark: SparkSession, data_dir: str, min_sessions: int = 5) -> DataFrame:
    """Revenue per visit of landing pages with at least ``min_sessions``
    sessions, with the mobile and desktop split as columns (conditional sums
    in one aggregate)."""
    s = sessions(spark, data_dir).where("landing_page IS NOT NULL")
    g = s.groupBy(F.expr(f"{LANDING} AS landing_path")).agg(*[F.expr(x) for x in (
        "CAST(sum(sessions) AS BIGINT) AS total_sessions", "sum(revenue) AS revenue",
        "CAST(sum(CASE WHEN device_category = 'mobile' THEN sessions ELSE 0 END) AS BIGINT) AS mobile_sessions",
        "sum(CASE WHEN device_category = 'mobile' THEN revenue ELSE 0 END) AS mobile_revenue",
        "CAST(sum(CASE WHEN device_category = 'desktop' THEN sessions ELSE 0 END) AS BIGINT) AS desktop_sessions",
        "sum(CASE WHEN device_category = 'desktop' THEN revenue ELSE 0 END) AS desktop_revenue")])
    return g.where(F.col("total_sessions") >= min_sessions).selectExpr(
        "landing_path", "total_sessions", "revenue", "revenue / total_sessions AS revenue_per_visit",
        "try_divide(mobile_revenue, mobile_sessions) AS mobile_revenue_per_visit",
        "try_divide(desktop_revenue, desktop_sessions) AS desktop_revenue_per_visit").orderBy(
        sort_key("revenue_per_visit DESC"), "landing_path")


def behavior_period_comparison(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Pageviews, events, mean scroll depth and mean session length from
    events: the last ``days`` days against the ``days`` before (one scan
    with conditional aggregates)."""
    e = events(spark, data_dir).withColumn("d", F.expr("to_date(to_utc_timestamp(event_timestamp, current_timezone()))"))
    latest = e.agg(F.expr("max(d) AS _latest"))
    x = e.crossJoin(F.broadcast(latest)).withColumn("_k", F.expr("datediff(_latest, d)")).where(
        f"_k BETWEEN 0 AND {2 * days - 1}").withColumn("_cur", F.expr(f"_k < {days}"))
    one = x.agg(*[F.expr(x_) for x_ in (
        "CAST(count_if(_cur AND event_type = 'pageview') AS DOUBLE) AS c_pageviews",
        "CAST(count_if(NOT _cur AND event_type = 'pageview') AS DOUBLE) AS p_pageviews",
        "CAST(count_if(_cur) AS DOUBLE) AS c_events", "CAST(count_if(NOT _cur) AS DOUBLE) AS p_events",
        "avg(CASE WHEN _cur AND event_type = 'scroll' THEN scroll_depth * 100.0D END) AS c_scroll",
        "avg(CASE WHEN NOT _cur AND event_type = 'scroll' THEN scroll_depth * 100.0D END) AS p_scroll")])
    rows = ", ".join(f"'{m}', c_{m}, p_{m}" for m in ("pageviews", "events", "scroll"))
    return one.selectExpr(f"stack(3, {rows}) AS (metric, current, previous)").selectExpr(
        "metric", "current", "previous",
        "CASE WHEN previous IS NULL OR previous = 0 THEN 0.0D ELSE (current - previous) * 100.0D / previous END "
        "AS change_pct")


def cohort_week_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per weekly cohort, the share active 1, 2 and 4 weeks after the start
    (read from the cohort retention rows: one pivot of a small frame)."""
    from sitepulse.plans.users import user_cohort_retention
    r = user_cohort_retention(spark, data_dir)
    return r.groupBy("cohort_week").agg(*[F.expr(x) for x in (
        "max(cohort_users) AS cohort_users",
        "max(CASE WHEN weeks_since_cohort = 1 THEN retention_pct END) AS week1_pct",
        "max(CASE WHEN weeks_since_cohort = 2 THEN retention_pct END) AS week2_pct",
        "max(CASE WHEN weeks_since_cohort = 4 THEN retention_pct END) AS week4_pct")]).orderBy("cohort_week")


def top_validation_failures(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` rules failing most rows over all feeds."""
    from sitepulse.plans.loads import validation_summary
    return validation_summary(spark, data_dir).where("rule <> 'all' AND rows_failed > 0").orderBy(
        sort_key("rows_failed DESC"), "source", "rule").limit(k)


# Daily targets of the conversion dashboards: conversion rate 3.5 %, revenue 5000 per day.
CVR_TARGET_PCT = 3.5
DAILY_REVENUE_TARGET = 5000.0
ROLLING_7 = "OVER (ORDER BY session_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"

PACKS.update({
    "cvr_daily_trend": Rollup(
        "sessions", ["session_date"], _sessions_measures("CAST(sum(conversions) AS BIGINT) AS conversions"),
        derived=["session_date", "total_sessions", "conversions",
                 "conversions * 100.0D / total_sessions AS cvr_pct",
                 f"avg(conversions * 100.0D / total_sessions) {ROLLING_7} AS cvr_7day_avg",
                 f"conversions * 100.0D / total_sessions >= {CVR_TARGET_PCT} AS above_target"],
        order=["session_date"]),
    "revenue_daily_trend": Rollup(
        "sessions", ["session_date"], ["sum(revenue) AS revenue",
                                       "CAST(sum(conversions) AS BIGINT) AS conversions"],
        derived=["session_date", "revenue", "conversions", f"avg(revenue) {ROLLING_7} AS revenue_7day_avg",
                 f"revenue >= {DAILY_REVENUE_TARGET} AS above_target"],
        order=["session_date"]),
    "bounce_daily_trend": Rollup(
        "sessions", ["session_date"], ["count(1) AS session_rows", "count_if(bounce) AS bounced_rows"],
        derived=["session_date", "session_rows", "bounced_rows",
                 "bounced_rows * 100.0D / session_rows AS bounce_rate_pct",
                 f"avg(bounced_rows * 100.0D / session_rows) {ROLLING_7} AS bounce_7day_avg"],
        order=["session_date"]),
    "conversions_by_weekday": Rollup(
        "sessions", [f"{DOW} AS day_of_week", "date_format(session_date, 'EEEE') AS day_name"],
        _sessions_measures("CAST(sum(conversions) AS BIGINT) AS conversions", "sum(revenue) AS revenue",
                           "count(DISTINCT session_date) AS days"),
        derived=["day_of_week", "day_name", "total_sessions", "conversions", "revenue",
                 "conversions * 100.0D / total_sessions AS cvr_pct", "conversions / days AS mean_daily_conversions"],
        order=["day_of_week"]),
})


ENGAGEMENT_WEIGHTS = {"scroll": 0.4, "events": 0.3, "speed": 0.3}


def page_engagement_ranking(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most engaging pages.

    A page's score is the weighted sum of how far it is scrolled, how many events
    it gets and how fast it answers, each as a share of the best page's value
    (speed: the share of the slowest answer time that it saves).
    """
    from sitepulse.plans.behavior import page_behavior
    from sitepulse.session import cut_lineage
    measures = ["avg_scroll_depth_pct", "total_events", "avg_response_ms"]
    pages = cut_lineage(page_behavior(spark, data_dir).select("path", *measures))
    best = pages.agg(F.struct(*[F.nullif(F.max(m), F.lit(0)).alias(m) for m in measures]).alias("best"))
    relative = {m: F.col(m) / F.coalesce(F.col(f"best.{m}"), F.lit(1)) for m in measures}
    shares = {"scroll": F.coalesce(relative["avg_scroll_depth_pct"], F.lit(0)), "events": relative["total_events"],
              "speed": 1 - relative["avg_response_ms"]}
    parts = [(w * shares[name]).alias(f"c_{name}") for name, w in ENGAGEMENT_WEIGHTS.items()]
    ranked = pages.join(F.broadcast(best)).select("path", *parts, *measures)
    score = sum((F.col(f"c_{name}") for name in ENGAGEMENT_WEIGHTS), F.lit(0.0))
    return ranked.select("path", score.alias("score"), *[f"c_{name}" for name in ENGAGEMENT_WEIGHTS], *measures).orderBy(
        F.desc_nulls_last("score"), "path").limit(k)


def funnel_stage_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """The engagement funnel as a waterfall: users lost at each stage and the
    share kept relative to the first and to the previous stage."""
    from sitepulse.plans.traffic import session_funnel
    return session_funnel(spark, data_dir).selectExpr(
        "stage_order", "stage_name", "users_reached",
        "users_reached - lag(users_reached) OVER (ORDER BY stage_order) AS change_from_previous",
        "try_divide(users_reached * 100.0D, first_value(users_reached) OVER (ORDER BY stage_order)) "
        "AS pct_of_first",
        "try_divide(users_reached * 100.0D, lag(users_reached) OVER (ORDER BY stage_order)) AS pct_of_previous")


def click_path_funnel_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sessions per device reaching home, product, cart and checkout
    pages: stage flags per session (combined map-side), then sums per device."""
    e = events(spark, data_dir).where("event_type = 'pageview' AND session_id IS NOT NULL")
    flags = e.groupBy("session_id").agg(*[F.expr(x) for x in (
        "max(device_type) AS device_type", "max(CAST(path = '/' AS INT)) AS home",
        "max(CAST(startswith(path, '/products') AS INT)) AS product",
        "max(CAST(path = '/cart' AS INT)) AS cart", "max(CAST(path = '/checkout' AS INT)) AS checkout")])
    g = flags.groupBy("device_type").agg(*[F.expr(f"CAST(sum({c}) AS BIGINT) AS {c}")
                                           for c in ("home", "product", "cart", "checkout")])
    return g.selectExpr("device_type", "home", "product", "cart", "checkout",
                        "try_divide(checkout * 100.0D, home) AS checkout_pct_of_home").orderBy("device_type")


PACKS.update({
    "link_summary": Rollup(
        "crawls", [], ["count(1) AS pages", "avg(internal_links) AS avg_internal_links",
                       "avg(external_links) AS avg_external_links",
                       "count_if(coalesce(internal_links, 0) = 0) AS orphan_pages",
                       "count_if(external_links > 10) AS heavy_external_pages"]),
})


def seo_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row SEO panel: pages crawled (latest crawls), mean words and load
    time, pages missing a meta description, and organic sessions (source or
    medium containing 'organic')."""
    pages = crawls(spark, data_dir).agg(*[F.expr(x) for x in (
        "count(1) AS pages", "avg(word_count) AS avg_word_count", "avg(load_time_ms) AS avg_load_ms",
        "count_if(coalesce(trim(meta_description), '') = '') AS missing_meta")])
    organic = sessions(spark, data_dir).where(
        "lower(source) LIKE '%organic%' OR lower(medium) LIKE '%organic%'").agg(
        F.expr("CAST(coalesce(sum(sessions), 0) AS BIGINT) AS organic_sessions"))
    return pages.crossJoin(organic)


def cohort_best_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per weekly cohort of users (their first session week): the channel
    with the most session weight from cohort users in that first week (ties
    to the channel name) and its share. Users are reduced to their first
    week before the join, so the hot client is one row."""
    s = sessions(spark, data_dir).where("user_pseudo_id IS NOT NULL").selectExpr(
        "user_pseudo_id", "CAST(date_trunc('week', session_date) AS DATE) AS week", "channel_grouping",
        "sessions")
    first = s.groupBy("user_pseudo_id").agg(F.expr("min(week) AS cohort_week"))
    in_first = s.join(first, "user_pseudo_id").where("week = cohort_week").groupBy(
        "cohort_week", "channel_grouping").agg(F.expr("sum(sessions) AS w"))
    return in_first.groupBy("cohort_week").agg(
        F.expr("min_by(channel_grouping, struct(-w, channel_grouping)) AS best_channel"),
        F.expr("max(w) AS best_channel_sessions"), F.expr("sum(w) AS cohort_sessions")).selectExpr(
        "cohort_week", "best_channel", "CAST(best_channel_sessions AS BIGINT) AS best_channel_sessions",
        "best_channel_sessions * 100.0D / cohort_sessions AS best_channel_share_pct").orderBy("cohort_week")

def pack(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Run the saved statement ``name`` over the feeds in ``data_dir``."""
    r = PACKS[name]
    return run_rollup(SOURCES[r.source](spark, data_dir), r)


def _statement(name: str) -> Callable[[SparkSession, str], DataFrame]:
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return pack(spark, data_dir, name)
    run.__name__ = name
    run.__doc__ = f"Saved statement {name!r} over the feeds in ``data_dir``."
    return run


goal_completions_by_date = _statement("goal_completions_by_date")
goal_completions_by_source_medium = _statement("goal_completions_by_source_medium")
goal_completions_by_channel = _statement("goal_completions_by_channel")
goal_completion_rate_by_landing_page = _statement("goal_completion_rate_by_landing_page")
top_goal_pages = _statement("top_goal_pages")
revenue_by_date = _statement("revenue_by_date")
order_value_by_channel = _statement("order_value_by_channel")
revenue_per_session_by_channel = _statement("revenue_per_session_by_channel")
top_revenue_landing_pages = _statement("top_revenue_landing_pages")
conversion_rate_by_channel = _statement("conversion_rate_by_channel")
conversion_rate_by_device = _statement("conversion_rate_by_device")
bounce_rate_by_device = _statement("bounce_rate_by_device")
session_duration_by_device = _statement("session_duration_by_device")
revenue_share_by_device = _statement("revenue_share_by_device")
top_landing_pages_by_sessions = _statement("top_landing_pages_by_sessions")
top_landing_pages_by_time = _statement("top_landing_pages_by_time")
top_landing_pages_by_conversion = _statement("top_landing_pages_by_conversion")
top_pages_by_scroll_depth = _statement("top_pages_by_scroll_depth")
worst_bounce_landing_pages = _statement("worst_bounce_landing_pages")
landing_page_exit_rates = _statement("landing_page_exit_rates")
high_quality_sessions_daily = _statement("high_quality_sessions_daily")
low_quality_sessions_daily = _statement("low_quality_sessions_daily")
session_quality_weekly = _statement("session_quality_weekly")
session_quality_by_weekday = _statement("session_quality_by_weekday")
daily_activity = _statement("daily_activity")
weekly_activity = _statement("weekly_activity")
monthly_activity = _statement("monthly_activity")
weekly_retention = _statement("weekly_retention")
re_engagement_by_channel = _statement("re_engagement_by_channel")
monthly_traffic_comparison = _statement("monthly_traffic_comparison")
top_channels_all_time = _statement("top_channels_all_time")
last_30_days_sessions = _statement("last_30_days_sessions")
new_vs_returning_totals = _statement("new_vs_returning_totals")
weekly_sessions_summary = _statement("weekly_sessions_summary")
weekly_session_growth = _statement("weekly_session_growth")
overall_error_rate = _statement("overall_error_rate")
device_channel_conversions = _statement("device_channel_conversions")
funnel_by_device = _statement("funnel_by_device")
crawl_load_trend = _statement("crawl_load_trend")
organic_top_pages = _statement("organic_top_pages")
requests_by_hour_share = _statement("requests_by_hour_share")
top_requested_pages = _statement("top_requested_pages")
engagement_by_channel = _statement("engagement_by_channel")
scroll_depth_by_device = _statement("scroll_depth_by_device")
weekly_new_user_cohorts = _statement("weekly_new_user_cohorts")
session_duration_bands = _statement("session_duration_bands")
landing_topic_segments = _statement("landing_topic_segments")
channel_activity_span = _statement("channel_activity_span")
channel_week_conversions = _statement("channel_week_conversions")
open_alerts_by_type = _statement("open_alerts_by_type")
page_type_breakdown = _statement("page_type_breakdown")
latest_alerts = _statement("latest_alerts")
cvr_daily_trend = _statement("cvr_daily_trend")
revenue_daily_trend = _statement("revenue_daily_trend")
bounce_daily_trend = _statement("bounce_daily_trend")
conversions_by_weekday = _statement("conversions_by_weekday")


# DuckDB statements of some saved statements, over the same cleaned sessions.
_S = f"WITH {SESSIONS_SQL}"

GOAL_COMPLETIONS_BY_CHANNEL_SQL = f"""{_S}
SELECT channel_grouping AS channel, sum(sessions)::BIGINT AS total_sessions, sum(conversions)::BIGINT AS goal_completions,
       100.0 * sum(conversions) / sum(sessions) AS completion_rate_pct, sum(revenue) AS revenue,
       sum(revenue) / nullif(sum(conversions), 0) AS revenue_per_goal
FROM sessions GROUP BY 1"""

REVENUE_BY_DATE_SQL = f"""{_S}
SELECT session_date, sum(revenue) AS total_revenue, sum(conversions)::BIGINT AS conversions,
       sum(revenue) / nullif(sum(conversions), 0) AS avg_order_value
FROM sessions GROUP BY 1"""

CONVERSION_RATE_BY_CHANNEL_SQL = f"""{_S}
SELECT channel_grouping AS channel, sum(sessions)::BIGINT AS total_sessions, sum(conversions)::BIGINT AS total_conversions,
       100.0 * sum(conversions) / sum(sessions) AS cvr_pct, sum(revenue) AS total_revenue
FROM sessions GROUP BY 1"""

BOUNCE_RATE_BY_DEVICE_SQL = f"""{_S}
SELECT device_category, sum(sessions)::BIGINT AS total_sessions,
       sum(CASE WHEN bounce THEN sessions ELSE 0 END)::BIGINT AS bounces,
       100.0 * sum(CASE WHEN bounce THEN sessions ELSE 0 END) / sum(sessions) AS bounce_rate_pct,
       avg(session_duration_s) AS avg_duration_s
FROM sessions WHERE device_category IS NOT NULL GROUP BY 1"""

SESSION_QUALITY_WEEKLY_SQL = f"""{_S}
SELECT date_trunc('week', session_date)::DATE AS week_start, count(*) AS total_sessions,
       count(*) FILTER (WHERE session_duration_s > 180 AND NOT bounce) AS high_quality,
       count(*) FILTER (WHERE session_duration_s < 30 OR bounce) AS low_quality,
       100.0 * count(*) FILTER (WHERE session_duration_s > 180 AND NOT bounce) / count(*) AS high_quality_pct,
       100.0 * count(*) FILTER (WHERE session_duration_s < 30 OR bounce) / count(*) AS low_quality_pct
FROM sessions GROUP BY 1"""

WEEKLY_ACTIVITY_SQL = f"""{_S}
SELECT date_trunc('week', session_date)::DATE AS week_start, sum(sessions)::BIGINT AS weekly_sessions,
       sum(new_users)::BIGINT AS weekly_new_users, count(DISTINCT session_date) AS active_days_in_week
FROM sessions GROUP BY 1"""

MONTHLY_TRAFFIC_COMPARISON_SQL = f"""{_S},
m AS (SELECT date_trunc('month', session_date)::DATE AS month_start, sum(sessions)::BIGINT AS total_sessions,
             sum(pageviews)::BIGINT AS total_pageviews,
             100.0 * sum(CASE WHEN bounce THEN sessions ELSE 0 END) / sum(sessions) AS bounce_rate_pct,
             avg(session_duration_s) AS avg_session_duration FROM sessions GROUP BY 1)
SELECT *, lag(total_sessions) OVER (ORDER BY month_start) AS prev_month_sessions,
       100.0 * (total_sessions - lag(total_sessions) OVER (ORDER BY month_start))
             / lag(total_sessions) OVER (ORDER BY month_start) AS sessions_change_pct
FROM m"""

NEW_VS_RETURNING_TOTALS_SQL = f"""{_S}
SELECT sum(sessions)::BIGINT AS total_sessions, sum(new_users)::BIGINT AS new_user_sessions,
       (sum(sessions) - sum(new_users))::BIGINT AS returning_user_sessions,
       100.0 * sum(new_users) / sum(sessions) AS new_pct, 100.0 * (sum(sessions) - sum(new_users)) / sum(sessions) AS returning_pct
FROM sessions"""

TOP_GOAL_PAGES_SQL = f"""{_S}
SELECT {sql_url_path('landing_page')} AS landing_path, sum(conversions)::BIGINT AS goal_completions,
       sum(sessions)::BIGINT AS total_sessions, 100.0 * sum(conversions) / sum(sessions) AS completion_rate_pct,
       sum(revenue) AS revenue
FROM sessions WHERE landing_page IS NOT NULL GROUP BY 1 ORDER BY goal_completions DESC, landing_path LIMIT 10"""

CVR_DAILY_TREND_SQL = f"""{_S},
d AS (SELECT session_date, sum(sessions)::BIGINT AS total_sessions, sum(conversions)::BIGINT AS conversions,
             100.0 * sum(conversions) / sum(sessions) AS cvr_pct FROM sessions GROUP BY 1)
SELECT *, avg(cvr_pct) OVER (ORDER BY session_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS cvr_7day_avg,
       cvr_pct >= 3.5 AS above_target
FROM d"""
link_summary = _statement("link_summary")


def platform_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of platform totals across the cleaned feeds: sessions, users,
    pageviews, conversions and revenue, events, requests, crawled pages and
    the covered date span (one aggregate per feed, joined as one-row frames)."""
    s = sessions(spark, data_dir).agg(*[F.expr(x) for x in (
        "CAST(sum(sessions) AS BIGINT) AS sessions", "count(DISTINCT user_pseudo_id) AS users",
        "CAST(sum(pageviews) AS BIGINT) AS pageviews", "CAST(sum(conversions) AS BIGINT) AS conversions",
        "sum(revenue) AS revenue", "min(session_date) AS first_date", "max(session_date) AS last_date")])
    e = events(spark, data_dir).agg(F.expr("count(1) AS events"))
    r = requests(spark, data_dir).agg(F.expr("count(1) AS requests"))
    c = crawls(spark, data_dir).agg(F.expr("count(1) AS crawled_pages"))
    return s.crossJoin(e).crossJoin(r).crossJoin(c).selectExpr(
        "*", "datediff(last_date, first_date) + 1 AS days_covered")


LINK_SUMMARY_SQL = f"""
WITH {latest_crawls_sql()}
SELECT count(*) AS pages, avg(internal_links) AS avg_internal_links, avg(external_links) AS avg_external_links,
       count(*) FILTER (WHERE coalesce(internal_links, 0) = 0) AS orphan_pages,
       count(*) FILTER (WHERE external_links > 10) AS heavy_external_pages
FROM crawls"""

PLATFORM_SUMMARY_SQL = f"""
WITH {SESSIONS_SQL}, {EVENTS_SQL}, {REQUESTS_SQL}, {latest_crawls_sql()},
s AS (SELECT sum(sessions)::BIGINT AS sessions, count(DISTINCT user_pseudo_id) AS users,
             sum(pageviews)::BIGINT AS pageviews, sum(conversions)::BIGINT AS conversions, sum(revenue) AS revenue,
             min(session_date) AS first_date, max(session_date) AS last_date FROM sessions)
SELECT s.*, (SELECT count(*) FROM events) AS events, (SELECT count(*) FROM requests) AS requests,
       (SELECT count(*) FROM crawls) AS crawled_pages, (last_date - first_date) + 1 AS days_covered
FROM s"""


#: Words in a URL that tell what a page is for; the first that occurs decides.
PAGE_WORDS = {"blog": "blog", "product": "product", "category": "category", "contact": "contact", "about": "about", "privacy": "legal", "terms": "legal"}
_PAGE_PURPOSE = "CASE " + " ".join(f"WHEN contains(lower(url), '{word}') THEN '{kind}'" for word, kind in PAGE_WORDS.items()) + " ELSE 'other' END"

PACKS.update({
    "weekly_new_users_by_channel": Rollup(
        "sessions", [f"{WEEK} AS cohort_week", "channel_grouping AS channel"],
        _sessions_measures("CAST(sum(new_users) AS BIGINT) AS new_users"),
        derived=["*", "new_users * 100.0D / total_sessions AS new_user_pct"],
        order=["cohort_week DESC", "total_sessions DESC", "channel"]),
    "weeks_by_session_duration": Rollup(
        "sessions", [f"{WEEK} AS cohort_week"],
        _sessions_measures("CAST(sum(new_users) AS BIGINT) AS new_users", "avg(session_duration_s) AS avg_duration_s",
                           f"{BOUNCE_PCT} AS bounce_rate_pct", "sum(conversions) * 100.0D / sum(sessions) AS cvr_pct"),
        derived=["*", "CASE WHEN rank() OVER (ORDER BY avg_duration_s DESC) <= 3 THEN 'top_3' "
                      "WHEN rank() OVER (ORDER BY avg_duration_s) <= 3 THEN 'bottom_3' ELSE 'middle' END AS cohort_rank"],
        order=["avg_duration_s DESC", "cohort_week"]),
    "crawled_topics": Rollup(
        "crawl_rows", [f"coalesce(nullif(split_part({url_path_sql('url')}, '/', 2), ''), 'home') AS topic"],
        ["count(DISTINCT url) AS pages", "avg(word_count) AS avg_word_count", "avg(load_time_ms) AS avg_load_ms",
         "count_if(coalesce(trim(meta_description), '') <> '') AS crawls_with_meta"],
        where="http_status = 200", order=["pages DESC", "topic"]),
    "load_time_by_page_purpose": Rollup(
        "crawl_rows", [f"{_PAGE_PURPOSE} AS purpose"],
        ["count(1) AS crawls", "avg(load_time_ms) AS avg_load_ms", "avg(page_size_kb) AS avg_size_kb", "avg(images_count) AS avg_images"],
        where="http_status = 200 AND load_time_ms IS NOT NULL", order=["avg_load_ms DESC", "purpose"]),
})

weekly_new_users_by_channel = _statement("weekly_new_users_by_channel")
weeks_by_session_duration = _statement("weeks_by_session_duration")
crawled_topics = _statement("crawled_topics")
load_time_by_page_purpose = _statement("load_time_by_page_purpose")


def device_load_times_of(s: DataFrame, crawl_rows: DataFrame) -> DataFrame:
    """Load time that each device's visitors met: that of their landing pages, weighted by sessions.

    Crawls don't know devices; a page's load time is the mean of its crawls
    without an error. Sessions that landed on a page never crawled count as
    sessions only.
    """
    pages = crawl_rows.where("http_status = 200").groupBy(F.expr(f"{url_path_sql('url')} AS path")).agg(F.avg("load_time_ms").alias("load_ms"))
    landed = s.where("device_category IS NOT NULL").groupBy("device_category", F.expr(f"{LANDING} AS path")).agg(
        F.sum("sessions").alias("n"), F.sum("session_duration_s").alias("seconds"), F.count("*").alias("rows"))
    return landed.join(pages, "path", "left").groupBy("device_category").agg(*[F.expr(x) for x in (
        "CAST(sum(n) AS BIGINT) AS total_sessions", "sum(seconds) / sum(rows) AS avg_duration_s",
        "try_divide(sum(n * load_ms), sum(CASE WHEN load_ms IS NOT NULL THEN n END)) AS avg_load_ms")]).orderBy("device_category")


def device_load_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean load time of the landing pages that each kind of device opens."""
    return device_load_times_of(sessions(spark, data_dir), read_table(spark, data_dir, "page_crawls"))


WEEKLY_NEW_USERS_BY_CHANNEL_SQL = f"""{_S}
SELECT date_trunc('week', session_date)::DATE AS cohort_week, channel_grouping AS channel, sum(sessions)::BIGINT AS total_sessions,
       sum(new_users)::BIGINT AS new_users, 100.0 * sum(new_users) / sum(sessions) AS new_user_pct
FROM sessions GROUP BY 1, 2"""

WEEKS_BY_SESSION_DURATION_SQL = f"""{_S},
w AS (SELECT date_trunc('week', session_date)::DATE AS cohort_week, sum(sessions)::BIGINT AS total_sessions, sum(new_users)::BIGINT AS new_users,
             avg(session_duration_s) AS avg_duration_s, 100.0 * sum(CASE WHEN bounce THEN sessions ELSE 0 END) / sum(sessions) AS bounce_rate_pct,
             100.0 * sum(conversions) / sum(sessions) AS cvr_pct FROM sessions GROUP BY 1)
SELECT *, CASE WHEN (SELECT count(*) FROM w o WHERE o.avg_duration_s > w.avg_duration_s) < 3 THEN 'top_3'
               WHEN (SELECT count(*) FROM w o WHERE o.avg_duration_s < w.avg_duration_s) < 3 THEN 'bottom_3' ELSE 'middle' END AS cohort_rank
FROM w"""

CRAWLED_TOPICS_SQL = f"""
SELECT coalesce(nullif(split_part({sql_url_path('url')}, '/', 2), ''), 'home') AS topic, count(DISTINCT url) AS pages,
       avg(word_count) AS avg_word_count, avg(load_time_ms) AS avg_load_ms, count(nullif(trim(meta_description), '')) AS crawls_with_meta
FROM page_crawls WHERE http_status = 200 GROUP BY 1"""

LOAD_TIME_BY_PAGE_PURPOSE_SQL = """
SELECT CASE WHEN url ILIKE '%blog%' THEN 'blog' WHEN url ILIKE '%product%' THEN 'product' WHEN url ILIKE '%category%' THEN 'category'
            WHEN url ILIKE '%contact%' THEN 'contact' WHEN url ILIKE '%about%' THEN 'about'
            WHEN regexp_matches(url, 'privacy|terms', 'i') THEN 'legal' ELSE 'other' END AS purpose,
       count(*) AS crawls, avg(load_time_ms) AS avg_load_ms, avg(page_size_kb) AS avg_size_kb, avg(images_count) AS avg_images
FROM page_crawls WHERE http_status = 200 AND load_time_ms IS NOT NULL GROUP BY 1"""

DEVICE_LOAD_TIMES_SQL = f"""{_S},
p AS (SELECT {sql_url_path('url')} AS path, avg(load_time_ms) AS load_ms FROM page_crawls WHERE http_status = 200 GROUP BY 1)
SELECT device_category, sum(sessions)::BIGINT AS total_sessions, avg(session_duration_s) AS avg_duration_s,
       sum(sessions * load_ms) / sum(sessions) FILTER (WHERE load_ms IS NOT NULL) AS avg_load_ms
FROM sessions LEFT JOIN p ON p.path = {sql_url_path('landing_page')} WHERE device_category IS NOT NULL GROUP BY 1"""
