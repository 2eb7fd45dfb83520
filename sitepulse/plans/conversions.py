"""How visits turn into conversions, by landing page, device, channel and source, and which pages fail."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from sitepulse.functions.calendar import utc_date
from sitepulse.functions.metrics import count_when, pct
from sitepulse.functions.urls import url_path
from sitepulse.plans import feeds
from sitepulse.plans.traffic import channel_conversions

C = F.col

ENGAGED = "session_duration_s >= 30 OR pageviews > 1"
MULTIPAGE = "pageviews >= 3"
CONVERTED = "conversions > 0"


def _share(condition: str) -> Column:
    return pct(count_when(F.expr(condition)), F.count("*"))


def time_to_convert_of(sessions: DataFrame) -> DataFrame:
    """Mean session time at each funnel stage, per device and per channel."""
    def mean(name: str, condition: str) -> Column:
        return F.avg(F.when(F.expr(condition), C(name)))

    values = F.explode(F.array(*[F.struct(F.lit(k).alias("dimension"), C(v).alias("value")) for k, v in (("device", "device_category"), ("channel", "channel_grouping"))]))
    return sessions.select(values.alias("by"), "session_duration_s", "pageviews", "conversions").groupBy("by.dimension", "by.value").agg(
        F.count("*").alias("sessions"), count_when(F.expr(CONVERTED)).alias("converting_sessions"), F.avg("session_duration_s").alias("avg_total_time_s"),
        mean("session_duration_s", ENGAGED).alias("avg_engaged_time_s"), mean("session_duration_s", MULTIPAGE).alias("avg_multipage_time_s"),
        mean("session_duration_s", CONVERTED).alias("avg_time_to_convert_s"), mean("pageviews", CONVERTED).alias("avg_pages_to_convert"))


def time_to_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time spent up to each funnel stage and up to conversion."""
    return time_to_convert_of(feeds.sessions(spark, data_dir))


def funnel_by_landing_page_of(sessions: DataFrame, least: int = 5) -> DataFrame:
    """How far sessions get per landing page with at least ``least`` of them."""
    return sessions.where("landing_page IS NOT NULL").groupBy(url_path(C("landing_page")).alias("landing_path")).agg(
        F.count("*").alias("landing_sessions"), _share(ENGAGED).alias("engagement_rate_pct"), _share(MULTIPAGE).alias("multipage_rate_pct"),
        _share(CONVERTED).alias("conversion_rate_pct")).where(C("landing_sessions") >= least)


def funnel_by_landing_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion funnel per landing page."""
    return funnel_by_landing_page_of(feeds.sessions(spark, data_dir))


def time_by_page_depth_of(sessions: DataFrame) -> DataFrame:
    """Time, pageviews and bounces by the number of path segments of the landing page; none known counts as deep."""
    depth = F.size(F.filter(F.split(url_path(C("landing_page")), "/"), lambda x: x != ""))
    kinds = enumerate(("homepage", "top_level", "second_level"))
    kind = reduce(lambda found, k: F.when(C("landing_page").isNotNull() & (depth == k[0]), k[1]).otherwise(found), kinds, F.lit("deep"))
    return sessions.groupBy(kind.alias("page_type")).agg(
        F.count("*").alias("sessions"), F.avg("session_duration_s").alias("avg_time_on_page_s"), F.avg("pageviews").alias("avg_pageviews"),
        _share("bounce").alias("bounce_rate_pct"))


def time_by_page_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement by how deep in the site a visit starts."""
    return time_by_page_depth_of(feeds.sessions(spark, data_dir))


def top_converting_pages_of(events: DataFrame) -> DataFrame:
    """The 20 pages with most form submits a session (5 sessions or more) and the 10 with most submits."""
    submits = count_when(C("event_type") == "form_submit")
    pages = events.groupBy("path").agg(F.countDistinct("session_id").alias("sessions"), F.count("*").alias("total_events"), submits.alias("form_submits")).select(
        "*", pct(C("form_submits"), C("sessions")).alias("cvr_pct"), pct(C("form_submits"), C("total_events")).alias("form_submit_pct"))
    best = [(pages.where("sessions >= 5"), "rate", "cvr_pct", 20), (pages, "count", "form_submits", 10)]
    ranked = [rows.orderBy(C(by).desc(), "path").limit(n).select(  # the window sees n rows
        F.lit(name).alias("ranking"), F.row_number().over(W.partitionBy(F.lit(name)).orderBy(C(by).desc(), "path")).alias("position"), *pages.columns)
        for rows, name, by, n in best]
    return ranked[0].union(ranked[1])


def top_converting_pages(spark: SparkSession, data_dir: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Pages that turn visits into form submissions, on UTC dates from ``start`` to ``end``."""
    day = utc_date(C("event_timestamp"))
    within = (day >= F.lit(start) if start else F.lit(True)) & (day <= F.lit(end) if end else F.lit(True))
    return top_converting_pages_of(feeds.events(spark, data_dir).where(within))


def top_error_rate_pages_of(requests: DataFrame, least: int = 50) -> DataFrame:
    """The 10 pages that fail most often among those with at least ``least`` requests."""
    failed = [count_when(C("status_code").between(low, low + 99)) for low in (400, 500)]
    pages = requests.groupBy("path").agg(F.count("*").alias("total_requests"), failed[0].alias("errors_4xx"), failed[1].alias("errors_5xx")).where(C("total_requests") >= least)
    total = C("errors_4xx") + C("errors_5xx")
    return pages.select("*", total.alias("total_errors"), pct(total, C("total_requests")).alias("error_rate_pct")).orderBy(C("error_rate_pct").desc(), "path").limit(10)


def top_error_rate_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busy pages with the highest error rate."""
    return top_error_rate_pages_of(feeds.requests(spark, data_dir))


def modelled_goals_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modelled goals and revenue per source, medium and channel: the daily whole numbers added up."""
    goals = channel_conversions(spark, data_dir).groupBy("source", "medium", "channel").agg(
        F.sum("sessions").alias("total_sessions"), F.sum("goal_completions").alias("goal_completions"), F.sum("revenue").alias("total_revenue"))
    return goals.select("source", "medium", "channel", "total_sessions", "goal_completions", pct(C("goal_completions"), C("total_sessions")).alias("cvr_pct"), "total_revenue")


def monthly_churn_of(sessions: DataFrame) -> DataFrame:
    """Per month, sessions 30 or more days before the newest date, and users who haven't been seen since that month."""
    whole = F.broadcast(sessions.agg(F.date_sub(F.max("session_date"), 29).alias("active_from"), F.sum("sessions").alias("all_sessions")))  # one row
    rows = sessions.crossJoin(whole).withColumn("month_start", F.trunc("session_date", "month"))
    idle = C("session_date") < C("active_from")
    months = rows.groupBy("month_start").agg(
        F.sum(F.when(idle, C("sessions"))).alias("potentially_churned_sessions"), F.first("all_sessions").alias("all_sessions"),
        F.countDistinct("user_pseudo_id").alias("active_users")).where("potentially_churned_sessions IS NOT NULL")
    last = sessions.where("user_pseudo_id IS NOT NULL").groupBy("user_pseudo_id").agg(F.max("session_date").alias("session_date"))
    gone = last.crossJoin(whole).where(idle).groupBy(F.trunc("session_date", "month").alias("month_start")).agg(F.count("*").alias("churned_users"))
    churned = F.coalesce("churned_users", F.lit(0))
    return months.join(gone, "month_start", "left").select(
        "month_start", "potentially_churned_sessions", pct(C("potentially_churned_sessions"), C("all_sessions")).alias("churn_proxy_pct"),
        "active_users", churned.cast("long").alias("churned_users"), pct(churned, C("active_users")).alias("churned_user_pct"))


def monthly_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and users that have not come back for 30 days, per month."""
    return monthly_churn_of(feeds.sessions(spark, data_dir))
