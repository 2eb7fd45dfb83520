"""Visits from first page to last, how users come to a conversion over several of them, and how landing pages hold them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitepulse.functions.metrics import count_when, pct
from sitepulse.functions.urls import url_path
from sitepulse.plans import feeds
from sitepulse.session import warehouse_root
from sitepulse.sources import sinks

C = F.col


def in_journeys(sessions: DataFrame, *more: str) -> DataFrame:
    """Identified users' sessions that lie on the way to a conversion, each with its ``journey``.

    A journey is a user's sessions since the last conversion, up to and with the
    next. Which journey a session belongs to is the number of conversions before
    it: those of earlier days, carried over in one row per user and day, and those
    earlier on its own day. So a client with a large share of all sessions is
    spread over its days. ``more`` columns are kept and order sessions that are
    otherwise alike; ``place`` counts a user's sessions of one day.
    """
    rows = sessions.where("user_pseudo_id IS NOT NULL").select("user_pseudo_id", "session_date", "ingested_at", "session_id", "channel_grouping", "conversions", "revenue", *more,
                                                               (C("conversions") > 0).alias("converts"))
    by_user = Window.partitionBy("user_pseudo_id")
    earlier = by_user.orderBy("session_date").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("user_pseudo_id", "session_date").agg(count_when(C("converts")).alias("own")).select(
        "user_pseudo_id", "session_date", F.coalesce(F.sum("own").over(earlier), F.lit(0)).alias("carried"), F.sum("own").over(by_user).alias("journeys"))
    in_day = Window.partitionBy("user_pseudo_id", "session_date").orderBy("ingested_at", "session_id", "channel_grouping", "conversions", "revenue", *more)
    placed = rows.join(days, ["user_pseudo_id", "session_date"]).withColumns({
        "place": F.row_number().over(in_day), "before": F.lag("channel_grouping").over(in_day), "after_conversion": F.lag("converts").over(in_day),
        "journey": C("carried") + F.coalesce(F.sum(C("converts").cast("long")).over(in_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))})
    return placed.where("journey < journeys")


def conversion_paths_of(sessions: DataFrame) -> DataFrame:
    """The channel sequences that end in a conversion, with their number, users and yield.

    Only changes of channel are gathered per journey.
    """
    changes = F.when(C("before").isNull() | C("after_conversion") | (C("before") != C("channel_grouping")), F.struct("session_date", "place", C("channel_grouping").alias("channel")))
    journeys = in_journeys(sessions).groupBy("user_pseudo_id", "journey").agg(
        F.array_sort(F.collect_list(changes)).alias("steps"), F.count("*").alias("visits"), F.datediff(F.max("session_date"), F.min("session_date")).alias("days"),
        F.sum(F.when(C("converts"), C("conversions"))).alias("conversions"), F.sum(F.when(C("converts"), C("revenue"))).alias("revenue"))
    path = F.expr("array_join(transform(filter(steps, (x, i) -> i = 0 OR steps[i - 1].channel <> x.channel), x -> x.channel), ' > ')")
    return journeys.withColumn("path", path).groupBy("path").agg(
        F.count("*").alias("journeys"), F.countDistinct("user_pseudo_id").alias("users"), F.sum("conversions").alias("conversions"), F.sum("revenue").alias("revenue"),
        F.avg("visits").alias("avg_sessions"), F.avg("days").alias("avg_days"))


def conversion_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel sequences that lead users to a conversion."""
    return conversion_paths_of(feeds.sessions(spark, data_dir))


CONVERSION_PATHS_SQL = f"""
WITH {feeds.SESSIONS_SQL},
o AS (SELECT *, row_number() OVER w AS place,
             coalesce(sum((conversions > 0)::INT) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS journey
      FROM sessions WHERE user_pseudo_id IS NOT NULL
      WINDOW w AS (PARTITION BY user_pseudo_id ORDER BY session_date, ingested_at NULLS FIRST, session_id NULLS FIRST,
                   channel_grouping, conversions, revenue)),
c AS (SELECT *, lag(channel_grouping) OVER (PARTITION BY user_pseudo_id, journey ORDER BY place) AS before FROM o),
j AS (SELECT user_pseudo_id, string_agg(channel_grouping, ' > ' ORDER BY place)
               FILTER (WHERE before IS NULL OR before <> channel_grouping) AS path, count(*) AS visits,
             max(session_date) - min(session_date) AS days, sum(conversions) AS conversions,
             sum(CASE WHEN conversions > 0 THEN revenue END) AS revenue
      FROM c GROUP BY user_pseudo_id, journey HAVING sum(conversions) > 0)
SELECT path, count(*) AS journeys, count(DISTINCT user_pseudo_id) AS users, sum(conversions)::BIGINT AS conversions,
       sum(revenue) AS revenue, avg(visits) AS avg_sessions, avg(days) AS avg_days
FROM j GROUP BY path
"""


def landing_page_engagement_of(sessions: DataFrame, least: int = 10) -> DataFrame:
    """Engagement score (0-100) and returning visits of landing pages with at least ``least`` sessions.

    Time on site counts 40 points (full from 5 minutes on), pages 30 (full from
    5 on) and visits that don't bounce 30.
    """
    pages = sessions.where("landing_page IS NOT NULL").groupBy(url_path(C("landing_page")).alias("landing_path")).agg(
        F.sum("sessions").alias("total_sessions"), F.count("*").alias("session_rows"), F.avg("session_duration_s").alias("avg_duration_s"), F.avg("pageviews").alias("avg_pageviews"),
        pct(count_when(C("bounce")), F.count("*")).alias("bounce_rate_pct"), F.sum("new_users").alias("new"))
    score = 40 * F.least(C("avg_duration_s") / 300, F.lit(1.0)) + 30 * F.least((C("avg_pageviews") - 1) / 4, F.lit(1.0)) + 30 * (1 - C("bounce_rate_pct") / 100)
    return pages.where(C("total_sessions") >= least).select(
        "landing_path", "total_sessions", "session_rows", "avg_duration_s", "avg_pageviews", "bounce_rate_pct",
        pct(C("total_sessions") - C("new"), C("total_sessions")).alias("returning_pct"), F.when(C("session_rows") >= 10, score).alias("engagement_score"))


def landing_page_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most and least engaging landing pages."""
    return landing_page_engagement_of(feeds.sessions(spark, data_dir))


LANDING_PAGE_ENGAGEMENT_SQL = f"""
WITH {feeds.SESSIONS_SQL},
p AS (SELECT {feeds.sql_url_path('landing_page')} AS landing_path, sum(sessions)::BIGINT AS total_sessions, count(*) AS session_rows,
             avg(session_duration_s) AS avg_duration_s, avg(pageviews) AS avg_pageviews,
             100.0 * count(*) FILTER (WHERE bounce) / count(*) AS bounce_rate_pct,
             100.0 * (sum(sessions) - sum(new_users)) / sum(sessions) AS returning_pct
      FROM sessions WHERE landing_page IS NOT NULL GROUP BY 1 HAVING sum(sessions) >= 10)
SELECT *, CASE WHEN session_rows >= 10 THEN 40 * least(avg_duration_s / 300, 1) + 30 * least((avg_pageviews - 1) / 4, 1)
                    + 30 * (1 - bounce_rate_pct / 100) END AS engagement_score
FROM p
"""


def campaign_performance_of(sessions: DataFrame) -> DataFrame:
    """Visits, conversions and revenue of each campaign, and the later conversions it prepared.

    A campaign assists a journey that it takes part in before another campaign's
    visit converts. Each journey counts once for a campaign, so the visits of a
    journey are reduced to its campaigns before they meet the converting visit.
    A missing campaign is a campaign of its own.
    """
    own = sessions.groupBy("campaign").agg(
        F.min("session_date").alias("first_date"), F.max("session_date").alias("last_date"),
        *[F.sum(x).cast("long").alias(x) for x in ("sessions", "new_users", "conversions")], F.sum("revenue").alias("revenue"))
    visits = in_journeys(sessions, "campaign")
    journey = ["user_pseudo_id", "journey"]
    helpers = visits.where(~C("converts")).select(*journey, "campaign").distinct()
    ends = visits.where("converts").select(*journey, C("campaign").alias("last_campaign"), "conversions", "revenue")
    assisted = helpers.join(ends, journey).where(~C("campaign").eqNullSafe(C("last_campaign"))).groupBy(C("campaign").alias("helper")).agg(
        F.sum("conversions").alias("assisted"), F.sum("revenue").alias("assisted_revenue"))
    return own.join(assisted, C("campaign").eqNullSafe(C("helper")), "left").select(
        *own.columns, pct(C("conversions"), C("sessions")).alias("cvr_pct"),
        F.coalesce("assisted", F.lit(0)).alias("assisted_conversions"), F.coalesce("assisted_revenue", F.lit(0.0)).alias("assisted_revenue"))


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each marketing campaign brings by itself and prepares for others."""
    return campaign_performance_of(feeds.sessions(spark, data_dir))


CAMPAIGN_PERFORMANCE_SQL = f"""
WITH {feeds.SESSIONS_SQL},
o AS (SELECT *, coalesce(sum((conversions > 0)::INT) OVER (
                  PARTITION BY user_pseudo_id ORDER BY session_date, ingested_at NULLS FIRST, session_id NULLS FIRST, channel_grouping,
                  conversions, revenue, campaign NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS journey
      FROM sessions WHERE user_pseudo_id IS NOT NULL),
h AS (SELECT DISTINCT a.user_pseudo_id, a.journey, a.campaign, b.conversions, b.revenue
      FROM o a JOIN o b ON a.user_pseudo_id = b.user_pseudo_id AND a.journey = b.journey
      WHERE a.conversions = 0 AND b.conversions > 0 AND a.campaign IS DISTINCT FROM b.campaign),
g AS (SELECT campaign, min(session_date) AS first_date, max(session_date) AS last_date, sum(sessions)::BIGINT AS sessions,
             sum(new_users)::BIGINT AS new_users, sum(conversions)::BIGINT AS conversions, sum(revenue) AS revenue
      FROM sessions GROUP BY campaign)
SELECT g.*, 100.0 * conversions / sessions AS cvr_pct,
       coalesce((SELECT sum(h.conversions) FROM h WHERE h.campaign IS NOT DISTINCT FROM g.campaign), 0)::BIGINT AS assisted_conversions,
       coalesce((SELECT sum(h.revenue) FROM h WHERE h.campaign IS NOT DISTINCT FROM g.campaign), 0) AS assisted_revenue
FROM g
"""


def session_journeys_of(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """One row per visit found in the events or the session export: its pages in order, what was done, and what it brought.

    Visits known to one of the two only have null, 0 or an empty list for the
    other's part. Only page views are gathered into lists; a visit's list is as
    long as its page views.
    """
    views = C("event_type") == "pageview"
    seen = events.where("session_id IS NOT NULL").groupBy("session_id").agg(
        F.min("event_timestamp").alias("started_at"), F.max("event_timestamp").alias("ended_at"), F.count("*").alias("n"),
        F.array_sort(F.collect_list(F.when(views, F.struct("event_timestamp", "event_id", "path")))).alias("views"),
        F.round(F.max("scroll_depth") * 100).cast("int").alias("max_scroll_pct"), count_when(C("event_type") == "form_submit").alias("submits"))
    exported = sessions.where("session_id IS NOT NULL").groupBy("session_id").agg(
        F.min("session_date").alias("session_date"), F.min("channel_grouping").alias("channel"), F.sum("conversions").alias("conversions"), F.sum("revenue").alias("revenue"))
    pages = F.coalesce(C("views.path"), F.array().cast("array<string>"))
    return seen.join(exported, "session_id", "full").withColumn("pages", pages).select(
        "session_id", "session_date", "channel", "started_at", "ended_at", F.coalesce("n", F.lit(0)).alias("events"), "pages",
        F.try_element_at("pages", F.lit(1)).alias("entry_page"), F.try_element_at("pages", F.lit(-1)).alias("exit_page"), "max_scroll_pct",
        F.coalesce("submits", F.lit(0)).alias("form_submits"), "conversions", "revenue")


def build_session_journeys(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Replace the table of whole visits, ``session_journeys`` under ``root``, in one step and read it back."""
    rows = session_journeys_of(feeds.events(spark, data_dir), feeds.sessions(spark, data_dir))
    return spark.read.schema(rows.schema).parquet(sinks.replace_table(rows, root or warehouse_root(spark), "session_journeys"))


SESSION_JOURNEYS_SQL = f"""
WITH {feeds.SESSIONS_SQL}, {feeds.EVENTS_SQL},
e AS (SELECT session_id, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at, count(*) AS n,
             list(path ORDER BY event_timestamp, event_id) FILTER (WHERE event_type = 'pageview') AS views,
             max(round(scroll_depth * 100)::INT) AS max_scroll_pct, count(*) FILTER (WHERE event_type = 'form_submit') AS submits
      FROM events WHERE session_id IS NOT NULL GROUP BY session_id),
s AS (SELECT session_id, min(session_date) AS session_date, min(channel_grouping) AS channel, sum(conversions)::BIGINT AS conversions,
             sum(revenue) AS revenue FROM sessions WHERE session_id IS NOT NULL GROUP BY session_id)
SELECT session_id, session_date, channel, started_at, ended_at, coalesce(n, 0) AS events, coalesce(views, []) AS pages,
       views[1] AS entry_page, views[-1] AS exit_page, max_scroll_pct, coalesce(submits, 0) AS form_submits, conversions, revenue
FROM e FULL JOIN s USING (session_id)
"""
