"""One period or feed held against another: months, weeks, and the two ways visits are counted."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.functions.calendar import utc_date
from sitepulse.functions.metrics import count_when, pct
from sitepulse.functions.urls import url_path
from sitepulse.plans import feeds
from sitepulse.plans.traffic import CHANNEL_CONVERSIONS_SQL, channel_conversions

C = F.col


def _latest_day(sessions: DataFrame) -> dt.date:
    return sessions.agg(F.max("session_date")).first()[0] or dt.date(1970, 1, 1)


def month_to_date_conversions_of(days: DataFrame, as_of: dt.date) -> DataFrame:
    """Modelled goals of the month of ``as_of`` so far against the whole month before, from daily rows per channel."""
    start = as_of.replace(day=1)
    before = (start - dt.timedelta(days=1)).replace(day=1)
    current = C("session_date") >= F.lit(start)
    channels = days.where(C("session_date").between(F.lit(before), F.lit(as_of))).groupBy("channel").agg(
        *[F.sum(F.when(when, C(c))).alias(f"{name}_{c}") for name, when in (("this", current), ("last", ~current)) for c in ("goal_completions", "sessions", "revenue")])
    rate = pct(C("this_goal_completions"), C("this_sessions"))
    best = F.min(F.when(rate.isNotNull(), F.struct((-rate).alias("rate"), "channel")))  # the highest rate, then the first name
    total = lambda name, c, zero: F.coalesce(F.sum(f"{name}_{c}"), F.lit(zero))
    return channels.agg(*[total(name, c, 0.0 if c == "revenue" else 0).alias(f"{name}_{label}") for name in ("this", "last") for c, label in (("goal_completions", "goals"), ("sessions", "sessions"), ("revenue", "revenue"))],
                      best.alias("best")).select("*", C("best.channel").alias("best_channel"), (-C("best.rate")).alias("best_channel_cvr_pct")).drop("best")


def month_to_date_conversions(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """The current month so far against the whole previous month, with the best converting channel."""
    return month_to_date_conversions_of(channel_conversions(spark, data_dir), as_of or _latest_day(feeds.sessions(spark, data_dir)))


MONTH_TO_DATE_CONVERSIONS_SQL = f"""
WITH cc AS ({CHANNEL_CONVERSIONS_SQL}),
d AS (SELECT date_trunc('month', max(session_date))::DATE AS start FROM cc),
t AS (SELECT channel, 100.0 * sum(goal_completions) / sum(sessions) AS rate FROM cc, d WHERE session_date >= start GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1)
SELECT coalesce(sum(goal_completions) FILTER (WHERE session_date >= start), 0)::BIGINT AS this_goals,
       coalesce(sum(sessions) FILTER (WHERE session_date >= start), 0)::BIGINT AS this_sessions,
       coalesce(sum(revenue) FILTER (WHERE session_date >= start), 0) AS this_revenue,
       coalesce(sum(goal_completions) FILTER (WHERE session_date < start), 0)::BIGINT AS last_goals,
       coalesce(sum(sessions) FILTER (WHERE session_date < start), 0)::BIGINT AS last_sessions,
       coalesce(sum(revenue) FILTER (WHERE session_date < start), 0) AS last_revenue,
       (SELECT channel FROM t) AS best_channel, (SELECT rate FROM t) AS best_channel_cvr_pct
FROM cc, d WHERE session_date >= start - INTERVAL 1 MONTH
"""


def traffic_change_drivers_of(sessions: DataFrame, end: dt.date) -> DataFrame:
    """The change between the week up to ``end`` and the week before, split by six dimensions."""
    start, middle = end - dt.timedelta(days=13), end - dt.timedelta(days=6)
    dimensions = {"channel": C("channel_grouping"), "source": C("source"), "medium": C("medium"), "device": C("device_category"), "country": C("country"), "landing_path": url_path(C("landing_page"))}
    rows = sessions.where(C("session_date").between(F.lit(start), F.lit(end))).select(
        F.explode(F.array(*[F.struct(F.lit(name).alias("dimension"), value.alias("value")) for name, value in dimensions.items()])).alias("by"),
        "sessions", (C("session_date") >= F.lit(middle)).alias("current"))
    weeks = rows.groupBy("by.dimension", "by.value").agg(*[F.coalesce(F.sum(F.when(when, C("sessions"))), F.lit(0)).alias(name) for name, when in
                                                           (("current_sessions", C("current")), ("previous_sessions", ~C("current")))])
    whole = weeks.where("dimension = 'channel'").agg(F.sum("previous_sessions").alias("whole"))
    change = C("current_sessions") - C("previous_sessions")
    return weeks.crossJoin(F.broadcast(whole)).select("dimension", "value", "current_sessions", "previous_sessions", change.alias("change"), pct(change, C("whole")).alias("contribution_pct"))


def traffic_change_drivers(spark: SparkSession, data_dir: str, end: dt.date | None = None) -> DataFrame:
    """What caused the latest week's drop or rise in sessions."""
    sessions = feeds.sessions(spark, data_dir)
    return traffic_change_drivers_of(sessions, end or _latest_day(sessions))


_DIMENSIONS_SQL = " UNION ALL ".join(f"SELECT '{name}' AS dimension, {value} AS value, sessions, age FROM s" for name, value in (
    ("channel", "channel_grouping"), ("source", "source"), ("medium", "medium"), ("device", "device_category"), ("country", "country"), ("landing_path", feeds.sql_url_path("landing_page"))))
TRAFFIC_CHANGE_DRIVERS_SQL = f"""
WITH {feeds.SESSIONS_SQL},
s AS (SELECT *, (SELECT max(session_date) FROM sessions) - session_date AS age FROM sessions),
d AS ({_DIMENSIONS_SQL}),
g AS (SELECT dimension, value, coalesce(sum(sessions) FILTER (WHERE age < 7), 0)::BIGINT AS current_sessions,
             coalesce(sum(sessions) FILTER (WHERE age >= 7), 0)::BIGINT AS previous_sessions FROM d WHERE age < 14 GROUP BY 1, 2)
SELECT *, current_sessions - previous_sessions AS change, 100.0 * (current_sessions - previous_sessions)
       / nullif((SELECT sum(sessions) FROM s WHERE age BETWEEN 7 AND 13), 0) AS contribution_pct
FROM g
"""


def reconcile_feeds_of(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Sessions per day that the session export, the browser events or both know, and their pageviews."""
    export = sessions.where("session_id IS NOT NULL").groupBy("session_id").agg(F.min("session_date").alias("day"), F.sum("pageviews").alias("pages"))
    seen = events.where("session_id IS NOT NULL").groupBy("session_id").agg(F.min(utc_date(C("event_timestamp"))).alias("event_day"), count_when(C("event_type") == "pageview").alias("event_pages"))
    both = C("day").isNotNull() & C("event_day").isNotNull()
    days = export.join(seen, "session_id", "full").groupBy(F.coalesce("day", "event_day").alias("report_date")).agg(
        count_when(both).alias("matched_sessions"), count_when(C("event_day").isNull()).alias("export_only_sessions"), count_when(C("day").isNull()).alias("event_only_sessions"),
        F.count("*").alias("all"), *[F.coalesce(F.sum(F.when(both, C(c))), F.lit(0)).alias(name) for c, name in (("pages", "export_pageviews"), ("event_pages", "event_pageviews"))])
    return days.select("report_date", "matched_sessions", "export_only_sessions", "event_only_sessions", pct(C("matched_sessions"), C("all")).alias("match_pct"),
                       "export_pageviews", "event_pageviews", pct(C("event_pageviews") - C("export_pageviews"), C("export_pageviews")).alias("pageview_gap_pct"))


def reconcile_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which tracking lost data."""
    return reconcile_feeds_of(feeds.sessions(spark, data_dir), feeds.events(spark, data_dir))


RECONCILE_FEEDS_SQL = f"""
WITH {feeds.SESSIONS_SQL}, {feeds.EVENTS_SQL},
x AS (SELECT session_id, min(session_date) AS day, sum(pageviews) AS pages FROM sessions WHERE session_id IS NOT NULL GROUP BY 1),
e AS (SELECT session_id, min((event_timestamp AT TIME ZONE 'UTC')::DATE) AS event_day, count(*) FILTER (WHERE event_type = 'pageview') AS event_pages
      FROM events WHERE session_id IS NOT NULL GROUP BY 1),
j AS (SELECT *, day IS NOT NULL AND event_day IS NOT NULL AS both_feeds FROM x FULL JOIN e USING (session_id)),
g AS (SELECT coalesce(day, event_day) AS report_date, count(*) FILTER (WHERE both_feeds) AS matched_sessions,
             count(*) FILTER (WHERE event_day IS NULL) AS export_only_sessions, count(*) FILTER (WHERE day IS NULL) AS event_only_sessions,
             100.0 * count(*) FILTER (WHERE both_feeds) / count(*) AS match_pct,
             coalesce(sum(pages) FILTER (WHERE both_feeds), 0)::BIGINT AS export_pageviews,
             coalesce(sum(event_pages) FILTER (WHERE both_feeds), 0)::BIGINT AS event_pageviews FROM j GROUP BY 1)
SELECT *, 100.0 * (event_pageviews - export_pageviews) / nullif(export_pageviews, 0) AS pageview_gap_pct FROM g
"""
