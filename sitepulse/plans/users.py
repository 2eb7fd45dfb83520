"""User-level reports: cohorts, retention, active users, lifecycle segments
and multi-touch attribution.

Users are non-null ``user_pseudo_id`` of the cleaned sessions. One shared
client owns a large share of all sessions, so every report first reduces
sessions to distinct (user, day) / (user, week) pairs or to one row per user
with aggregates that combine map-side; joins then only see those reduced
frames (the hot user is a few hundred rows, not millions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sitepulse.functions.calendar import month_start, week_start
from sitepulse.functions.metrics import pct
from sitepulse.operators.ranking import with_share
from sitepulse.plans.feeds import SESSIONS_SQL, sessions

C = F.col


def user_days(s: DataFrame) -> DataFrame:
    """Distinct (user, session_date) pairs of identified users."""
    return s.where(C("user_pseudo_id").isNotNull()).select(
        C("user_pseudo_id").alias("user"), "session_date").distinct()


# ------------------------------------------------------------------ weekly cohorts

def user_cohort_retention_of(s: DataFrame, max_offset: int = 8) -> DataFrame:
    """Share of each weekly cohort active 0..``max_offset`` weeks later.

    Three shuffles: distinct (user, week) pairs, the user's first week as a
    window over that user's few week rows, and the (cohort, offset) counts.
    The cohort size is the offset-0 count; offsets without active users come
    from a small grid over the cohorts.
    """
    weeks = s.where("user_pseudo_id IS NOT NULL").selectExpr(
        "user_pseudo_id AS user", "CAST(date_trunc('week', session_date) AS DATE) AS week").distinct()
    offsets = weeks.selectExpr(
        "min(week) OVER (PARTITION BY user) AS cohort_week", "week").selectExpr(
        "cohort_week", "CAST(datediff(week, cohort_week) / 7 AS INT) AS weeks_since_cohort")
    active = offsets.where(f"weeks_since_cohort <= {max_offset}").groupBy(
        "cohort_week", "weeks_since_cohort").agg(F.expr("count(1) AS active_users"))
    last_week = s.agg(F.expr("CAST(date_trunc('week', max(session_date)) AS DATE) AS _last"))
    sizes = active.where("weeks_since_cohort = 0").selectExpr("cohort_week", "active_users AS cohort_users")
    grid = sizes.crossJoin(F.broadcast(last_week)).selectExpr(
        "cohort_week", "cohort_users", "_last",
        f"explode(sequence(0, {max_offset})) AS weeks_since_cohort").where(
        "date_add(cohort_week, weeks_since_cohort * 7) <= _last")
    return grid.join(active, on=["cohort_week", "weeks_since_cohort"], how="left").selectExpr(
        "cohort_week", "CAST(weeks_since_cohort AS INT) AS weeks_since_cohort",
        "CAST(cohort_users AS BIGINT) AS cohort_users",
        "CAST(coalesce(active_users, 0) AS BIGINT) AS active_users",
        "coalesce(active_users, 0) * 100.0D / cohort_users AS retention_pct")


def user_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly user cohorts and their activity in each of the next 8 weeks."""
    return user_cohort_retention_of(sessions(spark, data_dir))


USER_COHORT_RETENTION_SQL = f"""
WITH {SESSIONS_SQL},
w AS (SELECT DISTINCT user_pseudo_id AS u, date_trunc('week', session_date)::DATE AS week
      FROM sessions WHERE user_pseudo_id IS NOT NULL),
c AS (SELECT u, min(week) AS cohort_week FROM w GROUP BY u),
sz AS (SELECT cohort_week, count(*) AS cohort_users FROM c GROUP BY 1),
a AS (SELECT cohort_week, ((week - cohort_week) // 7)::INT AS k, count(*) AS active_users
      FROM w JOIN c USING (u) GROUP BY 1, 2),
lw AS (SELECT date_trunc('week', max(session_date))::DATE AS last FROM sessions),
g AS (SELECT cohort_week, cohort_users, k::INT AS k FROM sz, range(0, 9) t(k), lw
      WHERE cohort_week + INTERVAL (7 * k) DAY <= last)
SELECT g.cohort_week, g.k AS weeks_since_cohort, cohort_users, coalesce(active_users, 0) AS active_users,
       100.0 * coalesce(active_users, 0) / cohort_users AS retention_pct
FROM g LEFT JOIN a ON g.cohort_week = a.cohort_week AND g.k = a.k
"""

# ------------------------------------------------------------------ day offsets

def cohort_retention_offsets_of(s: DataFrame) -> DataFrame:
    """Per first-visit date: users returning exactly 7, 14 and 28 days later."""
    days = user_days(s)
    first = days.groupBy("user").agg(F.min("session_date").alias("first_date"))
    j = days.join(first, on="user").withColumn("k", F.datediff(C("session_date"), C("first_date")))
    g = j.groupBy("first_date").agg(
        F.count_if(C("k") == 0).alias("cohort_users"),
        *[F.count_if(C("k") == d).alias(f"returned_d{d}") for d in (7, 14, 28)])
    return g.select("first_date", "cohort_users", "returned_d7", "returned_d14", "returned_d28",
                    *[pct(C(f"returned_d{d}"), C("cohort_users")).alias(f"retention_d{d}_pct")
                      for d in (7, 14, 28)])


def cohort_retention_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each daily cohort returning 7, 14 and 28 days later."""
    return cohort_retention_offsets_of(sessions(spark, data_dir))


COHORT_RETENTION_OFFSETS_SQL = f"""
WITH {SESSIONS_SQL},
d AS (SELECT DISTINCT user_pseudo_id AS u, session_date FROM sessions WHERE user_pseudo_id IS NOT NULL),
f AS (SELECT u, min(session_date) AS first_date FROM d GROUP BY u),
g AS (SELECT first_date, count(*) FILTER (WHERE session_date = first_date) AS cohort_users,
             count(*) FILTER (WHERE session_date - first_date = 7) AS returned_d7,
             count(*) FILTER (WHERE session_date - first_date = 14) AS returned_d14,
             count(*) FILTER (WHERE session_date - first_date = 28) AS returned_d28
      FROM d JOIN f USING (u) GROUP BY first_date)
SELECT *, 100.0 * returned_d7 / cohort_users AS retention_d7_pct, 100.0 * returned_d14 / cohort_users AS retention_d14_pct,
       100.0 * returned_d28 / cohort_users AS retention_d28_pct FROM g
"""

# ------------------------------------------------------------------ DAU / WAU / MAU

def active_users_of(s: DataFrame) -> DataFrame:
    """Per month: sessions, MAU, active days, mean DAU and WAU, stickiness."""
    days = user_days(s)
    all_dates = s.select("session_date").distinct()
    dau = all_dates.join(days.groupBy("session_date").agg(F.count(F.lit(1)).alias("dau")),
                         on="session_date", how="left")
    per_month_days = dau.groupBy(month_start(C("session_date")).alias("month_start")).agg(
        F.count(F.lit(1)).alias("active_days"), F.avg(F.coalesce(C("dau"), F.lit(0))).alias("avg_dau"))
    mau = days.select("user", month_start(C("session_date")).alias("month_start")).distinct().groupBy(
        "month_start").agg(F.count(F.lit(1)).alias("mau"))
    wau = days.select("user", week_start(C("session_date")).alias("week")).distinct().groupBy(
        "week").agg(F.count(F.lit(1)).alias("wau")).groupBy(
        month_start(C("week")).alias("month_start")).agg(F.avg("wau").alias("avg_wau"))
    monthly = s.groupBy(month_start(C("session_date")).alias("month_start")).agg(
        F.sum("sessions").cast("long").alias("monthly_sessions"))
    j = (monthly.join(per_month_days, "month_start", "left").join(mau, "month_start", "left")
         .join(wau, "month_start", "left"))
    m = F.coalesce(C("mau"), F.lit(0)).cast("long")
    return j.select("month_start", "monthly_sessions", m.alias("mau"),
                    C("active_days").cast("long").alias("active_days"), "avg_dau", "avg_wau",
                    pct(C("avg_dau"), m).alias("stickiness_pct"))


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, weekly and monthly active users and stickiness per month."""
    return active_users_of(sessions(spark, data_dir))


ACTIVE_USERS_SQL = f"""
WITH {SESSIONS_SQL},
d AS (SELECT DISTINCT user_pseudo_id AS u, session_date FROM sessions WHERE user_pseudo_id IS NOT NULL),
dates AS (SELECT DISTINCT session_date FROM sessions),
dau AS (SELECT dates.session_date, count(d.u) AS n FROM dates LEFT JOIN d USING (session_date) GROUP BY 1),
pm AS (SELECT date_trunc('month', session_date)::DATE AS month_start, count(*) AS active_days, avg(n) AS avg_dau
       FROM dau GROUP BY 1),
mau AS (SELECT month_start, count(*) AS mau FROM (SELECT DISTINCT u, date_trunc('month', session_date)::DATE AS month_start FROM d) GROUP BY 1),
wk AS (SELECT week, count(*) AS wau FROM (SELECT DISTINCT u, date_trunc('week', session_date)::DATE AS week FROM d) GROUP BY 1),
wau AS (SELECT date_trunc('month', week)::DATE AS month_start, avg(wau) AS avg_wau FROM wk GROUP BY 1),
ms AS (SELECT date_trunc('month', session_date)::DATE AS month_start, sum(sessions)::BIGINT AS monthly_sessions FROM sessions GROUP BY 1)
SELECT ms.month_start, monthly_sessions, coalesce(mau, 0) AS mau, active_days, avg_dau, avg_wau,
       CASE WHEN coalesce(mau, 0) <> 0 THEN 100.0 * avg_dau / mau END AS stickiness_pct
FROM ms LEFT JOIN pm USING (month_start) LEFT JOIN mau USING (month_start) LEFT JOIN wau USING (month_start)
"""

# ------------------------------------------------------------------ lifecycle segments

SEGMENT_ORDER = ["new_user", "returning_user", "power_user", "at_risk", "lost_user"]


def user_segments_of(s: DataFrame) -> DataFrame:
    """Lifecycle segment sizes relative to the latest session date."""
    days = s.select(C("user_pseudo_id").alias("user"), "session_date").distinct()
    users = days.groupBy("user").agg(
        F.min("session_date").alias("first_seen"), F.max("session_date").alias("last_seen"),
        F.count_if(C("user").isNotNull()).alias("active_days"))
    # the latest date over all sessions, users without an id included
    j = users.crossJoin(F.broadcast(s.agg(F.max("session_date").alias("today")))).where(C("user").isNotNull())
    t, last = C("today"), C("last_seen")
    seg = (F.when(C("first_seen") == t, "new_user")
           .when(last >= F.date_sub(t, 1), "returning_user")
           .when(C("active_days") >= 5, "power_user")
           .when(last.between(F.date_sub(t, 89), F.date_sub(t, 31)), "at_risk")
           .when(last <= F.date_sub(t, 90), "lost_user")
           .otherwise("returning_user"))
    g = j.groupBy(seg.alias("segment")).agg(F.count(F.lit(1)).alias("segment_size"))
    return with_share(g, "segment_size", "pct_of_total")


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per lifecycle segment and share of all users."""
    return user_segments_of(sessions(spark, data_dir))


USER_SEGMENTS_SQL = f"""
WITH {SESSIONS_SQL},
u AS (SELECT user_pseudo_id, min(session_date) AS f, max(session_date) AS l, count(DISTINCT session_date) AS n
      FROM sessions WHERE user_pseudo_id IS NOT NULL GROUP BY 1),
t AS (SELECT max(session_date) AS today FROM sessions),
g AS (SELECT CASE WHEN f = today THEN 'new_user' WHEN l >= today - 1 THEN 'returning_user'
                  WHEN n >= 5 THEN 'power_user' WHEN l BETWEEN today - 89 AND today - 31 THEN 'at_risk'
                  WHEN l <= today - 90 THEN 'lost_user' ELSE 'returning_user' END AS segment, count(*) AS segment_size
      FROM u, t GROUP BY 1)
SELECT segment, segment_size, 100.0 * segment_size / sum(segment_size) OVER () AS pct_of_total FROM g
"""

# ------------------------------------------------------------------ attribution

def attribution_models_of(s: DataFrame) -> DataFrame:
    """First-touch, last-touch and linear credit of users' conversions and
    revenue per channel.

    One aggregate per (user, channel) keeps the channel's session count,
    totals and its first and last session in the user's order; a window over
    each user's few channel rows adds the user's totals and overall first and
    last session; one aggregate per channel sums the credits. The shared hot
    client becomes a handful of (user, channel) rows before any shuffle by user.
    """
    order = "struct(session_date, ingested_at, session_id, channel_grouping)"  # one channel at each end
    per = s.where("user_pseudo_id IS NOT NULL").groupBy(
        C("user_pseudo_id").alias("user"), C("channel_grouping").alias("channel")).agg(*[F.expr(x) for x in (
            "count(1) AS k", f"min({order}) AS f", f"max({order}) AS l",
            "CAST(sum(conversions) AS DOUBLE) AS conv", "CAST(sum(revenue) AS DOUBLE) AS rev")])
    u = per.selectExpr(
        "channel", "k", "f", "l", "sum(k) OVER (PARTITION BY user) AS n",
        "sum(conv) OVER (PARTITION BY user) AS uconv", "sum(rev) OVER (PARTITION BY user) AS urev",
        "min(f) OVER (PARTITION BY user) AS uf", "max(l) OVER (PARTITION BY user) AS ul")
    return u.groupBy("channel").agg(*[F.expr(x) for x in (
        "sum(CASE WHEN f = uf THEN uconv ELSE 0.0D END) AS first_touch_conversions",
        "sum(CASE WHEN l = ul THEN uconv ELSE 0.0D END) AS last_touch_conversions",
        "sum(uconv * k / n) AS linear_conversions",
        "sum(CASE WHEN f = uf THEN urev ELSE 0.0D END) AS first_touch_revenue",
        "sum(CASE WHEN l = ul THEN urev ELSE 0.0D END) AS last_touch_revenue",
        "sum(urev * k / n) AS linear_revenue")])


def attribution_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit users' conversions and revenue to channels by three models."""
    return attribution_models_of(sessions(spark, data_dir))


ATTRIBUTION_MODELS_SQL = f"""
WITH {SESSIONS_SQL},
u AS (SELECT user_pseudo_id AS u, channel_grouping AS channel, session_date, ingested_at, session_id, conversions, revenue
      FROM sessions WHERE user_pseudo_id IS NOT NULL),
pu AS (SELECT u, arg_min(channel, (session_date, ingested_at, session_id)) AS fc,
              arg_max(channel, (session_date, ingested_at, session_id)) AS lc,
              sum(conversions)::DOUBLE AS conv, sum(revenue)::DOUBLE AS rev, count(*) AS n FROM u GROUP BY u),
pc AS (SELECT u, channel, count(*) AS k FROM u GROUP BY 1, 2),
lin AS (SELECT channel, sum(conv * k / n) AS linear_conversions, sum(rev * k / n) AS linear_revenue
        FROM pc JOIN pu USING (u) GROUP BY channel),
f AS (SELECT fc AS channel, sum(conv) AS c, sum(rev) AS r FROM pu GROUP BY 1),
l AS (SELECT lc AS channel, sum(conv) AS c, sum(rev) AS r FROM pu GROUP BY 1)
SELECT lin.channel, coalesce(f.c, 0) AS first_touch_conversions, coalesce(l.c, 0) AS last_touch_conversions,
       linear_conversions, coalesce(f.r, 0) AS first_touch_revenue, coalesce(l.r, 0) AS last_touch_revenue, linear_revenue
FROM lin LEFT JOIN f ON lin.channel = f.channel LEFT JOIN l ON lin.channel = l.channel
"""

# ------------------------------------------------------------------ value over time

def customer_value_by_cohort_of(s: DataFrame) -> DataFrame:
    """Activity and revenue of users by month of first visit, first channel and months since.

    Sessions are first reduced to one row per user and month, so a user with very
    many of them is one of many rows when first visits are joined. Every month up
    to the latest is listed, with 0 where a cohort was not active.
    """
    rows = s.where("user_pseudo_id IS NOT NULL")
    month = month_start(C("session_date"))
    first = F.struct("session_date", "ingested_at", "session_id", "channel_grouping")
    months = rows.groupBy("user_pseudo_id", month.alias("month")).agg(
        F.min(first).alias("first"), F.sum("conversions").alias("conversions"), F.sum("revenue").alias("revenue"))
    start = months.groupBy("user_pseudo_id").agg(F.min("first").alias("first")).select(
        "user_pseudo_id", month_start(C("first.session_date")).alias("cohort_month"), C("first.channel_grouping").alias("acquisition_channel"))
    key = ["cohort_month", "acquisition_channel"]
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    active = months.join(start, "user_pseudo_id").groupBy(*key, since).agg(
        F.count("*").alias("active_users"), F.sum("conversions").alias("conversions"), F.sum("revenue").alias("revenue"))
    last = months.agg(F.max("month").alias("last"))
    every = F.explode(F.sequence(F.lit(0), F.months_between("last", "cohort_month").cast("int"))).alias("months_since")
    cohorts = start.groupBy(*key).agg(F.count("*").alias("users")).crossJoin(F.broadcast(last)).select(*key, "users", every)
    so_far = F.sum("revenue").over(Window.partitionBy(*key).orderBy("months_since"))
    return cohorts.join(active, [*key, "months_since"], "left").fillna(0, ["active_users", "conversions", "revenue"]).select(
        *key, "months_since", "users", "active_users", "conversions", "revenue", (so_far / C("users")).alias("revenue_per_user"))


def customer_value_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """What new users are worth over time, by the month and channel that brought them."""
    return customer_value_by_cohort_of(sessions(spark, data_dir))


CUSTOMER_VALUE_BY_COHORT_SQL = f"""
WITH {SESSIONS_SQL},
r AS (SELECT *, date_trunc('month', session_date)::DATE AS month,
             first_value(date_trunc('month', session_date)::DATE) OVER w AS cohort_month,
             first_value(channel_grouping) OVER w AS acquisition_channel
      FROM sessions WHERE user_pseudo_id IS NOT NULL
      WINDOW w AS (PARTITION BY user_pseudo_id ORDER BY session_date, ingested_at NULLS FIRST, session_id NULLS FIRST, channel_grouping)),
c AS (SELECT cohort_month, acquisition_channel, count(DISTINCT user_pseudo_id) AS users FROM r GROUP BY ALL),
m AS (SELECT c.*, unnest(generate_series(cohort_month::TIMESTAMP, (SELECT max(month) FROM r)::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS month FROM c),
a AS (SELECT cohort_month, acquisition_channel, month, count(DISTINCT user_pseudo_id) AS active_users,
             sum(conversions)::BIGINT AS conversions, sum(revenue) AS revenue FROM r GROUP BY ALL)
SELECT m.cohort_month, m.acquisition_channel, datediff('month', m.cohort_month, m.month)::INT AS months_since, users,
       coalesce(active_users, 0) AS active_users, coalesce(conversions, 0) AS conversions, coalesce(revenue, 0) AS revenue,
       sum(coalesce(revenue, 0)) OVER (PARTITION BY m.cohort_month, m.acquisition_channel ORDER BY m.month) / users AS revenue_per_user
FROM m LEFT JOIN a USING (cohort_month, acquisition_channel, month)
"""
