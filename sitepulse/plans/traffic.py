"""Traffic, channel, device, geography and conversion reports over sessions.

All reports read the cleaned sessions frame (see :mod:`sitepulse.plans.feeds`)
where ``sessions`` is a weight. Each is one hash aggregation (map-side partial
aggregation, one shuffle on the group keys) followed by cheap work on the
small aggregated frame. Shares of a total join a one-row aggregate
(broadcast) rather than using an un-partitioned window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sitepulse.functions.calendar import month_start, week_start
from sitepulse.functions.filters import build_filter
from sitepulse.functions.metrics import pct
from sitepulse.functions.urls import url_path, url_path_sql
from sitepulse.operators.ranking import with_share
from sitepulse.plans.feeds import SESSIONS_SQL, sessions, sql_url_path

C = F.col


def bounced_weight() -> Column:
    """Session weight of a bounced row, else 0."""
    return F.when(C("bounce"), C("sessions")).otherwise(F.lit(0))


def engaged_weight() -> Column:
    """Session weight of a non-bounced row, else null."""
    return F.when(~C("bounce"), C("sessions"))


# Weighted bounce rate of a group of session rows (SQL text).
BOUNCE_PCT = ("try_divide(CAST(sum(CASE WHEN bounce THEN sessions ELSE 0 END) AS DOUBLE) * 100.0D, "
              "sum(sessions))")


def sql(*exprs: str) -> list[Column]:
    """Columns from SQL expression texts (one parse each when a plan is
    built, instead of one call per operator)."""
    return [F.expr(x) for x in exprs]


def traffic_measures(prefix: str = "total_") -> list[Column]:
    """Sums of the session weights and the weighted bounce rate."""
    new_users = "total_new_users" if prefix == "total_" else "new_users"
    return sql(f"CAST(sum(sessions) AS BIGINT) AS {prefix}sessions",
               f"CAST(sum(new_users) AS BIGINT) AS {new_users}",
               f"CAST(sum(pageviews) AS BIGINT) AS {prefix}pageviews",
               f"{BOUNCE_PCT} AS bounce_rate_pct",
               "avg(session_duration_s) AS avg_session_duration")


def _in_range(df: DataFrame, start, end, col: str = "session_date") -> DataFrame:
    if start is not None:
        df = df.where(C(col) >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(C(col) <= F.lit(end).cast("date"))
    return df


# ------------------------------------------------------------------ daily_traffic

def daily_traffic_of(s: DataFrame) -> DataFrame:
    """Per session_date: sums, weighted bounce rate, mean duration, and the
    mean of total_sessions over this and the 6 preceding dated rows.

    The moving average is a window over the per-day frame (one row per
    calendar day, a few hundred rows per year), never over raw sessions.
    """
    daily = s.groupBy("session_date").agg(*sql(
        "CAST(sum(sessions) AS BIGINT) AS total_sessions",
        "CAST(sum(new_users) AS BIGINT) AS new_users",
        "CAST(sum(pageviews) AS BIGINT) AS total_pageviews",
        f"{BOUNCE_PCT} AS bounce_rate_pct", "avg(session_duration_s) AS avg_session_duration"))
    return daily.withColumn("sessions_7day_avg", F.expr(
        "avg(total_sessions) OVER (ORDER BY session_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"))


def daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sessions, new users, pageviews, bounce rate, duration and a
    7-day moving average of sessions."""
    return daily_traffic_of(sessions(spark, data_dir))


DAILY_TRAFFIC_SQL = f"""
WITH {SESSIONS_SQL},
d AS (SELECT session_date, sum(sessions)::BIGINT AS total_sessions, sum(new_users)::BIGINT AS new_users,
             sum(pageviews)::BIGINT AS total_pageviews,
             100.0 * sum(CASE WHEN bounce THEN sessions ELSE 0 END) / sum(sessions) AS bounce_rate_pct,
             avg(session_duration_s) AS avg_session_duration
      FROM sessions GROUP BY session_date)
SELECT *, avg(total_sessions) OVER (ORDER BY session_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
       AS sessions_7day_avg FROM d
"""

# ------------------------------------------------------------------ traffic_by_day_channel

def traffic_by_day_channel_of(s: DataFrame) -> DataFrame:
    """Per (date, channel, source, medium) with calendar attributes."""
    g = s.groupBy("session_date", C("channel_grouping").alias("channel"), "source", "medium").agg(
        *traffic_measures())
    dow = "((dayofweek(session_date) + 5) % 7 + 1)"
    return g.selectExpr(
        "session_date", "year(session_date) AS year", "month(session_date) AS month",
        "date_format(session_date, 'MMMM') AS month_name", "weekofyear(session_date) AS week",
        f"{dow} AS day_of_week", "date_format(session_date, 'EEEE') AS day_name",
        f"{dow} >= 6 AS is_weekend", "channel", "source", "medium", "total_sessions",
        "total_sessions AS total_users", "total_new_users AS new_users", "total_pageviews",
        "bounce_rate_pct", "avg_session_duration")


def traffic_by_day_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily traffic per channel, source and medium with calendar attributes."""
    return traffic_by_day_channel_of(sessions(spark, data_dir))


TRAFFIC_BY_DAY_CHANNEL_SQL = f"""
WITH {SESSIONS_SQL}
SELECT session_date, year(session_date)::INT AS year, month(session_date)::INT AS month,
       monthname(session_date) AS month_name, weekofyear(session_date)::INT AS week,
       isodow(session_date)::INT AS day_of_week, dayname(session_date) AS day_name,
       isodow(session_date) >= 6 AS is_weekend, channel_grouping AS channel, source, medium,
       sum(sessions)::BIGINT AS total_sessions, sum(sessions)::BIGINT AS total_users,
       sum(new_users)::BIGINT AS new_users, sum(pageviews)::BIGINT AS total_pageviews,
       100.0 * sum(CASE WHEN bounce THEN sessions ELSE 0 END) / sum(sessions) AS bounce_rate_pct,
       avg(session_duration_s) AS avg_session_duration
FROM sessions GROUP BY session_date, channel_grouping, source, medium
"""

# ------------------------------------------------------------------ channel_performance

def channel_performance_of(s: DataFrame, start=None, end=None,
                           channels: list[str] | None = None) -> DataFrame:
    """Per channel totals, bounce, duration, active days and share of sessions."""
    s = _in_range(s, start, end)
    if channels:
        s = s.where(C("channel_grouping").isin(*channels))
    g = s.groupBy(C("channel_grouping").alias("channel")).agg(
        *traffic_measures(), F.countDistinct("session_date").alias("active_days"))
    g = with_share(g, "total_sessions", "channel_share_pct")
    return g.select("channel", "total_sessions", "total_new_users", "total_pageviews",
                    "avg_session_duration", "bounce_rate_pct", "active_days", "channel_share_pct")


def channel_performance(spark: SparkSession, data_dir: str, start=None, end=None,
                        channels: list[str] | None = None) -> DataFrame:
    """Per channel totals and share of all sessions (optional date range)."""
    return channel_performance_of(sessions(spark, data_dir), start, end, channels)


def _dimension_sql(dim: str, out: str, share: str, where: str = "") -> str:
    return f"""
WITH {SESSIONS_SQL},
g AS (SELECT {dim} AS {out}, sum(sessions)::BIGINT AS total_sessions,
             sum(new_users)::BIGINT AS total_new_users, sum(pageviews)::BIGINT AS total_pageviews,
             avg(session_duration_s) AS avg_session_duration,
             100.0 * sum(CASE WHEN bounce THEN sessions ELSE 0 END) / sum(sessions) AS bounce_rate_pct
             {{extra}}
      FROM sessions {where} GROUP BY {dim})
SELECT *, 100.0 * total_sessions / sum(total_sessions) OVER () AS {share} FROM g
"""


CHANNEL_PERFORMANCE_SQL = _dimension_sql("channel_grouping", "channel", "channel_share_pct").replace(
    "{extra}", ", count(DISTINCT session_date) AS active_days")

# ------------------------------------------------------------------ device / geo

def device_breakdown_of(s: DataFrame) -> DataFrame:
    """Per non-null device category totals and share of sessions."""
    g = s.where(C("device_category").isNotNull()).groupBy("device_category").agg(
        *traffic_measures())
    g = with_share(g, "total_sessions", "device_share_pct")
    return g.select("device_category", "total_sessions", "total_new_users", "total_pageviews",
                    "avg_session_duration", "bounce_rate_pct", "device_share_pct")


def device_breakdown(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Per device category totals, bounce rate, duration and share; ``filters`` as in :func:`build_filter`."""
    return device_breakdown_of(sessions(spark, data_dir).where(build_filter(**filters)))


DEVICE_BREAKDOWN_SQL = _dimension_sql(
    "device_category", "device_category", "device_share_pct",
    "WHERE device_category IS NOT NULL").replace("{extra}", "")


def geo_performance_of(s: DataFrame, limit: int = 10) -> DataFrame:
    """Top countries by sessions; shares are of all non-null countries."""
    g = s.where(C("country").isNotNull()).groupBy("country").agg(*traffic_measures())
    g = with_share(g, "total_sessions", "country_share_pct")
    return g.select("country", "total_sessions", "total_new_users", "total_pageviews",
                    "avg_session_duration", "bounce_rate_pct", "country_share_pct"
                    ).orderBy(C("total_sessions").desc(), C("country")).limit(limit)


def geo_performance(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Top 10 countries by sessions with share of all countries; ``filters`` as in :func:`build_filter`."""
    return geo_performance_of(sessions(spark, data_dir).where(build_filter(**filters)))


GEO_PERFORMANCE_SQL = _dimension_sql(
    "country", "country", "country_share_pct", "WHERE country IS NOT NULL").replace(
    "{extra}", "") + " ORDER BY total_sessions DESC, country LIMIT 10"

# ------------------------------------------------------------------ new vs returning

def new_vs_returning_of(s: DataFrame) -> DataFrame:
    """Per day new and returning sessions and their shares."""
    g = s.groupBy("session_date").agg(
        F.sum("sessions").cast("long").alias("total_sessions"),
        F.sum("new_users").cast("long").alias("new_user_sessions"))
    ret = C("total_sessions") - C("new_user_sessions")
    return g.select("session_date", "total_sessions", "new_user_sessions",
                    ret.alias("returning_user_sessions"),
                    pct(C("new_user_sessions"), C("total_sessions")).alias("new_user_pct"),
                    pct(ret, C("total_sessions")).alias("returning_user_pct"))


def new_vs_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, new versus returning sessions and their shares."""
    return new_vs_returning_of(sessions(spark, data_dir))


NEW_VS_RETURNING_SQL = f"""
WITH {SESSIONS_SQL},
g AS (SELECT session_date, sum(sessions)::BIGINT AS total_sessions,
             sum(new_users)::BIGINT AS new_user_sessions FROM sessions GROUP BY session_date)
SELECT session_date, total_sessions, new_user_sessions,
       total_sessions - new_user_sessions AS returning_user_sessions,
       100.0 * new_user_sessions / total_sessions AS new_user_pct,
       100.0 * (total_sessions - new_user_sessions) / total_sessions AS returning_user_pct
FROM g
"""

# ------------------------------------------------------------------ channel_conversions

# Modelled conversion rate per channel; any other channel converts at 0.025.
CHANNEL_CONVERSION_RATES = {
    "Email": 0.065,
    "Paid Search": 0.048,
    "Organic Search": 0.032,
    "Direct": 0.028,
    "Referral": 0.022,
    "Social": 0.018,
}
DEFAULT_CONVERSION_RATE = 0.025
# Modelled revenue per goal completion.
REVENUE_PER_CONVERSION = 52.0


def channel_rate(channel: Column) -> Column:
    """Modelled conversion rate of a channel."""
    expr = None
    for name, rate in CHANNEL_CONVERSION_RATES.items():
        expr = (F.when(channel == name, F.lit(rate)) if expr is None
                else expr.when(channel == name, F.lit(rate)))
    return expr.otherwise(F.lit(DEFAULT_CONVERSION_RATE))


def channel_rate_sql(channel: str = "channel") -> str:
    """Spark SQL text of the modelled conversion rate of a channel."""
    cases = " ".join(f"WHEN '{k}' THEN {v}D" for k, v in CHANNEL_CONVERSION_RATES.items())
    return f"CASE {channel} {cases} ELSE {DEFAULT_CONVERSION_RATE}D END"


def channel_conversions_of(s: DataFrame) -> DataFrame:
    """Modelled goals and revenue per (date, channel, source, medium)."""
    g = s.groupBy("session_date", C("channel_grouping").alias("channel"), "source", "medium").agg(*sql(
        "CAST(sum(sessions) AS BIGINT) AS sessions", "CAST(sum(new_users) AS BIGINT) AS new_users",
        "CAST(sum(pageviews) AS BIGINT) AS pageviews",
        "CAST(coalesce(sum(CASE WHEN NOT bounce THEN sessions END), 0) AS BIGINT) AS engaged_sessions"))
    rate = channel_rate_sql()
    return g.selectExpr(
        "session_date", "channel", "source", "medium", "sessions", "new_users", "pageviews",
        "engaged_sessions", f"CAST(round(sessions * CAST({rate} AS DECIMAL(9, 6)), 0) AS BIGINT) AS goal_completions",
        f"sessions * {rate} * {REVENUE_PER_CONVERSION}D AS revenue",
        f"{rate} * 100.0D AS conversion_rate_pct",
        f"{REVENUE_PER_CONVERSION}D AS revenue_per_conversion")


def channel_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modelled goal completions and revenue from fixed channel rates."""
    return channel_conversions_of(sessions(spark, data_dir))


_RATE_SQL = "CASE channel " + " ".join(
    f"WHEN '{k}' THEN {v}" for k, v in CHANNEL_CONVERSION_RATES.items()) + \
    f" ELSE {DEFAULT_CONVERSION_RATE} END"

CHANNEL_CONVERSIONS_SQL = f"""
WITH {SESSIONS_SQL},
g AS (SELECT session_date, channel_grouping AS channel, source, medium,
             sum(sessions)::BIGINT AS sessions, sum(new_users)::BIGINT AS new_users,
             sum(pageviews)::BIGINT AS pageviews,
             coalesce(sum(CASE WHEN NOT bounce THEN sessions END), 0)::BIGINT AS engaged_sessions
      FROM sessions GROUP BY ALL)
SELECT *, round(sessions * ({_RATE_SQL}))::BIGINT AS goal_completions,
       sessions * ({_RATE_SQL}) * 52.0 AS revenue, ({_RATE_SQL}) * 100.0 AS conversion_rate_pct,
       52.0 AS revenue_per_conversion
FROM g
"""

# ------------------------------------------------------------------ funnels

FUNNEL_STAGES = ["All Sessions", "Entry Intent", "Exploration", "Engaged", "Converted"]


# Session-weight sums of the five nested stages (SQL text).
STAGE_SUMS = [
    "CAST(sum(sessions) AS BIGINT) AS stage1",
    "CAST(sum(CASE WHEN session_duration_s > 10 THEN sessions ELSE 0 END) AS BIGINT) AS stage2",
    "CAST(sum(CASE WHEN session_duration_s > 10 AND pageviews >= 2 THEN sessions ELSE 0 END) AS BIGINT) AS stage3",
    "CAST(sum(CASE WHEN pageviews >= 3 AND session_duration_s > 60 THEN sessions ELSE 0 END) AS BIGINT) AS stage4",
    "CAST(sum(CASE WHEN pageviews >= 4 AND session_duration_s > 120 AND NOT bounce "
    "THEN sessions ELSE 0 END) AS BIGINT) AS stage5",
]


def _stage_sums() -> list[Column]:
    return [F.expr(x.replace("CAST(sum(", "CAST(coalesce(sum(").replace(") AS BIGINT)", "), 0) AS BIGINT)"))
            for x in STAGE_SUMS]


def session_funnel_of(s: DataFrame) -> DataFrame:
    """Five nested stages with drop-off and completion, from one aggregate
    unpivoted with ``stack``."""
    one = s.agg(*_stage_sums())
    items = ", ".join(f"{i + 1}, '{name}', stage{i + 1}, stage{min(i + 2, 5)}"
                      for i, name in enumerate(FUNNEL_STAGES))
    return one.selectExpr(f"stack(5, {items}) AS (stage_order, stage_name, users_reached, next_reached)",
                          "stage1").selectExpr(
        "CAST(stage_order AS INT) AS stage_order", "stage_name", "users_reached",
        "CASE WHEN stage_order = 5 THEN 0 ELSE users_reached - next_reached END AS drop_off_count",
        "try_divide(CASE WHEN stage_order = 5 THEN 0 ELSE users_reached - next_reached END * 100.0D, "
        "users_reached) AS drop_off_pct",
        "try_divide(users_reached * 100.0D, stage1) AS completion_rate_pct")


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five nested engagement stages over all sessions."""
    return session_funnel_of(sessions(spark, data_dir))


SESSION_FUNNEL_SQL = f"""
WITH {SESSIONS_SQL},
t AS (SELECT sum(sessions) AS s1,
             sum(CASE WHEN session_duration_s > 10 THEN sessions ELSE 0 END) AS s2,
             sum(CASE WHEN session_duration_s > 10 AND pageviews >= 2 THEN sessions ELSE 0 END) AS s3,
             sum(CASE WHEN pageviews >= 3 AND session_duration_s > 60 THEN sessions ELSE 0 END) AS s4,
             sum(CASE WHEN pageviews >= 4 AND session_duration_s > 120 AND NOT bounce
                      THEN sessions ELSE 0 END) AS s5 FROM sessions),
st AS (SELECT 1 AS stage_order, 'All Sessions' AS stage_name, s1 AS r, s2 AS nx, s1 FROM t
       UNION ALL SELECT 2, 'Entry Intent', s2, s3, s1 FROM t
       UNION ALL SELECT 3, 'Exploration', s3, s4, s1 FROM t
       UNION ALL SELECT 4, 'Engaged', s4, s5, s1 FROM t
       UNION ALL SELECT 5, 'Converted', s5, s5, s1 FROM t)
SELECT stage_order, stage_name, r::BIGINT AS users_reached, (r - nx)::BIGINT AS drop_off_count,
       CASE WHEN r <> 0 THEN 100.0 * (r - nx) / r END AS drop_off_pct,
       CASE WHEN s1 <> 0 THEN 100.0 * r / s1 END AS completion_rate_pct
FROM st
"""


def funnel_by_channel_of(s: DataFrame) -> DataFrame:
    """The five engagement stages per channel."""
    g = s.groupBy(C("channel_grouping").alias("channel")).agg(*_stage_sums())
    return g.selectExpr("*", "try_divide(stage5 * 100.0D, stage1) AS completion_pct")


def funnel_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five engagement stages broken down by channel."""
    return funnel_by_channel_of(sessions(spark, data_dir))


FUNNEL_BY_CHANNEL_SQL = f"""
WITH {SESSIONS_SQL},
g AS (SELECT channel_grouping AS channel, sum(sessions)::BIGINT AS stage1,
             sum(CASE WHEN session_duration_s > 10 THEN sessions ELSE 0 END)::BIGINT AS stage2,
             sum(CASE WHEN session_duration_s > 10 AND pageviews >= 2 THEN sessions ELSE 0 END)::BIGINT AS stage3,
             sum(CASE WHEN pageviews >= 3 AND session_duration_s > 60 THEN sessions ELSE 0 END)::BIGINT AS stage4,
             sum(CASE WHEN pageviews >= 4 AND session_duration_s > 120 AND NOT bounce
                      THEN sessions ELSE 0 END)::BIGINT AS stage5
      FROM sessions GROUP BY channel_grouping)
SELECT *, CASE WHEN stage1 <> 0 THEN 100.0 * stage5 / stage1 END AS completion_pct FROM g
"""


def daily_channel_funnel_of(s: DataFrame) -> DataFrame:
    """Per (date, channel): sessions, new users, engaged sessions."""
    return s.groupBy("session_date", C("channel_grouping").alias("channel")).agg(
        F.sum("sessions").cast("long").alias("step1_sessions"),
        F.sum("new_users").cast("long").alias("step2_new_users"),
        F.sum(engaged_weight()).cast("long").alias("step3_engaged"))


def daily_channel_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and channel: sessions, new users and engaged sessions."""
    return daily_channel_funnel_of(sessions(spark, data_dir))


DAILY_CHANNEL_FUNNEL_SQL = f"""
WITH {SESSIONS_SQL}
SELECT session_date, channel_grouping AS channel, sum(sessions)::BIGINT AS step1_sessions,
       sum(new_users)::BIGINT AS step2_new_users,
       sum(CASE WHEN NOT bounce THEN sessions END)::BIGINT AS step3_engaged
FROM sessions GROUP BY session_date, channel_grouping
"""

# ------------------------------------------------------------------ pivots and shares

# Channel columns of the wide daily table: output column -> channel value.
PIVOT_CHANNELS = {
    "organic_search": "Organic Search",
    "paid_search": "Paid Search",
    "direct": "Direct",
    "referral": "Referral",
    "social": "Social",
    "email": "Email",
}


def channel_day_pivot_of(s: DataFrame) -> DataFrame:
    """One row per date, one zero-filled sessions column per channel.

    Conditional sums in one aggregate (a pivot with a fixed value list), so
    the column set never depends on the data.
    """
    ch = C("channel_grouping")
    cols = [F.sum(F.when(ch == v, C("sessions")).otherwise(0)).cast("long").alias(k)
            for k, v in PIVOT_CHANNELS.items()]
    other = F.sum(F.when(~ch.isin(*PIVOT_CHANNELS.values()), C("sessions")).otherwise(0))
    return s.groupBy("session_date").agg(
        *cols, other.cast("long").alias("other"), F.sum("sessions").cast("long").alias("total"))


def channel_day_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide daily table with one sessions column per channel."""
    return channel_day_pivot_of(sessions(spark, data_dir))


CHANNEL_DAY_PIVOT_SQL = f"""
WITH {SESSIONS_SQL}
SELECT session_date,
""" + ",\n".join(
    f"  sum(CASE WHEN channel_grouping = '{v}' THEN sessions ELSE 0 END)::BIGINT AS {k}"
    for k, v in PIVOT_CHANNELS.items()) + """,
  sum(CASE WHEN channel_grouping NOT IN ('Organic Search', 'Paid Search', 'Direct', 'Referral',
      'Social', 'Email') THEN sessions ELSE 0 END)::BIGINT AS other,
  sum(sessions)::BIGINT AS total
FROM sessions GROUP BY session_date
"""


def device_weekly_share_of(s: DataFrame) -> DataFrame:
    """Weekly sessions per device and its share within the week."""
    g = s.where(C("device_category").isNotNull()).groupBy(
        week_start(C("session_date")).alias("week_start"), "device_category").agg(
        F.sum("sessions").cast("long").alias("sessions"),
        F.sum("conversions").cast("long").alias("conversions"))
    g = with_share(g, "sessions", "share_pct", partition=["week_start"])
    return g.select("week_start", "device_category", "sessions", "share_pct", "conversions",
                    pct(C("conversions"), C("sessions")).alias("cvr_pct"))


def device_weekly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly sessions per device category and share within the week."""
    return device_weekly_share_of(sessions(spark, data_dir))


DEVICE_WEEKLY_SHARE_SQL = f"""
WITH {SESSIONS_SQL},
g AS (SELECT date_trunc('week', session_date)::DATE AS week_start, device_category,
             sum(sessions)::BIGINT AS sessions, sum(conversions)::BIGINT AS conversions
      FROM sessions WHERE device_category IS NOT NULL GROUP BY ALL)
SELECT week_start, device_category, sessions,
       100.0 * sessions / sum(sessions) OVER (PARTITION BY week_start) AS share_pct,
       conversions, 100.0 * conversions / sessions AS cvr_pct
FROM g
"""

# ------------------------------------------------------------------ period comparison

PERIOD_METRICS = ["sessions", "new_users", "pageviews", "conversions", "revenue",
                  "bounce_rate_pct", "cvr_pct"]


def period_comparison_of(s: DataFrame, start=None, end=None, days: int = 30) -> DataFrame:
    """KPIs of [start, end] against the preceding range of equal length.

    Without ``start``/``end`` the current range is the last ``days`` days up
    to the latest session date. Both ranges come from one scan with
    conditional sums; the range bounds are a one-row frame joined in.
    """
    if start is not None and end is not None:
        bounds = s.sparkSession.range(1).select(
            F.lit(start).cast("date").alias("cur_start"), F.lit(end).cast("date").alias("cur_end"))
    else:
        bounds = s.agg(F.max("session_date").alias("cur_end")).select(
            F.date_sub(C("cur_end"), days - 1).alias("cur_start"), "cur_end")
    bounds = bounds.select(
        "cur_start", "cur_end",
        F.date_sub(C("cur_start"), F.datediff(C("cur_end"), C("cur_start")) + 1).alias("prev_start"),
        F.date_sub(C("cur_start"), 1).alias("prev_end"))
    d = C("session_date")
    x = s.crossJoin(F.broadcast(bounds)).where(d.between(C("prev_start"), C("cur_end")))
    aggs = []
    for tag, lo, hi in (("c", "cur_start", "cur_end"), ("p", "prev_start", "prev_end")):
        inr = d.between(C(lo), C(hi))
        for m in ("sessions", "new_users", "pageviews", "conversions", "revenue"):
            aggs.append(F.sum(F.when(inr, C(m))).cast("double").alias(f"{tag}_{m}"))
        aggs.append(F.sum(F.when(inr, F.when(C("bounce"), C("sessions")).otherwise(0))).cast("double").alias(f"{tag}_b"))
    one = x.agg(*aggs)
    rows = []
    for m in PERIOD_METRICS:
        if m == "bounce_rate_pct":
            cur, prev = pct(C("c_b"), C("c_sessions")), pct(C("p_b"), C("p_sessions"))
        elif m == "cvr_pct":
            cur, prev = pct(C("c_conversions"), C("c_sessions")), pct(C("p_conversions"), C("p_sessions"))
        else:
            cur, prev = C(f"c_{m}"), C(f"p_{m}")
        change = F.when(prev.isNull() | (prev == 0), F.lit(0.0)).otherwise(
            (cur - prev) * 100.0 / prev)
        rows.append(F.struct(F.lit(m).alias("metric"), cur.cast("double").alias("current"),
                             prev.cast("double").alias("previous"), change.alias("change_pct")))
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def period_comparison(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """KPIs for a date range against the preceding range of equal length."""
    return period_comparison_of(sessions(spark, data_dir), start, end)


# ------------------------------------------------------------------ dashboard summary

def dashboard_summary_of(s: DataFrame, start=None, end=None) -> DataFrame:
    """One-row home summary with top channel, landing page and device.

    One scan: a grouping-sets aggregate yields the overall totals and the
    session weight per channel, landing path and device together; a final
    aggregate over those few rows picks each top value (largest weight, ties
    to the smaller value, nulls not eligible).
    """
    s = _in_range(s, start, end)
    x = s.selectExpr("channel_grouping AS channel", f"{url_path_sql('landing_page')} AS landing",
                     "device_category AS device", "sessions", "new_users", "pageviews",
                     "conversions", "revenue", "bounce", "session_date")
    g = x.groupingSets([[], ["channel"], ["landing"], ["device"]], "channel", "landing", "device").agg(
        *sql("sum(sessions) AS w", "sum(new_users) AS nu", "sum(pageviews) AS pv",
             "sum(conversions) AS cv", "sum(revenue) AS rv",
             "sum(CASE WHEN bounce THEN sessions ELSE 0 END) AS bw",
             "count(DISTINCT session_date) AS days", "grouping_id() AS gid"))
    # grouping_id bits (channel, landing, device): 7 = totals, 3 / 5 / 6 = one dimension
    top = ("min_by({c}, struct(-w, {c})) FILTER (WHERE gid = {g} AND {c} IS NOT NULL) AS top_{n}")
    one = g.agg(*sql(
        "CAST(coalesce(max(w) FILTER (WHERE gid = 7), 0) AS BIGINT) AS total_sessions",
        "CAST(coalesce(max(nu) FILTER (WHERE gid = 7), 0) AS BIGINT) AS total_new_users",
        "CAST(coalesce(max(pv) FILTER (WHERE gid = 7), 0) AS BIGINT) AS total_pageviews",
        "CAST(coalesce(max(cv) FILTER (WHERE gid = 7), 0) AS BIGINT) AS total_conversions",
        "CAST(coalesce(max(rv) FILTER (WHERE gid = 7), 0) AS DOUBLE) AS total_revenue",
        "try_divide(max(bw) FILTER (WHERE gid = 7) * 100.0D, max(w) FILTER (WHERE gid = 7)) AS bounce_rate_pct",
        "try_divide(max(cv) FILTER (WHERE gid = 7) * 100.0D, max(w) FILTER (WHERE gid = 7)) AS cvr_pct",
        top.format(c="channel", g=3, n="channel"), top.format(c="landing", g=5, n="landing_page"),
        top.format(c="device", g=6, n="device"),
        "CAST(coalesce(max(days) FILTER (WHERE gid = 7), 0) AS BIGINT) AS days"))
    return one


def dashboard_summary(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """One-row summary of sessions, users, rates and top values."""
    return dashboard_summary_of(sessions(spark, data_dir), start, end)


DASHBOARD_SUMMARY_SQL = f"""
WITH {SESSIONS_SQL},
t AS (SELECT coalesce(sum(sessions), 0)::BIGINT AS total_sessions,
             coalesce(sum(new_users), 0)::BIGINT AS total_new_users,
             coalesce(sum(pageviews), 0)::BIGINT AS total_pageviews,
             coalesce(sum(conversions), 0)::BIGINT AS total_conversions,
             coalesce(sum(revenue), 0)::DOUBLE AS total_revenue,
             100.0 * sum(CASE WHEN bounce THEN sessions ELSE 0 END) / nullif(sum(sessions), 0) AS bounce_rate_pct,
             100.0 * sum(conversions) / nullif(sum(sessions), 0) AS cvr_pct,
             count(DISTINCT session_date) AS days FROM sessions),
c AS (SELECT channel_grouping AS v FROM sessions WHERE channel_grouping IS NOT NULL
      GROUP BY 1 ORDER BY sum(sessions) DESC, v LIMIT 1),
l AS (SELECT {sql_url_path('landing_page')} AS v FROM sessions WHERE landing_page IS NOT NULL
      GROUP BY 1 ORDER BY sum(sessions) DESC, v LIMIT 1),
d AS (SELECT device_category AS v FROM sessions WHERE device_category IS NOT NULL
      GROUP BY 1 ORDER BY sum(sessions) DESC, v LIMIT 1)
SELECT total_sessions, total_new_users, total_pageviews, total_conversions, total_revenue,
       bounce_rate_pct, cvr_pct, (SELECT v FROM c) AS top_channel,
       (SELECT v FROM l) AS top_landing_page, (SELECT v FROM d) AS top_device, days
FROM t
"""

# ------------------------------------------------------------------ geo / quality / landing

def geo_conversion_ratio_of(s: DataFrame) -> DataFrame:
    """Per country conversion and bounce rates from session weights."""
    g = s.where(C("country").isNotNull()).groupBy("country").agg(
        F.sum("sessions").cast("long").alias("sessions"),
        F.sum("conversions").cast("long").alias("conversions"),
        F.sum("revenue").alias("revenue"),
        pct(F.sum(bounced_weight()), F.sum("sessions")).alias("bounce_rate_pct"),
        F.avg("session_duration_s").alias("avg_session_duration"))
    return g.select("country", "sessions", "conversions", "revenue",
                    pct(C("conversions"), C("sessions")).alias("cvr_pct"),
                    "bounce_rate_pct", "avg_session_duration")


def geo_conversion_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country conversion and bounce rates (no day-level fan-out)."""
    return geo_conversion_ratio_of(sessions(spark, data_dir))


GEO_CONVERSION_RATIO_SQL = f"""
WITH {SESSIONS_SQL}
SELECT country, sum(sessions)::BIGINT AS sessions, sum(conversions)::BIGINT AS conversions,
       sum(revenue) AS revenue, 100.0 * sum(conversions) / sum(sessions) AS cvr_pct,
       100.0 * sum(CASE WHEN bounce THEN sessions ELSE 0 END) / sum(sessions) AS bounce_rate_pct,
       avg(session_duration_s) AS avg_session_duration
FROM sessions WHERE country IS NOT NULL GROUP BY country
"""


def session_quality_by_channel_of(s: DataFrame) -> DataFrame:
    """Per channel share of high- and low-quality session rows (unweighted)."""
    dur = F.coalesce(C("session_duration_s"), F.lit(0.0))
    high = (dur > 180) & ~C("bounce")
    low = (dur < 30) | C("bounce")
    g = s.groupBy(C("channel_grouping").alias("channel")).agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.count_if(high).alias("high_quality"), F.count_if(low).alias("low_quality"))
    return g.select("channel", "total_sessions", "high_quality", "low_quality",
                    pct(C("high_quality"), C("total_sessions")).alias("high_quality_pct"),
                    pct(C("low_quality"), C("total_sessions")).alias("low_quality_pct"))


def session_quality_by_channel(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Share of high- and low-quality sessions per channel; ``filters`` as in :func:`build_filter`."""
    return session_quality_by_channel_of(sessions(spark, data_dir).where(build_filter(**filters)))


SESSION_QUALITY_BY_CHANNEL_SQL = f"""
WITH {SESSIONS_SQL},
g AS (SELECT channel_grouping AS channel, count(*) AS total_sessions,
             count(*) FILTER (WHERE session_duration_s > 180 AND NOT bounce) AS high_quality,
             count(*) FILTER (WHERE session_duration_s < 30 OR bounce) AS low_quality
      FROM sessions GROUP BY 1)
SELECT *, 100.0 * high_quality / total_sessions AS high_quality_pct,
       100.0 * low_quality / total_sessions AS low_quality_pct FROM g
"""


def conversion_by_landing_page_of(s: DataFrame, min_sessions: int = 10) -> DataFrame:
    """Per landing path with at least ``min_sessions`` session weight."""
    g = s.where("landing_page IS NOT NULL").groupBy(
        F.expr(url_path_sql("landing_page")).alias("landing_path")).agg(*sql(
            "CAST(sum(sessions) AS BIGINT) AS sessions",
            "CAST(sum(conversions) AS BIGINT) AS conversions", "sum(revenue) AS revenue",
            f"{BOUNCE_PCT} AS bounce_rate_pct"))
    return g.where(C("sessions") >= min_sessions).selectExpr(
        "landing_path", "sessions", "conversions", "revenue",
        "try_divide(conversions * 100.0D, sessions) AS cvr_pct",
        "try_divide(revenue, sessions) AS revenue_per_session", "bounce_rate_pct")


def conversion_by_landing_page(spark: SparkSession, data_dir: str,
                               min_sessions: int = 10) -> DataFrame:
    """Sessions, conversions, conversion rate and revenue per landing page."""
    return conversion_by_landing_page_of(sessions(spark, data_dir), min_sessions)


CONVERSION_BY_LANDING_PAGE_SQL = f"""
WITH {SESSIONS_SQL},
g AS (SELECT {sql_url_path('landing_page')} AS landing_path, sum(sessions)::BIGINT AS sessions,
             sum(conversions)::BIGINT AS conversions, sum(revenue) AS revenue,
             sum(CASE WHEN bounce THEN sessions ELSE 0 END) AS b
      FROM sessions WHERE landing_page IS NOT NULL GROUP BY 1)
SELECT landing_path, sessions, conversions, revenue, 100.0 * conversions / sessions AS cvr_pct,
       revenue / sessions AS revenue_per_session, 100.0 * b / sessions AS bounce_rate_pct
FROM g WHERE sessions >= 10
"""


def conversion_rate_trends_of(s: DataFrame) -> DataFrame:
    """Weekly and monthly conversion rate with change from the previous period.

    Both grains come from one aggregate over (grain, period) rows produced by
    exploding each session row into its week and its month.
    """
    periods = F.array(
        F.struct(F.lit("week").alias("grain"), week_start(C("session_date")).alias("period_start")),
        F.struct(F.lit("month").alias("grain"), month_start(C("session_date")).alias("period_start")))
    g = s.select(F.explode(periods).alias("p"), "sessions", "conversions").groupBy(
        "p.grain", "p.period_start").agg(
        F.sum("sessions").cast("long").alias("sessions"),
        F.sum("conversions").cast("long").alias("conversions"))
    g = g.withColumn("cvr_pct", pct(C("conversions"), C("sessions")))
    w = Window.partitionBy("grain").orderBy("period_start")
    g = g.withColumn("prev_cvr_pct", F.lag("cvr_pct").over(w))
    return g.withColumn("change_ppt", C("cvr_pct") - C("prev_cvr_pct"))


def conversion_rate_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly and monthly conversion rate with change in percentage points."""
    return conversion_rate_trends_of(sessions(spark, data_dir))


CONVERSION_RATE_TRENDS_SQL = f"""
WITH {SESSIONS_SQL},
p AS (SELECT 'week' AS grain, date_trunc('week', session_date)::DATE AS period_start, sessions, conversions FROM sessions
      UNION ALL SELECT 'month', date_trunc('month', session_date)::DATE, sessions, conversions FROM sessions),
g AS (SELECT grain, period_start, sum(sessions)::BIGINT AS sessions, sum(conversions)::BIGINT AS conversions,
             100.0 * sum(conversions) / sum(sessions) AS cvr_pct FROM p GROUP BY 1, 2)
SELECT *, lag(cvr_pct) OVER (PARTITION BY grain ORDER BY period_start) AS prev_cvr_pct,
       cvr_pct - lag(cvr_pct) OVER (PARTITION BY grain ORDER BY period_start) AS change_ppt
FROM g
"""


def revenue_by_channel_of(s: DataFrame) -> DataFrame:
    """Revenue, AOV and revenue per session per (channel, device)."""
    g = s.groupBy(C("channel_grouping").alias("channel"), "device_category").agg(*sql(
        "CAST(sum(sessions) AS BIGINT) AS sessions",
        "CAST(sum(conversions) AS BIGINT) AS conversions", "sum(revenue) AS revenue"))
    g = with_share(g, "revenue", "revenue_share_pct")
    return g.selectExpr("channel", "device_category", "sessions", "conversions", "revenue",
                        "try_divide(revenue, conversions) AS aov",
                        "try_divide(revenue, sessions) AS revenue_per_session", "revenue_share_pct")


def revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, conversions, AOV and revenue per session per channel and device."""
    return revenue_by_channel_of(sessions(spark, data_dir))


REVENUE_BY_CHANNEL_SQL = f"""
WITH {SESSIONS_SQL},
g AS (SELECT channel_grouping AS channel, device_category, sum(sessions)::BIGINT AS sessions,
             sum(conversions)::BIGINT AS conversions, sum(revenue) AS revenue FROM sessions GROUP BY 1, 2)
SELECT channel, device_category, sessions, conversions, revenue,
       CASE WHEN conversions <> 0 THEN revenue / conversions END AS aov,
       revenue / sessions AS revenue_per_session,
       CASE WHEN sum(revenue) OVER () <> 0 THEN 100.0 * revenue / sum(revenue) OVER () END AS revenue_share_pct
FROM g
"""


def approx_top_landing_pages_of(s: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` landing paths by session weight.

    The weight per path is an exact grouped sum: with map-side partial
    aggregation it costs one shuffle of (path, partial sum) pairs, which is
    cheaper than merging sketches and has zero error.
    """
    g = s.where(C("landing_page").isNotNull()).groupBy(
        url_path(C("landing_page")).alias("landing_path")).agg(
        F.sum("sessions").cast("long").alias("est_sessions"))
    return g.orderBy(C("est_sessions").desc(), C("landing_path")).limit(k)


def approx_top_landing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 landing paths by session weight over the whole export."""
    return approx_top_landing_pages_of(sessions(spark, data_dir))



PERIOD_COMPARISON_SQL = f"""
WITH {SESSIONS_SQL},
b AS (SELECT max(session_date) - 29 AS cs, max(session_date) AS ce, max(session_date) - 59 AS ps,
             max(session_date) - 30 AS pe FROM sessions),
v AS (SELECT sum(CASE WHEN session_date BETWEEN cs AND ce THEN sessions END)::DOUBLE AS c_s,
             sum(CASE WHEN session_date BETWEEN ps AND pe THEN sessions END)::DOUBLE AS p_s,
             sum(CASE WHEN session_date BETWEEN cs AND ce THEN new_users END)::DOUBLE AS c_n,
             sum(CASE WHEN session_date BETWEEN ps AND pe THEN new_users END)::DOUBLE AS p_n,
             sum(CASE WHEN session_date BETWEEN cs AND ce THEN pageviews END)::DOUBLE AS c_p,
             sum(CASE WHEN session_date BETWEEN ps AND pe THEN pageviews END)::DOUBLE AS p_p,
             sum(CASE WHEN session_date BETWEEN cs AND ce THEN conversions END)::DOUBLE AS c_c,
             sum(CASE WHEN session_date BETWEEN ps AND pe THEN conversions END)::DOUBLE AS p_c,
             sum(CASE WHEN session_date BETWEEN cs AND ce THEN revenue END)::DOUBLE AS c_r,
             sum(CASE WHEN session_date BETWEEN ps AND pe THEN revenue END)::DOUBLE AS p_r,
             sum(CASE WHEN session_date BETWEEN cs AND ce AND bounce THEN sessions END)::DOUBLE AS c_b,
             sum(CASE WHEN session_date BETWEEN ps AND pe AND bounce THEN sessions END)::DOUBLE AS p_b
      FROM sessions, b),
m AS (SELECT 'sessions' AS metric, c_s AS cur, p_s AS prev FROM v
      UNION ALL SELECT 'new_users', c_n, p_n FROM v UNION ALL SELECT 'pageviews', c_p, p_p FROM v
      UNION ALL SELECT 'conversions', c_c, p_c FROM v UNION ALL SELECT 'revenue', c_r, p_r FROM v
      UNION ALL SELECT 'bounce_rate_pct', 100.0 * c_b / nullif(c_s, 0), 100.0 * p_b / nullif(p_s, 0) FROM v
      UNION ALL SELECT 'cvr_pct', 100.0 * c_c / nullif(c_s, 0), 100.0 * p_c / nullif(p_s, 0) FROM v)
SELECT metric, cur AS current, prev AS previous,
       CASE WHEN prev IS NULL OR prev = 0 THEN 0.0 ELSE (cur - prev) * 100.0 / prev END AS change_pct
FROM m
"""

APPROX_TOP_LANDING_PAGES_SQL = f"""
WITH {SESSIONS_SQL}
SELECT {sql_url_path('landing_page')} AS landing_path, sum(sessions)::BIGINT AS est_sessions
FROM sessions WHERE landing_page IS NOT NULL GROUP BY 1 ORDER BY est_sessions DESC, landing_path LIMIT 20
"""
