"""Visitor behaviour reports over browser events: page engagement, scroll
depth, transitions, exits, session lengths, funnels and conversions.

Events are one row per event_id among passing beacons. Per-session logic
either reduces a session to one row with ``min_by``/``max_by`` (aggregates
that combine map-side) or uses a window partitioned by session_id — a
session is a bounded group, and rows without a session are excluded first so
no null key collects into one task. The shared hot client has many
ordinary-sized sessions, so session-keyed work does not skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sitepulse.functions.calendar import iso_dow, utc_date, utc_wall
from sitepulse.functions.metrics import pct
from sitepulse.operators.ranking import top_k_per_group
from sitepulse.plans.feeds import EVENTS_SQL, REQUESTS_SQL, events, requests
from sitepulse.plans.requests import weekday_hour_grid

C = F.col


def is_type(name: str) -> Column:
    return C("event_type") == name


def session_pageviews(e: DataFrame) -> DataFrame:
    """Pageview events that belong to a session."""
    return e.where(is_type("pageview") & C("session_id").isNotNull())


# Width of the time slices a session is cut into for ordered work.
SLICE_US = 3_600_000_000


def with_next_pageview(pv: DataFrame) -> DataFrame:
    """Each pageview with the path of the session's next pageview (by time,
    then event id), or null for the session's last one.

    Ordered work is done per (session, hour slice), so a session holding a
    large share of all events is spread over its hours; the next pageview of
    a slice's last pageview is the first pageview of the session's next
    non-empty slice, found over one summary row per slice.
    """
    x = pv.selectExpr("session_id", "event_timestamp", "event_id", "path",
                      f"unix_micros(event_timestamp) - unix_micros(event_timestamp) % {SLICE_US} AS _slice")
    local = x.selectExpr(
        "*", "lead(path) OVER (PARTITION BY session_id, _slice ORDER BY event_timestamp, event_id) AS _next")
    firsts = x.groupBy("session_id", "_slice").agg(
        F.expr("min_by(path, struct(event_timestamp, event_id)) AS _first_path")).selectExpr(
        "session_id", "_slice",
        "lead(_first_path) OVER (PARTITION BY session_id ORDER BY _slice) AS _next_slice_first")
    j = local.join(firsts, on=["session_id", "_slice"], how="left")
    return j.selectExpr("session_id", "event_timestamp", "event_id", "path",
                        "coalesce(_next, _next_slice_first) AS next_path")


# ------------------------------------------------------------------ page_behavior

def page_behavior_of(r: DataFrame, e: DataFrame) -> DataFrame:
    """Per request path: server stats, browser engagement stats, score.

    Both sides are reduced to one row per path before the join. Expressions
    are SQL text: one parse each instead of one call per operator.
    """
    server = r.groupBy("path").agg(*[F.expr(x) for x in (
        "count(1) AS total_requests",
        "count_if(status_code = 200) AS ok_count",
        "count_if(status_code BETWEEN 400 AND 599) AS error_count",
        "avg(response_time_ms) AS avg_response_ms",
        "coalesce(sum(response_size), 0) / 1048576.0D AS total_mb_served")])
    browser = e.groupBy("path").agg(*[F.expr(x) for x in (
        "count(1) AS e_total",
        "count_if(event_type = 'click') AS e_clicks",
        "count_if(event_type = 'scroll') AS e_scrolls",
        "count_if(event_type = 'pageview') AS e_pageviews",
        "count_if(event_type = 'form_submit') AS e_forms",
        "avg(CASE WHEN event_type = 'scroll' THEN scroll_depth * 100.0 END) AS avg_scroll_depth_pct")])
    rate = ("coalesce(CASE WHEN coalesce(e_total, 0) <> 0 THEN "
            "(coalesce(e_clicks, 0) + coalesce(e_forms, 0)) * 100.0D / e_total END, 0.0)")
    return server.join(browser, on="path", how="left").selectExpr(
        "path", "total_requests", "ok_count", "error_count",
        "CASE WHEN total_requests <> 0 THEN error_count * 100.0D / total_requests END AS error_rate_pct",
        "avg_response_ms", "total_mb_served",
        "coalesce(e_total, 0) AS total_events", "coalesce(e_clicks, 0) AS clicks",
        "coalesce(e_scrolls, 0) AS scrolls", "coalesce(e_pageviews, 0) AS pageviews",
        "coalesce(e_forms, 0) AS form_submits", "avg_scroll_depth_pct",
        f"{rate} AS engagement_rate_pct",
        f"0.5 * coalesce(avg_scroll_depth_pct, 0.0) / 100.0 + 0.5 * {rate} / 100.0 AS engagement_score")


def page_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page server stats joined with browser engagement and a score."""
    return page_behavior_of(requests(spark, data_dir), events(spark, data_dir))


PAGE_BEHAVIOR_SQL = f"""
WITH {REQUESTS_SQL}, {EVENTS_SQL},
sv AS (SELECT path, count(*) AS total_requests, count(*) FILTER (WHERE status_code = 200) AS ok_count,
              count(*) FILTER (WHERE status_code BETWEEN 400 AND 599) AS error_count,
              avg(response_time_ms) AS avg_response_ms, coalesce(sum(response_size), 0) / 1048576.0 AS total_mb_served
       FROM requests GROUP BY path),
ev AS (SELECT path, count(*) AS t, count(*) FILTER (WHERE event_type = 'click') AS c,
              count(*) FILTER (WHERE event_type = 'scroll') AS s, count(*) FILTER (WHERE event_type = 'pageview') AS p,
              count(*) FILTER (WHERE event_type = 'form_submit') AS f,
              avg(CASE WHEN event_type = 'scroll' THEN scroll_depth * 100.0 END) AS sc
       FROM events GROUP BY path)
SELECT sv.path, total_requests, ok_count, error_count, 100.0 * error_count / total_requests AS error_rate_pct,
       avg_response_ms, total_mb_served, coalesce(t, 0) AS total_events, coalesce(c, 0) AS clicks,
       coalesce(s, 0) AS scrolls, coalesce(p, 0) AS pageviews, coalesce(f, 0) AS form_submits,
       sc AS avg_scroll_depth_pct,
       coalesce(100.0 * (coalesce(c, 0) + coalesce(f, 0)) / nullif(coalesce(t, 0), 0), 0) AS engagement_rate_pct,
       0.5 * coalesce(sc, 0) / 100 + 0.5 * coalesce(100.0 * (coalesce(c, 0) + coalesce(f, 0)) / nullif(coalesce(t, 0), 0), 0) / 100
         AS engagement_score
FROM sv LEFT JOIN ev ON sv.path = ev.path
"""

# ------------------------------------------------------------------ scroll_depth

def scroll_depth_of(e: DataFrame) -> DataFrame:
    """Per path scroll statistics and four depth buckets."""
    d = C("scroll_depth") * 100.0
    g = e.where(is_type("scroll") & C("scroll_depth").isNotNull()).groupBy("path").agg(
        F.count(F.lit(1)).alias("scroll_events"),
        F.avg(d).alias("avg_scroll_depth_pct"), F.min(d).alias("min_scroll_depth_pct"),
        F.max(d).alias("max_scroll_depth_pct"),
        F.count_if(d <= 25).alias("bucket_0_25"),
        F.count_if((d > 25) & (d <= 50)).alias("bucket_25_50"),
        F.count_if((d > 50) & (d <= 75)).alias("bucket_50_75"),
        F.count_if(d > 75).alias("bucket_75_100"))
    buckets = ["0_25", "25_50", "50_75", "75_100"]
    return g.select("*", *[pct(C(f"bucket_{b}"), C("scroll_events")).alias(f"pct_{b}")
                           for b in buckets])


def scroll_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page scroll-depth statistics and depth buckets."""
    return scroll_depth_of(events(spark, data_dir))


SCROLL_DEPTH_SQL = f"""
WITH {EVENTS_SQL},
g AS (SELECT path, count(*) AS scroll_events, avg(scroll_depth * 100.0) AS avg_scroll_depth_pct,
             min(scroll_depth * 100.0) AS min_scroll_depth_pct, max(scroll_depth * 100.0) AS max_scroll_depth_pct,
             count(*) FILTER (WHERE scroll_depth * 100.0 <= 25) AS bucket_0_25,
             count(*) FILTER (WHERE scroll_depth * 100.0 > 25 AND scroll_depth * 100.0 <= 50) AS bucket_25_50,
             count(*) FILTER (WHERE scroll_depth * 100.0 > 50 AND scroll_depth * 100.0 <= 75) AS bucket_50_75,
             count(*) FILTER (WHERE scroll_depth * 100.0 > 75) AS bucket_75_100
      FROM events WHERE event_type = 'scroll' AND scroll_depth IS NOT NULL GROUP BY path)
SELECT *, 100.0 * bucket_0_25 / scroll_events AS pct_0_25, 100.0 * bucket_25_50 / scroll_events AS pct_25_50,
       100.0 * bucket_50_75 / scroll_events AS pct_50_75, 100.0 * bucket_75_100 / scroll_events AS pct_75_100
FROM g
"""

# ------------------------------------------------------------------ engagement_events

def engagement_events_of(e: DataFrame) -> DataFrame:
    """Per path event mix, unique sessions and users, interaction rate."""
    g = e.groupBy("path").agg(*[F.expr(x) for x in (
        "count(1) AS total_events", "count_if(event_type = 'click') AS click_events",
        "count_if(event_type = 'scroll') AS scroll_events",
        "count_if(event_type = 'pageview') AS pageview_events",
        "count_if(event_type = 'form_submit') AS form_submit_events",
        "count(DISTINCT session_id) AS unique_sessions", "count(DISTINCT user_id) AS unique_users")])
    return g.selectExpr(
        "*", "(click_events + form_submit_events) * 100.0D / total_events AS interaction_rate_pct",
        "try_divide(CAST(total_events AS DOUBLE), unique_sessions) AS events_per_session")


def engagement_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page event mix, unique sessions/users and interaction rate."""
    return engagement_events_of(events(spark, data_dir))


ENGAGEMENT_EVENTS_SQL = f"""
WITH {EVENTS_SQL},
g AS (SELECT path, count(*) AS total_events, count(*) FILTER (WHERE event_type = 'click') AS click_events,
             count(*) FILTER (WHERE event_type = 'scroll') AS scroll_events,
             count(*) FILTER (WHERE event_type = 'pageview') AS pageview_events,
             count(*) FILTER (WHERE event_type = 'form_submit') AS form_submit_events,
             count(DISTINCT session_id) AS unique_sessions, count(DISTINCT user_id) AS unique_users
      FROM events GROUP BY path)
SELECT *, 100.0 * (click_events + form_submit_events) / total_events AS interaction_rate_pct,
       CASE WHEN unique_sessions <> 0 THEN total_events / unique_sessions END AS events_per_session FROM g
"""

# ------------------------------------------------------------------ page_transitions

def page_transitions_of(e: DataFrame, limit: int | None = 30) -> DataFrame:
    """Most frequent consecutive-pageview pairs within sessions."""
    pairs = with_next_pageview(session_pageviews(e)).where("next_path IS NOT NULL")
    g = pairs.groupBy(C("path").alias("source_path"), C("next_path").alias("target_path")).agg(
        F.count(F.lit(1)).alias("transitions"), F.countDistinct("session_id").alias("sessions"))
    g = g.orderBy(C("transitions").desc(), "source_path", "target_path")
    return g if limit is None else g.limit(limit)


def page_transitions(spark: SparkSession, data_dir: str, limit: int | None = 30) -> DataFrame:
    """Most frequent page-to-page transitions within sessions."""
    return page_transitions_of(events(spark, data_dir), limit)


PAGE_TRANSITIONS_SQL = f"""
WITH {EVENTS_SQL},
p AS (SELECT session_id, path, lead(path) OVER (PARTITION BY session_id ORDER BY event_timestamp, event_id) AS nxt
      FROM events WHERE event_type = 'pageview' AND session_id IS NOT NULL)
SELECT path AS source_path, nxt AS target_path, count(*) AS transitions, count(DISTINCT session_id) AS sessions
FROM p WHERE nxt IS NOT NULL GROUP BY 1, 2 ORDER BY transitions DESC, source_path, target_path LIMIT 30
"""

# ------------------------------------------------------------------ click_path_funnel

# Modelled purchase share of checkout sessions.
PURCHASE_SHARE_OF_CHECKOUT = 0.35


def click_path_funnel_of(e: DataFrame) -> DataFrame:
    """Distinct sessions with a home, product, cart and checkout pageview.

    Two-step: flags per session (grouped by session_id, combined map-side),
    then one global sum of the flags -- no per-stage distinct counts.
    """
    p = C("path")
    flags = session_pageviews(e).groupBy("session_id").agg(
        F.max((p == "/").cast("int")).alias("home"),
        F.max(p.startswith("/products").cast("int")).alias("product"),
        F.max((p == "/cart").cast("int")).alias("cart"),
        F.max((p == "/checkout").cast("int")).alias("checkout"))
    one = flags.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
                      for c in ("home", "product", "cart", "checkout")])
    purchase = F.round(C("checkout") * F.lit(PURCHASE_SHARE_OF_CHECKOUT).cast("decimal(4, 2)"), 0).cast("long")
    stages = [("home", C("home")), ("product", C("product")), ("cart", C("cart")),
              ("checkout", C("checkout")), ("purchase", purchase)]
    rows = [F.struct(F.lit(i + 1).alias("stage_order"), F.lit(n).alias("stage"),
                     v.alias("sessions"), pct(v, C("home")).alias("pct_of_first"))
            for i, (n, v) in enumerate(stages)]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def click_path_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop funnel of distinct sessions by page type with a modelled purchase."""
    return click_path_funnel_of(events(spark, data_dir))


CLICK_PATH_FUNNEL_SQL = f"""
WITH {EVENTS_SQL},
pv AS (SELECT * FROM events WHERE event_type = 'pageview' AND session_id IS NOT NULL),
t AS (SELECT count(DISTINCT session_id) FILTER (WHERE path = '/') AS h,
             count(DISTINCT session_id) FILTER (WHERE starts_with(path, '/products')) AS p,
             count(DISTINCT session_id) FILTER (WHERE path = '/cart') AS c,
             count(DISTINCT session_id) FILTER (WHERE path = '/checkout') AS k FROM pv),
s AS (SELECT 1 AS stage_order, 'home' AS stage, h AS sessions, h FROM t
      UNION ALL SELECT 2, 'product', p, h FROM t UNION ALL SELECT 3, 'cart', c, h FROM t
      UNION ALL SELECT 4, 'checkout', k, h FROM t
      UNION ALL SELECT 5, 'purchase', round(k * 0.35)::BIGINT, h FROM t)
SELECT stage_order, stage, sessions, CASE WHEN h <> 0 THEN 100.0 * sessions / h END AS pct_of_first FROM s
"""

# ------------------------------------------------------------------ session_duration_from_events

DURATION_BANDS = [("0-10s", 10), ("10-30s", 30), ("30-60s", 60), ("1-3min", 180),
                  ("3-10min", 600)]


def seconds_between(a: Column, b: Column) -> Column:
    return (F.unix_micros(b) - F.unix_micros(a)) / 1e6


def session_duration_from_events_of(e: DataFrame) -> DataFrame:
    """Sessions with >= 2 events by duration band (first to last event)."""
    per = e.where(C("session_id").isNotNull()).groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("event_timestamp").alias("t0"),
        F.max("event_timestamp").alias("t1")).where(C("n") >= 2)
    dur = seconds_between(C("t0"), C("t1"))
    band = None
    for name, bound in DURATION_BANDS:
        band = F.when(dur < bound, name) if band is None else band.when(dur < bound, name)
    band = band.otherwise("10min+")
    return per.select(band.alias("band"), dur.alias("d")).groupBy("band").agg(
        F.count(F.lit(1)).alias("sessions"), F.avg("d").alias("avg_duration_s"))


def session_duration_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session length from first to last event, in duration bands."""
    return session_duration_from_events_of(events(spark, data_dir))


SESSION_DURATION_FROM_EVENTS_SQL = f"""
WITH {EVENTS_SQL},
s AS (SELECT (epoch_us(max(event_timestamp)) - epoch_us(min(event_timestamp))) / 1e6 AS d
      FROM events WHERE session_id IS NOT NULL GROUP BY session_id HAVING count(*) >= 2)
SELECT CASE WHEN d < 10 THEN '0-10s' WHEN d < 30 THEN '10-30s' WHEN d < 60 THEN '30-60s'
            WHEN d < 180 THEN '1-3min' WHEN d < 600 THEN '3-10min' ELSE '10min+' END AS band,
       count(*) AS sessions, avg(d) AS avg_duration_s
FROM s GROUP BY 1
"""

# ------------------------------------------------------------------ exit and sticky pages

def exit_pages_of(e: DataFrame, min_pageviews: int = 10) -> DataFrame:
    """Exits per page (last pageview of a session) for pages with enough views."""
    pv = session_pageviews(e)
    exits = pv.groupBy("session_id").agg(
        F.max_by("path", F.struct("event_timestamp", "event_id")).alias("path")
    ).groupBy("path").agg(F.count(F.lit(1)).alias("exits"))
    views = pv.groupBy("path").agg(F.count(F.lit(1)).alias("pageviews"))
    j = views.where(C("pageviews") >= min_pageviews).join(exits, on="path", how="left")
    ex = F.coalesce(C("exits"), F.lit(0)).cast("long")
    return j.select("path", "pageviews", ex.alias("exits"), pct(ex, C("pageviews")).alias("exit_rate_pct"))


def exit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exits, pageviews and exit rate per page (>= 10 pageviews)."""
    return exit_pages_of(events(spark, data_dir))


EXIT_PAGES_SQL = f"""
WITH {EVENTS_SQL},
pv AS (SELECT * FROM events WHERE event_type = 'pageview' AND session_id IS NOT NULL),
x AS (SELECT arg_max(path, (event_timestamp, event_id)) AS path FROM pv GROUP BY session_id),
xc AS (SELECT path, count(*) AS exits FROM x GROUP BY path),
v AS (SELECT path, count(*) AS pageviews FROM pv GROUP BY path HAVING count(*) >= 10)
SELECT v.path, pageviews, coalesce(exits, 0) AS exits, 100.0 * coalesce(exits, 0) / pageviews AS exit_rate_pct
FROM v LEFT JOIN xc ON v.path = xc.path
"""


def sticky_pages_of(e: DataFrame, min_pageviews: int = 10) -> DataFrame:
    """Per page: pageviews followed by another pageview in the same session."""
    nxt = with_next_pageview(session_pageviews(e))
    g = nxt.groupBy("path").agg(
        F.count(F.lit(1)).alias("pageviews"), F.count_if(C("next_path").isNotNull()).alias("continued"),
        F.countDistinct("session_id").alias("sessions"))
    g = g.where(C("pageviews") >= min_pageviews)
    return g.withColumn("stickiness_pct", pct(C("continued"), C("pageviews")))


def sticky_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages whose visitors continue to another page in the session."""
    return sticky_pages_of(events(spark, data_dir))


STICKY_PAGES_SQL = f"""
WITH {EVENTS_SQL},
pv AS (SELECT session_id, path,
              lead(event_id) OVER (PARTITION BY session_id ORDER BY event_timestamp, event_id) IS NOT NULL AS has_next
       FROM events WHERE event_type = 'pageview' AND session_id IS NOT NULL)
SELECT path, count(*) AS pageviews, count(*) FILTER (WHERE has_next) AS continued,
       count(DISTINCT session_id) AS sessions,
       100.0 * count(*) FILTER (WHERE has_next) / count(*) AS stickiness_pct
FROM pv GROUP BY path HAVING count(*) >= 10
"""

# ------------------------------------------------------------------ conversions within sessions

def entry_to_conversion_flow_of(e: DataFrame, limit: int | None = 25) -> DataFrame:
    """(entry page, form-submit page) pairs over converting sessions."""
    s = e.where(C("session_id").isNotNull())
    entry = s.groupBy("session_id").agg(
        F.min_by("path", F.struct("event_timestamp", "event_id")).alias("entry_path"))
    # One row per session and page before the join, so a session with very many events stays small.
    submits = s.where(is_type("form_submit")).groupBy("session_id", C("path").alias("conversion_path")).agg(F.count(F.lit(1)).alias("submits"))
    j = submits.join(entry, on="session_id")
    g = j.groupBy("entry_path", "conversion_path").agg(
        F.sum("submits").alias("conversions"), F.count(F.lit(1)).alias("sessions"))
    g = g.orderBy(C("conversions").desc(), "entry_path", "conversion_path")
    return g if limit is None else g.limit(limit)


def entry_to_conversion_flow(spark: SparkSession, data_dir: str,
                             limit: int | None = 25) -> DataFrame:
    """Pairs of entry page and conversion page for converting sessions."""
    return entry_to_conversion_flow_of(events(spark, data_dir), limit)


ENTRY_TO_CONVERSION_FLOW_SQL = f"""
WITH {EVENTS_SQL},
en AS (SELECT session_id, arg_min(path, (event_timestamp, event_id)) AS entry_path
       FROM events WHERE session_id IS NOT NULL GROUP BY session_id),
f AS (SELECT session_id, path AS conversion_path FROM events
      WHERE event_type = 'form_submit' AND session_id IS NOT NULL)
SELECT entry_path, conversion_path, count(*) AS conversions, count(DISTINCT f.session_id) AS sessions
FROM f JOIN en ON f.session_id = en.session_id
GROUP BY 1, 2 ORDER BY conversions DESC, entry_path, conversion_path LIMIT 25
"""


def pages_before_first_submit_of(e: DataFrame) -> DataFrame:
    """Pageviews before the first form submit per converting session, by device.

    Pageviews are counted per session and hour. Earlier hours than that of the
    first submit count whole; only its own hour is compared row by row, so a
    session with a large share of all events is spread over its hours.
    """
    s = e.where(C("session_id").isNotNull())
    first = s.groupBy("session_id").agg(
        F.expr("min(CASE WHEN event_type = 'form_submit' THEN event_timestamp END) AS _first"),
        F.expr("min(device_type) AS device_type")).where("_first IS NOT NULL")
    hour = F.date_trunc("hour", C("event_timestamp")).alias("_hour")
    pv = s.where(is_type("pageview")).select("session_id", hour, "event_timestamp")
    submit = first.select("session_id", "_first", F.date_trunc("hour", C("_first")).alias("_first_hour"))
    whole = pv.groupBy("session_id", "_hour").agg(F.count(F.lit(1)).alias("n")).join(submit, "session_id").where("_hour < _first_hour").select("session_id", "n")
    last = pv.join(submit.withColumnRenamed("_first_hour", "_hour"), ["session_id", "_hour"]).where("event_timestamp < _first").select("session_id", F.lit(1).cast("long").alias("n"))
    before = whole.union(last).groupBy("session_id").agg(F.sum("n").alias("pages_before"))
    per = first.join(before, on="session_id", how="left").selectExpr(
        "session_id", "device_type", "coalesce(pages_before, 0) AS pages_before")
    return per.groupBy("device_type").agg(
        F.count(F.lit(1)).alias("converting_sessions"),
        F.avg("pages_before").alias("avg_pages_before"),
        F.percentile("pages_before", 0.5).alias("median_pages_before"),
        F.percentile("pages_before", 0.9).alias("p90_pages_before"))


def pages_before_first_submit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages viewed before the first form submit, by device type."""
    return pages_before_first_submit_of(events(spark, data_dir))


PAGES_BEFORE_FIRST_SUBMIT_SQL = f"""
WITH {EVENTS_SQL},
f AS (SELECT session_id, min(event_timestamp) AS t FROM events
      WHERE event_type = 'form_submit' AND session_id IS NOT NULL GROUP BY session_id),
per AS (SELECT f.session_id, count(*) FILTER (WHERE e.event_type = 'pageview' AND e.event_timestamp < f.t) AS pb,
               min(e.device_type) AS device_type
        FROM f JOIN events e ON e.session_id = f.session_id GROUP BY f.session_id)
SELECT device_type, count(*) AS converting_sessions, avg(pb) AS avg_pages_before,
       quantile_cont(pb, 0.5) AS median_pages_before, quantile_cont(pb, 0.9) AS p90_pages_before
FROM per GROUP BY device_type
"""


def micro_conversions_of(e: DataFrame) -> DataFrame:
    """Per event type: events, sessions and share of all sessions.

    One scan: a grouping-sets aggregate gives the per-type counts and the
    distinct sessions over all events together.
    """
    g = e.groupingSets([["event_type"], []], "event_type").agg(
        F.expr("count(1) AS events"), F.expr("count(DISTINCT session_id) AS sessions"),
        F.expr("grouping_id() AS gid"))
    g = g.withColumn("_all", F.max(F.when(C("gid") == 1, C("sessions"))).over(Window.partitionBy()))
    return g.where("gid = 0").selectExpr(
        "event_type",
        "CASE WHEN event_type = 'form_submit' THEN 'Form Submission' "
        "ELSE initcap(replace(event_type, '_', ' ')) END AS label",
        "events", "sessions", "try_divide(sessions * 100.0D, _all) AS session_rate_pct")


def micro_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of engagement events and the share of sessions doing each."""
    return micro_conversions_of(events(spark, data_dir))


MICRO_CONVERSIONS_SQL = f"""
WITH {EVENTS_SQL}
SELECT event_type, CASE WHEN event_type = 'form_submit' THEN 'Form Submission'
                        ELSE upper(left(replace(event_type, '_', ' '), 1)) || lower(substr(replace(event_type, '_', ' '), 2)) END AS label,
       count(*) AS events, count(DISTINCT session_id) AS sessions,
       100.0 * count(DISTINCT session_id) / (SELECT count(DISTINCT session_id) FROM events) AS session_rate_pct
FROM events GROUP BY event_type
"""


def conversions_by_hour_weekday_of(e: DataFrame) -> DataFrame:
    """Form submissions per (ISO weekday, UTC hour), all 168 cells."""
    wall = utc_wall(C("event_timestamp"))
    g = e.where(is_type("form_submit")).groupBy(
        iso_dow(wall).alias("day_of_week"), F.hour(wall).alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("submits"), F.countDistinct("session_id").alias("sessions"),
        F.sum("event_value").alias("total_value"))
    j = F.broadcast(weekday_hour_grid(e.sparkSession)).join(
        g, on=["day_of_week", "hour_of_day"], how="left")
    return j.select("day_of_week", "hour_of_day",
                    F.coalesce(C("submits"), F.lit(0)).cast("long").alias("submits"),
                    F.coalesce(C("sessions"), F.lit(0)).cast("long").alias("sessions"),
                    F.coalesce(C("total_value"), F.lit(0.0)).alias("total_value"))


def conversions_by_hour_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form submissions by UTC hour and ISO weekday."""
    return conversions_by_hour_weekday_of(events(spark, data_dir))


CONVERSIONS_BY_HOUR_WEEKDAY_SQL = f"""
WITH {EVENTS_SQL},
g AS (SELECT isodow(event_timestamp AT TIME ZONE 'UTC')::INT AS day_of_week,
             hour(event_timestamp AT TIME ZONE 'UTC')::INT AS hour_of_day, count(*) AS submits,
             count(DISTINCT session_id) AS sessions, sum(event_value) AS total_value
      FROM events WHERE event_type = 'form_submit' GROUP BY 1, 2),
grid AS (SELECT d::INT AS day_of_week, h::INT AS hour_of_day FROM range(1, 8) t(d), range(0, 24) u(h))
SELECT grid.day_of_week, grid.hour_of_day, coalesce(submits, 0) AS submits, coalesce(sessions, 0) AS sessions,
       coalesce(total_value, 0)::DOUBLE AS total_value
FROM grid LEFT JOIN g USING (day_of_week, hour_of_day)
"""


def approx_daily_unique_users_of(e: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Per UTC day: exact events, HyperLogLog sketch estimates of distinct
    users and sessions.

    The sketches (2^lg_config_k buckets, relative standard error about
    0.4 % at 16) merge map-side and stay exact while a day's distinct count
    is small, so every day's estimate is within a few tenths of a percent.
    """
    def est(col: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_config_k))

    return e.groupBy(utc_date(C("event_timestamp")).alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"), est("user_id").alias("approx_users"),
        est("session_id").alias("approx_sessions"))


def approx_daily_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users and sessions per day."""
    return approx_daily_unique_users_of(events(spark, data_dir))


def daily_event_kpis_of(e: DataFrame) -> DataFrame:
    """Per (UTC date, event type): events, distinct sessions and users, value."""
    return e.groupBy(utc_date(C("event_timestamp")).alias("event_date"), "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("session_id").alias("sessions"),
        F.countDistinct("user_id").alias("users"), F.sum("event_value").alias("total_value"))


DAILY_EVENT_KPIS_SQL = f"""
WITH {EVENTS_SQL}
SELECT (event_timestamp AT TIME ZONE 'UTC')::DATE AS event_date, event_type, count(*) AS events,
       count(DISTINCT session_id) AS sessions, count(DISTINCT user_id) AS users, sum(event_value) AS total_value
FROM events GROUP BY 1, 2
"""

# ------------------------------------------------------------------ related pages

def related_pages_of(e: DataFrame, min_shared: int = 5, n: int = 5) -> DataFrame:
    """The ``n`` pages that share most of their visits with each page.

    Similarity is the share of the visits to either page that see both. Pages with
    fewer than ``min_shared`` visits can't share so many and go first. Visits that
    saw the same pages are then one row with their number, so pairs are formed once
    per set of pages, however many visits have it.
    """
    seen = e.where(is_type("pageview") & C("session_id").isNotNull()).select("session_id", "path").distinct()
    visits = seen.groupBy("path").agg(F.count("*").alias("visits")).where(C("visits") >= min_shared)
    sets = seen.join(visits.select("path"), "path").groupBy("session_id").agg(F.array_sort(F.collect_list("path")).alias("paths")).where(F.size("paths") > 1)
    sets = sets.groupBy("paths").agg(F.count("*").alias("times"))
    first = sets.select("times", "paths", F.posexplode("paths").alias("at", "a"))
    pairs = first.select("times", "a", F.explode(F.expr("slice(paths, at + 2, size(paths))")).alias("b")).groupBy("a", "b").agg(
        F.sum("times").alias("shared_sessions")).where(C("shared_sessions") >= min_shared)
    a, b = (visits.select(C("path").alias(x), C("visits").alias(f"visits_{x}")) for x in "ab")
    either = C("visits_a") + C("visits_b") - C("shared_sessions")
    tied = pairs.join(a, "a").join(b, "b").withColumn("similarity", C("shared_sessions") / either)
    both = F.explode(F.array(F.struct(C("a").alias("path"), C("b").alias("related_path")), F.struct(C("b").alias("path"), C("a").alias("related_path"))))
    ways = tied.select(both.alias("way"), "shared_sessions", "similarity").select("way.*", "shared_sessions", "similarity")
    best = top_k_per_group(ways, ["path"], [C("similarity").desc(), C("shared_sessions").desc(), C("related_path")], n)
    return best.select("path", C("_rank").alias("position"), "related_path", "shared_sessions", "similarity")


def related_pages(spark: SparkSession, data_dir: str, min_shared: int = 5) -> DataFrame:
    """Pages to offer next to each page, by the visits they share."""
    return related_pages_of(events(spark, data_dir), min_shared)


RELATED_PAGES_SQL = f"""
WITH {EVENTS_SQL},
v AS (SELECT DISTINCT session_id, path FROM events WHERE event_type = 'pageview' AND session_id IS NOT NULL),
n AS (SELECT path, count(*) AS visits FROM v GROUP BY path),
p AS (SELECT a.path, b.path AS related_path, count(*) AS shared_sessions
      FROM v a JOIN v b ON a.session_id = b.session_id AND a.path <> b.path GROUP BY ALL HAVING count(*) >= 5),
s AS (SELECT p.*, shared_sessions / (x.visits + y.visits - shared_sessions) AS similarity
      FROM p JOIN n x ON x.path = p.path JOIN n y ON y.path = p.related_path)
SELECT path, row_number() OVER (PARTITION BY path ORDER BY similarity DESC, shared_sessions DESC, related_path)::INT AS position,
       related_path, shared_sessions, similarity
FROM s QUALIFY position <= 5
"""
