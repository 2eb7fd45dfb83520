"""SEO and content reports over the crawler snapshots, joined with organic
search sessions where a report needs traffic.

Most reports start from the latest crawl per normalised URL (a grouped
``max_by``, see :func:`sitepulse.plans.feeds.latest_crawls`). Page-level
traffic is first reduced to one row per landing path, so every join here is
between two path-keyed aggregates. Medians are exact ``percentile`` over
the per-page frame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.functions.calendar import utc_date
from sitepulse.functions.metrics import pct
from sitepulse.functions.urls import has_scheme_host, normalise_url, url_path, url_path_sql
from sitepulse.operators.ranking import latest_per_key, top_k_per_group
from sitepulse.plans.feeds import (
    EVENTS_SQL, SESSIONS_SQL, crawls, events, latest_crawls_sql, sessions, sql_normalise_url, sql_url_path,
)
from sitepulse.plans.traffic import bounced_weight
from sitepulse.sources.raw import read_table

C = F.col

ORGANIC_CHANNEL = "Organic Search"


def blank(c: Column) -> Column:
    """Null or empty after trimming."""
    return c.isNull() | (F.trim(c) == "")


def organic_by_path(s: DataFrame) -> DataFrame:
    """Organic Search sessions per landing path (one row per path)."""
    return s.where(f"channel_grouping = '{ORGANIC_CHANNEL}' AND landing_page IS NOT NULL").groupBy(
        F.expr(url_path_sql("landing_page")).alias("page_path")).agg(*[F.expr(x) for x in (
            "CAST(sum(sessions) AS BIGINT) AS organic_sessions",
            "CAST(sum(pageviews) AS BIGINT) AS organic_pageviews",
            "avg(session_duration_s) AS avg_session_duration_s",
            "CAST(sum(CASE WHEN bounce THEN sessions ELSE 0 END) AS BIGINT) AS organic_bounces")])


ORGANIC_BY_PATH_SQL = f"""
organic AS (SELECT {sql_url_path('landing_page')} AS page_path, sum(sessions)::BIGINT AS organic_sessions,
                   sum(pageviews)::BIGINT AS organic_pageviews, avg(session_duration_s) AS avg_session_duration_s,
                   sum(CASE WHEN bounce THEN sessions ELSE 0 END)::BIGINT AS organic_bounces
            FROM sessions WHERE channel_grouping = 'Organic Search' AND landing_page IS NOT NULL GROUP BY 1)
"""


def with_organic(pages: DataFrame, s: DataFrame) -> DataFrame:
    """Attach organic session metrics of each page's path (0 when none)."""
    j = pages.withColumn("page_path", F.expr(url_path_sql("url"))).join(
        organic_by_path(s), on="page_path", how="left")
    keep = [c for c in pages.columns]
    return j.selectExpr(*keep, *[f"CAST(coalesce({c}, 0) AS BIGINT) AS {c}" for c in (
        "organic_sessions", "organic_pageviews", "organic_bounces")],
        "coalesce(avg_session_duration_s, 0.0) AS avg_session_duration_s")


# ------------------------------------------------------------------ seo_overview

def content_length_band(wc: Column) -> Column:
    return (F.when(wc.isNull(), None).when(wc < 300, "thin (<300)").when(wc < 700, "short (300-699)")
            .when(wc < 1500, "medium (700-1499)").otherwise("long (1500+)"))


def seo_overview_of(latest: DataFrame, s: DataFrame) -> DataFrame:
    """Latest crawl per page with content band and organic landing metrics."""
    pages = latest.select("url", "scraped_at", "title", "meta_description", "word_count")
    j = with_organic(pages, s)
    return j.select("url", "scraped_at", "title", "meta_description",
                    blank(C("meta_description")).alias("missing_meta_description"), "word_count",
                    content_length_band(C("word_count")).alias("content_length_band"),
                    "organic_sessions", "organic_pageviews", "avg_session_duration_s",
                    "organic_bounces")


def seo_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest crawl of each page with content band and organic sessions."""
    return seo_overview_of(crawls(spark, data_dir), sessions(spark, data_dir))


SEO_OVERVIEW_SQL = f"""
WITH {SESSIONS_SQL}, {latest_crawls_sql()}, {ORGANIC_BY_PATH_SQL}
SELECT url, scraped_at, title, meta_description, coalesce(trim(meta_description), '') = '' AS missing_meta_description,
       word_count, CASE WHEN word_count IS NULL THEN NULL WHEN word_count < 300 THEN 'thin (<300)'
                        WHEN word_count < 700 THEN 'short (300-699)' WHEN word_count < 1500 THEN 'medium (700-1499)'
                        ELSE 'long (1500+)' END AS content_length_band,
       coalesce(organic_sessions, 0) AS organic_sessions, coalesce(organic_pageviews, 0) AS organic_pageviews,
       coalesce(avg_session_duration_s, 0) AS avg_session_duration_s, coalesce(organic_bounces, 0) AS organic_bounces
FROM crawls LEFT JOIN organic ON {sql_url_path('crawls.url')} = organic.page_path
"""

# ------------------------------------------------------------------ keywords

# Words left out of keyword counts.
STOPWORDS = (
    "the,a,an,and,or,but,in,on,at,to,for,of,with,is,are,was,were,be,been,being,have,has,had,do,"
    "does,did,will,would,shall,should,may,might,can,could,not,no,nor,so,yet,both,either,neither,"
    "each,from,by,as,it,its,this,that,these,those,i,we,you,he,she,they,my,our,your,his,her,"
    "their,what,which,who,how,when,where,why,all,any,few,more,most,other,some,such,own,up,out,"
    "if,then,than,into,about,after,before,through"
).split(",")


def title_keywords_of(latest_ok: DataFrame, k: int = 15) -> DataFrame:
    """Top words of titles and meta descriptions (stopwords removed).

    Words are exploded per page, counted per (field, word) with one
    aggregate, and the per-field top ``k`` uses the two-stage top-k.
    """
    fields = F.array(
        F.struct(F.lit("title").alias("field"), C("title").alias("text")),
        F.struct(F.lit("meta_description").alias("field"), C("meta_description").alias("text")))
    per = latest_ok.select("url", F.explode(fields).alias("f")).select(
        "url", C("f.field").alias("field"),
        F.explode(F.regexp_extract_all(F.lower(C("f.text")), F.lit("([a-z]+)"), 1)).alias("word"))
    per = per.where((F.length("word") > 2) & ~C("word").isin(*STOPWORDS))
    g = per.groupBy("field", "word").agg(F.count(F.lit(1)).alias("occurrences"),
                                         F.countDistinct("url").alias("pages"))
    top = top_k_per_group(g, ["field"], [C("occurrences").desc(), C("word")], k,
                          spread_key=F.xxhash64("word"))
    return top.select("field", "word", "occurrences", "pages")


def title_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent title and meta-description words of latest crawls."""
    return title_keywords_of(crawls(spark, data_dir, only_ok=True))


TITLE_KEYWORDS_SQL = f"""
WITH {latest_crawls_sql(only_ok=True)},
f AS (SELECT url, 'title' AS field, title AS text FROM crawls
      UNION ALL SELECT url, 'meta_description', meta_description FROM crawls),
w AS (SELECT url, field, unnest(regexp_extract_all(lower(text), '[a-z]+')) AS word FROM f WHERE text IS NOT NULL),
g AS (SELECT field, word, count(*) AS occurrences, count(DISTINCT url) AS pages FROM w
      WHERE length(word) > 2 AND word NOT IN ({", ".join(f"'{w}'" for w in STOPWORDS)}) GROUP BY 1, 2)
SELECT field, word, occurrences, pages FROM g
QUALIFY row_number() OVER (PARTITION BY field ORDER BY occurrences DESC, word) <= 15
"""

# ------------------------------------------------------------------ duplicates

def duplicate_titles_of(latest: DataFrame) -> DataFrame:
    """Title / meta values shared by at least two latest crawls, with URLs.

    The URL list is part of the answer, so each group's list is built; it
    holds one entry per page sharing the value.
    """
    fields = F.array(
        F.struct(F.lit("title").alias("field"), F.trim(C("title")).alias("value")),
        F.struct(F.lit("meta_description").alias("field"), F.trim(C("meta_description")).alias("value")))
    v = latest.select("url", F.explode(fields).alias("f")).select("url", "f.field", "f.value").where(
        C("value").isNotNull() & (C("value") != ""))
    g = v.groupBy("field", "value").agg(F.count(F.lit(1)).alias("pages"),
                                        F.array_sort(F.collect_list("url")).alias("urls"))
    return g.where(C("pages") >= 2)


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of pages sharing the same title or meta description."""
    return duplicate_titles_of(crawls(spark, data_dir))


DUPLICATE_TITLES_SQL = f"""
WITH {latest_crawls_sql()},
v AS (SELECT url, 'title' AS field, trim(title) AS value FROM crawls
      UNION ALL SELECT url, 'meta_description', trim(meta_description) FROM crawls)
SELECT field, value, count(*) AS pages, list_sort(list(url)) AS urls FROM v
WHERE value IS NOT NULL AND value <> '' GROUP BY 1, 2 HAVING count(*) >= 2
"""

# ------------------------------------------------------------------ speed

def canonical_url(url: Column) -> Column:
    """Scheme and host lower-cased when present, trailing '/' removed."""
    return F.when(has_scheme_host(url), normalise_url(url)).otherwise(
        F.regexp_replace(F.trim(url), r"/+$", ""))


def severity_of_load(ms: Column) -> Column:
    return (F.when(ms > 5000, "critical").when(ms > 3000, "high").when(ms > 2000, "medium")
            .otherwise("ok"))


def slow_pages_of(raw: DataFrame) -> DataFrame:
    """Slowest successful crawl per URL and its severity grade."""
    rows = raw.where((C("http_status") == 200) & C("load_time_ms").isNotNull()).select(
        canonical_url(C("url")).alias("url"), "load_time_ms", "scraped_at")
    g = rows.groupBy("url").agg(
        F.max("load_time_ms").alias("slowest_load_ms"),
        F.max_by("scraped_at", F.struct("load_time_ms", "scraped_at")).alias("crawled_at"),
        F.count(F.lit(1)).alias("crawls"))
    return g.select("url", "slowest_load_ms", "crawled_at", "crawls",
                    (C("slowest_load_ms") > 2000).alias("over_limit"),
                    severity_of_load(C("slowest_load_ms")).alias("severity"))


def slow_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slowest crawl per page, flagged above 2000 ms with a severity."""
    return slow_pages_of(read_table(spark, data_dir, "page_crawls"))


SLOW_PAGES_SQL = f"""
WITH r AS (SELECT CASE WHEN {sql_normalise_url('url')} IS NOT NULL THEN {sql_normalise_url('url')}
                       ELSE regexp_replace(trim(url), '/+$', '') END AS url, load_time_ms, scraped_at
           FROM page_crawls WHERE http_status = 200 AND load_time_ms IS NOT NULL),
g AS (SELECT url, max(load_time_ms) AS slowest_load_ms, arg_max(scraped_at, (load_time_ms, scraped_at)) AS crawled_at,
             count(*) AS crawls FROM r GROUP BY url)
SELECT *, slowest_load_ms > 2000 AS over_limit,
       CASE WHEN slowest_load_ms > 5000 THEN 'critical' WHEN slowest_load_ms > 3000 THEN 'high'
            WHEN slowest_load_ms > 2000 THEN 'medium' ELSE 'ok' END AS severity FROM g
"""

_SH = r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]+"


def url_depth(url: Column) -> Column:
    """homepage / top_level / second_level / deep by path segments."""
    u = F.trim(url)
    return (F.when(u.rlike(_SH + r"/?$"), "homepage")
            .when(u.rlike(_SH + r"/[^/]+/?$"), "top_level")
            .when(u.rlike(_SH + r"/[^/]+/[^/]+/?$"), "second_level")
            .otherwise("deep"))


def page_depth_speed_of(raw: DataFrame) -> DataFrame:
    """Load-time statistics of successful crawls by URL depth."""
    lt = C("load_time_ms")
    rows = raw.where((C("http_status") == 200) & lt.isNotNull())
    return rows.groupBy(url_depth(C("url")).alias("depth")).agg(
        F.count(F.lit(1)).alias("page_count"), F.avg(lt).alias("avg_load_ms"),
        F.min(lt).cast("double").alias("min_load_ms"), F.max(lt).cast("double").alias("max_load_ms"),
        F.percentile(lt, 0.5).alias("median_load_ms"))


def page_depth_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl load-time statistics by URL depth."""
    return page_depth_speed_of(read_table(spark, data_dir, "page_crawls"))


PAGE_DEPTH_SPEED_SQL = rf"""
SELECT CASE WHEN regexp_matches(trim(url), '{_SH}/?$') THEN 'homepage'
            WHEN regexp_matches(trim(url), '{_SH}/[^/]+/?$') THEN 'top_level'
            WHEN regexp_matches(trim(url), '{_SH}/[^/]+/[^/]+/?$') THEN 'second_level' ELSE 'deep' END AS depth,
       count(*) AS page_count, avg(load_time_ms) AS avg_load_ms, min(load_time_ms)::DOUBLE AS min_load_ms,
       max(load_time_ms)::DOUBLE AS max_load_ms, quantile_cont(load_time_ms, 0.5) AS median_load_ms
FROM page_crawls WHERE http_status = 200 AND load_time_ms IS NOT NULL GROUP BY 1
"""

# ------------------------------------------------------------------ scores and issues

def content_score_of(latest_ok: DataFrame, keep: tuple[str, ...] = ("url",)) -> DataFrame:
    """0-100 content score from words, meta, internal links and speed
    (``keep``: columns carried over from the crawl rows)."""
    wc = F.coalesce(C("word_count"), F.lit(0)).cast("double")
    links = F.coalesce(C("internal_links"), F.lit(0)).cast("double")
    lt = F.coalesce(C("load_time_ms"), F.lit(3000)).cast("double")
    word = F.least(F.lit(40.0), F.greatest(F.lit(0.0), (wc - 300) / 1700 * 40))
    meta = F.when(blank(C("meta_description")), F.lit(0.0)).otherwise(F.lit(20.0))
    link = F.least(F.lit(20.0), links / 10 * 20)
    speed = F.greatest(F.lit(0.0), F.least(F.lit(20.0), (3000 - lt) / 2500 * 20))
    return latest_ok.select(*keep, word.alias("word_score"), meta.alias("meta_score"),
                            link.alias("link_score"), speed.alias("speed_score"),
                            (word + meta + link + speed).alias("content_score"))


def content_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Composite 0-100 content score of each page's latest crawl."""
    return content_score_of(crawls(spark, data_dir, only_ok=True))


CONTENT_SCORE_SQL = f"""
WITH {latest_crawls_sql(only_ok=True)},
s AS (SELECT url, least(40.0, greatest(0.0, (coalesce(word_count, 0) - 300) / 1700.0 * 40)) AS word_score,
             CASE WHEN coalesce(trim(meta_description), '') = '' THEN 0.0 ELSE 20.0 END AS meta_score,
             least(20.0, coalesce(internal_links, 0) / 10.0 * 20) AS link_score,
             greatest(0.0, least(20.0, (3000 - coalesce(load_time_ms, 3000)) / 2500.0 * 20)) AS speed_score
      FROM crawls)
SELECT *, word_score + meta_score + link_score + speed_score AS content_score FROM s
"""

HEALTH_ISSUES = ["missing meta description", "low word count", "slow load", "http error",
                 "orphan page"]


def content_health_issues_of(latest: DataFrame) -> DataFrame:
    """Issue list and grade of each page's latest crawl."""
    checks = [
        blank(C("meta_description")),
        C("word_count").isNull() | (C("word_count") < 300),
        C("load_time_ms") > 2000,
        C("http_status").isNotNull() & (C("http_status") != 200),
        C("internal_links").isNull() | (C("internal_links") == 0),
    ]
    issues = F.filter(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n))
                                for c, n in zip(checks, HEALTH_ISSUES)]), lambda x: x.isNotNull())
    out = latest.select("url", issues.alias("issues"))
    n = F.size("issues")
    return out.select("url", "issues", n.cast("int").alias("issue_count"),
                      F.when(n == 0, "healthy").when(n == 1, "needs work").otherwise("issues")
                      .alias("grade"))


def content_health_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content problems of each page's latest crawl and a grade."""
    return content_health_issues_of(crawls(spark, data_dir))


CONTENT_HEALTH_ISSUES_SQL = f"""
WITH {latest_crawls_sql()},
i AS (SELECT url, list_filter([CASE WHEN coalesce(trim(meta_description), '') = '' THEN 'missing meta description' END,
                               CASE WHEN word_count IS NULL OR word_count < 300 THEN 'low word count' END,
                               CASE WHEN load_time_ms > 2000 THEN 'slow load' END,
                               CASE WHEN http_status IS NOT NULL AND http_status <> 200 THEN 'http error' END,
                               CASE WHEN internal_links IS NULL OR internal_links = 0 THEN 'orphan page' END],
                              lambda x: x IS NOT NULL) AS issues FROM crawls)
SELECT url, issues, len(issues)::INT AS issue_count,
       CASE len(issues) WHEN 0 THEN 'healthy' WHEN 1 THEN 'needs work' ELSE 'issues' END AS grade FROM i
"""

# ------------------------------------------------------------------ traffic vs content

def content_gap_quadrants_of(latest: DataFrame, s: DataFrame) -> DataFrame:
    """Traffic-versus-content quadrant per page, split at the medians."""
    pages = with_organic(latest.where(C("word_count").isNotNull()).select("url", "word_count"), s)
    med = pages.agg(F.percentile("word_count", 0.5).alias("_mw"),
                    F.percentile("organic_sessions", 0.5).alias("_ms"))
    j = pages.crossJoin(F.broadcast(med))
    hw, hs = C("word_count") > C("_mw"), C("organic_sessions") > C("_ms")
    quadrant = (F.when(hw & hs, "Star").when(hs, "Opportunity").when(hw, "Underperforming")
                .otherwise("Low priority"))
    return j.select("url", "word_count", "organic_sessions", quadrant.alias("quadrant"))


def content_gap_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page in a traffic-versus-content quadrant by medians."""
    return content_gap_quadrants_of(crawls(spark, data_dir), sessions(spark, data_dir))


CONTENT_GAP_QUADRANTS_SQL = f"""
WITH {SESSIONS_SQL}, {latest_crawls_sql()}, {ORGANIC_BY_PATH_SQL},
p AS (SELECT url, word_count, coalesce(organic_sessions, 0) AS organic_sessions
      FROM crawls LEFT JOIN organic ON {sql_url_path('crawls.url')} = organic.page_path
      WHERE word_count IS NOT NULL),
m AS (SELECT quantile_cont(word_count, 0.5) AS mw, quantile_cont(organic_sessions, 0.5) AS ms FROM p)
SELECT url, word_count, organic_sessions,
       CASE WHEN word_count > mw AND organic_sessions > ms THEN 'Star' WHEN organic_sessions > ms THEN 'Opportunity'
            WHEN word_count > mw THEN 'Underperforming' ELSE 'Low priority' END AS quadrant
FROM p, m
"""


def organic_landing_pages_of(s: DataFrame, raw_crawls: DataFrame) -> DataFrame:
    """Organic landing paths with session metrics and their latest crawl."""
    organic = s.where(F.lower(C("source")).contains("organic") | F.lower(C("medium")).contains("organic"))
    organic = organic.where(C("landing_page").isNotNull())
    g = organic.groupBy(url_path(C("landing_page")).alias("landing_path")).agg(
        F.sum("sessions").cast("long").alias("sessions"),
        F.sum("pageviews").cast("long").alias("pageviews"),
        F.sum("conversions").cast("long").alias("conversions"),
        pct(F.sum(bounced_weight()), F.sum("sessions")).alias("bounce_rate_pct"),
        F.avg("session_duration_s").alias("avg_session_duration"))
    by_path = latest_per_key(
        raw_crawls.select(url_path(C("url")).alias("landing_path"), "scraped_at", "load_time_ms",
                          "title", "word_count").where(C("landing_path").isNotNull()),
        ["landing_path"], [C("scraped_at"), C("load_time_ms")])
    j = g.join(by_path.select("landing_path", "title", "word_count"), on="landing_path", how="left")
    return j.select("landing_path", "sessions", "pageviews", "conversions", "bounce_rate_pct",
                    "avg_session_duration", "title", "word_count")


def organic_landing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organic-search landing pages with sessions, bounce, duration and crawl data."""
    return organic_landing_pages_of(sessions(spark, data_dir),
                                    read_table(spark, data_dir, "page_crawls"))


ORGANIC_LANDING_PAGES_SQL = f"""
WITH {SESSIONS_SQL},
g AS (SELECT {sql_url_path('landing_page')} AS landing_path, sum(sessions)::BIGINT AS sessions,
             sum(pageviews)::BIGINT AS pageviews, sum(conversions)::BIGINT AS conversions,
             100.0 * sum(CASE WHEN bounce THEN sessions ELSE 0 END) / sum(sessions) AS bounce_rate_pct,
             avg(session_duration_s) AS avg_session_duration
      FROM sessions WHERE (lower(source) LIKE '%organic%' OR lower(medium) LIKE '%organic%')
        AND landing_page IS NOT NULL GROUP BY 1),
c AS (SELECT {sql_url_path('url')} AS landing_path, title, word_count FROM page_crawls
      WHERE url IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY {sql_url_path('url')}
                                 ORDER BY scraped_at DESC NULLS LAST, load_time_ms DESC NULLS LAST) = 1)
SELECT g.*, c.title, c.word_count FROM g LEFT JOIN c ON g.landing_path = c.landing_path
"""


def content_freshness_of(latest: DataFrame, s: DataFrame, as_of=None) -> DataFrame:
    """Crawl age, freshness label and refresh priority per page.

    ``as_of`` defaults to the latest crawl date in the data.
    """
    pages = with_organic(latest.where(C("scraped_at").isNotNull()).select("url", "scraped_at"), s)
    if as_of is None:
        ref = latest.agg(F.max(utc_date(C("scraped_at"))).alias("_as_of"))
    else:
        ref = latest.sparkSession.range(1).select(F.lit(as_of).cast("date").alias("_as_of"))
    j = pages.crossJoin(F.broadcast(ref))
    j = j.withColumn("days_since_crawl", F.datediff(C("_as_of"), utc_date(C("scraped_at"))))
    d = C("days_since_crawl")
    j = j.withColumn("freshness", F.when(d <= 7, "fresh").when(d <= 30, "recent").otherwise("stale"))
    med = j.agg(F.percentile("organic_sessions", 0.5).alias("_med"))
    j = j.crossJoin(F.broadcast(med))
    return j.select("url", "scraped_at", C("days_since_crawl").cast("int").alias("days_since_crawl"),
                    "freshness", "organic_sessions",
                    ((C("freshness") == "stale") & (C("organic_sessions") >= C("_med")))
                    .alias("refresh_priority"))


def content_freshness(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Age and freshness of each page's latest crawl, with refresh priority."""
    return content_freshness_of(crawls(spark, data_dir), sessions(spark, data_dir), as_of)


CONTENT_FRESHNESS_SQL = f"""
WITH {SESSIONS_SQL}, {latest_crawls_sql()}, {ORGANIC_BY_PATH_SQL},
a AS (SELECT max((scraped_at AT TIME ZONE 'UTC')::DATE) AS as_of FROM crawls),
p AS (SELECT url, scraped_at, (a.as_of - (scraped_at AT TIME ZONE 'UTC')::DATE)::INT AS days_since_crawl,
             coalesce(organic_sessions, 0) AS organic_sessions
      FROM crawls LEFT JOIN organic ON {sql_url_path('crawls.url')} = organic.page_path, a
      WHERE scraped_at IS NOT NULL),
m AS (SELECT quantile_cont(organic_sessions, 0.5) AS med FROM p)
SELECT url, scraped_at, days_since_crawl,
       CASE WHEN days_since_crawl <= 7 THEN 'fresh' WHEN days_since_crawl <= 30 THEN 'recent' ELSE 'stale' END AS freshness,
       organic_sessions, days_since_crawl > 30 AND organic_sessions >= med AS refresh_priority
FROM p, m
"""


def link_analysis_of(latest: DataFrame) -> DataFrame:
    """Internal/external links, orphan and heavy-external flags, link grade."""
    il = F.coalesce(C("internal_links"), F.lit(0))
    return latest.select(
        "url", "internal_links", "external_links", (il == 0).alias("is_orphan"),
        (C("external_links") > 10).alias("heavy_external"),
        F.when(il >= 10, "good").when(il >= 3, "fair").otherwise("poor").alias("internal_grade"))


def link_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link statistics of latest crawls with orphan and heavy-external flags."""
    return link_analysis_of(crawls(spark, data_dir))


LINK_ANALYSIS_SQL = f"""
WITH {latest_crawls_sql()}
SELECT url, internal_links, external_links, coalesce(internal_links, 0) = 0 AS is_orphan,
       external_links > 10 AS heavy_external,
       CASE WHEN coalesce(internal_links, 0) >= 10 THEN 'good' WHEN coalesce(internal_links, 0) >= 3 THEN 'fair'
            ELSE 'poor' END AS internal_grade
FROM crawls
"""


def title_length_bands_of(latest: DataFrame) -> DataFrame:
    """Title and meta-description length bands of latest crawls."""
    def bands(field: str, lo: int, hi: int) -> Column:
        v = F.trim(C(field))
        n = F.char_length(v)
        band = (F.when(v.isNull() | (v == ""), "missing").when(n < lo, "too short")
                .when(n <= hi, "optimal").otherwise("too long"))
        return F.struct(F.lit(field).alias("field"), band.alias("band"),
                        F.when(~(v.isNull() | (v == "")), n).alias("n"))
    rows = latest.select(F.explode(F.array(bands("title", 30, 60),
                                           bands("meta_description", 120, 160))).alias("b"))
    return rows.groupBy("b.field", "b.band").agg(F.count(F.lit(1)).alias("pages"),
                                                F.avg("b.n").alias("avg_length"))


def title_length_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title and meta-description length distribution in snippet bands."""
    return title_length_bands_of(crawls(spark, data_dir))


TITLE_LENGTH_BANDS_SQL = f"""
WITH {latest_crawls_sql()},
v AS (SELECT 'title' AS field, trim(title) AS v, 30 AS lo, 60 AS hi FROM crawls
      UNION ALL SELECT 'meta_description', trim(meta_description), 120, 160 FROM crawls),
b AS (SELECT field, CASE WHEN coalesce(v, '') = '' THEN 'missing' WHEN length(v) < lo THEN 'too short'
                         WHEN length(v) <= hi THEN 'optimal' ELSE 'too long' END AS band,
             CASE WHEN coalesce(v, '') <> '' THEN length(v) END AS n FROM v)
SELECT field, band, count(*) AS pages, avg(n) AS avg_length FROM b GROUP BY 1, 2
"""

# ------------------------------------------------------------------ recommendations

RECOMMENDATION_RULES = [
    # (finding, priority, recommendation)
    ("missing_meta_description", "high", "Write a unique meta description of 120-160 characters"),
    ("thin_content", "medium", "Expand pages under 300 words with useful content"),
    ("slow_pages", "high", "Reduce page weight and load time below 2000 ms"),
    ("orphan_pages", "medium", "Link to orphan pages from related content"),
    ("duplicate_titles", "high", "Give every page its own title"),
]


def seo_recommendations_of(latest: DataFrame, max_urls: int = 5) -> DataFrame:
    """Rule-based SEO findings with priority, page count and up to
    ``max_urls`` affected URLs (the alphabetically first ones).

    Each latest crawl is tagged with every finding it triggers; counts are
    one aggregate, the URL samples the two-stage per-group top-k (a finding
    covering a third of all pages is never sorted in one task).
    """
    dup_titles = latest.where(~blank(C("title"))).groupBy(F.trim(C("title")).alias("_t")).agg(
        F.count(F.lit(1)).alias("_n")).where(C("_n") >= 2)
    pages = latest.withColumn("_t", F.trim(C("title"))).join(dup_titles, on="_t", how="left")
    checks = [
        blank(C("meta_description")),
        C("word_count").isNull() | (C("word_count") < 300),
        C("load_time_ms") > 2000,
        F.coalesce(C("internal_links"), F.lit(0)) == 0,
        C("_n").isNotNull(),
    ]
    tags = F.filter(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(r[0]))
                              for c, r in zip(checks, RECOMMENDATION_RULES)]), lambda x: x.isNotNull())
    tagged = pages.select("url", F.explode(tags).alias("finding"))
    counts = tagged.groupBy("finding").agg(F.count(F.lit(1)).alias("affected_pages"))
    sample = top_k_per_group(tagged, ["finding"], [C("url")], max_urls,
                             spread_key=F.xxhash64("url")).groupBy("finding").agg(
        F.array_sort(F.collect_list("url")).alias("example_urls"))
    rules = latest.sparkSession.createDataFrame(
        RECOMMENDATION_RULES, "finding string, priority string, recommendation string")
    out = F.broadcast(rules).join(counts, on="finding").join(sample, on="finding")
    return out.select("finding", "priority", "recommendation", "affected_pages", "example_urls")


def seo_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based SEO findings with priority and up to five affected URLs."""
    return seo_recommendations_of(crawls(spark, data_dir))



# ------------------------------------------------------------------ page types

#: Patterns on a page's path (lower case, '/' at its end) and the type they stand for; the first that fits counts.
PAGE_TYPE_RULES = [("/blog/", "blog"), ("/products?/", "product"), ("/pricing/", "pricing"), ("/contact/", "contact"), ("/about/", "about"), ("^/$", "landing")]


def page_type_performance_of(latest: DataFrame, s: DataFrame, rules: list[tuple[str, str]] | None = None) -> DataFrame:
    """Size, speed, search visits and bounces of pages, by type and by first path segment."""
    key = F.regexp_replace(F.concat(F.lower(F.expr(url_path_sql("url"))), F.lit("/")), "/+$", "/")
    kind = F.coalesce(*[F.when(key.rlike(pattern), F.lit(name)) for pattern, name in (PAGE_TYPE_RULES if rules is None else rules)], F.lit("other"))
    section = F.coalesce(F.nullif(F.split_part(key, F.lit("/"), F.lit(2)), F.lit("")), F.lit("home"))
    groups = F.explode(F.array(*[F.struct(F.lit(name).alias("grouping"), value.alias("value")) for name, value in (("page_type", kind), ("section", section))]))
    pages = with_organic(latest, s).select(groups.alias("by"), "*")
    bounced = F.coalesce(F.try_divide(C("organic_bounces") * 100.0, C("organic_sessions")), F.lit(0.0))
    return pages.groupBy("by.grouping", "by.value").agg(
        F.count("*").alias("pages"), F.avg(F.when(C("word_count").isNotNull(), F.greatest("word_count", F.lit(0)))).alias("avg_word_count"), F.avg("load_time_ms").alias("avg_load_ms"),
        F.avg("page_size_kb").alias("avg_size_kb"), F.avg("images_count").alias("avg_images"), F.avg("organic_sessions").alias("avg_organic_sessions"), F.avg(bounced).alias("avg_bounce_rate_pct"))


def page_type_performance(spark: SparkSession, data_dir: str, rules: list[tuple[str, str]] | None = None) -> DataFrame:
    """Kinds of pages compared, by ordered rules on their path and by site section."""
    return page_type_performance_of(crawls(spark, data_dir, only_ok=True), sessions(spark, data_dir), rules)


_TYPE_SQL = "CASE " + " ".join(f"WHEN regexp_matches(key, '{pattern}') THEN '{name}'" for pattern, name in PAGE_TYPE_RULES) + " ELSE 'other' END"
PAGE_TYPE_PERFORMANCE_SQL = f"""
WITH {SESSIONS_SQL}, {latest_crawls_sql(only_ok=True)}, {ORGANIC_BY_PATH_SQL},
p AS (SELECT crawls.*, coalesce(organic_sessions, 0) AS visits, coalesce(100.0 * organic_bounces / nullif(organic_sessions, 0), 0) AS bounced,
             regexp_replace(lower({sql_url_path('url')}) || '/', '/+$', '/') AS key
      FROM crawls LEFT JOIN organic ON {sql_url_path('crawls.url')} = organic.page_path),
g AS (SELECT 'page_type' AS grouping, {_TYPE_SQL} AS value, * FROM p
      UNION ALL SELECT 'section', coalesce(nullif(split_part(key, '/', 2), ''), 'home'), * FROM p)
SELECT grouping, value, count(*) AS pages, avg(greatest(word_count, 0)) FILTER (WHERE word_count IS NOT NULL) AS avg_word_count, avg(load_time_ms) AS avg_load_ms,
       avg(page_size_kb) AS avg_size_kb, avg(images_count) AS avg_images, avg(visits) AS avg_organic_sessions, avg(bounced) AS avg_bounce_rate_pct
FROM g GROUP BY 1, 2
"""

# ------------------------------------------------------------------ crawler against visitors

def audit_crawl_coverage_of(e: DataFrame, crawl_rows: DataFrame) -> DataFrame:
    """Each page that was viewed or crawled, with its views, its latest crawl and what is wrong with it.

    Crawls whose URL lacks a scheme or host are left out. Crawls without a time are older than all others.
    """
    views = e.where("event_type = 'pageview'").groupBy("path").agg(
        F.count("*").alias("views"), F.countDistinct("session_id").alias("visits"), F.max("event_timestamp").alias("last_viewed_at"))
    latest = crawl_rows.where(has_scheme_host(C("url"))).groupBy(url_path(C("url")).alias("path")).agg(
        F.max(F.struct("scraped_at", "load_time_ms", "http_status")).alias("crawl"))
    status = C("crawl.http_status")
    state = F.when(C("crawl").isNull(), "not crawled").when(C("views").isNull(), "not viewed").when(status >= 400, "broken").otherwise("ok")
    return views.join(latest, "path", "full").select(
        "path", F.coalesce("views", F.lit(0)).alias("pageviews"), F.coalesce("visits", F.lit(0)).alias("sessions"), "last_viewed_at",
        C("crawl.scraped_at").alias("last_crawled_at"), status.alias("http_status"), state.alias("state"))


def audit_crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages never crawled, never visited or broken."""
    return audit_crawl_coverage_of(events(spark, data_dir), read_table(spark, data_dir, "page_crawls"))


AUDIT_CRAWL_COVERAGE_SQL = f"""
WITH {EVENTS_SQL},
v AS (SELECT path, count(*) AS views, count(DISTINCT session_id) AS visits, max(event_timestamp) AS last_viewed_at
      FROM events WHERE event_type = 'pageview' GROUP BY path),
c AS (SELECT {sql_url_path('url')} AS path, scraped_at, http_status FROM page_crawls WHERE {sql_normalise_url('url')} IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY {sql_url_path('url')}
                                 ORDER BY scraped_at DESC NULLS LAST, load_time_ms DESC NULLS LAST, http_status DESC NULLS LAST) = 1)
SELECT path, coalesce(views, 0) AS pageviews, coalesce(visits, 0) AS sessions, last_viewed_at, scraped_at AS last_crawled_at, http_status,
       CASE WHEN c.path IS NULL THEN 'not crawled' WHEN v.path IS NULL THEN 'not viewed' WHEN http_status >= 400 THEN 'broken' ELSE 'ok' END AS state
FROM v FULL JOIN c USING (path)
"""

# ------------------------------------------------------------------ score in points

def content_points_of(latest: DataFrame) -> DataFrame:
    """Points for length, description, links and speed of each page's latest crawl, 100 in all.

    1500 words earn 40 points, 10 internal links 20, and less a rounded part of
    that; a meta description earns 20; a page that loads within a second 20, within
    two 10. What a crawl didn't measure earns none.
    """
    has_meta = F.coalesce(F.trim("meta_description") != "", F.lit(False))
    part = lambda measure, full, points: F.coalesce(F.least(F.round(C(measure) * points / full), F.lit(points)), F.lit(0)).cast("int")
    scores = {"word_score": part("word_count", 1500, 40), "meta_score": F.when(has_meta, 20).otherwise(0), "links_score": part("internal_links", 10, 20),
              "speed_score": F.when(C("load_time_ms") <= 1000, 20).when(C("load_time_ms") <= 2000, 10).otherwise(0)}
    pages = latest.select("url", "title", "word_count", has_meta.alias("has_meta"), "internal_links", "external_links", "load_time_ms",
                          *[score.alias(name) for name, score in scores.items()])
    return pages.withColumn("content_score", F.expr(" + ".join(scores))).orderBy(C("content_score").desc(), "url")


def content_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content score of pages that load without an error, with the points behind it."""
    return content_points_of(crawls(spark, data_dir, only_ok=True))


CONTENT_POINTS_SQL = f"""
WITH {latest_crawls_sql(only_ok=True)},
p AS (SELECT url, title, word_count, coalesce(trim(meta_description), '') <> '' AS has_meta, internal_links, external_links, load_time_ms,
             coalesce(least(round(word_count * 40 / 1500), 40), 0)::INT AS word_score,
             CASE WHEN coalesce(trim(meta_description), '') <> '' THEN 20 ELSE 0 END AS meta_score,
             coalesce(least(internal_links * 2, 20), 0)::INT AS links_score,
             CASE WHEN load_time_ms <= 1000 THEN 20 WHEN load_time_ms <= 2000 THEN 10 ELSE 0 END AS speed_score FROM crawls)
SELECT *, word_score + meta_score + links_score + speed_score AS content_score FROM p
"""
