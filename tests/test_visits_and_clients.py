"""Whole visits, campaigns, related pages and clients on small rows made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from sitepulse.plans import behavior, journeys, seo, traffic, users
from sitepulse.sources import sinks

AT = dt.datetime(2025, 3, 1, 10)
SESSIONS = "user_pseudo_id string, session_date date, ingested_at timestamp, session_id string, channel_grouping string, campaign string, sessions int, new_users int, conversions int, revenue double"


def visit(user, day, campaign, conversions=0, revenue=0.0, name=None, month=3):
    return user, dt.date(2025, month, day), AT, name, "Email", campaign, 1, 0, conversions, revenue


def test_campaigns_assist_each_journey_once(spark):
    rows = [visit("a", 1, "spring"), visit("a", 2, "spring"), visit("a", 3, None), visit("a", 4, "sale", 2, 10.0), visit("a", 5, "sale", 1, 1.0), visit("a", 6, "spring"),
            visit("b", 1, None), visit("b", 2, None, 1, 5.0), visit(None, 1, "spring", 3, 7.0)]
    got = {r.campaign: (r.sessions, r.conversions, r.revenue, r.assisted_conversions, r.assisted_revenue) for r in journeys.campaign_performance_of(spark.createDataFrame(rows, SESSIONS)).collect()}
    assert got == {"spring": (4, 3, 7.0, 2, 10.0), "sale": (2, 3, 11.0, 0, 0.0), None: (3, 1, 5.0, 2, 10.0)}


def test_cohort_months_have_no_gaps(spark):
    rows = [visit("a", 1, None, 1, 4.0, month=1), visit("a", 9, None, 1, 2.0, month=3), visit("b", 31, None, month=1), visit("c", 1, None, month=4)]
    got = users.customer_value_by_cohort_of(spark.createDataFrame(rows, SESSIONS)).where("month(cohort_month) = 1").orderBy("months_since")
    assert [(r.months_since, r.users, r.active_users, r.revenue, r.revenue_per_user) for r in got.collect()] == [(0, 2, 2, 4.0, 2.0), (1, 2, 0, 0.0, 2.0), (2, 2, 1, 2.0, 3.0), (3, 2, 0, 0.0, 3.0)]


def test_visits_known_to_one_side(spark, tmp_path):
    events = spark.createDataFrame([("s", AT + dt.timedelta(minutes=m), str(m), kind, path, depth) for m, kind, path, depth in
                                    [(3, "pageview", "/b", None), (1, "pageview", "/a", None), (4, "form_submit", "/b", None), (2, "scroll", "/a", 0.255), (5, "pageview", "/a", None)]] +
                                   [("quiet", AT, "9", "click", "/", None), (None, AT, "10", "pageview", "/", None)],
                                   "session_id string, event_timestamp timestamp, event_id string, event_type string, path string, scroll_depth double")
    rows = journeys.session_journeys_of(events, spark.createDataFrame([visit("a", 1, None, 1, 2.0, "only"), visit("a", 2, None, 1, 2.0, "s")], SESSIONS))
    for _ in range(2):  # replaced as a whole, so a second run leaves the same
        sinks.replace_table(rows, str(tmp_path), "session_journeys")
    got = {r.session_id: r for r in sinks.read_existing(spark, str(tmp_path), "session_journeys").collect()}
    assert set(got) == {"s", "quiet", "only"}
    assert (got["s"].pages, got["s"].entry_page, got["s"].exit_page, got["s"].events, got["s"].form_submits, got["s"].revenue) == (["/a", "/b", "/a"], "/a", "/a", 5, 1, 2.0)
    assert (got["quiet"].pages, got["quiet"].entry_page, got["quiet"].channel) == ([], None, None)
    assert (got["only"].events, got["only"].pages, got["only"].started_at, got["only"].conversions) == (0, [], None, 1)


def test_related_pages_of_equal_visits(spark):
    """Thousands of visits to the same pages, and pages below the least number of shared visits."""
    many = spark.range(30_000).select(F.col("id").cast("string").alias("session_id"), F.explode(F.array(F.lit("/a"), F.lit("/b"), F.lit("/a"))).alias("path"))
    few = spark.createDataFrame([(f"x{i}", p) for i in range(6) for p in (["/a", "/c"] if i < 5 else ["/c", "/d"])], "session_id string, path string")
    events = many.union(few).withColumn("event_type", F.lit("pageview"))
    got = {(r.path, r.position): (r.related_path, r.shared_sessions, round(r.similarity, 6)) for r in behavior.related_pages_of(events).collect()}
    assert got == {("/a", 1): ("/b", 30_000, round(30_000 / 30_005, 6)), ("/a", 2): ("/c", 5, round(5 / 30_006, 6)), ("/b", 1): ("/a", 30_000, round(30_000 / 30_005, 6)), ("/c", 1): ("/a", 5, round(5 / 30_006, 6))}


def test_state_of_crawled_pages(spark):
    events = spark.createDataFrame([(p, "s", AT, "pageview") for p in ("/a", "/a", "/b", "/new")], "path string, session_id string, event_timestamp timestamp, event_type string")
    crawls = spark.createDataFrame([("https://x/a/", AT, 1, 500), ("https://x/a", None, 9, 200), ("HTTP://x/b", None, 1, 404), ("http://x/b", None, 2, 200), ("https://x/old", AT, 1, 404), ("/new", AT, 1, 200)],
                                   "url string, scraped_at timestamp, load_time_ms int, http_status int")
    got = {r.path: (r.pageviews, r.sessions, r.http_status, r.state) for r in seo.audit_crawl_coverage_of(events, crawls).collect()}
    assert got == {"/a": (2, 1, 500, "broken"), "/b": (1, 1, 200, "ok"), "/new": (1, 1, None, "not crawled"), "/old": (0, 0, 404, "not viewed")}


def test_filtered_reports(spark, sf0001):
    everything = traffic.device_breakdown(spark, sf0001).count()
    assert everything > 1
    assert [r.device_category for r in traffic.device_breakdown(spark, sf0001, devices=["mobile"]).collect()] == ["mobile"]
    assert [r.channel for r in traffic.session_quality_by_channel(spark, sf0001, channels=["Email"]).collect()] == ["Email"]
    assert traffic.geo_performance(spark, sf0001, end="2024-01-01").count() == 0
