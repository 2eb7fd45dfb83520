"""Star-schema and conversion reports on small rows made up for the tests, and their laws on the feeds."""

import datetime as dt

from sitepulse.plans import conversions, feeds

FACTS = ("date_id int, page_id long, session_id string, channel_grouping string, device_category string, is_new_user boolean, "
         "pageviews int, session_duration_s double, bounced boolean, conversions int, revenue double")
ROWS = [(20250301, 1, "a", "Organic", "mobile", True, 4, 10.0, False, 1, 5.0), (20250301, 1, "b", "Direct", "desktop", False, 1, 0.0, True, 0, 0.0),
        (20250303, 2, "c", "Direct", "mobile", None, 4, 20.0, None, 2, 1.0), (None, 2, "d", "Direct", "mobile", True, 99, 1.0, True, 9, 9.0)]


def test_page_depth_and_funnel(spark):
    fields = "landing_page string, session_duration_s double, pageviews int, conversions int, bounce boolean"
    rows = [(p, 40.0, 3, 1, False) for p in ("https://x.org/?a=1", "/a/", "/a/b", "/a/b/c", None)] + [("/a", 0.0, 1, 0, True)]
    sessions = spark.createDataFrame(rows, fields)
    depth = {r.page_type: (r.sessions, r.bounce_rate_pct) for r in conversions.time_by_page_depth_of(sessions).collect()}
    assert depth == {"homepage": (1, 0.0), "top_level": (2, 50.0), "second_level": (1, 0.0), "deep": (2, 0.0)}
    assert [tuple(r) for r in conversions.funnel_by_landing_page_of(sessions, 2).collect()] == [("/a", 2, 50.0, 50.0, 50.0)]


def test_top_pages_by_submits_and_errors(spark):
    events = [("/a", f"s{i}", "form_submit" if i < 2 else "click") for i in range(5)] + [("/b", "s1", "form_submit")] * 3 + [("/c", None, "click")]
    got = conversions.top_converting_pages_of(spark.createDataFrame(events, "path string, session_id string, event_type string")).collect()
    assert [(r.ranking, r.position, r.path, r.cvr_pct) for r in got] == [("rate", 1, "/a", 40.0), ("count", 1, "/b", 300.0), ("count", 2, "/a", 40.0), ("count", 3, "/c", None)]
    requests = [("/a", 404), ("/a", 200), ("/b", 500), ("/b", 503), ("/c", 500)]
    got = conversions.top_error_rate_pages_of(spark.createDataFrame(requests, "path string, status_code int"), 2).collect()
    assert [tuple(r) for r in got] == [("/b", 2, 0, 2, 2, 100.0), ("/a", 2, 1, 0, 1, 50.0)]


def test_monthly_churn(spark):
    day = lambda m, d: dt.date(2025, m, d)
    rows = [(day(1, 5), "a", 2), (day(1, 9), "b", 1), (day(2, 1), "b", 1), (day(2, 2), None, 1), (day(3, 2), "a", 4), (day(3, 3), "c", 1)]
    got = conversions.monthly_churn_of(spark.createDataFrame(rows, "session_date date, user_pseudo_id string, sessions int")).orderBy("month_start").collect()
    assert [tuple(r) for r in got] == [(day(1, 1), 3, 30.0, 2, 0, 0.0), (day(2, 1), 1, 10.0, 1, 1, 100.0)]
