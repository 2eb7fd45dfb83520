"""Row rules, URL handling and the generic operators on small hand-built rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from sitepulse.functions.urls import normalise_url, path_section, request_path, url_path
from sitepulse.operators.ranking import latest_per_key, top_k_per_group, with_share
from sitepulse.operators.validation import quarantine, rule_summary
from sitepulse.plans import feeds
from sitepulse.sources.raw import SESSION_COLUMNS

SESSION_SCHEMA = (
    "session_id string, session_date date, user_pseudo_id string, source string, medium string, "
    "channel string, campaign string, landing_page string, sessions int, users int, new_users int, "
    "pageviews int, bounce_rate double, avg_session_duration double, conversions int, revenue double, "
    "device_category string, operating_system string, browser string, country string, city string, "
    "ingested_at timestamp")


def session_row(**kw):
    base = dict(session_id="s1", session_date=dt.date(2025, 1, 1), user_pseudo_id="u1", source="g",
                medium="organic", channel="Organic Search", campaign="(not set)", landing_page="/a/",
                sessions=1, users=1, new_users=1, pageviews=2, bounce_rate=0.0,
                avg_session_duration=30.0, conversions=0, revenue=0.0, device_category="mobile",
                operating_system="iOS", browser="Safari", country="Chile", city="X",
                ingested_at=dt.datetime(2025, 1, 2))
    base.update(kw)
    return tuple(base[c] for c in SESSION_COLUMNS)


def test_session_rules_errors_and_cleaning(spark):
    rows = [
        session_row(),
        session_row(),                                           # exported twice
        session_row(session_id="s2", channel="Direct ", avg_session_duration=None, revenue=None),
        session_row(session_id="s3", session_date=None, sessions=0),
        session_row(session_id="s4", bounce_rate=1.5, channel=" "),
        session_row(session_id="s5", users=None),
    ]
    raw = spark.createDataFrame(rows, SESSION_SCHEMA)
    clean = feeds.clean_sessions(raw).orderBy("session_id").collect()
    assert [r.session_id for r in clean] == ["s1", "s2"]
    assert clean[1].channel_grouping == "Direct"
    assert clean[1].session_duration_s == 0.0 and clean[1].revenue == 0.0
    errors = {r.session_id: r._errors for r in quarantine(raw, feeds.session_rules()).collect()}
    assert errors == {"s3": "invalid_date, invalid_sessions",
                      "s4": "invalid_bounce_rate, empty_channel", "s5": "invalid_users"}
    summary = {r.rule: (r.rows_checked, r.rows_passed, r.rows_failed)
               for r in rule_summary(raw, feeds.session_rules(), "sessions").collect()}
    assert summary["all"] == (6, 3, 3)
    assert summary["invalid_date"] == (6, 5, 1)
    assert summary["empty_channel"] == (6, 5, 1)


def test_empty_input_gives_empty_reports(spark):
    from sitepulse.plans import traffic
    raw = spark.createDataFrame([], SESSION_SCHEMA)
    s = feeds.clean_sessions(raw)
    assert traffic.daily_traffic_of(s).count() == 0
    funnel = traffic.session_funnel_of(s).collect()
    assert [r.users_reached for r in funnel] == [0] * 5
    assert all(r.completion_rate_pct is None for r in funnel)


def test_url_paths(spark):
    cases = [
        ("https://www.shop.test/", "/", "/", "https://www.shop.test"),
        ("https://WWW.Shop.TEST/Blog/x/?utm=1", "/Blog/x", "https://WWW.Shop.TEST/Blog/x/?utm=1", None),
        ("/blog/x//", "/blog/x", "/blog/x", None),
        ("/", "/", "/", None),
        ("", "/", "/", None),
        ("/cart?x=1#top", "/cart", "/cart", None),
        (None, None, None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "u string")
    got = df.select(url_path(F.col("u")).alias("p"), request_path(F.col("u")).alias("r"),
                    normalise_url(F.col("u")).alias("n"),
                    path_section(url_path(F.col("u")), "home").alias("s")).collect()
    assert [g.p for g in got] == [c[1] for c in cases]
    assert got[0].n == "https://www.shop.test"
    assert got[1].n == "https://www.shop.test/Blog/x/?utm=1"
    assert got[2].n is None
    assert [g.s for g in got][:4] == ["home", "Blog", "blog", "home"]
    assert got[5].r == "/cart"


def test_latest_per_key_ties_and_nulls(spark):
    rows = [("a", None, 5, 1), ("a", dt.datetime(2025, 1, 1), 1, 1), ("a", dt.datetime(2025, 1, 1), 9, 2),
            ("b", None, 3, 3), ("b", None, 4, 4)]
    df = spark.createDataFrame(rows, "k string, ts timestamp, load int, v int")
    got = {r.k: r.v for r in latest_per_key(df, ["k"], [F.col("ts"), F.col("load")]).collect()}
    assert got == {"a": 2, "b": 4}


def test_top_k_per_group_matches_brute_force(spark):
    rng = random.Random(7)
    rows = [(g, f"w{rng.randint(0, 400)}", rng.randint(0, 30)) for g in ("x", "y") for _ in range(3000)]
    rows += [("z", "only", 1)]
    df = spark.createDataFrame(rows, "g string, w string, n int").groupBy("g", "w").agg(F.sum("n").alias("n"))
    got = top_k_per_group(df, ["g"], [F.col("n").desc(), F.col("w")], 15, spread=8)
    got = sorted((r.g, r._rank, r.w, r.n) for r in got.collect())
    agg = {}
    for g, w, n in rows:
        agg[(g, w)] = agg.get((g, w), 0) + n
    expect = []
    for g in ("x", "y", "z"):
        items = sorted(((-n, w) for (gg, w), n in agg.items() if gg == g))[:15]
        expect += [(g, i + 1, w, -nn) for i, (nn, w) in enumerate(items)]
    assert got == sorted(expect)


def test_shares_sum_to_100(spark):
    df = spark.createDataFrame([("a", 1), ("b", 3), ("c", 0)], "k string, v long")
    total = with_share(df, "v", "share").agg(F.sum("share")).first()[0]
    assert abs(total - 100.0) < 1e-9
    zero = spark.createDataFrame([("a", 0)], "k string, v long")
    assert with_share(zero, "v", "share").first().share is None


def test_next_pageview_across_hour_slices_matches_brute_force(spark):
    from sitepulse.plans.behavior import with_next_pageview
    # made-up pageviews: one long session over five hours (with an empty hour), ties on
    # time broken by event id, and a second short session
    base = dt.datetime(2025, 5, 1, 10, 50)
    rows = [("s1", base + dt.timedelta(minutes=m), f"e{i:03d}", f"/p{i % 4}")
            for i, m in enumerate([0, 5, 9, 10, 10, 70, 190, 191, 250, 299])]
    rows += [("s2", base, "x1", "/a"), ("s2", base, "x0", "/b")]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "session_id string, event_timestamp timestamp, event_id string, path string")
    got = {(r.session_id, r.event_id): r.next_path for r in with_next_pageview(df).collect()}
    expect = {}
    for sid in ("s1", "s2"):
        evs = sorted((ts, eid, p) for s, ts, eid, p in rows if s == sid)
        for (ts, eid, p), nxt in zip(evs, evs[1:] + [None]):
            expect[(sid, eid)] = nxt[2] if nxt else None
    assert got == expect


def test_stored_feed_follows_new_input_files(spark):
    import os
    import tempfile
    folder = tempfile.mkdtemp(prefix="run-store-")
    table = os.path.join(folder, "web_sessions.parquet")
    spark.createDataFrame([session_row()], SESSION_SCHEMA).write.parquet(table)
    assert feeds.sessions(spark, folder).count() == 1
    assert feeds.sessions(spark, folder).count() == 1
    spark.createDataFrame([session_row(session_id="s9")], SESSION_SCHEMA).write.mode("append").parquet(table)
    assert sorted(r.session_id for r in feeds.sessions(spark, folder).collect()) == ["s1", "s9"]


def test_catalog_views_and_parametrised_sql(spark, sf0001):
    from sitepulse.plans import traffic
    from sitepulse.sources import catalog
    names = catalog.register_feeds(spark, sf0001, prefix="t_")
    assert names == ["t_sessions", "t_events", "t_requests", "t_crawls"]
    catalog.register_report(spark, sf0001, "t_daily", traffic.daily_traffic)
    assert "sessions_7day_avg" in catalog.view_columns(spark, "t_daily")
    got = catalog.run_sql(spark, "SELECT sum(sessions) AS w FROM t_sessions WHERE session_date >= :start",
                          start=dt.date(2025, 3, 1)).first().w
    expect = feeds.sessions(spark, sf0001).where("session_date >= DATE'2025-03-01'").agg(
        F.sum("sessions")).first()[0]
    assert got == expect


def test_copies_are_dropped_after_rows_are_brought_together(spark):
    rows = spark.createDataFrame([("a", 1, 0.0), ("a", 1, -0.0), ("b", None, float("nan")), ("b", None, float("nan")), (None, 2, None), (None, 2, None), ("a", 2, 0.0)],
                                 "id string, n int, x double")
    got = feeds.distinct_rows(rows)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.id or "", r.n or 0) for r in got.collect()) == [("", 2), ("a", 1), ("a", 2), ("b", 0)]
    assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange")


def test_only_rows_that_may_have_copies_are_moved(spark):
    """Made-up sessions: s0 to s299 in one file's order, every hundredth exported twice."""
    ids = [f"s{i}" for i in range(300)]
    raw = spark.createDataFrame([session_row(session_id=x) for x in ids + ids[::100]], SESSION_SCHEMA).coalesce(1)
    got = [r.session_id for r in feeds.clean_sessions(raw).collect()]
    assert got[:297] == [x for i, x in enumerate(ids) if i % 100]
    assert sorted(got[297:]) == ["s0", "s100", "s200"]


@pytest.mark.parametrize("most_repeated", [0, 100])
def test_copies_are_found_whatever_their_number(spark, most_repeated):
    rows = spark.createDataFrame([("a", 1, 0.0), ("a", 1, -0.0), ("b", None, float("nan")), ("b", None, float("nan")), (None, 2, None), (None, 2, None), ("a", 2, 0.0), ("a", None, 2.0), ("a", 2, None)],
                                 "id string, n int, x double")
    got = feeds.drop_copies(rows, most_repeated)
    assert got.schema == rows.schema
    assert sorted((r.id or "", r.n or 0, str(r.x).strip("-")) for r in got.collect()) == [
        ("", 2, "None"), ("a", 0, "2.0"), ("a", 1, "0.0"), ("a", 2, "0.0"), ("a", 2, "None"), ("b", 0, "nan")]


def test_keys_with_differing_rows_are_found_in_one_shuffle(spark):
    from sitepulse.plans.quality import _dup_keys
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("b", 1), ("b", None), ("c", 3), (None, 1), (None, 2)], "id string, n int")
    assert [_dup_keys(rows, "id", x).first().dups for x in (False, True)] == [2, 1]
    assert _dup_keys(rows, "id", True)._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
