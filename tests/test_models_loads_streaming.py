"""Models (properties), loads (laws), the daily run and a streaming restart."""

import datetime as dt
import math
import os
import tempfile

from pyspark.sql import functions as F

from sitepulse.sources import sinks
from sitepulse.plans import feeds, loads, models, warehouse
from sitepulse.sources.raw import read_table
from sitepulse.streaming import jobs


def test_isolation_forest_ranks_planted_outliers_first(spark):
    # made-up daily features: 200 ordinary days and 4 extreme ones
    import random
    rng = random.Random(3)
    rows = [(i, 1000 + rng.gauss(0, 30), 40 + rng.gauss(0, 2)) for i in range(200)]
    rows += [(200, 5000.0, 40.0), (201, 1000.0, 95.0), (202, 100.0, 5.0), (203, 4000.0, 90.0)]
    df = spark.createDataFrame(rows, "day long, a double, b double")
    scored = models.isolation_forest(df, ["day"], ["a", "b"], n_trees=50, sample_size=128)
    top = [r.day for r in scored.orderBy(F.col("anomaly_score").desc()).limit(4).collect()]
    assert sorted(top) == [200, 201, 202, 203]
    share = scored.where(F.col("anomaly_score") > 0).count() / 204
    assert share <= 0.07


def test_forecast_bounds_and_horizon(spark, sf001):
    fc = models.traffic_forecast(spark, sf001)
    assert fc.where((F.col("yhat") < 0) | (F.col("yhat_lower") < 0)).count() == 0
    assert fc.where((F.col("metric") == "cvr_pct") & (F.col("yhat_upper") > 100)).count() == 0
    per = fc.where(F.col("kind") == "forecast").groupBy("metric", "channel").count().collect()
    assert per and all(r["count"] == 30 for r in per)


def test_ab_test_matches_hand_formulas(spark):
    # made-up experiment: arm A 1000 sessions / 50 conversions, arm B 1000 / 80
    rows = [("A", 1, 1 if i < 50 else 0) for i in range(1000)] + \
           [("B", 1, 1 if i < 80 else 0) for i in range(1000)]
    df = spark.createDataFrame(rows, "variant string, sessions int, conversions int")
    b = {r.variant: r for r in models.ab_test_of(df).collect()}["B"]
    p0, p1 = 0.05, 0.08
    pool = 130 / 2000
    z = (p1 - p0) / math.sqrt(pool * (1 - pool) * (2 / 1000))
    pval = math.erfc(abs(z) / math.sqrt(2))
    assert abs(b.z_score - z) < 1e-9 and abs(b.p_value - pval) < 1e-6
    centre = (p1 + 1.96 ** 2 / 2000) / (1 + 1.96 ** 2 / 1000)
    assert abs((b.ci_low_pct + b.ci_high_pct) / 200 - centre) < 1e-4
    assert b.winner == "B" and abs(b.uplift_pct - 60.0) < 1e-9


def test_crawl_upsert_is_order_independent(spark, sf001):
    raw = read_table(spark, sf001, "page_crawls")
    ts = F.lit(dt.datetime(2025, 7, 1)).cast("timestamp")
    whole = loads.merge_latest_crawls(loads.crawl_rows(raw, ts))
    a, b = raw.randomSplit([0.5, 0.5], seed=5)
    first_b = loads.merge_latest_crawls(loads.crawl_rows(b, ts))
    then_a = loads.merge_latest_crawls(first_b.unionByName(loads.crawl_rows(a, ts)))
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, then_a.collect()))


def test_incremental_skips_loaded_dates_and_is_idempotent(spark, sf001):
    raw = read_table(spark, sf001, "web_sessions")
    cutoff = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    since = dt.date(2025, 5, 20)
    new = loads.load_sessions_incremental(spark, sf001, since, cutoff)
    loaded = loads.sessions_rows(raw.where(F.col("ingested_at") < F.lit(cutoff)))
    loaded_dates = {r[0] for r in loaded.select("session_date").distinct().collect()}
    got_dates = {r[0] for r in new.select("session_date").distinct().collect()}
    assert got_dates and not (got_dates & loaded_dates) and min(got_dates) >= since
    after = loaded.unionByName(new).select(F.col("session_date").alias("d"))
    again = loads.skip_loaded_dates(loads.sessions_rows(raw), F.col("session_date"), after, F.lit(since))
    assert again.count() == 0


def test_daily_load_runs_every_step_and_reruns(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-wh-")
    first = warehouse.run_daily_load(spark, sf0001, root=root).collect()
    assert [r.status for r in first] == ["success"] * 11
    assert [r.step for r in first] == warehouse.DAILY_STEPS
    second = warehouse.run_daily_load(spark, sf0001, root=root).collect()
    assert [r.rows_written for r in second] == [r.rows_written for r in first]
    assert sinks.read_existing(spark, root, "fct_sessions").count() == first[6].rows_written
    dry = warehouse.run_daily_load(spark, sf0001, root=root, dry_run=True).collect()
    assert {r.status for r in dry} == {"skipped"}


def test_page_dimension_merge_policy(spark):
    schema = ("page_id long, url string, url_path string, page_title string, page_section string, "
              "is_landing_page boolean, word_count int, first_seen date, last_seen date")
    d1, d2, d3 = dt.date(2025, 1, 1), dt.date(2025, 2, 1), dt.date(2025, 3, 1)
    old = spark.createDataFrame([(1, "/a", "/a", "Old", "a", True, 10, d1, d2)], schema)
    new = spark.createDataFrame([(9, "/a", "/a", None, "a", False, 20, d3, d3),
                                 (2, "/b", "/b", "B", "b", False, None, d3, d3)], schema)
    got = {r.url: r for r in warehouse.merge_page_dimension(old, new).collect()}
    a = got["/a"]
    assert (a.page_id, a.page_title, a.word_count, a.is_landing_page, a.first_seen, a.last_seen) == \
        (1, "Old", 20, True, d1, d3)
    assert got["/b"].page_id == 2


def test_event_stream_restart_equals_batch(spark, sf0001):
    work = tempfile.mkdtemp(prefix="run-stream-")
    raw = read_table(spark, sf0001, "web_events")
    month = F.date_trunc("month", F.col("ingested_at"))
    months = [r[0] for r in raw.select(month.alias("m")).distinct().orderBy("m").collect()]
    src = os.path.join(work, "arrivals")
    half = len(months) // 2
    for m in months[:half]:
        raw.where(month == F.lit(m)).coalesce(1).write.mode("append").parquet(src)
    stream = jobs.feed_stream(spark, src, raw.schema)
    jobs.run_events_ingest(stream, os.path.join(work, "t"), os.path.join(work, "ck"))
    for m in months[half:]:
        raw.where(month == F.lit(m)).coalesce(1).write.mode("append").parquet(src)
    stream = jobs.feed_stream(spark, src, raw.schema)
    out = jobs.run_events_ingest(stream, os.path.join(work, "t"), os.path.join(work, "ck"))
    batch = loads.events_rows(raw).select(*jobs.STREAM_EVENT_COLUMNS)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, batch.collect()))


def test_stream_monitors_equal_batch(spark, sf0001):
    work = tempfile.mkdtemp(prefix="run-stream-")
    raw = read_table(spark, sf0001, "access_log")
    day = F.date_trunc("month", F.col("log_timestamp"))
    src = os.path.join(work, "arrivals")
    for m in [r[0] for r in raw.select(day.alias("m")).distinct().orderBy(
            F.col("m").asc_nulls_last()).collect()]:
        part = raw.where(day == F.lit(m)) if m is not None else raw.where(F.col("log_timestamp").isNull())
        part.coalesce(1).write.mode("append").parquet(src)
    out = jobs.run_hourly_request_kpis(jobs.feed_stream(spark, src, raw.schema, 2),
                                       os.path.join(work, "t"), os.path.join(work, "ck"))
    batch = jobs.hourly_request_kpis_of(feeds.clean_requests(raw))
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, batch.collect()))


def brute_force_sessions(rows, gap=dt.timedelta(minutes=30)):
    out = []
    by_user = {}
    for user, ts, etype in rows:
        if user is not None:
            by_user.setdefault(user, []).append((ts, etype))
    for user, evs in by_user.items():
        evs.sort()
        start = prev = evs[0][0]
        n, pv = 0, 0
        for ts, etype in evs:
            if ts - prev >= gap:
                out.append((user, start, prev + gap, n, pv, (prev - start).total_seconds()))
                start, n, pv = ts, 0, 0
            n += 1
            pv += etype == "pageview"
            prev = ts
        out.append((user, start, prev + gap, n, pv, (prev - start).total_seconds()))
    return sorted(out)


def test_activity_sessions_across_midnights_match_brute_force(spark):
    # made-up events: one user active every 20 minutes for 60 hours (a chain over three
    # days), gaps of exactly 30 minutes, events at midnight, and a user without an id
    t0 = dt.datetime(2025, 3, 1, 21, 0)
    rows = [("hot", t0 + dt.timedelta(minutes=20 * i), "pageview" if i % 3 else "click")
            for i in range(180)]
    rows += [("a", dt.datetime(2025, 3, 1, 23, 45), "pageview"),
             ("a", dt.datetime(2025, 3, 2, 0, 10), "scroll"),
             ("a", dt.datetime(2025, 3, 2, 0, 40), "pageview"),
             ("a", dt.datetime(2025, 3, 2, 0, 0), "click"),
             ("b", dt.datetime(2025, 3, 3, 0, 0), "pageview"),
             ("b", dt.datetime(2025, 3, 2, 23, 30), "pageview"),
             (None, dt.datetime(2025, 3, 2, 12, 0), "pageview")]
    df = spark.createDataFrame(rows, "user_id string, event_timestamp timestamp, event_type string")
    got = sorted(tuple(r) for r in jobs.activity_sessions_of(df).collect())
    assert got == brute_force_sessions(rows)
    assert any(r[0] == "hot" and r[3] == 180 for r in got)


def test_page_dimension_matches_sql_and_ids_are_unique(spark, sf001):
    from oracle import assert_same_rows
    from sitepulse.plans.feeds import sql_url_path

    dim = warehouse.build_page_dimension(spark, sf001)
    assert dim.select("page_id").distinct().count() == dim.count()
    paths = " UNION ".join(f"SELECT {sql_url_path(c)} AS p FROM {t} WHERE {c} IS NOT NULL" for t, c in (
        ("access_log", "url"), ("web_sessions", "landing_page"), ("web_events", "page_url")))
    sql = f"""
    WITH u AS ({paths}),
    c AS (SELECT {sql_url_path('url')} AS p, max(title) AS t, max(word_count) AS w,
                 min((scraped_at AT TIME ZONE 'UTC')::DATE) AS f, max((scraped_at AT TIME ZONE 'UTC')::DATE) AS l
          FROM page_crawls WHERE url IS NOT NULL GROUP BY 1),
    a AS (SELECT max((scraped_at AT TIME ZONE 'UTC')::DATE) AS as_of FROM page_crawls),
    lp AS (SELECT DISTINCT {sql_url_path('landing_page')} AS p FROM web_sessions WHERE landing_page IS NOT NULL)
    SELECT u.p AS url, u.p AS url_path, c.t AS page_title,
           CASE WHEN u.p = '/' THEN NULL ELSE split_part(ltrim(u.p, '/'), '/', 1) END AS page_section,
           lp.p IS NOT NULL AS is_landing_page, c.w AS word_count,
           coalesce(c.f, a.as_of) AS first_seen, coalesce(c.l, a.as_of) AS last_seen
    FROM u LEFT JOIN c ON u.p = c.p LEFT JOIN lp ON u.p = lp.p, a"""
    assert assert_same_rows(dim.drop("page_id"), sql, sf001) > 0


def test_facts_keep_every_loaded_row_with_keys(spark, sf001):
    facts = warehouse.build_session_facts(spark, sf001)
    assert facts.count() == loads.load_sessions_feed(spark, sf001).count()
    assert facts.select("session_key").distinct().count() == facts.count()
    dims = warehouse.build_page_dimension(spark, sf001).select("page_id")
    missing = facts.where("page_id IS NOT NULL").join(dims, "page_id", "left_anti").count()
    assert missing == 0
    ev = warehouse.build_event_facts(spark, sf001)
    assert ev.count() == loads.load_events_feed(spark, sf001).count()
    rates = {r.key: r.null_pct for r in warehouse.foreign_key_null_rates(ev, ["date_id", "page_id"]).collect()}
    assert rates == {"date_id": 0.0, "page_id": 0.0}


def test_forecast_summary_and_forest_alert(spark, sf001):
    summary = models.forecast_summary(spark, sf001).collect()
    assert summary and all(r.horizon_days == 30 and r.forecast_low <= r.forecast_mean <= r.forecast_high
                           for r in summary)
    assert all(r.holdout_mape_14 is None or r.holdout_mape_14 >= 0 for r in summary)
    alert = models.traffic_anomaly_alert(spark, sf001).collect()
    assert len(alert) <= 1 and all(r.severity in ("CRITICAL", "WARNING") for r in alert)


def test_incremental_daily_run_appends_once(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-wh-inc-")
    first = {r.step: r for r in warehouse.run_daily_load(spark, sf0001, mode="incremental", root=root).collect()}
    assert all(r.status == "success" for r in first.values())
    loaded = sinks.read_existing(spark, root, "sessions").count()
    assert loaded == first["load_sessions"].rows_written
    second = {r.step: r for r in warehouse.run_daily_load(spark, sf0001, mode="incremental", root=root).collect()}
    assert second["load_sessions"].rows_written == 0 and second["load_events"].rows_written == 0
    assert sinks.read_existing(spark, root, "sessions").count() == loaded


def test_daily_event_kpis_restart_equals_batch(spark, sf0001):
    from sitepulse.plans.behavior import daily_event_kpis_of
    work = tempfile.mkdtemp(prefix="run-stream-")
    raw = read_table(spark, sf0001, "web_events")
    month = F.date_trunc("month", F.col("ingested_at"))
    months = [r[0] for r in raw.select(month.alias("m")).distinct().orderBy("m").collect()]
    src = os.path.join(work, "arrivals")
    tables, ck = os.path.join(work, "t"), os.path.join(work, "ck")
    for m in months[:2]:
        raw.where(month == F.lit(m)).coalesce(1).write.mode("append").parquet(src)
    jobs.run_daily_event_kpis(jobs.feed_stream(spark, src, raw.schema), tables, ck)
    for m in months[2:]:
        raw.where(month == F.lit(m)).coalesce(1).write.mode("append").parquet(src)
    out = jobs.run_daily_event_kpis(jobs.feed_stream(spark, src, raw.schema), tables, ck)
    batch = daily_event_kpis_of(feeds.events(spark, sf0001))
    got, expect = sorted(map(tuple, out.collect())), sorted(map(tuple, batch.collect()))
    assert len(got) == len(expect)
    for g, e in zip(got, expect):
        assert g[:5] == e[:5]
        assert (g[5] is None and e[5] is None) or math.isclose(g[5], e[5], rel_tol=1e-9)


def arriving(spark, folder, batches, schema):
    """Write each list of rows (made up for the test) as one delivery, and stream them one by one."""
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
    return jobs.feed_stream(spark, folder, schema)


def test_event_that_arrives_hours_late_is_kept_once(spark, sf0001):
    work = tempfile.mkdtemp(prefix="run-stream-")
    schema = read_table(spark, sf0001, "web_events").schema

    def beacon(name, hour):
        known = {"event_id": name, "event_type": "click", "page_url": "/a", "event_timestamp": dt.datetime(2025, 3, 1, hour),
                 "ingested_at": dt.datetime(2025, 3, 1, hour)}
        return tuple(known.get(f.name) for f in schema)

    stream = arriving(spark, os.path.join(work, "in"), [[beacon("a", 10)], [beacon("b", 12)], [beacon("c", 5), beacon("a", 10)]], schema)
    out = jobs.run_events_ingest(stream, os.path.join(work, "t"), os.path.join(work, "ck"))
    assert sorted(r.event_id for r in out.collect()) == ["a", "b", "c"]


def test_error_alert_is_withdrawn_by_later_requests(spark, sf0001):
    work = tempfile.mkdtemp(prefix="run-stream-")
    schema = read_table(spark, sf0001, "access_log").schema

    def request(second, status):
        known = {"log_timestamp": dt.datetime(2025, 3, 1, 9, 0, second), "status_code": status, "url": "/a", "response_size": 10,
                 "response_time_ms": 5, "ip_address": f"10.0.0.{second}"}
        return tuple(known.get(f.name) for f in schema)

    folder = os.path.join(work, "in")
    run = lambda stream: jobs.run_error_rate_monitor(stream, os.path.join(work, "t"), os.path.join(work, "ck")).count()
    assert run(arriving(spark, folder, [[request(0, 500)]], schema)) == 24
    assert run(arriving(spark, folder, [[request(s, 200) for s in range(1, 50)]], schema)) == 0


def test_error_windows_are_counted_from_hours(spark):
    start = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    times = [(start + dt.timedelta(minutes=37 * i), 500 if i % 7 == 0 else 200) for i in range(90)]
    got = jobs.request_windows_of(spark.createDataFrame(times, "log_timestamp timestamp, status_code int"))
    windows = [start + dt.timedelta(hours=h) for h in range(-23, 56)]
    own = [[code for t, code in times if w <= t < w + dt.timedelta(hours=24)] for w in windows]
    assert sorted((r.requests, r.error_requests) for r in got.collect()) == sorted((len(x), x.count(500)) for x in own if x)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Expand") < plan.rindex("HashAggregate")
