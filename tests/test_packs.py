"""Saved report statements: every one runs, and their totals agree with the feeds."""

import pytest
from pyspark.sql import functions as F

from sitepulse.plans import feeds, packs


@pytest.mark.parametrize("name", sorted(packs.PACKS))
def test_statement_runs(spark, sf001, name):
    df = getattr(packs, name)(spark, sf001)
    rows = df.collect()
    assert rows, name


def test_totals_agree_with_sessions(spark, sf001):
    s = feeds.sessions(spark, sf001).agg(F.sum("sessions").alias("w"), F.sum("conversions").alias("c"),
                                         F.sum("new_users").alias("n")).first()
    by_date = packs.goal_completions_by_date(spark, sf001).agg(
        F.sum("total_sessions"), F.sum("goal_completions")).first()
    assert tuple(by_date) == (s.w, s.c)
    totals = packs.new_vs_returning_totals(spark, sf001).first()
    assert (totals.total_sessions, totals.new_user_sessions) == (s.w, s.n)
    assert abs(totals.new_pct + totals.returning_pct - 100) < 1e-9
    daily = packs.daily_activity(spark, sf001)
    assert daily.where(F.col("returning_users") != F.col("daily_sessions") - F.col("new_users")).count() == 0


def test_quality_counts_are_bounded(spark, sf001):
    q = packs.session_quality_weekly(spark, sf001)
    assert q.where(F.col("high_quality") + F.col("low_quality") > F.col("total_sessions")).count() == 0
    share = packs.revenue_share_by_device(spark, sf001).agg(F.sum("revenue_share_pct")).first()[0]
    assert abs(share - 100) < 1e-6


def test_limits_and_group_filters(spark, sf001):
    assert packs.top_goal_pages(spark, sf001).count() <= 10
    assert packs.goal_completion_rate_by_landing_page(spark, sf001).where("total_sessions < 10").count() == 0
    recent = packs.last_30_days_sessions(spark, sf001).agg(F.min("session_date"), F.max("session_date")).first()
    assert (recent[1] - recent[0]).days <= 29


def test_cohort_labels_segment_lists_and_load_bands(spark, sf001):
    labels = packs.best_worst_cohorts(spark, sf001).groupBy("label").count().collect()
    counts = {r.label: r["count"] for r in labels}
    assert counts.get("top_3", 0) >= 3 or sum(counts.values()) < 6
    users = packs.segment_users(spark, sf001)
    n_users = feeds.sessions(spark, sf001).where("user_pseudo_id IS NOT NULL").select(
        "user_pseudo_id").distinct().count()
    assert users.count() == n_users
    from sitepulse.plans.users import user_segments
    by_segment = {r.segment: r["count"] for r in users.groupBy("segment").count().collect()}
    assert by_segment == {r.segment: r.segment_size for r in user_segments(spark, sf001).collect()}
    bands = packs.load_time_vs_bounce(spark, sf001)
    assert bands.where("bounce_rate_pct < 0 OR bounce_rate_pct > 100").count() == 0


def test_top_lists_hold_the_largest_groups(spark, sf001):
    from sitepulse.functions.urls import url_path
    top = [(r.landing_path, r.goal_completions) for r in packs.top_goal_pages(spark, sf001).collect()]
    all_pages = feeds.sessions(spark, sf001).where("landing_page IS NOT NULL").groupBy(
        url_path(F.col("landing_page")).alias("p")).agg(F.sum("conversions").alias("g")).collect()
    expect = sorted(((-r.g, r.p) for r in all_pages))[:10]
    assert top == [(p, -g) for g, p in expect]
    first = packs.top_channels_all_time(spark, sf001).first()
    most = feeds.sessions(spark, sf001).groupBy("channel_grouping").agg(F.sum("sessions").alias("w")).orderBy(
        F.col("w").desc()).first()
    assert (first.channel, first.total_sessions) == (most.channel_grouping, most.w)


def test_trends_and_rankings(spark, sf001):
    rows = packs.cvr_daily_trend(spark, sf001).orderBy("session_date").collect()
    for i, r in enumerate(rows):
        window = [x.cvr_pct for x in rows[max(0, i - 6):i + 1]]
        assert abs(r.cvr_7day_avg - sum(window) / len(window)) < 1e-9
        assert r.above_target == (r.cvr_pct >= packs.CVR_TARGET_PCT)
    ranked = packs.page_engagement_ranking(spark, sf001).collect()
    assert len(ranked) <= 10 and all(0 <= r.score <= 1.0 + 1e-9 for r in ranked)
    assert [r.score for r in ranked] == sorted((r.score for r in ranked), reverse=True)
    ratios = packs.funnel_stage_ratios(spark, sf001).orderBy("stage_order").collect()
    assert ratios[0].pct_of_first == 100.0 and all(r.pct_of_previous <= 100.0 for r in ratios[1:])
    by_device = packs.click_path_funnel_by_device(spark, sf001).agg(F.sum("checkout")).first()[0]
    from sitepulse.plans.behavior import click_path_funnel
    total = {r.stage: r.sessions for r in click_path_funnel(spark, sf001).collect()}["checkout"]
    assert by_device == total


SQL_CASES = [
    ("goal_completions_by_channel", packs.GOAL_COMPLETIONS_BY_CHANNEL_SQL),
    ("revenue_by_date", packs.REVENUE_BY_DATE_SQL),
    ("conversion_rate_by_channel", packs.CONVERSION_RATE_BY_CHANNEL_SQL),
    ("bounce_rate_by_device", packs.BOUNCE_RATE_BY_DEVICE_SQL),
    ("session_quality_weekly", packs.SESSION_QUALITY_WEEKLY_SQL),
    ("weekly_activity", packs.WEEKLY_ACTIVITY_SQL),
    ("monthly_traffic_comparison", packs.MONTHLY_TRAFFIC_COMPARISON_SQL),
    ("new_vs_returning_totals", packs.NEW_VS_RETURNING_TOTALS_SQL),
    ("top_goal_pages", packs.TOP_GOAL_PAGES_SQL),
    ("cvr_daily_trend", packs.CVR_DAILY_TREND_SQL),
    ("link_summary", packs.LINK_SUMMARY_SQL),
    ("platform_summary", packs.PLATFORM_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_statement_matches_sql(spark, sf001, name, sql):
    from oracle import assert_same_rows
    assert assert_same_rows(getattr(packs, name)(spark, sf001), sql, sf001) > 0


def test_link_summary_seo_kpis_and_cohort_channels(spark, sf001):
    from sitepulse.plans.seo import link_analysis
    links = link_analysis(spark, sf001)
    summary = packs.link_summary(spark, sf001).first()
    assert summary.pages == links.count()
    assert summary.orphan_pages == links.where("is_orphan").count()
    kpis = packs.seo_kpis(spark, sf001).first()
    assert kpis.pages == summary.pages and kpis.organic_sessions >= 0
    best = packs.cohort_best_channel(spark, sf001).collect()
    assert best and all(0 < r.best_channel_share_pct <= 100 for r in best)


def test_platform_summary_totals(spark, sf001):
    row = packs.platform_summary(spark, sf001).first()
    s = feeds.sessions(spark, sf001).agg(F.sum("sessions")).first()[0]
    assert row.sessions == s and row.events == feeds.events(spark, sf001).count()
    assert row.days_covered >= 1 and row.crawled_pages == feeds.crawls(spark, sf001).count()
