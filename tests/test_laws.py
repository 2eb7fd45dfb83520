"""Arithmetic laws of the reports, and approximate answers within their error bounds."""

from pyspark.sql import functions as F

from sitepulse.plans import behavior, feeds, traffic, users


def test_funnel_never_rises(spark, sf001):
    reached = [r.users_reached for r in traffic.session_funnel(spark, sf001).orderBy("stage_order").collect()]
    assert reached == sorted(reached, reverse=True) and reached[0] > 0


def test_attribution_models_conserve_totals(spark, sf001):
    a = users.attribution_models(spark, sf001).agg(*[F.sum(c).alias(c) for c in (
        "first_touch_conversions", "last_touch_conversions", "linear_conversions",
        "first_touch_revenue", "last_touch_revenue", "linear_revenue")]).first()
    s = feeds.sessions(spark, sf001).where(F.col("user_pseudo_id").isNotNull()).agg(
        F.sum("conversions").alias("c"), F.sum("revenue").alias("r")).first()
    for k in ("first_touch", "last_touch", "linear"):
        assert abs(a[f"{k}_conversions"] - s.c) < 1e-6
        assert abs(a[f"{k}_revenue"] - s.r) < 1e-4


def test_segments_cover_all_users(spark, sf001):
    total = users.user_segments(spark, sf001).agg(F.sum("segment_size")).first()[0]
    n = feeds.sessions(spark, sf001).where(F.col("user_pseudo_id").isNotNull()).select(
        "user_pseudo_id").distinct().count()
    assert total == n


def test_approx_daily_users_within_five_percent(spark, sf001):
    e = feeds.events(spark, sf001)
    exact = e.groupBy(F.to_date("event_timestamp").alias("event_date")).agg(
        F.countDistinct("user_id").alias("u"), F.countDistinct("session_id").alias("s"))
    j = behavior.approx_daily_unique_users(spark, sf001).join(exact, "event_date")
    bad = j.where((F.abs(F.col("approx_users") - F.col("u")) > 0.05 * F.col("u"))
                  | (F.abs(F.col("approx_sessions") - F.col("s")) > 0.05 * F.col("s")))
    assert bad.count() == 0


def test_approx_top_landing_pages_is_exact_top(spark, sf001):
    got = [(r.landing_path, r.est_sessions) for r in traffic.approx_top_landing_pages(spark, sf001).collect()]
    from sitepulse.functions.urls import url_path
    exact = feeds.sessions(spark, sf001).where(F.col("landing_page").isNotNull()).groupBy(
        url_path(F.col("landing_page")).alias("p")).agg(F.sum("sessions").alias("w")).orderBy(
        F.col("w").desc(), "p").limit(20).collect()
    assert got == [(r.p, r.w) for r in exact]


def test_reports_run_on_odd_tables(spark):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert traffic.daily_traffic(spark, odd).count() > 0
    assert behavior.page_transitions(spark, odd).count() > 0
    assert users.user_cohort_retention(spark, odd).where(
        (F.col("weeks_since_cohort") == 0) & (F.col("retention_pct") != 100)).count() == 0
