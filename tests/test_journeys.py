"""Journeys to a conversion, first submits and quantiles on small rows made up for the tests."""

import datetime as dt
import random
import statistics

from pyspark.sql import functions as F

from sitepulse.operators.selection import exact_quantiles
from sitepulse.plans import behavior, comparisons, journeys, seo

SESSIONS = "user_pseudo_id string, session_date date, ingested_at timestamp, session_id string, channel_grouping string, conversions int, revenue double"


def test_journeys_end_at_each_conversion(spark):
    day = lambda n: dt.date(2025, 3, n)
    at = dt.datetime(2025, 4, 1)
    rows = [("a", day(1), at, "1", "Email", 0, 0.0), ("a", day(1), at, "2", "Email", 0, 0.0), ("a", day(3), at, "3", "Email", 0, 0.0), ("a", day(3), at, "4", "Direct", 2, 5.0),
            ("a", day(3), at, "5", "Direct", 1, 1.0), ("a", day(9), at, "6", "Social", 0, 0.0), (None, day(1), at, "7", "Email", 4, 9.0), ("b", day(2), at, None, "Direct", 1, 2.0)]
    found = {r.path: tuple(r)[1:] for r in journeys.conversion_paths_of(spark.createDataFrame(rows, SESSIONS)).collect()}
    assert found == {"Email > Direct": (1, 1, 2, 5.0, 4.0, 2.0), "Direct": (2, 2, 2, 3.0, 1.0, 0.0)}


def test_one_user_with_most_sessions(spark):
    """The client's sessions meet in one row per day, and its conversions add up."""
    rows = spark.range(20_000).select(F.lit("u").alias("user_pseudo_id"), F.expr("date_add(DATE'2025-01-01', CAST(id % 150 AS INT))").alias("session_date"), F.lit(dt.datetime(2025, 7, 1)).alias("ingested_at"),
                                      F.col("id").cast("string").alias("session_id"), F.expr("elt(1 + CAST(id % 3 AS INT), 'a', 'b', 'c')").alias("channel_grouping"),
                                      F.expr("CAST(id % 7 = 0 AS INT)").alias("conversions"), F.lit(1.0).alias("revenue"))
    paths = journeys.conversion_paths_of(rows)
    assert paths.agg(F.sum("conversions"), F.sum("journeys"), F.max("users")).first() == (2858, 2858, 1)


def test_pages_before_a_submit_in_a_long_session(spark):
    """A session of many hours; only views strictly before its first submit count."""
    start = dt.datetime(2025, 3, 1, 22, 30)
    rows = [("s", start + dt.timedelta(minutes=20 * i), "pageview", "tablet" if i else "desktop") for i in range(12)]
    rows += [("s", start + dt.timedelta(minutes=100), "form_submit", None), ("s", start + dt.timedelta(minutes=200), "form_submit", None), ("t", start, "form_submit", None), ("u", start, "pageview", None)]
    got = behavior.pages_before_first_submit_of(spark.createDataFrame(rows, "session_id string, event_timestamp timestamp, event_type string, device_type string")).collect()
    assert {r.device_type: (r.converting_sessions, r.avg_pages_before) for r in got} == {"desktop": (1, 5.0), None: (1, 0.0)}


def test_quantiles_are_exact(spark):
    rng = random.Random(2)
    groups = {"skewed": [rng.lognormvariate(0, 9) * rng.choice((-1, 1)) for _ in range(3000)], "ties": [float(rng.randint(0, 3)) for _ in range(999)], "one": [5.0], "two": [1.0, 2.0], "wide": [-1.7e308, 0.0, 1.7e308]}
    rows = [(k, x) for k, own in groups.items() for x in own] + [("two", None), ("two", float("nan")), ("none", None)]
    found = exact_quantiles(spark.createDataFrame(rows, "k string, x double").repartition(5), "k", "x", [0.0, 0.25, 0.5, 0.75, 1.0])
    assert set(found) == set(groups)
    for k, own in groups.items():
        quartiles = statistics.quantiles(own, n=4, method="inclusive") if len(own) > 1 else own * 3
        assert all(abs(a - b) <= 1e-9 * abs(b) for a, b in zip(found[k], [min(own), *quartiles, max(own)], strict=True)), k


def test_best_channel_and_empty_month(spark):
    days = spark.createDataFrame([(dt.date(2025, 3, 2), "b", 1, 10, 1.0), (dt.date(2025, 3, 3), "a", 1, 10, 1.0), (dt.date(2025, 2, 1), "c", 9, 10, 1.0), (dt.date(2025, 1, 31), "c", 9, 10, 1.0)],
                                 "session_date date, channel string, goal_completions long, sessions long, revenue double")
    assert tuple(comparisons.month_to_date_conversions_of(days, dt.date(2025, 3, 9)).first()) == (2, 20, 2.0, 9, 10, 1.0, "a", 10.0)
    assert tuple(comparisons.month_to_date_conversions_of(days, dt.date(2025, 6, 9)).first()) == (0, 0, 0.0, 0, 0, 0.0, None, None)


def test_own_page_rules(spark, sf0001):
    found = seo.page_type_performance(spark, sf0001, rules=[("^/blog/", "reading"), ("/", "rest")]).where("grouping = 'page_type'")
    assert {r.value for r in found.collect()} == {"reading", "rest"}
