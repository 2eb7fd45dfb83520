"""Replacing stored tables, and small hand-made cases of report values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sitepulse.plans.users import attribution_models_of, user_segments_of
from sitepulse.sources import sinks


def test_full_reload_drops_dates_that_are_gone(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "n int, day string")
    sinks.replace_table(rows, str(tmp_path), "t", ["day"])
    sinks.replace_table(rows.where("day = 'b'"), str(tmp_path), "t", ["day"])
    assert [r.n for r in sinks.read_existing(spark, str(tmp_path), "t").collect()] == [2]
    sinks.append_table(rows.where("day = 'a'"), str(tmp_path), "t", ["day"])
    sinks.overwrite_table(rows.where("day = 'b'").withColumn("n", F.lit(7)), str(tmp_path), "t", ["day"])
    assert sorted(r.n for r in sinks.read_existing(spark, str(tmp_path), "t").collect()) == [1, 7]


def test_stopped_write_keeps_the_old_table(spark, tmp_path):
    sinks.overwrite_table(spark.range(5), str(tmp_path), "t")
    with pytest.raises(Exception, match="stopped midway"):
        sinks.overwrite_table(spark.range(9).select(F.when(F.col("id") > 7, F.raise_error(F.lit("stopped midway"))).otherwise(F.col("id")).alias("id")), str(tmp_path), "t")
    assert sinks.read_existing(spark, str(tmp_path), "t").count() == 5


def test_one_first_and_last_session_at_a_tie(spark):
    """Made-up sessions of one user that only the channel tells apart."""
    day, at = dt.date(2025, 1, 1), dt.datetime(2025, 1, 2)
    rows = [("u", "Email", day, at, None, 1, 5.0), ("u", "Social", day, at, None, 1, 5.0)]
    got = attribution_models_of(spark.createDataFrame(
        rows, "user_pseudo_id string, channel_grouping string, session_date date, ingested_at timestamp, session_id string, conversions int, revenue double"))
    assert got.agg(F.sum("first_touch_conversions"), F.sum("last_touch_conversions")).first() == (2.0, 2.0)


def test_segments_need_no_single_partition_of_users(spark):
    rows = spark.createDataFrame([("a", dt.date(2025, 6, 1)), ("b", dt.date(2025, 1, 1)), (None, dt.date(2025, 6, 2))], "user_pseudo_id string, session_date date")
    assert {r.segment: r.segment_size for r in user_segments_of(rows).collect()} == {"returning_user": 1, "lost_user": 1}
