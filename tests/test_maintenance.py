"""Repairing single dates of stored tables."""

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from sitepulse.plans import maintenance, warehouse
from sitepulse.plans.loads import load_sessions_feed
from sitepulse.sources.dated import DatedTable
from oracle import assert_same_rows

DAY = dt.date(2025, 3, 1)


def rows_of(df):
    return sorted([tuple(r) for r in df.collect()], key=str)


def test_only_chosen_dates_are_replaced(spark, tmp_path):
    table = DatedTable(spark, str(tmp_path), "t", "day")
    days = [DAY + dt.timedelta(days=i) for i in range(3)]
    rows = lambda n: spark.createDataFrame([(x, n) for x in days], "day date, n int")
    first = table.replace(rows(1))
    second = table.replace(rows(2), {days[1], dt.date(2030, 1, 1)})
    assert rows_of(table.read()) == [(days[0], 1), (days[1], 2), (days[2], 1)]
    assert {k for k in first.folders if first.folders[k] == second.folders[k]} == {str(days[0]), str(days[2])}
    assert {x.split("_date=")[1][:10] for x in table.read(start=days[2]).inputFiles()} == {str(days[2])}
    table.replace(rows(3).limit(0), {days[0]})
    assert table.dates() == set(days[1:])
    assert table.replace(rows(4), set()).version == 3
    assert all("rows-" in x for x in table.superseded())


def test_stopped_or_second_writer_changes_nothing(spark, tmp_path, monkeypatch):
    table = DatedTable(spark, str(tmp_path), "t", "day")
    rows = spark.createDataFrame([(DAY, 1)], "day date, n int")
    old = table.replace(rows)
    with pytest.raises(Exception, match="stopped midway"):
        table.replace(rows.withColumn("n", F.raise_error(F.lit("stopped midway")).cast("int")), {DAY})
    assert rows_of(table.read()) == [(DAY, 1)]
    other = DatedTable(spark, str(tmp_path), "t", "day")
    monkeypatch.setattr(other, "manifest", lambda: old)
    table.replace(rows.withColumn("n", F.lit(2)))
    with pytest.raises(Exception, match="xist"):
        other.replace(rows.withColumn("n", F.lit(3)))
    assert rows_of(table.read()) == [(DAY, 2)]


def test_late_dates_equal_a_full_load(spark, sf001, tmp_path):
    found = maintenance.reload_late_dates(spark, sf001, root=str(tmp_path))
    assert_same_rows(found, maintenance.RELOAD_LATE_DATES_SQL, sf001)
    table = DatedTable(spark, str(tmp_path), "sessions", "session_date")
    repaired = {r.data_date for r in found.where("table_name = 'sessions'").collect()}
    full = load_sessions_feed(spark, sf001).where(F.col("session_date").isin(*repaired))
    assert rows_of(table.read(dates=repaired).groupBy("session_date").agg(F.count("*"), F.sum(F.xxhash64(*full.columns).cast("decimal(38)")))) == \
        rows_of(full.groupBy("session_date").agg(F.count("*"), F.sum(F.xxhash64(*full.columns).cast("decimal(38)"))))
    before = table.manifest()
    assert rows_of(maintenance.reload_late_dates(spark, sf001, root=str(tmp_path))) == rows_of(found)
    assert table.manifest() == before


def test_updated_summary_equals_a_full_refresh(spark, sf001, tmp_path):
    full = warehouse.refresh_daily_summary(spark, sf001)
    rounded = lambda df: rows_of(df.select([F.round(c, 6) if t == "double" else F.col(c) for c, t in full.dtypes]))
    got = maintenance.update_daily_summary(spark, sf001, root=str(tmp_path))
    table = DatedTable(spark, str(tmp_path), "daily_summary", "report_date")
    assert rounded(table.read()) == rounded(full)
    days = {r.report_date: r.is_new for r in got.collect()}
    assert any(days.values()) and not all(days.values()) and len(days) < full.count()
    recent = maintenance.update_daily_summary(spark, sf001, lookback_days=3)
    assert {r.report_date for r in recent.collect()} == set(sorted(days)[-3:])


def test_one_new_file_touches_only_its_dates(spark, sf0001, tmp_path):
    data, root = tmp_path / "feeds", str(tmp_path / "tables")
    for name in ("web_sessions", "web_events", "access_log"):
        (data / f"{name}.parquet").mkdir(parents=True)
        shutil.copy(f"{sf0001}/{name}.parquet", data / f"{name}.parquet" / "first.parquet")
    assert len(maintenance.update_summary_from_files(spark, str(data), root)) > 100
    assert maintenance.update_summary_from_files(spark, str(data), root) == set()
    table = DatedTable(spark, root, "daily_summary", "report_date")
    before = table.manifest()
    days = set(sorted(table.dates())[20:60:30])
    added = load_sessions_feed(spark, sf0001).select("session_date").where(F.col("session_date").isin(*days)).distinct()
    added = spark.read.parquet(f"{sf0001}/web_sessions.parquet").join(added, "session_date").withColumn("ingested_at", F.current_timestamp())
    added.coalesce(1).write.mode("append").parquet(str(data / "web_sessions.parquet"))
    assert maintenance.update_summary_from_files(spark, str(data), root) == days
    after = table.manifest()
    assert {k for k in after.folders if after.folders[k] != before.folders[k]} == set(map(str, days))


def test_calendar_only_grows(spark, tmp_path):
    table = DatedTable(spark, str(tmp_path), "calendar", "year_start")
    first = maintenance.add_missing_dates(table, dt.date(2024, 5, 31))
    assert first.count() == 365 + 152
    marked = table.read().withColumn("day_name", F.lit("edited"))
    table.replace(marked)
    grown = maintenance.add_missing_dates(table, dt.date(2025, 12, 31))
    assert grown.count() == 365 + 366 + 365 and grown.where("day_name = 'edited'").count() == 365 + 152
    version = table.manifest().version
    maintenance.add_missing_dates(table, dt.date(2025, 12, 31))
    assert table.manifest().version == version


def test_calendar_reaches_the_latest_year(spark, sf0001):
    rows = maintenance.build_date_dimension(spark, sf0001).agg(F.min("full_date"), F.max("full_date"), F.count("*")).first()
    assert tuple(rows) == (dt.date(2023, 1, 1), dt.date(2025, 12, 31), 1096)
