"""Keeping loaded tables right as rows arrive late: only the dates that new rows touch are written again."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.functions.calendar import utc_date
from sitepulse.plans import feeds
from sitepulse.plans.loads import events_rows, sessions_rows
from sitepulse.plans.warehouse import DATE_DIMENSION_START, daily_summary_of, date_dimension
from sitepulse.session import cut_lineage, new_run_id, warehouse_root
from sitepulse.sources.dated import DatedTable, input_files
from sitepulse.sources.raw import read_table, table_path

C = F.col


def default_cutoff(spark: SparkSession, data_dir: str, days: int = 7) -> dt.datetime:
    """Midnight UTC ``days`` days before the latest date of a valid session."""
    rows = sessions_rows(read_table(spark, data_dir, "web_sessions"))
    latest = rows.agg(F.max("session_date")).first()[0] or dt.date(1970, 1, 8)
    return dt.datetime.combine(latest - dt.timedelta(days=days), dt.time(0), dt.UTC)


def _fresh_root(spark: SparkSession) -> str:
    return f"{warehouse_root(spark)}/dated-{new_run_id()}"


def _dates(rows: DataFrame, day: Column) -> set[dt.date]:
    """The different dates of some rows: one per calendar day, so few whatever the number of rows."""
    return {r[0] for r in rows.select(day.alias("day")).distinct().collect() if r[0]}


# ------------------------------------------------------------------ late rows

def repair_dates(table: DatedTable, complete: DataFrame, late: Column) -> DataFrame:
    """Replace dates of a loaded table that received late rows by their ``complete`` rows.

    ``late`` tells late rows from those loaded before. Dates that the table doesn't
    have are left alone, and so are dates that already hold all their rows. Returns
    ``data_date``, ``rows_before``, ``late_rows`` and ``rows_after``.
    """
    touched = _dates(complete.where(late), C(table.by)) & table.dates()
    rows = complete.where(C(table.by).isin(*touched)) if touched else complete.limit(0)
    counts = cut_lineage(rows.groupBy(C(table.by).alias("data_date")).agg(F.count_if(~late).alias("rows_before"), F.count_if(late).alias("late_rows"))
                         .withColumn("rows_after", C("rows_before") + C("late_rows")))
    stored = {r[0]: r[1] for r in table.read(dates=touched).groupBy(table.by).count().collect()} if touched else {}
    stale = {r.data_date for r in counts.collect() if stored.get(r.data_date) != r.rows_after}
    table.replace(rows, stale)
    return counts


def reload_late_dates(spark: SparkSession, data_dir: str, cutoff: dt.datetime | None = None, root: str | None = None) -> DataFrame:
    """Repair the dates of the sessions and events tables that rows reached after ``cutoff``.

    Tables under ``root`` are repaired; where there are none (or no ``root``), they are
    first loaded from the rows that had arrived by ``cutoff``. A rerun changes nothing.
    """
    cutoff, root = cutoff or default_cutoff(spark, data_dir), root or _fresh_root(spark)
    late, found = C("ingested_at") >= F.lit(cutoff), []
    for name, rows, by in (("sessions", sessions_rows(read_table(spark, data_dir, "web_sessions")), "session_date"),
                           ("events", events_rows(read_table(spark, data_dir, "web_events")).withColumn("event_date", utc_date(C("event_time"))), "event_date")):
        table = DatedTable(spark, root, name, by)
        if table.manifest().schema is None:
            table.replace(rows.where(~late))
        found.append(repair_dates(table, rows, late).select(F.lit(name).alias("table_name"), "data_date", "rows_before", "late_rows", "rows_after"))
    return reduce(DataFrame.unionByName, found)


# ------------------------------------------------------------------ daily summary

def _summary_feeds() -> dict:
    """How to clean each raw feed of the summary, and its rows' date."""
    return {"web_sessions": (feeds.clean_sessions, C("session_date")),
            "web_events": (feeds.clean_events, utc_date(C("event_timestamp"))),
            "access_log": (feeds.clean_requests, utc_date(C("log_timestamp")))}


def _summary(raw: dict[str, DataFrame], dates: set[dt.date] | None = None) -> DataFrame:
    """The daily summary of raw feeds, for some dates or all; the dates reach the scans as filters."""
    rows = []
    for name, (clean, day) in _summary_feeds().items():
        rows.append(clean(raw[name] if dates is None else raw[name].where(day.isin(*dates)) if dates else raw[name].limit(0)))
    return daily_summary_of(*rows)


def _touched(new: dict[str, DataFrame]) -> set[dt.date]:
    return set().union(*[_dates(clean(new[name]), day) for name, (clean, day) in _summary_feeds().items() if name in new])


def _looked_back(raw: dict[str, DataFrame], dates: set[dt.date], days: int | None) -> set[dt.date]:
    if days is None or not dates:
        return dates
    latest = feeds.clean_sessions(raw["web_sessions"]).agg(F.max("session_date")).first()[0]
    return {x for x in dates if latest and x > latest - dt.timedelta(days=days)}


def update_daily_summary(spark: SparkSession, data_dir: str, cutoff: dt.datetime | None = None, lookback_days: int | None = None, root: str | None = None) -> DataFrame:
    """Recompute the days of the stored daily summary that rows reached after ``cutoff``.

    Returns these days' rows, with ``is_new`` for days the table didn't have. With
    ``lookback_days``, only days after the latest session date minus so many are
    updated. Without a stored table under ``root``, one is first made of the rows
    from before ``cutoff``.
    """
    cutoff = cutoff or default_cutoff(spark, data_dir)
    raw = {name: read_table(spark, data_dir, name) for name in _summary_feeds()}
    late = {name: C("log_timestamp" if name == "access_log" else "ingested_at") >= F.lit(cutoff) for name in raw}
    table = DatedTable(spark, root or _fresh_root(spark), "daily_summary", "report_date")
    if table.manifest().schema is None:
        table.replace(_summary({name: rows.where(~late[name]) for name, rows in raw.items()}))
    known = table.dates()
    dates = _looked_back(raw, _touched({name: rows.where(late[name]) for name, rows in raw.items()}), lookback_days)
    table.replace(_summary(raw, dates), dates)
    is_new = ~C("report_date").isin(*known) if known else F.lit(True)
    return table.read(dates=dates).withColumn("is_new", is_new)


def update_summary_from_files(spark: SparkSession, data_dir: str, root: str, lookback_days: int | None = None) -> set[dt.date]:
    """Bring the daily summary under ``root`` up to date with files added to the feeds since the last call.

    Only new files are read to find the days they touch, and only those days are
    computed again; they are returned. If a file that was read before has changed
    or is gone, any day may have: then the whole table is rebuilt.
    """
    table = DatedTable(spark, root, "daily_summary", "report_date")
    seen = table.manifest().inputs
    files = {name: input_files(spark, table_path(data_dir, name)) for name in _summary_feeds()}
    present = {path: state for own in files.values() for path, state in own.items()}
    raw = {name: read_table(spark, data_dir, name) for name in _summary_feeds()}
    if not seen or any(present.get(path) != state for path, state in seen.items()):
        table.replace(_summary(raw), inputs=present)
        return table.dates()
    added = {name: [path for path in own if path not in seen] for name, own in files.items()}
    new = {name: spark.read.schema(raw[name].schema).parquet(*paths) for name, paths in added.items() if paths}
    dates = _looked_back(raw, _touched(new), lookback_days)
    table.replace(_summary(raw, dates), dates, {path: present[path] for paths in added.values() for path in paths})
    return dates


# ------------------------------------------------------------------ calendar

def last_loaded_date(spark: SparkSession, data_dir: str) -> dt.date:
    """The latest date of a valid session or event."""
    sessions = sessions_rows(read_table(spark, data_dir, "web_sessions")).agg(F.max("session_date").alias("day"))
    events = events_rows(read_table(spark, data_dir, "web_events")).agg(F.max(utc_date(C("event_time"))).alias("day"))
    return sessions.union(events).agg(F.max("day")).first()[0] or DATE_DIMENSION_START


def add_missing_dates(table: DatedTable, end: dt.date) -> DataFrame:
    """Add the calendar years up to ``end`` that a date table lacks; rows that it has stay as they are.

    The table keeps a year per folder, under its first day.
    """
    days = date_dimension(table.spark, end=end).withColumnRenamed("date", "full_date").withColumn("year_start", F.trunc("full_date", "year"))
    if table.manifest().schema is not None:
        old = table.read()
        days = days.join(F.broadcast(old.select("date_id")), "date_id", "left_anti")
        partial = _dates(days, C("year_start")) & table.dates()
        days = days.unionByName(old.where(C("year_start").isin(*partial))) if partial else days
    table.replace(days, _dates(days, C("year_start")))
    return table.read().drop("year_start")


def build_date_dimension(spark: SparkSession, data_dir: str, end_date: dt.date | None = None, root: str | None = None) -> DataFrame:
    """The calendar that facts refer to, up to ``end_date`` or the end of the latest loaded row's year."""
    end = end_date or last_loaded_date(spark, data_dir).replace(month=12, day=31)
    return add_missing_dates(DatedTable(spark, root or _fresh_root(spark), "calendar", "year_start"), end)


RELOAD_LATE_DATES_SQL = f"""
WITH {feeds.SESSIONS_SQL}, {feeds.EVENTS_SQL},
cut AS (SELECT (max(session_date) - 7)::TIMESTAMP AT TIME ZONE 'UTC' AS cutoff FROM sessions),
dated AS (SELECT 'sessions' AS table_name, session_date AS data_date, ingested_at FROM sessions
          UNION ALL SELECT 'events', (event_timestamp AT TIME ZONE 'UTC')::DATE, ingested_at FROM events)
SELECT table_name, data_date, count(*) FILTER (WHERE ingested_at < cutoff) AS rows_before,
       count(*) FILTER (WHERE ingested_at >= cutoff) AS late_rows, count(*) AS rows_after
FROM dated, cut GROUP BY 1, 2 HAVING rows_before > 0 AND late_rows > 0
"""
