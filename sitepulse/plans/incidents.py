"""Repeated alerts merged into incidents that open and close."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitepulse.functions.calendar import utc_date
from sitepulse.functions.metrics import count_when, pct
from sitepulse.plans import feeds
from sitepulse.plans.alerts import daily_series, ops_rows, threshold_rows
from sitepulse.session import cut_lineage, new_run_id, warehouse_root
from sitepulse.sources import sinks
from sitepulse.sources.raw import read_table

C = F.col


def _error_rates(requests: DataFrame) -> DataFrame:
    """Per day with requests, the error rate of the 24 hours up to its last one.

    These are all requests of the day and the later ones of the day before, so
    each request counts for its own day and perhaps for the next.
    """
    failed = count_when(C("status_code") >= 400)
    rows = requests.select(utc_date(C("log_timestamp")).alias("day"), "log_timestamp", "status_code")
    last = rows.groupBy("day").agg(F.max("log_timestamp").alias("last"))
    following = last.select(F.date_sub("day", 1).alias("day"), "last")
    late = rows.join(F.broadcast(following), "day").where(C("log_timestamp") > C("last") - F.expr("INTERVAL 24 HOURS"))
    counts = rows.groupBy("day").agg(F.count("*").alias("n"), failed.alias("failed")).union(
        late.groupBy(F.date_add("day", 1)).agg(F.count("*"), failed))
    return counts.groupBy("day").agg(pct(F.sum("failed"), F.sum("n")).alias("err"))


def daily_alerts_of(sessions: DataFrame, requests: DataFrame, crawls_raw: DataFrame, sessions_raw: DataFrame) -> DataFrame:
    """What every alert check says on each date from the first to the last session, as if it had run that night.

    All inputs are first reduced to a row per date; the windows see only those.
    """
    series = daily_series(sessions)
    first = series.agg(F.min("session_date").alias("first"), F.max("session_date").alias("final"))
    days = first.where("first IS NOT NULL").select(F.explode(F.sequence("first", "final")).alias("day"))

    def by_day(rows: DataFrame, day, *sums) -> DataFrame:
        """Sums per date; what lies before the first date counts for it."""
        return rows.where(day.isNotNull()).crossJoin(F.broadcast(first)).groupBy(F.greatest(day, "first").alias("day")).agg(*sums)

    loads = by_day(crawls_raw, utc_date(C("scraped_at")), F.sum("load_time_ms").alias("load_ms"), F.count("load_time_ms").alias("loads"))
    arrivals = by_day(sessions_raw, utc_date(C("ingested_at")), F.max("ingested_at").alias("arrived"))
    errors = _error_rates(requests).withColumnRenamed("day", "on")
    errors = by_day(errors, C("on"), F.max_by("err", "on").alias("err"))
    order = Window.orderBy("day")
    so_far, week = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(-7, -1)
    grid = days.join(series.withColumnRenamed("session_date", "day"), "day", "left")
    for rows in (loads, arrivals, errors):
        grid = grid.join(rows, "day", "left")
    night = F.datediff(F.date_add("day", 1), F.lit("1970-01-01")).cast("long") * 86_400_000_000
    values = grid.select(
        "day", F.lag("sessions").over(order).cast("double").alias("s_y"), F.lag("sessions", 2).over(order).cast("double").alias("s_y1"), F.avg("sessions").over(week).alias("s_week"),
        F.lag("bounce_rate_pct").over(order).alias("b_y"), F.lag("bounce_rate_pct", 2).over(order).alias("b_y1"),
        F.lag("cvr_pct").over(order).alias("c_y"), F.avg("cvr_pct").over(week).alias("c_week"),
        F.try_divide(F.sum("load_ms").over(so_far), F.sum("loads").over(so_far)).alias("load"), F.last("err", ignorenulls=True).over(so_far).alias("err"),
        ((night - F.unix_micros(F.max("arrived").over(so_far))) / 3.6e9).alias("hours"))
    checks = [F.struct(*[row[x].alias(x) for x in ("check", "status", "severity")]) for row in (*threshold_rows(), *ops_rows())]
    return values.select("day", F.explode(F.array(*checks)).alias("r")).select("day", "r.*")


def incidents_of(alerts: DataFrame) -> DataFrame:
    """Unbroken runs of alert days per check, from what each check says on each date."""
    final = alerts.agg(F.max("day").alias("final"))
    place = F.row_number().over(Window.partitionBy("check").orderBy("day"))
    runs = alerts.where("status = 'alert'").withColumn("run", F.date_sub("day", place)).groupBy("check", "run").agg(
        F.min("day").alias("opened_on"), F.max("day").alias("last_alert_on"), F.count("*").cast("int").alias("alert_days"), F.min("severity").alias("worst_severity"))
    closed = F.when(C("last_alert_on") < C("final"), F.date_add("last_alert_on", 1))
    return runs.crossJoin(F.broadcast(final)).select("check", "opened_on", "last_alert_on", "alert_days", "worst_severity", closed.alias("closed_on"))


def merged_incidents(stored: DataFrame, found: DataFrame) -> DataFrame:
    """The stored incidents brought up to date: one row each; those that no longer hold are closed."""
    gone = stored.join(found.select("check", "opened_on"), ["check", "opened_on"], "left_anti")
    return found.unionByName(gone.withColumn("closed_on", F.coalesce("closed_on", F.date_add("last_alert_on", 1))))


def alert_incidents(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Incidents of all alert checks, merged into the table of incidents under ``root``."""
    found = cut_lineage(incidents_of(daily_alerts_of(feeds.sessions(spark, data_dir), feeds.requests(spark, data_dir),
                                                     read_table(spark, data_dir, "page_crawls"), read_table(spark, data_dir, "web_sessions"))))
    root = root or f"{warehouse_root(spark)}/incidents-{new_run_id()}"
    stored = sinks.read_existing(spark, root, "alert_incidents")
    sinks.replace_table(found if stored is None else merged_incidents(stored, found), root, "alert_incidents")
    return found
