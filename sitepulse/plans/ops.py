"""Operations reports over the loader run history and the alert history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sitepulse.functions.calendar import utc_date
from sitepulse.functions.metrics import pct
from sitepulse.sources.raw import read_table

C = F.col


def _status():
    return F.lower(F.trim(C("status")))


def load_run_stats_of(runs: DataFrame) -> DataFrame:
    """Per job: runs, successes, failures, success share, mean duration, last run."""
    g = runs.groupBy("job_name").agg(
        F.count(F.lit(1)).alias("total_runs"),
        F.count_if(_status() == "success").alias("successes"),
        F.count_if(_status() == "failed").alias("failed_runs"),
        (F.sum(F.coalesce(C("duration_s"), F.lit(0.0))) / F.count(F.lit(1))).alias("avg_duration_s"),
        F.max("started_at").alias("last_run_at"),
        F.max_by(_status(), F.struct("started_at", "run_id")).alias("last_status"))
    return g.select("job_name", "total_runs", "successes", "failed_runs",
                    pct(C("successes"), C("total_runs")).alias("success_rate_pct"),
                    "avg_duration_s", "last_run_at", "last_status")


def load_run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loader job: runs, success share and mean duration."""
    return load_run_stats_of(read_table(spark, data_dir, "load_runs"))


LOAD_RUN_STATS_SQL = """
SELECT job_name, count(*) AS total_runs,
       count(*) FILTER (WHERE lower(trim(status)) = 'success') AS successes,
       count(*) FILTER (WHERE lower(trim(status)) = 'failed') AS failed_runs,
       100.0 * count(*) FILTER (WHERE lower(trim(status)) = 'success') / count(*) AS success_rate_pct,
       sum(coalesce(duration_s, 0)) / count(*) AS avg_duration_s, max(started_at) AS last_run_at,
       arg_max(lower(trim(status)), (started_at, run_id)) AS last_status
FROM load_runs GROUP BY job_name
"""


def row_count_monitor_of(runs: DataFrame, keep_days: int = 30) -> DataFrame:
    """Daily rows loaded per job against its previous loaded day (last 30 days kept).

    The per-(job, day) frame has one row per job and day, so the windows over
    a job's days are small.
    """
    ok = runs.where(_status().isin("success", "partial") & C("rows_loaded").isNotNull())
    daily = ok.groupBy("job_name", utc_date(C("started_at")).alias("run_date")).agg(
        F.sum("rows_loaded").cast("long").alias("rows_loaded"))
    recent = daily.withColumn("_r", F.row_number().over(
        Window.partitionBy("job_name").orderBy(C("run_date").desc()))).where(C("_r") <= keep_days)
    w = Window.partitionBy("job_name").orderBy("run_date")
    out = recent.withColumn("prev_rows", F.lag("rows_loaded").over(w))
    change = F.when(C("prev_rows").isNotNull() & (C("prev_rows") != 0),
                    (C("rows_loaded") - C("prev_rows")) * 100.0 / C("prev_rows"))
    return out.select("job_name", "run_date", "rows_loaded", "prev_rows", change.alias("change_pct"),
                      F.coalesce(change < -10, F.lit(False)).alias("alert"))


def row_count_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows loaded per job and day, flagged when they drop more than 10 %."""
    return row_count_monitor_of(read_table(spark, data_dir, "load_runs"))


ROW_COUNT_MONITOR_SQL = """
WITH d AS (SELECT job_name, (started_at AT TIME ZONE 'UTC')::DATE AS run_date, sum(rows_loaded)::BIGINT AS rows_loaded
           FROM load_runs WHERE lower(trim(status)) IN ('success', 'partial') AND rows_loaded IS NOT NULL GROUP BY 1, 2),
k AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY job_name ORDER BY run_date DESC) <= 30),
p AS (SELECT *, lag(rows_loaded) OVER (PARTITION BY job_name ORDER BY run_date) AS prev_rows FROM k)
SELECT job_name, run_date, rows_loaded, prev_rows,
       CASE WHEN prev_rows <> 0 THEN (rows_loaded - prev_rows) * 100.0 / prev_rows END AS change_pct,
       coalesce(CASE WHEN prev_rows <> 0 THEN (rows_loaded - prev_rows) * 100.0 / prev_rows END < -10, false) AS alert
FROM p
"""


def alert_summary_of(alerts: DataFrame) -> DataFrame:
    """Alerts per day and severity, plus per-severity totals (alert_date null).

    Both levels come from one grouping-sets aggregate (one scan).
    """
    a = alerts.select(utc_date(C("created_at")).alias("alert_date"),
                      F.lower(F.trim(C("severity"))).alias("severity"), "is_resolved",
                      F.when(C("is_resolved") & (C("resolved_at") >= C("created_at")),
                             (F.unix_micros(C("resolved_at")) - F.unix_micros(C("created_at"))) / 3.6e9
                             ).alias("hours"))
    g = a.groupingSets([["alert_date", "severity"], ["severity"]], "alert_date", "severity").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_if(~C("is_resolved")).alias("open_alerts"),
        F.percentile("hours", 0.5).alias("median_hours_to_resolve"))
    return g.select("alert_date", "severity", "alerts", "open_alerts", "median_hours_to_resolve")


def alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert totals by severity and open state, and the daily trend."""
    return alert_summary_of(read_table(spark, data_dir, "alert_history"))


ALERT_SUMMARY_SQL = """
WITH a AS (SELECT (created_at AT TIME ZONE 'UTC')::DATE AS alert_date, lower(trim(severity)) AS severity, is_resolved,
                  CASE WHEN is_resolved AND resolved_at >= created_at
                       THEN (epoch_us(resolved_at) - epoch_us(created_at)) / 3.6e9 END AS hours FROM alert_history)
SELECT alert_date, severity, count(*) AS alerts, count(*) FILTER (WHERE NOT is_resolved) AS open_alerts,
       quantile_cont(hours, 0.5) AS median_hours_to_resolve FROM a GROUP BY 1, 2
UNION ALL
SELECT NULL, severity, count(*), count(*) FILTER (WHERE NOT is_resolved), quantile_cont(hours, 0.5) FROM a GROUP BY 2
"""
