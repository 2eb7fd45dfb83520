"""Structured Streaming versions of the ingest and monitoring jobs.

Sources are folders where feed files arrive (Parquet, one or more files per
delivery). Two patterns are used:

* Event ingest appends, per micro-batch, the passing and cleaned events whose
  event_id their date does not hold yet, however late they arrive (repeated
  beacons are identical, so they have the same date).
* KPI monitors need exact distinct counts and whole-day answers, which
  streaming aggregation state cannot give, so each micro-batch is handled in
  ``foreachBatch``: the batch is landed idempotently (partitioned by date and
  batch id, overwrite), then only the dates the batch touched are recomputed
  from the landed rows (partition pruning) and written with dynamic
  partition overwrite. A retried or restarted batch rewrites the same
  partitions, so the tables after a restart equal an uninterrupted run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sitepulse.functions.calendar import utc_date
from sitepulse.operators.validation import passing, quarantine, trim_strings
from sitepulse.plans import feeds
from sitepulse.plans.alerts import threshold_alerts_of
from sitepulse.plans.behavior import daily_event_kpis_of
from sitepulse.sources import sinks

C = F.col

STREAM_EVENT_COLUMNS = ["event_id", "event_time", "session_id", "user_pseudo_id", "event_name",
                        "page_url", "scroll_depth_pct", "event_value", "ingested_at"]


def feed_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
                files_per_trigger: int | None = 1) -> DataFrame:
    """Stream of the Parquet files arriving in ``source_dir``; None takes all new files in one batch."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


# ------------------------------------------------------------------ event ingest

def start_events_ingest(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> list[StreamingQuery]:
    """Start the event ingest: passing, cleaned beacons once per event_id into
    ``<root>/events`` (partitioned by event_date and batch_id) and failing beacons
    with their rule names into ``<root>/quarantine/events``."""
    rules = feeds.event_rules()

    def append_new(batch: DataFrame, batch_id: int) -> None:
        rows = trim_strings(passing(batch, rules), exclude=["event_params"]).dropDuplicates(["event_id"]).select(
            "event_id", C("event_timestamp").alias("event_time"), "session_id",
            C("user_id").alias("user_pseudo_id"), C("event_type").alias("event_name"), "page_url",
            F.round(C("scroll_depth") * 100, 0).cast("int").alias("scroll_depth_pct"), "event_value",
            "ingested_at").withColumn("event_date", utc_date(C("event_time"))).withColumn("batch_id", F.lit(batch_id))
        held = sinks.read_existing(batch.sparkSession, root, "events")
        if held is not None:
            span = rows.agg(F.min("event_date").alias("lo"), F.max("event_date").alias("hi")).first()
            # a retried batch writes its own rows again
            held = held.where(C("event_date").between(F.lit(span["lo"]), F.lit(span["hi"])) & (C("batch_id") != batch_id))
            rows = rows.join(held.select("event_date", "event_id"), ["event_date", "event_id"], "left_anti")
        sinks.overwrite_table(rows, root, "events", ["event_date", "batch_id"])

    trig = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    q1 = stream.writeStream.foreachBatch(append_new).option("checkpointLocation", f"{checkpoint}/events").trigger(**trig).start()
    q2 = (quarantine(stream, rules).writeStream.format("parquet").outputMode("append")
          .option("checkpointLocation", f"{checkpoint}/quarantine").trigger(**trig)
          .start(sinks.table_location(root, "quarantine/events")))
    return [q1, q2]


def run_events_ingest(stream: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Ingest everything available now and return the events table."""
    for q in start_events_ingest(stream, root, checkpoint):
        _run(q)
    spark = stream.sparkSession
    return spark.read.parquet(sinks.table_location(root, "events")).select(*STREAM_EVENT_COLUMNS)


# ------------------------------------------------------------------ land + recompute

def land_and_recompute(root: str, landing: str, date_expr: Callable[[DataFrame], DataFrame],
                       recompute: Callable[[DataFrame, DataFrame], DataFrame], target: str,
                       target_partition: str, lookback_days: int = 0):
    """``foreachBatch`` function: land the batch under
    ``<root>/<landing>/d=<date>/batch_id=<id>`` (overwrite: idempotent), then
    ``recompute(landed_rows_of_range, touched_dates)`` for the dates the
    batch touched (plus ``lookback_days`` earlier days) and overwrite those
    partitions of ``<root>/<target>``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        dated = date_expr(batch).withColumn("batch_id", F.lit(batch_id))
        path = sinks.overwrite_table(dated, root, landing, ["d", "batch_id"])
        touched = dated.select("d").distinct().where(C("d").isNotNull())
        bounds = touched.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).first()
        if bounds["lo"] is None:
            return
        lo = F.date_sub(F.lit(bounds["lo"]), lookback_days)
        landed = spark.read.parquet(path).where(
            (C("d") >= F.date_sub(lo, 1)) & (C("d") <= F.date_add(F.lit(bounds["hi"]), 1)))
        days = touched.select(F.explode(F.sequence(F.date_sub(C("d"), lookback_days), C("d")))
                              .alias("d")).distinct()
        sinks.overwrite_table(recompute(landed, days), root, target, [target_partition])

    return handle


def _run_batches(stream: DataFrame, handler, checkpoint: str, available_now: bool = True) -> None:
    trig = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    _run(stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(**trig).start())


def _clean_requests_batch(batch: DataFrame) -> DataFrame:
    return feeds.clean_requests(batch).withColumn("d", utc_date(C("log_timestamp")))


def _clean_events_batch(batch: DataFrame) -> DataFrame:
    return trim_strings(passing(batch, feeds.event_rules())).withColumn(
        "d", utc_date(C("event_timestamp")))


# ------------------------------------------------------------------ hourly request KPIs

def hourly_request_kpis_of(r: DataFrame) -> DataFrame:
    """Requests per UTC clock hour: volume, errors, mean time, distinct IPs."""
    g = r.groupBy(F.window("log_timestamp", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(C("status_code") >= 400).alias("error_requests"),
        F.avg("response_time_ms").alias("avg_response_ms"), F.countDistinct("ip_address").alias("unique_ips"))
    return g.select(C("w.start").alias("window_start"), C("w.end").alias("window_end"), "requests",
                    "error_requests", (C("error_requests") * 100.0 / C("requests")).alias("error_rate_pct"),
                    "avg_response_ms", "unique_ips")


def run_hourly_request_kpis(stream: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Stream the access log into hourly KPI rows; returns the KPI table."""
    def recompute(landed: DataFrame, days: DataFrame) -> DataFrame:
        rows = landed.join(F.broadcast(days), on="d")
        return hourly_request_kpis_of(rows).withColumn("d", utc_date(C("window_start")))

    handler = land_and_recompute(root, "landing/requests", _clean_requests_batch, recompute,
                                 "request_kpis_hourly", "d")
    _run_batches(stream, handler, checkpoint)
    return stream.sparkSession.read.parquet(sinks.table_location(root, "request_kpis_hourly")).drop("d")


# ------------------------------------------------------------------ sliding error-rate monitor

def request_windows_of(r: DataFrame) -> DataFrame:
    """24-hour windows stepping hourly, with their error rate; ``severity`` is null up to 5 %, critical above 10 %."""
    hours = r.groupBy(F.window("log_timestamp", "1 hour").start.alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(C("status_code") >= 400).alias("error_requests"))
    # each hour, not each request, is counted in its 24 windows
    g = hours.groupBy(F.window("hour", "24 hours", "1 hour").alias("w")).agg(
        F.sum("requests").alias("requests"), F.sum("error_requests").alias("error_requests"))
    rate = C("error_requests") * 100.0 / C("requests")
    sev = F.when(rate > 10, "critical").when(rate > 5, "warning")
    return g.select(C("w.start").alias("window_start"), C("w.end").alias("window_end"), "requests",
                    "error_requests", rate.alias("error_rate_pct"), sev.alias("severity"))


def error_rate_windows_of(r: DataFrame) -> DataFrame:
    """The 24-hour windows with an error rate above 5 %."""
    return request_windows_of(r).where(C("severity").isNotNull())


def run_error_rate_monitor(stream: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Stream the access log into sliding-window error alerts; returns them.

    The table holds all windows, calm ones too: an alert that later requests
    withdraw is so replaced with its date."""
    def recompute(landed: DataFrame, days: DataFrame) -> DataFrame:
        out = request_windows_of(landed).withColumn("d", utc_date(C("window_start")))
        return out.join(F.broadcast(days), on="d")

    # a window starting on day d holds requests of d and d + 1
    handler = land_and_recompute(root, "landing/requests_monitor", _clean_requests_batch, recompute,
                                 "request_windows", "d", lookback_days=1)
    _run_batches(stream, handler, checkpoint)
    return stream.sparkSession.read.parquet(sinks.table_location(root, "request_windows")).where("severity IS NOT NULL").drop("d")


# ------------------------------------------------------------------ daily event KPIs

def run_daily_event_kpis(stream: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Stream events into daily per-type KPI rows (late events land in their
    own date, which is recomputed); returns the KPI table."""
    def recompute(landed: DataFrame, days: DataFrame) -> DataFrame:
        rows = landed.join(F.broadcast(days), on="d").dropDuplicates(["event_id"])
        return daily_event_kpis_of(rows).withColumn("d", C("event_date"))

    handler = land_and_recompute(root, "landing/events_kpi", _clean_events_batch, recompute,
                                 "event_kpis_daily", "d")
    _run_batches(stream, handler, checkpoint)
    return stream.sparkSession.read.parquet(sinks.table_location(root, "event_kpis_daily")).drop("d")


# ------------------------------------------------------------------ activity sessions

BUCKET_MINUTES = 60


def bucket_activity_sessions(e: DataFrame, gap_minutes: int = 30,
                             bucket_minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Activity sessions of each user within each time bucket: consecutive
    events less than ``gap_minutes`` apart form one session, a gap of
    ``gap_minutes`` or more starts a new one. Working per (user, bucket)
    spreads a user with a large share of all events over its hours. Adds the
    bucket start ``b`` (microseconds) and its UTC date ``d``."""
    gap_us, bucket_us = gap_minutes * 60_000_000, bucket_minutes * 60_000_000
    rows = e.where("user_id IS NOT NULL").selectExpr(
        "user_id", "event_timestamp", "event_type",
        f"unix_micros(event_timestamp) - unix_micros(event_timestamp) % {bucket_us} AS b")
    ordered = rows.selectExpr(
        "*", "lag(event_timestamp) OVER (PARTITION BY user_id, b ORDER BY event_timestamp) AS _prev")
    ordered = ordered.selectExpr(
        "*", f"CASE WHEN _prev IS NULL OR unix_micros(event_timestamp) - unix_micros(_prev) >= {gap_us} "
             "THEN 1 ELSE 0 END AS _new").selectExpr(
        "*", "sum(_new) OVER (PARTITION BY user_id, b ORDER BY event_timestamp "
             "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _sid")
    g = ordered.groupBy("user_id", "b", "_sid").agg(
        F.expr("min(event_timestamp) AS first_ts"), F.expr("max(event_timestamp) AS last_ts"),
        F.expr("count(1) AS events"), F.expr("count_if(event_type = 'pageview') AS pageviews"))
    return g.drop("_sid").withColumn("d", utc_date(F.col("first_ts")))


def merge_bucket_sessions(local: DataFrame, gap_minutes: int = 30,
                          bucket_minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Join bucket-local sessions into activity sessions across bucket edges.

    A session can only continue into the next bucket when its last event is
    within ``gap_minutes`` of the bucket's end, and only take over from the
    previous bucket when its first event is within ``gap_minutes`` of the
    bucket's start; only those edge sessions (at most two per user and
    bucket) are ordered per user and chained, all others are final.
    """
    gap_us, bucket_us = gap_minutes * 60_000_000, bucket_minutes * 60_000_000
    edge = (f"(unix_micros(first_ts) - b < {gap_us}) OR "
            f"(b + {bucket_us} - unix_micros(last_ts) <= {gap_us})")
    x = local.withColumn("_edge", F.expr(edge))
    interior = x.where("NOT _edge")
    chained = x.where("_edge").selectExpr(
        "*", "lag(last_ts) OVER (PARTITION BY user_id ORDER BY first_ts) AS _prev").selectExpr(
        "*", f"CASE WHEN _prev IS NULL OR unix_micros(first_ts) - unix_micros(_prev) >= {gap_us} "
             "THEN 1 ELSE 0 END AS _new").selectExpr(
        "*", "sum(_new) OVER (PARTITION BY user_id ORDER BY first_ts "
             "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _chain")
    merged = chained.groupBy("user_id", "_chain").agg(
        F.expr("min(first_ts) AS first_ts"), F.expr("max(last_ts) AS last_ts"),
        F.expr("sum(events) AS events"), F.expr("sum(pageviews) AS pageviews"))
    cols = ["user_id", "first_ts", "last_ts", "events", "pageviews"]
    both = interior.select(*cols).unionByName(merged.select(*cols))
    return both.selectExpr(
        "user_id", "first_ts AS session_start",
        f"last_ts + INTERVAL {gap_minutes} MINUTES AS session_end",
        "CAST(events AS BIGINT) AS events", "CAST(pageviews AS BIGINT) AS pageviews",
        "(unix_micros(last_ts) - unix_micros(first_ts)) / 1e6 AS duration_s")


def activity_sessions_of(e: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per user, events with gaps under ``gap_minutes`` form one activity
    session (exact for sessions of any length, including across days)."""
    return merge_bucket_sessions(bucket_activity_sessions(e, gap_minutes), gap_minutes)


def run_session_windows(stream: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Stream events into per-user activity sessions; returns the table.

    The stored table holds the hour-local sessions of each day: a batch
    recomputes exactly the days it touched from their landed events (an
    hour's local sessions depend on that hour's events only), and the answer
    joins them across hour edges when read.
    """
    def recompute(landed: DataFrame, days: DataFrame) -> DataFrame:
        rows = landed.join(F.broadcast(days), on="d").drop("d").dropDuplicates(["event_id"])
        return bucket_activity_sessions(rows)

    handler = land_and_recompute(root, "landing/events_sessions", _clean_events_batch, recompute,
                                 "hour_sessions", "d")
    _run_batches(stream, handler, checkpoint)
    local = stream.sparkSession.read.parquet(sinks.table_location(root, "hour_sessions"))
    return merge_bucket_sessions(local)


# ------------------------------------------------------------------ alert check per batch

def run_alert_check(stream: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Each micro-batch of new session rows lands, then the threshold alert
    rule set runs on the landed sessions and its rows are appended with the
    batch id (idempotent per batch); returns the alert table."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        # only rows that pass land, so none of the others can move the newest date
        good = passing(batch, feeds.session_rules()).withColumn("d", C("session_date").cast("date")).withColumn("batch_id", F.lit(batch_id))
        landing = sinks.overwrite_table(good, root, "landing/sessions", ["d", "batch_id"])
        landed = batch.sparkSession.read.schema(good.schema).parquet(landing)
        newest = landed.agg(F.max("d")).first()[0]
        # the checks read the last 8 days before the newest date
        recent = landed.where(C("d") >= F.date_sub(F.lit(newest).cast("date"), 8)).drop("d", "batch_id")
        alerts = threshold_alerts_of(feeds.clean_sessions(recent)).withColumn(
            "batch_id", F.lit(batch_id)).withColumn("checked_at", F.current_timestamp())
        sinks.overwrite_table(alerts, root, "stream_alerts", ["batch_id"])

    _run_batches(stream, handle, checkpoint)
    return stream.sparkSession.read.parquet(sinks.table_location(root, "stream_alerts"))


# ------------------------------------------------------------------ late rows

def run_late_rows(stream: DataFrame, root: str, checkpoint: str, delay_hours: int = 24) -> DataFrame:
    """Count events that an event-time watermark of ``delay_hours`` would
    drop: per batch, rows older than the watermark left by earlier batches
    (max event time seen minus the delay) are late. The watermark history is
    a table keyed by batch id, so a replayed batch sees the same watermark."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prior = sinks.read_existing(spark, root, "late_rows_watermark")
        wm = None
        if prior is not None:
            wm = prior.where(C("batch_id") < batch_id).agg(F.max("max_ts").alias("m")).first()["m"]
        ts = C("event_timestamp")
        rows = batch.where(ts.isNotNull())
        cutoff = F.lit(wm).cast("timestamp") - F.expr(f"INTERVAL {delay_hours} HOURS") \
            if wm is not None else F.lit(None).cast("timestamp")
        counts = rows.groupBy(utc_date(ts).alias("event_date")).agg(
            F.count(F.lit(1)).alias("events"), F.count_if(ts < cutoff).alias("late_events")) \
            .withColumn("batch_id", F.lit(batch_id))
        sinks.overwrite_table(counts, root, "late_rows_by_batch", ["batch_id"])
        sinks.overwrite_table(rows.agg(F.max(ts).alias("max_ts")).withColumn("batch_id", F.lit(batch_id)),
                              root, "late_rows_watermark", ["batch_id"])

    _run_batches(stream, handle, checkpoint)
    per_batch = stream.sparkSession.read.parquet(sinks.table_location(root, "late_rows_by_batch"))
    g = per_batch.groupBy("event_date").agg(F.sum("events").cast("long").alias("events"),
                                            F.sum("late_events").cast("long").alias("late_events"))
    return g.withColumn("late_pct", C("late_events") * 100.0 / C("events"))


# DuckDB statements of the final tables the streaming jobs converge to.
STREAM_EVENTS_INGEST_SQL = """
SELECT event_id, event_timestamp AS event_time, trim(session_id) AS session_id, trim(user_id) AS user_pseudo_id,
       trim(event_type) AS event_name, trim(page_url) AS page_url, round(scroll_depth * 100)::INT AS scroll_depth_pct,
       event_value, ingested_at
FROM (SELECT DISTINCT * FROM web_events
      WHERE event_timestamp IS NOT NULL AND (scroll_depth IS NULL OR scroll_depth BETWEEN 0 AND 1)
        AND trim(event_type) IN ('pageview', 'click', 'scroll', 'form_submit') AND coalesce(trim(page_url), '') <> '')
"""

STREAM_HOURLY_REQUEST_KPIS_SQL = f"""
WITH {feeds.REQUESTS_SQL}
SELECT date_trunc('hour', log_timestamp) AS window_start, date_trunc('hour', log_timestamp) + INTERVAL 1 HOUR AS window_end,
       count(*) AS requests, count(*) FILTER (WHERE status_code >= 400) AS error_requests,
       100.0 * count(*) FILTER (WHERE status_code >= 400) / count(*) AS error_rate_pct,
       avg(response_time_ms) AS avg_response_ms, count(DISTINCT ip_address) AS unique_ips
FROM requests GROUP BY 1, 2
"""

STREAM_ERROR_RATE_MONITOR_SQL = f"""
WITH {feeds.REQUESTS_SQL},
w AS (SELECT date_trunc('hour', log_timestamp) - INTERVAL (k) HOUR AS window_start, status_code
      FROM requests, range(0, 24) t(k)),
g AS (SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, count(*) AS requests,
             count(*) FILTER (WHERE status_code >= 400) AS error_requests FROM w GROUP BY 1, 2)
SELECT *, 100.0 * error_requests / requests AS error_rate_pct,
       CASE WHEN 100.0 * error_requests / requests > 10 THEN 'critical' ELSE 'warning' END AS severity
FROM g WHERE 100.0 * error_requests / requests > 5
"""

STREAM_SESSION_WINDOWS_SQL = f"""
WITH {feeds.EVENTS_SQL},
e AS (SELECT user_id, event_timestamp, event_type,
             CASE WHEN lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp) IS NULL
                    OR event_timestamp - lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp)
                       >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_session
      FROM events WHERE user_id IS NOT NULL),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY event_timestamp
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM e)
SELECT user_id, min(event_timestamp) AS session_start, max(event_timestamp) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS events, count(*) FILTER (WHERE event_type = 'pageview') AS pageviews,
       (epoch_us(max(event_timestamp)) - epoch_us(min(event_timestamp))) / 1e6 AS duration_s
FROM s GROUP BY user_id, sid
"""
