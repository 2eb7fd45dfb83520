"""Data-quality jobs over the raw feeds: health checks, null/duplicate
report, column profile and freshness.

Every check is computed from one or two aggregates per table (conditional
counts in a single pass, duplicate keys by a grouped count), and the result
rows are built with ``explode`` over the one-row aggregates, so nothing but
the final small result is assembled and no data passes through the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitepulse.functions.calendar import utc_date
from sitepulse.functions.metrics import pct
from sitepulse.operators.selection import exact_quantiles
from sitepulse.sources.raw import EXPECTED_COLUMNS, read_table

C = F.col

FEEDS = ["web_sessions", "web_events", "access_log", "page_crawls"]
# Main time column of each feed.
TIME_COLUMN = {"web_sessions": "session_date", "web_events": "event_timestamp",
               "access_log": "log_timestamp", "page_crawls": "scraped_at"}
# Column that must never be null, per feed.
NOT_NULL_COLUMN = {"web_sessions": "session_date", "web_events": "event_timestamp",
                   "access_log": "log_timestamp", "page_crawls": "url"}
# Earliest plausible date of any feed timestamp.
EARLIEST_DATE = "2020-01-01"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _rows(one: DataFrame, rows: list[Column]) -> DataFrame:
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _dup_keys(df: DataFrame, key: str, differing: bool = False) -> DataFrame:
    """One-row frame ``dups``: key values (non-null) occurring more than once;
    with ``differing`` only keys whose rows are not all identical."""
    k = df.where(C(key).isNotNull())
    if differing:
        k = k.select(key, F.xxhash64(*[C(c) for c in df.columns]).alias("_h")).groupBy(key).agg(
            (F.min("_h") != F.max("_h")).alias("dup"))
    else:
        k = k.groupBy(key).agg((F.count(F.lit(1)) > 1).alias("dup"))
    return k.agg(F.count_if("dup").alias("dups"))


def default_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row frame ``as_of``: newest arrival time of the session and event feeds."""
    s = read_table(spark, data_dir, "web_sessions").agg(F.max("ingested_at").alias("t"))
    e = read_table(spark, data_dir, "web_events").agg(F.max("ingested_at").alias("t"))
    return s.unionByName(e).agg(F.max("t").alias("as_of"))


# ------------------------------------------------------------------ table_checks

def _table_check_rows(df: DataFrame, table: str, as_of: DataFrame) -> DataFrame:
    expected = EXPECTED_COLUMNS[table]
    missing = len([c for c in expected if c not in df.columns])
    time = C(TIME_COLUMN[table])
    out_of_range = time.isNotNull() & ((F.to_date(time) < F.lit(EARLIEST_DATE).cast("date")) | (time > C("as_of")))
    nn = NOT_NULL_COLUMN[table]
    stats = df.crossJoin(F.broadcast(as_of)).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(out_of_range).alias("bad_dates"),
        F.count_if(C(nn).isNull()).alias("nulls"))
    if table == "web_sessions":
        dups = _dup_keys(df, "session_id")
    elif table == "web_events":
        dups = _dup_keys(df, "event_id", differing=True)
    else:
        dups = df.sparkSession.range(1).select(F.lit(0).cast("long").alias("dups"))
    one = stats.crossJoin(dups)

    def row(check: str, passed: Column, detail: Column) -> Column:
        return F.struct(F.lit(table).alias("table_name"), F.lit(check).alias("check"),
                        passed.alias("passed"), detail.cast("string").alias("detail"))

    return _rows(one, [
        row("columns_exist", F.lit(missing == 0), F.lit(missing)),
        row("min_rows", C("n") >= 1, (C("n") == 0).cast("int")),
        row("date_range", C("bad_dates") == 0, C("bad_dates")),
        row("not_null", C("nulls") == 0, C("nulls")),
        row("no_duplicate_keys", C("dups") == 0, C("dups")),
    ])


def table_checks(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Pass/fail health checks per raw table plus an overall health score.

    Dates must lie in [2020-01-01, as_of]; ``as_of`` defaults to the newest
    arrival time in the session and event feeds, so results depend only on
    the data.
    """
    ref = (default_as_of(spark, data_dir) if as_of is None
           else spark.range(1).select(F.lit(as_of).cast("timestamp").alias("as_of")))
    checks = _union([_table_check_rows(read_table(spark, data_dir, t), t, ref) for t in FEEDS])
    score = checks.agg(F.round(F.count_if("passed") * 100.0 / F.count(F.lit(1)), 0)
                       .cast("long").alias("s")).select(
        F.lit("all").alias("table_name"), F.lit("health_score").alias("check"),
        F.lit(True).alias("passed"), C("s").cast("string").alias("detail"))
    return checks.unionByName(score)


# ------------------------------------------------------------------ data_quality_report

def _dq_rows(df: DataFrame, table: str) -> DataFrame:
    tcol = C(TIME_COLUMN[table])
    d = tcol if isinstance(df.schema[TIME_COLUMN[table]].dataType, T.DateType) else utc_date(tcol)
    aggs = [F.count(F.lit(1)).alias("_n"), F.min(d).alias("_min"), F.max(d).alias("_max")]
    aggs += [F.count_if(C(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(df.columns)]
    stats = df.agg(*aggs)
    if table == "access_log":
        dups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n")).agg(
            F.count_if(C("n") > 1).alias("dups"))
    else:
        dups = _dup_keys(df, {"web_sessions": "session_id", "web_events": "event_id",
                              "page_crawls": "url"}[table])
    one = stats.crossJoin(dups)

    def row(col_name: str, nulls: Column, null_pct: Column) -> Column:
        return F.struct(F.lit(table).alias("table_name"), F.lit(col_name).alias("column_name"),
                        C("_n").cast("long").alias("row_count"), nulls.cast("long").alias("null_count"),
                        null_pct.cast("double").alias("null_pct"), C("_min").alias("min_date"),
                        C("_max").alias("max_date"))

    rows = [row(c, C(f"_null_{i}"), pct(C(f"_null_{i}"), C("_n"))) for i, c in enumerate(df.columns)]
    rows.append(row("*", C("dups"), F.lit(None)))
    return _rows(one, rows)


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts per column, duplicate key groups and date range per table."""
    return _union([_dq_rows(read_table(spark, data_dir, t), t) for t in FEEDS])


# ------------------------------------------------------------------ column_profile

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
           T.DecimalType)


def column_profile_of(df: DataFrame) -> DataFrame:
    """Profile of every column: type, nulls, distinct values, statistics,
    1.5-IQR outliers and an overall quality score.

    Quartiles are found by counting in value ranges, so no task holds a column.
    Then one wide aggregate gives counts and moments, and another the values
    outside the fences; distinct counts come from (column, value) pairs
    de-duplicated with map-side combining.
    """
    fields = df.schema.fields
    numeric = [f.name for f in fields if isinstance(f.dataType, NUMERIC)]
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), C(c).cast("double").alias("value")) for c in numeric])) if numeric else None
    quartiles = exact_quantiles(df.select(values.alias("v")).select("v.*"), "column", "value", [0.25, 0.5, 0.75]) if numeric else {}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count(C(f.name)).alias(f"nn_{i}"))
        if f.name in numeric:
            x = C(f.name).cast("double")
            aggs += [F.avg(x).alias(f"mean_{i}"), F.stddev_samp(x).alias(f"std_{i}"),
                     F.min(x).alias(f"min_{i}"), F.max(x).alias(f"max_{i}"),
                     F.array(*[F.lit(q).cast("double") for q in quartiles.get(f.name, [None] * 3)]).alias(f"q_{i}")]
    stats = df.agg(*aggs)
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("c"), C(f.name).cast("string").alias("v")) for f in fields
    ])).alias("p")).select("p.c", "p.v").where(C("v").isNotNull()).distinct()
    distinct = pairs.groupBy("c").agg(F.count(F.lit(1)).alias("d"))
    dup_rows = df.agg(F.count(F.lit(1)).alias("_a")).crossJoin(
        df.distinct().agg(F.count(F.lit(1)).alias("_b"))).select((C("_a") - C("_b")).alias("dup"))
    s = stats.crossJoin(dup_rows)
    # outliers outside [q1 - 1.5 IQR, q3 + 1.5 IQR]; none with < 4 values or IQR = 0
    outlier_aggs = []
    for i, f in enumerate(fields):
        if f.name in numeric:
            q1, q3 = C(f"q_{i}")[0], C(f"q_{i}")[2]
            iqr = q3 - q1
            x = C(f.name).cast("double")
            out = x.isNotNull() & ((x < q1 - 1.5 * iqr) | (x > q3 + 1.5 * iqr))
            valid = (C(f"nn_{i}") >= 4) & (iqr != 0)
            outlier_aggs.append(F.count_if(out & valid).alias(f"out_{i}"))
    fences = df.crossJoin(F.broadcast(s.select(
        *[c for c in s.columns if c.startswith("q_") or c.startswith("nn_")])))
    outliers = fences.agg(*outlier_aggs) if outlier_aggs else df.sparkSession.range(1)
    one = s.crossJoin(outliers)
    rows = []
    for i, f in enumerate(fields):
        isnum = f.name in numeric
        nn = C(f"nn_{i}")
        null_pct = pct(C("_rows") - nn, C("_rows"))
        nulld = F.lit(None).cast("double")
        out_n = C(f"out_{i}") if isnum else F.lit(0).cast("long")
        rows.append(F.struct(
            F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
            null_pct.alias("null_pct"),
            *[(C(f"{k}_{i}") if isnum else nulld).alias(k) for k in ("mean", "std", "min")],
            (C(f"q_{i}")[0] if isnum else nulld).alias("q1"),
            (C(f"q_{i}")[1] if isnum else nulld).alias("median"),
            (C(f"q_{i}")[2] if isnum else nulld).alias("q3"),
            (C(f"max_{i}") if isnum else nulld).alias("max"),
            out_n.cast("long").alias("outlier_count"),
            (F.coalesce(pct(out_n, nn), F.lit(0.0)) if isnum else F.lit(0.0)).alias("outlier_pct"),
            F.lit(isnum).alias("_numeric")))
    prof = _rows(one.select("*"), rows).crossJoin(F.broadcast(s.select("dup", "_rows")))
    prof = prof.join(distinct.withColumnRenamed("c", "column_name"), on="column_name", how="left")
    score_parts = prof.agg(
        F.avg("null_pct").alias("_mn"), F.avg(F.when(C("_numeric"), C("outlier_pct"))).alias("_mo"),
        F.first("dup").alias("_dup"), F.first("_rows").alias("_r"))
    score = F.greatest(F.lit(0.0), F.lit(100.0) - F.coalesce(C("_mn"), F.lit(0.0))
                       - F.coalesce(pct(C("_dup"), C("_r")), F.lit(0.0))
                       - 0.5 * F.coalesce(C("_mo"), F.lit(0.0)))
    prof = prof.crossJoin(F.broadcast(score_parts.select(score.alias("quality_score"))))
    return prof.select("column_name", "data_type", "null_pct",
                       F.coalesce(C("d"), F.lit(0)).cast("long").alias("distinct_count"),
                       "mean", "std", "min", "q1", "median", "q3", "max", "outlier_count",
                       "outlier_pct", C("dup").cast("long").alias("duplicate_rows"), "quality_score")


def column_profile(spark: SparkSession, data_dir: str, table: str = "web_sessions") -> DataFrame:
    """Profile every column of one raw table (default the session export)."""
    return column_profile_of(read_table(spark, data_dir, table))


# ------------------------------------------------------------------ freshness

FRESHNESS_SOURCES = [("sessions", "web_sessions", "ingested_at"),
                     ("events", "web_events", "ingested_at"),
                     ("access_log", "access_log", "log_timestamp"),
                     ("crawls", "page_crawls", "scraped_at")]


def freshness_by_table(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Row count, newest time and staleness status per raw table.

    ``as_of`` defaults to the newest of the tables' latest times.
    """
    parts = [read_table(spark, data_dir, t).agg(
        F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
        F.max(col).cast("timestamp").alias("latest_ts")) for name, t, col in FRESHNESS_SOURCES]
    u = _union(parts)
    ref = (u.agg(F.max("latest_ts").alias("_as_of")) if as_of is None
           else spark.range(1).select(F.lit(as_of).cast("timestamp").alias("_as_of")))
    j = u.crossJoin(F.broadcast(ref))
    hours = (F.unix_micros(C("_as_of")) - F.unix_micros(C("latest_ts"))) / 3.6e9
    status = (F.when(C("latest_ts").isNull(), "critical").when(hours > 48, "critical")
              .when(hours > 24, "warning").otherwise("ok"))
    return j.select("table_name", "row_count", "latest_ts", hours.alias("hours_stale"),
                    status.alias("status"))


FRESHNESS_BY_TABLE_SQL = """
WITH t AS (SELECT 'sessions' AS table_name, count(*) AS row_count, max(ingested_at) AS latest_ts FROM web_sessions
           UNION ALL SELECT 'events', count(*), max(ingested_at) FROM web_events
           UNION ALL SELECT 'access_log', count(*), max(log_timestamp) FROM access_log
           UNION ALL SELECT 'crawls', count(*), max(scraped_at) FROM page_crawls),
a AS (SELECT max(latest_ts) AS as_of FROM t)
SELECT table_name, row_count, latest_ts, (epoch_us(as_of) - epoch_us(latest_ts)) / 3.6e9 AS hours_stale,
       CASE WHEN latest_ts IS NULL THEN 'critical'
            WHEN (epoch_us(as_of) - epoch_us(latest_ts)) / 3.6e9 > 48 THEN 'critical'
            WHEN (epoch_us(as_of) - epoch_us(latest_ts)) / 3.6e9 > 24 THEN 'warning' ELSE 'ok' END AS status
FROM t, a
"""


def write_column_profile(spark: SparkSession, data_dir: str, table: str, root: str) -> str:
    """Write the column profile of ``table`` as one JSON document (one JSON
    object per column, in a single file) in a new folder
    ``<root>/profiles/<table>/<run id>``."""
    from sitepulse.session import new_run_id
    path = f"{root.rstrip('/')}/profiles/{table}/{new_run_id()}"
    column_profile(spark, data_dir, table).coalesce(1).write.mode("errorifexists").json(path)
    return path


def _dq_sql(table: str, columns: list[str], key: str | None, time_col: str, is_date: bool) -> str:
    day = time_col if is_date else f"({time_col} AT TIME ZONE 'UTC')::DATE"
    dup = (f"(SELECT count(*) FROM (SELECT {key} FROM {table} WHERE {key} IS NOT NULL "
           f"GROUP BY {key} HAVING count(*) > 1))" if key else
           f"(SELECT count(*) FROM (SELECT * FROM {table} GROUP BY ALL HAVING count(*) > 1))")
    rows = [f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM {table}"
            for c in columns]
    return f"""
SELECT '{table}' AS table_name, c.column_name, s.n AS row_count, c.null_count,
       100.0 * c.null_count / s.n AS null_pct, s.min_date, s.max_date
FROM ({' UNION ALL '.join(rows)}) c,
     (SELECT count(*) AS n, min({day}) AS min_date, max({day}) AS max_date FROM {table}) s
UNION ALL
SELECT '{table}', '*', s.n, {dup}, NULL, s.min_date, s.max_date
FROM (SELECT count(*) AS n, min({day}) AS min_date, max({day}) AS max_date FROM {table}) s
"""


DATA_QUALITY_REPORT_SQL = "\nUNION ALL\n".join([
    _dq_sql("web_sessions", EXPECTED_COLUMNS["web_sessions"], "session_id", "session_date", True),
    _dq_sql("web_events", EXPECTED_COLUMNS["web_events"], "event_id", "event_timestamp", False),
    _dq_sql("access_log", EXPECTED_COLUMNS["access_log"], None, "log_timestamp", False),
    _dq_sql("page_crawls", EXPECTED_COLUMNS["page_crawls"], "url", "scraped_at", False),
])


def _profile_sql(table: str, columns: list[tuple[str, str]]) -> str:
    numeric = {"tinyint", "smallint", "int", "bigint", "float", "double"}
    parts = []
    for name, kind in columns:
        if kind in numeric:
            x = f"CAST({name} AS DOUBLE)"
            q1, q3 = f"quantile_cont({x}, 0.25)", f"quantile_cont({x}, 0.75)"
            parts.append(f"""
SELECT '{name}' AS column_name, '{kind}' AS data_type,
       100.0 * count(*) FILTER (WHERE {name} IS NULL) / count(*) AS null_pct,
       count(DISTINCT {name}) AS distinct_count, avg({x}) AS mean, stddev_samp({x}) AS std,
       min({x}) AS min, {q1} AS q1, quantile_cont({x}, 0.5) AS median, {q3} AS q3, max({x}) AS max,
       (SELECT count(*) FROM {table}, (SELECT {q1} AS a, {q3} AS b, count({name}) AS n FROM {table}) f
        WHERE n >= 4 AND b - a <> 0 AND ({x} < a - 1.5 * (b - a) OR {x} > b + 1.5 * (b - a))) AS outlier_count,
       true AS numeric, count({name}) AS nn
FROM {table}""")
        else:
            parts.append(f"""
SELECT '{name}' AS column_name, '{kind}' AS data_type,
       100.0 * count(*) FILTER (WHERE {name} IS NULL) / count(*) AS null_pct,
       count(DISTINCT {name}) AS distinct_count, NULL::DOUBLE AS mean, NULL::DOUBLE AS std,
       NULL::DOUBLE AS min, NULL::DOUBLE AS q1, NULL::DOUBLE AS median, NULL::DOUBLE AS q3,
       NULL::DOUBLE AS max, 0 AS outlier_count, false AS numeric, count({name}) AS nn
FROM {table}""")
    return f"""
WITH p AS ({' UNION ALL '.join(parts)}),
q AS (SELECT *, CASE WHEN numeric THEN coalesce(100.0 * outlier_count / nullif(nn, 0), 0.0)
                      ELSE 0.0 END AS outlier_pct FROM p),
d AS (SELECT (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS dup,
             (SELECT count(*) FROM {table}) AS r)
SELECT column_name, data_type, null_pct, distinct_count, mean, std, min, q1, median, q3, max,
       outlier_count::BIGINT AS outlier_count, outlier_pct, dup AS duplicate_rows,
       greatest(0.0, 100.0 - (SELECT avg(null_pct) FROM q) - 100.0 * dup / r
                - 0.5 * coalesce((SELECT avg(outlier_pct) FROM q WHERE numeric), 0.0)) AS quality_score
FROM q, d
"""


# Column types of the session export, as the profile reports them.
SESSION_PROFILE_TYPES = [
    ("session_id", "string"), ("session_date", "date"), ("user_pseudo_id", "string"), ("source", "string"),
    ("medium", "string"), ("channel", "string"), ("campaign", "string"), ("landing_page", "string"),
    ("sessions", "int"), ("users", "int"), ("new_users", "int"), ("pageviews", "int"),
    ("bounce_rate", "double"), ("avg_session_duration", "double"), ("conversions", "int"),
    ("revenue", "double"), ("device_category", "string"), ("operating_system", "string"),
    ("browser", "string"), ("country", "string"), ("city", "string"), ("ingested_at", "timestamp"),
]

COLUMN_PROFILE_SQL = _profile_sql("web_sessions", SESSION_PROFILE_TYPES)


def _checks_sql(table: str, time_cols: list[str], not_null: str, dup_sql: str) -> str:
    bad = " OR ".join(f"({c} IS NOT NULL AND ({c}::DATE < DATE '{EARLIEST_DATE}' OR {c} > a.as_of))"
                      for c in time_cols)
    return f"""
SELECT '{table}' AS table_name, 'columns_exist' AS "check", true AS passed, '0' AS detail
UNION ALL SELECT '{table}', 'min_rows', count(*) >= 1, (count(*) = 0)::INT::VARCHAR FROM {table}
UNION ALL SELECT '{table}', 'date_range', count(*) FILTER (WHERE {bad}) = 0,
                 (count(*) FILTER (WHERE {bad}))::VARCHAR FROM {table}, a
UNION ALL SELECT '{table}', 'not_null', count(*) FILTER (WHERE {not_null} IS NULL) = 0,
                 (count(*) FILTER (WHERE {not_null} IS NULL))::VARCHAR FROM {table}
UNION ALL SELECT '{table}', 'no_duplicate_keys', n = 0, n::VARCHAR FROM ({dup_sql})"""


TABLE_CHECKS_SQL = "WITH a AS (SELECT max(t) AS as_of FROM (SELECT max(ingested_at) AS t FROM web_sessions " \
    "UNION ALL SELECT max(ingested_at) FROM web_events)),\nc AS (" + "\nUNION ALL".join([
        _checks_sql("web_sessions", ["session_date"], "session_date",
                    "SELECT count(*) AS n FROM (SELECT session_id FROM web_sessions WHERE session_id IS NOT NULL "
                    "GROUP BY session_id HAVING count(*) > 1)"),
        _checks_sql("web_events", ["event_timestamp"], "event_timestamp",
                    "SELECT count(*) AS n FROM (SELECT event_id FROM (SELECT DISTINCT * FROM web_events) "
                    "WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1)"),
        _checks_sql("access_log", ["log_timestamp"], "log_timestamp", "SELECT 0 AS n"),
        _checks_sql("page_crawls", ["scraped_at"], "url", "SELECT 0 AS n"),
    ]) + """)
SELECT * FROM c
UNION ALL
SELECT 'all', 'health_score', true, round(100.0 * count(*) FILTER (WHERE passed) / count(*))::BIGINT::VARCHAR FROM c
"""
