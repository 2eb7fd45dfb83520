"""Models over the daily KPI series: isolation-forest anomaly scoring,
many-series forecasting, a linear trend baseline and A/B test statistics.

Python runs on executors only where built-in expressions cannot express the
model: building isolation trees (``groupBy(tree).applyInPandas``, each tree
sees a bounded sample of at most ``sample_size`` rows), scoring rows against
the forest (``mapInPandas``; the forest's size is bounded by the number of
trees and the sample size, never by the data), and fitting one least-squares
model per series (``groupBy(series).applyInPandas``; a series holds one row
per day). Everything else is DataFrame expressions.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sitepulse.functions.calendar import iso_dow
from sitepulse.functions.metrics import pct
from sitepulse.plans.alerts import daily_series
from sitepulse.plans.feeds import SESSIONS_SQL, sessions
from sitepulse.session import cut_lineage

C = F.col

# ------------------------------------------------------------------ isolation forest

FOREST_FEATURES = ["sessions", "pageviews", "bounce_rate_pct", "avg_session_duration", "cvr_pct"]
TREE_SCHEMA = ("tree_id long, node int, feature int, threshold double, left int, right int, "
               "size long")


def average_path_length(n: float) -> float:
    """Expected path length of an unsuccessful search in a binary search
    tree of n points (the isolation-forest normaliser c(n))."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1.0) + 0.5772156649015329) - 2.0 * (n - 1.0) / n


def grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[tuple]:
    """Isolation tree over the rows of ``x`` as (node, feature, threshold,
    left, right, size) tuples; leaves have feature -1."""
    nodes: list[list] = []

    def build(idx: np.ndarray, depth: int) -> int:
        me = len(nodes)
        nodes.append([me, -1, 0.0, -1, -1, int(idx.size)])
        if depth >= max_depth or idx.size <= 1:
            return me
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if usable.size == 0:
            return me
        f = int(rng.choice(usable))
        t = float(rng.uniform(lo[f], hi[f]))
        left_idx, right_idx = idx[sub[:, f] < t], idx[sub[:, f] >= t]
        nodes[me][1], nodes[me][2] = f, t
        nodes[me][3] = build(left_idx, depth + 1)
        nodes[me][4] = build(right_idx, depth + 1)
        return me

    build(np.arange(x.shape[0]), 0)
    return [tuple(n) for n in nodes]


def path_lengths(x: np.ndarray, tree: pd.DataFrame) -> np.ndarray:
    """Isolation path length of every row of ``x`` in one tree."""
    feat = tree["feature"].to_numpy()
    thr = tree["threshold"].to_numpy()
    left = tree["left"].to_numpy()
    right = tree["right"].to_numpy()
    leaf_extra = np.array([average_path_length(s) for s in tree["size"].to_numpy()])
    node = np.zeros(x.shape[0], dtype=np.int64)
    depth = np.zeros(x.shape[0])
    active = feat[node] >= 0
    while active.any():
        rows = np.flatnonzero(active)
        n = node[rows]
        go_left = x[rows, feat[n]] < thr[n]
        node[rows] = np.where(go_left, left[n], right[n])
        depth[rows] += 1
        active = feat[node] >= 0
    return depth + leaf_extra[node]


#: Hashes are drawn from a range this wide, so that a share of one in a trillion rows can be told from none.
_SAMPLE_RANGE = 1 << 60


def isolation_forest(df: DataFrame, key: list[str], features: list[str], n_trees: int = 100,
                     sample_size: int = 256, contamination: float = 0.05,
                     seed: int = 42) -> DataFrame:
    """Score rows of ``df`` with an isolation forest (Liu, Ting and Zhou, 2008).

    Each tree's sample is a hash-based Bernoulli draw of about
    ``sample_size`` rows (repeatable, no driver-side sampling); trees are
    grown in parallel; rows are scored in Arrow batches. ``anomaly_score`` is
    the normalised isolation score minus its (1 - contamination) quantile, so
    positive scores are the ``contamination`` share of most isolated rows.
    """
    spark = df.sparkSession
    rows = cut_lineage(
        df.select(*key, *[C(f).cast("double").alias(f) for f in features]).na.drop(subset=features))
    n = rows.count()
    if n == 0:
        return rows.select(*key, F.lit(None).cast("double").alias("anomaly_score"))
    psi = min(sample_size, n)
    threshold = psi * _SAMPLE_RANGE // n
    max_depth = int(math.ceil(math.log2(max(psi, 2))))
    k = F.xxhash64(*[C(c) for c in key])
    trees_of_row = F.filter(F.sequence(F.lit(0), F.lit(n_trees - 1)),
                            lambda t: F.pmod(F.xxhash64(k, t, F.lit(seed)), F.lit(_SAMPLE_RANGE)) < threshold)
    samples = rows.select(F.explode(trees_of_row).alias("tree_id"), *features).withColumn(
        "tree_id", C("tree_id").cast("long"))

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(pdf["tree_id"].iloc[0])
        rng = np.random.default_rng([seed, tree_id])
        nodes = grow_tree(pdf[features].to_numpy(dtype=float), rng, max_depth)
        out = pd.DataFrame(nodes, columns=["node", "feature", "threshold", "left", "right", "size"])
        out.insert(0, "tree_id", tree_id)
        return out

    forest_df = samples.groupBy("tree_id").applyInPandas(build, TREE_SCHEMA)
    # bounded by n_trees * (2 * sample_size - 1) nodes, whatever the data size
    forest = forest_df.toPandas().sort_values(["tree_id", "node"])
    trees = [t for _, t in forest.groupby("tree_id")]
    c_psi = average_path_length(psi)
    shipped = spark.sparkContext.broadcast(trees)
    out_schema = ", ".join([f"{c} {rows.schema[c].dataType.simpleString()}" for c in key]
                           + [f"{f} double" for f in features] + ["_s double"])

    def score(batches):
        forest_trees = shipped.value
        for pdf in batches:
            x = pdf[features].to_numpy(dtype=float)
            mean_path = np.mean([path_lengths(x, t) for t in forest_trees], axis=0) \
                if len(x) else np.zeros(0)
            pdf["_s"] = np.power(2.0, -mean_path / c_psi) if c_psi > 0 else 0.5
            yield pdf

    scored = cut_lineage(rows.mapInPandas(score, out_schema))
    cut = scored.agg(F.percentile_approx("_s", 1.0 - contamination, 10000).alias("_q"))
    return scored.crossJoin(F.broadcast(cut)).withColumn(
        "anomaly_score", C("_s") - C("_q")).drop("_s", "_q")


def anomaly_severity_label(score: Column) -> Column:
    """high (>= 0.15), medium (>= 0.05), low for anomalies; none otherwise."""
    return (F.when(score.isNull() | (score <= 0), "none").when(score >= 0.15, "high")
            .when(score >= 0.05, "medium").otherwise("low"))


def traffic_anomaly_forest_of(s: DataFrame, n_trees: int = 100,
                              contamination: float = 0.05) -> DataFrame:
    """Isolation-forest anomaly score and severity per day."""
    d = daily_series(s)
    scored = isolation_forest(d, ["session_date"], FOREST_FEATURES, n_trees=n_trees,
                              contamination=contamination)
    return scored.select("session_date", C("sessions").cast("long").alias("sessions"),
                         "bounce_rate_pct", "cvr_pct", "anomaly_score",
                         (C("anomaly_score") > 0).alias("is_anomaly"),
                         anomaly_severity_label(C("anomaly_score")).alias("severity"))


def traffic_anomaly_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily traffic, bounce and conversion scored by an isolation forest."""
    return traffic_anomaly_forest_of(sessions(spark, data_dir))


def anomaly_summary_of(scored: DataFrame) -> DataFrame:
    """Total days, anomalous dates and counts per severity of a forest run."""
    return scored.agg(
        F.count(F.lit(1)).alias("total_days"),
        F.count_if("is_anomaly").alias("anomaly_days"),
        F.array_sort(F.collect_list(F.when(C("is_anomaly"), C("session_date")))).alias("anomaly_dates"),
        *[F.count_if(C("severity") == s).alias(f"{s}_count") for s in ("high", "medium", "low")])


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of isolation-forest anomalies (dates are at most the
    contamination share of all days)."""
    return anomaly_summary_of(traffic_anomaly_forest(spark, data_dir))


# ------------------------------------------------------------------ many-series forecast

FORECAST_SCHEMA = ("metric string, channel string, ds date, kind string, actual double, "
                   "yhat double, yhat_lower double, yhat_upper double")
# z of a two-sided 80 percent normal interval
Z80 = 1.2815515655446004


def fit_forecast(pdf: pd.DataFrame, horizon: int, upper_bound: float | None) -> pd.DataFrame:
    """Additive trend + weekly (+ yearly with two years of history) seasonal
    least-squares fit of one daily series, with an 80 % interval."""
    pdf = pdf.sort_values("ds")
    ds = pd.to_datetime(pdf["ds"]).to_numpy()
    y = pdf["y"].to_numpy(dtype=float)
    t0 = ds[0]
    t = (ds - t0).astype("timedelta64[D]").astype(float)
    future = np.arange(t[-1] + 1, t[-1] + 1 + horizon)

    def design(tt: np.ndarray) -> np.ndarray:
        cols = [np.ones_like(tt), tt]
        for k in range(1, 4):
            cols += [np.sin(2 * np.pi * k * tt / 7), np.cos(2 * np.pi * k * tt / 7)]
        if t[-1] - t[0] >= 730:
            for k in range(1, 11):
                cols += [np.sin(2 * np.pi * k * tt / 365.25), np.cos(2 * np.pi * k * tt / 365.25)]
        return np.column_stack(cols)

    if len(y) < 14:
        fitted = np.full(len(y), y.mean() if len(y) else 0.0)
        pred = np.full(horizon, y.mean() if len(y) else 0.0)
    else:
        beta, *_ = np.linalg.lstsq(design(t), y, rcond=None)
        fitted, pred = design(t) @ beta, design(future) @ beta
    sigma = float(np.std(y - fitted, ddof=1)) if len(y) > 1 else 0.0
    all_t = np.concatenate([t, future])
    yhat = np.concatenate([fitted, pred])
    lo, hi = yhat - Z80 * sigma, yhat + Z80 * sigma
    clip = (lambda a: np.clip(a, 0, upper_bound)) if upper_bound else (lambda a: np.clip(a, 0, None))
    out = pd.DataFrame({
        "metric": pdf["metric"].iloc[0], "channel": pdf["channel"].iloc[0],
        "ds": (t0 + all_t.astype("timedelta64[D]")).astype("datetime64[D]").astype(object),
        "kind": ["fit"] * len(t) + ["forecast"] * horizon,
        "actual": np.concatenate([y, np.full(horizon, np.nan)]),
        "yhat": clip(yhat), "yhat_lower": clip(lo), "yhat_upper": clip(hi)})
    out["ds"] = pd.to_datetime(out["ds"]).dt.date
    return out


def traffic_forecast_of(s: DataFrame, horizon: int = 30) -> DataFrame:
    """Forecast daily sessions and conversion rate per channel and overall.

    Every (metric, channel) pair is one series; series are fitted in
    parallel, one ``applyInPandas`` group each (one row per day).
    """
    per_channel = s.groupBy("session_date", C("channel_grouping").alias("channel")).agg(
        F.sum("sessions").alias("w"), F.sum("conversions").alias("c"))
    overall = s.groupBy("session_date").agg(F.sum("sessions").alias("w"),
                                            F.sum("conversions").alias("c")).withColumn(
        "channel", F.lit("All"))
    days = per_channel.unionByName(overall)
    series = days.select(C("session_date").alias("ds"), "channel", F.explode(F.array(
        F.struct(F.lit("sessions").alias("metric"), C("w").cast("double").alias("y")),
        F.struct(F.lit("cvr_pct").alias("metric"), pct(C("c"), C("w")).alias("y")))).alias("m")
    ).select("ds", "channel", "m.metric", "m.y").where(C("y").isNotNull())

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        bound = 100.0 if pdf["metric"].iloc[0] == "cvr_pct" else None
        return fit_forecast(pdf, horizon, bound)

    return series.groupBy("metric", "channel").applyInPandas(fit, FORECAST_SCHEMA)


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-day forecasts of sessions and conversion rate with 80 % intervals."""
    return traffic_forecast_of(sessions(spark, data_dir))


# ------------------------------------------------------------------ trend baseline

def trend_baseline_forecast_of(s: DataFrame, horizon: int = 30, error_days: int = 14) -> DataFrame:
    """Least-squares trend plus mean weekday residual, with in-sample error
    over the last ``error_days`` observed dates. Pure aggregates: the fit is
    ``regr_slope`` / ``regr_intercept`` over the per-day frame."""
    # one row per day, used four times below: materialised once
    daily = cut_lineage(s.groupBy(C("session_date").alias("ds")).agg(
        F.sum("sessions").cast("double").alias("y")))
    first = daily.agg(F.min("ds").alias("_t0"), F.max("ds").alias("_t1"))
    d = daily.crossJoin(F.broadcast(first)).withColumn("t", F.datediff(C("ds"), C("_t0")).cast("double"))
    fit = d.agg(F.regr_intercept("y", "t").alias("a"), F.regr_slope("y", "t").alias("b"))
    d = d.crossJoin(F.broadcast(fit)).withColumn("w", iso_dow(C("ds")))
    resid = d.groupBy("w").agg(F.avg(C("y") - (C("a") + C("b") * C("t"))).alias("r"))
    future = first.crossJoin(F.broadcast(fit)).select(
        F.explode(F.sequence(F.date_add(C("_t1"), 1), F.date_add(C("_t1"), horizon))).alias("ds"),
        "_t0", "a", "b").select(
        "ds", F.datediff(C("ds"), C("_t0")).cast("double").alias("t"), "a", "b",
        F.lit("forecast").alias("kind"), F.lit(None).cast("double").alias("y"))
    observed = d.select("ds", "t", "a", "b", F.lit("fit").alias("kind"), "y")
    allr = observed.unionByName(future).withColumn("w", iso_dow(C("ds")))
    allr = allr.join(F.broadcast(resid), on="w", how="left")
    fc = F.greatest(F.lit(0.0), C("a") + C("b") * C("t") + F.coalesce(C("r"), F.lit(0.0)))
    # one row per day: ranking the observed days is a small sort
    recent = F.row_number().over(Window.partitionBy("kind").orderBy(C("ds").desc()))
    out = allr.select("ds", "kind", C("y").alias("actual"), fc.alias("forecast"), recent.alias("_rk"))
    err = F.when((C("kind") == "fit") & (C("_rk") <= error_days) & (C("actual") > 0),
                 100.0 * F.abs(C("actual") - C("forecast")) / C("actual"))
    return out.select("ds", "kind", "actual", "forecast", err.alias("abs_pct_error"))


def trend_baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear trend + weekday baseline forecast of daily sessions."""
    return trend_baseline_forecast_of(sessions(spark, data_dir))


TREND_BASELINE_FORECAST_SQL = f"""
WITH {SESSIONS_SQL},
d AS (SELECT session_date AS ds, sum(sessions)::DOUBLE AS y FROM sessions GROUP BY 1),
b AS (SELECT min(ds) AS t0, max(ds) AS t1 FROM d),
dt AS (SELECT ds, y, (ds - t0)::DOUBLE AS t FROM d, b),
f AS (SELECT regr_intercept(y, t) AS a, regr_slope(y, t) AS s FROM dt),
r AS (SELECT isodow(ds) AS w, avg(y - (a + s * t)) AS r FROM dt, f GROUP BY 1),
fut AS (SELECT (t1 + INTERVAL (k) DAY)::DATE AS ds, NULL::DOUBLE AS y, ((t1 - t0) + k)::DOUBLE AS t, 'forecast' AS kind
        FROM b, range(1, 31) x(k)),
allr AS (SELECT ds, y, t, 'fit' AS kind FROM dt UNION ALL SELECT ds, y, t, kind FROM fut),
o AS (SELECT allr.ds, kind, y AS actual, greatest(0.0, a + s * t + coalesce(r.r, 0)) AS forecast,
             row_number() OVER (PARTITION BY kind ORDER BY allr.ds DESC) AS rk
      FROM allr CROSS JOIN f LEFT JOIN r ON isodow(allr.ds) = r.w)
SELECT ds, kind, actual, forecast,
       CASE WHEN kind = 'fit' AND rk <= 14 AND actual > 0 THEN 100.0 * abs(actual - forecast) / actual END AS abs_pct_error
FROM o
"""


# ------------------------------------------------------------------ A/B test

Z95 = 1.959963984540054


def normal_cdf(z: Column) -> Column:
    """Standard normal CDF (Abramowitz and Stegun 26.2.17, error < 7.5e-8)."""
    a = F.abs(z)
    t = 1.0 / (1.0 + 0.2316419 * a)
    poly = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978
                                                                        + t * 1.330274429))))
    upper = F.exp(-a * a / 2.0) / math.sqrt(2 * math.pi) * poly
    return F.when(z >= 0, 1.0 - upper).otherwise(upper)


def ab_test_of(s: DataFrame, variant_col: str = "variant", control: str = "A") -> DataFrame:
    """Conversion per experiment variant against the control: rate, Wilson
    95 % interval, uplift, pooled two-proportion z-test and winner.

    ``s`` is the cleaned sessions frame with a variant column; trials are the
    session weights and successes the conversions (capped at the weight).
    """
    g = s.groupBy(C(variant_col).alias("variant")).agg(
        F.sum("sessions").cast("double").alias("n"),
        F.sum(F.least(C("conversions"), C("sessions"))).cast("double").alias("x"))
    ctrl = g.where(C("variant") == control).select(C("n").alias("n0"), C("x").alias("x0"))
    j = g.crossJoin(F.broadcast(ctrl))
    p, p0 = C("x") / C("n"), C("x0") / C("n0")
    z2 = Z95 * Z95
    centre = (p + z2 / (2 * C("n"))) / (1 + z2 / C("n"))
    half = Z95 * F.sqrt(p * (1 - p) / C("n") + z2 / (4 * C("n") * C("n"))) / (1 + z2 / C("n"))
    pooled = (C("x") + C("x0")) / (C("n") + C("n0"))
    se = F.sqrt(pooled * (1 - pooled) * (1 / C("n") + 1 / C("n0")))
    z = F.when((C("variant") != control) & (se > 0), (p - p0) / se)
    pval = 2 * (1 - normal_cdf(F.abs(z)))
    sig = F.coalesce(pval < 0.05, F.lit(False))
    winner = (F.when(C("variant") == control, F.lit(None))
              .when(sig & (p > p0), C("variant")).when(sig, F.lit(control))
              .otherwise(F.lit("no significant difference")))
    return j.select("variant", C("n").cast("long").alias("sessions"),
                    C("x").cast("long").alias("conversions"), (100 * p).alias("cvr_pct"),
                    (100 * (centre - half)).alias("ci_low_pct"), (100 * (centre + half)).alias("ci_high_pct"),
                    F.when(p0 != 0, 100 * (p / p0 - 1)).alias("uplift_pct"),
                    z.alias("z_score"), pval.alias("p_value"), sig.alias("significant"),
                    winner.alias("winner"))


# ------------------------------------------------------------------ forecast summary and alerts

SUMMARY_SCHEMA = ("metric string, channel string, horizon_days int, forecast_mean double, "
                  "forecast_high double, forecast_low double, fit_mape_last_14 double, "
                  "holdout_mape_14 double")


def forecast_summary_of(s: DataFrame, horizon: int = 30, check_days: int = 14) -> DataFrame:
    """Per forecast series: mean, highest and lowest forecast over the
    horizon, the in-sample error of the last ``check_days`` fitted days, and
    a holdout error: the model refitted without those days and scored on
    them (mean absolute percentage error over days with a non-zero actual).
    One ``applyInPandas`` group per series."""
    per_channel = s.groupBy("session_date", C("channel_grouping").alias("channel")).agg(
        F.sum("sessions").alias("w"), F.sum("conversions").alias("c"))
    overall = s.groupBy("session_date").agg(F.sum("sessions").alias("w"), F.sum("conversions").alias("c")
                                            ).withColumn("channel", F.lit("All"))
    series = per_channel.unionByName(overall).select(
        C("session_date").alias("ds"), "channel", F.explode(F.array(
            F.struct(F.lit("sessions").alias("metric"), C("w").cast("double").alias("y")),
            F.struct(F.lit("cvr_pct").alias("metric"), pct(C("c"), C("w")).alias("y")))).alias("m")
    ).select("ds", "channel", "m.metric", "m.y").where(C("y").isNotNull())

    def mape(actual: np.ndarray, predicted: np.ndarray) -> float | None:
        keep = actual != 0
        return float(np.mean(np.abs(actual[keep] - predicted[keep]) / actual[keep]) * 100) if keep.any() else None

    def summarise(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        bound = 100.0 if pdf["metric"].iloc[0] == "cvr_pct" else None
        full = fit_forecast(pdf, horizon, bound)
        fit = full[full["kind"] == "fit"].tail(check_days)
        ahead = full[full["kind"] == "forecast"]
        holdout = None
        if len(pdf) > check_days + 1:
            train = fit_forecast(pdf.iloc[:-check_days], check_days, bound)
            predicted = train[train["kind"] == "forecast"]["yhat"].to_numpy()
            holdout = mape(pdf["y"].iloc[-check_days:].to_numpy(dtype=float), predicted)
        return pd.DataFrame([{
            "metric": pdf["metric"].iloc[0], "channel": pdf["channel"].iloc[0], "horizon_days": len(ahead),
            "forecast_mean": float(ahead["yhat"].mean()), "forecast_high": float(ahead["yhat"].max()),
            "forecast_low": float(ahead["yhat"].min()),
            "fit_mape_last_14": mape(fit["actual"].to_numpy(dtype=float), fit["yhat"].to_numpy()),
            "holdout_mape_14": holdout}])

    return series.groupBy("metric", "channel").applyInPandas(summarise, SUMMARY_SCHEMA)


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast summaries with in-sample and holdout errors per series."""
    return forecast_summary_of(sessions(spark, data_dir))


TRAFFIC_ALERT_FEATURES = ["sessions", "bounce_rate_pct", "avg_session_duration"]


def traffic_anomaly_alert_of(s: DataFrame, min_days: int = 5) -> DataFrame:
    """Alert on the latest day's isolation-forest score over sessions, bounce
    rate and duration: CRITICAL above 0.15, WARNING when anomalous, no row
    otherwise or with fewer than ``min_days`` days."""
    d = daily_series(s)
    scored = isolation_forest(d, ["session_date"], TRAFFIC_ALERT_FEATURES)
    ranked = scored.selectExpr("*", "count(1) OVER () AS _days",
                               "row_number() OVER (ORDER BY session_date DESC) AS _rk")
    latest = ranked.where(f"_rk = 1 AND _days >= {min_days} AND anomaly_score > 0")
    return latest.selectExpr(
        "'TRAFFIC_ANOMALY' AS alert_type",
        "CASE WHEN anomaly_score > 0.15 THEN 'CRITICAL' ELSE 'WARNING' END AS severity",
        "session_date", "anomaly_score", "CAST(sessions AS BIGINT) AS sessions", "bounce_rate_pct",
        "avg_session_duration")


def traffic_anomaly_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolation-forest alert on the latest day of traffic."""
    return traffic_anomaly_alert_of(sessions(spark, data_dir))
