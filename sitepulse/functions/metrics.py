"""Rate and arithmetic expressions shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_div(num: Column, den: Column) -> Column:
    """num / den as double; null when den is 0 or null."""
    d = den.cast("double")
    return F.when(d != 0, num.cast("double") / d)


def pct(num: Column, den: Column) -> Column:
    """100 * num / den as double; null when den is 0 or null."""
    return safe_div(num.cast("double") * 100.0, den)


def weighted_if(cond: Column, weight: Column) -> Column:
    """Weight of a row when ``cond`` holds, else 0 (for sum())."""
    return F.when(cond, weight).otherwise(F.lit(0))


def count_when(cond: Column) -> Column:
    """Aggregate: number of rows where ``cond`` is true."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def round_half_away(x: Column) -> Column:
    """Round to an integer, halves away from zero (as numeric casts in SQL
    databases do; a plain Spark cast truncates)."""
    return F.round(x.cast("double"), 0).cast("long")


def clip(x: Column, lo: float | None = None, hi: float | None = None) -> Column:
    """Bound a value to [lo, hi]."""
    out = x
    if lo is not None:
        out = F.greatest(out, F.lit(lo))
    if hi is not None:
        out = F.least(out, F.lit(hi))
    return out


def change_pct(current: Column, previous: Column) -> Column:
    """Percent change; 0 when the previous value is 0 or null."""
    return F.when((previous.isNull()) | (previous == 0), F.lit(0.0)).otherwise(
        (current.cast("double") - previous) * 100.0 / previous)


def conversion_rate(conversions: Column, sessions: Column) -> Column:
    """Conversions per session clamped to [0, 1]; 0 when there are no sessions."""
    rate = F.when(sessions.cast("double") > 0, conversions.cast("double") / sessions)
    return F.coalesce(clip(rate, 0.0, 1.0), F.lit(0.0))


def revenue_per_session(revenue: Column, sessions: Column) -> Column:
    """Revenue per session; 0 when there are no sessions."""
    return F.coalesce(safe_div(revenue, sessions), F.lit(0.0))


def return_on_ad_spend(revenue: Column, cost: Column) -> Column:
    """Revenue per unit of spend; 0 when the spend is 0, negative or missing."""
    return F.when(cost.cast("double") > 0, revenue.cast("double") / cost).otherwise(F.lit(0.0))


def bytes_to_kb(size: Column) -> Column:
    """Bytes as kilobytes, two decimals."""
    return F.round(size.cast("double") / 1024.0, 2)


def bytes_to_mb(size: Column) -> Column:
    """Bytes as megabytes."""
    return size.cast("double") / 1048576.0
