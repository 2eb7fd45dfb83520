"""Exact quantiles of groups of any size, found by counting instead of sorting."""

from __future__ import annotations

import math
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ranges that the values between two bounds are counted in.
RANGES = 256


def exact_quantiles(rows: DataFrame, key: str, value: str, fractions: list[float]) -> dict[Any, list[float]]:
    """Quantiles of ``value`` per ``key``, interpolated linearly between neighbouring values.

    Each rank that is asked for lies between two bounds, at first the smallest and
    largest value. The values between them are counted in ranges, with the
    smallest and largest of each range, and the range that holds the rank gives
    the next bounds, until both are one value. No task holds more than counts,
    and the driver sees ``RANGES`` rows for each rank, however many rows there are.
    A pass takes one scan; values spread evenly need one for every factor of 256
    in their number.

    Made for few keys, as columns or devices. Null, infinite and NaN values are
    left out; keys without values are missing from the result.
    """
    spark = rows.sparkSession
    number = F.col(value).cast("double")
    rows = rows.select(F.col(key).alias("key"), number.alias("x")).where(number.between(-1.7976931348623157e308, 1.7976931348623157e308))
    sizes = {r.key: r for r in rows.groupBy("key").agg(F.count("*").alias("n"), F.min("x").alias("low"), F.max("x").alias("high")).collect()}
    ranks = {(k, rank) for k, r in sizes.items() for f in fractions for rank in (math.floor(f * (r.n - 1)), math.ceil(f * (r.n - 1)))}
    found: dict[tuple[Any, int], float] = {}
    bounds = {(k, rank): (sizes[k].low, sizes[k].high, 0) for k, rank in ranks}  # and the number of values below
    while True:
        found |= {at: low for at, (low, high, _) in bounds.items() if low == high}
        bounds = {at: b for at, b in bounds.items() if at not in found}
        if not bounds:
            break
        spans = sorted({(k, low, high) for (k, _), (low, high, _) in bounds.items()}, key=str)
        table = spark.createDataFrame([(i, *span) for i, span in enumerate(spans)], f"span int, key {rows.schema['key'].dataType.simpleString()}, low double, high double")
        share = (F.col("x") / 2 - F.col("low") / 2) / (F.col("high") / 2 - F.col("low") / 2)
        inside = rows.join(F.broadcast(table), rows["key"].eqNullSafe(table["key"]) & F.col("x").between(F.col("low"), F.col("high")))
        counted = inside.groupBy("span", F.least(F.floor(share * RANGES), F.lit(RANGES - 1)).alias("range")).agg(
            F.count("*").alias("n"), F.min("x").alias("low"), F.max("x").alias("high")).orderBy("span", "range").collect()
        for at, (low, high, below) in bounds.items():
            for r in counted:
                if spans[r.span] == (at[0], low, high):
                    if at[1] < below + r.n:
                        bounds[at] = (r.low, r.high, below)
                        break
                    below += r.n
    out = {}
    for k, r in sizes.items():
        places = [f * (r.n - 1) for f in fractions]
        out[k] = [found[k, math.floor(p)] + (found[k, math.ceil(p)] - found[k, math.floor(p)]) * (p - math.floor(p)) for p in places]
    return out
