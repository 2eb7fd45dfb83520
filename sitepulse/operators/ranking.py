"""Latest/extreme row per key, shares of a total, top-k with tiebreaks.

"Latest row per key" (DISTINCT ON in SQL databases) is written as a grouped
``max_by`` over a struct of the ordering columns, not as a window: the
aggregate combines map-side, so a key holding a third of all rows is reduced
to one row per task before the shuffle instead of being sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per ``keys``: the row with the largest ``order`` tuple.

    ``order`` is compared lexicographically; null fields rank lowest, so
    "latest, nulls last" is ``[F.col('ts')]``. A hash of the whole row is the
    last tiebreak, so the pick is deterministic.
    """
    values = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in values])
    ordering = F.struct(*order, F.xxhash64(*[F.col(c) for c in df.columns]).alias("_h"))
    picked = df.groupBy(*keys).agg(F.max_by(row, ordering).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in values])


def with_share(df: DataFrame, value: str, share: str, partition: list[str] | None = None,
               scale: float = 100.0) -> DataFrame:
    """Add ``share`` = scale * value / total of value (within ``partition``).

    ``df`` is an aggregated frame whose groups come from a bounded domain
    (channels, devices, countries, status codes, ...). The total is a window
    sum over those few rows, so the aggregation feeding ``df`` runs once; a
    total computed as a separate aggregate would scan and shuffle the input
    a second time.
    """
    w = Window.partitionBy(*partition) if partition else Window.partitionBy()
    total = F.sum(value).over(w)
    return df.withColumn(share, F.when(total != 0, F.col(value).cast("double") * scale / total))


def top_k(df: DataFrame, k: int | None, order: list[Column]) -> DataFrame:
    """First ``k`` rows by ``order`` (a total order; add tiebreaks). None = all."""
    ordered = df.orderBy(*order)
    return ordered if k is None else ordered.limit(k)


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    spread: int = 64, spread_key: Column | None = None) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (a total order).

    Two stages so a huge group is never sorted in one task: rows are first
    spread over ``spread`` sub-groups (hash of ``spread_key``, default the
    whole row) and each sub-group keeps its own top ``k``; the final ranking
    per group then sees at most ``k * spread`` candidates. Adds ``_rank``.
    """
    key = spread_key if spread_key is not None else F.xxhash64(*[F.col(c) for c in df.columns])
    parts = df.withColumn("_part", F.pmod(key, F.lit(spread)))
    w1 = Window.partitionBy(*group, "_part").orderBy(*order)
    cand = parts.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k)
    w2 = Window.partitionBy(*group).orderBy(*order)
    out = cand.withColumn("_rank", F.row_number().over(w2)).where(F.col("_rank") <= k)
    return out.drop("_part", "_r1")
