"""Approximate nearest neighbours by a forest of sorted hash strings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitepulse.sources.raw import read_table

TREES, BITS = 12, 24
#: Vectors and queries that meet in one task.
BLOCK_ROWS, BLOCK_QUERIES = 16384, 4096
#: Vectors and queries of the sample that sets how many candidates a search needs.
SAMPLE_ROWS, SAMPLE_QUERIES = 8192, 200
FOUND = "query_id long, vec_id long, score double"


def usable(vector: str) -> Column:
    """Vectors that have a direction: no null or non-finite component, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _hash_strings(vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """For each tree and vector, which side of random planes through the centre it lies on, as one number."""
    planes = np.random.default_rng(vectors.shape[1]).standard_normal((TREES, vectors.shape[1], BITS))
    sides = np.einsum("nd,tdb->tnb", vectors - centre, planes, optimize=True) > 0
    return sides @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))


def _candidates(codes: np.ndarray, own: np.ndarray, wanted: int) -> list[np.ndarray]:
    """Places of candidates for every query.

    Each tree is a sorted array of hash strings. A query goes down to the longest
    prefix found, then up in all trees at once, a bit at a time, until the ranges
    that share its prefix hold ``wanted`` candidates.
    """
    order = np.argsort(codes, axis=1, kind="stable")
    trees = np.take_along_axis(codes, order, 1)
    low, high = np.zeros((2, TREES, own.shape[1]), np.int64)
    open_at = np.arange(own.shape[1])
    for cut in range(BITS + 1):
        prefix = own[:, open_at] >> cut << cut
        a, b = (np.stack([np.searchsorted(t, p) for t, p in zip(trees, x, strict=True)]) for x in (prefix, prefix + (1 << cut)))
        low[:, open_at], high[:, open_at] = a, b
        open_at = open_at[(b - a).sum(0) < wanted]
        if not len(open_at):
            break
    return [np.unique(np.concatenate([order[t, low[t, q]:high[t, q]] for t in range(TREES)])) for q in range(own.shape[1])]


def _search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, effort: float) -> list[tuple[int, int, float]]:
    """The nearest found in one block: query, vector, Euclidean distance."""
    vectors, queries = vectors.astype(np.float64), queries.astype(np.float64)
    centre = vectors.mean(0)
    found = []
    wanted = max(int(effort * len(ids) * TREES), (k + 1) * TREES)
    for q, near in enumerate(_candidates(_hash_strings(vectors, centre), _hash_strings(queries, centre), wanted)):
        near = near[ids[near] != query_ids[q]]
        score = np.sqrt(((vectors[near] - queries[q]) ** 2).sum(1))
        best = np.lexsort((ids[near], score))[:k]
        found += zip([int(query_ids[q])] * len(best), ids[near][best].tolist(), score[best].tolist(), strict=True)
    return found


def needed_effort(vectors: DataFrame, recall: float, k: int) -> float:
    """The smallest share of vectors to look at that reaches ``recall`` on a sample.

    The sample is bounded (``SAMPLE_ROWS``). In a larger set the nearest are
    nearer and easier to find, so the share is on the safe side.
    """
    share = min(1.0, SAMPLE_ROWS / max(1, vectors.count()))
    rows = vectors.sample(share, 17).limit(2 * SAMPLE_ROWS).collect()
    size = max((len(r.vector) for r in rows), default=0)
    rows = [r for r in rows if len(r.vector) == size]
    if len(rows) < 500:
        return 1.0
    ids, data = np.arange(len(rows)), np.array([r.vector for r in rows])
    own = np.random.default_rng(17).permutation(ids)[:SAMPLE_QUERIES]
    truth = {x[:2] for x in _search(ids, data, own, data[own], k, 1.0)}
    for effort in (0.005, 0.01, 0.02, 0.04, 0.08, 0.15, 0.25, 0.35, 0.45, 0.55, 0.7):
        if len(truth & {x[:2] for x in _search(ids, data, own, data[own], k, effort)}) >= recall * len(truth):
            return effort
    return 1.0


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, recall: float = 0.95) -> DataFrame:
    """The ``k`` nearest vectors found for each query: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and embedding; ``is_query`` chooses the queries among
    them. Candidates are all rows but the query's own. Every block of vectors
    meets every block of queries in a task of its own, which searches a forest of
    hash strings over the block and ranks what it finds by exact Euclidean distance
    (ties to the smaller vec_id). ``recall`` is what a bounded sample has to reach.

    Vectors that are null, zero or hold a null or non-finite component, and rows
    without an id, take no part. An id that repeats stands for its smallest
    vector. Vectors of different length are never near. Other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("asks"))
    rows = rows.where(usable("vector") & F.col("vec_id").isNotNull()).groupBy("vec_id").agg(F.min(F.struct("vector", "asks")).alias("row")).select("vec_id", "row.*")
    blocks, turns = (int(n // size) + 1 for n, size in zip(rows.agg(F.count("*"), F.count_if("asks")).first(), (BLOCK_ROWS, BLOCK_QUERIES), strict=True))
    effort = needed_effort(rows, recall, k)

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n))

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = rows.select(block(blocks).alias("block"), every(turns).alias("turn"), F.lit(False).alias("asks"), "vec_id", "vector")
    asked = rows.where("asks").select(every(blocks).alias("block"), block(turns).alias("turn"), F.lit(True).alias("asks"), "vec_id", "vector")

    def search(table: pa.Table) -> pa.Table:
        found = []
        lengths = table.column("vector").combine_chunks().value_lengths().to_numpy()
        asks, ids = table.column("asks").to_numpy(), table.column("vec_id").to_numpy()
        for n in np.unique(lengths):
            parts = [np.flatnonzero((lengths == n) & x) for x in (~asks, asks)]
            if all(map(len, parts)):
                data = [table.column("vector").take(pa.array(x)).combine_chunks().flatten().to_numpy().reshape(-1, n) for x in parts]
                found += _search(ids[parts[0]], data[0], ids[parts[1]], data[1], k, effort)
        return pa.table(list(map(pa.array, zip(*found, strict=True))) if found else [pa.array([], x) for x in (pa.int64(), pa.int64(), pa.float64())], ["query_id", "vec_id", "score"])

    found = own.union(asked).withColumns({"block": F.col("block").cast("long"), "turn": F.col("turn").cast("long")}).groupBy("block", "turn").applyInArrow(search, FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
