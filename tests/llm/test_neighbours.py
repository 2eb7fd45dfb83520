"""Nearest neighbours against brute force."""

import numpy as np
from pyspark.sql import functions as F

from sitepulse.llm.neighbours import nearest


def test_recall_and_exact_scores(spark, sf001):
    vectors = spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding")
    rng = np.random.default_rng(2)
    made_up = [(10_000 + i, x.tolist()) for i, x in enumerate(rng.standard_normal((3000, 64)) + rng.integers(0, 9, (3000, 1)))]
    vectors = vectors.union(spark.createDataFrame(made_up, vectors.schema))
    rows = {r.vec_id: np.array(r.embedding, float) for r in vectors.collect()}
    ids, data = np.array(list(rows)), np.stack(list(rows.values()))
    got = nearest(vectors, F.col("vec_id") % 50 == 0).collect()
    hits = 0
    for q in ids[ids % 50 == 0]:
        distance = np.sqrt(((data - rows[q]) ** 2).sum(1))
        best = [i for i in ids[np.lexsort((ids, distance))] if i != q][:10]
        own = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert np.allclose([r.score for r in own], [distance[ids == r.vec_id][0] for r in own], rtol=1e-12)
        hits += len({r.vec_id for r in own} & set(best))
    assert hits >= 0.9 * 10 * (ids % 50 == 0).sum()


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, None), (4, [0.0, 0.0]), (5, [1.0, None]), (6, [nan, 1.0]), (7, [inf, 1.0]), (None, [1.0, 1.0]), (8, [1.0]), (1, [1.0, 0.0]), (9, [])]
    got = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0).collect()
    assert [(r.query_id, r["rank"], r.vec_id) for r in sorted(got, key=lambda r: r["rank"])] == [(0, 1, 1), (0, 2, 2)]
    assert nearest(spark.createDataFrame([], "vec_id long, embedding array<double>"), F.col("vec_id") == 0).count() == 0
