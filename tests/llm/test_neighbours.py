"""Neighbours against distances to all vectors: recall, exact scores, ties and unusable vectors."""

import numpy as np

from plateview.llm import jobs, neighbours


def brute_force(ids, vectors, query, k=10):
    distances = np.sqrt(((vectors - vectors[list(ids).index(query)]) ** 2).sum(1))
    return [(ids[i], distances[i]) for i in np.lexsort((ids, distances)) if ids[i] != query][:k]


def test_recall_and_scores(spark, sf001, monkeypatch):
    monkeypatch.setattr(neighbours, "SLICE_ROWS", 200)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 3)
    rows = jobs.read(spark, sf001, "embeddings").dropna().toPandas()
    ids, vectors = rows["vec_id"].to_numpy(), np.stack(rows["embedding"]).astype(float)
    out, hits, wanted = jobs.nearest_vectors(spark, sf001).toPandas(), 0, 0
    for query, found in out.groupby("query_id"):
        best = dict(brute_force(ids, vectors, query))
        found = found.sort_values("rank")
        assert found["rank"].tolist() == list(range(1, 11)) and found["score"].is_monotonic_increasing
        for i, score in zip(found["vec_id"], found["score"]):
            assert i not in best or np.isclose(best[i], score, rtol=1e-12)
        hits, wanted = hits + len(best.keys() & set(found["vec_id"])), wanted + len(best)
    assert hits >= 0.9 * wanted > 0


def test_windows_leave_most_vectors_out():
    rng = np.random.default_rng(3)
    vectors = np.repeat(rng.normal(size=(40, 16)), 100, 0) + rng.normal(scale=0.01, size=(4000, 16))
    vectors[100:400] = vectors[0]
    lines, measured, hits = neighbours.Lines(vectors), [], 0
    distances = lines.distances
    lines.distances = lambda rows, query: measured.append(len(rows)) or distances(rows, query)
    for i in range(0, 4000, 100):
        rows, _ = lines.nearest(vectors[i], np.arange(4000) == i, 10)
        hits += len({r for r, _ in brute_force(np.arange(4000), vectors, i)} & set(rows))
    assert hits >= 0.95 * 400 and len(measured) <= 2 * 40 and sum(measured) < 0.2 * 40 * 4000


def test_ties_and_unusable_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (3, [0.0, 1.0]), (2, [0.0, 1.0]), (1, [0.0, 1.0]), (4, None), (5, [0.0, 0.0]), (6, [nan, 1.0]),
            (7, [inf, 1.0]), (8, [None, 1.0]), (None, [1.0, 1.0]), (1, [0.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    out = neighbours.search(vectors, vectors.where("vec_id in (0, 5)"), k=2).orderBy("rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id) for r in out] == [(0, 1, 1), (0, 2, 2)]
    assert neighbours.search(vectors.limit(0), vectors).count() == 0


def test_very_small_and_far_vectors(spark):
    rows = [(0, [1e-170, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 2.0]), (3, [1e150, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    out = neighbours.search(vectors, vectors.where("vec_id = 0")).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in out] == [(1, 1.0), (2, 2.0), (3, 1e150)]
