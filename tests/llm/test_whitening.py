"""Whitening against numpy on the whole table, with repeated, odd and very large vectors."""

import numpy as np

from plateview.llm import jobs, whitening


def expected(vectors):
    grid = np.floor(64 * np.unique(np.floor(64 * np.array(vectors, float)) / 64, axis=0)).astype(np.int64)
    values, directions = np.linalg.eigh(np.cov(grid.T, bias=True))
    return grid, values[::-1], directions[:, ::-1]


def test_equals_numpy(spark, sf001, monkeypatch):
    monkeypatch.setattr(whitening, "OFTEN_ROWS", 3)
    rows = [(r.vec_id, list(r.embedding)) for r in jobs.read(spark, sf001, "embeddings").collect()]
    rows += [(1000 + i, rows[7][1]) for i in range(9)] + [rows[3], (2000, None), (2001, [float("nan")] * 64), (2002, [None] * 64), (2003, [1.0]), (2004, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    out = whitening.whiten(vectors).collect()
    good = {i: v for i, v in rows if i < 2000}
    grid, values, directions = expected(list(good.values()))
    n, sums = len(grid), grid.sum(0)
    assert len(out) == len(good) + 1 and {r.vec_id for r in out} == good.keys()
    signs = None
    for r in out:
        own = np.floor(64 * np.array(good[r.vec_id])).astype(np.int64)
        assert r.n == n and r.deviation == int(((n * own - sums) ** 2).sum()) and r.identity_error < 1e-9
        want = (own - sums / n) @ directions[:, :16] / np.sqrt(values[:16])
        signs = np.sign(want * r.whitened) if signs is None else signs
        assert np.allclose(want * signs, r.whitened, atol=1e-8)
        assert np.allclose(r.explained, values[:16] / values.sum())


def test_weighted_by_copies(spark):
    rows = [(i, [float(i % 3 == 0), float(i % 3 == 1)]) for i in range(10)]
    out = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), weighted=True).collect()
    turned = np.array([r.whitened for r in out])
    assert out[0].n == 10 and np.allclose(turned.mean(0), 0) and np.allclose(np.cov(turned.T, bias=True), np.eye(2))


def test_few_vectors_and_large_entries(spark):
    make = lambda rows: whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert make([]) == []
    (one, two) = make([(1, [1.0, 2.0]), (2, [1.0, 2.0])])
    assert one.whitened == [] and one.n == 1 and one.deviation == 0 and one.identity_error is None
    a, b = make([(1, [1e300, 0.0]), (2, [0.0, 0.0])])
    assert a.deviation is None and len(a.whitened) == 1 and abs(a.whitened[0] + b.whitened[0]) < 1e-9
    far = make([(1, [2.0**40, 0.0]), (2, [2.0**40 + 1, 0.0])])
    assert [r.deviation for r in far] == [64**2, 64**2]


def test_job_gives_a_row_for_each_component(spark, odd):
    out = jobs.whiten_vectors(spark, odd)
    rows = jobs.read(spark, odd, "embeddings").where(whitening.usable(jobs.F.col("embedding"))).count()
    assert out.count() == 16 * rows and {r.component for r in out.select("component").distinct().collect()} == set(range(1, 17))
