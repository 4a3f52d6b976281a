"""Cover trees and codebooks against comparisons of all parts with all entries."""

import hashlib
import math

import numpy as np
import pytest

from plateview.llm import compression, jobs


def test_trees_cover_their_points_and_find_the_nearest_entry():
    rng = np.random.default_rng(2)
    for n, size in ((0, 2), (1, 2), (500, 1), (3000, 3), (2000, 8), (300, 0)):
        points = rng.integers(-12, 12, (n, size)) if size < 8 else (rng.normal(size=(n, size)) * 500).astype(np.int64)
        tree = compression.build(points)
        assert sorted(tree.order) == list(range(n)) and (tree.points == points[tree.order]).all()
        for begin, end, radius, child, children in zip(tree.begin, tree.end, tree.radius, tree.child, tree.children):
            if n:
                assert np.sqrt(((tree.points[begin:end] - tree.points[begin]) ** 2).sum(1)).max() <= radius + 1e-9
            assert not children or (tree.begin[child], tree.end[child + children - 1]) == (begin, end)
        entries = points[rng.integers(0, n, 7)] if n else np.zeros((7, size), np.int64)
        labels, sums, counts = compression.assign(tree, entries)
        want = ((tree.points[:, None] - entries) ** 2).sum(2).argmin(1)
        assert (labels == want).all() and (counts == np.bincount(want, minlength=7)).all()
        assert all((sums[k] == tree.points[want == k].sum(0)).all() for k in range(7))


def lloyd(rows):
    """``(codes, errors, codebooks)`` of ``(id, vector, label)`` rows with plain Python numbers."""
    rows = [(i, [math.floor(4096 * x) for x in v]) for i, v, _ in rows]
    width = len(rows[0][1]) // 8
    split = lambda v: [tuple(v[k * width : (k + 1) * width]) for k in range(8)]
    books = [[split(v)[p] for _, v in sorted(rows)[:16]] for p in range(8)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda part, book: min(range(len(book)), key=lambda k: (apart(part, book[k]), k))
    for _ in range(6):
        for p, book in enumerate(books):
            own = [[] for _ in book]
            for _, v in rows:
                own[nearest(split(v)[p], book)].append(split(v)[p])
            books[p] = [tuple(sum(c) // len(o) for c in zip(*o)) if o else entry for o, entry in zip(own, book)]
    codes = {i: [nearest(part, book) for part, book in zip(split(v), books)] for i, v in rows}
    errors = {i: sum(apart(part, book[k]) for part, book, k in zip(split(v), books, codes[i])) for i, v in rows}
    return codes, errors, books


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_job_equals_plain_python(spark, request, tables, monkeypatch):
    monkeypatch.setattr(compression, "TREE_POINTS", 150)
    folder = request.getfixturevalue(tables)
    finite = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v)
    rows = [tuple(r) for r in jobs.read(spark, folder, "embeddings").select("vec_id", "embedding", "label").collect() if finite(r.embedding)]
    codes, errors, books = lloyd(rows)
    by_label = {}
    for i, _, label in rows:
        by_label[label] = by_label.get(label, 0) + errors[i]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    out = [tuple(r) for r in jobs.compress_vectors(spark, folder).collect()]
    assert sorted(out) == sorted((i, "".join(f"{c:02x}" for c in codes[i]), errors[i], by_label[label], digest) for i, _, label in rows)


def test_few_and_odd_vectors(spark):
    kind = "vec_id long, embedding array<double>, code string, trees int"
    rows = [(2, [1.0, 0.0, 0.5], "x", 1), (1, [0.0, 1.0, 0.5], "y", None), (1, [0.0, 1.0, 0.5], "y", 2), (3, None, "", 3), (4, [1.0], "", 4),
            (5, [float("inf"), 0.0, 0.0], "", 5), (None, [1e300, 0.0, 0.0], "", 6)]
    coded, books = compression.compress(spark.createDataFrame(rows, kind))
    assert coded.columns == ["vec_id", "trees", "code", "error"] and [len(b) for b in books] == [4] * 8
    assert {r.trees: r.error for r in coded.collect()} == {1: 0, None: 0, 2: 0, 6: 0}
    none, books = compression.compress(spark.createDataFrame([], kind))
    assert none.count() == 0 and [b.size for b in books] == [0] * 8
