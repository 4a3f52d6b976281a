"""Approximate nearest neighbours by counting collisions on random projections.

Each vector is projected onto many random lines, and each line keeps its
values sorted. Around a query's own value a window is opened on every line, and
vectors collide with the query on the lines where they lie in its window. Those
that collide most often in narrow windows are measured first: the neighbours
wanted are no further than the last of the best of them. With windows made for
that distance, every vector that collides on enough lines is measured, and one
within the distance is missed with a small, known probability only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINES = 128
# Half a window's width, in radii, and the share of lines on which a vector at the radius then collides.
WIDTH, COLLIDING = 0.84, 0.599
# Standard deviations below the expected number of collisions at which a vector is measured.
MARGIN = 2.0
# The first windows hold this share of the vectors on either side, and so many of the vectors in them are measured.
FIRST_SHARE, FIRST_MEASURED = 1 / 16, 200
# Collisions are counted for so many vectors at a time, so that working arrays stay in the CPU's cache.
COUNTED = 1024
SLICE_ROWS = 50_000
# Each block of queries builds a slice's lines anew, which takes far less time than searching so many.
BLOCK_QUERIES = 20_000


def usable(vector: Column) -> Column:
    """Whether a vector has direction and only finite components."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class Lines:
    """Vectors sorted along random lines."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.directions = np.random.default_rng(5).normal(size=(vectors.shape[1], LINES))
        values = (vectors @ self.directions).T
        order = np.argsort(values, axis=1)
        self.values = np.take_along_axis(values, order, 1)
        self.kind = np.min_scalar_type(len(vectors))
        places = np.empty(values.shape, self.kind)
        np.put_along_axis(places, order, np.arange(len(vectors), dtype=self.kind)[None], 1)
        self.places = [np.ascontiguousarray(places[:, i : i + COUNTED]) for i in range(0, len(vectors), COUNTED)]
        self.room = [np.empty((LINES, COUNTED), kind) for kind in (self.kind, bool)]

    def collisions(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """On how many lines each vector has a place from ``low`` to before ``high``."""
        low, width = low.astype(self.kind)[:, None], (high - low).astype(self.kind)[:, None]
        found = []
        for places in self.places:
            after, inside = (room[:, : places.shape[1]] for room in self.room)
            # Places before the window wrap around to large numbers.
            np.less(np.subtract(places, low, out=after), width, out=inside)
            found.append(inside.view(np.uint8).sum(0, dtype=np.uint8))
        return np.concatenate(found)

    def distances(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        return np.sqrt(((self.vectors[rows] - query) ** 2).sum(1))

    def nearest(self, query: np.ndarray, leave_out: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and distances of about the ``k`` nearest vectors and any as near as the last of them."""
        rows = np.flatnonzero(~leave_out)
        if len(rows) > max(k, FIRST_MEASURED):
            n, centre = len(self.vectors), query @ self.directions
            at, side = np.array([np.searchsorted(v, c) for v, c in zip(self.values, centre)]), int(n * FIRST_SHARE) + 1
            hits = self.collisions(np.maximum(at - side, 0), np.minimum(at + side, n))[rows]
            first = rows[np.argpartition(hits, -max(k, FIRST_MEASURED))[-max(k, FIRST_MEASURED) :]]
            radius = np.partition(self.distances(first, query), k - 1)[k - 1]
            # Equal vectors may differ in the last digits of their values.
            reach = WIDTH * radius + 1e-12 * np.abs(centre).max()
            low, high = (np.array([np.searchsorted(v, c + s * reach, to) for v, c in zip(self.values, centre)]) for s, to in ((-1, "left"), (1, "right")))
            enough = LINES * COLLIDING - MARGIN * np.sqrt(LINES * COLLIDING * (1 - COLLIDING))
            measured = (self.collisions(low, high) >= enough) & ~leave_out
            measured[first] = True
            rows = np.flatnonzero(measured)
        distances = self.distances(rows, query)
        if len(rows) > k:
            near = distances <= np.partition(distances, k - 1)[k - 1]
            rows, distances = rows[near], distances[near]
        return rows, distances


def search(vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest of ``vectors`` for each of ``queries``.

    ``score`` is the Euclidean distance of the original vectors; ties go to the
    smaller key. Vectors with the query's own key are no candidates. Vectors
    that are null, zero, not finite or without a key take no part. Vectors are
    cut into slices and queries into blocks of bounded size, and each slice is
    searched for each block; all vectors must have the same length.
    """
    def ready(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
        return rows.where(F.col("id").isNotNull() & usable(F.col("vector"))).distinct()

    vectors, queries = ready(vectors), ready(queries)
    slices, blocks = (max(1, -(-rows.count() // most)) for rows, most in ((vectors, SLICE_ROWS), (queries, BLOCK_QUERIES)))
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    sliced = vectors.withColumn("slice", part(slices)).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = queries.withColumn("block", part(blocks)).withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))

    def look(own: pa.Table, asked: pa.Table) -> pa.Table:
        out = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(own) and len(asked):
            ids = own.column("id").to_numpy()
            lines = Lines(np.stack(own.column("vector").to_numpy()))
            for query_id, query in zip(asked.column("id").to_numpy(), asked.column("vector").to_numpy()):
                rows, distances = lines.nearest(query, ids == query_id, k)
                best = np.lexsort((ids[rows], distances))[:k]
                out.append((np.full(len(best), query_id), ids[rows[best]], distances[best]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out)))))

    found = sliced.groupBy("slice", "block").cogroup(asked.groupBy("slice", "block")).applyInArrow(
        look, "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
