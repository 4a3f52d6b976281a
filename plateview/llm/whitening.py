"""Whiten embeddings: turn them so that their components are uncorrelated and vary equally.

Vectors are put on a grid first, so that equal ones are exactly equal, sums are
exact, and a vector that occurs often is worked on once. The covariance is a sum
of matrix products of centred blocks, one per task, in which every different
vector counts once or as often as it occurs. Its eigenvectors are the directions
onto which each different vector is projected; the rows then take the result of
their vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateview.llm.arrow import list_column
from plateview.session import scratch_path

STEPS = 64
COMPONENTS = 16
# Components with less than this share of the largest one's variance are noise of the arithmetic.
LEAST_SHARE = 1e-12
# Entries beyond this count as this. It keeps all whole numbers exact in a double.
LARGEST = float(1 << 52)
# A vector that so many rows have, and one in so many of all rows, is joined without moving those rows.
OFTEN_ROWS, OFTEN_SHARE = 1000, 1000
# Partial sums are added in two steps, the first in so many groups.
GROUPS = 64


@dataclass(frozen=True)
class Whitening:
    """The centre, the directions (one per column) and the standard deviation and share of variance of each."""

    n: int
    sums: list[int]
    directions: np.ndarray
    scales: np.ndarray
    explained: np.ndarray

    @property
    def centre(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])


def usable(vector: Column) -> Column:
    """Whether a vector and all its entries are there and finite."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))), F.lit(False))


def on_grid(rows: DataFrame, vector: str) -> DataFrame:
    """Add ``grid``: the entries of ``vector`` times STEPS, rounded down, as packed 64-bit numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector")
            flat = np.floor(STEPS * vectors.flatten().to_numpy()).clip(-LARGEST, LARGEST).astype("<i8").tobytes()
            ends = np.concatenate([[0], np.cumsum(vectors.value_lengths().to_numpy())]) * 8
            grid = pa.array([flat[a:b] for a, b in zip(ends, ends[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), grid], ["id", "grid"])

    return rows.select("id", F.col(vector).cast("array<double>").alias("vector")).mapInArrow(run, "id long, grid binary")


def unpack(column: pa.Array) -> np.ndarray:
    """The packed vectors of a batch as a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), "<i8").reshape(len(column), -1)


def added(partial: DataFrame) -> dict[int, np.ndarray]:
    """The sum of the matrices whose rows are given as ``(row, part, cells)``, by row."""
    def add(rows: pa.Table) -> pa.Table:
        cells = np.stack(rows.column("cells").to_numpy()).sum(0)
        return pa.table({"row": rows.column("row")[:1], "part": pa.array([0], pa.int32()), "cells": list_column(cells, [len(cells)], pa.float64())})

    kind = "row int, part int, cells array<double>"
    once = partial.withColumn("part", F.col("part") % GROUPS).groupBy("row", "part").applyInArrow(add, kind)
    return {r["row"]: np.array(r["cells"]) for r in once.groupBy("row").applyInArrow(add, kind).collect()}


def covariance(distinct: DataFrame, vectors, weighted: bool) -> np.ndarray:
    """The matrix of summed products of centred vectors, which ``vectors`` makes from a batch of ``distinct``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                centred = vectors(batch)
                weights = batch.column("copies").to_numpy()[:, None] if weighted else 1
                product = centred.T @ (centred * weights)
                total = product if total is None else total + product
        if total is not None:
            n = len(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(n), pa.int32()), list_column(total.ravel(), [n] * n, pa.float64())], ["row", "cells"])

    rows = added(distinct.mapInArrow(run, "row int, cells array<double>").select("row", F.spark_partition_id().alias("part"), "cells"))
    return np.stack([rows[i] for i in range(len(rows))])


def fit(distinct: DataFrame, components: int, weighted: bool) -> Whitening | None:
    """Centre and directions of the distinct vectors ``(grid, copies)``; None if there is nothing to turn."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                # Python's own numbers, since a sum may need more than 64 bits.
                grid, weights = unpack(batch.column("grid")), batch.column("copies").to_pylist() if weighted else [1] * len(batch)
                total = (grid.astype(object) * np.array(weights, object)[:, None]).sum(0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(total)), pa.int32()), pa.array(map(str, total)), pa.array([str(sum(weights))] * len(total))],
                    ["place", "total", "n"],
                )

    exact = lambda name: F.sum(F.col(name).cast("decimal(38,0)")).alias(name)
    totals = sorted(distinct.mapInArrow(sums, "place int, total string, n string").groupBy("place").agg(exact("total"), exact("n")).collect())
    if not totals:
        return None
    n, centre_sums = int(totals[0]["n"]), [int(t["total"]) for t in totals]
    centre = np.array([s / n for s in centre_sums])
    matrix = covariance(distinct, lambda batch: unpack(batch.column("grid")) - centre, weighted) / n
    values, directions = np.linalg.eigh((matrix + matrix.T) / 2)
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > LEAST_SHARE * max(values.max(), 0)]
    return Whitening(n, centre_sums, directions[:, order], np.sqrt(values[order]), values[order] / np.trace(matrix))


def deviations(grid: np.ndarray, n: int, sums: list[int]) -> pa.Array:
    """The sum over all places of ``(n * x - sum)`` squared, exactly; null where it needs more than 64 bits."""
    about = ((n * grid.astype(float) - np.array(sums, float)) ** 2).sum(1)
    # Unsigned arithmetic wraps around, which leaves every result that fits as it is.
    apart = grid.astype(np.uint64) * np.uint64(n % (1 << 64)) - np.array([s % (1 << 64) for s in sums], np.uint64)
    return pa.array((apart * apart).sum(1, dtype=np.uint64).view(np.int64), pa.int64(), mask=about > 9.2e18)


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS,
           weighted: bool = False) -> DataFrame:
    """``(key, n, deviation, whitened, explained, identity_error)`` for every vector.

    ``whitened`` has one entry per component, those with the most variance
    first, and ``explained`` their shares of all variance. ``n`` is the number of
    different vectors, or with ``weighted`` of all; ``deviation`` is the exact sum
    of squares of ``n`` times the distance from the centre, on the grid.
    ``identity_error`` is how far the covariance of the result is from the
    identity matrix.

    Vectors that are null, or have a null or non-finite entry, are left out, and
    so are those without the most common length. Where vectors span fewer
    dimensions than asked for, there are fewer components; if all are equal,
    there are none and ``identity_error`` is null. Rows that repeat a key are
    rows of their own.
    """
    spark, folder = vectors.sparkSession, scratch_path(vectors.sparkSession, "whitening")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")).where(usable(F.col("vector")))
    rows = stored(on_grid(rows, "vector"), "rows")
    size = rows.groupBy(F.length("grid").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    rows = rows.where(F.length("grid") == (size["size"] if size else 0))
    distinct = stored(rows.groupBy("grid").agg(F.count("*").alias("copies")), "distinct")
    model = fit(distinct, components, weighted) if size and size["size"] else None

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch) or model is None:
                continue
            grid = unpack(batch.column("grid"))
            turned = (grid - model.centre) @ model.directions / model.scales
            yield pa.RecordBatch.from_arrays(
                [batch.column("grid"), batch.column("copies"), deviations(grid, model.n, model.sums),
                 list_column(turned.ravel(), [turned.shape[1]] * len(turned), pa.float64())],
                ["grid", "copies", "deviation", "whitened"],
            )

    turned = stored(distinct.mapInArrow(project, "grid binary, copies long, deviation long, whitened array<double>"), "turned")
    error = None
    if model is not None and len(model.scales):
        spread = covariance(turned, lambda batch: np.stack(batch.column("whitened").to_numpy(zero_copy_only=False)), weighted) / model.n
        error = float(np.abs(spread - np.eye(len(spread))).max())

    often = turned.where(F.col("copies") > max(OFTEN_ROWS, rows.count() // OFTEN_SHARE))
    results = turned.drop("copies")
    joined = rows.join(F.broadcast(often.drop("copies")), "grid").unionByName(
        rows.join(F.broadcast(often.select("grid")), "grid", "left_anti").join(results, "grid")
    )
    explained = F.lit([] if model is None else model.explained.tolist()).cast("array<double>")
    return joined.select(
        F.col("id").alias(key), F.lit(0 if model is None else model.n).cast("long").alias("n"), "deviation", "whitened",
        explained.alias("explained"), F.lit(error).cast("double").alias("identity_error"),
    )
