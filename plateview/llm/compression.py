"""Compress vectors to a few bytes: each part of a vector becomes the number of the nearest codebook entry.

The codebooks come from Lloyd's algorithm. Every task sorts its vectors' parts
into cover trees, once: a node holds a point, all points within its radius, and
by running totals their sum. In each round a whole subtree goes to one entry
where the triangle inequality rules out all others; only where it does not are
the children looked at, and in the end single points. The trees are stored, so
a round moves nothing but sums. All numbers are whole, so the result is the same
in any order.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from plateview.llm.arrow import slices
from plateview.llm.whitening import usable
from plateview.session import scratch_path

STEPS = 4096
PARTS, ENTRIES, ROUNDS = 8, 16, 6
# Whole numbers beyond this count as this, so that squared distances fit 64 bits.
LARGEST = 1 << 27
TREE_POINTS = 8192
LEAF_POINTS = 8
# Distances are square roots, so bounds get this much room.
ROOM = 1e-9


@dataclass(frozen=True)
class CoverTree:
    """Points in tree order, and nodes: the points from ``begin`` to ``end``, within ``radius`` of the first of them.

    ``order`` has the original number of each point; the children of a node are
    ``children`` nodes from ``child`` on.
    """

    points: np.ndarray
    order: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    radius: np.ndarray
    child: np.ndarray
    children: np.ndarray


def squares(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distances of rows, exactly."""
    return ((points - others) ** 2).sum(-1)


def build(points: np.ndarray) -> CoverTree:
    """Sort points into a cover tree, level by level.

    A node's first point takes all points within half the radius as a child;
    the first of the rest takes those near to it, and so on. All nodes of a
    level are split at the same time.
    """
    order = np.arange(len(points))
    far = np.sqrt(squares(points, points[:1]).max()) if len(points) else 0.0
    begin, end, radius = [np.array([0])], [np.array([len(points)])], [np.array([far])]
    child, children = [np.zeros(1, np.int64)], [np.zeros(1, np.int64)]
    known = 1
    while True:
        low, high, wide = begin[-1], end[-1], radius[-1]
        split = np.flatnonzero((high - low > LEAF_POINTS) & (wide > 0))
        if not len(split):
            break
        sizes = (high - low)[split]
        node = np.repeat(np.arange(len(split)), sizes)
        at = np.arange(len(node)) + np.repeat(low[split] - (np.cumsum(sizes) - sizes), sizes)
        own, half = points[order[at]], wide[split] / 2
        group, away = np.zeros(len(node), np.int64), np.zeros(len(node))
        left, number = np.arange(len(node)), 0
        while len(left):
            first = np.flatnonzero(np.concatenate([[True], node[left[1:]] != node[left[:-1]]]))
            centre = np.repeat(left[first], np.diff(first, append=len(left)))
            distance = np.sqrt(squares(own[left], own[centre]))
            near = distance <= half[node[left]]
            group[left[near]], away[left[near]] = number, distance[near]
            left, number = left[~near], number + 1
        sort = np.lexsort((group, node))
        order[at] = order[at][sort]
        node, group, away = node[sort], group[sort], away[sort]
        first = np.flatnonzero(np.concatenate([[True], (node[1:] != node[:-1]) | (group[1:] != group[:-1])]))
        many = np.bincount(node[first], minlength=len(split))
        child[-1][split] = known + np.cumsum(many) - many
        children[-1][split] = many
        begin.append(at[first])
        end.append(at[first] + np.diff(first, append=len(node)))
        radius.append(np.maximum.reduceat(away, first))
        child.append(np.zeros(len(first), np.int64))
        children.append(np.zeros(len(first), np.int64))
        known += len(first)
    return CoverTree(points[order], order, *map(np.concatenate, (begin, end, radius, child, children)))


def assign(tree: CoverTree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of each point in tree order, the lower one if two are as near; sums and counts by entry."""
    labels = np.zeros(len(tree.points), np.int64)
    totals = np.concatenate([np.zeros((1, tree.points.shape[1]), np.int64), np.cumsum(tree.points, axis=0)])
    sums, counts = np.zeros(entries.shape, np.int64), np.zeros(len(entries), np.int64)
    nodes = np.arange(min(1, len(tree.points)))
    open_ = np.ones((len(nodes), len(entries)), bool)
    while len(nodes):
        distance = np.sqrt(squares(tree.points[tree.begin[nodes]][:, None], entries))
        distance[~open_] = np.inf
        reach = distance.min(1) + 2 * tree.radius[nodes]
        open_ = distance <= (reach * (1 + ROOM) + ROOM)[:, None]
        sure = open_.sum(1) == 1
        whole, entry = nodes[sure], open_[sure].argmax(1)
        low, high = tree.begin[whole], tree.end[whole]
        np.add.at(sums, entry, totals[high] - totals[low])
        np.add.at(counts, entry, high - low)
        labels[spread(low, high)] = np.repeat(entry, high - low)

        nodes, open_ = nodes[~sure], open_[~sure]
        leaf = tree.children[nodes] == 0
        low, high = tree.begin[nodes[leaf]], tree.end[nodes[leaf]]
        at = spread(low, high)
        exact = squares(tree.points[at][:, None], entries)
        exact[~np.repeat(open_[leaf], high - low, axis=0)] = np.iinfo(np.int64).max
        labels[at] = exact.argmin(1)
        np.add.at(sums, labels[at], tree.points[at])
        counts += np.bincount(labels[at], minlength=len(entries))

        nodes, open_ = nodes[~leaf], open_[~leaf]
        many = tree.children[nodes]
        nodes, open_ = spread(tree.child[nodes], tree.child[nodes] + many), np.repeat(open_, many, axis=0)
    return labels, sums, counts


def spread(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All numbers from each begin up to its end."""
    sizes = end - begin
    return np.arange(sizes.sum()) + np.repeat(begin - (np.cumsum(sizes) - sizes), sizes)


def pack(trees: list[CoverTree]) -> bytes:
    """Trees as bytes, for a table."""
    out = io.BytesIO()
    np.savez(out, **{f"{i}.{name}": array for i, tree in enumerate(trees) for name, array in vars(tree).items()})
    return out.getvalue()


def unpack(data: bytes, parts: int) -> list[CoverTree]:
    """The trees that ``pack`` has written."""
    arrays = np.load(io.BytesIO(data))
    return [CoverTree(**{name: arrays[f"{i}.{name}"] for name in CoverTree.__annotations__}) for i in range(parts)]


def whole_numbers(vectors: pa.Array) -> np.ndarray:
    """The vectors of a batch, which have the same length, times STEPS and rounded down."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(STEPS * flat).clip(-LARGEST, LARGEST).astype(np.int64).reshape(len(vectors), -1)


def compress(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = PARTS,
             entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, list[np.ndarray]]:
    """Give each vector its ``code`` and ``error``, and return the codebooks too.

    The vector column gives way to ``code``, the number of the nearest entry for
    each part, and ``error``, the squared distance to those entries in steps of
    1 / STEPS; other columns stay, except those with these names. Codebooks begin
    with the vectors that have the smallest keys and are as many as ``parts``;
    an entry that no part is near to stays as it is. With fewer vectors than
    ``entries`` there are fewer entries.

    Vectors that are null, or have a null or non-finite entry, are left out, and
    so are those without the most common length. Equal vectors get equal codes;
    rows that repeat a key are rows of their own.
    """
    spark, folder = vectors.sparkSession, scratch_path(vectors.sparkSession, "compression")
    rows = vectors.where(usable(F.col(vector)))
    common = rows.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = common["size"] if common else 0
    rows = rows.where(F.size(vector) == size)
    bounds = np.cumsum([0, *(len(p) for p in np.array_split(np.arange(size), parts))])
    others = [c for c in vectors.columns if c not in (vector, "code", "error")]

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, TREE_POINTS):
            points = whole_numbers(batch.column("vector"))
            trees = pack([build(points[:, a:b]) for a, b in zip(bounds, bounds[1:])])
            lists = [pa.ListArray.from_arrays([0, len(batch)], batch.column(i)) for i in range(len(others))]
            yield pa.RecordBatch.from_arrays([*lists, pa.array([trees], pa.binary())], names)

    names = [*(f"c{i}" for i in range(len(others))), "trees"]
    kept = [StructField(n, ArrayType(vectors.schema[c].dataType)) for n, c in zip(names, others)]
    named = rows.select(*(F.col(c).alias(n) for n, c in zip(names, others)), F.col(vector).cast("array<double>").alias("vector"))
    named.mapInArrow(plant, StructType([*kept, *StructType.fromDDL("trees binary").fields])).write.parquet(folder)
    forest = spark.read.parquet(folder)

    firsts = rows.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    firsts = [r["vector"] for r in firsts.orderBy(F.col("key").asc_nulls_last(), "vector").limit(entries).collect()]
    start = whole_numbers(pa.array(firsts, pa.list_(pa.float64()))) if firsts else np.zeros((0, size), np.int64)
    books = [start[:, a:b] for a, b in zip(bounds, bounds[1:])]
    for _ in range(rounds if firsts and size else 0):
        books = improve(forest, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            trees = unpack(batch.column("trees")[0].as_py(), parts)
            codes, errors = np.zeros((len(trees[0].order), parts), np.int32), np.zeros(len(trees[0].order), np.int64)
            for part, (tree, book) in enumerate(zip(trees, books)):
                labels, _, _ = assign(tree, book)
                codes[tree.order, part] = labels
                errors[tree.order] += squares(tree.points, book[labels])
            code = pa.ListArray.from_arrays(pa.array(np.arange(0, codes.size + 1, parts), pa.int32()), pa.array(codes.ravel()))
            yield pa.RecordBatch.from_arrays([*(batch.column(n).flatten() for n in names[:-1]), code, pa.array(errors)], [*others, "code", "error"])

    added = StructType.fromDDL("code array<int>, error long")
    return forest.mapInArrow(encode, StructType([*vectors.select(others).schema.fields, *added.fields])), books


def improve(forest: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """One round: every entry moves to the mean of the parts that are nearest to it, rounded down."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = [np.zeros(b.shape, np.int64) for b in books], [np.zeros(len(b), np.int64) for b in books]
        for batch in slices(batches, 1):
            for part, tree in enumerate(unpack(batch.column("trees")[0].as_py(), len(books))):
                _, own_sums, own_counts = assign(tree, books[part])
                sums[part] += own_sums
                counts[part] += own_counts
        for part, (total, n) in enumerate(zip(sums, counts)):
            entry, place = (x.ravel() for x in np.indices(total.shape))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(total.size, part), pa.int32()), pa.array(entry, pa.int32()), pa.array(place, pa.int32()), pa.array(total.ravel()), pa.array(n[entry])],
                ["part", "entry", "place", "total", "n"],
            )

    exact = lambda name: F.sum(F.col(name).cast("decimal(38,0)")).alias(name)
    found = forest.select("trees").mapInArrow(run, "part int, entry int, place int, total long, n long")
    better = [b.copy() for b in books]
    for r in found.groupBy("part", "entry", "place").agg(exact("total"), exact("n")).where("n > 0").collect():
        better[r["part"]][r["entry"], r["place"]] = int(r["total"]) // int(r["n"])
    return better
