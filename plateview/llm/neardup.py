"""Near-duplicate documents: a MinHash forest finds candidates, full shingle sets decide.

Documents with equal shingle sets count as one from the start. Each tree of
the forest sorts all MinHash signatures in an order of its own. Documents next
to each other whose signatures begin alike fall into one family: six equal
values are asked for, or five where few documents share them. Families of all
trees are joined, and every family is then searched exactly for links, each
document's text being sent there once. A family too large for one task is cut
into blocks, and every pair of blocks is searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateview.llm.arrow import add_columns, list_column, text_runs
from plateview.llm.graph import components
from plateview.llm.shingles import distinct_shingles, mix
from plateview.session import scratch_path

TREES = 40
DEPTH = 6
VALUE_BITS = 10
MINIMA = 96
# A region this small is searched one value less deep.
SPARSE = 16
# Texts of one family that a task searches at once, by number and by UTF-8 bytes.
BLOCK_DOCS = 2000
BLOCK_BYTES = 32 << 20

_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(1, 1 << 63, MINIMA, np.uint64) * np.uint64(2) + np.uint64(1)
_ORDERS = np.array([_rng.permutation(MINIMA)[:DEPTH] for _ in range(TREES)])


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """For each non-empty set, a sort key in every tree: DEPTH short MinHash values, the first on top."""
    joined = np.concatenate(sets)
    firsts = np.cumsum([0, *map(len, sets[:-1])])
    minima = np.stack([np.minimum.reduceat(joined * factor, firsts) for factor in _FACTORS], axis=1)
    values = (mix(minima) >> np.uint64(64 - VALUE_BITS)).astype(np.int64)[:, _ORDERS]
    shifts = VALUE_BITS * np.arange(DEPTH - 1, -1, -1)
    return (values << shifts).sum(2)


def sketch(docs: DataFrame, doc_id: str, text: str, size: int) -> DataFrame:
    """``(doc_id, n_bytes, n_shingles, same, keys)``: ``same`` is equal for equal shingle sets only."""
    def make(column: pa.Array) -> list[pa.Array]:
        counts, same, keys, n_bytes = [], [], [], []
        for _, offsets, data in text_runs(column):
            sets = distinct_shingles(data, offsets, size)
            filled = [s for s in sets if len(s)]
            own = iter(signatures(filled) if filled else ())
            for s in sets:
                counts.append(len(s))
                same.append(f"{s.sum():x}.{np.bitwise_xor.reduce(mix(s)):x}.{len(s)}" if len(s) else None)
                keys.append(next(own) if len(s) else np.empty(0, np.int64))
            n_bytes += np.diff(offsets).tolist()
        flat = np.concatenate(keys) if keys else np.empty(0, np.int64)
        return [pa.array(n_bytes, pa.int64()), pa.array(counts, pa.int64()), pa.array(same, pa.string()),
                list_column(flat, [len(k) for k in keys], pa.int64())]

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return add_columns(rows, "text", "n_bytes long, n_shingles long, same string, keys array<long>", make, keep_text=False)


def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tie rows sorted by ``(tree, key)`` to the first of their region.

    Gives ``(a, b, region)``. A region may go on in the next partition, so the
    first and last region of each partition also give a row that names it.
    """
    parts = [[batch.column(k).to_numpy() for k in range(3)] for batch in batches if len(batch)]
    if not parts:
        return
    tree, key, doc = (np.concatenate(x) for x in zip(*parts))
    begins = []
    for depth in (DEPTH - 1, DEPTH):
        prefix = key >> VALUE_BITS * (DEPTH - depth)
        begins.append(np.concatenate([[True], (prefix[1:] != prefix[:-1]) | (tree[1:] != tree[:-1])]))
    wide = np.cumsum(begins[0]) - 1
    crowded = np.bincount(wide)[wide] > SPARSE
    first = np.maximum.accumulate(np.where(np.where(crowded, begins[1], begins[0]), np.arange(len(key)), 0))
    tied = np.flatnonzero(first != np.arange(len(key)))
    ends = np.unique([first[0], first[-1]])
    named = [f"{tree[i]}:{key[i] >> VALUE_BITS * depth}:{depth}" for i in ends for depth in (0, 1)]
    yield pa.RecordBatch.from_arrays([
        pa.array(np.concatenate([doc[tied], doc[ends].repeat(2)])),
        pa.array(np.concatenate([doc[first[tied]], doc[ends].repeat(2)])),
        pa.array([None] * len(tied) + named, pa.string()),
    ], ["a", "b", "region"])


def link(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the number of the first set it is connected with.

    Two sets are linked if ``100 * common >= percent * all`` of their members.
    A set that has been reached is compared with those not yet reached only,
    which leaves out no connection.
    """
    sizes = np.array([len(s) for s in sets])
    reached, open_ = np.arange(len(sets)), np.ones(len(sets), bool)

    def index() -> tuple[np.ndarray, np.ndarray]:
        rest = np.flatnonzero(open_)
        members = np.concatenate([sets[i] for i in rest])
        order = np.argsort(members)
        return members[order], np.repeat(rest, sizes[rest])[order]

    members, owners = index()
    indexed = left = len(sets)
    for start in range(len(sets)):
        if not open_[start]:
            continue
        open_[start] = False
        left -= 1
        waiting = [start]
        while waiting and left:
            if left < indexed // 2:
                members, owners = index()
                indexed = left
            own = sets[waiting.pop()]
            low, high = np.searchsorted(members, own, "left"), np.searchsorted(members, own, "right")
            counts = high - low
            at = np.repeat(low - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
            common = np.bincount(owners[at], minlength=len(sets))
            found = np.flatnonzero(open_ & (common * (100 + percent) >= percent * (sizes + len(own))) & (common > 0))
            open_[found] = False
            left -= len(found)
            reached[found] = start
            waiting += found.tolist()
    return reached


def group_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 4, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every document.

    Documents are linked if at least ``percent`` of the distinct word shingles
    of both are common to both; ``component_id`` is the smallest id that links
    lead to, and ``kept`` marks the document that has it. Texts that are null
    or have no words are linked with nothing. Rows that repeat an id keep
    their own row, with the component of the id. A null id gets a null component.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "near-duplicates")
    sketch(docs, doc_id, text, size).write.parquet(folder)
    sketched = spark.read.parquet(folder)

    known = sketched.where("doc_id is not null and same is not null")
    first = known.groupBy("same").agg(F.min(F.struct("doc_id", "n_bytes", "keys")).alias("first")).select("same", "first.*")
    entries = first.select("doc_id", F.posexplode("keys").alias("tree", "key")).select("tree", "key", "doc_id")
    found = (
        entries.repartitionByRange("tree", "key", "doc_id").sortWithinPartitions("tree", "key")
        .mapInArrow(neighbours, "a long, b long, region string").checkpoint()
    )
    across = found.where("region is not null").select("region", "a")
    across = across.join(across.groupBy("region").agg(F.min("a").alias("b")), "region").select("a", "b")
    families = components(found.where("region is null").select("a", "b").union(across))

    sized = first.select("doc_id", "n_bytes").join(families, F.col("doc_id") == F.col("node"))
    blocks = sized.groupBy("component").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum("n_bytes") / BLOCK_BYTES)).cast("int").alias("blocks")
    )
    members = sized.join(blocks, "component").select("doc_id", "component", "blocks")
    block = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where(F.col(text).isNotNull())
    sent = (
        texts.join(members, "doc_id").withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "doc_id", "text")
    )

    def search(family: pa.Table) -> pa.Table:
        ids = family.column("doc_id").to_numpy()
        sets = [s for _, o, d in text_runs(family.column("text").combine_chunks()) for s in distinct_shingles(d, o, size)]
        return pa.table({"a": ids, "b": ids[link(sets, percent)]})

    links = sent.groupBy("component", "low", "high").applyInArrow(search, "a long, b long")
    copies = known.join(first.select("same", F.col("doc_id").alias("b")), "same").select(F.col("doc_id").alias("a"), "b")
    linked = components(links.union(copies))
    return (
        sketched.select("doc_id", "n_shingles").join(linked, F.col("doc_id") == F.col("node"), "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
