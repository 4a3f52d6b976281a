"""Remove passages that occur more than once in a corpus, by suffix arrays.

A passage is a string of ``LENGTH`` bytes. Every passage has a mark: the
smallest hash of the ``GRAM``-byte strings in it. Equal passages have equal
marks, so the neighbouring passages of a text that share a mark travel together
as one stretch, and only stretches whose mark occurs again are looked at. They
are dealt to shards by mark. Each shard sorts the suffixes of its stretches and
takes the common prefixes of neighbours, which gives all equal passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plateview.llm.arrow import slices, text_runs
from plateview.session import scratch_path

LENGTH = 200
GRAM = 64
# Long texts are marked in pieces of this many passages.
PIECE = 1 << 19
SHARD_BYTES = 2 << 20
# Most positions that one lane of the common-prefix pass walks through.
LANE = 512

_rng = np.random.default_rng(11)
_BYTE_HASHES = _rng.integers(0, 1 << 63, 256, dtype=np.uint64)
_FACTORS = _rng.integers(0, 1 << 62, 6, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def gram_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from each position on, built from hashes of half the length."""
    hashes, width = _BYTE_HASHES[text], 1
    for factor in _FACTORS:
        hashes = hashes[:-width] * factor + hashes[width:]
        hashes ^= hashes >> np.uint64(29)
        width *= 2
    return hashes


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def stretches(text: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """``(start, passages, mark, digest, times)`` of the stretches of a text, as arrays.

    ``digest`` is a hash of all bytes of a stretch; ``times`` tells how often
    the marked string occurs in the piece of text around it.
    """
    for first in range(0, len(text) - LENGTH + 1, PIECE):
        piece = text[first : first + PIECE + LENGTH - 1]
        grams = gram_hashes(piece)
        marks = sliding_minimum(grams, LENGTH - GRAM + 1)
        start = np.flatnonzero(np.concatenate(([True], marks[1:] != marks[:-1])))
        passages = np.diff(start, append=len(marks))
        mark, data = marks[start], piece.tobytes()
        digest = [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(start.tolist(), (start + passages + LENGTH - 1).tolist())]
        grams.sort()
        times = np.searchsorted(grams, mark, "right") - np.searchsorted(grams, mark)
        yield start + first, passages, mark.view(np.int64), np.array(digest, np.uint64).view(np.int64), times


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Positions of a text ordered by the suffix that starts there.

    Suffixes are sorted by their first seven bytes; then groups that are still
    equal are sorted by the rank of what follows, which doubles the sorted
    length each time.
    """
    n, depth = len(text), 7
    codes = np.zeros(n + depth, np.int64)
    codes[:n] = text.astype(np.int64) + 1
    head = np.zeros(n, np.int64)
    for i in range(depth):
        head = (head << 9) | codes[i : i + n]
    order = np.argsort(head)
    head = head[order]
    slots, rank = np.arange(n), np.zeros(n, np.int64)
    while True:
        opens = np.concatenate(([True], head[1:] != head[:-1]))
        members = order[slots]
        rank[members] = slots[np.maximum.accumulate(np.where(opens, np.arange(len(slots)), 0))]
        tied = ~(opens & np.concatenate((opens[1:], [True])))
        slots, members = slots[tied], members[tied]
        if not len(slots):
            return order
        after = members + depth
        follows = np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        head = rank[members] * (n + 1) + follows
        by_head = np.argsort(head)
        head, order[slots] = head[by_head], members[by_head]
        depth *= 2


def common_prefixes(text: np.ndarray, order: np.ndarray, limit: int = LENGTH) -> np.ndarray:
    """For each position, how many bytes its suffix shares with the one sorted before it, up to ``limit``.

    From one position to the next the shared length falls by one at most, so
    each lane of positions goes on from the length it had. All lanes advance
    together.
    """
    n = len(text)
    codes = np.zeros(n + limit + 1, np.int16)
    codes[:n] = text.astype(np.int16) + 1
    before = np.full(n, n)
    before[order[1:]] = order[:-1]
    shared = np.zeros(n, np.int16)
    at = np.arange(0, n, LANE)
    end, length = np.minimum(at + LANE, n), np.zeros(len(at), np.int64)
    while len(at):
        same = (length < limit) & (codes[at + length] == codes[before[at] + length])
        stop = ~same
        shared[at[stop]] = length[stop]
        length = np.where(same, length + 1, np.maximum(length - 1, 0))
        at = at + stop
        going = at < end
        if not going.all():
            at, end, length = at[going], end[going], length[going]
    return shared


def repeated_starts(parts: list[bytes], copies: np.ndarray) -> list[np.ndarray]:
    """For each stretch, which of its passages occur again in these stretches, as runs ``(first, last)``.

    ``copies`` tells how many times each stretch occurs in the corpus.
    """
    text = np.frombuffer(b"".join(parts), np.uint8)
    sizes = np.array([len(p) for p in parts])
    inside = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    counted = np.where(inside <= np.repeat(sizes, sizes) - LENGTH, np.repeat(copies, sizes), 0)
    order = suffix_array(text)
    group = np.cumsum(common_prefixes(text, order)[order] < LENGTH) - 1
    often = np.bincount(group, counted[order])[group] > 1
    repeated = np.zeros(len(text), bool)
    repeated[order] = often
    repeated &= counted > 0
    return [runs(r) for r in np.split(repeated, np.cumsum(sizes)[:-1])]


def runs(flags: np.ndarray) -> np.ndarray:
    """``(first, last)`` of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.view(np.int8), [0]))))
    return np.stack((edges[::2], edges[1::2] - 1), 1)


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From ``(row, text)`` to one row for each stretch."""
    names = ("row", "start", "passages", "mark", "digest", "times")
    for batch in slices(batches):
        rows, found = batch.column("row"), []
        for first, offsets, data in text_runs(batch.column("text")):
            for i, (a, b) in enumerate(zip(offsets, offsets[1:])):
                found += [(np.full(len(s[0]), first + i), *s) for s in stretches(data[a:b])]
        if found:
            kinds = (np.int64, np.int32, np.int32, np.int64, np.int64, np.int32)
            own, *columns = (pa.array(np.concatenate(c).astype(k)) for c, k in zip(zip(*found), kinds))
            yield pa.RecordBatch.from_arrays([rows.take(own), *columns], names)


def _search(shard: pa.Table) -> pa.Table:
    """The repeated passages of a shard's stretches."""
    found = repeated_starts(shard.column("bytes").to_pylist(), shard.column("copies").to_numpy())
    at = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
    first, last = np.concatenate(found).astype(np.int32).T
    return shard.select(["mark", "digest"]).take(at).append_column("first", pa.array(first)).append_column("last", pa.array(last))


def find_passages(docs: DataFrame) -> DataFrame:
    """``(row, spans)`` for the texts of ``(row, text)`` that hold repeated passages; spans are runs of their starts."""
    spark, folder = docs.sparkSession, scratch_path(docs.sparkSession, "passages")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    marks = stored(docs.mapInArrow(_mark, "row binary, start int, passages int, mark long, digest long, times int"), "marks")
    again = marks.groupBy("mark").agg(F.sum("times").alias("n")).where("n > 1").select("mark")
    shared = stored(marks.drop("times").join(again, "mark", "left_semi"), "shared")
    distinct = stored(shared.groupBy("mark", "digest", "passages").agg(F.min(F.struct("row", "start")).alias("at"), F.count("*").alias("copies")), "distinct")
    size = F.col("passages") + LENGTH - 1
    by_mark = distinct.groupBy("mark").agg(F.count("*").alias("variants"), F.sum(size).alias("mark_bytes"))
    sized = distinct.join(by_mark, "mark")
    # All that shares the mark is one stretch and its copies: each of its passages is repeated.
    copied = (F.col("variants") == 1) & (F.col("copies") > 1)
    whole = sized.where(copied).select("mark", "digest", F.lit(0).alias("first"), (F.col("passages") - 1).alias("last"))

    wanted = sized.where(~copied).groupBy("at.row").agg(
        F.collect_list(F.struct("mark", "digest", "copies", "mark_bytes", "passages", "at.start")).alias("parts")
    )
    parts = stored(
        docs.join(wanted, "row").select(F.encode("text", "UTF-8").alias("text"), F.explode("parts").alias("part"))
        .select("part.*", F.substring("text", F.col("part.start") + 1, F.col("part.passages") + LENGTH - 1).alias("bytes")),
        "parts",
    )
    total = parts.agg(F.sum(F.length("bytes"))).first()[0] or 0
    heavy = F.col("mark_bytes") > SHARD_BYTES
    shard = F.pmod(F.xxhash64("mark"), F.lit(total // SHARD_BYTES + 1)).alias("shard")
    near = parts.where(~heavy).select("mark", "digest", "copies", "bytes", shard).groupBy("shard").applyInArrow(
        _search, "mark long, digest long, first int, last int"
    )
    # A mark with more text than a shard takes: its passages are dealt out one by one and counted.
    single = parts.where(heavy).select("*", F.explode(F.sequence(F.lit(0), F.col("passages") - 1)).alias("first"))
    single = single.select("mark", "digest", "copies", "first", F.xxhash64(F.substring("bytes", F.col("first") + 1, F.lit(LENGTH))).alias("passage"))
    often = single.groupBy("mark", "passage").agg(F.sum("copies").alias("n")).where("n > 1")
    far = single.join(often, ["mark", "passage"], "left_semi").select("mark", "digest", "first", F.col("first").alias("last"))

    found = shared.join(whole.union(near).union(far), ["mark", "digest"])
    span = F.struct((F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last"))
    return found.groupBy("row").agg(F.collect_list(span).alias("spans"))


def _cut(text: bytes, spans: pa.StructArray) -> tuple[bytes, np.ndarray]:
    """What is left of a text, and the ``(first, last)`` bytes of each piece cut out."""
    edges = np.bincount(spans.field("first"), minlength=len(text) + 1).astype(np.int64)
    edges -= np.bincount(spans.field("last").to_numpy() + LENGTH, minlength=len(text) + 1)
    gone = np.cumsum(edges[:-1]) > 0
    return np.frombuffer(text, np.uint8)[~gone].tobytes(), runs(gone)


def remove_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every byte that lies in a repeated passage, wherever else in the corpus the passage starts.

    The text column gives way to ``n_bytes``, ``removed`` (start and end of
    each piece cut out, in bytes of UTF-8) and ``kept`` (the bytes left, as
    binary, since a cut may split a character). Other columns stay, except those
    with these names. All occurrences go, the first one too, so of a text that
    occurs twice nothing is left; a repeated row counts as another text. A null
    text is empty, and texts under LENGTH bytes stay whole.
    """
    row = F.unhex(F.md5(F.concat_ws(":", F.col(doc_id), F.col(text))))
    spans = find_passages(docs.select(row.alias("row"), F.col(text).alias("text")))
    others = [c for c in docs.columns if c not in (text, "n_bytes", "removed", "kept")]
    joined = docs.select(*others, F.col(text).alias("_text"), row.alias("_row")).join(spans.select(F.col("row").alias("_row"), F.col("spans").alias("_spans")), "_row", "left")
    added = StructType.fromDDL("n_bytes long, removed array<struct<start: int, end: int>>, kept binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, removed, kept = [], [], []
            for own, found in zip(batch.column("_text"), batch.column("_spans")):
                own = (own.as_py() or "").encode()
                left, cut = _cut(own, found.values) if found.is_valid else (own, ())
                sizes.append(len(own))
                removed.append([{"start": a, "end": b + 1} for a, b in cut])
                kept.append(left)
            columns = [pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays([*map(batch.column, others), *columns], [*others, *added.names])

    return joined.mapInArrow(run, StructType([*docs.select(others).schema.fields, *added.fields]))
