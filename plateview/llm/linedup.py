"""Find lines that are alike, exactly or nearly, and remove those that repeat an earlier one.

A line is the set of its five-word shingles. Two lines are alike if their
Jaccard similarity is at least ``percent`` / 100. With all sets sorted by
rarity, lines can only be alike if they share one of their first few shingles,
so the join runs on those; lengths and places in the sets rule out more pairs
before the full sets are compared. Tasks make the sets in numpy; joins and
minima are Spark's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateview.llm.arrow import list_column, slices, text_runs
from plateview.llm.shingles import mix, span_hashes, text_shingles, word_spans
from plateview.session import scratch_path

SIZE = 5
# Rarity is known by bucket of shingles: this many numbers, whatever the size of the corpus.
BUCKETS = 1 << 14
_HASH_BITS = 56
# Texts are handled in runs of about this many bytes.
RUN_BYTES = 1 << 18
_NEW_LINE = 10
# Wanted lines are marked in at most this many bits (32 MB), with at least this many for each row that names one.
MARK_BITS = 1 << 28
BITS_A_LINE = 32
_LINE_STEP = 0x9E3779B1
_SECOND = np.uint64(0x9E3779B97F4A7C15)


def line_shingles(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Shingles of all lines that have words: ``(hashes, number of the line of each, text of each line, its place there)``."""
    begin, end, text = word_spans(data, offsets)
    breaks = np.flatnonzero(data == _NEW_LINE)
    before = np.searchsorted(breaks, begin)
    # Grows from one line to the next, also where a text ends without a line break.
    _, first, number = np.unique(before + text, return_index=True, return_inverse=True)
    hashes, owner = text_shingles(span_hashes(data, begin, end), number, SIZE)
    return hashes, owner, text[first], before[first] - np.searchsorted(breaks, offsets[text[first]])


def rank_sets(hashes: np.ndarray, owner: np.ndarray, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each line, rarest first, as numbers in that order; and how many each line has."""
    ranks = levels[hashes % np.uint64(BUCKETS)] << np.uint64(_HASH_BITS) | hashes >> np.uint64(64 - _HASH_BITS)
    order = np.lexsort((ranks, owner))
    ranks, owner = ranks[order], owner[order]
    new = np.ones(len(ranks), bool)
    new[1:] = (ranks[1:] != ranks[:-1]) | (owner[1:] != owner[:-1])
    return ranks[new].astype(np.int64), np.bincount(owner[new])


def count_levels(texts: DataFrame) -> np.ndarray:
    """How common the shingles of each bucket are, on a logarithmic scale from 0 to 127."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, offsets, data in text_runs(batch.column("text"), RUN_BYTES):
                hashes = line_shingles(offsets, data)[0]
                counts += np.bincount((hashes % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts)], ["bucket", "lines"])

    levels = np.zeros(BUCKETS, np.uint64)
    for row in texts.select("text").mapInArrow(count, "bucket long, lines long").groupBy("bucket").agg(F.sum("lines").alias("lines")).collect():
        levels[row["bucket"]] = min(127, int(4 * np.log2(max(row["lines"], 1))))
    return levels


def line_heads(texts: DataFrame, levels: np.ndarray, percent: int) -> DataFrame:
    """``(doc_id, line, same, too, n, heads)`` for each line with words.

    ``same`` and ``too`` are both equal for equal sets only, ``n`` is their size and
    ``heads`` are the rarest shingles, of which any line that is alike has at
    least one among its own.
    """
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for row, offsets, data in text_runs(batch.column("text"), RUN_BYTES):
                hashes, owner, text, line = line_shingles(offsets, data)
                if not len(line):
                    continue
                ranks, n = rank_sets(hashes, owner, levels)
                first = np.cumsum(n) - n
                length = n - -(-n * percent // 100) + 1
                heads = ranks[np.arange(len(ranks)) - np.repeat(first, n) < np.repeat(length, n)]
                mixed = mix(ranks.view(np.uint64))
                same, too = (np.add.reduceat(m, first).view(np.int64) for m in (mixed, mix(mixed + _SECOND)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row + text)), pa.array(line.astype(np.int32)), pa.array(same), pa.array(too),
                     pa.array(n.astype(np.int32)), list_column(heads, length, pa.int64())],
                    ["doc_id", "line", "same", "too", "n", "heads"],
                )

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(make, f"doc_id {kind}, line int, same long, too long, n int, heads array<long>")


def mark_lines(at: DataFrame) -> np.ndarray:
    """Bits that are set for the lines in the column ``at``, and for few others.

    With more lines than the bits are meant for, more others are marked as well.
    """
    wanted = max(at.count(), 1) * BITS_A_LINE
    size = min(MARK_BITS, max(64, 1 << (wanted - 1).bit_length()))
    bit = F.xxhash64("at.doc_id").bitwiseXOR(F.col("at.line").cast("long") * F.lit(_LINE_STEP)).bitwiseAND(F.lit(size - 1))
    words = at.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit").bitwiseAND(F.lit(63)).cast("int"))).alias("bits")
    ).toArrow()
    marks = np.zeros(size >> 6, np.int64)
    marks[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return marks.view(np.uint64)


def is_marked(marks: np.ndarray, key: np.ndarray, line: np.ndarray) -> np.ndarray:
    """Whether lines are marked, given the hash of their document's id and their number."""
    bit = (key ^ line.astype(np.int64) * _LINE_STEP) & (len(marks) * 64 - 1)
    return (marks[bit >> 6] >> (bit & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


def line_sets(texts: DataFrame, levels: np.ndarray, marks: np.ndarray) -> DataFrame:
    """``(doc_id, line, set)`` for the lines that ``mark_lines`` has marked."""
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            key = batch.column("key").to_numpy()
            for row, offsets, data in text_runs(batch.column("text"), RUN_BYTES):
                hashes, owner, text, line = line_shingles(offsets, data)
                if not len(line):
                    continue
                asked = is_marked(marks, key[row + text], line)
                chosen = asked[owner]
                ranks, n = rank_sets(hashes[chosen], (np.cumsum(asked) - 1)[owner[chosen]], levels)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row + text[asked])), pa.array(line[asked].astype(np.int32)),
                     list_column(ranks, n, pa.int64())],
                    ["doc_id", "line", "set"],
                )

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.withColumn("key", F.xxhash64("doc_id")).mapInArrow(make, f"doc_id {kind}, line int, set array<long>")


def drop_unique(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop rows whose shingle no neighbour has, from rows sorted by shingle.

    The first and last row of a partition stay, since their shingle may go on in the next.
    """
    held, shared = None, True
    for batch in batches:
        if not len(batch):
            continue
        rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks().to_batches()[0]
        shingle = rows.column("shingle").to_numpy()
        equal = shingle[1:] == shingle[:-1]
        keep = np.concatenate([[shared], equal])
        keep[:-1] |= equal
        yield rows.slice(0, len(rows) - 1).filter(pa.array(keep[:-1]))
        held, shared = rows.slice(len(rows) - 1), keep[-1]
    if held is not None:
        yield held


def _least_common(n: str, other: str, percent: int) -> Column:
    """How many shingles two sets of these sizes must share to be alike."""
    return F.ceil(F.lit(percent) * (F.col(n) + F.col(other)) / F.lit(100 + percent))


def _has_room(percent: int) -> Column:
    """Whether two sets can still be alike if the shingle at these places is the rarest that they share."""
    room = F.least(F.col("n") - F.col("place"), F.col("other_n") - F.col("other_place"))
    return room >= _least_common("n", "other_n", percent)


def _alike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare the full sets of ``(at, other_at)``; keep the pairs that are alike."""
    own = sets.select(F.struct("doc_id", "line").alias("at"), "set")
    other = sets.select(F.struct("doc_id", "line").alias("other_at"), F.col("set").alias("other_set"))
    common = F.size(F.array_intersect("set", "other_set"))
    return (
        pairs.join(own, "at").join(other, "other_at")
        .where(common * (100 + percent) >= percent * (F.size("set") + F.size("other_set"))).select("at", "other_at")
    )


def _candidates(lines: DataFrame, shared: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(at, other_at)`` of one of ``lines`` and an earlier line that may be alike by their heads.

    The rarest shingle that two lines share has all the others after it in both
    sets. So lines that are alike share one with enough room behind it, and the
    join gives no rows for shingles without.
    """
    others = shared.select("shingle", F.col("at").alias("other_at"), F.col("n").alias("other_n"), F.col("place").alias("other_place"))
    return (
        lines.join(others, "shingle")
        .where((F.col("other_at") < F.col("at")) & _has_room(percent))
        .select("at", "other_at").distinct()
    )


def _compared(texts: DataFrame, levels: np.ndarray, percent: int, folder: str) -> tuple[DataFrame, DataFrame]:
    """What the search for lines that are alike starts from, stored in ``folder``.

    ``(at, first)`` ties each line to the earliest with an equal set. Only those
    earliest lines are compared with others: ``(shingle, at, n, place)`` has the
    heads that they share.
    """
    lines = _stored(line_heads(texts, levels, percent), f"{folder}/lines")
    where, equal = F.struct("doc_id", "line"), ["same", "too"]
    firsts = lines.groupBy(*equal).agg(F.min(where).alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    copies = lines.select(*equal, where.alias("at")).join(firsts, equal).where("at != first").select("at", "first")
    unlike = lines.groupBy(*equal).agg(F.min(where).alias("at"), F.first("n").alias("n"), F.first("heads").alias("heads"))
    heads = unlike.select("at.doc_id", "at.line", "n", F.posexplode("heads").alias("place", "shingle"))
    ordered = heads.repartitionByRange("shingle", "doc_id", "line").sortWithinPartitions("shingle")
    shared = _stored(ordered.mapInArrow(drop_unique, heads.schema), f"{folder}/shared").select("shingle", where.alias("at"), "n", "place")
    return copies, shared


def _sets_of(texts: DataFrame, at: DataFrame, levels: np.ndarray, path: str) -> DataFrame:
    """``(doc_id, line, set)`` for the lines that ``at`` names and a few others, stored in ``path``.

    The texts are read where they are: sent to other tasks they would take as much disk as the input.
    """
    # Rows that are delivered again must not multiply the pairs.
    return _stored(line_sets(texts, levels, mark_lines(at)).distinct(), path)


def _compare(texts: DataFrame, pairs: DataFrame, levels: np.ndarray, percent: int, path: str) -> DataFrame:
    """The pairs that are alike by their full sets, which are stored in ``path``."""
    sets = _sets_of(texts, pairs.select("at").union(pairs.select("other_at")), levels, path)
    return _alike(pairs, sets, percent)


def _texts(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null and text is not null")


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def find_links(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """``(doc_id, line, first_doc, first_line, equal)``: all links between lines that are alike.

    A line whose set equals that of an earlier line has one row, which names the
    earliest such line and has ``equal`` true. The earliest line of each set has
    a row for every other set that is like its own and begins earlier, naming
    the earliest line of that set. So two lines are alike exactly if the
    earliest lines of their sets are the same or linked. The number of links
    grows with the square of the different sets that are alike.

    Lines are numbered and left alone as in ``find_repeats``.
    """
    texts, folder = _texts(docs, doc_id, text), scratch_path(docs.sparkSession, "line-links")
    levels = count_levels(texts)
    copies, shared = _compared(texts, levels, percent, folder)
    pairs = _stored(_candidates(shared, shared, percent), f"{folder}/pairs")
    near = _compare(texts, pairs, levels, percent, f"{folder}/sets").distinct()
    links = copies.distinct().withColumn("equal", F.lit(True)).union(near.select("at", "other_at", F.lit(False)))
    return links.select("at.doc_id", "at.line", F.col("first.doc_id").alias("first_doc"), F.col("first.line").alias("first_line"), "equal")


def find_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """``(doc_id, line, first_doc, first_line)`` for each line that is like an earlier one.

    Lines are numbered from 0 and ordered by document id, then number;
    ``first_*`` names one earlier line that it is like, which need not be the
    earliest: that is enough to remove repeats, and ``find_links`` gives all.
    Lines without words, null texts and rows with a null id are left alone. If
    an id occurs more than once, equal lines at the same place count as one.
    A-Z count as a-z.
    """
    texts, folder = _texts(docs, doc_id, text), scratch_path(docs.sparkSession, "line-sets")
    levels = count_levels(texts)
    copies, shared = _compared(texts, levels, percent, folder)
    earliest = shared.groupBy("shingle").agg(F.min(F.struct("at", "n", "place")).alias("e"), F.count("*").alias("lines")).where("lines > 1").select(
        "shingle", "lines", F.col("e.at").alias("other_at"), F.col("e.n").alias("other_n"), F.col("e.place").alias("other_place")
    )
    later = shared.join(earliest, "shingle").where("at != other_at")
    pairs = _stored(later.where(_has_room(percent)).select("at", "other_at").distinct(), f"{folder}/first-pairs")
    near_first = _stored(_compare(texts, pairs, levels, percent, f"{folder}/first-sets"), f"{folder}/near-first")
    # Lines unlike the earliest that shares a shingle may still be like a later one that comes before them.
    rest = later.where("lines > 2").select("shingle", "at", "n", "place").join(near_first.select("at"), "at", "left_anti")
    pairs = _stored(_candidates(rest, shared, percent).join(pairs, ["at", "other_at"], "left_anti"), f"{folder}/other-pairs")
    near = near_first.union(_compare(texts, pairs, levels, percent, f"{folder}/other-sets")).select("at", F.col("other_at").alias("first"))
    return copies.union(near).groupBy("at").agg(F.min("first").alias("first")).select(
        "at.doc_id", "at.line", F.col("first.doc_id").alias("first_doc"), F.col("first.line").alias("first_line")
    )


def remove_repeats(docs: DataFrame, repeats: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut the lines that ``find_repeats`` lists out of the texts; all rows and columns stay."""
    cut = repeats.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("line").alias("_cut"))
    parts = F.split(F.col(text), "\n")
    kept = F.filter(parts, lambda part, i: ~F.array_contains("_cut", i))
    joined = docs.join(cut, F.col(doc_id) == F.col("_doc"), "left")
    return joined.withColumn(text, F.when(F.col("_cut").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))).drop("_doc", "_cut")
