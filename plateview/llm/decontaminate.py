"""Find passages of a benchmark inside documents.

Items and document windows of their size get SimHash fingerprints, in which
every five-word shingle votes as often as it occurs. A fingerprint is cut into
four blocks: two that differ in at most RADIUS bits differ in a quarter of them
in some block, so looking up each block with that many bits changed finds all
of them. Each window found is then compared with the whole item by its actual
shingles.
"""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateview.llm.arrow import add_columns, text_runs
from plateview.llm.shingles import lower_accents, span_hashes, text_shingles, word_spans

SIZE = 5
RADIUS = 15
BLOCKS = 4
BLOCK_BITS = 16
# Window sizes grow by this factor; each item is looked for by the largest windows that fit into it.
GROWTH = 1.3
LARGEST_WINDOW = 120
# Items searched for in one pass over the documents.
ITEMS_AT_ONCE = 5000
LEAKS = "leaks array<struct<item_id: long, similarity: double, first_word: long, n_words: long>>"

_LANES = np.uint64(0x0101010101010101)
_TOP = np.uint64(0x8080808080808080)
_SEPARATOR = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def window_size(n_shingles: int) -> int:
    """The largest size of the series 1, 2, 3, 4, 6, ... that isn't above ``n_shingles``."""
    size = 1
    while (larger := max(size + 1, int(size * GROWTH))) <= min(n_shingles, LARGEST_WINDOW):
        size = larger
    return size


def running_votes(shingles: np.ndarray) -> np.ndarray:
    """Running counts of every hash bit, eight to a number; a window's counts are the difference of two columns."""
    sums = np.zeros((8, len(shingles) + 1), np.uint64)
    for bit in range(8):
        np.cumsum(shingles >> np.uint64(bit) & _LANES, out=sums[bit, 1:])
    return sums


def fingerprints(votes: np.ndarray, size: int) -> np.ndarray:
    """The SimHash of each window of ``size`` shingles: the bits that more than half of them have."""
    found = np.zeros(max(votes.shape[1] - size, 0), np.uint64)
    more_than_half = _LANES * np.uint64(127 - size // 2)
    for bit in range(8):
        found |= (votes[bit, size:] - votes[bit, : len(found)] + more_than_half & _TOP) >> np.uint64(7 - bit)
    return found


class Items:
    """Benchmark items with an index of their fingerprints by window size and block."""

    def __init__(self, rows: list[tuple[int, str]]):
        self.ids, self.shingles, prints = [], [], {}
        for item_id, text in rows:
            shingles = _shingles(np.frombuffer(text.encode(), np.uint8))
            if not len(shingles):
                continue
            size = window_size(len(shingles))
            own = fingerprints(running_votes(shingles), size)
            for at in {*range(0, len(own), max(1, size // 2)), len(own) - 1}:
                prints.setdefault(size, []).append((own[at], len(self.ids), at))
            self.ids.append(item_id)
            self.shingles.append(shingles)
        self.index = {size: self._index(found) for size, found in prints.items()}

    @staticmethod
    def _index(found: list[tuple[np.uint64, int, int]]) -> tuple:
        changes = np.array([sum(1 << b for b in bits) for n in range(RADIUS // BLOCKS + 1) for bits in combinations(range(BLOCK_BITS), n)])
        prints = np.array([f[0] for f in found], np.uint64)
        blocks = []
        for block in range(BLOCKS):
            values = (prints >> np.uint64(BLOCK_BITS * block)).astype(np.int64) & (1 << BLOCK_BITS) - 1
            keys = (values[:, None] ^ changes).ravel()
            order = np.argsort(keys, kind="stable")
            starts = np.searchsorted(keys[order], np.arange((1 << BLOCK_BITS) + 1))
            blocks.append((starts, (order // len(changes)).astype(np.int32)))
        return prints, np.array([f[1] for f in found]), np.array([f[2] for f in found]), blocks

    def candidates(self, votes: np.ndarray) -> set[tuple[int, int]]:
        """``(item, place where it would begin)`` for each window within RADIUS bits of a part of an item."""
        found = set()
        for size, (prints, items, offsets, blocks) in self.index.items():
            windows = fingerprints(votes, size)
            for block, (starts, entries) in enumerate(blocks):
                value = (windows >> np.uint64(BLOCK_BITS * block)).astype(np.int64) & (1 << BLOCK_BITS) - 1
                low = starts[value]
                count = starts[value + 1] - low
                window = np.repeat(np.arange(len(windows)), count)
                entry = entries[np.arange(len(window)) + np.repeat(low - (np.cumsum(count) - count), count)]
                near = np.bitwise_count(windows[window] ^ prints[entry]) <= RADIUS
                found.update(zip(items[entry[near]].tolist(), (window[near] - offsets[entry[near]]).tolist()))
        return found


def _shingles(data: np.ndarray) -> np.ndarray:
    data = lower_accents(data)
    begin, end, owner = word_spans(data, np.array([0, len(data)]), _SEPARATOR)
    return text_shingles(span_hashes(data, begin, end), owner, SIZE)[0] if len(begin) >= SIZE else np.empty(0, np.uint64)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity: shingles weigh as often as they occur."""
    a, b = Counter(a.tolist()), Counter(b.tolist())
    return (a & b).total() / (a | b).total()


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
               item_text: str = "text", least: float = 0.8, keep_text: bool = True) -> DataFrame:
    """Add ``leaks``: the benchmark items each document contains, with similarity and place in words.

    Words are runs of letters and digits without regard to the case of Latin letters. An item is
    reported once for a document, at its most similar place (ties: the first),
    if that is at least ``least``. Items under five words, and null items or
    texts, match nothing. Large benchmarks take several passes, each with a
    bounded part of the items.
    """
    items = benchmark.select(F.col(item_id).cast("long"), F.col(item_text)).dropna().distinct()
    passes = max(1, -(-items.count() // ITEMS_AT_ONCE))
    for part in range(passes):
        own = items.where(F.pmod(F.xxhash64(item_id), F.lit(passes)) == part).collect()
        found = _search(docs, Items([tuple(r) for r in own]), text, least, keep_text or part < passes - 1)
        docs = found if not part else found.withColumn("leaks", F.concat("_earlier", "leaks")).drop("_earlier")
        if part < passes - 1:
            docs = docs.withColumnRenamed("leaks", "_earlier")
    return docs


def _search(docs: DataFrame, items: Items, text: str, least: float, keep_text: bool) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def make(column: pa.Array) -> list[pa.Array]:
        items, leaks = shared.value, [[] for _ in range(len(column))]
        for first, offsets, data in text_runs(column, 1 << 18):
            data = lower_accents(data)
            begin, end, owner = word_spans(data, offsets, _SEPARATOR)
            shingles, owners = text_shingles(span_hashes(data, begin, end), owner, SIZE)
            bounds = np.searchsorted(owners, np.arange(len(offsets)))
            best: dict[tuple[int, int], tuple[float, int]] = {}
            for item, at in sorted(items.candidates(running_votes(shingles))):
                wanted = items.shingles[item]
                middle = min(max(at + len(wanted) // 2, 0), len(shingles) - 1)
                doc = owners[middle]
                low, high = max(at, bounds[doc]), min(at + len(wanted), bounds[doc + 1])
                alike = similarity(wanted, shingles[low:high])
                if alike >= least and alike > best.get((doc, item), (0, 0))[0]:
                    best[doc, item] = alike, int(low - bounds[doc])
            for (doc, item), (alike, place) in best.items():
                leaks[first + doc].append({"item_id": items.ids[item], "similarity": alike, "first_word": place,
                                           "n_words": len(items.shingles[item]) + SIZE - 1})
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int64()), ("n_words", pa.int64())]))
        return [pa.array(leaks, kind)]

    return add_columns(docs, text, LEAKS, make, keep_text)
