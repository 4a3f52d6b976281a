"""Document quality from a conditional random field that labels every line good or bad.

Lines are described by their make-up (length, capitals, symbols, bars, ...)
and by that of the lines next to them. Labels are known for documents only, so
training gives each line the label of its document; the chain then learns how
labels carry over from line to line. A document's score is the mean of its
lines' probabilities to be good, weighted by their length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateview.llm.arrow import add_columns, list_column, text_runs
from plateview.llm.shingles import span_hashes, word_spans

# Labelled documents used to fit the model, taken by a hash of their id.
TRAINING_DOCS = 6000
ROUNDS = 150
BINS = 16
_SHARES = np.array([0.002, 0.01, 0.02, 0.04, 0.07, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.65, 0.8, 0.95])


def _table(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


_CAPITAL = _table(bytes(range(65, 91)))
_LETTER = _table(bytes([*range(65, 91), *range(97, 123), *range(0xC2, 0x100)]))
_DIGIT = _table(b"0123456789")
_SPACE = _table(b" \t\r\v\f")
_STOP = _table(b".,;:'")
_EXCLAIM = _table(b"!?")
_BAR = _table(b"|\\/<>{}[]")
_SYMBOL = _table(bytes(c for c in range(33, 127) if not (_LETTER | _DIGIT | _STOP | _EXCLAIM | _BAR)[c]))
FEATURES = 11


@dataclass(frozen=True)
class QualityModel:
    """Log-odds of a good line by feature of the line, the one before and the one after; moves between labels."""

    weights: np.ndarray
    moves: np.ndarray


def lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and lengths of all lines, and how many lines each text has: at least one, if only an empty one."""
    breaks = np.flatnonzero(data == 10)
    counts = np.bincount(np.searchsorted(offsets, breaks, "right") - 1, minlength=len(offsets) - 1) + 1
    begin = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    end = np.append(begin[1:] - 1, 0)
    end[np.cumsum(counts) - 1] = offsets[1:]
    length = end - begin

    def count(table: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(table[data], dtype=np.int64)])
        return sums[end] - sums[begin]

    letters, spaces = count(_LETTER), count(_SPACE)
    capitals = count(_CAPITAL)
    words, size = spaces + 1, np.maximum(length, 1)
    full = np.flatnonzero(length)
    repeated = np.zeros(len(begin), np.int64)
    if len(full):
        owner = np.repeat(np.arange(len(counts)), counts)[full].astype(np.uint64)
        _, group, times = np.unique(span_hashes(data, begin[full], end[full]) ^ owner << np.uint64(40), return_inverse=True, return_counts=True)
        repeated[full] = np.minimum(times[group] - 1, 3)
    first, last, _ = word_spans(data, offsets)
    word, line = span_hashes(data, first, last), np.searchsorted(begin, first, "right") - 1
    again = np.bincount(line[1:][(word[1:] == word[:-1]) & (line[1:] == line[:-1])], minlength=len(begin))
    share = lambda part, whole: np.searchsorted(_SHARES, part / whole, "right")
    columns = [
        np.minimum(np.log2(length + 1), BINS - 1).astype(np.int64),
        share(capitals, np.maximum(letters, 1)),
        share(count(_SYMBOL), size),
        share(count(_DIGIT), size),
        share(count(_BAR), words),
        share(count(_EXCLAIM), words),
        share(count(_STOP), words),
        np.minimum(size // words, BINS - 1),
        repeated,
        share(again, words),
        np.minimum(words, BINS - 1),
    ]
    return np.stack(columns, 1).astype(np.uint8), length, counts


def places(features: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Where the weights of each line lie: its own, then those of its neighbours (the last place if it has none)."""
    own = features + np.arange(FEATURES) * BINS
    none, width = 3 * FEATURES * BINS, FEATURES * BINS
    before = np.vstack([np.zeros((1, FEATURES), np.int64), own[:-1]]) + width
    after = np.vstack([own[1:], np.zeros((1, FEATURES), np.int64)]) + 2 * width
    ends = np.cumsum(counts)
    before[ends - counts], after[ends - 1] = none, none
    return np.hstack([own, before, after])


def marginals(odds: np.ndarray, moves: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability to be good, and the expected number of moves between labels.

    Forward-backward over all documents at once: step ``t`` handles line ``t``
    of every document that has one.
    """
    order = np.argsort(-counts, kind="stable")
    first, left = (np.cumsum(counts) - counts)[order], counts[order]
    alive = np.searchsorted(-left, -np.arange(left[0] + 1), "left")
    good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    seen = np.stack([1 - good, good], 1)
    step = np.exp(moves)
    ahead = np.empty_like(seen)
    now = ahead[first] = seen[first]
    for t in range(1, left[0]):
        at = first[: alive[t]] + t
        now = (now[: alive[t]] @ step) * seen[at]
        now /= now.sum(1, keepdims=True)
        ahead[at] = now
    back, expected, out = np.ones((len(counts), 2)), np.zeros((2, 2)), np.empty(len(odds))
    for t in range(left[0] - 1, -1, -1):
        at = first[: alive[t]] + t
        if n := alive[t + 1]:
            later = seen[at[:n] + 1] * back[:n]
            pair = ahead[at[:n], :, None] * step * later[:, None, :]
            expected += (pair / pair.sum((1, 2), keepdims=True)).sum(0)
            back[:n] = later @ step.T
            back[:n] /= back[:n].sum(1, keepdims=True)
        both = ahead[at] * back[: alive[t]]
        out[at] = both[:, 1] / both.sum(1)
    return out, expected


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "quality", doc_id: str = "doc_id",
        training_docs: int = TRAINING_DOCS) -> QualityModel:
    """Fit the field on the documents of at most ``training_docs`` labels (1 for good, 0 for bad).

    The sample is the rows whose ids have the smallest hashes, so it is the same
    in every run. Only features of its lines reach the driver. Without any
    labelled row the model knows nothing and every score is one half.
    """
    def make(column: pa.Array) -> list[pa.Array]:
        flat, sizes = [np.empty(0, np.uint8)], []
        for _, offsets, data in text_runs(column):
            features, _, counts = lines(data, offsets)
            flat.append(features.ravel())
            sizes += (counts * FEATURES).tolist()
        return [list_column(np.concatenate(flat).astype(np.int16), sizes, pa.int16())]

    known = labels.where(F.col(label).isNotNull()).select(F.col(doc_id).alias("labelled"), F.col(label).alias("label"))
    chosen = known.orderBy(F.xxhash64("labelled"), "labelled", "label").limit(training_docs)
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), F.col("id") == F.col("labelled"))
    rows = add_columns(texts.select("label", "text"), "text",
                       "lines array<smallint>", make, keep_text=False).toPandas()
    weights, moves = np.zeros(3 * FEATURES * BINS + 1), np.zeros((2, 2))
    if not len(rows):
        return QualityModel(weights, moves)
    counts = np.array([len(x) // FEATURES for x in rows["lines"]])
    at = places(np.concatenate(rows["lines"].to_list()).reshape(-1, FEATURES).astype(np.int64), counts)
    truth = np.repeat(rows["label"].to_numpy(float), counts)
    inner = counts[rows["label"] == 1].sum() - (rows["label"] == 1).sum()
    observed = np.array([[len(truth) - len(counts) - inner, 0], [0, inner]], float)
    mean, spread = np.zeros(len(weights) + 4), np.zeros(len(weights) + 4)
    for k in range(1, ROUNDS + 1):
        odds = weights[at].sum(1)
        good, expected = marginals(odds, moves, counts)
        slope = np.bincount(at.ravel(), np.repeat(truth - good, at.shape[1]), len(weights)) - 0.5 * weights
        slope[-1] = 0
        slope = np.concatenate([slope, (observed - expected - 0.5 * moves).ravel()]) / len(truth)
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        change = 0.05 * (mean / (1 - 0.9**k)) / (np.sqrt(spread / (1 - 0.99**k)) + 1e-8)
        weights, moves = weights + change[:-4], moves + change[-4:].reshape(2, 2)
    return QualityModel(weights, moves)


def score(docs: DataFrame, model: QualityModel, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``score`` (0 to 1, higher for better text) and ``bad_lines``, the numbers of lines more likely bad than good.

    Lines count from 0. A null text is scored like an empty one, as one empty line.
    """
    def make(column: pa.Array) -> list[pa.Array]:
        scores, bad, sizes = [], [np.empty(0, np.int64)], []
        for _, offsets, data in text_runs(column):
            features, length, counts = lines(data, offsets)
            good, _ = marginals(model.weights[places(features.astype(np.int64), counts)].sum(1), model.moves, counts)
            first = np.cumsum(counts) - counts
            scores.append(np.add.reduceat(good * (length + 1), first) / np.add.reduceat(length + 1, first))
            number = np.arange(len(good)) - np.repeat(first, counts)
            bad.append(number[good < 0.5])
            sizes.append(np.add.reduceat((good < 0.5).astype(np.int64), first))
        flat = np.concatenate(scores) if scores else np.empty(0)
        return [pa.array(np.clip(flat, 0, 1)), list_column(np.concatenate(bad), np.concatenate(sizes) if sizes else [], pa.int64())]

    return add_columns(docs, text, "score double, bad_lines array<long>", make, keep_text)
