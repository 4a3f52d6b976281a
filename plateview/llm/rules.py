"""Quality rules: counts of words, symbols and repetitions, and a learned score, held against fixed thresholds.

The counts find texts that are too short or repeat themselves. The score is a
logistic regression on hashed n-grams of words and of bytes, trained on labelled
documents and calibrated on some that it was not trained on, so that it can be
read as a probability. Everything is computed in one pass over Arrow batches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateview.llm.arrow import add_columns, list_column, text_runs
from plateview.llm.shingles import sequence_hashes, span_hashes, word_spans

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
LEAST_SCORE = 0.2

# Labelled documents used to fit the model, taken by a hash of their id; every fifth of them calibrates it.
TRAINING_DOCS = 2000
ROUNDS = 40
BLOCK_PLACES = 1 << 18
# N-grams of one and two words, and of three and five bytes, each hashed to so many places.
GRAMS = 4
BITS = 13
WINDOW = 3
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_IN_WORD = ~_SPACE
_IN_WORD[0x80:0xC0] = False  # the later bytes of a character
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


@dataclass(frozen=True)
class RuleModel:
    """A weight for each place of each kind of n-gram, and the line that turns their sum into log-odds."""

    weights: np.ndarray
    slope: float
    base: float


def repeated_words(hashes: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """For each text, the words that lie in a window of WINDOW words found again in the same text."""
    windows = sequence_hashes(hashes, WINDOW)
    inside = owner[: len(windows)] == owner[WINDOW - 1 :] if len(windows) else np.zeros(0, bool)
    at = np.flatnonzero(inside)
    order = at[np.lexsort((windows[at], owner[at]))]
    equal = (windows[order[1:]] == windows[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
    again = np.concatenate([order[1:][equal], order[:-1][equal]])
    covered = np.zeros(len(hashes), bool)
    for k in range(WINDOW):
        covered[again + k] = True
    return np.bincount(owner[covered], minlength=texts)


def counts(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The columns COUNTS of a run of texts. Words are runs of characters other than ASCII white space."""
    def total(table: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(table[data], dtype=np.int64)])
        return np.diff(sums[offsets])

    begin, end, owner = word_spans(data, offsets)
    copies = []
    for a, b in zip(offsets, offsets[1:]):
        lines = [line for line in data[a:b].tobytes().split(b"\n") if line.strip()]
        copies.append(len(lines) - len(set(lines)))
    texts = len(offsets) - 1
    repeated = repeated_words(span_hashes(data, begin, end, fold_case=False), owner, texts)
    return [np.bincount(owner, minlength=texts), total(_IN_WORD), total(_SYMBOL), np.array(copies), repeated]


def grams(data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each kind of n-gram, the places of all that a run of texts has, and where those of each text end."""
    begin, end, owner = word_spans(data, offsets)
    words = span_hashes(data, begin, end)
    low = _LOWER[data]
    three = (low[:-2] << 16 | low[1:-1] << 8 | low[2:]) if len(low) > 2 else low[:0]
    five = three[:-2] * np.uint32(0x9E3779B1) + (three[2:] & np.uint32(0xFFFF)) * np.uint32(0x85EBCA77)
    found = []
    for size in (1, 2):
        hashes = sequence_hashes(words, size)
        inside = owner[: len(hashes)] == owner[size - 1 :] if len(hashes) else np.zeros(0, bool)
        found.append(((hashes[inside] >> np.uint64(64 - BITS)).astype(np.int64),
                      np.searchsorted(owner[: len(hashes)][inside], np.arange(len(offsets)))))
    for size, codes in ((3, three), (5, five)):
        many = np.maximum(np.diff(offsets) - size + 1, 0)
        inside = np.ones(len(codes), bool)
        for back in range(1, size):
            cut = offsets[1:-1] - back
            inside[cut[(cut >= 0) & (cut < len(codes))]] = False
        mixed = (codes ^ codes >> np.uint32(15)) * np.uint32(0xC2B2AE3D)
        found.append(((mixed[inside] >> np.uint32(32 - BITS)).astype(np.int64), np.concatenate([[0], np.cumsum(many)])))
    return found


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "quality", doc_id: str = "doc_id",
        training_docs: int = TRAINING_DOCS) -> RuleModel:
    """Fit and calibrate the regression on at most ``training_docs`` labelled documents (1 good, 0 bad).

    The sample is the labels whose ids have the smallest hashes, so it is the
    same in every run. Whole texts are read, of which only the shares of hashed
    n-grams reach the driver. Without labels of both kinds every score is the
    share of good ones, or one half if there are none.
    """
    def make(column: pa.Array) -> list[pa.Array]:
        places, shares, sizes = [np.empty(0, np.int32)], [np.empty(0, np.float32)], []
        for _, offsets, data in text_runs(column):
            kinds = grams(data, offsets)
            for i in range(len(offsets) - 1):
                size = 0
                for kind, (at, ends) in enumerate(kinds):
                    own, times = np.unique(at[ends[i] : ends[i + 1]], return_counts=True)
                    places.append((own + (kind << BITS)).astype(np.int32))
                    shares.append((times / max(times.sum(), 1)).astype(np.float32))
                    size += len(own)
                sizes.append(size)
        return [list_column(np.concatenate(places), sizes, pa.int32()), list_column(np.concatenate(shares), sizes, pa.float32())]

    known = labels.where(F.col(label).isNotNull()).select(F.col(doc_id).alias("labelled"), F.col(label).cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("labelled"), "labelled", "label").limit(training_docs)
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), F.col("id") == F.col("labelled"))
    rows = add_columns(texts.select("id", "label", "text"), "text", "places array<int>, shares array<float>", make, keep_text=False).toArrow()
    rows = rows.sort_by([("id", "ascending"), ("label", "ascending")]).combine_chunks()

    truth = rows["label"].to_numpy().astype(float)
    weights = np.zeros(GRAMS << BITS)
    if len(np.unique(truth)) < 2:
        good = truth.mean() if len(truth) else 0.5
        return RuleModel(weights, 0.0, float(np.log((good + 1e-3) / (1 - good + 1e-3))))
    apart = np.arange(len(truth)) % 5 == 4
    if len(np.unique(truth[apart])) < 2:
        apart[:] = True
    learned = ~apart if not apart.all() else apart
    places, shares = (rows[name].combine_chunks() for name in ("places", "shares"))
    ends, at, share = np.cumsum(places.value_lengths().to_numpy()), places.flatten().to_numpy(), shares.flatten().to_numpy().copy()
    # Documents are worked on in blocks, whose working arrays stay small.
    cuts = np.unique(np.searchsorted(ends, np.arange(0, len(at) + BLOCK_PLACES, BLOCK_PLACES), "right").clip(0, len(ends)))
    blocks = [(a, b, slice(ends[a - 1] if a else 0, ends[b - 1])) for a, b in zip(cuts, cuts[1:])]
    sizes = np.diff(ends, prepend=0)
    # A place that is rare in texts gets as much say as a common one.
    usual = np.sqrt(sum(np.bincount(at[part], share[part] ** 2, len(weights)) for *_, part in blocks) / len(truth)) + 1e-3
    for *_, part in blocks:
        share[part] /= usual[at[part]]
    base, mean, spread = 0.0, np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    odds = np.zeros(len(truth))
    for k in range(1, ROUNDS + 2):
        slope = np.zeros(len(weights) + 1)
        for a, b, part in blocks:
            row = np.repeat(np.arange(b - a), sizes[a:b])
            odds[a:b] = np.bincount(row, weights[at[part]] * share[part], b - a) + base
            miss = np.where(learned[a:b], truth[a:b] - 1 / (1 + np.exp(-np.clip(odds[a:b], -30, 30))), 0)
            slope += np.append(np.bincount(at[part], miss[row] * share[part], len(weights)), miss.sum())
        if k > ROUNDS:
            break
        slope = (slope - 0.5 * np.append(weights, 0)) / learned.sum()
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        change = 0.01 * (mean / (1 - 0.9**k)) / (np.sqrt(spread / (1 - 0.99**k)) + 1e-8)
        weights, base = weights + change[:-1], base + change[-1]
    slope, shift = calibrate(odds[apart], truth[apart])
    return RuleModel(weights / usual, slope, slope * base + shift)


def calibrate(odds: np.ndarray, truth: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift that make ``odds`` log-odds of ``truth``, by Newton's method with a slight pull to (1, 0)."""
    line, inputs = np.array([1.0, 0.0]), np.stack([odds, np.ones(len(odds))], 1)
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ line, -30, 30)))
        slope = inputs.T @ (truth - chance) - (line - [1, 0])
        line = line + np.linalg.solve((inputs * (chance * (1 - chance))[:, None]).T @ inputs + np.eye(2), slope).clip(-1, 1)
    return float(max(line[0], 0)), float(line[1])


def score(data: np.ndarray, offsets: np.ndarray, model: RuleModel) -> np.ndarray:
    """The probability of each text of a run to be good."""
    odds = np.zeros(len(offsets) - 1)
    for kind, (at, ends) in enumerate(grams(data, offsets)):
        sums = np.concatenate([[0], np.cumsum(model.weights[at + (kind << BITS)])])
        odds += np.diff(sums[ends]) / np.maximum(np.diff(ends), 1)
    return 1 / (1 + np.exp(-np.clip(model.slope * odds + model.base, -30, 30)))


def measure(docs: DataFrame, model: RuleModel, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add the counts of COUNTS and ``score``, the probability to be good.

    ``word_chars`` are the characters in words, ``n_dup_lines`` the lines with a
    word that equal an earlier one, and ``n_repeat_words`` the words in windows
    of three that the text has more than once. A null text counts as empty: all
    its counts are 0, and its score is that of a text without n-grams.
    """
    def make(column: pa.Array) -> list[pa.Array]:
        columns = [[np.empty(0, np.int64)] for _ in COUNTS.split(", ")]
        scores = [np.empty(0)]
        for _, offsets, data in text_runs(column):
            for out, values in zip(columns, counts(data, offsets)):
                out.append(values)
            scores.append(score(data, offsets, model))
        return [*(pa.array(np.concatenate(c), pa.int64()) for c in columns), pa.array(np.concatenate(scores))]

    return add_columns(docs, text, f"{COUNTS}, score double", make, keep_text)


def too_poor() -> Column:
    """Whether a measured text has too few words or repeats too many of them."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


def passes() -> Column:
    """Whether a measured text is within all thresholds."""
    return ~too_poor() & (F.col("score") >= LEAST_SCORE)
