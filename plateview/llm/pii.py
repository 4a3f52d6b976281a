"""Find personal data: fixed patterns, and a conditional random field for what they miss.

The patterns find well-formed e-mail and IP addresses, card numbers and phone
numbers. The field labels the words around digits and @ signs by their shapes
and those of their neighbours; it is trained on a small labelled table and adds
spans next to the ones from the patterns, which always stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plateview.llm.arrow import add_columns

KINDS = ("email", "ip", "card", "phone")
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
# An e-mail address is a run of these characters, an @ and a domain.
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Windows are decoded together with others of like length, up to so many words with padding.
DECODE_WORDS = 1 << 15
# Words with a digit or an @ can be personal data; the field sees this many more on either side.
CONTEXT = 3
SHAPES = 1 << 12
ROUNDS = 120
_NOTABLE = re.compile(r"[0-9@]")
_WORD = re.compile(r"\S+")
_RUNS = [(re.compile(r"[^\W\d_]\w*"), "A"), (re.compile(r"[0-9]{4,}"), "N"), (re.compile(r"[0-9]+"), "n")]

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _holds(kind: str, text: str) -> bool:
    digits = re.sub(r"[^0-9]", "", text)
    if kind == "ip":
        return all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in text.split(".")))
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    return 8 <= len(digits) <= 15


def emails(text: str) -> Iterator[Span]:
    """E-mail addresses from left to right, none of which overlap; every character is looked at a few times at most."""
    done, at = 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > done and text[begin - 1] in _LOCAL:
            begin -= 1
        domain = _DOMAIN.match(text, at) if begin < at else None
        if domain:
            yield "email", begin, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def pattern_spans(text: str) -> list[Span]:
    """Spans ``(kind, start, end)`` of the fixed patterns in characters, by kind and place."""
    kinds = PATTERNS if re.search("[0-9]", text) else ()
    return [*emails(text), *((kind, m.start(), m.end()) for kind in kinds for m in PATTERNS[kind].finditer(text) if _holds(kind, m[0]))]


def shape(word: str) -> int:
    """A number for the make-up of a word: letters, short and long runs of digits, and other characters."""
    for run, sign in _RUNS:
        word = run.sub(sign, word)
    value = 0
    for sign in word[:24]:
        value = (value * 31 + ord(sign)) % (SHAPES - 1)
    return value + 1


def windows(text: str) -> list[list[re.Match]]:
    """Stretches of words around those that have a digit or an @."""
    if not _NOTABLE.search(text):
        return []
    words = list(_WORD.finditer(text))
    near = np.zeros(len(words) + 1, bool)
    for i, word in enumerate(words):
        if _NOTABLE.search(word[0]):
            near[max(0, i - CONTEXT) : i + CONTEXT + 1] = True
    near[-1] = False
    edges = np.flatnonzero(np.diff(near, prepend=False))
    return [words[a:b] for a, b in zip(edges[::2], edges[1::2])]


def features(window: list[re.Match]) -> np.ndarray:
    """For each word its own shape and those before and after it (0: none)."""
    own = np.array([0, *(shape(w[0]) for w in window), 0])
    return np.stack([own[1:-1], own[:-2] + SHAPES, own[2:] + 2 * SHAPES], 1)


@dataclass(frozen=True)
class Field:
    """Weights of features by label (0: nothing, then KINDS) and of moves between labels."""

    weights: np.ndarray
    moves: np.ndarray


def forward_backward(scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of each word of a window and the expected number of moves."""
    step, seen = np.exp(moves), np.exp(scores - scores.max(1, keepdims=True))
    ahead, back = np.empty_like(seen), np.ones_like(seen)
    ahead[0] = seen[0] / seen[0].sum()
    for t in range(1, len(seen)):
        ahead[t] = (ahead[t - 1] @ step) * seen[t]
        ahead[t] /= ahead[t].sum()
    for t in range(len(seen) - 2, -1, -1):
        back[t] = step @ (seen[t + 1] * back[t + 1])
        back[t] /= back[t].sum()
    pairs = ahead[:-1, :, None] * step * (seen[1:] * back[1:])[:, None, :]
    both = ahead * back
    return both / both.sum(1, keepdims=True), (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)


def viterbi(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The best labels of many windows at once: ``scores`` is (window, word, label), padded to the longest."""
    best, came = scores[:, 0], np.zeros(scores.shape, np.int64)
    for t in range(1, scores.shape[1]):
        options = best[:, :, None] + moves
        came[:, t] = options.argmax(1)
        best = np.where((t < lengths)[:, None], options.max(1) + scores[:, t], best)
    labels = np.zeros(scores.shape[:2], np.int64)
    now, rows = best.argmax(1), np.arange(len(scores))
    for t in range(scores.shape[1] - 1, -1, -1):
        inside = t < lengths
        labels[inside, t] = now[inside]
        now = np.where(inside, came[rows, t, now], now)
    return labels


def fit(labelled: list[tuple[str, list[Span]]]) -> Field:
    """Train on a small table of texts with their spans, by gradient ascent on the likelihood."""
    data = []
    for text, spans in labelled:
        for window in windows(text):
            truth = [next((KINDS.index(k) + 1 for k, a, b in spans if a < w.end() and w.start() < b), 0) for w in window]
            data.append((features(window), np.array(truth)))
    n = len(KINDS) + 1
    weights, moves = np.zeros((3 * SHAPES, n)), np.zeros((n, n))
    spread = np.zeros_like(weights)
    for _ in range(ROUNDS if data else 0):
        slope, turn, total = -0.01 * weights, -0.01 * moves, sum(len(y) for _, y in data)
        for at, truth in data:
            chance, expected = forward_backward(weights[at].sum(1), moves)
            np.add.at(slope, at, (np.eye(n)[truth] - chance)[:, None, :])
            np.add.at(turn, (truth[:-1], truth[1:]), 1)
            turn -= expected
        spread += (slope / total) ** 2
        weights, moves = weights + slope / total / np.sqrt(spread + 1e-12), moves + turn / total
    return Field(weights, moves)


def field_spans(text: str, field: Field) -> list[Span]:
    """Runs of words with the same label, without punctuation around them."""
    found = windows(text)
    if not found:
        return []
    found.sort(key=len)
    spans, first = [], 0
    while first < len(found):
        last = first + 1
        while last < len(found) and (last + 1 - first) * len(found[last]) <= DECODE_WORDS:
            last += 1
        spans += _decode(text, found[first:last], field)
        first = last
    return sorted(spans, key=lambda span: span[1])


def _decode(text: str, found: list[list[re.Match]], field: Field) -> list[Span]:
    """The spans in some windows of a text, the last of which is the longest."""
    lengths = np.array([len(w) for w in found])
    scores = np.zeros((len(found), lengths.max(), len(KINDS) + 1))
    for row, window in enumerate(found):
        scores[row, : len(window)] = field.weights[features(window)].sum(1)
        plain = [i for i, w in enumerate(window) if not _NOTABLE.search(w[0])]
        scores[row, plain, 1:] = -1e9
    spans = []
    for window, labels in zip(found, viterbi(scores, lengths, field.moves)):
        begin = 0
        for i in range(1, len(window) + 1):
            if i == len(window) or labels[i] != labels[begin]:
                if labels[begin]:
                    start, end = window[begin].start(), window[i - 1].end()
                    core = re.search(r"[\w+(](.*\w)?", text[start:end], re.DOTALL)
                    spans.append((KINDS[labels[begin] - 1], start + core.start(), start + core.end()))
                begin = i
    return spans


def find(docs: DataFrame, field: Field, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``base`` (spans of the patterns) and ``added`` (spans of the field that overlap none of them).

    Spans have a kind, a start and an end in characters, end exclusive, ordered
    by kind and place. Null and empty texts have none, and a row that comes again
    is a row of its own.
    """
    one = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def make(column: pa.Array) -> list[pa.Array]:
        base, added = [], []
        for text in column.to_pylist():
            own = pattern_spans(text or "")
            more = [s for s in field_spans(text or "", field) if not any(a < s[2] and s[1] < b for _, a, b in own)]
            base.append([dict(zip(("kind", "start", "end"), s)) for s in own])
            added.append([dict(zip(("kind", "start", "end"), s)) for s in sorted(more, key=lambda s: (KINDS.index(s[0]), s[1]))])
        return [pa.array(base, pa.list_(one)), pa.array(added, pa.list_(one))]

    kind = "array<struct<kind: string, start: long, end: long>>"
    return add_columns(docs, text, f"base {kind}, added {kind}", make, keep_text)
