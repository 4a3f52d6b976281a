"""Words and word shingles of many texts at once, as 64-bit hashes."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
# Long texts are hashed in stretches of about this many bytes.
STRETCH_BYTES = 1 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32
# A fixed random number for each byte; for most uses, A-Z have those of a-z.
_EXACT_VALUE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, np.uint64)
_BYTE_VALUE = _EXACT_VALUE[_LOWER]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


@lru_cache(maxsize=4)
def _powers(length: int) -> tuple[np.ndarray, ...]:
    factors = np.array([[_BASE], [_BASE_INVERSE]], np.uint64).repeat(length, axis=1)
    factors[:, 0] = 1
    return tuple(np.cumprod(factors, axis=1, dtype=np.uint64))


def lower_accents(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with the accented capitals of western European languages in lower case."""
    capital = np.flatnonzero((data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97) & (data[:-1] == 0xC3)) + 1
    data = data.copy()
    data[capital] += 32
    return data


def word_spans(data: np.ndarray, offsets: np.ndarray,
               separator: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end and text number of every word: a run of bytes that aren't separators (ASCII white space)."""
    inside = ~separator[data]
    bounds = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
    begins, lasts = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    lasts[:-1] &= ~inside[1:]
    begins[bounds] = inside[bounds]
    lasts[bounds - 1] = inside[bounds - 1]
    begin = np.flatnonzero(begins)
    return begin, np.flatnonzero(lasts) + 1, np.searchsorted(offsets, begin, "right") - 1


def span_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """A hash of each span of bytes, taking A-Z as a-z with ``fold_case``. Spans are in order and don't overlap."""
    values = _BYTE_VALUE if fold_case else _EXACT_VALUE
    out = np.empty(len(begin), np.uint64)
    first = 0
    while first < len(begin):
        last = max(first + 1, int(np.searchsorted(end, begin[first] + STRETCH_BYTES, "right")))
        low, high = begin[first], end[last - 1]
        length = max(STRETCH_BYTES, 1 << int(high - low).bit_length())
        power, inverse = _powers(length)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[data[low:high]] * power[: high - low], out=sums[1:])
        out[first:last] = (sums[end[first:last] - low] - sums[begin[first:last] - low]) * inverse[begin[first:last] - low]
        first = last
    return mix(out)


def sequence_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` words in a row, whatever text they are in."""
    total = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words[k : k + len(total)]
    return mix(total + np.uint64(size))


def text_shingles(words: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of every text in order of place, with the number of their text.

    A text with fewer than ``size`` words has one shingle: all its words.
    """
    hashes = sequence_hashes(words, size)
    whole = owner[: len(hashes)] == owner[size - 1 :] if len(hashes) else np.zeros(0, bool)
    texts, first, count = np.unique(owner, return_index=True, return_counts=True)
    short = count < size
    if not short.any():
        return hashes[whole], owner[: len(hashes)][whole]
    few = np.array([sequence_hashes(words[i : i + n], n)[0] for i, n in zip(first[short], count[short])], np.uint64)
    found = np.concatenate([hashes[whole], few])
    owners = np.concatenate([owner[: len(hashes)][whole], texts[short]])
    order = np.argsort(owners, kind="stable")
    return found[order], owners[order]


def distinct_shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; empty for a text without words."""
    begin, end, owner = word_spans(data, offsets)
    hashes, owners = text_shingles(span_hashes(data, begin, end), owner, size)
    bounds = np.searchsorted(owners, np.arange(len(offsets)))
    sets = []
    for low, high in zip(bounds, bounds[1:]):
        own = np.sort(hashes[low:high])
        sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own)
    return sets
