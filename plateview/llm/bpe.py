"""Byte-level BPE encoding as a lazily built finite-state transducer, and streaming decoding.

A BPE encoding is the only way to cut a piece into tokens such that every two
neighbours are *compatible*: merging them side by side would leave the cut
between them alone. Reading a piece byte by byte, the transducer therefore
keeps one hypothesis for each place where the token under way may have begun.
Tokens on which all hypotheses agree are emitted; since a hypothesis ends when
no token continues it, output lags by the longest token at most. States and
transitions are made when a text first needs them and then reused.
"""

from __future__ import annotations

import base64
import codecs
import gc
import threading
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateview.llm.arrow import list_column, slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NEVER = 1 << 62
# What a worker remembers; beyond that it is forgotten and made anew.
MAX_STATES = 160_000
MAX_PAIRS = 200_000
MAX_STRETCHES = 400_000
DECODE_TOKENS = 1 << 16
# A worker that has had nothing to encode for so long gives up what it remembers.
IDLE_SECONDS = 4


class Vocabulary:
    """Tokens by rank, a tree of their bytes, and what decides whether two may stand side by side."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.children: list[dict[int, int]] = [{}]
        self.ending: list[int] = [-1]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                after = self.children[node].get(byte)
                if after is None:
                    after = self.children[node][byte] = len(self.children)
                    self.children.append({})
                    self.ending.append(-1)
                node = after
            self.ending[node] = rank
        self._halves: dict[int, tuple[int, int] | None] = {}
        self._edges: dict[tuple[int, int], tuple[tuple[bytes, int], ...]] = {}
        self._compatible: dict[tuple[int, int], bool] = {}

    def halves(self, rank: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; None for a single byte."""
        if rank not in self._halves:
            parts = [bytes([b]) for b in self.tokens[rank]]
            while len(parts) > 2:
                merges = [self.ranks.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
                at = merges.index(min(merges))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self._halves[rank] = (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None
        return self._halves[rank]

    def edge(self, rank: int, side: int) -> tuple[tuple[bytes, int], ...]:
        """Tokens that border on one side while this one is built, each with the merge that ends it."""
        key = (rank, side)
        if key not in self._edges:
            found, until = [], NEVER
            while True:
                found.append((self.tokens[rank], until))
                halves = self.halves(rank)
                if halves is None:
                    break
                rank, until = halves[side], rank
            self._edges[key] = tuple(found)
        return self._edges[key]

    def compatible(self, left: int, right: int) -> bool:
        """Whether no merge crosses the border between two tokens while both are built.

        Merges run by rank and, at equal rank, from the left: a crossing merge
        comes before an equal one in the right token, but after one in the left.
        """
        key = (left, right)
        known = self._compatible.get(key)
        if known is None:
            if len(self._compatible) > MAX_PAIRS:
                self._compatible.clear()
            known = self._compatible[key] = self._apart(self.edge(left, 1), self.edge(right, 0))
        return known

    def _apart(self, lefts: tuple, rights: tuple) -> bool:
        rank = self.ranks.get
        for a, a_until in lefts:
            for b, b_until in rights:
                merge = rank(a + b)
                if merge is not None and merge < a_until and merge <= b_until:
                    return False
        return True


class Transducer:
    """Turns the bytes of one piece into tokens, emitting each after bounded lookahead.

    A state is a tuple of hypotheses ``(place in the tree of the token under
    way, token before it, tokens not yet emitted)``; the last one stands for a
    token that ends right here.
    """

    START = ((0, -1, ()),)

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._forget()

    def _forget(self) -> None:
        self.states = {self.START: 0}
        self.hypotheses = [self.START]
        self.steps: list[dict[int, tuple[int, tuple[int, ...]]]] = [{}]

    def _make_step(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        children, ending, compatible = self.vocabulary.children, self.vocabulary.ending, self.vocabulary.compatible
        after, ended = [], None
        for node, before, waiting in self.hypotheses[state]:
            node = children[node].get(byte)
            if node is None:
                continue
            if children[node]:
                after.append((node, before, waiting))
            if ended is None:
                token = ending[node]
                if token >= 0 and (before < 0 or compatible(before, token)):
                    ended = (0, token, (*waiting, token))
        after.append(ended)
        emitted = ended[2]
        for _, _, waiting in after:
            while emitted != waiting[: len(emitted)]:
                emitted = emitted[:-1]
        if emitted:
            agreed = len(emitted)
            after = [(node, before, waiting[agreed:]) for node, before, waiting in after]
        target = tuple(after)
        number = self.states.setdefault(target, len(self.states))
        if number == len(self.hypotheses):
            self.hypotheses.append(target)
            self.steps.append({})
        step = self.steps[state][byte] = number, emitted
        return step

    def __call__(self, piece: bytes) -> list[int]:
        if len(self.states) > MAX_STATES:
            self._forget()
        state, out, steps = 0, [], self.steps
        for byte in piece:
            state, emitted = steps[state].get(byte) or self._make_step(state, byte)
            if emitted:
                out += emitted
        out += self.hypotheses[state][-1][2]
        return out


class Encoder(dict):
    """Packed ids of the pieces that texts are split into, as far as seen."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.transducer = Transducer(Vocabulary(ranks))
        self.split = regex.compile(SPLIT_PATTERN).findall

    def __missing__(self, piece: str) -> bytes:
        packed = array("i", self.transducer(piece.encode())).tobytes()
        if len(piece) <= 64:
            if len(self) > MAX_STRETCHES:
                self.clear()
            self[piece] = packed
        return packed

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text."""
        return np.frombuffer(b"".join(map(self.__getitem__, self.split(text))), np.int32)


def load_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: one base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder for a rank file, made once in each worker."""
    return Encoder(load_ranks(path))


_release: list[threading.Timer] = []


def _forget() -> None:
    encoder.cache_clear()
    gc.collect()


def _in_use(busy: bool) -> None:
    """Keep encoders while a task encodes and shortly after, for the next one; then leave their memory to other jobs."""
    while _release:
        _release.pop().cancel()
    if not busy:
        _release.append(threading.Timer(IDLE_SECONDS, _forget))
        _release[0].daemon = True
        _release[0].start()


@lru_cache(maxsize=2)
def _token_bytes(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens' bytes one after another, with each token's place and length."""
    ranks = load_ranks(path)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    lengths = np.array([len(t) for t in tokens], np.int64)
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(lengths) - lengths, lengths


def decode_stream(chunks: Iterable[np.ndarray], path: str) -> Iterator[str]:
    """Text of a stream of id chunks; a character split between chunks waits for its other bytes.

    Bytes that are no UTF-8 become U+FFFD, as do bytes left over at the end.
    """
    data, places, lengths = _token_bytes(path)
    utf8 = codecs.getincrementaldecoder("utf-8")("replace")
    for ids in chunks:
        sizes = lengths[ids]
        ends = np.cumsum(sizes)
        at = np.repeat(places[ids] - (ends - sizes), sizes)
        at += np.arange(len(at))
        yield utf8.decode(data[at].tobytes())
    yield utf8.decode(b"", final=True)


def _with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, values], [*batch.schema.names, name])


def encode(docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the column ``ids`` (array of int) with the BPE tokens of each whole text.

    A null or empty text has no tokens. Other columns stay; an input column
    already called ``ids`` is replaced. ``ranks_path`` must be readable on
    every executor.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _in_use(True)
        own = encoder(ranks_path)
        for batch in slices(batches):
            texts = batch.column(text).cast(pa.binary() if pa.types.is_string(batch.column(text).type) else pa.large_binary())
            found = [own.encode(t.as_py().decode("utf-8", "replace")) if t.is_valid else np.empty(0, np.int32) for t in texts]
            flat = np.concatenate(found) if found else np.empty(0, np.int32)
            yield _with_column(batch, ids, list_column(flat, [len(x) for x in found], pa.int32()))
        _in_use(False)

    docs = docs.drop(ids)
    return docs.mapInArrow(run, docs.withColumn(ids, F.lit(None).cast("array<int>")).schema)


def decode(tokens: DataFrame, ranks_path: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the column ``decoded`` with the text that the token ids stand for; null ids give an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            column, texts = batch.column(ids), []
            for row in column:
                own = row.values.to_numpy(zero_copy_only=False) if row.is_valid else np.empty(0, np.int32)
                chunks = (own[i : i + DECODE_TOKENS] for i in range(0, len(own), DECODE_TOKENS))
                texts.append("".join(decode_stream(chunks, ranks_path)))
            yield _with_column(batch, decoded, pa.array(texts, pa.string()))

    tokens = tokens.drop(decoded)
    return tokens.mapInArrow(run, tokens.withColumn(decoded, F.lit(None).cast("string")).schema)
