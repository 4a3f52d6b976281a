"""Repeated passages against a count of every passage of every text."""

import random
from collections import Counter

import numpy as np
import pytest

from plateview.llm import passages

LENGTH = passages.LENGTH


def brute_force(texts):
    """What is left of each text."""
    texts = [(t or "").encode() for t in texts]
    count = Counter(t[i : i + LENGTH] for t in texts for i in range(len(t) - LENGTH + 1))
    out = []
    for t in texts:
        gone = set()
        for i in range(len(t) - LENGTH + 1):
            if count[t[i : i + LENGTH]] > 1:
                gone.update(range(i, i + LENGTH))
        out.append(bytes(b for i, b in enumerate(t) if i not in gone))
    return out


def invented_texts():
    rng = random.Random(4)
    prose = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    common = [prose(n) for n in (150, 198, 230, 700)]
    texts = [prose(rng.randint(0, 300)) + rng.choice(common) + prose(rng.randint(0, 300)) for _ in range(40)]
    texts += [texts[3], texts[3][:-1], texts[4][50:], "x" * 199, "y" * 200, "z" * 201, "ab" * 400, "\0" * 500, None, "", common[3] * 2]
    return texts


@pytest.mark.parametrize("shard_bytes", [passages.SHARD_BYTES, 2000])
def test_equals_count_of_all_passages(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(passages, "SHARD_BYTES", shard_bytes)
    texts = invented_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, mark string")
    found = {r.doc_id: r for r in passages.remove_passages(docs).collect()}
    for i, left in enumerate(brute_force(texts)):
        own = (texts[i] or "").encode()
        assert bytes(found[i].kept) == left and found[i].n_bytes == len(own) and found[i].mark == "x"
        assert sum(s.end - s.start for s in found[i].removed) == len(own) - len(left)


def test_long_texts_are_marked_in_pieces(monkeypatch):
    text = np.random.default_rng(1).integers(0, 256, 5000, np.uint8)
    monkeypatch.setattr(passages, "PIECE", 700)
    start, count = (np.concatenate(c) for c in list(zip(*passages.stretches(text)))[:2])
    assert count.sum() == len(text) - LENGTH + 1 and (start[1:] == (start + count)[:-1]).all()


def test_suffix_array_and_common_prefixes():
    for text in (b"banana" * 90, b"\0" * 700, b"a", bytes(np.random.default_rng(2).integers(0, 3, 2000, np.uint8))):
        codes = np.frombuffer(text, np.uint8)
        order = passages.suffix_array(codes)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        shared = passages.common_prefixes(codes, order)
        for a, b in zip(order, order[1:]):
            same = next((k for k, (x, y) in enumerate(zip(text[a:], text[b:])) if x != y), len(text) - max(a, b))
            assert shared[b] == min(same, LENGTH)


def test_repeated_null_and_empty_rows(spark):
    docs = spark.createDataFrame([(1, "word " * 60), (1, "word " * 60), (None, "q" * 150), (None, None)], "doc_id long, text string")
    assert sorted((r.n_bytes, len(r.kept)) for r in passages.remove_passages(docs).collect()) == [(0, 0), (150, 150), (300, 0), (300, 0)]
    assert passages.remove_passages(docs.limit(0)).count() == 0
