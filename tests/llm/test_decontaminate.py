"""Benchmark passages hidden in made-up documents, whole and changed."""

import random

import numpy as np
import pytest

from plateview.llm import decontaminate as dec

RNG = random.Random(11)


def words(n):
    return [f"w{RNG.randint(0, 10**6)}" for _ in range(n)]


def found(spark, docs, items):
    docs = spark.createDataFrame(docs, "doc_id long, text string, leaks string")
    items = spark.createDataFrame(items, "item_id long, text string")
    return {(r.doc_id, x.item_id): x for r in dec.find_leaks(docs, items).collect() for x in r.leaks}


@pytest.mark.parametrize("at_once", [5000, 9])
def test_whole_and_near_passages(spark, monkeypatch, at_once):
    monkeypatch.setattr(dec, "ITEMS_AT_ONCE", at_once)
    items = [(i, words(n)) for i, n in enumerate([5, 6, 9, 15, 24, 40, 59, 90, 300] * 3)]
    docs, expected = [], set()
    for i, item in items:
        changed = list(item)
        if len(item) > 55:
            changed[len(item) // 2] = "other"
        docs.append((i, f"{' '.join(words(30))} ({' '.join(changed).upper()}), {' '.join(words(50))}", "x"))
        docs.append((1000 + i, " ".join(item[: len(item) // 2] + words(40)), "x"))
        expected.add((i, i))
    out = found(spark, [*docs, (5000, None, "x"), (5001, "", "x")], [(i, " ".join(w)) for i, w in items] + [(99, "a b"), (98, None)])
    assert out.keys() == expected
    assert all(x.first_word == 30 for x in out.values())
    assert out[3, 3].similarity == 1 and 0.8 <= out[6, 6].similarity < 1


def test_fingerprint_bits_are_majorities():
    shingles = np.random.default_rng(2).integers(0, 1 << 63, 200, np.uint64)
    for size in (1, 2, 7, 120):
        got = dec.fingerprints(dec.running_votes(shingles), size)
        bits = (shingles[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)).astype(int)
        for at in (0, 13, 200 - size):
            majority = bits[at : at + size].sum(0) * 2 > size
            assert int(got[at]) == sum(1 << b for b in range(64) if majority[b])


def test_every_fingerprint_within_the_radius_is_looked_up():
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 1 << 63, 20, np.uint64)
    own, _, _, blocks = dec.Items._index([(p, i, 0) for i, p in enumerate(prints)])
    for i in range(20):
        other = int(prints[i]) ^ sum(1 << int(b) for b in rng.permutation(64)[: dec.RADIUS])
        hits = set()
        for block, (starts, entries) in enumerate(blocks):
            value = other >> 16 * block & 0xFFFF
            hits |= set(entries[starts[value] : starts[value + 1]].tolist())
        assert i in hits


def test_empty_tables(spark):
    assert found(spark, [], [(1, "a b c d e f")]) == {} == found(spark, [(1, "a b c d e f", "x")], [])
