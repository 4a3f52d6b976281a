"""Near-duplicate groups against a comparison of all pairs."""

import random

import pytest

from plateview.llm import neardup
from plateview.llm.graph import components


def brute_force(rows, size, percent):
    sets = {}
    for i, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        spans = [tuple(words[k : k + size]) for k in range(len(words) - size + 1)] or ([tuple(words)] if words else [])
        sets.setdefault(i, set()).update(spans)
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def made_up(n_groups, copies, rng):
    """Texts with copies that differ from their original, but more from each other."""
    number, rows = 0, []
    for g in range(n_groups):
        words = [f"w{rng.randint(0, 3000)}" for _ in range(150)]
        for _ in range(copies):
            own = list(words)
            for at in rng.sample(range(150), rng.choice([0, 1, 3, 4, 5])):
                own[at] = f"x{rng.randint(0, 10**6)}"
            rows.append((number, " ".join(own)))
            number += 1
    return rows


@pytest.mark.parametrize("block_docs", [2000, 7])
def test_equals_all_pairs(spark, monkeypatch, block_docs):
    monkeypatch.setattr(neardup, "BLOCK_DOCS", block_docs)
    rows = made_up(12, 25, random.Random(3))
    rows += [(900, None), (901, ""), (902, " \n"), (903, "two words"), (904, "Two\tWORDS"), (905, "words two"), (906, "é à"), (907, "É à")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component string")
    out = neardup.group_copies(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in out} == brute_force(rows, 4, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in out)


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(5, "a b c d e"), (5, "a b c d e"), (3, "a b c d e"), (None, "a b c d e")], "doc_id long, text string")
    out = sorted((r.doc_id or 0, r.component_id) for r in neardup.group_copies(docs).collect())
    assert out == [(0, None), (3, 3), (5, 3), (5, 3)]


def test_empty_table(spark):
    assert neardup.group_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (500, 500)]
    out = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert out == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}
