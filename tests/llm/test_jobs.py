"""Jobs over the tables of a folder: their columns against plain Python versions."""

import hashlib
import re
from collections import Counter

import tiktoken
from tiktoken.load import load_tiktoken_bpe

from plateview.llm import bpe, jobs


def texts_of(spark, folder):
    return {r.doc_id: r.text for r in jobs.read(spark, folder, "documents").select("doc_id", "text").collect()}


def digest(data):
    return hashlib.sha256(data).hexdigest()


def shingles(text, size=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def test_near_duplicates_equal_all_pairs(spark, sf0001):
    sets = {i: shingles(t) for i, t in texts_of(spark, sf0001).items()}
    least = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        before = dict(least)
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
        if before == least:
            break
    out = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in jobs.near_duplicate_documents(spark, sf0001).collect()}
    assert links and out == {i: (len(s), least[i], least[i] == i) for i, s in sets.items()}


def test_repeated_passages_equal_a_count_of_all(spark, sf0001):
    data = {i: (t or "").encode() for i, t in texts_of(spark, sf0001).items()}
    times = Counter(hash(d[k : k + 200]) for d in data.values() for k in range(len(d) - 199))
    out = {r.doc_id: r for r in jobs.repeated_passages(spark, sf0001).collect()}
    assert out.keys() == data.keys()
    for i, d in data.items():
        gone = bytearray(len(d))
        for k in range(len(d) - 199):
            if times[hash(d[k : k + 200])] > 1:
                gone[k : k + 200] = b"\1" * 200
        left = bytes(c for c, g in zip(d, gone) if not g)
        row = out[i]
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(d), sum(gone), len(re.findall(b"\1+", bytes(gone))))
        assert row.kept_sha256 == digest(left)


def test_tokens_equal_the_tokenizer_library(spark, sf0001):
    reference = tiktoken.Encoding("ranks", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=load_tiktoken_bpe(jobs.ranks_path()), special_tokens={})
    texts = texts_of(spark, sf0001)
    for row in jobs.tokenize_documents(spark, sf0001).collect():
        text = texts[row.doc_id] or ""
        ids = reference.encode_ordinary(text)
        assert (row.n_tokens, row.decoded_sha256) == (len(ids), digest(text.encode()))
        assert row.ids_sha256 == digest(" ".join(map(str, ids)).encode())


def test_documents_with_a_whole_benchmark_item_are_found(spark, sf001):
    plain = lambda text: " ".join((text or "").lower().split())
    items = {r.item_id: plain(r.text) for r in jobs.read(spark, sf001, "benchmark").collect()}
    texts = {i: plain(t) for i, t in texts_of(spark, sf001).items()}
    held = {(doc, item) for doc, text in texts.items() for item, passage in items.items() if passage and f" {passage} " in f" {text} "}
    out = jobs.benchmark_leaks(spark, sf001)
    assert {"doc_id", "item_id"} <= set(out.columns)
    found = {(r.doc_id, r.item_id) for r in out.collect()}
    assert held and held <= found
