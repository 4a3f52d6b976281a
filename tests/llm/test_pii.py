"""Personal data in made-up texts: patterns, the field's best labels, and odd rows."""

import hashlib
import random
import re
import time
from itertools import product

import numpy as np

from plateview.llm import jobs, pii
from plateview.llm.pii_examples import examples_with_spans

# All numbers and addresses here are invented for the test.
TEXT = "é write to a.b@mail.example.com or +1 (212) 555-0100; host 10.0.0.256 and 10.0.0.25, card 4111 1111 1111 1111 not 4111111111111112"


def test_patterns():
    found = [(k, TEXT[a:b]) for k, a, b in pii.pattern_spans(TEXT)]
    assert found == [("email", "a.b@mail.example.com"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (212) 555-0100")]
    assert pii.pattern_spans("") == [] == pii.pattern_spans("no data")


def test_emails_equal_one_pattern():
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choice("ab.@_- é") for _ in range(rng.randint(0, 30)))
        plain = re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)
        assert [(a, b) for _, a, b in pii.emails(text)] == [m.span() for m in plain]


def test_very_long_words_and_texts():
    field = pii.fit(examples_with_spans())
    for text in ("a" * 10**6 + "@", "7" * 10**5, "1." * 10**5, "12 " * 10**5 + " x@y.example " + "word " * 10**5):
        began = time.monotonic()
        assert ("email" in {s[0] for s in pii.pattern_spans(text)}) == ("example" in text)
        pii.field_spans(text, field)
        assert time.monotonic() - began < 20


def test_the_field_finds_what_the_patterns_miss():
    # Sentences invented for the test, none of which is in the labelled table.
    new = {
        "Please call 030 555 0177 after nine.": "phone", "You can reach us under (646) 555-0112 on Sundays.": "phone",
        "Tel. 0171 5550 198, ask for Eva.": "phone", "Phone: 312.555.0188 or room 9.": "phone", "Write to anna.berg@mailhost by Monday.": "email",
        "The account admin@fileserver sent 3 messages.": "email", "Host 192.168.9.300 was listed twice.": "ip",
        "The card 4111-1111-1111-1234 was declined on 5 May.": "card",
    }
    clean = ["In 2019 we sold 5 000 cups and 300 plates.", "Chapter 7.3 has 12 pages.", "The match ended 2-1 after 90 minutes.",
             "Add 300 g of rice and 2 onions.", "Population rose from 80,120 to 95,400 in 20 years."]
    field = pii.fit(examples_with_spans())
    assert not any(pii.pattern_spans(text) for text in [*new, *clean])
    caught = sum(kind in {s[0] for s in pii.field_spans(text, field)} for text, kind in new.items())
    assert caught >= 6 and sum(bool(pii.field_spans(text, field)) for text in clean) <= 1


def test_viterbi_finds_the_best_labels():
    rng = np.random.default_rng(8)
    scores, lengths, moves = rng.normal(size=(6, 4, 3)), np.array([1, 4, 2, 3, 4, 4]), rng.normal(size=(3, 3))
    got = pii.viterbi(scores, lengths, moves)
    for row, n in enumerate(lengths):
        value = lambda y: sum(scores[row, t, y[t]] for t in range(n)) + sum(moves[a, b] for a, b in zip(y, y[1:]))
        assert tuple(got[row, :n]) == max(product(range(3), repeat=int(n)), key=value)


def test_the_field_learns_shapes(spark):
    texts = [f"call me at +1 ({200 + i}) 555-01{i:02d} today or write to x{i}@mail.example.com please, in room {i}" for i in range(30)]
    field = pii.fit([(t, pii.pattern_spans(t)) for t in texts])
    new = "call me at 1 (999) 555-0177 today in room 8"
    assert [k for k, _, _ in pii.field_spans("today or write to joe@mail.example.org please, in room", field)] == ["email"]
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, texts[0], "x"), (4, new, "x")], "doc_id long, text string, base string")
    out = {r.doc_id: r for r in pii.find(docs, field).collect()}
    assert out[1].base == out[2].base == out[1].added == [] and len(out[3].base) == 2 and out[3].added == []


def test_job_on_odd_tables(spark, odd):
    assert jobs.personal_data(spark, odd).count() == jobs.read(spark, odd, "documents").count()


def test_job_counts_and_orders_spans(spark, sf0001):
    """Counts and digest follow from the fixed patterns, and the spans hold at least those."""
    texts = {r.doc_id: r.text or "" for r in jobs.read(spark, sf0001, "documents").collect()}
    for row in jobs.personal_data(spark, sf0001).collect():
        base = [s for kind in pii.KINDS for s in sorted(pii.pattern_spans(texts[row.doc_id])) if s[0] == kind]
        assert [row[f"n_{kind}"] for kind in pii.KINDS] == [sum(s[0] == kind for s in base) for kind in pii.KINDS]
        written = [":".join(map(str, s)) for s in base]
        assert row.base_sha256 == hashlib.sha256(",".join(written).encode()).hexdigest()
        assert set(written) <= set(row.spans.split(",")) | {""}
