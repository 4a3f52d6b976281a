"""Repeated lines against a comparison of all pairs of lines."""

import random

from plateview.llm import jobs, linedup


def shingle_set(line):
    words = line.lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def brute_force(rows):
    seen, out = [], {}
    for i, text in sorted((r for r in rows if None not in r), key=lambda r: r[0]):
        for k, line in enumerate(text.split("\n")):
            own = shingle_set(line)
            first = next((at for at, s in seen if own and 100 * len(own & s) >= 80 * len(own | s)), None)
            if first:
                out[i, k] = first
            seen.append(((i, k), own))
    return out


def test_equals_all_pairs(spark):
    rng, rows = random.Random(9), []
    originals = [[f"w{rng.randint(0, 500)}" for _ in range(rng.choice([2, 6, 30, 60]))] for _ in range(12)]
    for i in range(60):
        lines = []
        for words in rng.sample(originals, 4):
            own = list(words)
            for at in rng.sample(range(len(own)), rng.choice([0, 0, 1, 2])):
                own[at] = f"x{rng.randint(0, 10**6)}"
            lines.append(" ".join(own))
        rows.append((i, "\n".join(lines)))
    rows += [(100, None), (101, ""), (102, "\n\n"), (None, rows[0][1]), (103, rows[0][1].upper())]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, line string")
    repeats = linedup.find_repeats(docs)
    found = {(r.doc_id, r.line): (r.first_doc, r.first_line) for r in repeats.collect()}
    assert found.keys() == brute_force(rows).keys()
    left = {r.doc_id: r.text for r in linedup.remove_repeats(docs, repeats).collect()}
    texts = dict(rows)
    for (doc, line), (first_doc, first_line) in found.items():
        a, b = (shingle_set(texts[d].split("\n")[k]) for d, k in ((doc, line), (first_doc, first_line)))
        assert (first_doc, first_line) < (doc, line) and 100 * len(a & b) >= 80 * len(a | b)
    for i, text in texts.items():
        want = text if text is None else "\n".join(x for k, x in enumerate(text.split("\n")) if (i, k) not in found)
        assert left[i] == want


def test_links_equal_all_pairs(spark, tmp_path):
    rng, rows = random.Random(4), []
    originals = [[f"w{rng.randint(0, 500)}" for _ in range(n)] for n in (3, 30, 60, 60, 90)]
    for i in range(50):
        lines = []
        for words in rng.sample(originals, 3):
            own = list(words)
            for at in rng.sample(range(len(own)), rng.choice([0, 0, 1, 1, 2])):
                own[at] = f"x{rng.randint(0, 3)}"
            lines.append(" ".join(own))
        rows.append((i, "\n".join(lines)))
    rows += [rows[7], (100, None), (101, "\n"), (None, rows[0][1]), (102, rows[0][1].upper())]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = [((r.doc_id, r.line), (r.first_doc, r.first_line)) for r in jobs.repeated_lines(spark, str(tmp_path)).collect()]

    first, want = {}, []
    for i, text in sorted({r for r in rows if None not in r}):
        for k, own in enumerate(map(frozenset, map(shingle_set, text.split("\n")))):
            if own in first:
                want.append(((i, k), first[own]))
            elif own:
                want += [((i, k), at) for other, at in first.items() if 100 * len(own & other) >= 80 * len(own | other)]
                first[own] = i, k
    assert len(want) > len({at for at, _ in want})
    assert sorted(found) == sorted(want)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert linedup.find_repeats(docs).count() == 0
    assert linedup.find_links(docs).count() == 0


def test_sets_are_made_where_the_texts_are(spark):
    docs = spark.createDataFrame([(i, f"a b c d e f {i}\nother words {i}") for i in range(500)], "doc_id long, text string")
    wanted = {(i, i % 2) for i in range(0, 500, 5)}
    at = spark.createDataFrame([((i, k),) for i, k in wanted], "at struct<doc_id long, line int>")
    sets = linedup.line_sets(docs, linedup.count_levels(docs), linedup.mark_lines(at))
    found = {(r.doc_id, r.line) for r in sets.collect()}
    assert wanted <= found and len(found) < 2 * len(wanted)
    assert "Exchange" not in sets._jdf.queryExecution().executedPlan().toString()
