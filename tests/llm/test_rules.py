"""Rule counts against plain Python, and the learned score on documents that it was not fitted on."""

import random
import re

from pyspark.sql import functions as F

from plateview.llm import jobs, rules


def brute_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen, copies = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            copies += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), copies, len(covered)


def test_counts_equal_plain_python(spark, tmp_path):
    rng = random.Random(3)
    texts = [None, "", " \n\t", "a", "a a a a", "a b c", "A b c a b c", "x\nx\nx \n\n\n", "é ü # **\nß\r\nß\r", "one two\x0bthree\x0cone two three"]
    texts += ["".join(rng.choice(["a", "b", "C", "é", "字", "#", " ", " ", "\n", "|"]) for _ in range(rng.randint(0, 300))) for _ in range(150)]
    rows = [(i, t, "x", 1.0) for i, t in enumerate(texts)] + [(5, "a b c", "x", 1.0)]
    spark.createDataFrame(rows, "doc_id long, text string, n_words string, score double").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    out = jobs.apply_quality_rules(spark, str(tmp_path)).collect()
    assert len(out) == len(rows)
    for row in out:
        n, chars, symbols, copies, repeated = brute_force(dict(r[:2] for r in rows)[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (n, chars, symbols, copies, repeated)
        assert row.base_failed == (n < 50 or 100 * repeated > 50 * n) and row.kept == (not row.base_failed)


def test_score_on_documents_apart(spark, sf01):
    docs, labels = (jobs.read(spark, sf01, name) for name in ("documents", "labels"))
    apart = F.crc32(F.col("doc_id").cast("string")) % 4 == 0
    model = rules.fit(docs, labels.where(~apart))
    rows = rules.measure(docs.where(apart), model, keep_text=False).join(labels, "doc_id").select("score", "quality").toPandas()
    good, bad = rows[rows.quality == 1].score, rows[rows.quality == 0].score
    assert (good >= rules.LEAST_SCORE).mean() > 0.98 and (bad < rules.LEAST_SCORE).mean() > 0.6
    # Calibrated: among all, the mean probability is near the share of good documents.
    assert abs(rows.score.mean() - (rows.quality == 1).mean()) < 0.05


def test_labels_of_one_kind_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    model = rules.fit(docs, docs.select("doc_id", F.lit(1).alias("quality")))
    assert all(r.score > 0.9 for r in rules.measure(docs, model).collect())
    assert rules.measure(docs.limit(0), model).count() == 0
