"""The line field against sums over all labellings, and quality on held-out documents."""

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from plateview.llm import jobs, quality
from plateview.llm.arrow import text_runs


def test_marginals_equal_sums_over_all_labellings():
    rng = np.random.default_rng(4)
    counts, moves = np.array([1, 4, 3]), rng.normal(size=(2, 2))
    odds = rng.normal(size=8)
    good, expected = quality.marginals(odds, moves, counts)
    want, pairs = np.zeros(8), np.zeros((2, 2))
    for first, n in zip([0, 1, 5], counts):
        weights = {}
        for labels in product((0, 1), repeat=n):
            total = sum(odds[first + i] * x for i, x in enumerate(labels)) + sum(moves[a, b] for a, b in zip(labels, labels[1:]))
            weights[labels] = np.exp(total)
        for labels, weight in weights.items():
            share = weight / sum(weights.values())
            want[first : first + n] += share * np.array(labels)
            for a, b in zip(labels, labels[1:]):
                pairs[a, b] += share
    assert np.allclose(good, want) and np.allclose(expected, pairs)


def test_lines_of_odd_texts():
    (_, offsets, data), = text_runs(pa.array(["a\n\nbc", None, "", "\n", "x"]))
    _, length, counts = quality.lines(data, offsets)
    assert counts.tolist() == [3, 1, 1, 2, 1] and length.tolist() == [1, 0, 2, 0, 0, 0, 0, 1]


def test_held_out_documents(spark, sf001):
    out = jobs.score_quality(spark, sf001)
    assert out.where("score is null or score < 0 or score > 1").count() == 0
    known = out.where("held_out").join(jobs.read(spark, sf001, "labels"), "doc_id")
    assert known.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.93


def test_no_labels_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a\nb", None), (2, None, None)], "doc_id long, text string, quality int")
    model = quality.fit(docs.select("doc_id", "text"), docs)
    assert [r.score for r in quality.score(docs, model).collect()] == [0.5, 0.5]
    assert quality.score(docs.limit(0), model).count() == 0
