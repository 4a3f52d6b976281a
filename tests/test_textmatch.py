"""The q-gram substring join finds exactly the pairs a brute-force scan finds."""

import random

from pyspark.sql import functions as F

from plateview.operators.textmatch import substring_matches, term_grams, text_grams

ALPHABET = ["A", "B", "C", " ", "É", "-", ".", "%", "_", "ẞ", "中"]


def random_text(rng, low, high):
    return "".join(rng.choice(ALPHABET) for _ in range(rng.randint(low, high)))


def test_matches_equal_brute_force(spark):
    rng = random.Random(7)
    texts = [(i % 97 if i % 13 else None, random_text(rng, 0, 12)) for i in range(400)]
    texts += [(5, None), (None, "ABC")]
    terms = sorted({random_text(rng, 0, 4) for _ in range(120)} | {"", "A", "ÉÉ", "中A"})
    t_df = spark.createDataFrame(texts, "key int, text string")
    q_df = spark.createDataFrame([(t,) for t in terms], "term string")
    got = {(r["term"], r["key"]) for r in substring_matches(q_df, t_df, "key").collect()}
    want = {(term, key) for term in terms for key, text in texts if text is not None and term in text}
    assert got == want


def test_gram_shapes(spark):
    row = spark.range(1).select(
        text_grams(F.lit("ABA")).alias("t"),
        term_grams(F.lit("AB")).alias("g"),
    ).first()
    assert set(row["t"]) == {"", "A", "B", "AB", "BA", "ABA"}
    assert row["g"] == ["AB"]


def test_the_index_stays_in_place_also_for_a_common_gram(spark):
    texts = spark.createDataFrame([(i, f"AB{i}") for i in range(50)], "id long, text string")
    terms = spark.createDataFrame([("AB",), ("AB7",)], "term string")
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        found = substring_matches(terms, texts, "id")
        assert "BroadcastHashJoin [gram" in found._jdf.queryExecution().executedPlan().toString()
        assert found.count() == 51
    finally:
        spark.conf.set(setting, before)


def test_only_matches_leave_the_texts(spark):
    texts = spark.createDataFrame([(i, f"AB{i}") for i in range(50)], "id long, text string")
    found = substring_matches(spark.createDataFrame([("AB",), ("AB7",)], "term string"), texts, "id")
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    # The terms are looked up where the grams are made; no second join brings the texts back.
    assert found.count() == 51 and plan.count("Contains(text") == 1 and "LeftSemi" not in plan
