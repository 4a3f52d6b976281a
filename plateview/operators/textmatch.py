"""Substring matching of many search terms against many texts, as an equi-join.

Testing every term against every text is a cross product. Instead each text
is indexed by its q-grams (every substring of length 1 to ``q``), and each
term probes the index with its rarest q-gram of length ``min(len, q)``: a
text that contains the term contains that gram, so the equi-join on the gram
yields every true match plus some candidates, which a literal ``contains``
then checks. The empty term is indexed by the empty gram, which every text
carries, since every text contains it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateview.session import broadcast_if_small

GRAM_LENGTH = 3
# Terms, which are short, that are sent to all executors at once.
TERM_LIMIT = 1_000_000


def grams(text: Column, n: int) -> Column:
    """Every substring of ``text`` with exactly ``n`` characters, as an array."""
    size = F.length(text)
    return F.when(
        size >= n,
        F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: F.substr(text, i, F.lit(n))),
    ).otherwise(F.array().cast("array<string>"))


def text_grams(text: Column, q: int = GRAM_LENGTH) -> Column:
    """The distinct grams of length 0 to ``q`` a text is indexed by."""
    return F.array_distinct(F.concat(F.array(F.lit("")), *[grams(text, n) for n in range(1, q + 1)]))


def term_grams(term: Column, q: int = GRAM_LENGTH) -> Column:
    """The grams a term may probe with: all of length ``min(len, q)``, or '' when empty."""
    size = F.length(term)
    out = F.when(size == 0, F.array(F.lit("")))
    for n in range(1, q):
        out = out.when(size == n, grams(term, n))
    return F.array_distinct(out.otherwise(grams(term, q)))


def text_index(texts: DataFrame, key: str, q: int = GRAM_LENGTH) -> DataFrame:
    """Distinct ``(key, gram)`` rows: every gram of length 0 to ``q`` of every non-null text."""
    t = texts.where(F.col("text").isNotNull())
    return t.select(key, F.explode(text_grams(F.col("text"), q)).alias("gram")).distinct()


def gram_frequencies(index: DataFrame) -> DataFrame:
    """``(gram, df)``: in how many keys each gram of a ``text_index`` occurs."""
    return index.groupBy("gram").agg(F.count(F.lit(1)).alias("df"))


def substring_matches(terms: DataFrame, texts: DataFrame, key: str, q: int = GRAM_LENGTH,
                      index: DataFrame | None = None, freq: DataFrame | None = None) -> DataFrame:
    """Distinct ``(term, key)`` pairs where some text of ``key`` contains ``term`` literally.

    ``terms`` has a column ``term``; ``texts`` has ``key`` and ``text`` (one row
    per searchable field, already case-folded as the caller wants). Null texts
    never match. The key may be null; it is compared null-safely. ``index``
    is a prebuilt ``text_index`` of the same texts and ``freq`` its
    ``gram_frequencies``, if they are stored. Without them the grams are made
    where the texts are read, and each text is compared at once with the terms
    that its grams find, so that only true matches are shuffled.
    """
    t = texts.where(F.col("text").isNotNull()).select(key, "text")
    here = t.withColumn("gram", F.explode(text_grams(F.col("text"), q)))
    if freq is None:
        freq = gram_frequencies(here if index is None else index)

    probes = terms.select("term").distinct().select(
        "term", F.explode(term_grams(F.col("term"), q)).alias("gram")
    )
    rated = probes.join(freq, "gram", "left").select(
        "term", "gram", F.coalesce("df", F.lit(0)).alias("df")
    )
    chosen = rated.groupBy("term").agg(
        F.min_by("gram", F.struct("df", "gram")).alias("gram")
    )
    # Terms are far fewer than grams of texts, which so stay where they are, however common their gram.
    chosen = broadcast_if_small(chosen, TERM_LIMIT)
    if index is None:
        return here.join(chosen, "gram").where(F.col("text").contains(F.col("term"))).select("term", key).distinct()
    # One probe gram per term and distinct (key, gram) index rows: the pairs are unique.
    candidates = index.join(chosen, "gram").select("term", key)
    texts_r = t.withColumnRenamed(key, "_text_key")
    found = F.col(key).eqNullSafe(F.col("_text_key")) & F.col("text").contains(F.col("term"))
    return candidates.join(texts_r, found, "left_semi")
