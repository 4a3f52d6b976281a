"""Which languages a text is written in, and in what proportions.

Every word gets a likelihood in each language from counts of three-byte
n-grams. Expectation-maximisation then estimates the share of each language
among a document's words. Starting from all languages, the one with the
smallest share is dropped as long as the penalised likelihood (BIC) doesn't
fall, which leaves the set of languages that the document really needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateview.llm.arrow import add_columns, text_runs
from plateview.llm.shingles import lower_accents

UNDETERMINED = "und"
BUCKETS = 1 << 16
STEPS = 6

_BYTES = np.arange(256)
# Letters keep their byte (A-Z in lower case, all bytes of other characters); the rest becomes a space.
_FOLD = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_FOLD[(_BYTES < 65) | ((_BYTES > 90) & (_BYTES < 97)) | ((_BYTES > 122) & (_BYTES < 128))] = 32


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of n-gram buckets, one column for each language."""

    languages: tuple[str, ...]
    scores: np.ndarray


def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Folded bytes of some texts and, for each byte, the bucket of the n-gram that ends there."""
    folded = _FOLD[lower_accents(data)]
    wide = np.concatenate([np.full(2, 32, np.uint32), folded.astype(np.uint32)])
    code = wide[2:] | wide[1:-1] << 8 | wide[:-2] << 16
    starts = offsets[:-1][np.diff(offsets) > 0]
    code[starts] = code[starts] & 0xFF | 0x202000
    second = starts[starts + 1 < len(code)] + 1
    code[second] = code[second] & 0xFFFF | 0x200000
    return folded, (code * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(np.int64)


def fit(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Count the n-grams of every labelled text on the executors.

    Rows whose text or language is null are left out. What reaches the driver
    is one number for each language and bucket, whatever the size of the corpus.
    Without any labelled row the model knows no language, and every text gets
    ``und``.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names, codes = np.unique(np.array(batch.column(1).to_pylist(), object), return_inverse=True)
            for first, offsets, data in text_runs(batch.column(0)):
                folded, bucket = grams(data, offsets)
                own = np.repeat(codes[first : first + len(offsets) - 1], np.diff(offsets))
                seen = np.bincount(own[folded != 32] * BUCKETS + bucket[folded != 32], minlength=len(names) * BUCKETS)
                for name, row in zip(names, seen.reshape(-1, BUCKETS)):
                    totals[name] = totals.get(name, 0) + row
        for name, row in totals.items():
            used = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(used), pa.string()), pa.array(used), pa.array(row[used])], ["lang", "bucket", "n"]
            )

    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    counts = (
        labelled.mapInArrow(count, "lang string, bucket long, n long")
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = tuple(sorted(counts["lang"].unique()))
    table = np.full((BUCKETS, len(languages)), 0.5)
    table[counts["bucket"], [languages.index(x) for x in counts["lang"]]] += counts["n"]
    return LanguageModel(languages, np.log(table / table.sum(0)).astype(np.float32))


def shares(likelihood: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The share of each language in some documents.

    ``likelihood`` has a row for each word, scaled to at most 1, and
    ``firsts`` the first row of each document, all of which have words.
    """
    words = np.diff(np.append(firsts, len(likelihood)))
    owner = np.repeat(np.arange(len(firsts)), words)

    def maximise(share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        for _ in range(STEPS):
            part = likelihood * share[owner]
            total = part.sum(1, keepdims=True)
            share = np.add.reduceat(part / np.maximum(total, 1e-30), firsts) / words[:, None]
        fitted = np.log(np.maximum((likelihood * share[owner]).sum(1), 1e-30))
        return share, np.add.reduceat(fitted, firsts) - 0.5 * np.log(words + 1) * (share > 0).sum(1)

    best, value = maximise(np.full((len(firsts), likelihood.shape[1]), 1 / likelihood.shape[1]))
    open_ = (best > 0).sum(1) > 1
    while open_.any():
        fewer = best.copy()
        fewer[np.arange(len(best)), np.where(best > 0, best, 2).argmin(1)] = 0
        fewer = np.where(open_[:, None], fewer / np.maximum(fewer.sum(1, keepdims=True), 1e-30), best)
        fewer, other = maximise(fewer)
        open_ &= other >= value
        best[open_], value[open_] = fewer[open_], other[open_]
        open_ &= (best > 0).sum(1) > 1
    return best


def text_shares(column: pa.Array, model: LanguageModel) -> np.ndarray:
    """A row of language shares for each text; all zero where a text has no words."""
    found = np.zeros((len(column), len(model.languages)))
    if not model.languages:
        return found
    for first, offsets, data in text_runs(column):
        folded, bucket = grams(data, offsets)
        letter = folded != 32
        begins = letter.copy()
        begins[1:] &= ~letter[:-1]
        inner = offsets[:-1][np.diff(offsets) > 0]
        begins[inner] = letter[inner]
        places = np.flatnonzero(letter)
        begin = np.flatnonzero(begins[places])
        if not len(begin):
            continue
        word = np.add.reduceat(model.scores[bucket[places]], begin)
        likelihood = np.exp(word - word.max(1, keepdims=True))
        owner = np.searchsorted(offsets, places[begin], "right") - 1
        firsts = np.flatnonzero(np.diff(owner, prepend=-1))
        found[first + owner[firsts]] = shares(likelihood, firsts)
    return found


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``languages`` to each document.

    ``languages`` lists the languages found with their shares of the words,
    largest first (ties in alphabetical order); ``lang_pred`` is the first and
    ``score`` its share. A text that is null or has no letters gets ``und``, a
    score of 0 and an empty list.
    """
    def make(column: pa.Array) -> list[pa.Array]:
        found = text_shares(column, model)
        order = np.argsort(-found, axis=1, kind="stable")
        listed = [
            [{"lang": model.languages[k], "share": float(row[k])} for k in ranks if row[k] > 0]
            for row, ranks in zip(found, order)
        ]
        kind = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))
        return [pa.array(listed, kind)]

    found = add_columns(docs.withColumn("_lettered", F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))),
                        text, "languages array<struct<lang string, share double>>", make, keep_text)
    listed = F.when(F.col("_lettered"), F.col("languages")).otherwise(F.array().cast("array<struct<lang string, share double>>"))
    return (
        found.withColumn("languages", listed)
        .withColumn("lang_pred", F.coalesce(F.try_element_at("languages", F.lit(1))["lang"], F.lit(UNDETERMINED)))
        .withColumn("score", F.coalesce(F.try_element_at("languages", F.lit(1))["share"], F.lit(0.0)))
        .drop("_lettered")
    )
