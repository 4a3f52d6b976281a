"""The corpus operators applied to the tables of a folder, with production settings.

Every job takes ``(spark, folder)`` and returns one row per document, page or
query, derived from what the operator itself returns.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateview.llm import (
    bpe, compression, decontaminate, language, linedup, neardup, neighbours, passages, pii, quality, rules, warc, whitening,
)
from plateview.llm.pii_examples import examples_with_spans
from plateview.session import broadcast_if_small, join_null_safe, scratch_path

RANKS_FILE = "byte_bpe_50k.tiktoken"
LEAST_QUALITY = 0.3
EXAMPLES = 150


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def ranks_path(tokenizer_dir: str | None = None) -> str:
    """Where the BPE ranks lie: in ``tokenizer_dir``, or else the folder TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every text to BPE tokens and decode them again, with digests of both.

    Gives the token count and SHA-256 hashes of the ids (in decimal, joined by
    spaces) and of the decoded bytes, so that two tokeniser versions can be
    compared without shipping the tokens.
    """
    path = ranks_path()
    docs = read(spark, folder, "documents").select("doc_id", "text")
    tokens = bpe.decode(bpe.encode(docs, path).drop("text"), path)
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def remainder(column: str, modulus: int) -> Column:
    """CRC-32 of an id's decimal text modulo a number: folds that don't change between runs."""
    return F.crc32(F.col(column).cast("string")) % modulus


def detect_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document, from a model fitted on three quarters of the labelled ones.

    ``held_out`` marks the quarter that the model never saw, to measure it on.
    """
    docs = read(spark, folder, "documents")
    fold = remainder("doc_id", 4)
    model = language.fit(docs.where(fold != 2))
    found = language.identify(docs.select("doc_id", "text"), model, keep_text=False)
    return found.select("doc_id", (fold == 2).alias("held_out"), "lang_pred", "score", "languages")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives in the shared scratch folder and list the records read back.

    Pages whose HTML equals that of a page with a smaller id become revisits of it.
    """
    pages = read(spark, folder, "pages").select(
        "page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")
    )
    target = scratch_path(spark, "archives")
    warc.write_archives(warc.mark_revisits(pages, "page_id", "payload"), target, "page_id", "url", "payload")
    records = warc.read_archives(spark, target)
    full = F.col("record_type") == "response"
    return records.select(
        F.col("record_id").cast("long").alias("page_id"),
        F.when(full, F.length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(full, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
        "problem",
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share four fifths of their distinct four-word shingles."""
    return neardup.group_copies(read(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item, its similarity and its place."""
    found = decontaminate.find_leaks(
        read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "benchmark"), keep_text=False
    )
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def fit_quality(spark: SparkSession, folder: str) -> quality.QualityModel:
    """The quality model fitted on labelled documents outside the held-out fifth."""
    labels = read(spark, folder, "labels").where(remainder("doc_id", 5) != 0)
    return quality.fit(read(spark, folder, "documents"), labels)


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, from 0 to 1; ``held_out`` marks those whose labels the model never saw."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    scored = quality.score(docs, fit_quality(spark, folder), keep_text=False)
    return scored.select(
        "doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"), "bad_lines",
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors for each vector whose id is divisible by 100."""
    vectors = read(spark, folder, "embeddings")
    return neighbours.search(vectors, vectors.where("vec_id % 100 = 0"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All links between lines of the corpus that are alike, and the first of each group of equal lines."""
    return linedup.find_links(read(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in passages of 200 bytes that occur again, with a digest of the rest."""
    cut = passages.remove_passages(read(spark, folder, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans as ``kind:start:end``.

    The field is trained on a small labelled table, which has forms that the
    fixed patterns miss, and on EXAMPLES documents with digits or an @, taken by
    a hash of their id and labelled by the patterns.
    """
    docs = read(spark, folder, "documents").select("doc_id", "text")
    # Ids are chosen first, so that no task sends more than the texts that are used.
    chosen = docs.where(F.col("text").rlike("[0-9@]")).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES)
    examples = sorted(r.text for r in docs.join(F.broadcast(chosen.distinct()), "doc_id").collect() if r.text)
    field = pii.fit([*examples_with_spans(), *((text, pii.pattern_spans(text)) for text in examples)])
    found = pii.find(docs, field, keep_text=False)
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.filter(F.concat("base", "added"), lambda s: s["kind"] == kind)
    ordered = F.concat(*[F.array_sort(of_kind(kind)) for kind in pii.KINDS])
    return found.select(
        "doc_id", *[count(kind) for kind in pii.KINDS],
        F.sha2(written("base"), 256).alias("base_sha256"), written(ordered).alias("spans"),
    )


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The counts that quality rules look at for every document, and whether it is kept.

    ``base_failed`` marks texts that are too short or repeat themselves; of the
    others, those go that the learned score finds too poor.
    """
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = rules.fit(docs, read(spark, folder, "labels"))
    return rules.measure(docs, model, keep_text=False).withColumns({"base_failed": rules.too_poor(), "kept": rules.passes()})


def whiten_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The whitened components of every embedding, one row for each component."""
    out = whitening.whiten(read(spark, folder, "embeddings").select("vec_id", "embedding"))
    return out.select("vec_id", "n", "deviation", F.posexplode("whitened").alias("place", "whitened"), "explained", "identity_error").select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "whitened", F.col("explained")[F.col("place")].alias("explained"), "identity_error",
    )


def compress_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's code, its error and the error of all with the same label, with a digest of the codebooks."""
    coded, books = compression.compress(read(spark, folder, "embeddings").select("vec_id", "embedding", "label"))
    path = scratch_path(spark, "codes")
    coded.write.parquet(path)
    coded = spark.read.parquet(path)
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()
    code = F.lower(F.array_join(F.transform("code", lambda c: F.lpad(F.hex(c), 2, "0")), ""))
    return join_null_safe(coded, broadcast_if_small(by_label), ["label"]).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"),
    )
