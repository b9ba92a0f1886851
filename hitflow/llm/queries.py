"""Corpus jobs over a folder of tables: each takes (spark, base_dir), applies
one operator to its whole table and returns one row per document (or match)."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitflow.llm import (byte_bpe, language_id, near_duplicates, personal_data, repeated_text, resampling,
                         secret_scan, source_mix, toxicity, vector_codes, vector_index)
from hitflow.llm.samples import labelled_sample
from hitflow.llm.text_arrays import small_batches
from hitflow.session import materialize, new_run_dir


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def _share(doc_id: str, parts: int):
    """A repeatable part number of each document, null for a null doc_id."""
    return F.crc32(F.col(doc_id).cast("string")) % parts


def document_secrets(spark: SparkSession, base_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Secrets in every document: counts by base rule, a digest of the base
    spans and all spans as text. With the ``ledger_dir`` of an earlier run, only
    contents and rules that it lacks are scanned; by default a new one is kept."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    ledger = secret_scan.scan_into(docs, ledger_dir or new_run_dir(spark, "secret_ledger"))
    found = secret_scan.findings(docs, ledger)
    base = F.filter("spans", lambda s: s["rank"] < len(secret_scan.BASE_RULES))
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[number(r.kind).alias(f"n_{r.kind}") for r in secret_scan.BASE_RULES],
        F.sha2(secret_scan.span_text(base), 256).alias("base_sha256"),
        secret_scan.span_text(F.col("spans")).alias("spans"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of the documents is
    held out from training to measure accuracy."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(_share("doc_id", 4) == 2, F.lit(False))
    model = language_id.train(docs.where((_share("doc_id", 4) != 2)))
    return (docs.select("doc_id", held_out.alias("held_out"),
                        language_id.predicted_language(F.col("text"), model).alias("guess"))
            .select("doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score"))


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of documents on four-word shingles."""
    return near_duplicates.near_duplicate_components(table(spark, base_dir, "documents"), width=4, percent=80)


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix of sources weighted 5, 2, 1 takes."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text", "source")
    return source_mix.planned_copies(docs).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its token ids and of the
    bytes they decode to."""
    small_batches(spark)
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = table(spark, base_dir, "documents")
    return docs.select("doc_id", byte_bpe.encoded(F.col("text"), rank_file).alias("x")).select(
        "doc_id", F.size("x.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("x.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("x.decoded", 256).alias("decoded_sha256"))


def document_resampling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Half of all documents, drawn towards those labelled as good. The target
    model is fitted on about 20,000 of these."""
    good = table(spark, base_dir, "labels").where("quality = 1 and doc_id is not null").select("doc_id", "quality")
    target = labelled_sample(good.distinct(), "quality", 20_000).select("doc_id", F.lit(True).alias("is_target"))
    docs = table(spark, base_dir, "documents").select("doc_id", "text").join(F.broadcast(target), "doc_id", "left")
    return resampling.resampled(docs, share=0.5)


def similar_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    vectors = table(spark, base_dir, "embeddings")
    return vector_index.nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity score of every document; a fifth of the documents is held
    out from training to measure accuracy."""
    docs = table(spark, base_dir, "documents")
    held_out = F.coalesce(_share("doc_id", 5) == 0, F.lit(False))
    model = toxicity.train(docs, table(spark, base_dir, "labels").where(_share("doc_id", 5) != 0))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many bytes of every document repeat an earlier passage of 100 bytes
    or more, and a digest of the bytes that remain."""
    cut = repeated_text.without_repeats(table(spark, base_dir, "documents"), length=100)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


# Tables of up to this many groups may be sent to every executor.
MOST_BROADCAST_GROUPS = 100_000


def embedding_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The code of every finite embedding in hexadecimal, what it loses and what
    its label loses as a whole, and a digest of the codebooks behind the codes."""
    coded, codebooks = vector_codes.vector_codes(table(spark, base_dir, "embeddings"))
    coded = materialize(coded)
    by_label = materialize(coded.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error")))
    if by_label.count() <= MOST_BROADCAST_GROUPS:
        by_label = F.broadcast(by_label)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the spans
    found by pattern, and all spans with those of revealing words as text."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    found = personal_data.personal_data(docs).select("doc_id", "spans")
    kinds = [k.name for k in personal_data.KINDS]
    entities = F.filter("spans", lambda s: s["kind"].isin(kinds))
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[number(k).alias(f"n_{k}") for k in kinds],
                        F.sha2(personal_data.span_text(entities), 256).alias("base_sha256"),
                        personal_data.span_text(F.col("spans")).alias("spans"))
