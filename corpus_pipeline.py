"""A corpus pipeline over the table ``documents``: keep texts in known
languages, keep one document of each near-duplicate group, mask secrets, mix
the sources to their target weights, and encode the result as token ids.

Each stage is written as Parquet under the shared folder and read again, so a
later stage never repeats an earlier one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitflow.llm import byte_bpe, language_id, near_duplicates, secret_scan, source_mix
from hitflow.llm.text_arrays import small_batches
from hitflow.session import materialize, new_run_dir

# A text whose best language scores lower is not in any known language.
LEAST_LANGUAGE_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without letters and texts in no known language."""
    small_batches(spark)
    guess = language_id.predicted_language(F.col("text"), language_id.train(docs))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), guess.alias("guess"))
    return rows.where((F.col("guess.lang") != language_id.UNKNOWN)
                      & (F.col("guess.score") >= LEAST_LANGUAGE_SCORE)).select("doc.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of texts that share 80 % of their five-word
    shingles: the one with the smallest doc_id, or any where ids repeat or are null."""
    rows, ids = docs.agg(F.count(F.lit(1)), F.count_distinct("doc_id")).first()
    key, keyed = "doc_id", docs
    if ids < rows:
        key, keyed = "_key", materialize(docs.withColumn("_key", F.monotonically_increasing_id()))
    groups = near_duplicates.near_duplicate_components(keyed.select(F.col(key).alias("doc_id"), "text"))
    dropped = groups.where("not kept").select(F.col("doc_id").alias(key)).distinct()
    return keyed.join(dropped, key, "left_anti").select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks secrets in the texts and counts their characters anew."""
    ledger = materialize(secret_scan.scan_unseen(docs))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), "text")
    clean = secret_scan.masked(F.col("doc.text"), F.col("spans"))
    return (secret_scan.findings(rows, ledger).withColumn("clean", clean)
            .select(F.col("doc").withField("text", F.col("clean")).alias("doc"), "spans", "clean")
            .select(F.when(F.size("spans") > 0, F.col("doc").withField(
                "n_chars", F.length("clean").cast(docs.schema["n_chars"].dataType)))
                .otherwise(F.col("doc")).alias("doc")).select("doc.*"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes each source near its target number of words; documents of sources
    that need more words are repeated."""
    return source_mix.mixed_documents(docs)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, and whether they decode to the same text."""
    small_batches(spark)
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokens = byte_bpe.encoded(F.col("text"), rank_file)
    return docs.select("doc_id", "source", "text", tokens.alias("tokens")).select(
        "doc_id", "source", F.col("tokens.ids").alias("token_ids"), F.size("tokens.ids").alias("n_tokens"),
        (F.col("tokens.decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("round_trip"))


STAGES = [
    ("language_id", known_language),
    ("near_duplicates", without_near_duplicates),
    ("secret_scan", without_secrets),
    ("source_mix", mixed_sources),
    ("byte_bpe", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
