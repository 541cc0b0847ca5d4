"""From raw documents to token ids, in five stages.

Each stage reads what the one before wrote.  Its result is a Parquet table in
the folder of ``spark.checkpoint.dir``, so a lost executor or a failed stage
costs that stage only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.chunked_bpe import encode_texts
from martwright.llm.decontamination import find_benchmark_copies
from martwright.llm.language_profiles import UNKNOWN, identify_languages
from martwright.llm.secret_ledger import ledger_path, redacted, scan_versions
from martwright.llm.similarity_join import near_copies
from martwright.operators.joins import sized_side
from martwright.runtime import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any language (no text or no letters); fill in missing languages."""
    found = identify_languages(docs, F.lit(True)).filter(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(COLUMNS)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    first = near_copies(docs).filter(F.col("doc_id") == F.col("component_id")).select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(COLUMNS)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the ``benchmark`` table."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = sized_side(find_benchmark_copies(docs, benchmark).select("doc_id").distinct(), materialize_first=True)
    return docs.join(found, "doc_id", "left_anti").select(COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by their kind."""
    versions = docs.select(F.col("doc_id").alias("path"), F.lit(0).alias("version"), "text")
    found = scan_versions(versions, ledger_path(spark)).filter(F.size("spans") > 0)
    found = sized_side(found.select(F.col("path").alias("doc_id"), "spans"), materialize_first=True)
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(redacted(F.col("text"), F.col("spans")))
    clean = docs.join(found, "doc_id", "left").withColumn("text", text)
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with their count."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encode_texts(docs.select("doc_id", "lang", "source", "text"), path, decode=False).drop("text")
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", keep_one_of_near_copies),
    ("benchmark_copies", drop_benchmark_copies),
    ("secrets", redact_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
