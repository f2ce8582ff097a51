"""Corpus jobs: each takes a session and the folder of landed tables and returns a DataFrame."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (exact_dedup, html_text, imatch, langid, licenses, mixing, packing, quality, search, simhash,
                          toxicity)

TOKENIZER = "word_bpe_49k.json"
#: DuckDB SQL with the result of :func:`benchmark_matches`.
BENCHMARK_MATCHES_SQL = Path(__file__).with_name("benchmark_matches.sql")


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_path(folder: str | None = None) -> str:
    """The word-level BPE file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest document id among its near copies."""
    found = simhash.near_duplicates(read(spark, source_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
                        "component_id")


def held_out() -> Column:
    """Whether a document is kept from training, by the checksum of its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2


def language_model(docs: DataFrame) -> langid.LanguageModel:
    return langid.train(docs.where(~held_out()))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read(spark, source_dir, "documents")
    return docs.select("doc_id", held_out().alias("held_out"),
                       langid.language_of(F.col("text"), language_model(docs)).alias("found")).select(
        "doc_id", "held_out", "found.*")


def exact_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document the one that stays of its equal texts, with the text's SHA-256."""
    found = exact_dedup.exact_groups(read(spark, source_dir, "documents"), digest_all=True)
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
                        F.col("digest").alias("text_sha256"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sampling probability of every document for an evener mix of sources, languages and topics."""
    return mixing.mix(read(spark, source_dir, "documents"), mixing.corpus_columns()).withColumnRenamed("id", "doc_id")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens."""
    return packing.pack(read(spark, source_dir, "documents"), tokenizer_path()).withColumnRenamed("id", "doc_id")


def fingerprint_edits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's fingerprint beside that of a half-exchanged copy and of the next document."""
    docs = read(spark, source_dir, "documents")
    return imatch.edit_resistance(docs, imatch.lexicon(docs)).withColumnRenamed("id", "doc_id")


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences that every document names."""
    return licenses.scan_licenses(read(spark, source_dir, "documents")).withColumnRenamed("id", "doc_id")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every landed web page."""
    return html_text.extract(read(spark, source_dir, "pages"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document and whether it is good enough to keep."""
    docs = read(spark, source_dir, "documents")
    stems = quality.insulting_stems(docs, read(spark, source_dir, "labels"))
    return quality.classify(docs, stems=stems).withColumnRenamed("id", "doc_id")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance that each document is toxic, learned from four fifths of the marked ones."""
    docs = read(spark, source_dir, "documents")
    apart = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    model = toxicity.train(docs, read(spark, source_dir, "labels").where(~apart))
    return toxicity.score(docs, model).withColumnRenamed("id", "doc_id").select(
        "doc_id", apart.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fifty documents that fit each benchmark item best."""
    return search.search(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))
