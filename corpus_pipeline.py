"""Training corpus pipeline: documents in, packed training sequences out.

Each stage takes the session, the documents its predecessor kept and the folder of landed
tables. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import exact_dedup, jobs, langid, mixing, packing, simhash
from starmart.llm.staging import staged

#: Column with the key of a row while a stage decides.
ROW = "_row"


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language: null texts and texts without a letter."""
    found = langid.language_of(F.col("text"), jobs.language_model(jobs.read(spark, sf_dir, "documents")))
    scored = docs.select(F.struct("*").alias("doc"), found.alias("found"))
    return scored.where(F.col("found.lang_pred") != langid.UNKNOWN).select("doc.*")


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of every group of equal texts."""
    rows = _keyed(docs)
    found = exact_dedup.exact_groups(rows, id_col=ROW).where("group_size > 1")
    return _without(rows, _all_but_first(rows, found.select(F.col("id").alias(ROW), F.col("keep_id").alias("group"))))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of every group of near copies."""
    rows = _keyed(docs)
    found = simhash.near_duplicates(rows, id_col=ROW)
    return _without(rows, _all_but_first(rows, found.select(F.col("id").alias(ROW), F.col("component_id").alias("group"))))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics come closer to equal shares."""
    rows = _keyed(docs)
    drawn = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    found = mixing.mix(rows, mixing.corpus_columns(), id_col=ROW, drawn=drawn)
    return _without(rows, found.where("not sampled").select(F.col("id").alias(ROW)))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 2,048."""
    return packing.pack(docs, jobs.tokenizer_path()).withColumnRenamed("id", "doc_id")


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key for every row, stored, since document ids may repeat or be missing."""
    return staged(docs.withColumn(ROW, F.monotonically_increasing_id()), "rows")


def _all_but_first(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Keys of the rows in ``groups`` (key and group) but the one with the smallest document id of each."""
    members = staged(groups.join(rows.select(ROW, "doc_id"), ROW), "members")
    first = members.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW)).alias("first"))
    return members.select(ROW).join(first.select(f"first.{ROW}"), ROW, "left_anti")


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents of ``rows`` whose key is not in ``dropped``."""
    return rows.join(dropped, ROW, "left_anti").drop(ROW)


STAGES = [
    ("language identification", identified),
    ("exact de-duplication", without_copies),
    ("near de-duplication", without_near_copies),
    ("source mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
