"""Exact de-duplication by progressive refinement: length, then prefix hash, then full hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.staging import staged

PREFIX = 256
#: Size of the filter that tells the second scan which texts may have a copy: 256 blocks of 4 KB.
FILTER_BLOCKS = 256
BLOCK_BITS = 32768


def one_space(text: Column) -> Column:
    """The text with every run of ASCII white space turned into one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 digest_all: bool = False) -> DataFrame:
    """``id, keep_id, group_size, kept, digest`` for every row of ``docs``.

    Texts are equal when they are the same after :func:`one_space`; of equal texts the
    smallest id stays. The first scan reads each text's length and the hash of its first
    characters. Only texts that share both go on: the second scan takes their full SHA-256
    and groups it. ``digest`` is null for texts ruled out earlier, unless ``digest_all`` asks
    for every text's digest. The surviving keys reach the second scan as a bitmap of 1 MB
    at any corpus size; a text let through by chance is hashed needlessly, never
    grouped wrongly. Null and empty texts are equal. Rows that repeat an id and text stay
    repeated, each counted in ``group_size``. Other columns are not read.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), one_space(F.col(text_col)).alias("body"))
    key = F.xxhash64(F.length("body"), F.substring("body", 1, PREFIX))
    spot = F.pmod(key, F.lit(FILTER_BLOCKS * BLOCK_BITS))
    shared = rows.select(F.length("body").alias("n"), key.alias("key"), spot.alias("spot")).groupBy(
        "n", "key", "spot").agg(F.count("*").alias("rows")).where("rows > 1")
    marks = staged(
        shared.groupBy(F.floor(F.col("spot") / BLOCK_BITS).cast("int").alias("block"))
        .agg(F.bitmap_construct_agg(F.col("spot") % BLOCK_BITS).alias("bits")), "shared-keys")

    bit = (spot % BLOCK_BITS).cast("int")
    octet = F.conv(F.hex(F.substring("bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = rows.select("id", "body", F.floor(spot / BLOCK_BITS).cast("int").alias("block"), bit.alias("bit")).join(
        F.broadcast(marks), "block", "left").select(
        "id", "body", F.coalesce(F.getbit(octet, F.col("bit") % 8) == 1, F.lit(False)).alias("survives"))
    digest = F.sha2("body", 256)
    hashed = staged(marked.select(
        "id", "survives", F.unhex(digest if digest_all else F.when(F.col("survives"), digest)).alias("digest")),
        "digests")
    groups = staged(hashed.where("survives").groupBy("digest").agg(
        F.min("id").alias("first"), F.count("*").alias("rows")).where("rows > 1"), "copies")
    # joined apart, so that the texts without a digest do not meet in one task
    lone = hashed.where("not survives").withColumns({"first": F.col("id"), "rows": F.lit(1).cast("long")})
    compared = hashed.where("survives").join(groups, "digest", "left").withColumn(
        "first", F.when(F.col("rows").isNull(), F.col("id")).otherwise(F.col("first")))
    return compared.unionByName(lone).select(
        "id", F.col("first").alias("keep_id"), F.coalesce("rows", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("id") == F.col("first"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("digest"))
