"""Near-duplicate detection with 64-bit SimHash fingerprints."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from starmart.llm.components import connected_components
from starmart.llm.staging import staged

SEED = 42
BLOCK = 1 << 16
#: Pairs of the four two-byte blocks: two differing bytes leave at least one such pair untouched.
MASKS = [(0xFFFF << 16 * i) | (0xFFFF << 16 * j) for i in range(4) for j in range(i)]
#: A posting list up to this length is tallied pair by pair, a longer one by its one-bit neighbours.
PAIRED = 32


def simhash(text: str | None, width: int = 3) -> int:
    """Fingerprint of one text: bit by bit the majority over the hashes of its word shingles.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A text of
    fewer words than ``width`` is one shingle; one without words (or null) has
    fingerprint zero. A bit set in exactly half the hashes is zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(width))) if len(words) >= width else [words]
    n = max(1, len(words) - width + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, BLOCK):
        octets = hashes[i:i + BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, width: int = 3) -> Column:
    """:func:`simhash` of a column, as a signed bigint with the same bits."""
    @F.pandas_udf(LongType())
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.fromiter((simhash(t, width) for t in texts), np.uint64, len(texts)).view(np.int64))
    return hashed(text)


def near_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a, b`` that connect all rows of ``prints`` (``node, bits``) within ``max_bits`` bits.

    ``bits`` must not repeat and ``max_bits`` is at most 2. Fingerprints so close share
    at least six of eight bytes position by position. The index posts each
    fingerprint under its bytes at four positions at a time, since lists for a
    single byte would each hold 1/256 of the corpus; every pair that meets is then
    tallied over all eight positions and kept from six matches up, and its bits are
    compared. A long list, as a large group of near copies makes, is not paired up:
    any two of its fingerprints within two bits have a common neighbour one bit from
    both, so the members are linked to the smallest node at each neighbour.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    slots = F.array(*[F.struct(F.lit(i).alias("slot"), F.col("bits").bitwiseAND(F.lit(_signed(m))).alias("octets"))
                      for i, m in enumerate(MASKS)])
    posted = prints.where("node is not null").select("node", "bits", F.explode(slots).alias("p")).select(
        "node", "bits", "p.slot", "p.octets")
    shared = posted.groupBy("slot", "octets").agg(F.count("*").alias("size")).where("size > 1")
    lists = staged(posted.join(shared, ["slot", "octets"]), "postings")

    left = lists.where(F.col("size") <= PAIRED)
    right = left.select("slot", "octets", F.col("node").alias("b"), F.col("bits").alias("other"))
    differ = F.col("bits").bitwiseXOR(F.col("other"))
    matches = sum((differ.bitwiseAND(F.lit(_signed(0xFF << 8 * i))) == 0).cast("int") for i in range(8))
    paired = (left.join(right, ["slot", "octets"]).where(F.col("node") < F.col("b"))
              .where((matches >= 8 - max_bits) & (F.bit_count(differ) <= max_bits))
              .select(F.col("node").alias("a"), "b"))

    flips = [0] if max_bits == 0 else [0] + [1 << i for i in range(64)]
    crowd = lists.where(F.col("size") > PAIRED).select("node", "bits").distinct()
    beside = crowd.select("node", F.explode(
        F.array(*[F.col("bits").bitwiseXOR(F.lit(_signed(f))) for f in flips])).alias("near"))
    if max_bits == 1:  # two fingerprints beside a third may be two bits apart, unless it is one of them
        beside = beside.join(crowd.select(F.col("bits").alias("near")), "near", "left_semi")
    first = beside.groupBy("near").agg(F.min("node").alias("a"), F.count("*").alias("n")).where("n > 1")
    crowded = beside.join(first, "near").where("node <> a").select("a", F.col("node").alias("b"))
    return paired.unionByName(crowded).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = 3, max_bits: int = 2) -> DataFrame:
    """``id, bits, component_id`` for every row: its fingerprint and its group of near copies.

    Two documents are linked when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest id reachable over links, the document's own
    included. Equal texts always share a group, and so do all texts without words.
    Rows that repeat an id stay repeated. A row with a null id gets its fingerprint and
    the group of equal fingerprints, but links no others. Other columns are not read.
    """
    prints = staged(docs.select(F.col(id_col).cast("long").alias("id"),
                                fingerprint(F.col(text_col), width).alias("bits")), "simhash")
    nodes = staged(prints.groupBy("bits").agg(F.min("id").alias("node")), "prints")
    groups = connected_components(near_links(nodes, max_bits))
    found = staged(nodes.join(groups, "node", "left").select(
        "bits", F.coalesce("component", "node").alias("component_id")), "groups")
    return prints.join(found, "bits").select("id", "bits", "component_id")


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits
