"""I-Match document fingerprints over randomised subsets of a mid-frequency lexicon."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Everything in ASCII but letters and digits parts terms.
PARTING = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
#: At the five levels a subset takes one term in 4, 16, 64, 256 and 1,024: one suits each text length.
LEVELS = (1 << 14, 1 << 12, 1 << 10, 1 << 8, 1 << 6)
SUBSETS = 48
SALTS = np.array([xxhash.xxh64_intdigest(b"subset", j) for j in range(SUBSETS)], np.uint64)
HELD_TERMS = 300_000
FIRST = -(1 << 63)
EDITED = ("id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def terms(text: str | None) -> set[bytes]:
    """Distinct terms of a text: runs of letters, digits and non-ASCII characters, A-Z lower-cased."""
    return set((text or "").encode("utf-8", "replace").lower().translate(PARTING).split())


def lexicon(docs: DataFrame, text_col: str = "text", low: float = 0.001, high: float = 0.05) -> dict[bytes, int]:
    """Hash of every term that occurs in a share of ``low`` to ``high`` of all documents.

    These shares bound the inverse document frequency from both sides. All documents
    are counted; at most (mean number of distinct terms) / ``low`` terms can reach the
    lower bound, whatever the size of the corpus, so the lexicon fits every worker.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                held.update(terms(text))
                if len(held) > HELD_TERMS:
                    yield pd.DataFrame({"term": list(held), "n": list(held.values())})
                    held.clear()
        yield pd.DataFrame({"term": list(held), "n": list(held.values())})

    total = docs.count()
    counted = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "term binary, n bigint")
    band = counted.groupBy("term").agg(F.sum("n").alias("n")).where(
        F.col("n").between(max(2, low * total), high * total)).select("term")
    return {bytes(r.term): xxhash.xxh64_intdigest(bytes(r.term)) for r in band.toLocalIterator()}


def fingerprint(text: str | None, known: dict[bytes, int]) -> bytes:
    """One byte for each lexicon subset: a hash of the text's terms in it, or 0 if there are none.

    The distinct terms inside the frequency band are sorted by their hash; each subset
    hashes those that belong to it. A text with no term in the band uses all its terms.
    """
    found = terms(text)
    held = [known[t] for t in known.keys() & found] or [xxhash.xxh64_intdigest(t) for t in found]
    held = np.sort(np.array(held, np.uint64))
    mixed = (held[:, None] ^ SALTS) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(48)
    out = bytearray(len(LEVELS) * SUBSETS)
    for level, share in enumerate(LEVELS):
        member = (mixed < share).T
        for j in np.flatnonzero(member.any(axis=1)):
            out[level * SUBSETS + j] = 1 + zlib.crc32(held[member[j]]) % 255
    return bytes(out)


def likeness(a: bytes, b: bytes) -> float:
    """Share of subsets on which two fingerprints agree, from 0 to 1.

    It is read from the densest level where a good part of the subsets hold no term of either
    text, and the sparser ones; there it follows the share of common terms. Equal fingerprints give 1.
    """
    if a == b:
        return 1.0
    left, right = (np.frombuffer(x, np.uint8).reshape(len(LEVELS), SUBSETS) for x in (a, b))
    used = (left | right) > 0
    filled = used.sum(axis=1)
    fits = np.flatnonzero(filled <= 0.6 * SUBSETS)
    level = fits[0] if len(fits) else len(LEVELS) - 1
    return float(((left == right) & used)[level:].sum() / max(1, filled[level:].sum()))


def edited(text: str, following: str) -> str:
    """The text with its last half replaced by the start of another."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def beside_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows ``id, text, guest`` dealt and sorted so that a document's next one follows it.

    The next document is the one with the next lower id; after the last comes the first.
    Ids are cut into ranges of about equal size, and the row that opens a range is
    repeated as a ``guest`` at the end of the range before it.
    """
    spark = docs.sparkSession
    place = F.coalesce(F.col(id_col).cast("long"), F.lit(FIRST))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    marks = docs.select(place.alias("place")).approxQuantile("place", [i / ranges for i in range(1, ranges)], 0.1 / ranges)
    cuts = F.array(*[F.lit(x) for x in sorted({int(m) for m in marks})]).cast("array<bigint>")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), place.alias("place"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn(
        "part", F.size(F.filter(cuts, lambda c: c <= F.col("place"))))
    heads = [(r.place, r.part) for r in rows.groupBy("part").agg(F.max("place").alias("place")).orderBy("part").collect()]
    before = [(place, part) for (place, _), (_, part) in zip(heads, heads[1:] + heads[:1])]
    guests = spark.createDataFrame(before, "place bigint, host int")
    spots = F.filter(F.array(F.struct("part", F.lit(False).alias("guest")), F.struct(
        F.col("host").alias("part"), F.lit(True).alias("guest"))), lambda x: x["part"].isNotNull())
    return (rows.join(F.broadcast(guests), "place", "left")
            .select("id", "place", "text", F.explode(spots).alias("spot")).select("id", "place", "text", "spot.*")
            .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "part")
            .sortWithinPartitions("part", "guest", F.desc("place"), "text").select("id", "text", "guest"))


def fingerprints(docs: DataFrame, known: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, fingerprint`` for every row, the fingerprint as binary; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    @F.pandas_udf("binary")
    def printed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: fingerprint(t, shared.value))
    return docs.select(F.col(id_col).cast("long").alias("id"), printed(F.col(text_col)).alias("fingerprint"))


def edit_resistance(docs: DataFrame, known: dict[bytes, int], id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """How far fingerprints hold when half of a text is exchanged, for every row of ``docs``.

    The edited text is a document's first half followed by as much of the next document's
    start. ``near_edited`` and ``near_next`` tell how alike its fingerprint is to the
    edited text's and to the next document's. A null text counts as empty; a single
    document is its own next one; rows with equal ids follow each other in text order and
    a null id comes last.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            out = []
            for doc, text, guest in zip(batch["id"].astype("Int64"), batch["text"], batch["guest"]):
                own = fingerprint(text, shared.value)
                if last:
                    changed = edited(last[1], text)
                    other = fingerprint(changed, shared.value)
                    out.append((last[0], len(last[1]), hashlib.sha256(changed.encode("utf-8", "replace")).hexdigest(),
                                last[2].hex(), other.hex(), likeness(last[2], other), likeness(last[2], own)))
                last = None if guest else (doc, text, own)
            yield pd.DataFrame(out, columns=EDITED.replace(",", "").split()[::2])

    return beside_next(docs, id_col, text_col).mapInPandas(compare, EDITED)
