"""Ranked lexical search through bit-sliced Bloom signatures, exact for every document."""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.imatch import PARTING
from starmart.llm.staging import staged

PROBES = 6
#: Signature bits for each term, at least; a signature's size is the next power of two.
BITS = 20
#: A block of signatures is closed when it holds so many bits.
BLOCK = 1 << 23
#: Documents whose bounds are computed together.
CHUNK = 256
#: Least occurrences of the bands 1, 2, 3-4, 5-8, 9-16, ...; a term is entered once for each band it reaches.
BANDS = [1, 2] + [(1 << j) + 1 for j in range(1, 32)]
SALTS = [np.uint64(xxhash.xxh64_intdigest(b"band", b) | 1) for b in range(len(BANDS))]
BLOCKS = "bits int, ids array<bigint>, keys array<bigint>, sizes array<bigint>, slices binary, held array<bigint>"
NO_ID = -(1 << 63)


def terms(text: str | None) -> list[bytes]:
    """Terms of a text in order: runs of letters, digits and non-ASCII characters, A-Z lower-cased."""
    return (text or "").encode("utf-8", "replace").lower().translate(PARTING).split()


@dataclass
class Items:
    """What is searched for: ids, the distinct terms of all items, and each item's positions in them."""

    ids: list[int | None]
    terms: list[bytes]
    members: list[np.ndarray]


@dataclass
class Weights:
    """Figures of the whole corpus: documents with a term, terms in all, and each asked term's weight."""

    documents: int
    length: int
    weight: np.ndarray

    def dampers(self, sizes: np.ndarray) -> np.ndarray:
        """What a document's size adds below the line: 50, and 50 more for each mean size."""
        return 50 + (50 * sizes * self.documents) // self.length


def part(times, dampers):
    """Part of a term's weight that a document earns by holding the term so many times, in millionths."""
    return (1_000_000_000 * times) // (1000 * times + 20 * dampers)


def ask(queries: DataFrame, id_col: str = "item_id", text_col: str = "text") -> Items:
    """The items of ``queries``, which must fit the driver; texts that share an id are one item."""
    found: dict[int | None, set[bytes]] = defaultdict(set)
    for r in queries.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).distinct().toLocalIterator():
        found[r.id].update(terms(r.text))
    found = {i: some for i, some in found.items() if some}
    known = sorted(set().union(*found.values()))
    place = {t: i for i, t in enumerate(known)}
    return Items(list(found), known, [np.array(sorted(map(place.get, some)), np.int64) for some in found.values()])


class _Hashes(dict):
    def __missing__(self, term: bytes) -> int:
        self[term] = out = xxhash.xxh64_intdigest(term)
        return out


def _probes(hashes: np.ndarray, band: int, bits: int) -> np.ndarray:
    """Bit positions of terms in signatures of ``bits`` bits: one column for each probe."""
    mixed = hashes * SALTS[band]
    mixed ^= mixed >> np.uint64(31)
    step = (mixed >> np.uint64(32)) | np.uint64(1)
    return (mixed[:, None] + step[:, None] * np.arange(PROBES, dtype=np.uint64)) & np.uint64(bits - 1)


def index(docs: DataFrame, asked: list[bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Blocks of signatures of all documents with a term.

    A signature is a Bloom filter over a document's terms, each entered once for every band of occurrences it
    reaches. Documents whose signatures have one size form blocks, stored by bit position: ``slices`` holds for every
    position one bit for each document. ``keys`` are hashes of the texts. ``held`` (one row a task, without
    documents) counts how many documents hold each of the ``asked`` terms.
    """
    place = {t: i for i, t in enumerate(asked)}

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: dict[int, list] = defaultdict(list)
        held = np.zeros(len(asked), np.int64)

        def closed(bits: int) -> tuple:
            rows = waiting.pop(bits)
            table = np.zeros((bits, -(-len(rows) // 8) * 8), bool)
            for column, row in enumerate(rows):
                table[row[3], column] = True
            ids, keys, sizes = (np.array([r[i] for r in rows], np.int64) for i in range(3))
            return bits, ids, keys, sizes, np.packbits(table, axis=1).tobytes(), None

        for batch in batches:
            out, hashes = [], _Hashes()
            for doc, key, text in zip(batch["id"], batch["key"], batch["text"]):
                counts = Counter(terms(text))
                if not counts:
                    continue
                held[[place[t] for t in place.keys() & counts.keys()]] += 1
                marks = np.fromiter(map(hashes.__getitem__, counts), np.uint64, len(counts))
                times = np.fromiter(counts.values(), np.int64, len(counts))
                reached = []
                for band, low in enumerate(BANDS):
                    if not len(marks := marks[times >= low]):
                        break
                    times = times[times >= low]
                    reached.append((band, marks))
                bits = max(64, 1 << (BITS * sum(len(m) for _, m in reached) - 1).bit_length())
                spots = np.concatenate([_probes(m, band, bits).ravel() for band, m in reached])
                waiting[bits].append((doc, key, counts.total(), np.unique(spots).astype(np.int32)))
                if len(waiting[bits]) * bits >= BLOCK:
                    out.append(closed(bits))
            yield pd.DataFrame(out, columns=COLUMNS)
        yield pd.DataFrame([*(closed(bits) for bits in list(waiting)), (0, [], [], [], b"", held)], columns=COLUMNS)

    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.xxhash64(text_col).alias("key"),
                       F.col(text_col).alias("text")).where("text is not null")
    return rows.mapInPandas(build, BLOCKS)


COLUMNS = ["bits", "ids", "keys", "sizes", "slices", "held"]


def weigh(blocks: DataFrame, items: Items) -> Weights:
    """Corpus figures from the index: every document counts."""
    documents, length = blocks.select(F.sum(F.size("ids")), F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).na.fill(0).first()
    counts = {r.i: r.n for r in blocks.where("held is not null").select(F.posexplode("held").alias("i", "n"))
              .groupBy("i").agg(F.sum("n").alias("n")).collect()}
    weight = [floor(1000 * log((2 * documents + 2) / (2 * counts.get(i, 0) + 1))) for i in range(len(items.terms))]
    return Weights(documents, length, np.array(weight, np.int64))


def bounds(block, items: Items, weights: Weights) -> Iterator[tuple[int, np.ndarray]]:
    """For stretches of a block's documents: where it starts, and the most each item (row) can score there.

    The slices of a term's probes, taken together, tell which documents may hold it; none that holds it
    is missed. The same for higher bands bounds how often. A term thus earns at least what it is worth.
    """
    slices = np.frombuffer(block.slices, np.uint8).reshape(block.bits, -1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, items.terms), np.uint64, len(items.terms))
    probes = [_probes(hashes, 0, block.bits)]
    sizes = np.asarray(block.sizes, np.int64)
    dampers = weights.dampers(sizes)
    for start in range(0, len(sizes), CHUNK):
        some = slices[:, start // 8:(start + CHUNK) // 8]
        n = min(CHUNK, len(sizes) - start)
        term, doc = np.nonzero(np.unpackbits(np.bitwise_and.reduce(some[probes[0]], axis=1), axis=1)[:, :n])
        most, alive = np.ones(len(term), np.int64), np.arange(len(term))
        for band in range(1, len(BANDS)):
            if len(probes) == band:
                probes.append(_probes(hashes, band, block.bits))
            spots, column = probes[band][term[alive]], doc[alive]
            bits = np.bitwise_and.reduce(some[spots, column[:, None] >> 3], axis=1) >> (7 - (column & 7)) & 1
            alive = alive[bits > 0]
            if not len(alive):
                break
            most[alive] = BANDS[band + 1] - 1 if band + 1 < len(BANDS) else sizes.max()
        worth = np.zeros((len(items.terms), n))
        worth[term, doc] = weights.weight[term] * part(np.minimum(most, sizes[start + doc]), dampers[start + doc])
        yield start, np.stack([worth[some].sum(axis=0) for some in items.members])


def most_promising(blocks: DataFrame, items: Items, weights: Weights, depth: int) -> DataFrame:
    """``id, key, items``: for every item, documents with the highest bounds, ``depth`` at most."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = np.zeros((len(items.ids), depth))
        refs = np.zeros((2, len(items.ids), depth), np.int64)
        for batch in batches:
            for block in batch.itertuples():
                for start, most in bounds(block, items, weights):
                    both = np.concatenate([best, most], axis=1)
                    top = np.argpartition(-both, depth - 1, axis=1)[:, :depth]
                    best = np.take_along_axis(both, top, axis=1)
                    here = [np.broadcast_to(np.asarray(x[start:start + CHUNK], np.int64), most.shape) for x in (block.ids, block.keys)]
                    refs = np.stack([np.take_along_axis(np.concatenate([r, h], axis=1), top, axis=1) for r, h in zip(refs, here)])
        item, column = np.nonzero(best > 0)
        yield pd.DataFrame({"item": item, "most": best[item, column], "id": refs[0, item, column], "key": refs[1, item, column]})

    found = blocks.where("bits > 0").mapInPandas(search, "item int, most double, id bigint, key bigint")
    order = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("most"), "id"))
    return found.withColumn("n", order).where(F.col("n") <= depth).groupBy("id", "key").agg(F.collect_set("item").alias("items"))


def not_excluded(blocks: DataFrame, items: Items, weights: Weights, least: np.ndarray) -> DataFrame:
    """``id, key, items``: every document that may score ``least`` or more for an item."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for block in batch.itertuples():
                for start, most in bounds(block, items, weights):
                    doc, item = np.nonzero((most >= least[:, None]).T)
                    first = np.flatnonzero(np.diff(doc, prepend=-1))
                    out += [(block.ids[start + doc[i]], block.keys[start + doc[i]], some)
                            for i, some in zip(first, np.split(item, first[1:]))]
            yield pd.DataFrame(out, columns=["id", "key", "items"])

    # a row that stands twice in the corpus must not be joined twice to each of its copies
    return blocks.where("bits > 0").mapInPandas(search, "id bigint, key bigint, items array<int>").groupBy(
        "id", "key").agg(F.first("items").alias("items"))


def rescore(docs: DataFrame, candidates: DataFrame, items: Items, weights: Weights, depth: int,
            id_col: str, text_col: str) -> DataFrame:
    """``item, id, score``: exact scores of the candidates from their texts, the best ``depth`` of each task."""
    weight = weights.weight.tolist()
    asked = [[(items.terms[i], weight[i]) for i in some.tolist()] for some in items.members]

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[int, list] = defaultdict(list)
        for batch in batches:
            for doc, text, some in zip(batch["id"], batch["text"], batch["items"]):
                counts = Counter(terms(text))
                damper = int(weights.dampers(counts.total()))
                parts = {t: part(n, damper) for t, n in counts.items()}
                for item in some:
                    entry = (sum(w * parts[t] for t, w in asked[item] if t in parts), doc != NO_ID, -doc)
                    heapq.heappush(best[item], entry) if len(best[item]) < depth else heapq.heappushpop(best[item], entry)
        rows = [(item, -doc, total) for item, found in best.items() for total, _, doc in found if total > 0]
        yield pd.DataFrame(rows, columns=["item", "id", "score"])

    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.xxhash64(text_col).alias("key"),
                        F.col(text_col).alias("text"))
    return texts.join(candidates, ["id", "key"]).select("id", "text", "items").mapInPandas(
        score, "item int, id bigint, score bigint")


def search(docs: DataFrame, queries: DataFrame, depth: int = 50, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", query_col: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``depth`` best documents for every item of ``queries``.

    An item's terms add up, once each: the rarer a term, and the more of the document it makes up, the more it
    counts. Scores are whole numbers; equal ones rank by ascending id, null ids last. All documents compete. The index gives every document the
    most it can score; the documents with the highest bounds are scored first, and the score then reached
    by the last place excludes all documents that are bound to stay below. The others are scored from their whole texts.

    Items without a term, null texts and documents that share no term with an item give no rows. Every row of
    ``docs`` is a document, so repeated rows rank beside each other. Rows of ``queries`` that share an id are one item.
    Broadcast are the items' terms and the ``depth`` documents per item that are scored first; ``queries`` bounds both.
    """
    spark = docs.sparkSession
    items = ask(queries, item_col, query_col)
    empty = spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    if not items.ids:
        return empty
    blocks = staged(index(docs, items.terms, id_col, text_col), "signatures")
    weights = weigh(blocks, items)
    if not weights.length:
        return empty
    first = F.broadcast(staged(most_promising(blocks, items, weights, depth), "promising"))
    ranked = Window.partitionBy("item").orderBy(F.desc("score"), F.col("id") == NO_ID, "id")
    reached = {r.item: r.score for r in rescore(docs, first, items, weights, depth, id_col, text_col)
               .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") == depth).collect()}
    least = np.array([reached.get(i, 1) for i in range(len(items.ids))], float)
    rest = staged(not_excluded(blocks, items, weights, least), "candidates")
    found = rescore(docs, rest, items, weights, depth, id_col, text_col).withColumn(
        "rank", F.row_number().over(ranked)).where(F.col("rank") <= depth)
    names = F.array(*[F.lit(i).cast("long") for i in items.ids])
    return found.select(F.get(names, F.col("item")).alias("item_id"), "rank",
                        F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "score")
