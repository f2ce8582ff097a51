"""Packing tokenised documents into fixed windows by best-fit decreasing."""

from __future__ import annotations

import re
import zlib
from collections import Counter, deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm.staging import staged

PIECES = ("id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "task int, nth bigint")
#: Parts remembered at a time, about 200 MB of them.
KNOWN_PARTS = 1_000_000
TOGETHER = 128
#: Latin letters in UTF-8, and ASCII signs other than the apostrophe.
LETTER, SIGN = rb"(?:[a-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])", rb"[!-&(-/:-@\[-`{-~]"
LETTERS = re.compile(LETTER + rb"+")
#: Signs that end a word, right after a letter.
ENDING = re.compile(SIGN + rb"(?:(?<=[a-z].)|(?<=\xc3[\x80-\x96\x98-\xb6\xb8-\xbf].))" + SIGN + rb"*+(?=[ \t-\r]|\Z)")
_encoders: dict[str, WordEncoder] = {}


class WordEncoder:
    """Token ids of texts, from a tokenizer file, remembering the ids of words already met.

    For tokenizers that ignore case, carry nothing across ASCII white space nor between a run of
    letters and the ASCII signs after it, and mark the last token of a run with ``</w>``. The
    ids of a text are then those of its parts in a row, and new parts are learned many at a time.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.last = np.array([(self.tokenizer.id_to_token(i) or "").endswith("</w>")
                              for i in range(self.tokenizer.get_vocab_size())])
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        for at in range(0, len(texts), TOGETHER):
            raw = [text.encode("utf-8", "replace") for text in texts[at:at + TOGETHER]]
            # special tokens heed case and may end in signs
            split = [r.split() if b"<|" in r else ENDING.sub(rb" \g<0>", r.lower()).split() for r in raw]
            if len(self.known) > KNOWN_PARTS:
                self.known.clear()
            self.learn(set().union(*split).difference(self.known))
            for parts in split:
                yield np.frombuffer(b"".join(map(self.known.__getitem__, parts)), "<u4")

    def learn(self, parts: set[bytes]) -> None:
        runs = [part for part in parts if LETTERS.fullmatch(part)]
        ids = self.ids(b" ".join(runs))
        ends = (4 * np.flatnonzero(self.last[ids]) + 4).tolist()
        raw = ids.tobytes()
        self.known.update(zip(runs, map(raw.__getitem__, map(slice, [0, *ends], ends)), strict=True))
        self.known.update((part, self.ids(part).tobytes()) for part in parts.difference(runs))

    def ids(self, text: bytes) -> np.ndarray:
        return np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, "<u4")


def cut(docs: DataFrame, tokenizer_path: str, window: int, end_id: int,
        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: every document's ids cut into full windows and a remainder.

    ``nth`` numbers the pieces of one length within the task that made them.
    """
    def tokenise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoders.setdefault(tokenizer_path, None) or WordEncoder(tokenizer_path)
        _encoders[tokenizer_path] = encoder
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc, ids in zip(batch["id"], encoder.encode([t or "" for t in batch["text"]])):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for start in range(0, len(ids), window):
                    piece = ids[start:start + window]
                    rows.append((doc, start, len(piece), zlib.crc32(piece), len(ids), task, seen[len(piece)]))
                    seen[len(piece)] += 1
            yield pd.DataFrame(rows, columns=["id", "start", "length", "ids_crc32", "doc_tokens", "task", "nth"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInPandas(
        tokenise, PIECES)


class TightestFit:
    """Segment tree over remaining capacities: finds the smallest one in use that still fits."""

    def __init__(self, window: int):
        self.size = 1 << window.bit_length()
        self.open = [0] * (2 * self.size)

    def add(self, capacity: int, windows: int) -> None:
        at = capacity + self.size
        while at:
            self.open[at] += windows
            at //= 2

    def find(self, length: int) -> int | None:
        at = length + self.size
        if not self.open[at]:
            while at > 1 and (at % 2 or not self.open[at + 1]):
                at //= 2
            if at <= 1:
                return None
            at += 1
            while at < self.size:
                at = 2 * at if self.open[2 * at] else 2 * at + 1
        return at - self.size


def plan(lengths: dict[int, int], window: int) -> pd.DataFrame:
    """Best-fit decreasing over all pieces at once, given how many there are of each length.

    Returns runs: pieces ``first`` up to ``first + n`` of a length go to as many successive
    windows from ``sequence`` on, at ``offset``. Pieces of one length are alike, so whole
    runs are placed at a time; the plan's size depends on the window, not the corpus.
    """
    tree, fitting = TightestFit(window), {c: deque() for c in range(window + 1)}
    runs, opened = [], 0
    for length in sorted(lengths, reverse=True):
        placed, left = 0, lengths[length]
        while left:
            capacity = tree.find(length)
            if capacity is None:
                fresh = max(1, left // (window // length))
                fitting[capacity := window].append((opened, fresh))
                tree.add(window, fresh)
                opened += fresh
            sequence, free = fitting[capacity].popleft()
            n = min(free, left)
            if n < free:
                fitting[capacity].appendleft((sequence + n, free - n))
            tree.add(capacity, -n)
            if capacity > length:
                fitting[capacity - length].append((sequence, n))
                tree.add(capacity - length, n)
            runs.append((length, placed, n, sequence, window - capacity))
            placed, left = placed + n, left - n
    return pd.DataFrame(runs, columns=["length", "first", "n", "sequence", "offset"], dtype="int64")


def pack(docs: DataFrame, tokenizer_path: str, window: int = 2048, end_id: int = 1,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every token of ``docs`` in a window: one row per piece of a document.

    A document is its token ids and ``end_id``; a null text counts as empty and is
    ``end_id`` alone. Documents longer than the window are first cut into full windows.
    Columns: ``id``, ``start`` (the document's tokens before the piece), ``length``,
    ``ids_crc32`` (of the ids as little-endian 32-bit numbers), ``doc_tokens``,
    ``sequence_id``, ``offset`` (the piece's place in its window, without gaps from 0).
    Rows that repeat an id are packed each on their own. Other columns are not read.

    Only the number of pieces of each length (at most ``window`` rows) reaches the
    driver, which plans the windows; each piece then finds its place from its rank
    among the pieces of its length.
    """
    pieces = staged(cut(docs, tokenizer_path, window, end_id, id_col, text_col), "pieces")
    made = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = staged(made.select("length", "task", "n", (F.sum("n").over(
        Window.partitionBy("length").orderBy("task")) - F.col("n")).alias("before")), "ranks")
    lengths = {r.length: r.n for r in before.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = plan(lengths, window).sort_values(["length", "first"])
    size, first, sequence, offset = (runs[c].to_numpy() for c in ("length", "first", "sequence", "offset"))
    start_of = {k: int(v) for k, v in zip(*np.unique(size, return_index=True))}
    end_of = {k: start_of[k] + int(n) for k, n in zip(*np.unique(size, return_counts=True))}

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out, ranks = np.zeros((2, len(length)), np.int64), rank.to_numpy()
        for k, rows in length.groupby(length).indices.items():
            lo, hi = start_of[k], end_of[k]
            run = lo + np.searchsorted(first[lo:hi], ranks[rows], side="right") - 1
            out[0, rows] = sequence[run] + ranks[rows] - first[run]
            out[1, rows] = offset[run]
        return pd.DataFrame({"sequence_id": out[0], "offset": out[1]})

    ranked = pieces.join(before.select("length", "task", "before"), ["length", "task"]).withColumn(
        "at", place("length", F.col("nth") + F.col("before")))
    return ranked.select("id", "start", "length", "ids_crc32", "doc_tokens", "at.sequence_id", "at.offset")
