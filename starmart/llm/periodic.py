"""Periodic runs: passages whose words come round again and again at a fixed distance."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain, count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run shows its period at least so often.
TIMES = 3
#: Periods up to this one are found by comparing every word with the one so far behind it.
SHORT = 8
#: Words of several texts are searched together up to this number.
TOGETHER = 1 << 19
BASE = 0x9E3779B97F4A7C15 | 1
FOUND = "runs array<struct<start: bigint, length: bigint, period: bigint>>, n_words bigint, collapsed string"


def scales(longest: int) -> Iterator[tuple[int, int, int]]:
    """``gram, least, window`` of every scale a text of ``longest`` words needs.

    A scale finds periods from ``least`` to ``gram``. Grams are at least a period long, so inside a
    run equal grams lie whole periods apart; and the run is long enough to hold a ``window`` of
    grams twice, one period apart, so the smallest gram of the window is picked both times.
    """
    least = SHORT + 1
    while TIMES * least <= longest:
        gram = 4 * least // 3
        yield gram, least, (TIMES - 1) * least - gram + 1
        least = gram + 1


def slide(values: np.ndarray, width: int, pick: Callable) -> np.ndarray:
    """``pick`` (a minimum or maximum) over every ``width`` neighbouring values."""
    done = 1
    while 2 * done <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    return pick(values[:len(values) - (width - done)], values[width - done:]) if done < width else values


def minimizers(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions of the hashes that are the smallest of some window they lie in."""
    least = slide(hashes, window, np.minimum)
    edge = np.zeros(window - 1, hashes.dtype)
    return np.flatnonzero(slide(np.concatenate([edge, least, edge]), window, np.maximum) == hashes)


def _alike(a: np.ndarray, b: np.ndarray) -> int:
    """How many values agree before the first that differ."""
    at, step = 0, 64
    while at < len(a):
        differ = np.flatnonzero(a[at:at + step] != b[at:at + step])
        if len(differ):
            return at + int(differ[0])
        at, step = at + step, 4 * step
    return len(a)


def _short(words: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Every run with a period up to ``SHORT``, from direct comparison at each distance."""
    for period in range(1, min(SHORT, len(words) - 1) + 1):
        breaks = np.flatnonzero(words[period:] != words[:-period])
        breaks = np.concatenate([[-1], breaks, [len(words) - period]])
        gaps = np.diff(breaks) - 1 + period
        for i in np.flatnonzero(gaps >= max(least, TIMES * period)):
            yield int(breaks[i]) + 1, int(gaps[i]), period


def _long(words: np.ndarray, sizes: np.ndarray, least_length: int) -> Iterator[tuple[int, int, int]]:
    """Every run with a longer period, grown from pairs of equal minimizers; ``sizes`` fall."""
    ends = np.cumsum(sizes + 1)
    mixed = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(29)
    power = _powers(BASE, len(words))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed * power, dtype=np.uint64)])
    back = _powers(pow(BASE, -1, 1 << 64), len(words))
    for gram, least, window in scales(int(sizes[0])):
        upto = int(ends[np.searchsorted(-sizes, -TIMES * least, side="right") - 1])
        hashes = (sums[gram:upto + 1] - sums[:upto + 1 - gram]) * back[:upto + 1 - gram]
        picked = minimizers(hashes, window)
        picked = picked[np.argsort(hashes[picked], kind="stable")]
        gaps = np.diff(picked)
        seeds = np.flatnonzero((hashes[picked[1:]] == hashes[picked[:-1]]) & (gaps >= least) & (gaps <= gram))
        done: dict[int, int] = {}
        for period, at in sorted(zip(gaps[seeds].tolist(), picked[seeds].tolist())):
            if at < done.get(period, 0):
                continue
            after = _alike(words[at:len(words) - period], words[at + period:])
            before = _alike(words[:at][::-1], words[period:at + period][::-1])
            done[period] = at + after
            if before + after + period >= max(least_length, TIMES * period):
                yield at - before, before + after + period, period


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def find_runs(texts: list[list[bytes]], least: int = 24) -> list[list[tuple[int, int, int]]]:
    """``start, length, period`` of every run of each text, given as words, by start and period.

    A run is a stretch of at least ``least`` words and three periods that no neighbouring word
    extends. Its period is the smallest one: a multiple of a period is repeated over the very same
    stretch. Texts are joined with a separator of its own after each, which no run can cross.
    """
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    sizes = np.array([len(texts[i]) for i in order], np.int64)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if not len(sizes) or sizes[0] < least:
        return found
    number: defaultdict = defaultdict(count().__next__)
    joined = chain.from_iterable(chain(texts[i], [i]) for i in order)
    words = np.fromiter(map(number.__getitem__, joined), np.int64, int(sizes.sum()) + len(sizes))
    periods: dict[tuple[int, int], int] = {}
    for start, length, period in chain(_short(words, least), _long(words, sizes, least)):
        periods[start, length] = min(period, periods.get((start, length), period))
    starts = np.cumsum(sizes + 1) - sizes - 1
    for (start, length), period in periods.items():
        text = int(np.searchsorted(starts, start, side="right")) - 1
        found[order[text]].append((start - int(starts[text]), length, period))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, without those that a run repeats after its first period."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 24) -> DataFrame:
    """``id, runs, n_words, collapsed`` for every row: its runs and its text with each run told once.

    Words are stretches without ASCII white space, numbered from 0. ``runs`` holds start, length
    and smallest period of every run of at least ``least`` words and three periods. A word falls out of
    ``collapsed`` if any run holds it after its first period. Null and empty texts have no runs and an
    empty ``collapsed``; rows are judged one by one, so repeated rows and ids give equal results. Other
    columns are not read. A text is held by one task as a whole, in about 100 bytes a word.
    """
    @F.pandas_udf(FOUND)
    def searched(texts: pd.Series) -> pd.DataFrame:
        out, held, size = [], [], 0

        def flush() -> None:
            for words, runs in zip(held, find_runs(held, least)):
                spans = [{"start": s, "length": n, "period": p} for s, n, p in runs]
                out.append((spans, len(words), collapse(words, runs).decode("utf-8", "replace")))
            held.clear()

        for text in texts:
            held.append((text or "").encode("utf-8", "replace").split())
            size += len(held[-1])
            if size > TOGETHER:
                flush()
                size = 0
        flush()
        return pd.DataFrame(out, columns=["runs", "n_words", "collapsed"])

    return docs.select(F.col(id_col).alias("id"), searched(F.col(text_col)).alias("found")).select("id", "found.*")


def run_digest(runs: DataFrame) -> DataFrame:
    """One line for each row of :func:`periodic_runs`: the strongest run, and checksums of runs and text.

    ``start, length, period`` and ``exponent_milli`` (thousandths of length by period, rounded down)
    are those of the run with most repetitions; among equals the first, then the one with the shorter
    period. They are null without a run.
    """
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    best = F.reduce("runs", F.get("runs", F.lit(0)), lambda top, r: F.when(more(r, top), r).otherwise(top))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return runs.withColumn("best", best).select(
        "id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
