"""Quality classifier taught by heuristic labellers whose accuracies are estimated, not assumed."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.staging import staged

BUCKETS = 1 << 18
MEASURED = 9
SYMBOLS = b"#*$%&|~^<>{}[]=\\_@"
MARKS = SYMBOLS + b".,;:!?\"'()"
#: Bytes at the start of a word that stand for all its forms.
STEM = 5
NO_LETTERS = bytes(c for c in range(128) if not chr(c).isalpha())
#: Words that insult a person.
INSULTS = frozenset(w.encode() for w in (
    "clown creep disgusting dumb filth fool idiot jerk loser moron pathetic scum stupid trash vermin worthless").split())
#: Words of a stretch. Harmless words may begin like insults, so those known by their stem count where two stand in one.
STRETCH = 100
#: Words of a text that the scorer is taught with at most, which bounds the sample that the driver holds.
TAUGHT = 500
GOOD, BAD, UNSURE = "+", "-", "0"


@dataclass
class Measures:
    """What labellers and features look at, taken once from a text. Shares are of bytes or of words."""

    words: list[bytes]
    distinct: float  # distinct words, eased for length
    repeats: float  # words that repeat the one before
    common: float  # the most frequent word
    symbols: float
    odd_words: float  # words that end in a symbol
    letters: float
    capitals: float
    shouted: float  # words without a small letter
    cries: float  # exclamation marks for each word
    insults: Counter
    gathered: int  # most insults in one stretch


def measure(text: str | None, stems: frozenset[bytes] = frozenset()) -> Measures:
    """Measures of one text. Words with one of the ``stems`` count as insults too where they stand together;
    every stretch of the text is looked at, so that a long text hides none."""
    raw = (text or "").encode("utf-8", "replace")
    low = raw.lower()
    words, size = low.split(), max(1, len(raw))
    n = max(1, len(words))
    plain = low.translate(None, MARKS).split()
    known = [i for i, w in enumerate(plain) if w in INSULTS]
    alike = [i for i, w in enumerate(plain) if w[:STEM] in stems] if stems else []
    close = [b - a < STRETCH for a, b in zip(alike, alike[1:])]
    hits = sorted({*known, *(i for i, before, after in zip(alike, [False, *close], [*close, False]) if before or after)})
    symbols = size - len(raw.translate(None, SYMBOLS)) if raw else 0
    return Measures(
        words, len(set(words)) / n ** 0.9, sum(map(eq, words, words[1:])) / n,
        max(Counter(words).values(), default=0) / n,
        symbols / size, sum(w[-1] in SYMBOLS for w in words) / n if symbols else 0.0,
        len(raw.translate(None, NO_LETTERS)) / size, _changed(raw, low) / size,
        sum(w.isupper() and len(w) > 1 for w in raw.split()) / n, raw.count(b"!") / n,
        Counter(plain[i] for i in hits), _gathered(hits))


def _gathered(places: list[int]) -> int:
    """The most of the sorted ``places`` that lie within one stretch."""
    first, most = 0, 0
    for n, place in enumerate(places, 1):
        while place - places[first] >= STRETCH:
            first += 1
        most = max(most, n - first)
    return most


def _changed(a: bytes, b: bytes) -> int:
    return int((np.frombuffer(a, np.uint8) != np.frombuffer(b, np.uint8)).sum())


def _vote(bad: bool, good: bool) -> str:
    return BAD if bad else GOOD if good else UNSURE


#: Labellers by what they judge. Those of one aspect overlap; a good text is good in every aspect.
LABELLERS: dict[str, list[Callable[[Measures], str]]] = {
    "repetition": [
        lambda m: _vote(m.distinct < 0.8, m.distinct > 0.95),
        lambda m: _vote(m.repeats > 0.1, m.repeats < 0.03),
        lambda m: _vote(len(m.words) > 10 and m.common > 0.2, m.common < 0.15),
    ],
    "symbols": [
        lambda m: _vote(m.symbols > 0.03, m.symbols < 0.01),
        lambda m: _vote(m.odd_words > 0.2, m.odd_words < 0.05),
        lambda m: _vote(m.letters < 0.72, m.letters > 0.78),
    ],
    "shouting": [
        lambda m: _vote(m.capitals > 0.4, m.capitals < 0.15),
        lambda m: _vote(m.shouted > 0.4, m.shouted < 0.1),
        lambda m: _vote(m.cries > 0.3, m.cries < 0.05),
    ],
    "tone": [  # how many insults, how many kinds, how close together; a single one is no sign of a bad text
        lambda m: _vote(m.insults.total() > 1, m.insults.total() < 2),
        lambda m: _vote(len(m.insults) > 1, not m.insults),
        lambda m: _vote(m.gathered > 1, m.gathered < 2),
    ],
}


def votes(m: Measures) -> str:
    """One character per labeller, in the order of ``LABELLERS``."""
    return "".join(judge(m) for some in LABELLERS.values() for judge in some)


def estimate(patterns: dict[str, int], rounds: int = 100) -> dict[str, float]:
    """Probability that a text is good, for every pattern of votes, by expectation-maximisation.

    Each labeller has its own chances of voting good, bad or nothing on good and on bad
    texts. They start from the majority's opinion and are re-estimated from the posteriors
    of all patterns until nothing moves, so a labeller that contradicts the others loses weight.
    """
    keys = sorted(patterns)
    if not keys:
        return {}
    counts = np.array([patterns[k] for k in keys], float)
    cast = np.array([[(v == GOOD, v == BAD, v == UNSURE) for v in k] for k in keys], float)
    good = np.array([(1 + k.count(GOOD)) / (2 + k.count(GOOD) + 4 * k.count(BAD)) for k in keys])
    for _ in range(rounds):
        chances, prior = [], []
        for share in (good, 1 - good):
            weight = counts * share
            table = np.einsum("p,pjv->jv", weight, cast) + 0.5
            chances.append(np.log(table / table.sum(axis=1, keepdims=True)))
            prior.append(np.log((weight.sum() + 1) / (counts.sum() + 2)))
        odds = (prior[1] + np.einsum("pjv,jv->p", cast, chances[1])) - (prior[0] + np.einsum("pjv,jv->p", cast, chances[0]))
        new = 1 / (1 + np.exp(np.clip(odds, -50, 50)))
        if np.abs(new - good).max() < 1e-6:
            break
        good = new
    return dict(zip(keys, good.tolist()))


def features(m: Measures) -> np.ndarray:
    """Hashed features of a text: the coarse values of its measures, then its distinct words.

    Insults count among the measures alone, so that one of them does not speak against a text by itself.
    """
    shape = [b"distinct %d" % (m.distinct * 5), b"repeats %d" % (m.repeats * 20), b"common %d" % (m.common * 10),
             b"symbols %d" % (m.symbols * 50), b"odd %d" % (m.odd_words * 10), b"letters %d" % (m.letters * 20),
             b"capitals %d" % (m.capitals * 10), b"cries %d" % (min(1, m.cries) * 10),
             b"insults %d" % (min(3, m.insults.total()) if m.insults.total() > 1 else 0)]
    return np.fromiter((zlib.crc32(x) % BUCKETS for x in [
        *shape, *(w for w in set(m.words) if w.translate(None, MARKS) not in m.insults)]), np.int64)


def emphasis(x: np.ndarray) -> np.ndarray:
    """Values of the features: 1 for each measure, while all words together have length 1."""
    value = np.full(len(x), 1 / np.sqrt(max(1, len(x) - MEASURED)))
    value[:MEASURED] = 1
    return value


def fit(rows: list[np.ndarray], targets: np.ndarray, passes: int = 6, rate: float = 0.3) -> np.ndarray:
    """Weights of a logistic scorer over hashed features, learned one text at a time."""
    weight, seen = np.zeros(BUCKETS), np.full(BUCKETS, 1e-3)
    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            x = rows[i]
            slope = (score(x, weight) - targets[i]) * emphasis(x)
            seen[x] += slope * slope
            weight[x] -= rate * slope / np.sqrt(seen[x])
    return weight


def score(x: np.ndarray, weight: np.ndarray) -> float:
    return float(1 / (1 + np.exp(-np.clip(weight[x] @ emphasis(x), -50, 50))))


def insulting_stems(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    toxic_col: str = "toxic", per_class: int = 5000, least: int = 10,
                    lift: float = 10.0) -> frozenset[bytes]:
    """Stems of words that insult, in any language, learned from texts that people marked.

    ``labels`` gives ids and whether their text is toxic (0 or 1; nulls are ignored). About
    ``per_class`` toxic and as many other texts are read, chosen by a hash of the id, which
    bounds the cost at any corpus size. A stem counts once for each pair of a preceding word
    and a word, so that copies of a text add nothing. It is insulting if it has at least
    ``least`` such pairs in toxic texts and is ``lift`` times as frequent there as elsewhere.
    """
    marked = labels.where(F.col(id_col).isNotNull() & F.col(toxic_col).isNotNull()).groupBy(
        F.col(id_col).alias("id")).agg(F.max(F.col(toxic_col).cast("int")).alias("toxic"))
    sizes = {r.toxic: r.n for r in marked.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not sizes.get(1) or not sizes.get(0):
        return frozenset()
    share = F.when(F.col("toxic") == 1, per_class / sizes[1]).otherwise(per_class / sizes[0])
    chosen = marked.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20))

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = set()
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = text.encode("utf-8", "replace").lower().translate(None, MARKS).split()
                seen.update(zip(repeat(toxic), words, words[1:]))
            yield pd.DataFrame(list(seen), columns=["toxic", "before", "word"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    counts = staged(
        texts.join(F.broadcast(chosen), "id").select("text", "toxic")
        .mapInPandas(pairs, "toxic int, before binary, word binary").distinct()
        .groupBy(F.substring("word", 1, STEM).alias("stem"))
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("other")), "stems")
    total = counts.agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).first()
    if not total.toxic or not total.other:
        return frozenset()
    found = counts.where((F.col("toxic") >= least) & (
        F.col("toxic") / total.toxic >= lift * (F.col("other") + 1) / total.other))
    return frozenset(bytes(r.stem) for r in found.select("stem").collect())


def classify(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = 20_000,
             threshold: float = 0.5, stems: frozenset[bytes] = frozenset()) -> DataFrame:
    """``id, score, posterior, votes, kept`` for every row: how good its text is.

    The labellers vote on every text; their accuracies come from how all votes in the corpus
    agree, for form and tone apart, and ``posterior`` is the chance that both are good. The
    posteriors of about ``sample`` texts, chosen by a hash of the text, teach a linear
    scorer over hashed features, which gives every text its ``score``; texts below
    ``threshold`` are not ``kept``. No text needs a label; ``stems`` adds insults learned by
    :func:`insulting_stems` to the English ones known here. Null and empty texts count as empty. Only the number of
    texts per pattern of votes (a few thousand at most) and the sample, with up to ``TAUGHT`` words a text, reach the driver.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    @F.pandas_udf("string")
    def voted(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: votes(measure(t, stems)))

    counted = {r.votes: r.n for r in rows.select(voted("text").alias("votes")).groupBy("votes").agg(
        F.count("*").alias("n")).collect()}
    posterior, start = dict.fromkeys(counted, 1.0), 0
    for judges in LABELLERS.values():
        part = slice(start, start := start + len(judges))
        some: Counter = Counter()
        for pattern, n in counted.items():
            some[pattern[part]] += n
        chance = estimate(some)
        posterior = {pattern: p * chance[pattern[part]] for pattern, p in posterior.items()}

    share = min(1.0, sample / max(1, sum(counted.values())))

    @F.pandas_udf("votes string, features array<bigint>")
    def described(texts: pd.Series) -> pd.DataFrame:
        found = [measure(t, stems) for t in texts]
        return pd.DataFrame({"votes": [votes(m) for m in found], "features": [features(m)[:MEASURED + TAUGHT] for m in found]})

    taught = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20)).select(
        described("text").alias("d")).select("d.*").toPandas()
    weight = fit(list(taught["features"]), taught["votes"].map(posterior).to_numpy(float))
    shared = spark.sparkContext.broadcast((weight, posterior))

    @F.pandas_udf("score double, posterior double, votes string")
    def judged(texts: pd.Series) -> pd.DataFrame:
        learned, known = shared.value
        found = [(m, votes(m)) for m in (measure(t, stems) for t in texts)]
        return pd.DataFrame([(score(features(m), learned), known.get(v), v) for m, v in found],
                            columns=["score", "posterior", "votes"])

    return rows.select("id", judged("text").alias("judged")).select("id", "judged.*").withColumn(
        "kept", F.col("score") >= threshold)
