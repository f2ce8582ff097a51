"""Language identification by expectation-maximisation over character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 15
SIZE = 4
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")


@dataclass
class LanguageModel:
    """Log-likelihood of every n-gram bucket under every language, and the languages' shares."""

    languages: list[str]
    log_likelihood: np.ndarray  # buckets x languages
    log_prior: np.ndarray


def ngrams(text: str) -> np.ndarray:
    """Buckets of the text's character 4-grams, letters only, with word borders."""
    points = np.frombuffer((" " + text.lower() + " ").encode("utf-32-le", "surrogatepass"), "<u4")
    letter = (points > 0xBF) | ((points > 0x60) & (points < 0x7B))
    points = np.where(letter, points, 32).astype(np.uint64)
    points = points[np.append(True, letter[1:] | letter[:-1])]  # one space between words
    n = len(points) - SIZE + 1
    mixed = np.zeros(max(0, n), np.uint64)
    for k in range(SIZE if n > 0 else 0):
        mixed = (mixed ^ points[k:n + k]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return ((mixed >> np.uint64(7)) % np.uint64(BUCKETS)).astype(np.int64)


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
          docs_per_language: int = 5000) -> LanguageModel:
    """Learn n-gram likelihoods from rows whose text and language are known.

    Rows with a null in either column are ignored. Of a language with more than
    ``docs_per_language`` texts, about that many are read, chosen by a hash of the text;
    this bound is what keeps training cheap at any corpus size.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "text is not null and lang is not null")
    sizes = {r.lang: r.n for r in labelled.where(F.col(lang_col).isNotNull()).groupBy(
        F.col(lang_col).alias("lang")).agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0))
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, docs_per_language / n))])
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                seen.setdefault(lang, np.zeros(BUCKETS, np.int64))
                seen[lang] += np.bincount(ngrams(text), minlength=BUCKETS)
        for lang, counts in seen.items():
            used = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "bucket": used, "n": counts[used]})

    table = chosen.mapInPandas(count, "lang string, bucket int, n bigint").groupBy("lang", "bucket").agg(
        F.sum("n").alias("n")).toPandas()  # at most one row for each language and bucket
    counts = np.full((BUCKETS, len(languages)), 0.1)
    column = {lang: i for i, lang in enumerate(languages)}
    np.add.at(counts, (table["bucket"].to_numpy(int), table["lang"].map(column).to_numpy(int)), table["n"].to_numpy(float))
    prior = np.array([sizes[x] for x in languages], float)
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32), np.log(prior / prior.sum()))


def mixture(log_p: np.ndarray, counts: np.ndarray, start: np.ndarray,
            rounds: int = 50) -> tuple[np.ndarray, float]:
    """Language shares that best explain the n-grams, and the log-likelihood they reach."""
    top = log_p.max(axis=1)
    p, share, total = np.exp(log_p - top[:, None]), start / start.sum(), counts.sum()
    for _ in range(rounds):
        new = share * ((counts / (p @ share)) @ p) / total
        done = np.abs(new - share).max() < 2e-3
        share = new
        if done:
            break
    return share, float(counts @ (np.log(p @ share) + top))


def identify(text: str | None, model: LanguageModel, penalty: float = 4.0) -> tuple[str, float, str]:
    """Main language of a text, its share of the text, and the whole set of languages found.

    The set grows from the single best language, largest share first, for as long as
    each further language raises the log-likelihood by more than ``penalty`` times the
    logarithm of the number of n-grams.
    """
    if not text or not model.languages or not LETTER.search(text):
        return UNKNOWN, 0.0, ""
    grams = np.bincount(ngrams(text), minlength=1)
    used = np.flatnonzero(grams != 0)
    if not len(used):
        return model.languages[int(model.log_prior.argmax())], float(np.exp(model.log_prior.max())), ""
    counts, log_p = grams[used].astype(np.float32), model.log_likelihood[used]
    alone = counts @ log_p
    best = int((alone + model.log_prior).argmax())
    cost = penalty * np.log(counts.sum() + 1)
    chosen, share, reached = [best], np.ones(1), alone[best]
    lean = np.full(len(alone), 0.1)
    lean[best] = len(alone)
    full, ceiling = mixture(log_p, counts, lean)
    if ceiling - reached > cost:  # no set can explain more than all languages together
        for extra in [i for i in np.argsort(-full) if i != best]:
            wider = [*chosen, int(extra)]
            shares, likely = mixture(log_p[:, wider], counts, full[wider] + 1e-6)
            if likely - reached <= cost:
                break
            chosen, share, reached = wider, shares, likely
    order = np.argsort(-share, kind="stable")
    main = chosen[order[0]]
    certain = share[order[0]]
    if len(chosen) == 1:  # how sure the text is of this language rather than another
        odds = alone + model.log_prior
        certain = 1 / np.exp(np.minimum(odds - odds[best], 0)).sum()
    return model.languages[main], float(min(1.0, certain)), ",".join(model.languages[chosen[i]] for i in order)


def language_of(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang_pred``, ``score`` and ``languages`` for a text column.

    ``lang_pred`` is the language with the largest share of the text and ``score`` that
    share, or for a text in one language the probability that it is this one;
    ``languages`` lists the whole set, largest share first. A null text and one
    without a letter get ``und``, score 0 and no languages.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, languages string")
    def identified(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([identify(t, shared.value) for t in texts], columns=["lang_pred", "score", "languages"])
    return identified(text)
