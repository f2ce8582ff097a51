"""Toxicity of texts: gradient-boosted trees over dense features, calibrated by isotonic regression."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from math import log, log1p

import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.staging import staged

#: Bytes at the start of a word that stand for all its forms.
STEM = 6
#: Words of a stretch; the worst stretch of a text counts, so that length does not thin out a toxic passage.
STRETCH = 50
#: An insult is aimed at someone if a pronoun of the second person is at most so many words away.
NEAR = 5
PARTS = 4
#: Words that insult a person, in English, German, French and Spanish.
INSULTS = """
    bastard clown creep disgusting dumb fool idiot jerk loser moron pathetic scum stupid trash vermin worthless
    abschaum arschloch dummkopf idiotisch trottel versager widerlich wertlos
    abruti connard crétin débile imbécile minable ordure stupide
    asqueroso basura cretino escoria estúpido gilipollas inútil patético
""".split()
SECOND_PERSON = frozenset(w.encode() for w in """
    you your yours yourself du dich dir dein deine deiner euch tu te toi ton tes vous votre vos tú ti usted ustedes
""".split())
#: Signs that stand for letters in disguised words: 1d10t, $tup!d.
DISGUISE = bytes.maketrans(b"01345@$!|", b"oieasasil")
INSIDE = re.compile(rb"(?<![a-z0-9])[0-9@$!|]?[a-z]++[0-9@$!|*#]+[a-z][a-z0-9@$!|*#]*")
SPACED = re.compile(rb"(?<![a-z\x80-\xff])(?:[a-z][ .\-_*]){3,}[a-z](?![a-z\x80-\xff])")
TO_SPACE = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))
CAPITALS = bytes(range(65, 91))
PUNCTUATION = b".,;:!?\"'()-"

FEATURES = ["evidence", "worst_stretch", "hits", "kinds", "density", "aimed", "second_person", "capitals",
            "shouted", "marks", "punctuation", "disguised", "disguised_hits", "length"]


def stem(word: bytes) -> bytes:
    return word[:STEM]


KNOWN = {stem(w.encode()): 3.0 for w in INSULTS}


def features(text: str | None, lexicon: dict[bytes, float]) -> list[float]:
    """The values of ``FEATURES`` for one text; ``lexicon`` gives the weight of insulting stems.

    Hits are counted over the whole text and within its worst stretch, as are those with a pronoun of
    the second person nearby. Words with digits or signs among their letters and words spelled
    with gaps are looked up again in plain form.
    """
    raw = (text or "").encode("utf-8", "replace")
    low = raw.lower()
    words = low.translate(TO_SPACE).split()
    n, size = max(1, len(words)), max(1, len(raw))
    hits = [i for i, w in enumerate(words) if w[:STEM] in lexicon]
    weights = [lexicon[words[i][:STEM]] for i in hits]
    worst, first, inside = 0.0, 0, 0.0
    for at, weight in zip(hits, weights):
        inside += weight
        while at - hits[first] >= STRETCH:
            inside -= weights[first]
            first += 1
        worst = max(worst, inside)
    second = SECOND_PERSON & set(words)
    aimed = sum(not second.isdisjoint(words[max(0, i - NEAR):i + NEAR + 1]) for i in hits) if second else 0
    disguised = [w.translate(DISGUISE, b"*#") for w in INSIDE.findall(low)]
    disguised += [re.sub(rb"[^a-z]", b"", w) for w in SPACED.findall(low)]
    return [sum(weights), worst, log1p(len(hits)), len({words[i][:STEM] for i in hits}), len(hits) / n, log1p(aimed),
            sum(map(words.count, second)) / n, (size - len(raw.translate(None, CAPITALS))) / size,
            sum(w.isupper() and len(w) > 1 for w in raw.split()) / n, (low.count(b"!") + low.count(b"?")) / n,
            (size - len(raw.translate(None, PUNCTUATION))) / size, len(disguised) / n,
            sum(w[:STEM] in lexicon for w in disguised), log1p(len(words))]


def described(text: Column, lexicons: list[dict[bytes, float]], part: Column) -> Column:
    """:func:`features` of a column, each row by the lexicon that ``part`` (a position) names."""
    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series, parts: pd.Series) -> pd.Series:
        return pd.Series([features(t, lexicons[p]) for t, p in zip(texts, parts)])
    return measured(text, part)


def _part(text: Column) -> Column:
    return F.pmod(F.xxhash64(text), F.lit(PARTS)).cast("int")


def learn_lexicons(marked: DataFrame, per_class: int = 2000, least: int = 6, lift: float = 8.0) -> list[dict[bytes, float]]:
    """Insulting stems with their weight, learned from ``marked`` (``text, toxic``): ``PARTS`` lexicons, then one more.

    Texts are dealt into parts by a hash. Lexicon *i* is learned from all parts but *i*, so that the
    texts of a part can be described without having shaped their own features; the last is learned
    from all. About ``per_class`` toxic and as many other texts are read. A stem counts once for every pair
    of a preceding word and a word, so copies of a text add nothing. It insults if it has ``least`` such pairs in
    toxic texts and is ``lift`` times as frequent there as elsewhere; the logarithm of that is its weight.
    """
    sizes = {r.toxic: r.n for r in marked.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not sizes.get(1) or not sizes.get(0):
        return [KNOWN] * (PARTS + 1)
    share = F.when(F.col("toxic") == 1, per_class / sizes[1]).otherwise(per_class / sizes[0])
    chosen = marked.where(F.pmod(F.hash("text", F.lit("lexicon")), F.lit(1 << 20)) < share * (1 << 20))

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = set()
            for text, toxic, part in zip(batch["text"], batch["toxic"], batch["part"]):
                words = (text or "").encode("utf-8", "replace").lower().translate(TO_SPACE).split()
                seen.update((toxic, part, a, b) for a, b in zip([b"", *words], words))
            yield pd.DataFrame(list(seen), columns=["toxic", "part", "before", "word"])

    counts = staged(
        chosen.select("text", "toxic", _part(F.col("text")).alias("part"))
        .mapInPandas(pairs, "toxic int, part int, before binary, word binary").distinct()
        .groupBy(F.substring("word", 1, STEM).alias("stem"), "part")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("other")), "insults")
    total = counts.groupBy("part").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).toPandas().set_index("part")
    often = counts.groupBy("stem").agg(F.sum("toxic").alias("t"), F.sum("other").alias("o")).where(
        (F.col("t") >= least) & (F.col("t") / float(max(1, total.toxic.sum())) > F.col("o") / float(max(1, total.other.sum()))))
    found = counts.join(often.select("stem"), "stem").toPandas()
    lexicons = []
    for left_out in [*range(PARTS), None]:
        inside, whole = found[found.part != left_out], total[total.index != left_out].sum()
        if not whole.toxic or not whole.other:
            lexicons.append(KNOWN)
            continue
        sums = inside.groupby("stem")[["toxic", "other"]].sum()
        times = (sums.toxic / whole.toxic) / ((sums.other + 1) / whole.other)
        kept = times[(sums.toxic >= least) & (times >= lift)]
        lexicons.append(KNOWN | {bytes(word): max(log(x), KNOWN.get(bytes(word), 0.0)) for word, x in kept.items()})
    return lexicons


@dataclass
class ToxicityModel:
    """What scores texts: the lexicon, the trees and the calibration. Without toxic or without other
    texts to learn from there are no trees, and every text gets the ``rate`` of toxic ones."""

    lexicon: dict[bytes, float]
    rate: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          toxic_col: str = "toxic", sample: int = 20_000, trees: int = 20, depth: int = 3) -> ToxicityModel:
    """Learn from the texts of ``docs`` whose id ``labels`` marks as toxic (1) or not (0).

    At most about ``sample`` marked texts are used, chosen by a hash of the id, which bounds the cost at any corpus
    size. Three parts of four grow the trees; the fourth calibrates their output, so that a score of 0.5
    means an even chance. Null marks, null ids and null texts are left out; an id marked twice
    counts as toxic if one mark says so.
    """
    marked = labels.where(F.col(id_col).isNotNull() & F.col(toxic_col).isNotNull()).groupBy(
        F.col(id_col).alias("id")).agg((F.max(F.col(toxic_col).cast("int")) > 0).cast("int").alias("toxic"))
    share = sample / max(1, marked.count())
    chosen = marked.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20))
    texts = staged(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
                   .join(chosen, "id").select("text", "toxic"), "marked")
    lexicons = learn_lexicons(texts)
    part = _part(F.col("text"))
    rows = staged(texts.select(F.col("toxic").cast("double").alias("label"), part.alias("part"),
                               described(F.col("text"), lexicons, part).alias("values")), "described")
    seen = {(r.part > 0, int(r.label)): r.n for r in rows.groupBy("part", "label").agg(F.count("*").alias("n")).collect()}
    rate = rows.agg(F.avg("label")).first()[0] or 0.0
    if len(seen) < 4:  # too few texts to hold some back
        return ToxicityModel(lexicons[-1], rate)
    rows = rows.withColumn("features", array_to_vector("values")).coalesce(4)
    grown = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.2, minInstancesPerNode=3, seed=7,
                          checkpointInterval=-1).fit(rows.where("part > 0"))
    judged = grown.transform(rows.where("part = 0"))
    calibration = IsotonicRegression(featuresCol="probability", featureIndex=1, predictionCol="calibrated").fit(judged)
    return ToxicityModel(lexicons[-1], rate, grown, calibration)


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, score`` for every row: the chance, from 0 to 1, that its text is toxic.

    Whole texts are read; null and empty texts count as texts without words. Rows are judged one by one, so
    repeated rows and ids get equal scores; other columns are not read. Calibration makes many scores
    equal, so the trees' own probability adds up to a thousandth, which keeps their order.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    if model.trees is None:
        return rows.select("id", F.lit(float(model.rate)).alias("score"))
    values = described(F.col("text"), [model.lexicon], F.lit(0))
    judged = model.calibration.transform(model.trees.transform(rows.select("id", array_to_vector(values).alias("features"))))
    own = F.get(vector_to_array("probability"), F.lit(1))
    return judged.select("id", (0.999 * F.col("calibrated") + 0.001 * own).alias("score"))
