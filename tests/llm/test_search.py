"""Ranked search against a plain scorer that reads every text, on rows made up here."""

import random
import re
from collections import Counter
from math import floor, log

import pytest

from starmart.llm import search


def terms(text):
    return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, queries, depth):
    counts = [(doc, Counter(terms(text))) for doc, text in docs]
    counts = [(doc, c) for doc, c in counts if c]
    n, total = len(counts), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    asked = {}
    for item, text in queries:
        asked.setdefault(item, set()).update(terms(text))
    out = []
    for item, some in asked.items():
        scores = []
        for doc, c in counts:
            m = 50 + 50 * c.total() * n // total
            score = sum(floor(1000 * log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in some if t in c)
            if score > 0:
                scores.append((-score, doc is None, doc or 0, doc))
        out += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:depth], 1)]
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def corpus():
    rnd = random.Random(6)
    vocabulary = [f"T{i}é"[:rnd.randint(2, 5)] for i in range(400)]
    draw = lambda n: " ".join(vocabulary[min(399, int(rnd.expovariate(0.02)))] for _ in range(n))
    docs = [(i, draw(rnd.choice([1, 5, 40, 300]))) for i in range(400)]
    docs += [(1000 + i, docs[3][1]) for i in range(80)]  # a group of copies larger than the ranking
    docs += [docs[5], docs[5], (None, draw(30)), (None, docs[3][1]), (2000, None), (2001, " .,;"), (2002, draw(60_000))]
    queries = [(i, draw(12)) for i in range(12)] + [(20, docs[3][1]), (21, None), (22, "?!"), (23, "unheard"), (0, "T1é, t2É"), (None, "t1é")]
    return docs, queries


def test_ranking_equals_brute_force(spark, corpus):
    docs, queries = corpus
    rows = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, items int").repartition(5)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    for depth in (7, 50):
        got = search.search(rows, asked, depth)
        assert got.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted((tuple(r) for r in got.collect()), key=repr) == brute(docs, queries, depth)


def test_nothing_to_rank(spark, corpus):
    docs, queries = (spark.createDataFrame(rows, "doc_id long, text string") for rows in corpus)
    queries = queries.withColumnRenamed("doc_id", "item_id")
    assert search.search(docs.limit(0), queries).collect() == []
    assert search.search(docs, queries.limit(0)).collect() == []
