"""Toxicity on held-out texts made up here, with insults of a language that no list knows."""

import random

import pytest

from starmart.llm import quality, toxicity


def made_up(rnd, toxic, size=120):
    """Harmless words, and in a toxic text some that begin with ``grumz`` or ``vorblk``, invented for this test."""
    words = ["".join(rnd.choice("aeioulnrst") for _ in range(rnd.randint(2, 8))) for _ in range(size)]
    for _ in range(4 if toxic else 0):
        words.insert(rnd.randrange(len(words) // 2), rnd.choice(["grumzat", "vorblko"]) + rnd.choice("abcdefgh"))
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(11)
    return [(i, made_up(rnd, i % 6 == 0, rnd.choice([20, 120, 900])), int(i % 6 == 0)) for i in range(900)]


def test_held_out_texts_are_told_apart(spark, texts):
    docs = spark.createDataFrame(texts, "doc_id long, text string, features int")
    labels = spark.createDataFrame([(i, t) for i, _, t in texts if i < 600] + [(0, None), (None, 1), (5000, 1)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    got = {r.id: r.score for r in toxicity.score(docs, model).collect()}
    assert len(got) == 900 and all(0 <= s <= 1 for s in got.values())
    right = [(got[i] >= 0.5) == bool(t) for i, _, t in texts if i >= 600]
    assert sum(right) / len(right) > 0.95
    odd = spark.createDataFrame([(1, None), (1, None), (2, ""), (None, "x"), (3, "So it was said. " * 50_000)], "doc_id long, text string")
    scores = [r.score for r in toxicity.score(odd, model).collect()]
    assert len(scores) == 5 and scores[0] == scores[1] and all(0 <= s < 0.5 for s in scores)
    assert toxicity.score(docs.limit(0), model).collect() == []


def test_nothing_to_learn_from(spark, texts):
    docs = spark.createDataFrame(texts[:20], "doc_id long, text string, toxic int")
    for labels, rate in ((docs.limit(0), 0.0), (docs.where("toxic = 0"), 0.0), (docs.where("toxic = 1"), 1.0)):
        assert {r.score for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()} == {rate}


def test_disguised_insults_are_seen():
    plain = dict(zip(toxicity.FEATURES, toxicity.features("You are an idiot.", toxicity.KNOWN)))
    assert plain["hits"] > 0 and plain["aimed"] > 0 and plain["disguised_hits"] == 0
    for text in ("what an 1d1ot", "what an id1ot", "what an i-d-i-o-t"):
        assert dict(zip(toxicity.FEATURES, toxicity.features(text, toxicity.KNOWN)))["disguised_hits"] == 1


def test_one_insulting_word_does_not_condemn_a_text(spark):
    rnd = random.Random(3)
    rows = [(i, made_up(rnd, False, 300)) for i in range(300)]
    rows += [(1000 + i, text + " On Monday they took out the trash.") for i, text in rows[:40]]
    rows += [(2000 + i, made_up(rnd, False, 3000) + " you idiot you stupid moron " + made_up(rnd, False, 3000)) for i in range(30)]
    kept = {r.id: r.kept for r in quality.classify(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(kept[1000 + i] for i in range(40)) and not any(kept[2000 + i] for i in range(30))
