"""Periodic runs against a search at every distance, on texts made up here."""

import hashlib
import random
from fractions import Fraction

from starmart.llm import periodic


def brute(words, least=24):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end > at and end - at + period >= max(least, 3 * period):
                found.setdefault((at, end - at + period), period)
            at = max(end, at + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up(rnd):
    words = []
    for _ in range(rnd.randint(0, 6)):
        size, kinds = rnd.choice([1, 2, 3, 5, 8, 9, 12, 13, 20, 31, 50, 80]), rnd.choice([1, 2, 3, 50])
        unit = [f"w{rnd.randrange(kinds)}" for _ in range(size)]
        words += [unit[i % size] for i in range(int(size * rnd.choice([1, 2.9, 3, 3.3, 4, 7])))]
    return words


def test_runs_equal_brute_force():
    rnd = random.Random(2)
    for _ in range(150):
        texts = [made_up(rnd) for _ in range(rnd.randint(1, 6))]
        assert periodic.find_runs([[w.encode() for w in t] for t in texts]) == [brute(t) for t in texts]


def test_rows_and_checksums(spark):
    rnd = random.Random(9)
    texts = [None, "", " \t", "a " * 24, "a " * 23, "x " + "ü v\x0bw " * 5000, *(" ".join(made_up(rnd)) for _ in range(25))]
    rows = [(i, t, 7) for i, t in enumerate(texts)] + [(None, "b " * 30, 7), (3, "a " * 24, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = sorted((tuple(r) for r in periodic.run_digest(periodic.periodic_runs(docs)).collect()), key=repr)
    want = []
    for doc, text, _ in rows:
        words = (text or "").split()
        runs = brute(words) if len(words) < 5000 else [(1, 15000, 3)]
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        want.append((doc, len(runs), *(best or [None] * 3), best and best[1] * 1000 // best[2],
                     *(hashlib.sha256(t.encode()).hexdigest() for t in (lines, kept))))
    assert got == sorted(want, key=repr)
    assert periodic.periodic_runs(docs.limit(0)).collect() == []
