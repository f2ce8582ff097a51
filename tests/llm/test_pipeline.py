"""The corpus pipeline over small made-up rows, odd ones included."""

import random

import corpus_pipeline
from starmart.llm import mixing


def test_stages_keep_one_of_each_clean_document(spark, tmp_path):
    rnd = random.Random(4)
    text = lambda: " ".join("".join(rnd.choice("abcdehilmnorstu") for _ in range(rnd.randint(2, 8))) for _ in range(60))
    clean = [text() for _ in range(30)]
    rows = [(i, t, "en" if i % 3 else None, "s", len(t)) for i, t in enumerate(clean)]
    rows += [(30, clean[0], "en", "s", 1), rows[1], (31, None, "en", None, 0), (32, "12 !", "en", "s", 4), (None, text(), None, None, 9)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    kept, counts = docs, []
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
        counts.append(kept.count())
    assert counts == [33, 31, 31]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert 0 < packed.select("doc_id").distinct().count() <= 31


def test_mixed_languages_stay(spark, tmp_path):
    """Three made-up languages, each with letters of its own, and a text with a third of each."""
    rnd = random.Random(7)
    text = lambda letters, n: " ".join("".join(rnd.choices(letters, k=5)) for _ in range(n))
    rows = [(i, text(letters, 60), letters) for i, letters in enumerate(["abcde", "klmno", "uvwxy"] * 20)]
    rows += [(60, " ".join(text(letters, 40) for letters in ("abcde", "klmno", "uvwxy")), None), (61, "12 !", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert {r.doc_id for r in corpus_pipeline.identified(spark, docs, str(tmp_path)).collect()} == set(range(61))


def test_only_the_marked_rows_of_a_repeated_id_go(spark, tmp_path):
    """Ids made up to clash, as in merged crawls, or to be missing."""
    rnd = random.Random(8)
    text = lambda: " ".join("".join(rnd.choice("abcdehilmnorstu") for _ in range(5)) for _ in range(200))
    first, second, third, other, lone = (text() for _ in range(5))
    rows = [(1, first), (2, first), (2, second), (3, third), (4, third + "!!"), (4, other), (None, third + "!!"), (None, lone)]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in rows], "doc_id bigint, text string, lang string, source string")
    once = corpus_pipeline.without_copies(spark, docs, str(tmp_path))
    assert {(r.doc_id, r.text) for r in once.collect()} == set(rows) - {(2, first), (None, third + "!!")}
    apart = corpus_pipeline.without_near_copies(spark, docs, str(tmp_path))
    assert sorted(r.text for r in apart.collect()) == sorted([first, second, third, other, lone])
    assert apart.columns == docs.columns
    many = spark.createDataFrame([(i % 50, text(), "en", "s") for i in range(100)], docs.schema)
    marked = mixing.mix(many, mixing.corpus_columns()).where("sampled").count()
    assert corpus_pipeline.mixed(spark, many, str(tmp_path)).count() == marked
