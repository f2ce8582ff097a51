import datetime as dt

from pyspark.sql import functions as F

from starmart.functions.hashing import seeded_key
from starmart.functions.scoring import severity_score
from starmart.functions.text import fold_text
from starmart.functions.timestamps import epoch_micros, parse_timestamp

ACCEPTED = {
    "2025-01-10 10:00:00": dt.datetime(2025, 1, 10, 10, 0, 0),
    "2025-01-10T10:00:00": dt.datetime(2025, 1, 10, 10, 0, 0),
    "2025-01-10": dt.datetime(2025, 1, 10),
    "  2025-01-10 10:00:00   ": dt.datetime(2025, 1, 10, 10, 0, 0),
    "2020-06-29 23:27:00.586401": dt.datetime(2020, 6, 29, 23, 27, 0, 586401),
    "2020-06-29 23:27:00.5": dt.datetime(2020, 6, 29, 23, 27, 0, 500000),
    "2024-02-29 00:00:00": dt.datetime(2024, 2, 29),
}
REJECTED = ["2024-02-30 10:15:00", "2025-06-15 25:10:00", "2025-01-10t10:00:00", "01/01/2024 05:04",
            "45678.437500", "unknown", "TBD", "n/a", "-", "0", " ", "", "2020-1-1", "2020-01-01 1:02:03",
            "2020-01-01 10:00", "2020-01-01 10:00:00.1234567", "2020-13-01", "2020-01-01 10:60:00",
            "2020-01-01 10:00:00+01:00", None]


def test_parse_accepts_iso_layouts(spark):
    df = spark.createDataFrame([(k,) for k in ACCEPTED], "s string")
    got = dict(df.select("s", parse_timestamp("s").alias("t")).collect())
    assert got == ACCEPTED


def test_parse_rejects_everything_else(spark):
    df = spark.createDataFrame([(k,) for k in REJECTED], "s string")
    assert [r.t for r in df.select(parse_timestamp("s").alias("t")).collect()] == [None] * len(REJECTED)


def test_epoch_micros_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-03-10 02:30:00",)], "s string")
        us = df.select(epoch_micros(parse_timestamp("s")).alias("u")).first().u
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert us == int(dt.datetime(2024, 3, 10, 2, 30, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def test_severity_scores_are_exact(spark):
    labels = ["Minor", "Moderate", "Severe", "severe", " Moderate", "Fatal", "Unknown", "", None]
    df = spark.createDataFrame([(s,) for s in labels], "s string")
    assert [r.v for r in df.select(severity_score("s").alias("v")).collect()] == [1, 2, 3, 1, 1, 1, 1, 1, 1]
    assert df.select(severity_score("s", default=0).alias("v")).collect()[-1].v == 0


def test_seeded_keys_match_their_test_vectors(spark):
    df = spark.range(1, 4).withColumnRenamed("id", "AccidentID")
    got = df.select(seeded_key("AccidentID").alias("v"),
                    seeded_key("AccidentID", salt="condition", hi=100).alias("c")).collect()
    assert [r.v for r in got] == [91, 158, 193]
    assert [r.c for r in got] == [19, 12, 72]
    narrow = df.select(seeded_key("AccidentID", lo=3, hi=3).alias("k")).collect()
    assert {r.k for r in narrow} == {3}


def test_fold_text_is_stable_under_case_space_and_form():
    composed = "Café Road"
    decomposed = "Café Road"
    for variant in [composed, decomposed, "  CAF\u00c9   ROAD ", "café road"]:
        assert fold_text(variant) == "caf\u00e9 road"
    assert fold_text(None) is None
