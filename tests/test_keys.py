"""Dense first-seen keys and the first-non-null merge."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starmart.operators import keys
from starmart.operators.merge import first_non_null
from starmart.operators.ordering import source_order

values = st.lists(st.tuples(st.sampled_from(["f1", "f2", "f3"]), st.integers(1, 300_000),
                            st.sampled_from(["x", "y", "z", "", None])), max_size=40)


def brute_keys(rows):
    first = {}
    for f, r, v in sorted(rows, key=lambda t: (t[0].encode(), t[1])):
        first.setdefault(v, len(first) + 1)
    return first


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=values, parts=st.integers(1, 5))
def test_first_seen_keys_are_dense_and_ordered(spark, rows, parts):
    # positions must be unique: keep the first value written at each position
    seen, uniq = set(), []
    for f, r, v in rows:
        if (f, r) not in seen:
            seen.add((f, r))
            uniq.append((f, r, v))
    df = spark.createDataFrame(uniq, "src_file string, src_row int, v string").repartition(parts)
    got = keys.first_seen_keys(df.withColumn("_o", source_order()), "v", "_o", "k").collect()
    assert {r.v: r.k for r in got} == brute_keys(uniq)


def test_many_small_files_are_numbered_in_few_ranges(spark):
    rows = [(f"f{i:04d}", 1 + i % 3, f"v{i % 700}") for i in range(1500)]
    df = spark.createDataFrame(rows, "src_file string, src_row int, v string")
    out = keys.first_seen_keys(df.withColumn("_o", source_order()), "v", "_o", "k")
    assert {r.v: r.k for r in out.collect()} == brute_keys(rows)
    # the global step sees one row per range of members, not one per file
    ranges = spark.read.parquet(*{f.rsplit("/", 1)[0] for f in out.inputFiles()}).select("_range").distinct().count()
    assert ranges <= int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_merge_takes_first_non_null_per_column(spark):
    rows = [("b", 1, 1, None, 5), ("a", 2, 1, "late", None), ("a", 1, 1, None, None),
            ("a", 3, 1, "later", 7), ("a", 4, None, "x", 1)]
    df = spark.createDataFrame(rows, "src_file string, src_row int, k long, s string, n long")
    for parts in (1, 3):
        out = first_non_null(df.repartition(parts).withColumn("_o", source_order()), "k", ["s", "n"], "_o")
        assert [tuple(r) for r in out.collect()] == [(1, "late", 7)]


def test_lookup_key_matches_null_to_null(spark):
    df = spark.createDataFrame([(1, None), (2, "A")], "id int, v string")
    dim = spark.createDataFrame([(10, None), (11, "A")], "k long, name string")
    out = keys.lookup_key(df, dim, "v", "name", "k").orderBy("id")
    assert [r.k for r in out.collect()] == [10, 11]
    assert "name" not in out.columns
