"""The nearest-in-time join against a brute-force search over every pair."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starmart.operators.nearest import nearest_in_time, with_nearest

BASE = dt.datetime(2024, 1, 1)
groups = st.sampled_from(["A", "B", "C", None])
minutes = st.integers(min_value=0, max_value=60 * 24 * 3)
events_st = st.lists(st.tuples(groups, st.one_of(st.none(), minutes), st.integers(0, 9)), max_size=25)
probes_st = st.lists(st.tuples(groups, st.one_of(st.none(), minutes)), max_size=15)


def brute_force(probes, events):
    out = {}
    for g, m in probes:
        if g is None or m is None:
            continue
        best = None
        for order, (eg, em, payload) in enumerate(events):
            if eg != g or em is None:
                continue
            cand = (abs(em - m), order, em, payload)
            best = cand if best is None or cand[:2] < best[:2] else best
        out[(g, m)] = None if best is None else (best[2], best[3])
    return out


def run(spark, probes, events, bucket_seconds):
    ev = spark.createDataFrame(
        [(g, None if m is None else BASE + dt.timedelta(minutes=m), i, p) for i, (g, m, p) in enumerate(events)],
        "g string, et timestamp_ntz, o long, p int")
    pr = spark.createDataFrame(
        [(g, None if m is None else BASE + dt.timedelta(minutes=m)) for g, m in probes],
        "g string, pt timestamp_ntz")
    got = nearest_in_time(pr, ev, "g", "pt", "et", "o", ["p"], bucket_seconds).collect()
    result = {}
    for r in got:
        key = (r.g, int((r.pt - BASE).total_seconds() // 60))
        result[key] = None if r.et is None else (int((r.et - BASE).total_seconds() // 60), r.p)
    return result


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(probes=probes_st, events=events_st, bucket=st.sampled_from([60, 3600, 86_400, 10 ** 7]))
def test_matches_brute_force(spark, probes, events, bucket):
    assert run(spark, probes, events, bucket) == brute_force(probes, events)


def test_ties_go_to_earliest_event(spark):
    events = [("A", 120, 1), ("A", 0, 2), ("A", 120, 3)]
    assert run(spark, [("A", 60)], events, 3600) == {("A", 60): (120, 1)}


def test_far_events_are_found_across_empty_buckets(spark):
    events = [("A", 0, 1), ("A", 60 * 24 * 3, 2)]
    assert run(spark, [("A", 60 * 30)], events, 60) == {("A", 60 * 30): (0, 1)}


def test_hot_group_with_repeated_rows_matches_brute_force(spark):
    # one group holds most rows: 60 copies of one reading time, plus spread readings and probes
    events = [("HOT", 600, i % 5) for i in range(60)] + [("HOT", m, 7) for m in range(0, 3000, 97)]
    events += [("COLD", 5, 1)]
    probes = [("HOT", 600)] * 40 + [("HOT", m) for m in range(0, 3000, 41)] + [("COLD", 2999)]
    assert run(spark, probes, events, 3600) == brute_force(probes, events)
    assert run(spark, probes, events, 60) == brute_force(probes, events)


def test_rows_keep_their_columns_whether_or_not_their_group_is_split(spark):
    events = [("A", 120, 1), ("A", 0, 2), ("A", 120, 3), ("B", 5, 4), (None, 7, 5), ("A", None, 6)]
    rows = [("A", 60), ("A", 60), ("A", 119), ("B", 9), ("C", 1), (None, 7), ("A", None)]
    time = lambda m: None if m is None else BASE + dt.timedelta(minutes=m)
    ev = spark.createDataFrame([(g, time(m), i, p) for i, (g, m, p) in enumerate(events)], "g string, et timestamp_ntz, o long, p int")
    asked = spark.createDataFrame([(i, g, time(m)) for i, (g, m) in enumerate(rows)], "id int, g string, pt timestamp_ntz")
    expected = {0: 1, 1: 1, 2: 1, 3: 4, 4: None, 5: None, 6: None}
    for busy_rows in (0, 4, 100):
        found = with_nearest(asked, ev, "g", "pt", "et", "o", ["p"], busy_rows=busy_rows)
        assert {r.id: r.p for r in found.collect()} == expected and found.count() == len(rows)


def test_columns_of_groups_are_added_to_every_row(spark):
    ev = spark.createDataFrame([("A", BASE, 1, 5)], "g string, et timestamp_ntz, o long, p int")
    asked = spark.createDataFrame([(i, g, BASE) for i, g in enumerate("AABC")] + [(4, None, BASE)], "id int, g string, pt timestamp_ntz")
    keys = spark.createDataFrame([("A", 10), ("B", 20), (None, 30)], "g string, key int")
    for busy_rows in (0, 100):
        found = with_nearest(asked, ev, "g", "pt", "et", "o", ["p"], busy_rows=busy_rows, groups=keys)
        assert {r.id: (r.p, r.key) for r in found.collect()} == {0: (5, 10), 1: (5, 10), 2: (None, 20), 3: (None, None), 4: (None, None)}


def test_small_groups_are_sorted_once_for_both_directions(spark):
    """Of the readings before and after, each at one time twice, the first in source order counts."""
    at = [BASE + dt.timedelta(minutes=m) for m in (0, 60, 100)]
    events = spark.createDataFrame([("A", at[0], 3, 30), ("A", at[0], 1, 10), ("A", at[2], 4, 40), ("A", at[2], 2, 20)],
                                   "g string, et timestamp_ntz, o long, p int")
    rows = spark.createDataFrame([(1, "A", at[1]), (2, "A", BASE + dt.timedelta(minutes=20)), (3, "A", at[2]), (4, "B", at[0])],
                                 "id int, g string, pt timestamp_ntz")
    found = with_nearest(rows, events, "g", "pt", "et", "o", ["p"])
    assert {r.id: (r.p, r.GapMicros) for r in found.collect()} == {
        1: (20, 40 * 60_000_000), 2: (10, 20 * 60_000_000), 3: (20, 0), 4: (None, None)}
    plan = found._jdf.queryExecution().sparkPlan().toString() + found._jdf.queryExecution().executedPlan().toString()
    assert sum("Sort [_by" in line for line in plan.split("== Initial Plan ==")[-1].splitlines()) == 1
