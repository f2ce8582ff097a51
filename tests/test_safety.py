"""Crash chains, condition risk and vehicle collisions against brute force on small rows made up here."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from helpers import accidents, readings, rows_of, vehicles
from starmart.functions.timestamps import DAY_FIRST, DAY_NUMBER, parse_timestamp
from starmart.operators.ordering import source_order
from starmart.plans import places, safety, staging
from starmart.plans.store import Warehouse
from starmart.session import fresh_dir


def test_chains_equal_brute_force_on_a_busy_street_over_midnight_and_weeks(spark):
    rnd = random.Random(4)
    start = dt.datetime(2024, 1, 6, 22)
    rows = []
    for i in range(900):
        street = rnd.choice(["busy"] * 9 + ["calm", "a", None])
        at = start + dt.timedelta(minutes=rnd.choice([rnd.randrange(0, 30_000), 60 * rnd.randrange(100), 1440 * rnd.randrange(20) + 120]))
        rows.append((i, str(at), street, rnd.choice(["Severe", "Minor", None]), rnd.choice([None, 1, 2])))
    got = safety.crash_chains(staging.loadable_accidents(staging.merge_accidents(staging.parse_accidents(accidents(spark, rows)))))
    want = []
    for street in ("busy", "calm", "a"):
        some = sorted((dt.datetime.fromisoformat(t), sev, n or 0, n is None) for _, t, loc, sev, n in [(r[0], *r[1:]) for r in rows]
                      for sev in [sev == "Severe"] if loc == street and not t.endswith("00:00:00"))
        chain = []
        for row in [*some, None]:
            if chain and (row is None or row[0] - chain[-1][0] > dt.timedelta(hours=1)):
                if len(chain) > 1:
                    total = None if all(r[3] for r in chain) else sum(r[2] for r in chain)
                    want.append((street, chain[0][0], chain[-1][0], len(chain), sum(r[1] for r in chain), total))
                chain = []
            chain.append(row)
    assert rows_of(got, "*") == sorted(want, key=repr) and max(w[3] for w in want) > 20


def test_condition_risk_by_hand(spark):
    acc = [(1, "2024-01-01 10:00:00", "A", "Minor", 1), (2, "2024-01-01 10:20:00", "A", "Minor", 1),
           (3, "2024-01-01 10:00:00", "B", "Minor", 1), (4, "2024-05-01 10:00:00", "A", "Minor", 1)]
    rc = [(1, "A", "2024-01-01 10:05:00", "Icy", None), (2, "A", "2024-01-02 10:00:00", "Dry", "Clear"),
          (3, "A", "2024-01-03 10:00:00", "Dry", "Clear"), (4, "A", "2024-01-04 10:00:00", "Dry", "Clear"),
          (5, "B", "2024-01-01 11:00:00", "Dry", "Clear"), (6, "C", "2024-01-01 11:00:00", "Wet", "Clear")]
    once = readings(spark, rc)
    for rows in (once, once.unionByName(once)):  # a workbook loaded twice changes nothing
        found = safety.condition_risk(staging.loadable_accidents(staging.merge_accidents(staging.parse_accidents(
            accidents(spark, acc)))), staging.parse_readings(rows))
        # A: two accidents on ice, a quarter of its readings; B: one when dry, all of its readings
        assert rows_of(found, "*") == [("Dry", "Clear", 1, 2.5, 0.4), ("Icy", None, 2, 0.5, 4.0)]


def test_types_meet_once_an_accident(spark):
    links = spark.createDataFrame([(1, 1), (1, 2), (1, 3), (2, 2), (2, 9), (3, 1), (3, 4)], "AccidentID long, VehicleID long")
    facts = spark.createDataFrame([(1, 3), (2, 3), (3, 1)], "AccidentID long, SeverityScore int")
    kinds = vehicles(spark, [(1, " Car"), (1, "Bus"), (2, "car"), (3, "VAN"), (4, "Van"), (9, None), (None, "Car")])
    found = safety.vehicle_type_collisions(facts, links, kinds.withColumn(staging.ORDER, source_order()))
    assert rows_of(found, "*") == [("car", "car", 1, 1), ("car", "van", 2, 1)]


@pytest.mark.parametrize("raw,want", [
    ("31/12/2024 23:59", "2024-12-31 23:59:00"), (" 01/02/2024 03:04 ", "2024-02-01 03:04:00"),
    ("30/02/2024 10:00", None), ("12/13/2024 10:00", None), ("1/2/2024 03:04", None), ("01/02/2024 03:04:05", None),
    ("45678.4375", "2025-01-21 10:30:00"), ("45678", "2025-01-21 00:00:00"), ("45678.00015625", "2025-01-21 00:00:14"),
    ("4567", None), ("456789", None), ("45678.", None), ("-45678", None), ("2024-01-01", "2024-01-01 00:00:00"), ("junk", None), (None, None)])
def test_further_layouts_count_only_when_named(spark, raw, want):
    df = spark.createDataFrame([(raw,)], "t string")
    row = df.select(parse_timestamp("t", [DAY_FIRST, DAY_NUMBER]).alias("wide"), parse_timestamp("t").alias("iso")).first()
    assert row.wide == (want and dt.datetime.fromisoformat(want))
    assert row.iso == (row.wide if raw and raw.startswith("2024-") else None)


def test_respelled_streets_change_only_the_location(spark):
    def build(*names):
        src = {"accidents": accidents(spark, [(i, "2024-01-01 10:00:00", n, "Minor", 1) for i, n in enumerate(names)]),
               "road_conditions": readings(spark, [(7, "Rue É", "2024-01-01 09:00:00", "Dry", "Clear")]),
               "vehicles": vehicles(spark, [(1, "Car")])}
        return places.conformed_warehouse(spark, src, Warehouse(spark, fresh_dir(spark, "places"))).tables
    plain, varied = build("Rue É", "Rue É", "Rue É", "X"), build("rue  É", "Rue É ", "Rue É", "X")
    assert rows_of(plain["Fact_Accidents"], "*") == rows_of(varied["Fact_Accidents"], "*")
    assert varied["Dim_Location"].count() == 2
    # every spelling stands on one row: the lowest in byte order names the place
    assert {r.Spelling: r.Place for r in varied[places.SPELLINGS].collect()} == {
        **dict.fromkeys(["rue  É", "Rue É ", "Rue É", "Rue É"], "Rue É"), "X": "X"}
    assert varied["Fact_Accidents"].where(F.col("RoadConditionID") == 7).count() == 3
