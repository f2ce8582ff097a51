"""Withdrawals and merges revise a warehouse to what a rebuild would give, touching no more than they must."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import accidents, readings, rows_of, vehicles
from starmart.plans import fact, incremental, withdrawal
from starmart.plans.refresh import warehouse_refresh
from starmart.plans.store import Warehouse
from starmart.session import fresh_dir

OLD, NEW = dt.datetime(2024, 6, 1), dt.datetime(2025, 6, 1)


def landed(spark, name, accident_rows, reading_rows, vehicle_rows, at=OLD):
    return {"accidents": accidents(spark, accident_rows, file_name=name, landed_at=at),
            "road_conditions": readings(spark, reading_rows, file_name=name, landed_at=at),
            "vehicles": vehicles(spark, vehicle_rows, file_name=name, landed_at=at)}


def together(*parts):
    out = dict(parts[0])
    for part in parts[1:]:
        out = {name: out[name].unionByName(part[name]) for name in out}
    return out


@pytest.fixture(scope="module")
def files(spark):
    """Made-up workbooks: the second re-sends accident 2, alone knows accident 4, street C and 2024-03-03, and holds
    the reading nearest to accident 1."""
    first = landed(spark, "a.xlsx", [(1, "2024-01-01 10:00:00", "A", "Minor", 1), (2, None, "B", "Severe", None),
                                     (3, "2024-02-01 00:10:00", "B", "Minor", 2)],
                   [(10, "A", "2024-01-01 12:00:00", "Dry", "Clear")], [(1, "Car")])
    second = landed(spark, "b.xlsx", [(2, "2024-02-02 09:00:00", None, None, 3), (4, "2024-03-03 09:00:00", "C", "Minor", 1)],
                    [(11, "A", "2024-01-01 10:15:00", "Wet", "Rainy"), (12, "B", "2024-02-01 00:00:00", "Wet", "Rainy")], [(2, "Bus")])
    return first, second


def test_withdrawn_workbooks_leave_no_trace_and_keys_stay(spark, files):
    first, second = files
    sources, warehouse = together(first, second), Warehouse(spark, fresh_dir(spark, "withdraw"))
    built = warehouse_refresh(spark, sources, warehouse, keep_state=True)
    wrong = spark.createDataFrame([("b.xlsx",), ("b.xlsx",), (None,)], "file_name string")
    left = withdrawal.withdraw_workbooks(spark, warehouse, sources, wrong)
    alone = warehouse_refresh(spark, first, Warehouse(spark, fresh_dir(spark, "alone"))).tables
    assert rows_of(fact.named_facts(left), "*") == rows_of(fact.named_facts(alone), "*")
    for name in ("rejected_accidents", "imputed_conditions", "unmatched_locations", "Dim_Vehicle", "Dim_RoadCondition"):
        assert rows_of(left[name], "*") == rows_of(alone[name], "*"), name
    keys = {r.LocationName: r.LocationID for r in built.tables["Dim_Location"].collect()}
    assert {r.LocationName: r.LocationID for r in left["Dim_Location"].collect()} == {n: keys[n] for n in ("A", "B")}
    version = warehouse.version()
    again = withdrawal.withdraw_workbooks(spark, warehouse, sources, wrong)
    assert warehouse.version() == version and rows_of(again["Fact_Accidents"], "*") == rows_of(left["Fact_Accidents"], "*")


def test_a_later_withdrawal_brings_nothing_back(spark, files):
    first, second = files
    third = landed(spark, "c.xlsx", [(2, "2024-02-05 09:00:00", "A", None, 3)], [], [])
    sources, warehouse = together(first, second, third), Warehouse(spark, fresh_dir(spark, "withdraw"))
    warehouse_refresh(spark, sources, warehouse, keep_state=True)
    for name in ("b.xlsx", "c.xlsx"):
        left = withdrawal.withdraw_workbooks(spark, warehouse, sources, spark.createDataFrame([(name,)], "f string"))
    alone = warehouse_refresh(spark, first, Warehouse(spark, fresh_dir(spark, "alone"))).tables
    assert rows_of(fact.named_facts(left), "*") == rows_of(fact.named_facts(alone), "*")


def test_overlapping_merges_both_survive_and_leave_other_slices_alone(spark, files):
    first, second = files
    third = landed(spark, "c.xlsx", [(2, None, None, None, 9), (5, "2024-03-03 11:00:00", "C", "Severe", 1)],
                   [(13, "C", "2024-03-03 09:10:00", "Icy", "Dark")], [(3, "Van")])
    warehouse = Warehouse(spark, fresh_dir(spark, "overlap"), slices=8)
    before = warehouse_refresh(spark, first, warehouse, keep_state=True).manifest["Fact_Accidents"]["folders"]
    tables = incremental.apply_increment(spark, warehouse, second, before_commit=lambda: incremental.apply_increment(
        spark, warehouse, third))
    assert warehouse.version() == 3
    whole = warehouse_refresh(spark, together(first, second, third), Warehouse(spark, fresh_dir(spark, "whole"))).tables
    for name in ("rejected_accidents", "imputed_conditions", "unmatched_locations"):
        assert rows_of(tables[name], "*") == rows_of(whole[name], "*"), name
    assert rows_of(fact.named_facts(tables), "*") == rows_of(fact.named_facts(whole), "*")
    for dim, key, member in (("Dim_Location", "LocationID", "LocationName"), ("Dim_Date", "DateID", "Date")):
        rows = tables[dim].collect()
        assert len({r[key] for r in rows}) == len({r[member] for r in rows}) == len(rows)

    kept = warehouse.manifest()["Fact_Accidents"]["folders"]
    incremental.apply_increment(spark, warehouse, landed(spark, "d.xlsx", [(3, None, None, None, 7)], [], []))
    now = warehouse.manifest()["Fact_Accidents"]["folders"]
    assert before and len([part for part in kept if kept[part] != now.get(part)]) == 1


def test_a_reading_that_is_not_nearer_changes_no_stored_fact(spark, files):
    first, _ = files
    warehouse = Warehouse(spark, fresh_dir(spark, "far"))
    before = warehouse_refresh(spark, first, warehouse, keep_state=True).manifest["Fact_Accidents"]
    far = landed(spark, "e.xlsx", [], [(20, "A", "2025-01-01 00:00:00", "Dry", "Clear")], [], at=NEW)
    incremental.apply_increment(spark, warehouse, far)
    assert warehouse.manifest()["Fact_Accidents"] == before
    assert warehouse.table("Dim_RoadCondition").where(F.col("ConditionID") == 20).count() == 1
