"""Hand-derived results on a small set of awkward rows."""

import datetime as dt

import pytest

from helpers import accidents, readings, rows_of, vehicles
from starmart.plans import audits, reports
from starmart.plans.fact import KeyPolicy
from starmart.plans.jobs import run_report_suite
from starmart.plans.refresh import warehouse_refresh
from starmart.plans.store import Warehouse
from starmart.session import fresh_dir

ACCIDENT_ROWS = [
    (1, "2025-01-10 10:00:00", "B", "Severe", 2),
    (2, "2025-01-05 08:00:00", "A", None, 1),
    (2, "2025-02-01 08:00:00", "C", "Moderate", 9),
    (3, "not-a-date", "A", "Minor", 1),
    (4, "2025-01-10 12:00:00", None, "Minor", 1),
    (5, "2024-01-20 00:00:00", "D", "severe", None),
    (6, "2025-01-11 00:00:00", "B", "Severe", 3),
    (None, "2025-01-10 10:00:00", "A", "Severe", 4),
    (7, "2025-01-05 09:00:00", None, "Severe", 2),
    (7, None, "E", None, None),
]
READING_ROWS = [
    (1, "A", "2023-06-01 00:00:00", "Snowy", "Clear"),
    (2, "B", "2025-01-10 11:00:00", "Snowy", "Rainy"),
    (3, "B", "2025-01-10 09:00:00", "Dry", "Clear"),
    (4, "B", "2025-01-11 00:00:00", None, "Rainy"),
    (5, "E", "not-a-date", "Wet", "Foggy"),
]
VEHICLE_ROWS = [(1, "Car"), (2, None), (3, "Bus"), (3, "Truck")]
# Narrow key ranges so that no expected value depends on the hash.
POLICY = KeyPolicy(vehicle_range=(1, 1), condition_range=(3, 3))


@pytest.fixture(scope="module")
def built(spark):
    sources = {"accidents": accidents(spark, ACCIDENT_ROWS),
               "road_conditions": readings(spark, READING_ROWS),
               "vehicles": vehicles(spark, VEHICLE_ROWS)}
    out = warehouse_refresh(spark, sources, Warehouse(spark, fresh_dir(spark, "edge")), POLICY)
    return sources, out


def test_fact(built):
    _, out = built
    assert rows_of(out.tables["Fact_Accidents"], "AccidentID", "DateID", "LocationID", "VehicleID",
                   "RoadConditionID", "VehiclesInvolved", "SeverityScore") == sorted([
        (1, 1, 1, 1, 2, 2, 3),
        (2, 2, 2, 1, 1, 1, 2),
        (5, 5, 5, 1, 3, None, 1),
        (6, 6, 1, 1, 4, 3, 3),
        (7, 2, 6, 1, 3, 2, 3),
    ], key=repr)


def test_dimensions(built):
    _, out = built
    t = out.tables
    assert sorted(tuple(r) for r in t["Dim_Location"].collect()) == sorted(
        [(1, "B"), (2, "A"), (3, "C"), (4, None), (5, "D"), (6, "E")])
    assert sorted(r.VehicleID for r in t["Dim_Vehicle"].collect()) == [1, 3, 3]
    assert sorted(r.ConditionID for r in t["Dim_RoadCondition"].collect()) == [1, 2, 3, 5]
    dates = {r.DateID: r.Date for r in t["Dim_Date"].collect()}
    assert dates == {1: dt.date(2025, 1, 10), 2: dt.date(2025, 1, 5), 3: dt.date(2025, 2, 1), 4: None,
                     5: dt.date(2024, 1, 20), 6: dt.date(2025, 1, 11)}
    null_member = [r for r in t["Dim_Date"].collect() if r.Date is None][0]
    assert (null_member.Month, null_member.Year, null_member.Time) == (None, None, None)


def test_audits(spark, built):
    sources, out = built
    t = out.tables
    assert {r.Location for r in t["unmatched_locations"].collect()} == {"C", "D", None}
    assert {(r.AccidentID, r.Reason) for r in t["rejected_accidents"].collect()} == {
        (3, "missing ReportedAt"), (4, "missing Location")}
    assert {r.AccidentID for r in t["imputed_conditions"].collect()} == {5, 7}
    assert {(r.TableName, r.KeyValue) for r in audits.duplicate_keys(t).collect()} == {("Dim_Vehicle", "3")}
    assert {(r.AccidentID, r.KeyColumn, r.KeyValue) for r in audits.orphan_keys(t).collect()} == {
        (6, "RoadConditionID", 4)}


def test_reports(built):
    _, out = built
    t = out.tables
    assert rows_of(reports.accidents_by_vehicle_type(t), "VehicleType", "AccidentCount") == [("Car", 4)]
    assert rows_of(reports.avg_severity_by_surface(t), "Surface", "AvgSeverity") == [("Snowy", 2.5)]
    assert [tuple(r) for r in reports.top_severe_locations(t).collect()] == [("B", 2), ("E", 1)]
    assert [tuple(r) for r in reports.accidents_by_month_severity(t).collect()] == [
        (1, 1, 1), (1, 2, 1), (1, 3, 3)]
    assert rows_of(reports.accidents_by_visibility(t), "VehicleType", "AccidentCount") == [("Car", 1)]
    assert [tuple(r) for r in reports.vehicles_by_location(t).collect()] == [
        ("B", 5), ("E", 2), ("A", 1), ("D", None)]


def test_report_suite_counts_every_report(spark, built):
    counts = run_report_suite(spark, built[1].tables, fresh_dir(spark, "suite"))
    assert rows_of(counts, "ReportName", "RowCount") == [
        ("accidents_by_month_severity", 3), ("accidents_by_vehicle_type", 1), ("accidents_by_visibility", 1),
        ("avg_severity_by_surface", 1), ("top_severe_locations", 2), ("vehicles_by_location", 4)]


def test_row_counts(built):
    _, out = built
    assert {r.TableName: r.RowCount for r in out.row_counts.collect()} == {
        "Dim_Location": 6, "Dim_Vehicle": 3, "Dim_RoadCondition": 4, "Dim_Date": 6, "Fact_Accidents": 5}


def test_no_surviving_accident_gives_empty_fact_with_schema(spark):
    sources = {"accidents": accidents(spark, [(1, "junk", "A", "Minor", 1)]),
               "road_conditions": readings(spark, READING_ROWS),
               "vehicles": vehicles(spark, VEHICLE_ROWS)}
    out = warehouse_refresh(spark, sources, Warehouse(spark, fresh_dir(spark, "empty")))
    fact = out.tables["Fact_Accidents"]
    assert fact.count() == 0
    assert fact.columns == ["AccidentID", "DateID", "LocationID", "VehicleID", "RoadConditionID",
                            "VehiclesInvolved", "SeverityScore"]
