"""Reading workbooks in parallel, the landing manifest, and the sheet contract."""

import datetime as dt
import os

import pytest

from starmart import schemas
from starmart.plans import fact
from starmart.plans.audits import MissingSheetsError
from starmart.plans.landing import land_workbooks, refresh_from_workbooks
from starmart.plans.store import Warehouse
from starmart.sources import workbooks
from starmart.sources.workbooks import read_workbooks, scan_workbooks
from starmart.session import fresh_dir
from xlsx import workbook

ACC_HEADER = ["AccidentID", "ReportedAt", "Location", "Severity", "VehiclesInvolved", "Notes"]


def write(folder, name, sheets):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "wb") as f:
        f.write(workbook(sheets))


def local(path):
    return path[len("file:"):] if path.startswith("file:") else path


@pytest.fixture()
def folder(spark):
    path = fresh_dir(spark, "xlsx")
    write(local(path), "a.xlsx", {
        "Accidents": [ACC_HEADER,
                      [1, "2025-01-10 10:00:00", " Ring Road ", "Severe", 2, None],
                      [2, "n/a", "NA", "Minor", None, "made-up note for the test"],
                      [],
                      [3, "2025-01-11", "Main St", "NULL", 4, ""]],
        "Vehicles": [["VehicleID", "VehicleType"], [1, "Car"], [2, "None"]],
        "RoadConditions": [["ConditionID", "Location", "RecordedAt", "Surface", "Visibility"],
                           [7, "Main St", "2025-01-11 00:00:00", "Dry", "Clear"]],
        "Summary": [["x"], [1]],
    })
    # columns in another order, one header misspelt
    write(local(path), "b.xlsx", {
        "Accidents": [["Location", "AccidentID", "Reported At", "Severity", "VehiclesInvolved"],
                      ["Elm St", 10, "2025-02-01 08:00:00", "Moderate", 1]],
        "Vehicles": [["VehicleID", "VehicleType"]],
        "RoadConditions": [["ConditionID", "Location", "RecordedAt", "Surface", "Visibility"]],
    })
    return path


def test_accident_rows_keep_file_and_position(spark, folder):
    acc = read_workbooks(spark, folder)["accidents"]
    got = sorted(tuple(r) for r in acc.collect())
    assert got == [
        ("a.xlsx", 1, 1, "2025-01-10 10:00:00", " Ring Road ", "Severe", 2, None),
        ("a.xlsx", 2, 2, None, None, "Minor", None, "made-up note for the test"),
        ("a.xlsx", 3, None, None, None, None, None, None),
        ("a.xlsx", 4, 3, "2025-01-11", "Main St", None, 4, None),
        ("b.xlsx", 1, 10, None, "Elm St", "Moderate", 1, None),
    ]
    assert [f.dataType.simpleString() for f in acc.schema.fields] == [
        "string", "int", "bigint", "string", "string", "string", "bigint", "string"]


def test_other_sheets(spark, folder):
    tables = read_workbooks(spark, folder)
    assert sorted(tuple(r) for r in tables["vehicles"].collect()) == [("a.xlsx", 1, 1, "Car"), ("a.xlsx", 2, 2, None)]
    assert [tuple(r)[2:] for r in tables["road_conditions"].collect()] == [
        (7, "Main St", "2025-01-11 00:00:00", "Dry", "Clear")]


def test_scan_lists_sheets_headers_and_rows(spark, folder):
    scan = {(r.file_name, r.sheet_name): (r.columns, r.row_count) for r in scan_workbooks(spark, folder).collect()}
    assert scan[("a.xlsx", "Accidents")] == (ACC_HEADER, 4)
    assert scan[("a.xlsx", "Summary")] == (["x"], 1)
    assert scan[("b.xlsx", "Vehicles")] == (["VehicleID", "VehicleType"], 0)


def test_landing_writes_tables_and_header_problems(spark, folder):
    out = fresh_dir(spark, "landed")
    tables = land_workbooks(spark, folder, out)
    assert tables["accidents"].count() == 5
    assert tables["accidents"].where("landed_at is null").count() == 0
    problems = [tuple(r) for r in spark.read.parquet(f"{out}/missing_columns").collect()]
    assert problems == [("b.xlsx", "Accidents", "ReportedAt")]


def test_landing_stops_when_a_sheet_is_missing(spark):
    path = fresh_dir(spark, "xlsx")
    write(local(path), "c.xlsx", {"accidents": [ACC_HEADER], "Vehicles": [["VehicleID", "VehicleType"]]})
    out = fresh_dir(spark, "landed")
    with pytest.raises(MissingSheetsError):
        land_workbooks(spark, path, out)
    missing = sorted(tuple(r) for r in spark.read.parquet(f"{out}/missing_sheets").collect())
    assert missing == [("c.xlsx", "Accidents"), ("c.xlsx", "RoadConditions")]
    assert not os.path.exists(local(f"{out}/accidents.parquet"))


def plain(accidents):
    return {"Accidents": [ACC_HEADER, *accidents], "Vehicles": [["VehicleID", "VehicleType"]],
            "RoadConditions": [["ConditionID", "Location", "RecordedAt", "Surface", "Visibility"]]}


def test_dates_and_numbers_of_cells(spark):
    path = fresh_dir(spark, "xlsx")
    write(local(path), "d.xlsx", plain([
        [2**63 - 1, dt.datetime(2025, 1, 21, 10, 30), "A", "Minor", None, 45678.4375],
        [2**63, dt.datetime(2025, 1, 21), "A", "Minor", 10**400, None]]))
    got = sorted(tuple(r)[2:] for r in read_workbooks(spark, path)["accidents"].orderBy("src_row").collect()[:1])
    assert got == [(2**63 - 1, "2025-01-21 10:30:00", "A", "Minor", None, "45678.4375")]
    second = read_workbooks(spark, path)["accidents"].where("src_row = 2").first()
    assert (second.AccidentID, second.ReportedAt, second.VehiclesInvolved) == (None, "2025-01-21 00:00:00", None)


def test_formats_that_show_no_date_keep_the_number():
    book = workbooks.Workbook(workbook({"S": [["x"], [dt.datetime(2025, 1, 21)]]}, '[Red]0.00&quot; days&quot;'))
    assert [cells for _, cells in book.rows("S")][1] == {0: ("n", "45678.0")}


def test_long_sheets_come_in_chunks():
    import pandas as pd
    content = workbook(plain([[i, None, "A", "Minor", 1, None] for i in range(workbooks.CHUNK_ROWS + 5)]))
    batch = pd.DataFrame({"path": ["x/big.xlsx"], "content": [content]})
    frames = list(workbooks._decode(iter([batch]), {"Accidents": ACC_HEADER}))
    assert [len(f) for f in frames] == [workbooks.CHUNK_ROWS, 5]


def test_landing_stops_on_workbooks_of_one_name_and_on_an_empty_folder(spark):
    path = fresh_dir(spark, "xlsx")
    for sub in ["north", "south"]:
        write(os.path.join(local(path), sub), "may.xlsx", plain([[1, None, sub, "Minor", 1, None]]))
    with pytest.raises(FileExistsError, match="north/may.xlsx.*south/may.xlsx"):
        land_workbooks(spark, path, fresh_dir(spark, "landed"))
    empty = fresh_dir(spark, "xlsx")
    os.makedirs(local(empty))
    with pytest.raises(FileNotFoundError):
        land_workbooks(spark, empty, fresh_dir(spark, "landed"))


def test_rows_and_cells_without_a_place_follow_each_other():
    book = workbooks.Workbook(workbook({"S": [["x", "y"], ["a", 1], ["b", 2]]}, placed=False))
    assert list(book.rows("S")) == [(1, {0: ("s", "x"), 1: ("s", "y")}), (2, {0: ("s", "a"), 1: ("n", "1")}),
                                    (3, {0: ("s", "b"), 1: ("n", "2")})]


def test_reading_aids_are_no_text():
    item = ("<si xmlns='%s'><r><t>東</t></r><r><t>京</t></r><rPh sb='0' eb='2'><t>トウキョウ</t></rPh></si>" % workbooks.MAIN_NS[1:-1])
    assert workbooks._text(workbooks.ElementTree.fromstring(item)) == "東京"


def test_warehouse_from_workbooks_stops_whole_and_names_missing_sheets(spark):
    header = {name: [[f.name for f in schema.fields]] for name, (_, schema) in schemas.SHEETS.items()}
    good = {**header, "Accidents": header["Accidents"] + [[1, dt.datetime(2025, 1, 21, 10, 30, 7), "A", "Severe", 2, None]]}
    warehouse, folder = Warehouse(spark, fresh_dir(spark, "book-warehouse")), fresh_dir(spark, "xlsx")
    write(local(folder), "a.xlsx", good)
    built = refresh_from_workbooks(spark, folder, fresh_dir(spark, "landed"), warehouse)
    assert [tuple(r)[:3] for r in fact.named_facts(built.tables).collect()] == [(1, dt.date(2025, 1, 21), "A")]
    assert {r.TableName: r.RowCount for r in warehouse.table("table_row_counts").collect()}["Fact_Accidents"] == 1
    version = warehouse.version()
    write(local(folder), "b.xlsx", {"Vehicles": header["Vehicles"]})
    with pytest.raises(MissingSheetsError, match="Accidents in b.xlsx, RoadConditions in b.xlsx"):
        refresh_from_workbooks(spark, folder, fresh_dir(spark, "landed"), warehouse)
    assert warehouse.version() == version


def test_landing_decodes_each_workbook_once(spark, monkeypatch):
    decoded = []
    decode = workbooks.decode_workbooks
    monkeypatch.setattr(workbooks, "decode_workbooks", lambda *args: decoded.append(args) or decode(*args))
    folder = fresh_dir(spark, "xlsx")
    write(local(folder), "a.xlsx", {name: [[f.name for f in schema.fields]] for name, (_, schema) in schemas.SHEETS.items()})
    landed = land_workbooks(spark, folder, fresh_dir(spark, "landed"))
    assert len(decoded) == 1 and all(df.isEmpty() for df in landed.values())


def test_sheets_read_whole_and_row_by_row_are_equal(monkeypatch):
    content = workbook({"S": [["x", "y"], ["a", 1], [None, 2], [dt.datetime(2025, 1, 21), "b"]]})
    whole = list(workbooks.Workbook(content).rows("S"))
    monkeypatch.setattr(workbooks, "WHOLE_SHEET_BYTES", 0)
    assert len(whole) == 4 and list(workbooks.Workbook(content).rows("S")) == whole
