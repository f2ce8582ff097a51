"""Streams over a landing folder end in the tables a batch refresh builds, across a restart."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import accidents, readings, vehicles
from starmart import schemas
from starmart.plans.refresh import warehouse_refresh
from starmart.plans.store import Warehouse
from starmart.session import fresh_dir
from starmart.streaming.landing import LANDING_SCHEMA
from starmart.streaming.quarantine import read_quarantine, start_quarantine_stream
from starmart.streaming.warehouse_stream import current_daily_counts, current_facts, start_warehouse_stream

T1 = dt.datetime(2025, 1, 1)
T2 = dt.datetime(2025, 3, 1)
T3 = dt.datetime(2025, 4, 1)


def sources(spark):
    acc = accidents(spark, [(1, "2025-01-10 10:00:00", "B", "Minor", 2), (2, "junk", "A", "Severe", 1),
                            (None, "2025-01-11 00:00:00", "A", "Minor", 1)], file_name="w1.xlsx", landed_at=T1
                    ).unionByName(accidents(spark, [
                        (1, "2025-01-09 10:00:00", "B", "Severe", None),   # re-send: fills nothing, later file
                        (2, "2025-01-12 08:00:00", None, None, 3),          # rescues accident 2's time
                        (3, "2024-12-30", "", "Moderate", 1)], file_name="w2.xlsx", landed_at=T2)
                    ).unionByName(accidents(spark, [(4, "2025-03-05 09:00:00", "B", "Severe", 1),
                                                    (None, "2025-03-06", "B", "Minor", 1)],
                                            file_name="w3.xlsx", landed_at=T3))
    rc = readings(spark, [(10, "B", "2025-01-01 00:00:00", "Dry", "Clear")], file_name="w1.xlsx", landed_at=T1
                  ).unionByName(readings(spark, [(11, "B", "2025-01-10 09:45:00", "Wet", "Rainy"),
                                                 (12, "A", "2025-01-12 08:00:00", None, "Foggy")],
                                         file_name="w2.xlsx", landed_at=T2))
    vh = vehicles(spark, [(1, "Car")], file_name="w1.xlsx", landed_at=T1).unionByName(
        vehicles(spark, [(2, "Bus")], file_name="w2.xlsx", landed_at=T2)).unionByName(
        vehicles(spark, [(3, "Van")], file_name="w3.xlsx", landed_at=T3))
    return {"accidents": acc, "road_conditions": rc, "vehicles": vh}


def land(spark, src, folder, file_name):
    parts = []
    sheets = {"accidents": "Accidents", "vehicles": "Vehicles", "road_conditions": "RoadConditions"}
    for table, sheet in sheets.items():
        df = src[table].where(F.col("src_file") == file_name).withColumn("sheet", F.lit(sheet))
        cols = [F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                for f in LANDING_SCHEMA.fields]
        parts.append(df.select(*cols))
    wide = parts[0].unionByName(parts[1]).unionByName(parts[2])
    # one Parquet file per workbook, as the landing folder receives them
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    os.makedirs(local, exist_ok=True)
    pq.write_table(wide.toArrow(),
                   os.path.join(local, file_name.replace(".xlsx", ".parquet")))


@pytest.fixture(scope="module")
def streamed(spark):
    src = sources(spark)
    warehouse = Warehouse(spark, fresh_dir(spark, "stream-wh"))
    warehouse.declare(schemas.WAREHOUSE_SCHEMAS)  # empty tables do not stop the first batch
    qdir = fresh_dir(spark, "q")
    old, new = fresh_dir(spark, "landing"), fresh_dir(spark, "landing")
    # w2 lands beside w1 and both are read again with a new checkpoint; w3 lands when the old files are gone
    for name, landing in [("w1.xlsx", old), ("w2.xlsx", old), ("w3.xlsx", new)]:
        land(spark, src, landing, name)
        checkpoint, qck = fresh_dir(spark, "stream-ck"), fresh_dir(spark, "q-ck")
        for _ in range(2):  # the second start finds nothing new: a restart must not double-count
            start_warehouse_stream(spark, landing, warehouse, checkpoint, available_now=True).awaitTermination()
            start_quarantine_stream(spark, landing, qdir, qck, available_now=True).awaitTermination()
    batch = warehouse_refresh(spark, src, Warehouse(spark, fresh_dir(spark, "batch-wh")))
    return warehouse, batch, read_quarantine(spark, qdir)


def test_streamed_fact_equals_batch_fact(streamed):
    warehouse, batch, _ = streamed
    t = batch.tables
    expected = (t["Fact_Accidents"].join(t["Dim_Date"].select("DateID", "Date"), "DateID")
                .join(t["Dim_Location"].select("LocationID", F.col("LocationName").alias("Location")), "LocationID")
                .select("AccidentID", "Date", "Location", "VehicleID", "RoadConditionID", "VehiclesInvolved",
                        "SeverityScore"))
    got = sorted(tuple(r) for r in current_facts(warehouse).collect())
    assert got == sorted(tuple(r) for r in expected.collect())
    assert {r.AccidentID: r.RoadConditionID for r in current_facts(warehouse).collect()}[1] == 11


def test_streamed_daily_counts(streamed):
    warehouse, batch, _ = streamed
    counts = {r.Date: (r.Accidents, r.SevereAccidents) for r in current_daily_counts(warehouse).collect()}
    assert counts == {dt.date(2025, 1, 10): (1, 0), dt.date(2025, 1, 12): (1, 1), dt.date(2024, 12, 30): (1, 0),
                      dt.date(2025, 3, 5): (1, 1)}


def test_quarantine_lists_every_reason_once(streamed):
    _, _, quarantine = streamed
    got = sorted((r.src_file, r.src_row, r.AccidentID, tuple(r.Reasons)) for r in quarantine.collect())
    assert got == [("w1.xlsx", 2, 2, ("unparseable ReportedAt",)),
                   ("w1.xlsx", 3, None, ("null AccidentID",)),
                   ("w2.xlsx", 2, 2, ("missing Location",)),
                   ("w3.xlsx", 2, None, ("null AccidentID",))]


def test_appended_rows_are_neither_lost_nor_repeated(streamed):
    warehouse, _, _ = streamed
    assert sorted(r.VehicleID for r in warehouse.table("Dim_Vehicle").collect()) == [1, 2, 3]
    assert sorted(r.ConditionID for r in warehouse.table("Dim_RoadCondition").collect()) == [10, 11]


def test_notes_are_left_out_of_the_copy_of_a_batch(spark):
    rows = {"accidents": accidents(spark, [(1, "2025-01-10 10:00:00", "B", "Minor", 2, "a made-up note")], file_name="n.xlsx"),
            "road_conditions": readings(spark, [], file_name="n.xlsx"), "vehicles": vehicles(spark, [(1, "Car")], file_name="n.xlsx")}
    landing, warehouse = fresh_dir(spark, "landing"), Warehouse(spark, fresh_dir(spark, "stream-wh"))
    land(spark, rows, landing, "n.xlsx")
    start_warehouse_stream(spark, landing, warehouse, fresh_dir(spark, "stream-ck"), available_now=True).awaitTermination()
    copied = spark.read.parquet(f"{warehouse.root}/data/*/_staged/landing_batch")
    assert copied.count() == 2 and copied.where("Notes is not null").isEmpty()
    assert [r.AccidentID for r in current_facts(warehouse).collect()] == [1]


def test_all_waiting_files_are_merged_at_once(spark):
    landing, warehouse = fresh_dir(spark, "many-files"), Warehouse(spark, fresh_dir(spark, "caught-up"))
    rows = spark.range(60).select(*[
        {"src_file": F.format_string("w%02d.xlsx", "id"), "sheet": F.lit("Accidents"), "src_row": F.lit(1), "AccidentID": F.col("id"),
         "ReportedAt": F.lit("2025-01-10"), "Location": F.lit("A")}.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
        for f in LANDING_SCHEMA.fields])
    rows.repartition(60).write.option("maxRecordsPerFile", 1).parquet(landing)
    start_warehouse_stream(spark, landing, warehouse, fresh_dir(spark, "many-ck"), available_now=True).awaitTermination()
    assert warehouse.version() == 1
    assert current_facts(warehouse).count() == 60
