"""Explicit schemas of the landed sheet tables and the warehouse tables."""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DateType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType)

LANDING_FIELDS = [
    StructField("src_file", StringType(), False),
    StructField("src_row", IntegerType(), False),
]
LANDED_AT = StructField("landed_at", TimestampNTZType(), False)

# Sheet columns as the workbooks write them, in header order.
ACCIDENT_COLUMNS = ["AccidentID", "ReportedAt", "Location", "Severity", "VehiclesInvolved", "Notes"]
VEHICLE_COLUMNS = ["VehicleID", "VehicleType"]
CONDITION_COLUMNS = ["ConditionID", "Location", "RecordedAt", "Surface", "Visibility"]

ACCIDENT_SHEET = StructType([
    StructField("AccidentID", LongType()),
    StructField("ReportedAt", StringType()),
    StructField("Location", StringType()),
    StructField("Severity", StringType()),
    StructField("VehiclesInvolved", LongType()),
    StructField("Notes", StringType()),
])
VEHICLE_SHEET = StructType([
    StructField("VehicleID", LongType()),
    StructField("VehicleType", StringType()),
])
CONDITION_SHEET = StructType([
    StructField("ConditionID", LongType()),
    StructField("Location", StringType()),
    StructField("RecordedAt", StringType()),
    StructField("Surface", StringType()),
    StructField("Visibility", StringType()),
])

# Sheet name -> (landed table name, sheet schema)
SHEETS = {
    "Accidents": ("accidents", ACCIDENT_SHEET),
    "Vehicles": ("vehicles", VEHICLE_SHEET),
    "RoadConditions": ("road_conditions", CONDITION_SHEET),
}
REQUIRED_SHEETS = ["Vehicles", "Accidents", "RoadConditions"]
# Columns each sheet must carry before its rows are trusted.
REQUIRED_COLUMNS = {
    "Accidents": ["AccidentID", "ReportedAt", "Location", "Severity", "VehiclesInvolved"],
    "Vehicles": ["VehicleID", "VehicleType"],
    "RoadConditions": ["ConditionID", "Location", "RecordedAt", "Surface", "Visibility"],
}


def landed(sheet: StructType) -> StructType:
    """Schema of a landed sheet table: file position, sheet columns, landing time."""
    return StructType(LANDING_FIELDS + list(sheet.fields) + [LANDED_AT])


ACCIDENTS = landed(ACCIDENT_SHEET)
VEHICLES = landed(VEHICLE_SHEET)
ROAD_CONDITIONS = landed(CONDITION_SHEET)

SHEET_MANIFEST = StructType([
    StructField("file_name", StringType(), False),
    StructField("sheet_name", StringType(), False),
    StructField("columns", ArrayType(StringType()), False),
    StructField("row_count", LongType()),
    StructField("file_bytes", LongType(), False),
    StructField("landed_at", TimestampNTZType(), False),
])

ACCIDENT_VEHICLES = landed(StructType([
    StructField("AccidentID", LongType()),
    StructField("VehicleID", LongType()),
]))

DIM_LOCATION = StructType([
    StructField("LocationID", LongType()),
    StructField("LocationName", StringType()),
])
DIM_VEHICLE = StructType([
    StructField("VehicleID", LongType()),
    StructField("VehicleType", StringType()),
])
DIM_ROAD_CONDITION = StructType([
    StructField("ConditionID", LongType()),
    StructField("Surface", StringType()),
    StructField("Visibility", StringType()),
])
DIM_DATE = StructType([
    StructField("DateID", LongType()),
    StructField("Date", DateType()),
    StructField("Month", IntegerType()),
    StructField("Year", IntegerType()),
    StructField("Time", TimestampNTZType()),
])
FACT_ACCIDENTS = StructType([
    StructField("AccidentID", LongType()),
    StructField("DateID", LongType()),
    StructField("LocationID", LongType()),
    StructField("VehicleID", LongType()),
    StructField("RoadConditionID", LongType()),
    StructField("VehiclesInvolved", LongType()),
    StructField("SeverityScore", IntegerType()),
])
MERGED_ACCIDENTS = StructType([
    StructField("AccidentID", LongType()),
    StructField("ReportedAt", TimestampNTZType()),
    StructField("Location", StringType()),
    StructField("Severity", StringType()),
    StructField("VehiclesInvolved", LongType()),
])
NEAREST_CONDITION = StructType([
    StructField("AccidentID", LongType()),
    StructField("ConditionID", LongType()),
    StructField("RecordedAt", TimestampNTZType()),
    StructField("Matched", BooleanType()),
])

WAREHOUSE_TABLES = ["Dim_Location", "Dim_Vehicle", "Dim_RoadCondition", "Dim_Date", "Fact_Accidents"]
WAREHOUSE_SCHEMAS = {
    "Dim_Location": DIM_LOCATION,
    "Dim_Vehicle": DIM_VEHICLE,
    "Dim_RoadCondition": DIM_ROAD_CONDITION,
    "Dim_Date": DIM_DATE,
    "Fact_Accidents": FACT_ACCIDENTS,
}
# Declared primary keys and unique columns; Parquet cannot enforce them, the audits check them.
PRIMARY_KEYS = [
    ("Dim_Location", "LocationID"),
    ("Dim_Location", "LocationName"),
    ("Dim_Vehicle", "VehicleID"),
    ("Dim_RoadCondition", "ConditionID"),
    ("Dim_Date", "DateID"),
    ("Fact_Accidents", "AccidentID"),
]
# Declared foreign keys of the fact: (fact column, dimension table, dimension column).
FOREIGN_KEYS = [
    ("DateID", "Dim_Date", "DateID"),
    ("LocationID", "Dim_Location", "LocationID"),
    ("VehicleID", "Dim_Vehicle", "VehicleID"),
    ("RoadConditionID", "Dim_RoadCondition", "ConditionID"),
]
