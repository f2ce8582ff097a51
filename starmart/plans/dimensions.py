"""Builders of the four dimension tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.keys import first_seen_keys
from starmart.plans.staging import ORDER


def dim_location(parsed_accidents: DataFrame, start: int | Column = 1) -> DataFrame:
    """One row per distinct accident ``Location`` (null is a member), keyed in first-seen order."""
    keyed = first_seen_keys(parsed_accidents.select("Location", ORDER), "Location", ORDER,
                            "LocationID", start)
    return keyed.select("LocationID", F.col("Location").alias("LocationName"))


def date_members(parsed_accidents: DataFrame) -> DataFrame:
    """Calendar day of every accident row, with its source order."""
    return parsed_accidents.select(F.to_date("ReportedAt").alias("Date"), ORDER)


def with_date_parts(keyed: DataFrame) -> DataFrame:
    """Add ``Month``, ``Year`` and the midnight ``Time`` of ``Date``."""
    return keyed.select("DateID", "Date",
                        F.month("Date").cast("int").alias("Month"),
                        F.year("Date").cast("int").alias("Year"),
                        F.col("Date").cast("timestamp_ntz").alias("Time"))


def dim_date(parsed_accidents: DataFrame, start: int | Column = 1) -> DataFrame:
    """One row per calendar day seen in accident reports (null is a member), keyed in first-seen order."""
    keyed = first_seen_keys(date_members(parsed_accidents), "Date", ORDER, "DateID", start)
    return with_date_parts(keyed)


def dim_vehicle(vehicles: DataFrame) -> DataFrame:
    """Every vehicle row with both ``VehicleID`` and ``VehicleType``; nothing is de-duplicated."""
    return (vehicles.select("VehicleID", "VehicleType")
            .where(F.col("VehicleID").isNotNull() & F.col("VehicleType").isNotNull()))


def dim_road_condition(road_conditions: DataFrame) -> DataFrame:
    """Every road reading with ``ConditionID``, ``Surface`` and ``Visibility``; one row per reading."""
    return (road_conditions.select("ConditionID", "Surface", "Visibility")
            .where(F.col("ConditionID").isNotNull() & F.col("Surface").isNotNull()
                   & F.col("Visibility").isNotNull()))
