"""Road-condition matching and the accident fact."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.hashing import (CONDITION_RANGE, CONDITION_SALT, DEFAULT_SEED,
                                        VEHICLE_RANGE, VEHICLE_SALT, seeded_key)
from starmart.functions.scoring import DEFAULT_SCORE, severity_score
from starmart.operators.nearest import DEFAULT_BUCKET_SECONDS, with_nearest
from starmart.plans.staging import ORDER


@dataclass(frozen=True)
class KeyPolicy:
    """Seed, salts and ranges of the two synthetic keys, and the default severity score."""

    seed: int = DEFAULT_SEED
    vehicle_salt: str = VEHICLE_SALT
    vehicle_range: tuple[int, int] = VEHICLE_RANGE
    condition_salt: str = CONDITION_SALT
    condition_range: tuple[int, int] = CONDITION_RANGE
    default_score: int = DEFAULT_SCORE


def attach_nearest(loadable: DataFrame, parsed_readings: DataFrame,
                   bucket_seconds: int = DEFAULT_BUCKET_SECONDS, payload: Sequence[str] = ("ConditionID",),
                   places: DataFrame | None = None) -> DataFrame:
    """Loadable accidents with ``RecordedAt``, ``Matched``, ``GapMicros`` and the ``payload`` of the nearest reading.

    Readings with null surface, visibility or id still count; ties in time go
    to the reading earliest in source order.  ``places`` holds one row per ``Location`` with columns to add.
    """
    return with_nearest(loadable, parsed_readings, by="Location", probe_time="ReportedAt", event_time="RecordedAt",
                        event_order=ORDER, payload=list(payload), bucket_seconds=bucket_seconds, groups=places).withColumn(
        "Matched", F.col("RecordedAt").isNotNull())


def nearest_condition(loadable: DataFrame, parsed_readings: DataFrame,
                      bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """``AccidentID, ConditionID, RecordedAt, Matched`` of the nearest same-location reading."""
    return attach_nearest(loadable, parsed_readings, bucket_seconds).select(
        "AccidentID", "ConditionID", "RecordedAt", "Matched")


def vehicle_key(policy: KeyPolicy = KeyPolicy()) -> F.Column:
    lo, hi = policy.vehicle_range
    return seeded_key("AccidentID", policy.seed, policy.vehicle_salt, lo, hi)


def condition_key(policy: KeyPolicy = KeyPolicy()) -> F.Column:
    """Road-condition key: the matched reading's id, else a seeded synthetic key."""
    lo, hi = policy.condition_range
    return F.when(F.col("Matched"), F.col("ConditionID")).otherwise(
        seeded_key("AccidentID", policy.seed, policy.condition_salt, lo, hi))


def keyed_accidents(loadable: DataFrame, parsed_readings: DataFrame, dim_location: DataFrame,
                    dim_date: DataFrame, policy: KeyPolicy = KeyPolicy(),
                    bucket_seconds: int = DEFAULT_BUCKET_SECONDS, also: Sequence[str] = ()) -> DataFrame:
    """Loadable accidents with every fact column plus ``Date``, ``Location``, ``Imputed`` and the columns ``also``."""
    dates = dim_date.select("Date", "DateID")
    places = dim_location.select(F.col("LocationName").alias("Location"), "LocationID")
    base = (attach_nearest(loadable, parsed_readings, bucket_seconds, places=places)
            .withColumn("Date", F.to_date("ReportedAt"))
            .join(dates, "Date", "left"))
    return base.select(
        "AccidentID", "DateID", "LocationID",
        vehicle_key(policy).alias("VehicleID"),
        condition_key(policy).alias("RoadConditionID"),
        "VehiclesInvolved",
        severity_score("Severity", default=policy.default_score).alias("SeverityScore"),
        "Date", "Location", (~F.col("Matched")).alias("Imputed"), *also)


FACT_COLUMNS = ["AccidentID", "DateID", "LocationID", "VehicleID", "RoadConditionID",
                "VehiclesInvolved", "SeverityScore"]


def fact_accidents(keyed: DataFrame) -> DataFrame:
    """The fact columns of :func:`keyed_accidents`."""
    return keyed.select(*FACT_COLUMNS)


def named_facts(tables: dict[str, DataFrame]) -> DataFrame:
    """The stored fact with calendar date and location name in place of their keys."""
    dates = tables["Dim_Date"].select("DateID", "Date")
    places = tables["Dim_Location"].select("LocationID", F.col("LocationName").alias("Location"))
    return (tables["Fact_Accidents"].join(dates, "DateID", "left").join(places, "LocationID", "left")
            .select("AccidentID", "Date", "Location", "VehicleID", "RoadConditionID", "VehiclesInvolved", "SeverityScore"))
