"""Staging steps shared by the dimension, fact and audit builds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.timestamps import parse_timestamp
from starmart.operators.merge import first_non_null
from starmart.operators.ordering import source_order

ORDER = "_order"
MERGED_COLUMNS = ["ReportedAt", "Location", "Severity", "VehiclesInvolved"]


def parse_accidents(accidents: DataFrame, layouts: Sequence[str] = ()) -> DataFrame:
    """Accident rows with ``ReportedAt`` parsed and a source-order column ``_order``.

    ``layouts`` names the time layouts accepted beside ISO.
    """
    return (accidents
            .withColumn("ReportedAt", parse_timestamp("ReportedAt", layouts))
            .withColumn(ORDER, source_order()))


def parse_readings(road_conditions: DataFrame, layouts: Sequence[str] = ()) -> DataFrame:
    """Road readings with ``RecordedAt`` parsed and a source-order column ``_order``."""
    return (road_conditions
            .withColumn("RecordedAt", parse_timestamp("RecordedAt", layouts))
            .withColumn(ORDER, source_order()))


def merge_accidents(parsed: DataFrame) -> DataFrame:
    """One row per non-null ``AccidentID``, each column its first non-null value in source order."""
    return first_non_null(parsed, "AccidentID", MERGED_COLUMNS, ORDER)


def missing_reason() -> F.Column:
    """Why a merged accident cannot be loaded, or null when it can."""
    no_time = F.col("ReportedAt").isNull()
    no_place = F.col("Location").isNull()
    return (F.when(no_time & no_place, F.lit("missing ReportedAt and Location"))
            .when(no_time, F.lit("missing ReportedAt"))
            .when(no_place, F.lit("missing Location")))


def rejected_accidents(merged: DataFrame) -> DataFrame:
    """Merged accidents skipped by the fact load, with the reason."""
    return (merged.select("AccidentID", missing_reason().alias("Reason"))
            .where(F.col("Reason").isNotNull()))


def loadable_accidents(merged: DataFrame) -> DataFrame:
    """Merged accidents with both a time and a location."""
    return merged.where(F.col("ReportedAt").isNotNull() & F.col("Location").isNotNull())


def recovered_accidents(accidents: DataFrame, layouts: Sequence[str]) -> DataFrame:
    """Accidents that can be loaded only if ``layouts`` are accepted beside ISO, with the values they then have.

    Both readings of the time are merged in one aggregation over the reports.
    """
    parsed = parse_accidents(accidents.withColumn("_iso", parse_timestamp("ReportedAt")), layouts)
    merged = first_non_null(parsed, "AccidentID", ["ReportedAt", "Location", "_iso"], ORDER)
    return loadable_accidents(merged).where(F.col("_iso").isNull()).select("AccidentID", "ReportedAt", "Location")
