"""Road-safety analyses over merged accidents: chains of crashes, risky conditions, colliding vehicle types."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.scoring import severity_score
from starmart.functions.text import fold_name
from starmart.functions.timestamps import epoch_micros
from starmart.plans import fact
from starmart.plans.staging import ORDER

SEVERE = 3
#: Stretches in which a street's chains are built on their own before they are joined.
CHAIN_DAYS = 7


def crash_chains(loadable: DataFrame, gap_seconds: int = 3600) -> DataFrame:
    """Runs of two or more accidents on one street, each at most ``gap_seconds`` after the one before.

    ``FirstAt`` and ``LastAt`` are the times of the first and last accident; accidents at one time share a chain.
    Those at exactly midnight are left out, since a date without a time reads as midnight.

    Each street's timeline is cut into weeks, which form their chains independently. Only the first and last chain of
    a week can go on in another, so the step that sees a whole street has two rows a week,
    however many accidents the street has.
    """
    gap = gap_seconds * 1_000_000
    at = epoch_micros("ReportedAt")
    rows = loadable.where(F.col("ReportedAt") != F.col("ReportedAt").cast("date").cast("timestamp_ntz")).select(
        "Location", F.col("ReportedAt").alias("_time"), at.alias("_us"),
        F.floor(at / (CHAIN_DAYS * 86_400_000_000)).alias("_week"),
        (severity_score("Severity") == SEVERE).cast("long").alias("_severe"), "VehiclesInvolved")
    week = Window.partitionBy("Location", "_week").orderBy("_us")
    parts = _joined(rows.select("Location", "_week", "_time", F.col("_time").alias("_end"), "_us", F.col("_us").alias("_end_us"),
                                F.lit(1).cast("long").alias("_n"), "_severe", "VehiclesInvolved"), ["Location", "_week"], week, gap)
    last = F.max("_chain").over(Window.partitionBy("Location", "_week"))
    parts = parts.withColumn("_open", (F.col("_chain") == 0) | (F.col("_chain") == last)).drop("_chain")
    street = Window.partitionBy("Location").orderBy("_us")
    across = _joined(parts.where("_open").drop("_open"), ["Location"], street, gap).drop("_chain")
    return across.unionByName(parts.where("not _open").drop("_week", "_open")).where("_n > 1").select(
        "Location", F.col("_time").alias("FirstAt"), F.col("_end").alias("LastAt"), F.col("_n").alias("Accidents"),
        F.col("_severe").alias("SevereAccidents"), F.col("VehiclesInvolved").alias("TotalVehicles"))


def _joined(parts: DataFrame, by: list[str], order: Window, gap: int) -> DataFrame:
    """Join neighbouring parts of chains whose distance is at most ``gap``; ``_chain`` numbers the results from 0."""
    far = F.coalesce((F.col("_us") - F.lag("_end_us").over(order) > gap).cast("int"), F.lit(0))
    numbered = parts.withColumn("_far", far).withColumn("_chain", F.sum("_far").over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*by, "_chain").agg(
        F.min("_time").alias("_time"), F.max("_end").alias("_end"), F.min("_us").alias("_us"), F.max("_end_us").alias("_end_us"),
        F.sum("_n").alias("_n"), F.sum("_severe").alias("_severe"), F.sum("VehiclesInvolved").alias("VehiclesInvolved"))


def condition_risk(loadable: DataFrame, parsed_readings: DataFrame, within_seconds: int = 3600) -> DataFrame:
    """Accidents under each road condition beside the number its share of the readings would explain.

    An accident counts if a reading at its street lies at most ``within_seconds`` away, and takes that reading's surface
    and visibility. A street's accidents are expected to fall on conditions as its readings do, so
    streets that are read more often, or that are busier, do not distort the comparison. Both
    columns have the same total. Copies of a reading count once.
    """
    condition = ["Surface", "Visibility"]
    near = fact.attach_nearest(loadable, parsed_readings, payload=condition).where(
        F.col("GapMicros") <= within_seconds * 1_000_000)
    observed = near.groupBy("Location", *condition).agg(F.count("*").alias("_seen"))
    readings = (parsed_readings.where(F.col("Location").isNotNull() & F.col("RecordedAt").isNotNull())
                .select("Location", *condition, ORDER).distinct()
                .groupBy("Location", *condition).agg(F.count("*").alias("_read")))
    per_street = Window.partitionBy("Location")
    both = (observed.withColumn("_read", F.lit(0).cast("long"))
            .unionByName(readings.withColumn("_seen", F.lit(0).cast("long")))
            .withColumn("_accidents", F.sum("_seen").over(per_street))
            .withColumn("_readings", F.sum("_read").over(per_street)).where("_accidents > 0"))
    found = both.groupBy(*condition).agg(
        F.sum("_seen").alias("Accidents"), F.sum(F.col("_accidents") * F.col("_read") / F.col("_readings")).alias("Expected"))
    return found.withColumn("RiskRatio", F.col("Accidents") / F.col("Expected"))


def vehicle_type_collisions(facts: DataFrame, links: DataFrame, parsed_vehicles: DataFrame) -> DataFrame:
    """How often two vehicle types meet in an accident, and how often severely.

    ``links`` holds distinct pairs of accident and vehicle. A vehicle's type is the first that its rows
    state in source order, whatever its case and spacing. A type meets itself where two vehicles have it. Each
    pair of types stands once, ``TypeA`` before ``TypeB``. Types are counted for each accident first, so pairs are formed from the
    few types of one accident, never from its vehicles.
    """
    first = (parsed_vehicles.where(F.col("VehicleID").isNotNull() & F.col("VehicleType").isNotNull())
             .groupBy("VehicleID").agg(F.min_by("VehicleType", ORDER).alias("VehicleType")))
    spelled = first.select("VehicleType").distinct().withColumn("Type", fold_name("VehicleType"))
    typed = first.join(spelled, "VehicleType").select("VehicleID", "Type")
    kinds = (links.join(typed, "VehicleID").groupBy("AccidentID", "Type").agg(F.count("*").alias("n"))
             .groupBy("AccidentID").agg(F.sort_array(F.collect_list(F.struct("Type", "n"))).alias("kinds")))
    pairs = F.flatten(F.transform("kinds", lambda a: F.transform(
        F.filter("kinds", lambda b: (b["Type"] > a["Type"]) | ((b["Type"] == a["Type"]) & (b["n"] > 1))),
        lambda b: F.struct(a["Type"].alias("TypeA"), b["Type"].alias("TypeB")))))
    severe = facts.select("AccidentID", (F.col("SeverityScore") == SEVERE).alias("_severe"))
    return (kinds.select("AccidentID", F.explode(pairs).alias("pair")).join(severe, "AccidentID")
            .groupBy("pair.TypeA", "pair.TypeB")
            .agg(F.count("*").alias("Accidents"), F.count_if("_severe").alias("SevereAccidents")))
