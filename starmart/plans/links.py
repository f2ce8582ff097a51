"""The vehicles involved in each accident, from the register's links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.ordering import source_order
from starmart.plans.staging import ORDER

LINKS = "Accident_Vehicles"
REJECTED_LINKS = "rejected_links"


def judged_links(links: DataFrame, facts: DataFrame, dim_vehicle: DataFrame) -> DataFrame:
    """``AccidentID, VehicleID, _order, Reason`` for every distinct pair of accident and vehicle.

    ``_order`` is the pair's first position in the files. ``Reason`` tells why a pair cannot be used: an id is
    missing, or it names no fact or no vehicle. It is null for usable links.
    """
    pairs = links.withColumn(ORDER, source_order()).groupBy("AccidentID", "VehicleID").agg(F.min(ORDER).alias(ORDER))
    whole = F.col("AccidentID").isNotNull() & F.col("VehicleID").isNotNull()
    partial = pairs.where(~whole).withColumn("Reason", F.concat_ws(
        ", ", F.when(F.col("AccidentID").isNull(), "missing AccidentID"), F.when(F.col("VehicleID").isNull(), "missing VehicleID")))
    accident = facts.select("AccidentID", F.lit(True).alias("_accident"))
    vehicle = dim_vehicle.select("VehicleID").distinct().withColumn("_vehicle", F.lit(True))
    looked_up = pairs.where(whole).join(accident, "AccidentID", "left").join(vehicle, "VehicleID", "left")
    reason = F.concat_ws(", ", F.when(F.col("_accident").isNull(), "no such fact"), F.when(F.col("_vehicle").isNull(), "no such vehicle"))
    return looked_up.select("AccidentID", "VehicleID", ORDER, F.nullif(reason, F.lit("")).alias("Reason")).unionByName(partial)


def with_linked_vehicles(facts: DataFrame, usable: DataFrame) -> DataFrame:
    """``facts`` with the vehicle linked first in place of the synthetic key, and the number of linked ones."""
    per_accident = usable.groupBy("AccidentID").agg(
        F.min_by("VehicleID", ORDER).alias("VehicleID"), F.count("*").alias("LinkedVehicles"))
    columns = [c for c in facts.columns if c != "AccidentID"]
    return facts.withColumnRenamed("VehicleID", "_made_up").join(per_accident, "AccidentID", "left").select(
        "AccidentID", *columns, F.coalesce("LinkedVehicles", F.lit(0).cast("long")).alias("LinkedVehicles"))
