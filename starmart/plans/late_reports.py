"""What late accident reports changed: facts and monthly counts with and without them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.scoring import severity_score
from starmart.functions.timestamps import epoch_micros
from starmart.operators.merge import first_non_null
from starmart.plans import fact, staging
from starmart.plans.audits import MICROS_PER_DAY

COMPARED = ["Date", "Location", "RoadConditionID", "VehiclesInvolved", "SeverityScore"]


def late_report_impact(parsed_accidents: DataFrame, parsed_readings: DataFrame, threshold_days: int = 30,
                       policy: fact.KeyPolicy = fact.KeyPolicy()) -> DataFrame:
    """For each month, the late reports that landed in it and the facts and monthly counts they changed.

    A report is late if it landed more than ``threshold_days`` after its accident. Each month with late reports is compared
    with a warehouse that never received them, all else being equal. No second warehouse is built: leaving
    out reports changes only the accidents that they name, so those alone are merged and matched
    again, once with and once without, and the monthly counts differ by what these accidents add and take away.
    """
    delay = epoch_micros("landed_at") - epoch_micros("ReportedAt")
    month = F.trunc("landed_at", "month")
    rows = parsed_accidents.withColumn("_late", F.when(delay > threshold_days * MICROS_PER_DAY, month))
    late = rows.where("_late is not null")
    listed = late.groupBy(F.col("_late").alias("_month")).agg(F.countDistinct("src_file", "src_row").alias("LateRows"))
    touched = late.where("AccidentID is not null").select("AccidentID", F.col("_late").alias("_month")).distinct()
    reports = rows.join(touched, "AccidentID")
    versions = reports.select("*", F.lit(1).alias("_sign")).unionByName(
        reports.where("_late is null or _late <> _month").select("*", F.lit(-1).alias("_sign")))
    key = F.struct("AccidentID", "_month", "_sign")
    merged = first_non_null(versions.withColumn("_key", key), "_key", staging.MERGED_COLUMNS, staging.ORDER).select(
        "_key.*", *staging.MERGED_COLUMNS)
    facts = fact.attach_nearest(staging.loadable_accidents(merged), parsed_readings).select(
        "AccidentID", "_month", "_sign", F.to_date("ReportedAt").alias("Date"), "Location",
        fact.condition_key(policy).alias("RoadConditionID"), "VehiclesInvolved",
        severity_score("Severity", default=policy.default_score).alias("SeverityScore"))
    # a fact that is the same with and without the late reports stands twice with opposite signs
    changed = facts.groupBy("_month", "AccidentID", *COMPARED).agg(F.sum("_sign").alias("_sign")).where("_sign <> 0")
    per_month = changed.groupBy("_month").agg(F.countDistinct("AccidentID").alias("FactsChanged"))
    counts = (changed.groupBy("_month", "Location", F.trunc("Date", "month").alias("_of"))
              .agg(F.sum("_sign").alias("_all"), F.sum(F.when(F.col("SeverityScore") == 3, F.col("_sign")).otherwise(0)).alias("_severe"))
              .where("_all <> 0 or _severe <> 0").groupBy("_month").agg(F.count("*").alias("ReportRowsChanged")))
    zero = F.lit(0).cast("long")
    return (listed.join(per_month, "_month", "left").join(counts, "_month", "left").select(
        F.year("_month").alias("LandedYear"), F.month("_month").alias("LandedMonth"), "LateRows",
        F.coalesce("FactsChanged", zero).alias("FactsChanged"), F.coalesce("ReportRowsChanged", zero).alias("ReportRowsChanged")))
