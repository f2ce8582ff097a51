"""Take landed workbooks back out of a built warehouse, as if they had never landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans import audits, dimensions, fact, staging
from starmart.plans.incremental import (ACCIDENT_STATE, PLACE_STATE, READING_STATE, accident_state, reading_state,
                                        replace_reports, revise)
from starmart.plans.store import VersionTaken, Warehouse

WITHDRAWN = "_state_withdrawn_files"


def withdraw_workbooks(spark: SparkSession, warehouse: Warehouse, sources: dict[str, DataFrame], files: DataFrame,
                       policy: fact.KeyPolicy = fact.KeyPolicy()) -> dict[str, DataFrame]:
    """Undo the effect of all rows of ``files`` (one column of file names) and publish the result.

    ``warehouse`` must have been built from ``sources``, the landed tables, with ``keep_state=True``. Accidents
    reported in a withdrawn file are merged again from their other reports; matches to its readings move to the nearest
    one left. Dimension members that only withdrawn files supplied go, and all others keep their keys.
    The warehouse remembers what was withdrawn: doing it again changes nothing, and a later withdrawal
    brings nothing back. Everything is published together.
    """
    while True:
        run = warehouse.begin()
        if ACCIDENT_STATE not in run.base:
            raise ValueError(f"{warehouse.root} was refreshed without keep_state=True, so nothing can be withdrawn from it")
        named = files.select(F.col(files.columns[0]).alias("src_file")).where("src_file is not null").distinct()
        new = run.stage("withdrawn", named.join(run.table(WITHDRAWN), "src_file", "left_anti") if WITHDRAWN in run.base else named)
        if new.isEmpty():
            return {name: warehouse.table(name, run.base) for name in run.base}
        gone = run.append(WITHDRAWN, new)
        left = {name: df.join(gone, "src_file", "left_anti") for name, df in sources.items()}
        taken = {name: df.join(new, "src_file", "left_semi") for name, df in sources.items()}
        parsed, readings = staging.parse_accidents(left["accidents"]), staging.parse_readings(left["road_conditions"])

        places = run.table("Dim_Location")
        named_still = left["accidents"].select("Location").distinct()
        run.write("Dim_Location", places.join(named_still, places["LocationName"].eqNullSafe(named_still["Location"]), "left_semi"))
        dates = run.table("Dim_Date")
        seen_still = dimensions.date_members(parsed).select(F.col("Date").alias("_date")).distinct()
        run.write("Dim_Date", dates.join(seen_still, dates["Date"].eqNullSafe(seen_still["_date"]), "left_semi"))
        run.write("Dim_Vehicle", dimensions.dim_vehicle(left["vehicles"]))
        run.write("Dim_RoadCondition", dimensions.dim_road_condition(left["road_conditions"]))

        ids = run.stage("reported_ids", taken["accidents"].select("AccidentID").where("AccidentID is not null").distinct())
        streets = run.stage("streets", taken["road_conditions"].select("Location").where("Location is not null").distinct())
        replace_reports(run, ids, accident_state(parsed.join(ids, "AccidentID", "left_semi")))
        events = run.write(READING_STATE, run.table(READING_STATE).join(streets, "Location", "left_anti").unionByName(
            reading_state(readings.join(streets, "Location", "left_semi"))))
        revise(run, ids, streets, events, policy)
        run.write(PLACE_STATE, left["road_conditions"].select("Location").distinct())
        run.write("unmatched_locations", audits.unmatched_locations(left["accidents"], left["road_conditions"]))
        try:
            manifest = run.commit(carry_over=True, on_base=True)
        except VersionTaken:
            continue
        return {name: warehouse.table(name, manifest) for name in manifest}
