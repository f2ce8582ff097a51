"""Incremental refresh: merge newly landed rows into a published warehouse.

Two state tables make the merge exact.  ``_state_accidents`` holds, per
accident, each column's first non-null value together with its source
position; folding in new rows is a ``min`` over ``(position, value)`` structs,
so the merged values equal those of a full rebuild over all rows whatever the
landing order.  ``_state_readings`` holds the road readings collapsed to one
per (location, time), earliest in source order, which is all the nearest-time
match needs.

A merge recomputes the accidents it reports and those at a street that received new readings, and
replaces those that changed.  Tables with one row per accident are sliced by its id, and
only slices that hold a changed accident are written again.  Existing location
and date members keep their keys; new members are numbered after the current
maximum in first-seen order among the new rows.  The dimensions, the readings and the set of
reading locations take each batch as a further folder instead of being rewritten.
Merges of landed files also record them in ``_state_landed_files``.

A merge publishes only on top of the version it has read.  If another one was faster, it is
done again on the newest version, so overlapping merges lose nothing and number no member twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.keys import first_seen_keys
from starmart.operators.merge import first_non_null_with_order
from starmart.plans import audits, dimensions, fact, staging
from starmart.plans.store import Run, VersionTaken, Warehouse, slice_of

ACCIDENT_STATE = "_state_accidents"
READING_STATE = "_state_readings"
PLACE_STATE = "_state_reading_locations"
FILE_STATE = "_state_landed_files"
# In the accident state: the run in which reports last changed the accident.
CHANGED_BY = "_changed_by"
# So few street names are sent to every task to leave out readings elsewhere; for more, the match takes all readings.
FEW_STREETS = 100_000


def accident_state(parsed: DataFrame) -> DataFrame:
    """Per accident, ``(o, v)`` of each merged column's first non-null value."""
    return first_non_null_with_order(parsed, "AccidentID", staging.MERGED_COLUMNS, staging.ORDER)


def combine_accident_state(old: DataFrame, new: DataFrame, run_id: str) -> DataFrame:
    """Both states folded into one in a single aggregation; accidents of ``new`` are marked as changed by ``run_id``."""
    marked = new.withColumn(CHANGED_BY, F.lit(run_id))
    return (old.drop(CHANGED_BY).unionByName(marked, allowMissingColumns=True).groupBy("AccidentID")
            .agg(*[F.min(c).alias(c) for c in staging.MERGED_COLUMNS], F.max(CHANGED_BY).alias(CHANGED_BY)))


def merged_from_state(state: DataFrame, *also: Column) -> DataFrame:
    return state.select("AccidentID", *[F.col(f"{c}.v").alias(c) for c in staging.MERGED_COLUMNS], *also)


def reading_state(parsed_readings: DataFrame) -> DataFrame:
    """Usable readings collapsed to the earliest in source order per (location, time)."""
    usable = parsed_readings.where(F.col("Location").isNotNull() & F.col("RecordedAt").isNotNull())
    return (usable.groupBy("Location", "RecordedAt")
            .agg(F.min(F.struct(F.col(staging.ORDER).alias("o"), "ConditionID")).alias("_m"))
            .select("Location", "RecordedAt", F.col("_m.o").alias(staging.ORDER), F.col("_m.ConditionID")))


def merged_state(run: Run, parsed_accidents: DataFrame) -> DataFrame:
    """Write the accident state that later merges start from; returns the merged accidents that it holds."""
    return merged_from_state(run.write_slices(ACCIDENT_STATE, accident_state(parsed_accidents), "AccidentID"))


def write_state(run: Run, parsed_readings: DataFrame) -> None:
    """Write the other tables that later merges start from, including the maintained daily counts."""
    run.write("daily_counts", daily_counts(run.table("Fact_Accidents").join(run.table("Dim_Date"), "DateID")))
    run.write(READING_STATE, reading_state(parsed_readings))
    run.write(PLACE_STATE, parsed_readings.select("Location").distinct())


def _extend(existing: DataFrame, members: DataFrame, value: str, dim_value: str, key: str) -> DataFrame:
    """New members of ``members`` (``value``, ``_order``) absent from ``existing``, keyed after its maximum."""
    known = existing.select(F.col(dim_value).alias("_known"))
    members = members.groupBy(value).agg(F.min(staging.ORDER).alias(staging.ORDER))
    fresh = members.join(known, members[value].eqNullSafe(known["_known"]), "left_anti")
    top = existing.agg(F.max(key).alias("m")).first()["m"] or 0
    return first_seen_keys(fresh, value, staging.ORDER, key, start=top + 1)


def daily_counts(facts_with_dates: DataFrame) -> DataFrame:
    """Facts and severe facts per calendar ``Date``."""
    return (facts_with_dates.groupBy("Date")
            .agg(F.count(F.lit(1)).alias("Accidents"),
                 F.count(F.when(F.col("SeverityScore") == 3, 1)).alias("SevereAccidents")))


def _slices_with(run: Run, name: str, ids: DataFrame) -> list[int]:
    """The slices of a table that hold, or would hold, the accidents ``ids``."""
    return [r.s for r in ids.select(slice_of("AccidentID", run.base[name]["slices"]).alias("s")).distinct().collect()]


def fold_reports(run: Run, reported: DataFrame) -> None:
    """Fold the state of newly reported accidents into the stored one."""
    changed = _slices_with(run, ACCIDENT_STATE, reported)
    if changed:
        run.write_slices(ACCIDENT_STATE, combine_accident_state(run.table(ACCIDENT_STATE, changed), reported, run.run_id),
                         "AccidentID", changed)


def replace_reports(run: Run, ids: DataFrame, state: DataFrame) -> None:
    """Put ``state`` in place of what is stored of the accidents ``ids``; those without a row there are gone."""
    _upsert(run, ACCIDENT_STATE, ids, state.withColumn(CHANGED_BY, F.lit(run.run_id)))


def _upsert(run: Run, name: str, ids: DataFrame, fresh: DataFrame) -> DataFrame:
    """Replace the rows of the accidents ``ids`` by ``fresh`` ones; slices that hold none of them keep their files."""
    changed = _slices_with(run, name, ids)
    if not changed:
        return run.table(name)
    kept = run.table(name, changed).join(ids, "AccidentID", "left_anti")
    return run.write_slices(name, kept.unionByName(fresh, allowMissingColumns=True), "AccidentID", changed)


def revise(run: Run, ids: DataFrame, places: DataFrame, events: DataFrame, policy: fact.KeyPolicy) -> None:
    """Bring all tables with one row per accident in line with changed reports and readings.

    ``ids`` names the accidents whose reports changed; the accident state of ``run`` already holds what is now known of them.
    At the streets ``places`` readings came or went, ``events`` are all readings there are now.
    The dimensions of ``run`` must be complete.
    """
    changed_now = F.col(CHANGED_BY).eqNullSafe(F.lit(run.run_id)) if CHANGED_BY in run.table(ACCIDENT_STATE).columns else F.lit(False)
    merged = merged_from_state(run.table(ACCIDENT_STATE), changed_now.alias("Reported"))
    loadable = staging.loadable_accidents(merged)
    again = run.stage("accidents_to_match", loadable.where("Reported").unionByName(
        loadable.where("not Reported").join(places, "Location", "left_semi")))
    streets = again.select("Location").distinct()
    if streets.limit(FEW_STREETS + 1).count() <= FEW_STREETS:
        events = events.join(F.broadcast(streets), "Location", "left_semi")
    keyed = run.stage("keyed_accidents", fact.keyed_accidents(
        again, events, run.table("Dim_Location"), run.table("Dim_Date"), policy, also=["Reported"]))

    before = run.table("Fact_Accidents").select("AccidentID", F.col("RoadConditionID").alias("_key")).join(
        run.table("imputed_conditions").select("AccidentID", F.lit(True).alias("_imputed")), "AccidentID", "left")
    same = F.col("RoadConditionID").eqNullSafe(F.col("_key")) & (F.col("Imputed") == F.coalesce("_imputed", F.lit(False)))
    moved = keyed.where("not Reported").join(before, "AccidentID").where(~same).select(keyed.columns)
    now = run.stage("changed_accidents", keyed.where("Reported").unionByName(moved))
    changed = ids.unionByName(now.where("not Reported").select("AccidentID"))

    facts = _upsert(run, "Fact_Accidents", changed, fact.fact_accidents(now))
    _upsert(run, "rejected_accidents", ids, staging.rejected_accidents(merged.where("Reported")))
    _upsert(run, "imputed_conditions", changed, audits.imputed_conditions(now))
    if "daily_counts" in run.base:
        run.write("daily_counts", daily_counts(facts.join(run.table("Dim_Date"), "DateID")))


def apply_increment(spark: SparkSession, warehouse: Warehouse, sources: dict[str, DataFrame],
                    policy: fact.KeyPolicy = fact.KeyPolicy(),
                    landed_files: DataFrame | None = None,
                    before_commit: Callable[[], None] | None = None) -> dict[str, DataFrame]:
    """Merge the rows of ``sources`` into the published warehouse and publish the result.

    ``landed_files`` names the files the rows came from.  Returns the newly
    published tables read back.  Merges may overlap: one that finds another published first starts
    again from there.  ``before_commit`` is called once, when the first attempt is about to publish.
    """
    while True:
        run = warehouse.begin()
        _merge(run, sources, policy, landed_files)
        if before_commit:
            before_commit()
            before_commit = None
        try:
            manifest = run.commit(carry_over=True, on_base=True)
        except VersionTaken:
            continue
        return {name: warehouse.table(name, manifest) for name in manifest}


def _merge(run: Run, sources: dict[str, DataFrame], policy: fact.KeyPolicy, landed_files: DataFrame | None) -> None:
    parsed = staging.parse_accidents(sources["accidents"])
    readings = staging.parse_readings(sources["road_conditions"])

    new_locations = _extend(run.table("Dim_Location"), parsed.select("Location", staging.ORDER), "Location",
                            "LocationName", "LocationID")
    run.append("Dim_Location", new_locations.select("LocationID", F.col("Location").alias("LocationName")))
    new_dates = _extend(run.table("Dim_Date"), dimensions.date_members(parsed), "Date", "Date", "DateID")
    run.append("Dim_Date", dimensions.with_date_parts(new_dates))
    run.append("Dim_Vehicle", dimensions.dim_vehicle(sources["vehicles"]))
    run.append("Dim_RoadCondition", dimensions.dim_road_condition(sources["road_conditions"]))

    new_state = run.stage("reported_state", accident_state(parsed))
    ids = new_state.select("AccidentID")
    fold_reports(run, new_state)
    new_readings = run.stage("new_readings", reading_state(readings))
    events = run.append(READING_STATE, new_readings)
    revise(run, ids, new_readings.select("Location").distinct(), events, policy)

    places = run.append(PLACE_STATE, sources["road_conditions"].select("Location").distinct())
    run.write("unmatched_locations", run.table("unmatched_locations").unionByName(
        sources["accidents"].select("Location").distinct()).distinct().subtract(places.distinct()))
    if landed_files is not None:
        run.append(FILE_STATE, landed_files)


def incremental_refresh(spark: SparkSession, sources: dict[str, DataFrame], warehouse: Warehouse,
                        cutoff: str = "2025-01-01 00:00:00",
                        policy: fact.KeyPolicy = fact.KeyPolicy()) -> dict[str, DataFrame]:
    """Build from rows landed before ``cutoff``, then merge the rest; returns the final tables."""
    from starmart.plans.refresh import warehouse_refresh
    limit = F.lit(cutoff).cast("timestamp_ntz")
    before = {k: v.where(F.col("landed_at") < limit) for k, v in sources.items()}
    after = {k: v.where(F.col("landed_at") >= limit) for k, v in sources.items()}
    warehouse_refresh(spark, before, warehouse, policy, keep_state=True)
    return apply_increment(spark, warehouse, after, policy)


def overlapping_merges(spark: SparkSession, sources: dict[str, DataFrame], warehouse: Warehouse,
                       cutoff: str = "2025-01-01 00:00:00",
                       policy: fact.KeyPolicy = fact.KeyPolicy()) -> dict[str, DataFrame]:
    """Build from rows landed before ``cutoff``, then merge the rest in two merges at once; returns the final tables.

    One merge brings the rows that landed in odd calendar months, the other those of even ones. The second runs
    from start to end while the first is about to publish, so the first has to take its work in.
    """
    from starmart.plans.refresh import warehouse_refresh
    limit = F.lit(cutoff).cast("timestamp_ntz")
    warehouse_refresh(spark, {k: v.where(F.col("landed_at") < limit) for k, v in sources.items()}, warehouse, policy, keep_state=True)
    odd, even = ({k: v.where((F.col("landed_at") >= limit) & (F.month("landed_at") % 2 == rest)) for k, v in sources.items()}
                 for rest in (1, 0))
    return apply_increment(spark, warehouse, odd, policy,
                           before_commit=lambda: apply_increment(spark, warehouse, even, policy))
