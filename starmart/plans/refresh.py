"""The full warehouse refresh: sheets in, five published tables and audits out."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.nearest import DEFAULT_BUCKET_SECONDS
from starmart.plans import audits, dimensions, fact, links, staging
from starmart.plans.store import Warehouse


@dataclass
class RefreshOutput:
    """What a refresh published: the manifest and the tables read back from storage."""

    manifest: dict[str, dict]
    tables: dict[str, DataFrame]
    row_counts: DataFrame


def warehouse_refresh(spark: SparkSession, sources: dict[str, DataFrame], warehouse: Warehouse,
                      policy: fact.KeyPolicy = fact.KeyPolicy(),
                      bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                      on_written: Callable[[str], None] | None = None,
                      keep_state: bool = False,
                      landed_files: DataFrame | None = None,
                      layouts: Sequence[str] = (),
                      accident_vehicles: DataFrame | None = None,
                      further: dict[str, DataFrame] | None = None) -> RefreshOutput:
    """Rebuild every warehouse table from the three sheet tables and publish them together.

    Steps: parse both time columns; merge repeated accident reports; write
    the four dimensions; build the fact from the merged accidents, the stored
    dimensions and the nearest road readings; write the fact and the audits;
    commit all of them in one manifest.  Staged intermediates are written into
    the run's own folder, which cuts the lineage the later steps recompute
    after a lost executor.  ``on_written`` is called with each table name once
    it is stored.  With ``keep_state`` the state tables that later
    incremental merges start from are published too, with ``landed_files`` as
    the files merged so far, and tables with one row per accident are sliced by its id.

    ``layouts`` names time layouts to accept beside ISO.  With ``accident_vehicles`` (links of a vehicle register)
    the fact's ``VehicleID`` is the first vehicle linked to the accident instead of a synthetic
    key, ``LinkedVehicles`` counts them, and the links are stored in ``Accident_Vehicles`` and
    ``rejected_links``.  ``further`` tables are published along.
    """
    notify = on_written or (lambda name: None)
    run = warehouse.begin()

    def store(name: str, df: DataFrame, per_accident: bool = False) -> DataFrame:
        out = run.write_slices(name, df, "AccidentID") if per_accident and keep_state else run.write(name, df)
        notify(name)
        return out

    accidents = sources["accidents"]
    road_conditions = sources["road_conditions"]
    parsed = staging.parse_accidents(accidents, layouts)
    readings = staging.parse_readings(road_conditions, layouts)

    # what costs least comes first, so that a refresh that fails early has lost little
    dim_location = store("Dim_Location", dimensions.dim_location(parsed))
    dim_vehicle = store("Dim_Vehicle", dimensions.dim_vehicle(sources["vehicles"]))
    store("Dim_RoadCondition", dimensions.dim_road_condition(road_conditions))
    dim_date = store("Dim_Date", dimensions.dim_date(parsed))
    store("unmatched_locations", audits.unmatched_locations(accidents, road_conditions))
    if keep_state:
        from starmart.plans.incremental import FILE_STATE, merged_state, write_state
        merged = merged_state(run, parsed)
    else:
        merged = run.stage("merged_accidents", staging.merge_accidents(parsed))
    store("rejected_accidents", staging.rejected_accidents(merged), per_accident=True)

    keyed = run.stage("keyed_accidents", fact.keyed_accidents(
        staging.loadable_accidents(merged), readings, dim_location, dim_date, policy, bucket_seconds))
    facts = fact.fact_accidents(keyed)
    if accident_vehicles is not None:
        judged = run.stage("judged_links", links.judged_links(accident_vehicles, keyed, dim_vehicle))
        usable = judged.where("Reason is null")
        facts = links.with_linked_vehicles(facts, usable)
    store("Fact_Accidents", facts, per_accident=True)
    if accident_vehicles is not None:
        store(links.LINKS, usable.select("AccidentID", "VehicleID"))
        store(links.REJECTED_LINKS, judged.where("Reason is not null").select("AccidentID", "VehicleID", "Reason"))
    store("imputed_conditions", audits.imputed_conditions(keyed), per_accident=True)
    for name, df in (further or {}).items():
        store(name, df)

    if keep_state:
        write_state(run, readings)
        if landed_files is not None:
            run.write(FILE_STATE, landed_files)
    manifest = run.commit()
    tables = {name: warehouse.table(name, manifest) for name in manifest}
    return RefreshOutput(manifest, tables, audits.table_row_counts(tables))
