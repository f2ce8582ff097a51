"""Runnable jobs: each takes a session and the folder of landed tables and returns a DataFrame.

Jobs that need the warehouse run a full refresh into a fresh folder below the
session's checkpoint root and work on the tables read back from it, exactly as
a scheduled refresh followed by reporting would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.hashing import seeded_key
from starmart.functions.scoring import severity_score
from starmart.functions.timestamps import FURTHER_LAYOUTS, parse_timestamp
from starmart.operators.keys import lookup_key
from starmart.operators.ordering import source_order
from starmart.plans import (audits, dimensions, fact, history, incremental, late_reports, links, model, places, reports,
                            safety, staging, withdrawal)
from starmart.plans.refresh import RefreshOutput, warehouse_refresh as run_refresh
from starmart.plans.store import Warehouse
from starmart.session import fresh_dir
from starmart.sources.tables import read_landed, read_sources


def new_warehouse(spark: SparkSession, label: str = "warehouse") -> Warehouse:
    return Warehouse(spark, fresh_dir(spark, label))


def refreshed(spark: SparkSession, source_dir: str) -> RefreshOutput:
    """A full refresh of a new warehouse from the landed tables of ``source_dir``."""
    return run_refresh(spark, read_sources(spark, source_dir), new_warehouse(spark))


def _parsed(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.parse_accidents(read_landed(spark, source_dir, "accidents"))


def _merged(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.merge_accidents(_parsed(spark, source_dir))


def _readings(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.parse_readings(read_landed(spark, source_dir, "road_conditions"))


def _attached(spark: SparkSession, source_dir: str) -> DataFrame:
    loadable = staging.loadable_accidents(_merged(spark, source_dir))
    return fact.attach_nearest(loadable, _readings(spark, source_dir))


def _publish_one(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    return new_warehouse(spark).replace(name, df)


# -- staging and matching ---------------------------------------------------------------
def coerce_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct raw time string of accidents and readings with its parsed value."""
    raw = (read_landed(spark, source_dir, "accidents").select(F.col("ReportedAt").alias("Raw"))
           .unionByName(read_landed(spark, source_dir, "road_conditions")
                        .select(F.col("RecordedAt").alias("Raw"))))
    return raw.distinct().select("Raw", parse_timestamp("Raw").alias("Parsed"))


def dedupe_accidents(spark: SparkSession, source_dir: str) -> DataFrame:
    return _merged(spark, source_dir)


def rejected_accidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The audit table that a refresh stores beside the warehouse."""
    return refreshed(spark, source_dir).tables["rejected_accidents"]


def severity_score_job(spark: SparkSession, source_dir: str) -> DataFrame:
    labels = read_landed(spark, source_dir, "accidents").select("Severity").distinct()
    return labels.select("Severity", severity_score("Severity").alias("SeverityScore"))


def nearest_condition(spark: SparkSession, source_dir: str) -> DataFrame:
    return _attached(spark, source_dir).select("AccidentID", "ConditionID", "RecordedAt", "Matched")


def assign_vehicle_key(spark: SparkSession, source_dir: str) -> DataFrame:
    ids = (read_landed(spark, source_dir, "accidents").select("AccidentID")
           .where(F.col("AccidentID").isNotNull()).distinct())
    return ids.select("AccidentID", seeded_key("AccidentID").alias("VehicleID"))


def impute_condition_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return _attached(spark, source_dir).select(
        "AccidentID", fact.condition_key().alias("RoadConditionID"), (~F.col("Matched")).alias("Imputed"))


def lookup_date_key(spark: SparkSession, source_dir: str) -> DataFrame:
    dim = dimensions.dim_date(_parsed(spark, source_dir))
    merged = _merged(spark, source_dir).select("AccidentID", F.to_date("ReportedAt").alias("Date"))
    return lookup_key(merged, dim, "Date", "Date", "DateID").select("AccidentID", "Date", "DateID")


def lookup_location_key(spark: SparkSession, source_dir: str) -> DataFrame:
    dim = dimensions.dim_location(_parsed(spark, source_dir))
    merged = _merged(spark, source_dir).select("AccidentID", "Location")
    return lookup_key(merged, dim, "Location", "LocationName", "LocationID").select(
        "AccidentID", "Location", "LocationID")


# -- dimensions and the fact ---------------------------------------------------------------
def dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish_one(spark, "Dim_Location", dimensions.dim_location(_parsed(spark, source_dir)))


def dim_vehicle(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish_one(spark, "Dim_Vehicle",
                        dimensions.dim_vehicle(read_landed(spark, source_dir, "vehicles")))


def dim_road_condition(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish_one(spark, "Dim_RoadCondition",
                        dimensions.dim_road_condition(read_landed(spark, source_dir, "road_conditions")))


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish_one(spark, "Dim_Date", dimensions.dim_date(_parsed(spark, source_dir)))


def fact_accidents(spark: SparkSession, source_dir: str) -> DataFrame:
    return refreshed(spark, source_dir).tables["Fact_Accidents"]


def warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return refreshed(spark, source_dir).row_counts


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return refreshed(spark, source_dir).row_counts


SNAPSHOT_KEYS = {
    "Dim_Location": "LocationID",
    "Dim_Vehicle": "VehicleID",
    "Dim_RoadCondition": "ConditionID",
    "Dim_Date": "DateID",
    "Fact_Accidents": "AccidentID",
}


def snapshots(tables: dict[str, DataFrame], n: int = 10) -> DataFrame:
    """The ``n`` rows with the smallest key of each warehouse table, as one result."""
    out = None
    for name in schemas.WAREHOUSE_TABLES:
        df = tables[name]
        key = SNAPSHOT_KEYS[name]
        rest = [c for c in df.columns if c != key]
        top = (df.orderBy(F.asc_nulls_first(key), *[F.asc_nulls_first(c) for c in rest]).limit(n)
               .withColumn("TableName", F.lit(name)))
        out = top if out is None else out.unionByName(top, allowMissingColumns=True)
    columns = ["TableName"] + [f.name for name in schemas.WAREHOUSE_TABLES
                               for f in schemas.WAREHOUSE_SCHEMAS[name].fields]
    seen: list[str] = []
    for c in columns:
        if c not in seen:
            seen.append(c)
    return out.select(*seen)


def table_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    return snapshots(refreshed(spark, source_dir).tables)


def run_report_suite(spark: SparkSession, tables: dict[str, DataFrame], out_root: str) -> DataFrame:
    """Run the six stored reports with their defaults, write each to its own folder, count the rows."""
    out = None
    for name, report in reports.REPORTS.items():
        path = f"{out_root}/{name}"
        report(tables).write.mode("overwrite").parquet(path)
        part = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("RowCount")).select(
            F.lit(name).alias("ReportName"), "RowCount")
        out = part if out is None else out.unionByName(part)
    return out


def report_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    built = refreshed(spark, source_dir)
    return run_report_suite(spark, built.tables, fresh_dir(spark, "reports"))


# -- audits ---------------------------------------------------------------------------------
def unmatched_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.unmatched_locations(read_landed(spark, source_dir, "accidents"),
                                      read_landed(spark, source_dir, "road_conditions"))


def unmatched_dates(spark: SparkSession, source_dir: str, dropped_year: int = 2024) -> DataFrame:
    stale = audits.stale_date_dimension(dimensions.dim_date(_parsed(spark, source_dir)), dropped_year)
    return audits.unmatched_dates(_merged(spark, source_dir), stale)


def imputed_conditions(spark: SparkSession, source_dir: str) -> DataFrame:
    return refreshed(spark, source_dir).tables["imputed_conditions"]


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.duplicate_keys(refreshed(spark, source_dir).tables)


def orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.orphan_keys(refreshed(spark, source_dir).tables)


def dropped_source_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    dropped = audits.dropped_source_rows(read_landed(spark, source_dir, "vehicles"),
                                         read_landed(spark, source_dir, "road_conditions"))
    return _publish_one(spark, "dropped_source_rows", dropped)


def timestamp_parse_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.timestamp_parse_failures(read_landed(spark, source_dir, "accidents"),
                                           read_landed(spark, source_dir, "road_conditions"))


def category_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_sources(spark, source_dir)
    return audits.category_profile(s["accidents"], s["road_conditions"], s["vehicles"])


def location_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.location_name_variants(read_landed(spark, source_dir, "accidents"),
                                         read_landed(spark, source_dir, "road_conditions"))


def conflicting_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.conflicting_duplicates(_parsed(spark, source_dir))


def duplicate_source_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.duplicate_source_rows(read_sources(spark, source_dir))


def match_gap_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.match_gap_profile(spark, _attached(spark, source_dir))


def late_accident_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.late_accident_reports(_parsed(spark, source_dir))


def load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    built = refreshed(spark, source_dir)
    keyed = built.tables["Fact_Accidents"].join(
        built.tables["imputed_conditions"].select("AccidentID", F.lit(True).alias("Imputed")),
        "AccidentID", "left").select("AccidentID", F.coalesce("Imputed", F.lit(False)).alias("Imputed"))
    return audits.load_reconciliation(read_landed(spark, source_dir, "accidents"),
                                      built.tables["rejected_accidents"], keyed)


def manifest_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.manifest_reconciliation(read_landed(spark, source_dir, "sheet_manifest"),
                                          read_sources(spark, source_dir))


def source_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    missing = audits.missing_sheets(read_landed(spark, source_dir, "sheet_manifest"))
    return _publish_one(spark, "missing_sheets", missing)


def sheet_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    missing = audits.missing_columns(read_landed(spark, source_dir, "sheet_manifest"))
    return _publish_one(spark, "missing_columns", missing)


# -- reports --------------------------------------------------------------------------------
def _report(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return getattr(reports, name)(refreshed(spark, source_dir).tables)
    job.__name__ = name
    job.__doc__ = getattr(reports, name).__doc__
    return job


accidents_by_vehicle_type = _report("accidents_by_vehicle_type")
avg_severity_by_surface = _report("avg_severity_by_surface")
top_severe_locations = _report("top_severe_locations")
accidents_by_month_severity = _report("accidents_by_month_severity")
accidents_by_visibility = _report("accidents_by_visibility")
vehicles_by_location = _report("vehicles_by_location")
accident_prone_locations = _report("accident_prone_locations")
severity_by_road_condition = _report("severity_by_road_condition")
monthly_accident_frequency = _report("monthly_accident_frequency")
accident_star_view = _report("accident_star_view")
severity_by_surface_visibility = _report("severity_by_surface_visibility")
vehicle_type_severity_mix = _report("vehicle_type_severity_mix")
severity_by_vehicle_type = _report("severity_by_vehicle_type")
daily_accident_counts = _report("daily_accident_counts")
location_monthly_counts = _report("location_monthly_counts")
location_severity_trend = _report("location_severity_trend")
approx_top_locations = _report("approx_top_locations")
approx_distinct_locations_by_month = _report("approx_distinct_locations_by_month")


def approx_match_gap_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_match_gap_quantiles(_attached(spark, source_dir))


def incremental_refresh(spark: SparkSession, source_dir: str, cutoff: str = "2025-01-01 00:00:00") -> DataFrame:
    """Build from the rows landed before ``cutoff``, merge the later ones, return the fact."""
    tables = incremental.incremental_refresh(spark, read_sources(spark, source_dir), new_warehouse(spark), cutoff)
    return tables["Fact_Accidents"]


def severity_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Situations ranked by the severity model trained on the refreshed warehouse."""
    return model.rank_situations(refreshed(spark, source_dir).tables)


def condition_match_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per street, the share of loadable accidents matched to a reading within one hour."""
    return audits.condition_match_coverage(_attached(spark, source_dir))


def recovered_accidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accidents that day-first dates and spreadsheet day numbers make loadable."""
    return staging.recovered_accidents(read_landed(spark, source_dir, "accidents"), list(FURTHER_LAYOUTS))


def crash_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    return safety.crash_chains(staging.loadable_accidents(_merged(spark, source_dir)))


def condition_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    return safety.condition_risk(staging.loadable_accidents(_merged(spark, source_dir)), _readings(spark, source_dir))


def conformed_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts of a warehouse in which every street has one name."""
    return fact.named_facts(places.conformed_warehouse(spark, read_sources(spark, source_dir), new_warehouse(spark)).tables)


def withdraw_workbooks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact after workbooks with incomplete sheet headers were taken back out of the warehouse."""
    sources, warehouse = read_sources(spark, source_dir), new_warehouse(spark)
    run_refresh(spark, sources, warehouse, keep_state=True)
    wrong = audits.missing_columns(read_landed(spark, source_dir, "sheet_manifest")).select("file_name")
    return withdrawal.withdraw_workbooks(spark, warehouse, sources, wrong)["Fact_Accidents"]


def late_report_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_reports.late_report_impact(_parsed(spark, source_dir), _readings(spark, source_dir))


def overlapping_merges(spark: SparkSession, source_dir: str, cutoff: str = "2025-01-01 00:00:00") -> DataFrame:
    """The fact after two merges that ran at the same time."""
    return fact.named_facts(incremental.overlapping_merges(spark, read_sources(spark, source_dir), new_warehouse(spark), cutoff))


def _linked(spark: SparkSession, source_dir: str) -> RefreshOutput:
    return run_refresh(spark, read_sources(spark, source_dir), new_warehouse(spark),
                       accident_vehicles=read_landed(spark, source_dir, "accident_vehicles"))


def linked_vehicle_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts with the vehicles that the register links to them."""
    return _linked(spark, source_dir).tables["Fact_Accidents"]


def vehicle_type_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = _linked(spark, source_dir).tables
    vehicles = read_landed(spark, source_dir, "vehicles").withColumn(staging.ORDER, source_order())
    return safety.vehicle_type_collisions(tables["Fact_Accidents"], tables[links.LINKS], vehicles)


def fact_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.fact_history(spark, read_landed(spark, source_dir, "accidents"), read_landed(spark, source_dir, "road_conditions"))
