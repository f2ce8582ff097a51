"""Every job with reference SQL gives the same rows as that SQL run in DuckDB."""

import decimal
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from starmart.plans import audits, fact, incremental, jobs, late_reports, reports, safety, staging
from starmart.plans.jobs import snapshots
from starmart.plans.refresh import warehouse_refresh
from starmart.plans.sql import available, reference_sql
from starmart.plans.store import Warehouse
from starmart.session import fresh_dir
from starmart.sources.tables import read_landed, read_sources

TABLES = ["accidents", "road_conditions", "vehicles", "sheet_manifest", "accident_vehicles"]


def datasets():
    base = os.environ["TEST_DATA_DIR"]
    found = [os.path.join(base, "sf0.001")]
    odd = os.path.join(os.path.dirname(base.rstrip("/")), "odd")
    for candidate in (os.path.join(base, "odd"), odd):
        if os.path.isdir(candidate):
            found.append(candidate)
            break
    return found


class Built:
    def __init__(self, spark, folder):
        self.folder = folder
        self.sources = read_sources(spark, folder)
        self.manifest = read_landed(spark, folder, "sheet_manifest")
        self.out = warehouse_refresh(spark, self.sources, Warehouse(spark, fresh_dir(spark, "sqltest")))
        self.parsed = staging.parse_accidents(self.sources["accidents"])
        self.merged = staging.merge_accidents(self.parsed)
        self.attached = fact.attach_nearest(staging.loadable_accidents(self.merged),
                                            staging.parse_readings(self.sources["road_conditions"]))
        self.duck = duckdb.connect()
        for t in TABLES:
            self.duck.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")


@pytest.fixture(scope="module", params=datasets(), ids=os.path.basename)
def built(request, spark):
    return Built(spark, request.param)


def jobs_under_test(spark, b):
    t = b.out.tables
    s = b.sources
    keyed = t["Fact_Accidents"].join(t["imputed_conditions"].select("AccidentID", F.lit(True).alias("Imputed")),
                                     "AccidentID", "left").select(
        "AccidentID", F.coalesce("Imputed", F.lit(False)).alias("Imputed"))
    return {
        "dedupe_accidents": lambda: b.merged,
        "rejected_accidents": lambda: t["rejected_accidents"],
        "nearest_condition": lambda: b.attached.select("AccidentID", "ConditionID", "RecordedAt", "Matched"),
        "dim_location": lambda: t["Dim_Location"],
        "dim_date": lambda: t["Dim_Date"],
        "dim_vehicle": lambda: t["Dim_Vehicle"],
        "dim_road_condition": lambda: t["Dim_RoadCondition"],
        "fact_accidents": lambda: t["Fact_Accidents"],
        "warehouse_refresh": lambda: b.out.row_counts,
        "table_row_counts": lambda: b.out.row_counts,
        "imputed_conditions": lambda: t["imputed_conditions"],
        "unmatched_locations": lambda: t["unmatched_locations"],
        "duplicate_keys": lambda: audits.duplicate_keys(t),
        "orphan_keys": lambda: audits.orphan_keys(t),
        "table_snapshots": lambda: snapshots(t),
        "dropped_source_rows": lambda: audits.dropped_source_rows(s["vehicles"], s["road_conditions"]),
        "timestamp_parse_failures": lambda: audits.timestamp_parse_failures(s["accidents"], s["road_conditions"]),
        "category_profile": lambda: audits.category_profile(s["accidents"], s["road_conditions"], s["vehicles"]),
        "location_name_variants": lambda: audits.location_name_variants(s["accidents"], s["road_conditions"]),
        "conflicting_duplicates": lambda: audits.conflicting_duplicates(b.parsed),
        "duplicate_source_rows": lambda: audits.duplicate_source_rows(s),
        "match_gap_profile": lambda: audits.match_gap_profile(spark, b.attached),
        "condition_match_coverage": lambda: audits.condition_match_coverage(b.attached),
        "late_accident_reports": lambda: audits.late_accident_reports(b.parsed),
        "load_reconciliation": lambda: audits.load_reconciliation(s["accidents"], t["rejected_accidents"], keyed),
        "manifest_reconciliation": lambda: audits.manifest_reconciliation(b.manifest, s),
        "source_contract": lambda: audits.missing_sheets(b.manifest),
        "sheet_schema_check": lambda: audits.missing_columns(b.manifest),
        "incremental_refresh": lambda: incremental.incremental_refresh(
            spark, b.sources, Warehouse(spark, fresh_dir(spark, "sqltest-inc")))["Fact_Accidents"],
        "unmatched_dates": lambda: audits.unmatched_dates(
            b.merged, audits.stale_date_dimension(t["Dim_Date"])),
        "crash_chains": lambda: safety.crash_chains(staging.loadable_accidents(b.merged)),
        "condition_risk": lambda: safety.condition_risk(
            staging.loadable_accidents(b.merged), staging.parse_readings(s["road_conditions"])),
        "late_report_impact": lambda: late_reports.late_report_impact(b.parsed, staging.parse_readings(s["road_conditions"])),
        **{name: (lambda fn=getattr(jobs, name): fn(spark, b.folder)) for name in ["recovered_accidents", *WHOLE_JOBS]},
        **{name: (lambda fn=getattr(reports, name): fn(t)) for name in [
            "accident_prone_locations", "severity_by_road_condition", "monthly_accident_frequency",
            "accident_star_view", "severity_by_surface_visibility", "vehicle_type_severity_mix",
            "severity_by_vehicle_type", "daily_accident_counts", "location_monthly_counts",
            "location_severity_trend"]},
    }


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


#: Jobs that build warehouses of their own take long, so they run on the smallest tables only.
WHOLE_JOBS = ["conformed_warehouse", "withdraw_workbooks", "overlapping_merges", "linked_vehicle_warehouse",
              "vehicle_type_collisions", "fact_history"]
ORDERED = {"accident_prone_locations", "monthly_accident_frequency"}
NO_SPARK_FORM = {"coerce_timestamps", "severity_score", "assign_vehicle_key", "impute_condition_key",
                 "lookup_date_key", "lookup_location_key"}


@pytest.mark.parametrize("name", [n for n in available() if n not in NO_SPARK_FORM])
def test_job_matches_reference_sql(spark, built, name):
    if name in WHOLE_JOBS and built.folder != datasets()[0]:
        pytest.skip("runs on the smallest tables only")
    df = jobs_under_test(spark, built)[name]()
    got = [tuple(norm(x) for x in r) for r in df.collect()]
    res = built.duck.execute(reference_sql(name))
    want = [tuple(norm(x) for x in r) for r in res.fetchall()]
    assert [c[0] for c in res.description] == df.columns
    if name in ORDERED:
        assert got == want
    else:
        assert sorted(got, key=repr) == sorted(want, key=repr)
