"""Shape of the physical plans: no pairwise joins, no Python in the fact build, pruned scans."""

import pytest

from starmart.plans import dimensions, fact, reports, staging
from starmart.sources.tables import read_sources


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sources(spark, data_dir):
    return read_sources(spark, f"{data_dir}/sf0.001")


def test_fact_plan_has_no_pairwise_join_and_no_python(spark, sources):
    parsed = staging.parse_accidents(sources["accidents"])
    merged = staging.merge_accidents(parsed)
    keyed = fact.keyed_accidents(staging.loadable_accidents(merged),
                                 staging.parse_readings(sources["road_conditions"]),
                                 dimensions.dim_location(parsed), dimensions.dim_date(parsed))
    text = plan_text(fact.fact_accidents(keyed))
    for banned in ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]:
        assert banned not in text


def test_scans_prune_columns_and_push_filters(spark, sources):
    text = plan_text(sources["accidents"].select("AccidentID").where("AccidentID > 5"))
    assert "PushedFilters: [IsNotNull(AccidentID), GreaterThan(AccidentID,5)]" in text
    assert "ReadSchema: struct<AccidentID:bigint>" in text


def test_report_aggregates_the_fact_before_the_dimension_join(spark, sources):
    parsed = staging.parse_accidents(sources["accidents"])
    merged = staging.merge_accidents(parsed)
    dim_location = dimensions.dim_location(parsed)
    dim_date = dimensions.dim_date(parsed)
    keyed = fact.keyed_accidents(staging.loadable_accidents(merged),
                                 staging.parse_readings(sources["road_conditions"]), dim_location, dim_date)
    tables = {"Fact_Accidents": fact.fact_accidents(keyed), "Dim_Location": dim_location,
              "Dim_Vehicle": dimensions.dim_vehicle(sources["vehicles"]),
              "Dim_RoadCondition": dimensions.dim_road_condition(sources["road_conditions"]),
              "Dim_Date": dim_date}
    text = plan_text(reports.vehicles_by_location(tables))
    assert "partial_sum(VehiclesInvolved" in text
