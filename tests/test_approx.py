"""Approximate reports against exact answers computed from the same tables."""

import math
import os

import pytest
from pyspark.sql import functions as F

from starmart.plans import fact, reports, staging
from starmart.plans.refresh import warehouse_refresh
from starmart.plans.store import Warehouse
from starmart.session import fresh_dir
from starmart.sources.tables import read_sources


@pytest.fixture(scope="module")
def built(spark, data_dir):
    sources = read_sources(spark, os.path.join(data_dir, "sf0.001"))
    out = warehouse_refresh(spark, sources, Warehouse(spark, fresh_dir(spark, "approx")))
    attached = fact.attach_nearest(
        staging.loadable_accidents(staging.merge_accidents(staging.parse_accidents(sources["accidents"]))),
        staging.parse_readings(sources["road_conditions"]))
    return out.tables, attached


def test_gap_quantiles_within_one_percent(built):
    _, attached = built
    gaps = sorted(r.g for r in attached.where("Matched").select(
        (F.col("GapMicros") / 1e6).alias("g")).collect())
    got = {r.Quantile: r.GapSeconds for r in reports.approx_match_gap_quantiles(attached).collect()}
    for q in reports.QUANTILES:
        exact = gaps[max(0, math.ceil(q * len(gaps)) - 1)]
        assert abs(got[q] - exact) <= 0.01 * max(exact, 1e-9)


def test_distinct_locations_within_five_percent(built):
    tables, _ = built
    joined = tables["Fact_Accidents"].join(tables["Dim_Date"], "DateID")
    exact = {(r.Year, r.Month): r.n for r in joined.groupBy("Year", "Month")
             .agg(F.countDistinct("LocationID").alias("n")).collect()}
    got = {(r.Year, r.Month): r.Locations for r in reports.approx_distinct_locations_by_month(tables).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n
