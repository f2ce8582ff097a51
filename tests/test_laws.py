"""Laws of the refresh: reproducible, independent of storage layout, no accident lost."""

import os

import pytest
from pyspark.sql import functions as F

from starmart import schemas
from starmart.plans.refresh import warehouse_refresh
from starmart.plans.store import Warehouse
from starmart.session import fresh_dir
from starmart.sources.tables import read_sources


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def two_builds(spark, data_dir):
    sources = read_sources(spark, os.path.join(data_dir, "sf0.001"))
    warehouse = Warehouse(spark, fresh_dir(spark, "laws"))
    first = warehouse_refresh(spark, sources, warehouse)
    first_rows = {name: rows(first.tables[name]) for name in schemas.WAREHOUSE_TABLES}
    # the same rows split differently and in another storage order
    shuffled = {name: df.repartition(7, F.rand(3)).sortWithinPartitions(F.rand(5))
                for name, df in sources.items()}
    second = warehouse_refresh(spark, shuffled, warehouse)
    return sources, first_rows, second


def test_second_refresh_on_reordered_rows_gives_identical_tables(two_builds):
    _, first_rows, second = two_builds
    for name in schemas.WAREHOUSE_TABLES:
        assert rows(second.tables[name]) == first_rows[name], name


def test_facts_and_rejects_partition_the_accident_ids(two_builds):
    sources, _, second = two_builds
    ids = {r.AccidentID for r in sources["accidents"].where("AccidentID is not null").select("AccidentID").distinct().collect()}
    facts = [r.AccidentID for r in second.tables["Fact_Accidents"].select("AccidentID").collect()]
    rejected = [r.AccidentID for r in second.tables["rejected_accidents"].select("AccidentID").collect()]
    assert len(facts) == len(set(facts))
    assert set(facts).isdisjoint(rejected)
    assert set(facts) | set(rejected) == ids


def test_keys_are_dense(two_builds):
    _, _, second = two_builds
    for name, key in [("Dim_Location", "LocationID"), ("Dim_Date", "DateID")]:
        keys = sorted(r[key] for r in second.tables[name].select(key).collect())
        assert keys == list(range(1, len(keys) + 1))


def test_every_fact_key_of_date_and_location_exists(two_builds):
    _, _, second = two_builds
    t = second.tables
    assert t["Fact_Accidents"].join(t["Dim_Date"], "DateID", "left_anti").count() == 0
    assert t["Fact_Accidents"].join(t["Dim_Location"], "LocationID", "left_anti").count() == 0


def test_declared_tables_start_empty_with_their_schemas(spark):
    warehouse = Warehouse(spark, fresh_dir(spark, "declare"))
    warehouse.declare(schemas.WAREHOUSE_SCHEMAS)
    for name, schema in schemas.WAREHOUSE_SCHEMAS.items():
        table = warehouse.table(name)
        assert table.count() == 0
        assert [(f.name, f.dataType) for f in table.schema.fields] == [(f.name, f.dataType) for f in schema.fields]
