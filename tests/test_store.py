"""Publishing tables together, restarts, and replacing a table with another schema."""

import pytest
from pyspark.sql import functions as F

from starmart.plans.store import VersionTaken, Warehouse, slice_of
from starmart.session import fresh_dir


def test_readers_see_only_committed_sets(spark):
    wh = Warehouse(spark, fresh_dir(spark, "store"))
    assert wh.manifest() == {}
    first = wh.begin()
    first.write("T", spark.range(3))
    first.write("U", spark.range(5))
    first.commit()
    stopped = wh.begin()
    stopped.write("T", spark.range(100))
    # the stopped attempt never commits: readers still see the first set
    assert wh.table("T").count() == 3 and wh.table("U").count() == 5
    again = wh.begin()
    again.write("T", spark.range(7))
    again.write("U", spark.range(8))
    again.commit()
    assert wh.table("T").count() == 7 and wh.table("U").count() == 8


def test_replacing_one_table_keeps_the_others_and_drops_the_old_schema(spark):
    wh = Warehouse(spark, fresh_dir(spark, "store"))
    run = wh.begin()
    run.write("Dim_Location", spark.createDataFrame([("x", 1.5)], "Other string, Width double"))
    run.write("Keep", spark.range(2))
    run.commit()
    new = spark.createDataFrame([(1, "A"), (2, None)], "LocationID long, LocationName string")
    again = wh.begin()
    again.write("Dim_Location", new)
    again.commit(carry_over=True)
    back = wh.table("Dim_Location")
    assert back.columns == ["LocationID", "LocationName"]
    assert sorted(tuple(r) for r in back.collect()) == sorted([(1, "A"), (2, None)], key=repr)
    assert wh.table("Keep").count() == 2


def test_missing_table_is_an_error(spark):
    wh = Warehouse(spark, fresh_dir(spark, "store"))
    with pytest.raises(KeyError):
        wh.table("Nope")


def test_appended_rows_get_a_folder_of_their_own(spark):
    wh = Warehouse(spark, fresh_dir(spark, "store"))
    for i in range(3):
        run = wh.begin()
        run.append("T", spark.range(10 * i, 10 * i + 2))
        run.commit(carry_over=True)
    assert len(wh.manifest()["T"]["folders"]) == 3
    assert sorted(x.id for x in wh.table("T").collect()) == [0, 1, 10, 11, 20, 21]


def test_only_changed_slices_are_written_again(spark):
    wh = Warehouse(spark, fresh_dir(spark, "store"), slices=4)
    run = wh.begin()
    run.write_slices("T", spark.range(40).withColumn("v", F.lit("old")), "id")
    before = run.commit()["T"]["folders"]
    run = wh.begin()
    slices = [r.s for r in spark.range(1, 2).select(slice_of("id", 4).alias("s")).collect()]
    run.write_slices("T", run.table("T", slices).withColumn("v", F.when(F.col("id") == 1, "new").otherwise("old")), "id", slices)
    after = run.commit(carry_over=True)["T"]["folders"]
    assert {part for part in before if before[part] != after[part]} == {str(s) for s in slices}
    assert {r.id: r.v for r in wh.table("T").collect()} == {i: "new" if i == 1 else "old" for i in range(40)}
    assert wh.table("T").columns == ["id", "v"]


def test_a_run_built_on_an_older_version_is_told_so(spark):
    wh = Warehouse(spark, fresh_dir(spark, "store"))
    first, second = wh.begin(), wh.begin()
    first.write("T", spark.range(1))
    second.write("T", spark.range(2))
    second.commit(carry_over=True, on_base=True)
    with pytest.raises(VersionTaken):
        first.commit(carry_over=True, on_base=True)
    assert wh.table("T").count() == 2


def test_versions_follow_commits(spark):
    warehouse = Warehouse(spark, fresh_dir(spark, "order"))
    first, second = warehouse.begin(), warehouse.begin()
    first.write("t", spark.createDataFrame([(1,)], "a int"))
    second.write("t", spark.createDataFrame([(2,)], "a int"))
    second.commit()
    first.commit(carry_over=True)
    assert warehouse.table("t").first()["a"] == 1


def test_writing_slices_moves_no_rows_between_tasks(spark):
    run = Warehouse(spark, fresh_dir(spark, "store"), slices=4).begin()
    rows = spark.range(0, 4000, 1, 3).withColumn("task", F.spark_partition_id())
    stored = run.write_slices("T", rows, "id")
    tasks_of_files = stored.groupBy(F.input_file_name().alias("f")).agg(F.count_distinct("task").alias("n")).collect()
    assert len(tasks_of_files) == 12 and {r.n for r in tasks_of_files} == {1} and stored.count() == 4000
