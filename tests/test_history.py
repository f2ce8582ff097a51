"""At any moment the valid versions are the facts that a refresh would have built from the rows landed by then."""

import datetime as dt
import random

from pyspark.sql import functions as F

from helpers import accidents, readings, rows_of, vehicles
from starmart.plans import fact, history
from starmart.plans.refresh import warehouse_refresh
from starmart.plans.store import Warehouse
from starmart.session import fresh_dir


def test_versions_are_the_facts_of_their_time(spark):
    """Made-up rows: few streets and times, so that re-sent reports, ties and nearer readings are common."""
    rnd = random.Random(8)
    time = lambda: str(dt.datetime(2024, 1, 1) + dt.timedelta(minutes=15 * rnd.randrange(300)))
    acc = rc = None
    moments = [dt.datetime(2024, 2, day) for day in (1, 2, 3, 5)]
    for i, landed in enumerate(moments):
        name = f"{'dbca'[i]}.xlsx"  # file names do not follow the landing
        a = accidents(spark, [(rnd.randrange(12), rnd.choice([time(), None]), rnd.choice(["A", "B", "C", None]),
                               rnd.choice(["Severe", None]), rnd.choice([1, None])) for _ in range(10)], file_name=name, landed_at=landed)
        r = readings(spark, [(rnd.randrange(99), rnd.choice(["A", "A", "B"]), time(), "Dry", "Clear") for _ in range(12)],
                     file_name=name, landed_at=landed)
        acc, rc = (acc.unionByName(a).unionByName(a), rc.unionByName(r)) if acc else (a, r)
    found = history.fact_history(spark, acc, rc)
    found.write.parquet(path := fresh_dir(spark, "found"))
    found = spark.read.parquet(path)
    columns = ["AccidentID", *history.VERSION]
    for moment in moments:
        at = F.lit(moment).cast("timestamp_ntz")
        sources = {"accidents": acc.where(F.col("landed_at") <= at), "road_conditions": rc.where(F.col("landed_at") <= at),
                   "vehicles": vehicles(spark, [(1, "Car")])}
        then = fact.named_facts(warehouse_refresh(spark, sources, Warehouse(spark, fresh_dir(spark, "then"))).tables)
        valid = found.where((F.col("ValidFrom") <= at) & (F.col("ValidTo").isNull() | (F.col("ValidTo") > at)))
        assert rows_of(valid, *columns) == rows_of(then, *columns)
    assert found.count() > found.where("ValidTo is null").count() > 5
    # stretches too short for most matches leave them to the wider searches
    again = history.fact_history(spark, acc, rc, stretches=[1])
    assert rows_of(again, *found.columns) == rows_of(found, *found.columns)
    assert history.fact_history(spark, acc.limit(0), rc).collect() == []
