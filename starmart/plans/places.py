"""One location per real street: spelling variants share a name before the warehouse is built."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.text import fold_name
from starmart.plans.fact import KeyPolicy
from starmart.plans.refresh import RefreshOutput, warehouse_refresh
from starmart.plans.store import Warehouse
from starmart.session import fresh_dir

SPELLINGS = "Location_Spellings"


def place_names(accidents: DataFrame, road_conditions: DataFrame) -> DataFrame:
    """``Spelling, Place`` for every stored street name.

    Names that differ only in case, spacing or Unicode form are one place, called by the spelling that most rows
    of both tables hold; among equals by the lowest in byte order. Copies of a row count once.
    """
    rows = [df.where("Location is not null").select(F.lit(i).alias("_t"), "src_file", "src_row", "Location").distinct()
            for i, df in enumerate((accidents, road_conditions))]
    spellings = (rows[0].unionByName(rows[1]).groupBy("Location").agg(F.count("*").alias("_rows"))
                 .withColumn("_folded", fold_name("Location")))
    best = Window.partitionBy("_folded").orderBy(F.desc("_rows"), "Location")
    return spellings.select(F.col("Location").alias("Spelling"), F.first("Location").over(best).alias("Place"))


def conformed_warehouse(spark: SparkSession, sources: dict[str, DataFrame], warehouse: Warehouse,
                        policy: KeyPolicy = KeyPolicy()) -> RefreshOutput:
    """A full refresh in which every street has one name, for accidents and road readings alike.

    ``Location_Spellings`` is published with the other tables and tells which place each stored spelling means.
    Only re-spelled rows leave their name; null stays null.
    """
    path = fresh_dir(spark, "places")
    place_names(sources["accidents"], sources["road_conditions"]).write.parquet(f"{path}/{SPELLINGS}")
    names = spark.read.parquet(f"{path}/{SPELLINGS}")
    renamed = names.where("Spelling <> Place").select(F.col("Spelling").alias("Location"), "Place")
    conformed = dict(sources)
    for name in ("accidents", "road_conditions"):
        columns = [c for c in sources[name].columns if c not in ("Location", "Notes")]
        sources[name].join(renamed, "Location", "left").select(
            *columns, F.coalesce("Place", "Location").alias("Location")).write.parquet(f"{path}/{name}")
        conformed[name] = spark.read.parquet(f"{path}/{name}")
    return warehouse_refresh(spark, conformed, warehouse, policy, further={SPELLINGS: names})
