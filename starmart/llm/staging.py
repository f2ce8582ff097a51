"""Tables written to the cluster's shared folder part-way through a job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.session import fresh_dir


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and return it reread.

    The copy is complete on shared storage before anything reads it, so later
    stages neither repeat the work nor depend on the executors that did it.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
