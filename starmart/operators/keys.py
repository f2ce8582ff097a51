"""Dense surrogate keys in first-seen order, and null-safe key lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import fresh_dir

def first_seen_keys(df: DataFrame, value: str, order: str, key: str,
                    start: int | Column = 1) -> DataFrame:
    """Number the distinct values of ``value`` densely in order of their first row.

    ``order`` is a struct ``(file, row)`` of source positions.  Returns
    ``(key, value, _first)``; null is one member.  Keys run from ``start``
    without gaps.

    A global ``row_number`` would sort every member in one task.  Instead the
    members are range-partitioned by first position and stored with the number
    of their range below ``spark.checkpoint.dir``; each range is numbered on
    its own, offset by the members of all earlier ranges.  The only global step
    sums one row per range, however many members or source files there are.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "members")
    (df.groupBy(value).agg(F.min(order).alias("_first"))
     .repartitionByRange("_first").withColumn("_range", F.spark_partition_id())
     .write.parquet(path))
    members = spark.read.parquet(path)
    ahead = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (members.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
               .select("_range", F.coalesce(F.sum("_n").over(ahead), F.lit(0)).alias("_off")))
    within = Window.partitionBy("_range").orderBy("_first")
    base = start if isinstance(start, Column) else F.lit(start)
    return (members.join(offsets, "_range")
            .select((base.cast("long") - 1 + F.col("_off") + F.row_number().over(within)).alias(key),
                    F.col(value), F.col("_first")))


def lookup_key(df: DataFrame, dim: DataFrame, left_on: str, right_on: str, key: str,
               how: str = "left") -> DataFrame:
    """Attach ``dim[key]`` to ``df`` where ``df[left_on]`` equals ``dim[right_on]``, null matching null."""
    d = dim.select(F.col(right_on).alias("_lk_value"), F.col(key).alias("_lk_key"))
    joined = df.join(d, df[left_on].eqNullSafe(d["_lk_value"]), how)
    return joined.drop("_lk_value").withColumnRenamed("_lk_key", key)
