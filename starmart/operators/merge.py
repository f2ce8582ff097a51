"""Merge repeated rows of a key into one row, column by column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_non_null(df: DataFrame, key: str, columns: list[str], order: str) -> DataFrame:
    """One row per non-null ``key``: each column takes its first non-null value by ``order``.

    ``order`` names a sortable column (e.g. the source-order struct) that is
    unique per row.  Values of one output row may come from different input
    rows.  ``min_by`` is an ordinary aggregate, so Spark pre-aggregates each
    key on the map side and a key holding many rows never lands whole in one
    task.
    """
    aggs = [F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(c)
            for c in columns]
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def first_non_null_with_order(df: DataFrame, key: str, columns: list[str], order: str) -> DataFrame:
    """Like :func:`first_non_null`, but keep for each column the order of the value taken.

    Each output column is a struct ``(o, v)`` holding the order and the value,
    or null.  Two such results merge by taking ``least`` per column, which is
    how later rows are folded into an earlier merge.
    """
    aggs = [F.min(F.when(F.col(c).isNotNull(),
                         F.struct(F.col(order).alias("o"), F.col(c).alias("v")))).alias(c)
            for c in columns]
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
