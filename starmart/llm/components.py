"""Connected components of a link table, as DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.staging import staged

MAX_ROUNDS = 60


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (two bigint columns ``a, b``).

    ``component`` is the smallest node reachable. Each round links every node's
    larger neighbours to its smallest neighbour, then its smaller ones likewise, so
    a component collapses to a star in a logarithmic number of rounds. A round is a
    grouped minimum and a join, both of which bear a node with very many links.
    Links with a null end and links of a node to itself say nothing and are ignored;
    no links give an empty table.
    """
    edges = staged(
        links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .where("a is not null and b is not null and hi <> lo").distinct(), "links")
    before = _signature(edges)
    for _ in range(MAX_ROUNDS):
        if before[0] == 0:
            break
        edges = staged(_pull_down(_pull_across(edges)), "links")
        after = _signature(edges)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"components still changed after {MAX_ROUNDS} rounds")
    roots = edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(roots)


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(
        F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())


def _pull_across(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node beside it."""
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (both.where("v > u").join(least, "u")
            .select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct())


def _pull_down(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = edges.join(least, "hi").where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return least.select("hi", F.col("m").alias("lo")).unionByName(moved).distinct()
