"""Connected components of a graph held in a table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonalake.session import stored


def _towards_least(edges: DataFrame) -> DataFrame:
    """Add `least`, the smallest of `u` and its neighbours `v`."""
    return edges.join(edges.groupBy("u").agg(F.least("u", F.min("v")).alias("least")), "u")


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """(`node`, `component`) for every node of the edges (`u`, `v`).

    The component is its smallest node. Each round hangs the larger neighbours
    of a node, then the smaller ones, on the least of them, until only stars
    are left; the number of rounds grows with the logarithm of the diameter.
    Every round is stored, so a lost executor costs one round at most.
    """
    edges = stored(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
    state = _state(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _towards_least(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        near = _towards_least(large)
        small = near.where("v <> least").select(F.col("v").alias("u"), F.col("least").alias("v"))
        edges = stored(small.unionByName(near.select("u", F.col("least").alias("v"))).distinct(), "edges")
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
