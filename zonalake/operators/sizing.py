"""Broadcast only what has been measured to be small; spread CPU-heavy rows.

A dimension such as the district table is small for a country's census, but
the same jobs may be pointed at villages or wards. Before a side is
broadcast its rows are counted (a cheap job on a small table); above the
limit the join is left to Catalyst and AQE, which shuffle both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a dimension-like side that may be copied to every task. Zone
# attribute rows are a few hundred bytes, so this stays within tens of MB.
BROADCAST_MAX_ROWS = 200_000
# Rows that one task groups or sorts. At a few hundred bytes each, several
# hash tables of them fit into a task's share of memory.
TASK_MAX_ROWS = 500_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """`df` marked for broadcast when it has at most `max_rows` rows."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def cpu_partitions(spark, per_core: int = 4) -> int:
    """Partition count for rows that are small but costly to compute, such
    as polygon pairs: a few per core, so AQE's coalescing by bytes cannot
    pack them into one task."""
    return max(1, spark.sparkContext.defaultParallelism * per_core)


def row_partitions(df: DataFrame, max_rows: int = TASK_MAX_ROWS) -> int:
    """Partition count that gives a task about `max_rows` rows of a stored
    table `df` at most, whose count is read from file footers. AQE sizes
    partitions by compressed bytes, which may hold many times more rows."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // max_rows))
