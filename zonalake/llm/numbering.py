"""Gapless positions of rows inside groups of any size.

A window over a whole group puts the group into one task. Here each group is
cut into classes, and these into cells by a hash. Rows are counted per cell, the
counts are summed up first over the classes of a group and then over the cells
of a class, and only the rows of one cell are sorted together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_positions(rows: DataFrame, cells: DataFrame, group: Sequence[str], cell: Sequence[str],
                   order: Sequence[str | Column], to: str) -> DataFrame:
    """Add `to`, the position (long, from 0) of each row in its group.

    `cell` names the class and then the cell. `cells` has one row per group and
    cell with its number of rows in `n`; other columns of it are added as well. Key columns must not be
    null. Rows are ordered by cell, then by `order`; rows equal in all of
    these are interchangeable.
    """
    coarse, fine = [*group, cell[0]], cell[1:]
    classes = cells.groupBy(*coarse).agg(F.sum("n").alias("n"))
    classes = classes.withColumn("class_start", F.sum("n").over(Window.partitionBy(*group).orderBy(cell[0])) - F.col("n")).drop("n")
    before = F.sum("n").over(Window.partitionBy(*coarse).orderBy(*fine)) - F.col("n")
    starts = cells.withColumn("cell_start", before).drop("n").join(classes, coarse)
    inside = F.row_number().over(Window.partitionBy(*coarse, *fine).orderBy(*order)) - 1
    return (rows.join(starts, [*coarse, *fine]).withColumn(to, F.col("class_start") + F.col("cell_start") + inside)
            .drop("cell_start", "class_start"))
