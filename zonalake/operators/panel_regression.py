"""Least squares on a panel with a constant for every unit and every period.

There may be millions of units but only as many periods as the calendar has, so
the constants of the units are taken out by subtracting each unit's mean in
Spark. What is left of the constants of the periods is a small system of
equations, whose entries are sums over the panel and which the driver solves.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonalake.session import stored

# A regressor that deviates from the constants by less than this part of its size is explained by them.
EXPLAINED = 1e-10
RESULT = "effect double, std_error double, observations bigint, units bigint, periods bigint"


def _groups(links: np.ndarray) -> int:
    """Number of connected groups of periods, given which of them share a unit."""
    left, groups = set(range(len(links))), 0
    while left:
        reached = [left.pop()]
        while reached:
            near = {int(t) for t in np.flatnonzero(links[reached.pop()])} & left
            left -= near
            reached += near
        groups += 1
    return groups


def two_way_effect(panel: DataFrame, y: str, x: str, unit: str, period: str) -> DataFrame:
    """One row with `effect` and `std_error` of `x` on `y`, and the numbers of
    `observations`, `units` and `periods`.

    `panel` has at most one row per unit and period, without nulls. All rows
    weigh the same, and errors are assumed equal and independent. Degrees of freedom
    are the observations less the linearly independent coefficients: each connected
    group of units and periods makes one constant redundant. Both figures are null
    if the constants explain `x`, the error also without degrees of freedom.
    """
    spark = panel.sparkSession
    rows = panel.select(F.col(unit).alias("u"), F.col(period).alias("t"), F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
    means = rows.groupBy("u").agg(F.avg("x").alias("mx"), F.avg("y").alias("my"), F.count("*").alias("n"), F.collect_list("t").alias("periods"))
    rows = stored(rows.join(means, "u").select("u", "t", (F.col("x") - F.col("mx")).alias("x"), (F.col("y") - F.col("my")).alias("y"),
                                              F.abs("x").alias("size"), "n", "periods"), "panel")
    by_period = rows.groupBy("t").agg(F.count("*").alias("n"), F.sum("x").alias("x"), F.sum("y").alias("y")).orderBy("t").collect()
    if not by_period:
        return spark.createDataFrame([(None, None, 0, 0, 0)], RESULT)
    place = {r["t"]: i for i, r in enumerate(by_period)}
    # Entry (s, t) of the system: observations in both periods, less what the means of the units took away.
    system = np.diag([float(r["n"]) for r in by_period])
    linked = np.zeros(system.shape, bool)
    both = rows.select("t", "n", F.explode("periods").alias("s")).groupBy("s", "t").agg(F.sum(1 / F.col("n")).alias("sum"))
    for s, t, total in both.collect():
        system[place[s], place[t]] -= total
        linked[place[s], place[t]] = True
    constants = np.linalg.pinv(system, rcond=1e-12, hermitian=True) @ np.array([[r["x"], r["y"]] for r in by_period])

    def residual(name: str, column: int):
        shift = F.create_map(*[F.lit(v) for t, i in place.items() for v in (t, float(constants[i, column]))])
        mean = F.aggregate("periods", F.lit(0.0), lambda total, t: total + F.element_at(shift, t)) / F.col("n")
        return F.col(name) - F.element_at(shift, F.col("t")) + mean
    left = rows.select(residual("x", 0).alias("x"), residual("y", 1).alias("y"), "size", "u")
    xx, xy, yy, size, units, n = left.agg(F.sum(F.col("x") * F.col("x")), F.sum(F.col("x") * F.col("y")), F.sum(F.col("y") * F.col("y")),
                                          F.sum(F.col("size") * F.col("size")), F.countDistinct("u"), F.count("*")).first()
    effect = error = None
    if xx > EXPLAINED ** 2 * size:
        effect = xy / xx
        freedom = n - (units + len(place) - _groups(linked)) - 1
        if freedom > 0:
            error = float(np.sqrt(max(yy - effect * xy, 0.0) / freedom / xx))
    return spark.createDataFrame([(effect, error, n, units, len(place))], RESULT)
