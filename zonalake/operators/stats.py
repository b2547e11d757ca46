"""Zone statistics over pixel values.

Means, sums, extremes, deviations and counts combine map-side. The exact
median does not: Spark's `median` keeps every value of a group in one task,
which a district-year of a daily product on a fine grid can overflow.
`bracketed_median` finds it by selection instead:

1. Per group, the count and two approximate quantiles (a bounded sketch,
   combined map-side) that bracket the middle ranks.
2. Per group, the number of values below the bracket and the distinct values
   inside it with their counts (a small fraction of the group, however often
   values repeat) are aggregated; running counts give the middle ranks.
3. Groups where the sketch missed (the check of step 2 fails) take Spark's
   exact median over their own values only. This pass runs only when some
   group missed.

The values are stored once, so no step computes them again, and so are the
per-group tables of steps 1 and 2 (one row per group): the bracket table is
broadcast after its rows are counted, and the miss check costs nothing. The result equals the exact median (the mean of the
middle two for even counts) for every group.

Use it where a group grows with the observations (all values of a district
and year); where a group is bounded by the grid (one value per pixel), the
direct median of `zone_year_stats` is cheaper.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonalake.operators.sizing import bounded_broadcast
from zonalake.session import materialize, stored

# Sketch accuracy of the bracket; about 4 / accuracy of a group's distinct values is collected.
MEDIAN_ACCURACY = 10_000


def _stat_columns(v: Column) -> list[Column]:
    return [F.avg(v).alias("mean"), F.sum(v).alias("sum"), F.min(v).alias("min"), F.max(v).alias("max"),
            F.stddev_pop(v).alias("std"), F.count(v).alias("n")]


def bracketed_median(values: DataFrame, keys: list[str], value: str = "value",
                     accuracy: int = MEDIAN_ACCURACY, extra: list[Column] | None = None,
                     margin: float | None = None) -> DataFrame:
    """keys..., median and the `extra` aggregates: the exact median of
    `value` per group, computed without gathering whole groups. The bracket
    spans the quantiles 0.5 -/+ `margin` (default twice the sketch's rank
    error, 2 / accuracy)."""
    vals = stored(values.select(*keys, F.col(value).alias("_v")).where(F.col("_v").isNotNull()), "median-values")
    eps = 2.0 / accuracy if margin is None else margin
    brackets = vals.groupBy(*keys).agg(
        F.percentile_approx("_v", [max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)], accuracy).alias("_q"))
    brackets = materialize(brackets.select(*keys, F.col("_q")[0].alias("_lo"), F.col("_q")[1].alias("_hi")))
    tagged = vals.join(bounded_broadcast(brackets), keys)
    whole = tagged.groupBy(*keys).agg(F.count("*").alias("_n"), F.count_if(F.col("_v") < F.col("_lo")).alias("_below"), *(extra or []))
    inside = tagged.where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))).groupBy(*keys, "_v").agg(F.count("*").alias("_c"))
    inside = inside.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("_v", "_c"))).alias("_in"))

    def at_rank(rank: str) -> str:
        """The value at a rank counted from 0: the first whose running count exceeds it."""
        return (f"aggregate(_in, named_struct('seen', _below, 'v', cast(null as double)), (_s, _x) -> named_struct("
                f"'seen', _s.seen + _x._c, 'v', CASE WHEN _s.seen <= {rank} AND _s.seen + _x._c > {rank} THEN cast(_x._v as double) ELSE _s.v END)).v")
    median = F.expr(f"({at_rank('(_n - 1) div 2')} + {at_rank('_n div 2')}) / 2")
    # Null when the bracket missed a middle rank.
    done = materialize(whole.join(inside, keys, "left").withColumn("median", median).drop("_in", "_n", "_below"))
    missed = done.where(F.col("median").isNull()).select(*keys)
    if missed.limit(1).count() == 0:
        return done
    redo = vals.join(bounded_broadcast(missed), keys, "left_semi").groupBy(*keys).agg(
        F.median("_v").alias("_exact"))
    return done.join(redo, keys, "left").withColumn("median", F.coalesce("median", "_exact")).drop("_exact")


def zone_year_stats(values: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """mean, exact median, sum, min, max, population std and count per key,
    for groups bounded by the grid (Spark's exact median gathers a group)."""
    v = F.col(value)
    return values.groupBy(*keys).agg(F.median(v).alias("median"), *_stat_columns(v))


def observation_stats(values: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """The same statistics for groups that grow with the observations; the
    median is found by selection (`bracketed_median`)."""
    return bracketed_median(values, keys, value, extra=_stat_columns(F.col("_v")))


def ols_slope(x: str, y: str):
    """Least-squares slope of y on x as an aggregate expression."""
    return F.covar_pop(F.col(x).cast("double"), F.col(y)) / F.var_pop(F.col(x).cast("double"))
