"""Terrain derivatives from the elevation grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalake.functions.grid import LAKE_GRID, Grid
from zonalake.plans.common import clean_product

# Metres per degree used for the cell spacing of slope computations.
METRES_PER_DEGREE = 111_320.0


def terrain_slope_aspect(spark: SparkSession, root: str, grid: Grid = LAKE_GRID) -> DataFrame:
    """Slope and aspect (degrees) of every elevation pixel by Horn's method.

    Each pixel sends its value to the nine windows it belongs to (an explode
    of fixed size 9) and one aggregate on the window centre gathers the 3x3
    neighbourhood: a single shuffle keyed by pixel, no self-joins. North is
    larger py. Both results are null when a neighbour is missing.
    """
    elev = clean_product(spark, root, "elevation").select("px", "py", "ts", "value")
    offsets = F.array(*[F.struct(F.lit(ox).alias("ox"), F.lit(oy).alias("oy"))
                        for oy in (1, 0, -1) for ox in (-1, 0, 1)])
    sent = elev.select("ts", "value", F.explode(offsets).alias("o"), "px", "py").select(
        "ts", "value", F.col("o.ox").alias("ox"), F.col("o.oy").alias("oy"),
        (F.col("px") - F.col("o.ox")).alias("cx"), (F.col("py") - F.col("o.oy")).alias("cy"))

    def at(ox: int, oy: int):
        return F.max(F.when((F.col("ox") == ox) & (F.col("oy") == oy), F.col("value")))

    names = {"a": (-1, 1), "b": (0, 1), "c": (1, 1), "d": (-1, 0), "e": (0, 0),
             "f": (1, 0), "g": (-1, -1), "h": (0, -1), "i": (1, -1)}
    win = sent.groupBy(F.col("cx").alias("px"), F.col("cy").alias("py"), "ts").agg(
        *[at(*o).alias(k) for k, o in names.items()], F.count("*").alias("_n"))
    win = win.where(F.col("e").isNotNull())
    dx = F.lit(grid.dx * METRES_PER_DEGREE) * F.cos(F.radians(grid.centre_y("py")))
    dy = F.lit(grid.dy * METRES_PER_DEGREE)
    c = F.col
    dzdx = ((c("c") + 2 * c("f") + c("i")) - (c("a") + 2 * c("d") + c("g"))) / (8 * dx)
    dzdy = ((c("g") + 2 * c("h") + c("i")) - (c("a") + 2 * c("b") + c("c"))) / (8 * dy)
    full = c("_n") == 9
    out = win.select("px", "py", F.when(full, dzdx).alias("_dx"), F.when(full, dzdy).alias("_dy"))
    slope = F.degrees(F.atan(F.sqrt(c("_dx") ** 2 + c("_dy") ** 2)))
    az = F.degrees(F.atan2(-c("_dx"), c("_dy")))
    aspect = F.when((c("_dx") == 0) & (c("_dy") == 0), None).otherwise(F.when(az < 0, az + 360.0).otherwise(az))
    return out.select("px", "py", slope.alias("slope_deg"), aspect.alias("aspect_deg"))
