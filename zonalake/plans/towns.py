"""Towns on the land-cover maps: their outlines, their growth, and where they are likely to grow."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalake.functions.grid import LAKE_GRID, Grid
from zonalake.operators.patches import TILE, patches
from zonalake.plans.common import table
from zonalake.plans.landcover import pixel_classes
from zonalake.session import stored

BUILT_UP = 50
# Reach, in pixels to each side, of the near and the far surroundings that growth is learned from.
NEAR, FAR = 3, 6
# Pixels' worth of trust in what coarser groups say about a finer one.
PRIOR_PIXELS = 20.0


def town_growth(classes: DataFrame, grid: Grid = LAKE_GRID) -> DataFrame:
    """One row per town of the later map, from `px`, `py`, `from_class`, `to_class` (null where unknown).

    A town is a patch of built-up pixels joined through their sides. `px`, `py`: its first pixel in rows from
    the south; `new_km2`: area that was known not to be built-up before; `towns_before`: towns of the earlier map that it covers in part.
    """
    built = classes.select("px", "py", F.explode(F.array(F.struct(F.lit(0).alias("map"), F.col("from_class").alias("class")),
                                                         F.struct(F.lit(1).alias("map"), F.col("to_class").alias("class")))).alias("c"))
    found = stored(patches(built.where(F.col("c.class") == BUILT_UP).select("c.map", "px", "py"), grid), "towns")
    before = found.where("map = 0").select("px", "py", F.col("patch").alias("before"))
    now = found.where("map = 1").select("px", "py", "patch").join(classes, ["px", "py"]).join(before, ["px", "py"], "left")
    km2, first = grid.cell_km2("py"), F.col("patch") - grid.nx * grid.ny
    sizes = now.groupBy("patch").agg(F.count("*").alias("pixels"), F.sum(km2).alias("area_km2"),
                                     F.sum(F.when(F.col("from_class") != BUILT_UP, km2).otherwise(0.0)).alias("new_km2"),
                                     F.count_distinct("before").alias("towns_before"))
    return sizes.select((first % grid.nx).cast("int").alias("px"), F.floor(first / grid.nx).cast("int").alias("py"),
                        "pixels", "area_km2", "new_km2", "towns_before")


def settlement_growth(spark: SparkSession, root: str) -> DataFrame:
    """Every town of 2021, how large it is, and how much of it is new since 2015."""
    return town_growth(stored(pixel_classes(table(spark, root, "landcover_maps")), "classes"))


def built_up_around(classes: DataFrame) -> DataFrame:
    """`px`, `py`, and built-up pixels of the earlier map at most 1 (`beside`), `NEAR` (`near`) and `FAR` (`far`) columns and rows away."""
    steps = F.sequence(F.lit(-FAR), F.lit(FAR))
    seen = classes.where(F.col("from_class") == BUILT_UP).select("px", "py", F.explode(steps).alias("dx")).select("*", F.explode(steps).alias("dy"))
    away = F.greatest(F.abs("dx"), F.abs("dy"))
    return seen.groupBy((F.col("px") + F.col("dx")).alias("px"), (F.col("py") + F.col("dy")).alias("py")).agg(
        F.count_if(away <= 1).alias("beside"), F.count_if(away <= NEAR).alias("near"), F.count("*").alias("far"))


def growth_scores(classes: DataFrame) -> DataFrame:
    """`px`, `py`, `grew` and `score`, the learned chance that an open pixel is built over.

    The chance is the share of pixels with alike surroundings that grew in all other tiles, so what
    happened in a pixel's own tile never reaches its score. Surroundings are compared
    ever more closely; each step starts from the share of the step before, with
    the weight of `PRIOR_PIXELS` pixels. The first step assumes that growth follows density.
    """
    cells = classes.where(F.col("from_class").isNotNull() & F.col("to_class").isNotNull() & (F.col("from_class") != BUILT_UP))
    cells = cells.join(built_up_around(classes), ["px", "py"], "left").fillna(0, ["beside", "near", "far"])
    near = F.least(F.floor(F.col("near") / 3), F.lit(8))
    far = F.least(F.floor(F.sqrt(F.col("far") - F.col("near"))), F.lit(8))
    steps = [["near_group"], ["near_group", "beside_group"], ["near_group", "beside_group", "far_group"]]
    cells = stored(cells.select("px", "py", (F.col("to_class") == BUILT_UP).alias("grew"), "near", near.alias("near_group"),
                                F.least("beside", F.lit(4)).alias("beside_group"), far.alias("far_group"),
                                F.floor(F.col("px") / TILE).alias("tile_x"), F.floor(F.col("py") / TILE).alias("tile_y")), "open-pixels")
    tile = ["tile_x", "tile_y"]
    # Whole numbers only, so the shares don't depend on the order in which rows are added.
    counts = stored(cells.groupBy(*tile, *steps[-1]).agg(F.count("*").alias("n"), F.count_if("grew").alias("g")), "growth")
    score: Column = (F.col("near_group") + 0.1) / 20.0
    groups = counts.select(*tile, *steps[-1])
    for i, step in enumerate(steps):
        everywhere = counts.groupBy(*step).agg(F.sum("n").alias(f"n{i}"), F.sum("g").alias(f"g{i}"))
        own = counts.groupBy(*tile, *step).agg(F.sum("n").alias(f"own_n{i}"), F.sum("g").alias(f"own_g{i}"))
        groups = groups.join(everywhere, step).join(own, [*tile, *step])
        score = (F.col(f"g{i}") - F.col(f"own_g{i}") + PRIOR_PIXELS * score) / (F.col(f"n{i}") - F.col(f"own_n{i}") + PRIOR_PIXELS)
    return cells.join(groups.select(*tile, *steps[-1], score.alias("score")), [*tile, *steps[-1]]).select("px", "py", "grew", "score")


def urban_growth_model(spark: SparkSession, root: str) -> DataFrame:
    """Score every pixel that was open in 2015 with the chance that it was built over by 2021."""
    return growth_scores(stored(pixel_classes(table(spark, root, "landcover_maps")), "classes"))
