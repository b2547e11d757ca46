"""Patches: pixels of a grid that are joined through shared sides."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonalake.functions.grid import LAKE_GRID, Grid
from zonalake.operators.components import components
from zonalake.session import stored

# Pixels along a side of the tiles in which patches are found before they are joined.
TILE = 40


def _least_of_patch(ids: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """Give each filled cell of a small raster the least id of its patch."""
    none = np.iinfo(np.int64).max
    ids = np.pad(np.where(filled, ids, none), 1, constant_values=none)
    inner = ids[1:-1, 1:-1]
    while True:
        around = np.minimum.reduce([ids[:-2, 1:-1], ids[2:, 1:-1], ids[1:-1, :-2], ids[1:-1, 2:], inner])
        around = np.where(filled, around, none)
        if np.array_equal(around, inner):
            return around
        inner[:] = around


def patches(pixels: DataFrame, grid: Grid = LAKE_GRID) -> DataFrame:
    """`map`, `px`, `py`, `patch` for pixels (`map`, `px`, `py`, each once) of one or more maps.

    `patch` is the least id of the patch's pixels, the id being (map * ny + py) * nx + px, so it
    also names the patch's first pixel in rows from the south. Patches are found within
    tiles, which bound what a task holds, and joined where they meet across a tile's border.
    """
    def labelled(tile: pd.DataFrame) -> pd.DataFrame:
        x, y = tile["px"].to_numpy() % TILE, tile["py"].to_numpy() % TILE
        ids, filled = np.zeros((TILE, TILE), np.int64), np.zeros((TILE, TILE), bool)
        ids[y, x], filled[y, x] = tile["id"].to_numpy(), True
        return tile[["map", "px", "py"]].assign(patch=_least_of_patch(ids, filled)[y, x])
    pixel_id = (F.col("map").cast("long") * grid.ny + F.col("py")) * grid.nx + F.col("px")
    keys = ["map", F.floor(F.col("px") / TILE).alias("tile_x"), F.floor(F.col("py") / TILE).alias("tile_y")]
    found = stored(pixels.select("map", "px", "py", pixel_id.alias("id")).groupBy(*keys).applyInPandas(
        labelled, "map int, px int, py int, patch bigint"), "patches")

    def across(axis: str) -> DataFrame:
        ends = found.where(F.col(axis) % TILE == TILE - 1).withColumn(axis, F.col(axis) + 1).withColumnRenamed("patch", "u")
        starts = found.where(F.col(axis) % TILE == 0).withColumnRenamed("patch", "v")
        return ends.join(starts, ["map", "px", "py"]).select("u", "v")
    joined = components(across("px").unionByName(across("py"))).withColumnRenamed("node", "patch")
    return found.join(joined, "patch", "left").select("map", "px", "py", F.coalesce("component", "patch").alias("patch"))
