"""Shared inputs of the named jobs: tables, the 2011 zones and their pixel map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalake.functions.grid import LAKE_GRID, Grid
from zonalake.operators.pixels import clean_pixels, with_year
from zonalake.operators.zones import zone_pixel_map
from zonalake.sources.tables import read_table

# Census vintage whose districts the panels are reported on.
CURRENT_VINTAGE = 2011
PREVIOUS_VINTAGE = 2001


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def zones_of(spark: SparkSession, root: str, vintage: int = CURRENT_VINTAGE) -> DataFrame:
    return table(spark, root, "zones").where(F.col("vintage") == vintage)


def pixel_map(spark: SparkSession, root: str, vintage: int = CURRENT_VINTAGE,
              grid: Grid = LAKE_GRID) -> DataFrame:
    """(px, py, zone_uid): the pixels whose centres lie in each zone."""
    return zone_pixel_map(zones_of(spark, root, vintage).select("zone_uid", "geom"), grid)


def clean_product(spark: SparkSession, root: str, product: str | list[str],
                  grid: Grid = LAKE_GRID, keep_nodata: bool = False, year: int | None = None) -> DataFrame:
    """Cleaned values of one or more products, with the calendar year; of one
    `year` only, if given, which the scan then skips the others for."""
    deliveries = table(spark, root, "pixel_obs")
    if year is not None:
        start, end = (F.lit(f"{y}-01-01").cast("timestamp") for y in (year, year + 1))
        deliveries = deliveries.where((F.col("ts") >= start) & (F.col("ts") < end))
    return with_year(clean_pixels(deliveries, product, grid, keep_nodata))
