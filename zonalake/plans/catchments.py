"""Who is served by which facility."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalake.functions.grid import LAKE_GRID, Grid
from zonalake.operators.nearest import nearest_targets
from zonalake.plans.features import facilities
from zonalake.plans.floods import dasymetric_allocate
from zonalake.session import stored

HOSPITAL_FILE = "hospital.geojsonl"


def catchments(people: DataFrame, sites: DataFrame, grid: Grid = LAKE_GRID) -> DataFrame:
    """`line_id`, `pixels`, `people`, `mean_km` and `max_km` of each site (`line_id`, `x`, `y`).

    Each populated pixel (`px`, `py`, `people`) belongs to the site nearest to its centre. A site
    without pixels has no distances, one whose pixels are empty no mean distance.
    """
    pixel = (F.col("py") * grid.nx + F.col("px")).alias("point")
    people = stored(people.select(pixel, grid.centre_x().alias("x"), grid.centre_y().alias("y"), "people"), "people")
    sites = stored(sites.select(F.col("line_id").alias("target"), "x", "y"), "sites")
    served = people.select("point", "people").join(nearest_targets(people, sites), "point").groupBy("target").agg(
        F.count("*").alias("pixels"), F.sum("people").alias("people"), F.sum(F.col("people") * F.col("km")).alias("person_km"), F.max("km").alias("max_km"))
    mean = F.when(F.col("people") > 0, F.col("person_km") / F.col("people"))
    return sites.select("target").join(served, "target", "left").select(
        F.col("target").alias("line_id"), F.coalesce("pixels", F.lit(0)).alias("pixels"), F.coalesce("people", F.lit(0.0)).alias("people"),
        mean.alias("mean_km"), "max_km")


def hospital_catchments(spark: SparkSession, root: str) -> DataFrame:
    """How many people each hospital is the nearest one for, and how far away they live."""
    hospitals = facilities(spark, root).where(F.element_at(F.split("path", "/"), -1) == HOSPITAL_FILE)
    return catchments(dasymetric_allocate(spark, root), hospitals)
