"""One wide table of districts, joined from every source of the lake."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalake.functions import geometry as G
from zonalake.functions.grid import LAKE_GRID
from zonalake.operators.zones import assign_points, join_pixel_map
from zonalake.plans.common import clean_product, pixel_map, zones_of
from zonalake.plans.features import features
from zonalake.plans.history import events_by_zone_period
from zonalake.plans.network import network_length_by_zone
from zonalake.session import stored

COUNTS = ["road_km", "buildings", "facilities", "flood_years"]  # nothing there is 0, not unknown


def latest_lights(pixels: DataFrame) -> DataFrame:
    """`radiance_year` and `radiance_median` of each zone's latest year."""
    annual = pixels.groupBy("zone_uid", "px", "py", "year").agg(F.median("value").alias("value"))
    yearly = annual.groupBy("zone_uid", "year").agg(F.median("value").alias("median"))
    latest = yearly.groupBy("zone_uid").agg(F.max(F.struct("year", "median")).alias("last"))
    return latest.select("zone_uid", F.col("last.year").alias("radiance_year"), F.col("last.median").alias("radiance_median"))


def peak_floods(pixels: DataFrame) -> DataFrame:
    """`peak_flooded_pct`: the largest share of a zone's observed area that was flooded in a year."""
    annual = pixels.groupBy("zone_uid", "px", "py", "year").agg((F.max("value") > 0).alias("flooded")).withColumn("km2", LAKE_GRID.cell_km2("py"))
    share = F.lit(100.0) * F.sum(F.when(F.col("flooded"), F.col("km2")).otherwise(0.0)) / F.sum("km2")
    return annual.groupBy("zone_uid", "year").agg(share.alias("pct")).groupBy("zone_uid").agg(F.max("pct").alias("peak_flooded_pct"))


def main_classes(pixels: DataFrame) -> DataFrame:
    """`main_class`: the class with the largest area on a zone's latest map, the lower one of equals."""
    area = pixels.groupBy("zone_uid", "date", F.col("value").cast("int").alias("class")).agg(F.sum(LAKE_GRID.cell_km2("py")).alias("km2"))
    most = F.max(F.struct("date", "km2", (-F.col("class")).alias("neg_class")))
    return area.groupBy("zone_uid").agg((-most["neg_class"]).alias("main_class"))


def district_profile(spark: SparkSession, root: str) -> DataFrame:
    """Population, area, night lights, roads, buildings, facilities, floods and land
    cover of every 2011 district, one row each, even where a source has nothing.

    The pixel table is cleaned and given to districts once, for all of its
    products, and so are the features for buildings and facilities.
    """
    zones = zones_of(spark, root)
    products = clean_product(spark, root, ["ntl_monthly", "flood_depth", "landcover"]).select(
        "product", "px", "py", "year", F.to_date("ts").alias("date"), "value")
    pixels = stored(join_pixel_map(products, pixel_map(spark, root)), "zoned-pixels")
    of = lambda product: pixels.where(F.col("product") == product)
    placed = assign_points(features(spark, root).select("kind", "x", "y"), zones.select("zone_uid", "geom"), "x", "y", how="inner")
    measures = [
        latest_lights(of("ntl_monthly")), peak_floods(of("flood_depth")), main_classes(of("landcover")),
        network_length_by_zone(spark, root).groupBy("zone_uid").agg(F.sum("km").alias("road_km")),
        placed.groupBy("zone_uid").agg(F.count_if(F.col("kind") == "polygon").alias("buildings"), F.count_if(F.col("kind") == "point").alias("facilities")),
        events_by_zone_period(spark, root).groupBy("zone_uid").agg(F.countDistinct("year").alias("flood_years")),
    ]
    base = zones.select("zone_uid", "zone_code", "population", F.expr(G.spherical_area_sql("geom")).alias("area_km2"))
    wide = reduce(lambda table, measure: table.join(measure, "zone_uid", "left"), measures, base)
    return wide.fillna(0, COUNTS).select("zone_uid", "zone_code", "population", "area_km2", "radiance_year", "radiance_median", "road_km",
                                         "buildings", "facilities", "flood_years", "peak_flooded_pct", "main_class")
