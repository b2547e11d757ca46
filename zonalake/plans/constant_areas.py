"""Areas whose outline is the same in both census vintages, and their light panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalake.operators.components import components
from zonalake.operators.overlay import overlay_areas
from zonalake.operators.sizing import bounded_broadcast
from zonalake.operators.stats import zone_year_stats
from zonalake.operators.zones import join_pixel_map
from zonalake.plans.common import CURRENT_VINTAGE, PREVIOUS_VINTAGE, pixel_map, zones_of
from zonalake.plans.raster import annual_pixel_medians
from zonalake.session import stored

# Zones of two vintages belong together above this share of the smaller one's area.
LEAST_SHARE = 0.001


def constant_units(old: DataFrame, new: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """`zone_uid`, `current` (whether it is one of `new`) and `unit_id` of every zone in
    a unit with a zone of `new`.

    Zones (`zone_uid`, `geom`) are linked across the vintages by shared area, never
    by code or name. A unit is a connected group, so no border of either vintage
    cuts it; its id is its smallest zone of `new`. A zone of `new` that
    nothing overlaps is a unit of its own. Ids must differ between the vintages.
    """
    shared = overlay_areas(old, new).where(F.col("shared_area") > least_share * F.least("l_area", "r_area"))
    group = components(shared.select(F.col("l_uid").alias("u"), F.col("r_uid").alias("v"))).withColumnRenamed("node", "zone_uid")
    zones = old.select("zone_uid", F.lit(False).alias("current")).unionByName(new.select("zone_uid", F.lit(True).alias("current")))
    placed = zones.join(group, "zone_uid", "left").withColumn("component", F.coalesce("component", "zone_uid"))
    ids = placed.where("current").groupBy("component").agg(F.min("zone_uid").alias("unit_id"))
    return placed.join(ids, "component").select("zone_uid", "current", "unit_id")


def constant_area_panel(spark: SparkSession, root: str) -> DataFrame:
    """Yearly night lights of areas with the same outline in 2001 and 2011, with the populations of both censuses.

    The median is taken over all annual pixel values of a unit, not over those of
    its districts. A population is null if it is unknown for any member.
    """
    old, new = zones_of(spark, root, PREVIOUS_VINTAGE), zones_of(spark, root, CURRENT_VINTAGE)
    units = stored(constant_units(old.select("zone_uid", "geom"), new.select("zone_uid", "geom")), "units")
    people = old.select("zone_uid", "population").unionByName(new.select("zone_uid", "population"))

    def of(current: bool, name: str) -> list:
        member = F.col("current") == current
        unknown = F.count_if(member & F.col("population").isNull()) > 0
        return [F.count_if(member).alias(f"zones_{name}"), F.when(~unknown, F.sum(F.when(member, F.col("population")))).alias(f"population_{name}")]
    members = units.join(people, "zone_uid").groupBy("unit_id").agg(*of(False, "2001"), *of(True, "2011"))
    pixels = join_pixel_map(annual_pixel_medians(spark, root), pixel_map(spark, root))
    lights = zone_year_stats(pixels.join(bounded_broadcast(units.select("zone_uid", "unit_id")), "zone_uid"), ["unit_id", "year"])
    return lights.join(bounded_broadcast(members), "unit_id").select(
        "unit_id", "year", "zones_2001", "zones_2011", "population_2001", "population_2011", F.col("median").alias("light_median"),
        F.col("sum").alias("light_sum"), F.col("n").alias("pixels"))
