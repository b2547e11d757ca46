"""Land-cover jobs: class areas per district and date, change matrices and
change hotspots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonalake.functions.grid import LAKE_GRID
from zonalake.operators.pixels import clean_pixels
from zonalake.operators.zones import join_pixel_map
from zonalake.plans.common import clean_product, pixel_map, table

# Dates of the two maps that changes are measured between.
BEFORE, AFTER = "2015-01-01", "2021-01-01"


def class_area_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Area, share and dominant class per district and map date."""
    lc = clean_product(spark, root, "landcover").select(
        "px", "py", F.to_date("ts").alias("date"), F.col("value").cast("int").alias("class"))
    zoned = join_pixel_map(lc, pixel_map(spark, root)).withColumn("km2", LAKE_GRID.cell_km2("py"))
    area = zoned.groupBy("zone_uid", "date", "class").agg(F.sum("km2").alias("area_km2"))
    zd = Window.partitionBy("zone_uid", "date")
    ranked = area.withColumn("_total", F.sum("area_km2").over(zd)).withColumn(
        "_r", F.row_number().over(zd.orderBy(F.col("area_km2").desc(), F.col("class").asc())))
    return ranked.select(
        "zone_uid", "date", "class", "area_km2",
        (F.col("area_km2") / F.col("_total")).alias("share"),
        (F.col("_r") == 1).alias("dominant"),
    )


def pixel_classes(deliveries: DataFrame, before: str = BEFORE, after: str = AFTER) -> DataFrame:
    """px, py, from_class, to_class of every pixel that `deliveries` give a valid
    class on either date; null on a date without one.

    Both dates are pivoted in one aggregate on the pixel instead of a self-join.
    """
    date = F.to_date("ts")
    on_dates = deliveries.where(date.isin(F.lit(before).cast("date"), F.lit(after).cast("date")))
    cls = F.col("value").cast("int")
    return clean_pixels(on_dates, "landcover").groupBy("px", "py").agg(
        F.max(F.when(date == F.lit(before).cast("date"), cls)).alias("from_class"),
        F.max(F.when(date == F.lit(after).cast("date"), cls)).alias("to_class"),
    )


def pixel_transitions(deliveries: DataFrame, before: str = BEFORE, after: str = AFTER) -> DataFrame:
    """px, py, from_class, to_class for pixels with a valid class on both dates."""
    return pixel_classes(deliveries, before, after).where(F.col("from_class").isNotNull() & F.col("to_class").isNotNull())


def class_transitions(spark: SparkSession, root: str) -> DataFrame:
    """From-class by to-class pixel counts and areas per district."""
    zoned = join_pixel_map(pixel_transitions(table(spark, root, "pixel_obs")), pixel_map(spark, root)).withColumn(
        "km2", LAKE_GRID.cell_km2("py"))
    return zoned.groupBy("zone_uid", "from_class", "to_class").agg(
        F.count("*").alias("pixels"), F.sum("km2").alias("area_km2"))


def landcover_change_hotspots(spark: SparkSession, root: str, top: int = 10, min_pixels: int = 20) -> DataFrame:
    """The districts with the largest share of pixels whose class differs between the two land-cover maps.

    A top-k report: the limit is the feature. Spark plans the ordered limit
    as a per-partition top-k, so no global sort of all districts happens.
    """
    zoned = join_pixel_map(pixel_transitions(table(spark, root, "landcover_maps")), pixel_map(spark, root))
    per_zone = zoned.groupBy("zone_uid").agg(
        F.count("*").alias("compared"),
        F.count_if(F.col("from_class") != F.col("to_class")).alias("_changed"),
    ).where(F.col("compared") >= min_pixels).withColumn(
        "changed_share", F.col("_changed") / F.col("compared"))
    best = per_zone.orderBy(F.col("changed_share").desc(), F.col("zone_uid").asc()).limit(top)
    order = Window.orderBy(F.col("changed_share").desc(), F.col("zone_uid").asc())
    return best.select(F.row_number().over(order).cast("int").alias("rank"), "zone_uid", "compared", "changed_share")
